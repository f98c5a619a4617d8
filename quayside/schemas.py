"""Schemas and schema helpers for bronze tables."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Fields common to all feeds, with the types that reports rely on.
CORE_FIELDS = (
    StructType()
    .add("record_id", LongType())
    .add("revision", LongType())
    .add("updated_at", StringType())
    .add("unit_code", StringType())
    .add("status", StringType())
    .add("title", StringType())
    .add("amount", DoubleType())
    .add("topics", ArrayType(StringType()))
    .add("place", StructType().add("district", StringType()).add("ward", LongType()))
)

# Row-level lineage: ingestion time, batch, manifest and source file.
LINEAGE_SCHEMA = (
    StructType()
    .add("_ingested_at", TimestampType())
    .add("_batch_id", StringType())
    .add("_manifest_key", StringType())
    .add("_source_file", StringType())
)

# Reserved columns populated by the loader. Record fields with these names are not loaded.
LOADER_COLUMNS = StructType(
    [*StructType().add("_corrupt_record", StringType()), *LINEAGE_SCHEMA]
)

BRONZE_SCHEMA = StructType([*CORE_FIELDS, *LOADER_COLUMNS])

# Marker type that schema inference assigns to integers too large for any numeric type. They are stored as strings.
HUGE_INTEGER = DecimalType(39, 0)

_SOURCE_COMMENT_PREFIX = "JSON field: "


def with_target_table(schema: StructType) -> StructType:
    """Prepend a ``target_table`` column to ``schema``, for DataFrames that hold rows of several tables."""
    return StructType([*StructType().add("target_table", StringType()), *schema])


def column_for_json_field(
    json_field: str, name: str, data_type: DataType
) -> StructField:
    """Build a column sourced from ``json_field``. If the names differ, record the source in the column comment."""
    metadata = (
        None if name == json_field else {"comment": _SOURCE_COMMENT_PREFIX + json_field}
    )
    return StructField(name, data_type, True, metadata)


def json_name(column: StructField) -> str:
    """Return the name of a column's source JSON field."""
    comment = column.metadata.get("comment", "")
    return (
        comment.removeprefix(_SOURCE_COMMENT_PREFIX)
        if comment.startswith(_SOURCE_COMMENT_PREFIX)
        else column.name
    )


def first_columns(schema: StructType) -> StructType:
    """Keep only the first column mapped to each JSON field."""
    first_col_names = {
        json_name(column): column.name for column in reversed(schema.fields)
    }.values()
    return StructType([column for column in schema if column.name in first_col_names])


def with_json_names(data_type: DataType) -> DataType:
    """Recursively rename columns to their source JSON field names, giving the type to parse JSON with."""
    match data_type:
        case StructType():
            return StructType(
                [
                    StructField(json_name(field), with_json_names(field.dataType))
                    for field in data_type
                ]
            )
        case ArrayType():
            return ArrayType(with_json_names(data_type.elementType))
    return data_type
