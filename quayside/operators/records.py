"""Parse the bytes of JSON files into records, inside the JVM and without a shuffle.

Each file is split into chunks (the ``piece`` column): one per line, or the whole text in multiline
mode. A chunk that starts with an array containing only objects yields one record per object, a blank
chunk yields none, and any other chunk is a single record. A record is *valid* if it starts with a
complete object, regardless of trailing content, and *corrupt* otherwise. Hidden files yield no records.

Input files have ``object_key``, ``body`` and ``multiline`` columns. Records remain raw JSON strings
until they are parsed with a schema.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, concat_ws, expr, isnull, when
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from quayside.functions.columns import with_column_evaluated_once
from quayside.functions.json_text import (
    STRICT_JSON_OPTIONS,
    convert_marked,
    count_objects,
    from_json,
    has_long_number,
    mark_values,
    first_non_whitespace_char,
    unmark_values,
)
from quayside.functions.keys import IS_HIDDEN
from quayside.schemas import first_columns, with_json_names

# SQL predicate that checks whether the ``record`` string is valid.
IS_VALID_RECORD = f"({first_non_whitespace_char('record')} = '{{' AND {count_objects('record')} <=> 1)"

# Decode as UTF-8 and strip the byte order mark; invalid bytes become U+FFFD.
_TEXT = "make_valid_utf8(cast(if(startswith(body, X'EFBBBF'), substring(body, 4), body) AS string))"
# Lines end in LF, CRLF or CR. CRLF produces an extra empty line here, which yields no records.
_CHUNKS = f"""
    CASE
        WHEN {IS_HIDDEN} THEN array()
        WHEN multiline THEN array({_TEXT})
        ELSE split(replace({_TEXT}, char(13), char(10)), char(10))
    END"""
_CHUNK_RECORDS = f"""
    CASE
        WHEN startswith(piece, '{{') OR {first_non_whitespace_char("piece")} NOT IN ('', '[') THEN array(piece)
        WHEN {first_non_whitespace_char("piece")} = '' THEN array()
        WHEN {count_objects("piece")} IS NULL THEN array(piece)
        WHEN NOT {has_long_number("piece")} THEN {from_json("piece", "array<string>")}
        ELSE transform({from_json(mark_values("piece"), "array<string>")}, marked -> {unmark_values("marked")})
    END"""
_RECORDS = f"flatten(transform({_CHUNKS}, piece -> {_CHUNK_RECORDS}))"


def read_records(files_df: DataFrame) -> DataFrame:
    """Return one row per ``record`` in the files, whether valid or corrupt."""
    return files_df.selectExpr("* EXCEPT (body)", f"explode({_RECORDS}) AS record")


def split_files(files_df: DataFrame) -> DataFrame:
    """Replace each file's body with a ``records`` array and its size, ``n_records``.

    ``has_sound`` is true if any record is valid. The check usually parses only the first record.
    """
    return _with_counts(
        with_column_evaluated_once(files_df, "records", _RECORDS).drop("body")
    )


def split_lines(lines_df: DataFrame) -> DataFrame:
    """Like :func:`split_files`, but takes one row per ``line``, for files too large to fit in a single row."""
    chunks_df = lines_df.selectExpr("* EXCEPT (line)", "make_valid_utf8(line) AS piece")
    return _with_counts(
        with_column_evaluated_once(chunks_df, "records", _CHUNK_RECORDS).drop("piece")
    )


def _with_counts(split_df: DataFrame) -> DataFrame:
    has_valid_record = f"exists(records, record -> {IS_VALID_RECORD})"
    return split_df.selectExpr(
        "*",
        "bigint(array_size(records)) AS n_records",
        f"{has_valid_record} AS has_sound",
    )


def record_count_aggregates() -> list[Column]:
    """Return aggregate expressions that roll up ``has_sound`` and ``n_records`` over a group of split files."""
    return [
        bool_or("has_sound").alias("has_sound"),
        F.sum("n_records").alias("n_records"),
    ]


def validate_file_records(files_df: DataFrame) -> DataFrame:
    """Like :func:`split_files`, but also adds the ``corrupt`` records and the counts ``n_corrupt`` and ``n_sound``."""
    validated_df = with_column_evaluated_once(
        split_files(files_df),
        "corrupt",
        f"filter(records, record -> NOT {IS_VALID_RECORD})",
    )
    return validated_df.selectExpr(
        "*",
        "bigint(array_size(corrupt)) AS n_corrupt",
        "n_records - n_corrupt AS n_sound",
    )


def with_valid_records(files_df: DataFrame) -> DataFrame:
    """Replace each file's body with a ``records`` array containing only its valid records."""
    return with_column_evaluated_once(
        files_df, "records", f"filter({_RECORDS}, record -> {IS_VALID_RECORD})"
    ).drop("body")


def explode_records(split_df: DataFrame) -> DataFrame:
    """Explode the ``records`` array into one row per ``record``."""
    return split_df.selectExpr("* EXCEPT (records)", "explode(records) AS record")


def parse_records(
    records_df: DataFrame, schema: StructType, keep: Sequence[str]
) -> DataFrame:
    """Return the ``keep`` columns, the ``schema`` columns parsed from each valid ``record``, and ``_corrupt_record``.

    String columns accept any value as its JSON text. In other columns, a type mismatch yields null.
    If an object has duplicate keys, the last value is used.
    """
    # A parse populates one column per JSON field, so secondary columns need a separate parse.
    primary = first_columns(schema)
    groups = {
        "_first": primary,
        "_second": StructType(
            [column for column in schema if column.name not in primary.names]
        ),
    }
    groups = {name: columns for name, columns in groups.items() if columns.fields}
    return with_typed_structs(records_df, groups).select(
        *keep, *(f"{name}.*" for name in groups), "_corrupt_record"
    )


def with_typed_structs(
    records_df: DataFrame, schemas: Mapping[str, StructType]
) -> DataFrame:
    """Add ``_corrupt_record`` and one struct column per named schema. The structs are null for corrupt records.

    Nearly all records are parsed only once per struct. The parser flags both syntax errors and type
    mismatches, so only flagged records are validated and reparsed.
    """
    options = {**STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "_corrupt_record"}
    corrupt_field = StructField("_corrupt_record", StringType())
    # A field name may differ from the corrupt record column only by case, so cast to safe names before any lookup.
    parsed_columns = {
        name: F.from_json(
            "record", StructType([*with_json_names(schema), corrupt_field]), options
        ).cast(StructType([*schema.toNullable(), corrupt_field]))
        for name, schema in schemas.items()
    }
    is_valid = " OR ".join(
        [*(f"{name}._corrupt_record IS NULL" for name in schemas), IS_VALID_RECORD]
    )
    validated_df = records_df.withColumns(parsed_columns).withColumn(
        "_corrupt_record", expr(f"if({is_valid}, NULL, record)")
    )

    def build_struct(name: str, schema: StructType) -> Column:
        needs_reparse = expr(f"{name}._corrupt_record IS NOT NULL") | _may_be_rounded(
            col(name), schema
        )
        reparsed = expr(
            convert_marked(mark_values("record"), with_json_names(schema))
        ).cast(schema.toNullable())
        parsed = col(name).dropFields("_corrupt_record")
        return when(
            isnull("_corrupt_record"), when(needs_reparse, reparsed).otherwise(parsed)
        )

    return validated_df.withColumns(
        {name: build_struct(name, schema) for name, schema in schemas.items()}
    )


def _may_be_rounded(parsed: Column, schema: StructType) -> Column:
    """Check whether the parser may have converted a number to a string via a double. Cheaper checks run first."""
    text = concat_ws(" ", *_extract_strings(parsed, schema))
    has_double = (text.contains(".") & text.rlike(r"[0-9]\.[0-9]")) | text.contains(
        "Infinity"
    )
    return has_double & expr(has_long_number("record"))


def _extract_strings(value: Column, data_type: DataType) -> Iterator[Column]:
    """Yield string columns that together cover every string nested in ``value``. Only arrays need to be copied."""
    if isinstance(data_type, StructType):
        for field in data_type:
            yield from _extract_strings(value[field.name], field.dataType)
    elif data_type == ArrayType(StringType()):
        yield concat_ws(" ", value)
    elif "string" in data_type.simpleString():
        yield value.cast("string")
