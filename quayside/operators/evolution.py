"""Schema evolution for appended batches. Existing columns never change type."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, count

from pyspark.sql import Column
from pyspark.sql.functions import col, lit
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    DoubleType,
    LongType,
    NullType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from quayside.errors import IncompatibleSchema
from quayside.functions.columns import quoted
from quayside.schemas import (
    HUGE_INTEGER,
    LOADER_COLUMNS,
    column_for_json_field,
    json_name,
    with_target_table,
)

# Parquet cannot store a struct without fields, so objects that were always empty get a placeholder.
EMPTY_OBJECT = StructType().add("_empty", StringType())
_RESERVED_COLUMNS = with_target_table(LOADER_COLUMNS).names

# Takes a table schema and a batch schema, and returns the evolved table schema.
type Evolution = Callable[[StructType, StructType], StructType]


def payload_schema(schema: StructType) -> StructType:
    """Return ``schema`` without the columns added by the loader."""
    return StructType(
        [field for field in schema if field.name not in LOADER_COLUMNS.names]
    )


def evolve(
    stored: StructType, batch: StructType, *, strict: bool = False
) -> StructType:
    """Merge the inferred ``batch`` schema into the ``stored`` table schema.

    New fields become columns at any depth. Case-insensitive name collisions get a numeric suffix,
    as in ``Status_2``. If a column cannot store a field's values, a fallback string column such as
    ``priority_text`` is added to prevent data loss. With ``strict``, a top-level type family
    conflict raises ``IncompatibleSchema`` instead.
    """
    if strict and (conflicts := conflicting_fields(stored, batch)):
        raise IncompatibleSchema(conflicts)
    columns = _evolve_type(
        payload_schema(stored), payload_schema(batch), _RESERVED_COLUMNS
    ).fields
    for field in payload_schema(batch):
        if not any(
            json_name(column) == field.name
            and _can_store(column.dataType, field.dataType)
            for column in columns
        ):
            columns.append(
                column_for_json_field(
                    field.name,
                    deduplicate_column_name(
                        f"{field.name}_text", columns, _RESERVED_COLUMNS
                    ),
                    StringType(),
                )
            )
    return StructType([*columns, *LOADER_COLUMNS])


def new_fields(stored: StructType, batch: StructType) -> list[str]:
    """Return the sorted names of top-level ``batch`` fields that have no column yet."""
    return sorted(
        set(payload_schema(batch).names) - {json_name(column) for column in stored}
    )


def conflicting_fields(stored: StructType, batch: StructType) -> list[str]:
    """Return the sorted names of top-level ``batch`` fields whose type family conflicts with their first column."""
    type_families = {
        json_name(column): _type_family(column.dataType)
        for column in reversed(stored.fields)
    }
    return sorted(
        field.name
        for field in payload_schema(batch)
        if field.name in type_families
        and not _is_compatible_type(
            _type_family(field.dataType), type_families[field.name]
        )
    )


def resolve_numeric_column(schema: StructType, path: Sequence[str]) -> Column:
    """Return the numeric column for the JSON field at ``path`` as a double, or null if there is none."""
    columns = list(iter_path_columns(schema, path))
    if len(columns) < len(path) or not isinstance(columns[-1].dataType, NumericType):
        return lit(None).cast("double")
    return col(".".join(quoted(column.name) for column in columns)).cast("double")


def resolve_text_column_name(schema: StructType, field_name: str) -> str | None:
    """Return the name of the string column for a top-level JSON field, if there is one."""
    string_columns = (
        column for column in schema if isinstance(column.dataType, StringType)
    )
    return next(
        (column.name for column in string_columns if json_name(column) == field_name),
        None,
    )


def iter_path_columns(schema: StructType, path: Sequence[str]) -> Iterator[StructField]:
    """Yield the column for each JSON field along ``path``, stopping at the first missing field."""
    data_type = schema
    for field_name in path:
        columns = data_type if isinstance(data_type, StructType) else []
        if (
            column := next(
                (column for column in columns if json_name(column) == field_name), None
            )
        ) is None:
            return
        yield column
        data_type = column.dataType


def _type_family(data_type: DataType) -> type[DataType]:
    return LongType if isinstance(data_type, DecimalType) else type(data_type)


def _is_compatible_type(incoming: type[DataType], stored: type[DataType]) -> bool:
    if stored is StringType:
        return incoming not in (ArrayType, StructType)
    return incoming in (stored, NullType) or (incoming, stored) == (
        LongType,
        DoubleType,
    )


def _evolve_type(
    stored: DataType, incoming: DataType, reserved_names: Iterable[str] = ()
) -> DataType:
    """Recursively add new fields from ``incoming`` to ``stored`` wherever their container types match."""
    match stored, incoming:
        case ArrayType(), ArrayType():
            return ArrayType(_evolve_type(stored.elementType, incoming.elementType))
        case StructType(), StructType():
            columns = []
            incoming_types = {field.name: field.dataType for field in incoming}
            for column in stored:
                evolved_type = _evolve_type(
                    column.dataType, incoming_types.pop(json_name(column), NullType())
                )
                columns.append(
                    StructField(column.name, evolved_type, True, column.metadata)
                )
            for name, data_type in incoming_types.items():
                columns.append(
                    column_for_json_field(
                        name,
                        deduplicate_column_name(name, columns, reserved_names),
                        _to_storage_type(data_type),
                    )
                )
            return StructType(columns)
    return stored


def deduplicate_column_name(
    base_name: str, columns: Iterable[StructField], reserved_names: Iterable[str]
) -> str:
    """Return ``base_name``, with a numeric suffix if it matches a column or reserved name, ignoring case."""
    used_names = {
        name.lower()
        for name in chain(reserved_names, (column.name for column in columns))
    }
    candidates = chain([base_name], (f"{base_name}_{suffix}" for suffix in count(2)))
    return next(name for name in candidates if name and name.lower() not in used_names)


def _can_store(stored: DataType, incoming: DataType) -> bool:
    """Return whether ``stored``, already evolved for ``incoming``, can hold all of its values."""
    match stored, incoming:
        case StructType(), StructType():
            stored_types = {json_name(column): column.dataType for column in stored}
            return all(
                _can_store(stored_types[field.name], field.dataType)
                for field in incoming
            )
        case ArrayType(), ArrayType():
            return _can_store(stored.elementType, incoming.elementType)
        case (StringType(), _) | (_, NullType()):
            return True
        case (DoubleType(), LongType() | DecimalType(precision=38)) | (
            DecimalType(precision=38, scale=0),
            LongType(),
        ):
            return True
    return stored == incoming


def _to_storage_type(inferred: DataType) -> DataType:
    match inferred:
        case StructType():
            return (
                _evolve_type(StructType(), inferred)
                if inferred.fields
                else EMPTY_OBJECT
            )
        case ArrayType():
            return ArrayType(_to_storage_type(inferred.elementType))
        case NullType() | DecimalType(precision=HUGE_INTEGER.precision):
            return StringType()
    return inferred
