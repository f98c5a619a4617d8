"""Column completeness reports for tables with evolved schemas."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, count, expr, lit, map_from_arrays
from pyspark.sql.types import StructType

from quayside.functions.columns import quoted
from quayside.operators.evolution import EMPTY_OBJECT, payload_schema
from quayside.schemas import BRONZE_SCHEMA, CORE_FIELDS, json_name
from quayside.sinks.warehouse import Warehouse


def count_non_null_values(
    warehouse: Warehouse, tables: Sequence[str], is_new_row: Column
) -> DataFrame:
    """Count non-null values in old and new rows per table and field, omitting all-null fields.

    Covers top-level fields and direct children of core fields, named by dotted path such as
    ``place.ward``. ``is_new`` marks fields outside the core schema.
    """
    core_columns = dict(_fields(CORE_FIELDS))
    reports = [
        _count_non_null(
            warehouse.read_stacked(tables, BRONZE_SCHEMA),
            core_columns,
            is_new_row,
            is_new=False,
        )
    ]
    # Core fields are counted across all tables at once, so each per-table scan reads only the added columns.
    for table in tables:
        schema = warehouse.schema(table)
        if added_columns := {
            field: column
            for field, column in _fields(payload_schema(schema))
            if field not in core_columns
        }:
            reports.append(
                _count_non_null(
                    warehouse.read_stacked([table], schema),
                    added_columns,
                    is_new_row,
                    is_new=True,
                )
            )
    return (
        reduce(DataFrame.union, reports)
        .filter("n > 0")
        .groupBy("target_table", "field_name", "is_new")
        .agg(
            expr("sum(if(is_new_row, 0, n)) AS old_values"),
            expr("sum(if(is_new_row, n, 0)) AS new_values"),
        )
    )


def _count_non_null(
    rows: DataFrame, columns: Mapping[str, str], is_new_row: Column, *, is_new: bool
) -> DataFrame:
    counts = map_from_arrays(lit(list(columns)), array(*map(count, columns.values())))
    return (
        rows.groupBy("target_table", is_new_row.alias("is_new_row"))
        .agg(counts.alias("counts"))
        .selectExpr(
            "target_table",
            "is_new_row",
            "explode(counts) AS (field_name, n)",
            f"{is_new} AS is_new",
        )
    )


def _fields(
    schema: StructType, path_prefix: str = "", identifier_prefix: str = ""
) -> Iterator[tuple[str, str]]:
    """Yield each JSON field's path and the quoted identifier of the first column that stores it."""
    for name, column in {
        json_name(column): column for column in reversed(schema.fields)
    }.items():
        identifier = identifier_prefix + quoted(column.name)
        if column.dataType != EMPTY_OBJECT:
            yield path_prefix + name, identifier
        if path_prefix + name in CORE_FIELDS.names and isinstance(
            column.dataType, StructType
        ):
            yield from _fields(column.dataType, f"{name}.", f"{identifier}.")
