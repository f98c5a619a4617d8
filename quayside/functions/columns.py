"""General column helpers."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, map_from_arrays, try_element_at, when


def first_matching_code(
    default: str | None = None, /, **conditions: Column | str
) -> Column:
    """Return the name of the first true condition (a column or SQL string), or ``default``. Null counts as false."""
    case_expr = None
    for code, condition in conditions.items():
        predicate = expr(condition) if isinstance(condition, str) else condition
        case_expr = (
            when(predicate, code)
            if case_expr is None
            else case_expr.when(predicate, code)
        )
    return case_expr.otherwise(default)


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier so that it can contain any character, including dots."""
    return "`" + name.replace("`", "``") + "`"


def lookup(mapping: Mapping[str, object], key: Column | str) -> Column:
    """Look up ``key`` in a small mapping (e.g. one entry per table), returning null if it is missing."""
    keys = lit(list(mapping)).cast("array<string>")
    return try_element_at(map_from_arrays(keys, lit(list(mapping.values()))), key)


def with_column_evaluated_once(df: DataFrame, name: str, sql: str) -> DataFrame:
    """Add a column whose SQL expression is evaluated exactly once per row.

    During predicate pushdown, Catalyst inlines a projected expression into each filter, which would
    re-parse a document for every reference. Filters on a generator's output are not pushed down.
    """
    return df.selectExpr("*", f"explode(array({sql})) AS {name}")
