"""Expressions over object keys and table names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    left,
    length,
    lit,
    ltrim,
    rlike,
    substring,
    substring_index,
)

# A table name is catalog.namespace.table, where each part is an ASCII identifier.
_IDENTIFIER = "[A-Za-z_][A-Za-z0-9_]*"
TABLE_NAME = rf"{_IDENTIFIER}\.{_IDENTIFIER}\.{_IDENTIFIER}"

# SQL predicate for hidden (non-data) files: the file name in ``object_key`` starts with _ or a dot.
IS_HIDDEN = "(left(substring_index(object_key, '/', -1), 1) IN ('_', '.'))"


def is_table_name(name: Column | str) -> Column:
    return rlike(name, lit(rf"\A{TABLE_NAME}\z"))


def is_json(key: Column | str) -> Column:
    """Check whether the key ends in ``.json`` (case-insensitive)."""
    return substring(key, -5, 5).rlike(r"(?i)\.json")


def strip_leading_slashes(key: Column | str) -> Column:
    return ltrim(key, lit("/"))


def object_uri(root: str, key: Column | str) -> Column:
    """Build an object's lineage URI by joining the store root and the stored key, without escaping."""
    return concat(lit(f"{root.rstrip('/')}/"), key)


def parent_prefix(key: Column | str) -> Column:
    """Return the key up to and including its last slash, or an empty string if it has none."""
    return left(key, length(key) - length(substring_index(key, "/", -1)))
