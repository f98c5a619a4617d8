"""Count the values in JSON records at any depth, using a breadth-first traversal inside the JVM."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from quayside.functions.json_text import (
    from_json,
    mark_strings,
    first_non_whitespace_char,
)
from quayside.scratch import Scratch

# Few records nest more deeply, and only their deeper parts need another pass.
LEVELS_PER_PASS = 4

# Each value is a (path, text) pair, with strings marked in the text. For duplicate keys, the last value is used.
_FIELDS = f"""transform(array({from_json("parent.text", "map<string, string>")}), object ->
    if(size(array_distinct(map_keys(object))) = size(object), map_entries(object), filter(
        map_entries(object),
        (field, place) -> array_position(reverse(map_keys(object)), field.key) = size(object) - place
    )))[0]"""
_MEMBERS = f"""
    CASE {first_non_whitespace_char("parent.text")}
        WHEN '{{' THEN transform(
            {_FIELDS},
            field -> struct(concat(parent.path, '.', substring(field.key, 2)) AS path, field.value AS text))
        WHEN '[' THEN transform(
            {from_json("parent.text", "array<string>")},
            item -> struct(concat(parent.path, '[]') AS path, item AS text))
        ELSE array()
    END"""
_KIND = """
    CASE
        WHEN text IS NULL THEN 'null'
        WHEN startswith(text, '$') THEN 'string'
        WHEN startswith(text, '{') THEN 'object'
        WHEN startswith(text, '[') THEN 'array'
        WHEN text IN ('true', 'false') THEN 'boolean'
        WHEN trim(LEADING '-0123456789' FROM text) = '' THEN 'integer'
        ELSE 'fraction'
    END"""


def count_values(records_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count the values in valid ``record``s as ``n_values``, by ``group_cols``, ``field_path`` and ``kind``.

    A count may be split across several rows. Paths join field names with dots and use ``[]`` for
    array elements, as in ``attachments[].name``.
    """
    scratch = Scratch(records_df.sparkSession)
    pass_dfs = []
    containers_df = records_df.selectExpr(
        *group_cols, "'' AS path", f"{mark_strings('record')} AS text", "1L AS n_values"
    )
    while True:
        counts_df, metrics = scratch.keep_and_measure(
            _count_members(containers_df, group_cols), n_unopened=count("text")
        )
        pass_dfs.append(
            counts_df.selectExpr(
                *group_cols, "substring(path, 2) AS field_path", "kind", "n_values"
            )
        )
        if not metrics["n_unopened"]:
            return reduce(DataFrame.union, pass_dfs)
        containers_df = counts_df.filter("text IS NOT NULL")


def _count_members(containers_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count values in the next ``LEVELS_PER_PASS`` levels. Containers at the last level keep their ``text``."""
    levels = [f"level_{depth}" for depth in range(LEVELS_PER_PASS + 1)]
    expanded_df = containers_df.selectExpr(
        *group_cols, "n_values", "array(struct(path, text)) AS level_0"
    )
    for parent_level, level in zip(levels, levels[1:]):
        expanded_df = expanded_df.selectExpr(
            "*", f"flatten(transform({parent_level}, parent -> {_MEMBERS})) AS {level}"
        )
    deepest_first = f"posexplode(concat({', '.join(levels[:0:-1])})) AS (place, value)"
    return (
        expanded_df.selectExpr(
            *group_cols, "n_values", f"size({levels[-1]}) AS n_deepest", deepest_first
        )
        .selectExpr("*", "value.*")
        .withColumn("kind", expr(_KIND))
        .withColumn(
            "text",
            expr("if(place < n_deepest AND kind IN ('object', 'array'), text, NULL)"),
        )
        .groupBy(*group_cols, "path", "kind", "text")
        .agg(F.sum("n_values").alias("n_values"))
    )
