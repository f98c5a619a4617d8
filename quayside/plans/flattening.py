"""Flatten nested records for plain SQL tools: one parent table per feed and one child table per array at any depth.

Each parent row is a valid record, keyed by ``source_file`` and ``record_no``. Each child row is an
array element, including null elements. Its key is the parent row's key plus a ``position_<depth>``
column, so each table joins to its parent on the parent's key. All indexes are zero-based.

Every other column is a *leaf*: a path that is neither always an object nor always an array. Paths join
field names with dots and use ``[]`` for array elements, as in ``attachments[].name``. A mixed-type leaf
is stored as a string, with non-string values serialized as compact JSON.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import chain
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, posexplode, struct
from pyspark.sql.types import ArrayType, DataType, NumericType, StructType

from quayside.operators.evolution import (
    EMPTY_OBJECT,
    evolve,
    deduplicate_column_name,
    payload_schema,
)
from quayside.operators.inference import infer_schemas
from quayside.operators.records import with_valid_records, with_typed_structs
from quayside.scratch import Scratch
from quayside.session import run_concurrently, create_local_df

PARENT_TABLE = "records"
_RECORD_KEY = ["source_file", "record_no"]
# Many SQL tools reject longer identifiers. Names that collide after truncation are numbered.
_MAX_NAME_LENGTH = 56
_VALUE_COLUMNS = (
    "target_table string, source_file string, record_no bigint, array_path string, positions array<int>,"
    " field_path string, text_value string, number_value double"
)


class Leaf(NamedTuple):
    column: str
    field_path: str
    is_number: bool


@dataclass(frozen=True)
class FlatTable:
    """A folder of Parquet files. ``array_path`` is None for a feed's parent table, which has no ``positions``."""

    feed: str
    array_path: str | None
    folder: str
    schema: StructType
    positions: list[str]
    leaves: list[Leaf]

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(self.schema).parquet(self.folder)


class _NestedField(NamedTuple):
    """The ``value`` at a path, with its inferred type and its storage type."""

    path: str | None
    value: Column
    inferred: DataType
    stored: DataType


def flatten_files(
    files_df: DataFrame, folder: str, max_workers: int = 8
) -> list[FlatTable]:
    """Write the valid records in the feeds' files to new tables in ``<folder>/<target_table>/<table>``.

    Records are parsed once into a columnar copy, from which each table reads only its own fields. Only
    schemas are shuffled. Feeds with no valid records produce no tables.
    """
    spark = files_df.sparkSession
    with Scratch(spark) as scratch:
        valid_df = with_valid_records(files_df).select(
            "target_table", "_source_file", "records"
        )
        staged_df = scratch.keep(valid_df, partition_by=["target_table"])
        schemas = {
            feed: payload_schema(schema)
            for (feed,), schema in infer_schemas(staged_df, ["target_table"]).items()
        }

        def plan_tables(feed: str) -> list[tuple[FlatTable, DataFrame]]:
            stored_schema = (
                payload_schema(evolve(StructType(), schemas[feed])) or EMPTY_OBJECT
            )
            records_df = staged_df.filter(col("target_table") == feed).selectExpr(
                "_source_file AS source_file",
                "posexplode(records) AS (record_no, record)",
            )
            parsed_df = with_typed_structs(records_df, {"value": stored_schema})
            materialized_df = scratch.keep(
                parsed_df.selectExpr(
                    "source_file", "bigint(record_no) AS record_no", "value"
                )
            )
            root = _NestedField(None, col("value"), schemas[feed], stored_schema)
            return list(
                _TableLayout(feed, f"{folder}/{feed}").tables(materialized_df, root, [])
            )

        table_plans = list(
            chain.from_iterable(
                run_concurrently(spark, plan_tables, sorted(schemas), max_workers)
            )
        )
        run_concurrently(
            spark,
            lambda plan: plan[1].write.parquet(plan[0].folder),
            table_plans,
            max_workers,
        )
    return [table for table, _ in table_plans]


def read_array_values(spark: SparkSession, tables: Iterable[FlatTable]) -> DataFrame:
    """Unpivot the child tables to one row per non-null leaf value, in either ``number_value`` or ``text_value``."""
    child_dfs = [
        _read_leaf_values(spark, table)
        for table in tables
        if table.positions and table.leaves
    ]
    return reduce(
        DataFrame.union, child_dfs, create_local_df(spark, [], _VALUE_COLUMNS)
    )


def _read_leaf_values(spark: SparkSession, table: FlatTable) -> DataFrame:
    def build_value_struct(leaf: Leaf) -> Column:
        text, number = (
            (lit(None), col(leaf.column))
            if leaf.is_number
            else (col(leaf.column), lit(None))
        )
        return struct(
            lit(leaf.field_path).alias("field_path"),
            text.cast("string").alias("text_value"),
            number.cast("double").alias("number_value"),
        )

    array_path = lit(table.array_path).alias("array_path")
    values = inline(array(*map(build_value_struct, table.leaves)))
    return (
        table.read(spark)
        .select(
            lit(table.feed), *_RECORD_KEY, array_path, array(table.positions), values
        )
        .filter("text_value IS NOT NULL OR number_value IS NOT NULL")
    )


class _TableLayout:
    """Plans the flat tables for one feed and gives each a unique name."""

    def __init__(self, feed: str, folder: str) -> None:
        self._feed, self._folder = feed, folder
        self._names: list[str] = []

    def tables(
        self, df: DataFrame, node: _NestedField, positions: list[str]
    ) -> Iterator[tuple[FlatTable, DataFrame]]:
        """Yield the table for ``df``, which has one ``node`` value per row, then the tables for its nested arrays."""
        key_cols = [*_RECORD_KEY, *positions]
        fields = list(_iter_nested_fields(node))
        array_path = node.path and node.path.removesuffix("[]")
        self._names.append(
            _sanitize_name(
                PARENT_TABLE if node.path is None else array_path, self._names
            )
        )

        column_names = list(key_cols)
        leaves = []
        columns = []
        for field in fields:
            if not isinstance(field.inferred, ArrayType):
                column_names.append(
                    _sanitize_name(
                        field.path.removeprefix(node.path or ""), column_names
                    )
                )
                leaves.append(
                    Leaf(
                        column_names[-1],
                        field.path,
                        isinstance(field.inferred, NumericType),
                    )
                )
                columns.append(
                    field.value.alias(
                        column_names[-1], metadata={"comment": field.path}
                    )
                )
        flat_df = df.select(*key_cols, *columns)
        folder = f"{self._folder}/{self._names[-1]}"
        yield FlatTable(
            self._feed, array_path, folder, flat_df.schema, positions, leaves
        ), flat_df

        position = f"position_{len(positions) + 1}"
        for path, value, inferred_type, stored_type in fields:
            if isinstance(inferred_type, ArrayType):
                elements_df = df.select(
                    *key_cols, posexplode(value).alias(position, "value")
                )
                element = _NestedField(
                    f"{path}[]",
                    col("value"),
                    inferred_type.elementType,
                    stored_type.elementType,
                )
                yield from self.tables(elements_df, element, [*positions, position])


def _iter_nested_fields(node: _NestedField) -> Iterator[_NestedField]:
    """Yield leaf and array fields, recursing into structs but not arrays."""
    if not isinstance(node.inferred, StructType):
        yield node
        return
    for field, column in zip(node.inferred, node.stored):
        path = field.name if node.path is None else f"{node.path}.{field.name}"
        yield from _iter_nested_fields(
            _NestedField(path, node.value[column.name], field.dataType, column.dataType)
        )


def _sanitize_name(path: str, existing_names: Sequence[str]) -> str:
    """Convert a path to a unique name of ASCII letters, digits and underscores, such as ``place_geo_lat``."""
    name = re.sub("[^A-Za-z0-9]+", "_", path)[-_MAX_NAME_LENGTH:].strip("_")
    return deduplicate_column_name(name or "value", [], existing_names)
