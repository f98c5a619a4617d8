"""Load landed files into tables: stage them, add lineage, infer schemas and append."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from quayside.operators.evolution import evolve, payload_schema
from quayside.operators.inference import collect_profiles, parse_shape
from quayside.operators.records import (
    explode_records,
    split_files,
    split_lines,
    parse_records,
)
from quayside.schemas import LINEAGE_SCHEMA, with_target_table
from quayside.scratch import Scratch
from quayside.sinks.warehouse import Warehouse
from quayside.sources.store import LandingStore

# Columns that identify a file read: the target table, the file and its JSON layout.
FILE_READ_COLUMNS = ["target_table", "object_key", "multiline"]


def read_and_split_files(files_df: DataFrame, store: LandingStore) -> DataFrame:
    """Read and split files given by :data:`FILE_READ_COLUMNS` and ``size_bytes``. Large files may span several rows."""
    whole_files_df, lines_df = store.by_size(files_df)
    return _union_split_lines(split_files(store.with_bodies(whole_files_df)), lines_df)


def stage_files(
    files_df: DataFrame,
    store: LandingStore,
    scratch: Scratch,
    by: Sequence[str] = ("target_table",),
) -> DataFrame:
    """Like :func:`read_and_split_files`, but for loads that scan the records more than once.

    Small files cost one request each, so they are fetched once and staged, partitioned on ``by`` so that each
    write scans only its own partition. Large files are not staged, since a copy would be no faster to read.
    """
    whole_files_df, lines_df = store.by_size(files_df)
    return _union_split_lines(
        scratch.keep(split_files(store.with_bodies(whole_files_df)), partition_by=by),
        lines_df,
    )


def _union_split_lines(split_df: DataFrame, lines_df: DataFrame | None) -> DataFrame:
    return split_df if lines_df is None else split_df.unionByName(split_lines(lines_df))


def with_lineage(
    df: DataFrame,
    store: LandingStore,
    ingested_at: datetime,
    batch_id: Column,
    manifest_key: Column | None = None,
) -> DataFrame:
    """Add the four lineage columns to a DataFrame of files or records with an ``object_key`` column."""
    lineage_values = (
        lit(ingested_at),
        batch_id,
        lit(manifest_key).cast("string"),
        store.uri(),
    )
    return df.withColumns(dict(zip(LINEAGE_SCHEMA.names, lineage_values, strict=True)))


def to_table_rows(split_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse the records of split files into rows of ``schema``, keeping ``target_table`` and the lineage columns."""
    return parse_records(
        explode_records(split_df),
        payload_schema(schema),
        keep=with_target_table(LINEAGE_SCHEMA).names,
    )


def append_files(
    warehouse: Warehouse, staged_df: DataFrame, declared_schema: StructType
) -> None:
    """Append the records of staged files with lineage, as one batch per ``target_table``.

    New tables start from ``declared_schema``. A failed write to one table does not stop the others.
    """
    profiles = {
        profile.target_table: profile
        for profile in collect_profiles(staged_df, ["target_table"])
    }

    def append_to_table(name: str) -> None:
        schema = evolve(
            warehouse.schema(name) or declared_schema, parse_shape(profiles[name].shape)
        )
        batch_df = to_table_rows(staged_df.filter(col("target_table") == name), schema)
        warehouse.append(batch_df, {name: schema}, profiles[name].n_records)

    warehouse.for_each_table(sorted(profiles), append_to_table)
