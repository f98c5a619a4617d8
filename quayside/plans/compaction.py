"""Compact the small files left by repeated appends into fewer, larger files."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, monotonically_increasing_id, struct

from quayside.functions.columns import lookup
from quayside.operators.batches import BATCH_KEY
from quayside.operators.ordering import with_running_total
from quayside.sinks.warehouse import Warehouse

TARGET_FILE_BYTES = 128 * 1024 * 1024


def compact_tables(
    warehouse: Warehouse,
    table_names: Sequence[str],
    file_bytes: int = TARGET_FILE_BYTES,
) -> None:
    """Rewrite the tables into files of about ``file_bytes``, preserving all data and the load state.

    Files hold consecutive batch ids, so Parquet statistics can be used to check whether a batch is
    loaded. A batch is split across files only if it exceeds the target file size.
    """
    warehouse.rewrite(
        table_names,
        partial(_repartition_by_file_size, file_bytes=file_bytes),
        ["_batch_id", "_source_file"],
    )


def _repartition_by_file_size(rows: DataFrame, file_bytes: int) -> DataFrame:
    batches_df = with_running_total(
        rows.groupBy(*BATCH_KEY).count(),
        ["target_table"],
        ["_batch_id"],
        col("count"),
        "end",
    )
    row_counts = dict(
        batches_df.select("target_table", "group_total").distinct().collect()
    )
    if not row_counts:
        return rows
    rows_per_file = max(1, file_bytes * sum(row_counts.values()) // _stored_bytes(rows))

    file_offsets, n_files = {}, 0
    for table, n_rows in row_counts.items():
        file_offsets[table] = n_files
        n_files += n_rows // rows_per_file + 1

    file_ranges_df = batches_df.select(
        *BATCH_KEY,
        (
            lookup(file_offsets, "target_table")
            + expr(f"(end - count) DIV {rows_per_file}")
        ).alias("first_file"),
        expr(f"(count - 1) DIV {rows_per_file} + 1").alias("n_files"),
    )
    # Assign row ids during the scan, so they are stable across task retries and duplicates still spread across files.
    numbered_df = rows.select(
        *BATCH_KEY,
        struct("*").alias("row"),
        monotonically_increasing_id().alias("row_no"),
    )
    partition_id = expr("int(first_file + pmod(xxhash64(row_no), n_files))")
    return (
        numbered_df.join(file_ranges_df, BATCH_KEY)
        .repartitionById(n_files, partition_id)
        .select("row.*")
    )


def _stored_bytes(rows: DataFrame) -> int:
    """Return the total size of the files backing ``rows``, using statistics from Spark's file listing."""
    sources = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        int(sources.apply(index).stats().sizeInBytes())
        for index in range(sources.size())
    )
