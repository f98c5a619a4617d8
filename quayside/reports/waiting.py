"""Backlog, ingestion lag and retention reports for landed files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    greatest,
    isnotnull,
    lit,
    unix_micros,
    when,
)

from quayside.functions.columns import first_matching_code
from quayside.functions.dates import MICROS_PER_DAY, MICROS_PER_SECOND, utc_day
from quayside.operators.batches import FILE_KEY, file_loads, mark_loaded_batches
from quayside.operators.manifests import explode_entries
from quayside.operators.ordering import with_running_total


def daily_backlog(files_df: DataFrame, loaded_df: DataFrame) -> DataFrame:
    """Count arrived files, loaded files and the end-of-day backlog, per feed and day with activity."""
    dequeued_at = when(
        isnotnull("first_loaded_at"), greatest("first_loaded_at", "last_modified")
    )
    events_df = (
        files_df.join(file_loads(loaded_df), FILE_KEY, "left")
        .withColumns(
            {"arrived_on": utc_day("last_modified"), "left_on": utc_day(dequeued_at)}
        )
        .selectExpr(
            "target_table",
            "size_bytes",
            "stack(2, arrived_on, 1, left_on, -1) AS (report_day, change)",
        )
        .filter("report_day IS NOT NULL")
    )
    daily_df = events_df.groupBy("target_table", "report_day").agg(
        count_if(col("change") > 0).alias("arrived_files"),
        count_if(col("change") < 0).alias("loaded_files"),
        F.sum("change").alias("waiting_files"),
        F.sum(col("change") * col("size_bytes")).alias("waiting_bytes"),
    )
    running_window = Window.partitionBy("target_table").orderBy("report_day")
    return daily_df.withColumns(
        {
            name: F.sum(name).over(running_window)
            for name in ("waiting_files", "waiting_bytes")
        }
    )


def lag_percentiles(
    feeds_df: DataFrame, files_df: DataFrame, loaded_df: DataFrame
) -> DataFrame:
    """Compute each feed's exact median, 95th percentile and maximum lag from landing to first load, in seconds.

    Files that were overwritten after their first load are excluded.
    """
    lag_counts_df = (
        files_df.join(file_loads(loaded_df), FILE_KEY)
        .selectExpr(
            "target_table",
            "unix_micros(first_loaded_at) - unix_micros(last_modified) AS lag_micros",
        )
        .filter("lag_micros >= 0")
        .groupBy("target_table", "lag_micros")
        .count()
    )

    def percentile_seconds(percentile: int) -> Column:
        reaches_percentile = col("place") * 100 >= col("group_total") * percentile
        return F.min(when(reaches_percentile, col("lag_micros"))) / MICROS_PER_SECOND

    percentiles_df = (
        with_running_total(
            lag_counts_df, ["target_table"], ["lag_micros"], col("count"), "place"
        )
        .groupBy("target_table")
        .agg(
            F.sum("count").alias("n_files"),
            percentile_seconds(50).alias("p50_seconds"),
            percentile_seconds(95).alias("p95_seconds"),
            percentile_seconds(100).alias("max_seconds"),
        )
    )
    return (
        feeds_df.select("target_table")
        .join(percentiles_df, "target_table", "left")
        .fillna(0, ["n_files"])
    )


def cleanup_plan(
    files_df: DataFrame,
    manifests_df: DataFrame,
    loaded_df: DataFrame,
    now: Column,
    retention_days: int = 28,
) -> DataFrame:
    """Label each feed file with ``DELETE`` or the reason to retain it. Nothing is deleted here.

    A file is retained if it has not been loaded, was modified after its last load, is listed by a parsed
    feed manifest in ``manifests_df`` whose batch is still pending, or is newer than ``retention_days``.
    """
    file_cols = ["target_table", "object_key"]
    pending_df = mark_loaded_batches(manifests_df, loaded_df).filter(
        "NOT already_loaded"
    )
    needed_files_df = (
        explode_entries(pending_df)
        .select(*file_cols, lit(True).alias("is_needed"))
        .distinct()
    )
    decision = first_matching_code(
        "DELETE",
        KEEP_NOT_LOADED="last_loaded_at IS NULL",
        KEEP_CHANGED="last_modified > last_loaded_at",
        KEEP_NEEDED="is_needed",
        KEEP_RECENT=unix_micros(now) - unix_micros("last_modified")
        < retention_days * MICROS_PER_DAY,
    )
    return (
        files_df.join(file_loads(loaded_df), FILE_KEY, "left")
        .join(needed_files_df, file_cols, "left")
        .select(*file_cols, "size_bytes", decision.alias("decision"))
    )
