"""Completeness checks that reconcile tables against the audit log and the landed files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from quayside.functions.columns import first_matching_code
from quayside.operators.audit import logged_loads
from quayside.operators.batches import FILE_KEY, file_loads
from quayside.operators.records import split_files


def reconcile_log(logs_df: DataFrame, loaded_df: DataFrame) -> DataFrame:
    """Compare the audit log's written row counts with the stored row counts, per table and batch id."""
    batch_cols = ["target_table", "batch_id"]
    logged_counts_df = (
        logged_loads(logs_df)
        .groupBy(*batch_cols)
        .agg(
            count("*").alias("logged_loads"), F.sum("written_rows").alias("logged_rows")
        )
    )
    stored_counts_df = loaded_df.groupBy(
        "target_table", col("_batch_id").alias("batch_id")
    ).agg(
        count_distinct("_source_file").alias("stored_files"),
        count("*").alias("stored_rows"),
    )
    verdict = first_matching_code(
        "MATCH",
        NOT_LOGGED="logged_loads = 0",
        NOT_STORED="stored_rows = 0",
        ROWS_MISSING="stored_rows < logged_rows",
        ROWS_EXTRA="stored_rows > logged_rows",
        LOADED_TWICE="logged_loads > 1",
    )
    return (
        logged_counts_df.join(stored_counts_df, batch_cols, "full")
        .fillna(0)
        .withColumn("verdict", verdict)
    )


def reconcile_files(files_df: DataFrame, loaded_df: DataFrame) -> DataFrame:
    """Compare source record counts with stored row counts, per table and landed or loaded file."""
    source_counts_df = split_files(files_df).select(
        *FILE_KEY, col("n_records").alias("source_rows")
    )
    verdict = first_matching_code(
        "MATCH",
        SOURCE_GONE="source_rows IS NULL",
        EMPTY="source_rows = 0 AND stored_rows = 0",
        PENDING="stored_rows = 0",
        SHORT="stored_rows < source_rows",
        SURPLUS="stored_rows > source_rows",
    )
    return (
        source_counts_df.join(file_loads(loaded_df), FILE_KEY, "full")
        .fillna(0, ["stored_rows"])
        .selectExpr(
            "target_table", "_source_file AS source_file", "source_rows", "stored_rows"
        )
        .withColumn("verdict", verdict)
    )
