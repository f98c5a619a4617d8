"""Reports on a snapshot's landing zone, tables and logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from quayside.operators.audit import logged_loads
from quayside.operators.feeds import table_names
from quayside.queries.workspace import Workspace
from quayside.reports import landing, loads, reconciliation, waiting
from quayside.sources.snapshot import Snapshot


def find_orphan_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find landed JSON files that are not covered by any prefix feed or manifest."""
    snapshot = Snapshot(spark, data_dir)
    return landing.orphan_files(snapshot.objects, snapshot.feeds, snapshot.entries())


def find_identical_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find identical content under different keys, which a filename-based load would append as duplicates."""
    return landing.identical_files(Snapshot(spark, data_dir).objects)


def landing_storage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up object counts and bytes per landing zone folder, to size a prefix before loading it."""
    return landing.storage_rollup(Snapshot(spark, data_dir).objects)


def approx_file_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate file size quantiles per feed, to detect small-file problems or oversized documents."""
    return landing.file_size_quantiles(Snapshot(spark, data_dir).files())


def find_double_loaded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files loaded into the same table more than once by overlapping manifests or concurrent runs."""
    return loads.double_loaded_files(Snapshot(spark, data_dir).bronze_rows)


def trace_record_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each record to its files and batches, and report whether its latest source is still available."""
    snapshot = Snapshot(spark, data_dir)
    return loads.record_lineage(
        snapshot.bronze_rows,
        snapshot.objects.withColumn("_source_file", snapshot.store.uri()),
    )


def daily_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report batch, file and row counts, the corrupt row ratio and growth per table and day."""
    return loads.daily_loads(Snapshot(spark, data_dir).bronze_rows)


def flag_unusual_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag batches far smaller or larger than recent ones, which suggests a truncated or duplicated export."""
    return loads.unusual_batches(Snapshot(spark, data_dir).bronze_rows)


def approx_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct record, file and batch counts for each table, by week and overall."""
    return loads.table_profile(Snapshot(spark, data_dir).bronze_rows)


def parse_audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the completed batches from the raw log to a typed audit table and return it."""
    workspace = Workspace(spark, data_dir)
    audit_rows = logged_loads(workspace.snapshot.job_logs)
    output_path = workspace.folder("audit_table")
    audit_rows.write.parquet(output_path)
    return spark.read.schema(audit_rows.schema).parquet(output_path)


def reconcile_audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each batch's logged row count with the rows stored in its table."""
    snapshot = Snapshot(spark, data_dir)
    return reconciliation.reconcile_log(snapshot.job_logs, snapshot.bronze_rows)


def reconcile_file_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile source record counts with loaded row counts per feed and file."""
    snapshot = Snapshot(spark, data_dir)
    feed_rows = snapshot.bronze_rows.filter(
        col("target_table").isin(table_names(snapshot.feeds))
    )
    return reconciliation.reconcile_files(snapshot.files(), feed_rows)


def feed_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the landed files and bytes still pending ingestion per feed and day."""
    snapshot = Snapshot(spark, data_dir)
    return waiting.daily_backlog(snapshot.files(), snapshot.bronze_rows)


def ingestion_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lag between file arrival and first load per feed."""
    snapshot = Snapshot(spark, data_dir)
    return waiting.lag_percentiles(
        snapshot.feeds, snapshot.files(), snapshot.bronze_rows
    )


def plan_landing_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify landed files that can be deleted, as of the latest upload, without losing data or a pending batch."""
    snapshot = Snapshot(spark, data_dir)
    as_of = snapshot.objects.agg(F.max("last_modified")).scalar()
    return waiting.cleanup_plan(
        snapshot.files(), snapshot.parsed_feed_manifests(), snapshot.bronze_rows, as_of
    )
