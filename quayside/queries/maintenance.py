"""Jobs that repair, compact or refine a snapshot's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.plans import refining, repairs
from quayside.plans.compaction import compact_tables
from quayside.plans.flattening import read_array_values, flatten_files
from quayside.plans.silver import promote_rows
from quayside.queries.workspace import Workspace
from quayside.reports.loads import batch_layout
from quayside.schemas import BRONZE_SCHEMA
from quayside.sinks.json_lines import DailyBundles
from quayside.sources.snapshot import Snapshot

_ROW_COLUMNS = ("target_table", "_batch_id", "_source_file", "record_id", "revision")


def reload_overwritten_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the rows of files that were overwritten after loading and return all resulting rows."""
    workspace = Workspace(spark, data_dir)
    repairs.reload_overwritten_files(
        workspace.snapshot.files(), workspace.snapshot.store, workspace.warehouse
    )
    return workspace.warehouse.read_stacked(
        workspace.warehouse.adopted_tables, BRONZE_SCHEMA
    ).select(*_ROW_COLUMNS, "status", "_corrupt_record")


def repair_incomplete_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the missing records of partially loaded files and return the appended rows."""
    workspace = Workspace(spark, data_dir)
    repairs.repair_incomplete_files(
        workspace.snapshot.files(), workspace.snapshot.store, workspace.warehouse
    )
    return workspace.appended_rows().select(*_ROW_COLUMNS, "title", "_corrupt_record")


def rollback_raced_appends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the later appends of double-loaded batches and return kept and removed row counts per batch."""
    warehouse = Workspace(spark, data_dir).warehouse
    return repairs.rollback_raced_appends(warehouse, warehouse.adopted_tables)


def compact_bronze_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact every table and return the resulting control totals and data file counts per batch."""
    warehouse = Workspace(spark, data_dir).warehouse
    compact_tables(warehouse, warehouse.adopted_tables)
    return batch_layout(
        warehouse.without_adopted().read_stacked(
            warehouse.adopted_tables, BRONZE_SCHEMA
        )
    )


def compact_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the feeds' small files into daily JSON Lines files and return the output totals."""
    workspace = Workspace(spark, data_dir)
    bundles = DailyBundles(spark, workspace.folder("bundles"))
    bundles.write(workspace.snapshot.files())
    return bundles.totals()


def quarantine_corrupt_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the bronze rows into clean and quarantine tables and return both row counts per batch."""
    workspace = Workspace(spark, data_dir)
    return refining.quarantine_bad_rows(
        workspace.snapshot.bronze_rows,
        workspace.folder("clean"),
        workspace.folder("quarantine"),
    )


def salvage_corrupt_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover usable records, with their lineage, from truncated or malformed JSON in the bronze tables."""
    return refining.salvage_records(Snapshot(spark, data_dir).bronze_rows)


def upsert_latest_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the bronze rows in weekly increments into a table with one row per record and return it."""
    workspace = Workspace(spark, data_dir, empty=True)
    current_records = refining.CurrentRecords(
        workspace.warehouse, "lake.silver.current_records"
    )
    current_records.merge_by_week(workspace.snapshot.bronze_rows)
    return current_records.read().select(
        "target_table",
        "record_id",
        "revision",
        "status",
        "title",
        "amount",
        "_ingested_at",
        "_source_file",
    )


def build_silver_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse timestamps and normalize codes in valid bronze rows, rejecting rows that lack an ID or timestamp."""
    workspace = Workspace(spark, data_dir, empty=True)
    written_rows = promote_rows(
        workspace.snapshot.bronze_rows,
        workspace.folder("silver"),
        workspace.folder("rejects"),
    )
    return written_rows.select(
        *_ROW_COLUMNS,
        "changed_at",
        "unit_code",
        "status",
        "amount",
        "place.district",
        "place.ward",
        "reject_reason",
    )


def flatten_nested_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each feed into a parent table and one child table per array, and return the child values."""
    workspace = Workspace(spark, data_dir, empty=True)
    return read_array_values(
        spark, flatten_files(workspace.snapshot.files(), workspace.folder("flat"))
    )
