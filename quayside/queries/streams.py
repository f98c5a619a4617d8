"""Streaming jobs backfilled from a snapshot. Each job is stopped and resumed between increments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.queries.workspace import Workspace
from quayside.reports.loads import summarize_stored_batches
from quayside.streaming.loads import FileIngest, ManifestIngest
from quayside.streaming.monitors import (
    ArrivalWindows,
    AuditTotals,
    BatchReadiness,
    NewRecordVersions,
    UploadSessions,
)
from quayside.streaming.replay import Replay, backfill


def _replay_uploads(workspace: Workspace) -> Replay:
    """Replay the landed objects as upload events, without their contents."""
    return Replay.shuffled(workspace.snapshot.objects.drop("body"), ["object_key"])


def stream_ingest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each prefix feed file exactly once as it lands and return the appended rows."""
    workspace = Workspace(spark, data_dir)
    objects = Replay.shuffled(workspace.snapshot.objects, ["object_key"])
    job = FileIngest(
        objects.stream,
        workspace.snapshot.feeds,
        workspace.snapshot.store,
        workspace.warehouse,
        workspace.folder("job"),
    )
    backfill(job, objects)
    return workspace.appended_rows().select(
        "target_table",
        "_source_file",
        "record_id",
        "revision",
        "status",
        "title",
        "amount",
        "_corrupt_record",
    )


def stream_ingest_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify and load manifests as they arrive, once per batch ID, and summarize the new batches."""
    workspace = Workspace(spark, data_dir)
    manifests = Replay.in_time_order(workspace.snapshot.manifests, "last_modified")
    backfill(
        ManifestIngest(
            manifests.stream,
            workspace.snapshot.feeds,
            workspace.loader,
            workspace.folder("job"),
        ),
        manifests,
    )
    return summarize_stored_batches(workspace.appended_rows()).drop("n_appends")


def stream_batch_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match incoming manifests with incoming files and report when each batch had fully landed."""
    workspace = Workspace(spark, data_dir)
    manifests = Replay.shuffled(workspace.snapshot.manifests, ["manifest_key"])
    uploads = _replay_uploads(workspace)
    job = BatchReadiness(manifests.stream, uploads.stream, workspace.folder("job"))
    backfill(job, manifests, uploads)
    return job.result()


def stream_arrival_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count files, bytes and empty uploads per feed and hour, including late-arriving files."""
    workspace = Workspace(spark, data_dir)
    uploads = _replay_uploads(workspace)
    job = ArrivalWindows(
        uploads.stream, workspace.snapshot.feeds, workspace.folder("job")
    )
    backfill(job, uploads)
    return job.result()


def stream_upload_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize uploads per uploader, to detect when an upload without a manifest has become inactive."""
    workspace = Workspace(spark, data_dir)
    uploads = _replay_uploads(workspace)
    job = UploadSessions(uploads.stream, workspace.folder("job"))
    backfill(job, uploads)
    return job.result()


def stream_dedup_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream of bronze rows, emitting each record version once."""
    workspace = Workspace(spark, data_dir)
    append_key = ["_source_file", "_ingested_at"]
    source_rows = workspace.snapshot.bronze_rows.select(
        *NewRecordVersions.VERSION, "_corrupt_record", *append_key
    )
    rows = Replay.shuffled(source_rows, append_key)
    job = NewRecordVersions(rows.stream, workspace.folder("job"))
    backfill(job, rows)
    return job.result()


def stream_audit_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the log stream into daily load totals per table, handling late and duplicate messages."""
    workspace = Workspace(spark, data_dir)
    logs = Replay.shuffled(workspace.snapshot.job_logs, ["run_id", "received_at"])
    job = AuditTotals(logs.stream, workspace.folder("job"))
    backfill(job, logs)
    return job.result()
