"""Tests for streaming restarts, including a crash between writing a micro-batch and committing its checkpoint."""

from __future__ import annotations

import re

import pytest
from pyspark.errors import StreamingQueryException

from quayside import ingest_prefix
from quayside.queries.workspace import Workspace
from quayside.reports.loads import summarize_stored_batches
from quayside.scratch import Scratch
from quayside.session import settings, create_local_df
from quayside.sources.table_store import read_object_stream
from quayside.streaming.loads import FileIngest, ManifestIngest
from quayside.streaming.replay import Replay, backfill
from tests.support import expected
from tests.support.compare import assert_same_rows
from tests.support.plans import get_query_plan
from tests.support.world import ReferenceModel


def crash_and_retry_backfill(job, replay: Replay, monkeypatch) -> None:
    original_load = job.load

    def load_then_fail(batch_df, epoch_id):
        original_load(batch_df, epoch_id)
        raise RuntimeError("power cut")

    replay.deliver(0)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(job, "load", load_then_fail)
        job.catch_up()
    backfill(job, replay)


def test_micro_batch_retry_does_not_duplicate_files(spark, odd_dir, monkeypatch):
    workspace = Workspace(spark, odd_dir)
    replay = Replay.shuffled(workspace.snapshot.objects, ["object_key"], n_increments=2)
    job = FileIngest(
        replay.stream,
        workspace.snapshot.feeds,
        workspace.snapshot.store,
        workspace.warehouse,
        workspace.folder("job"),
    )
    crash_and_retry_backfill(job, replay, monkeypatch)
    expected_rows = [
        row[:3] for row in expected.stream_ingest_files(ReferenceModel(odd_dir))
    ]
    assert_same_rows(
        workspace.appended_rows()
        .select("target_table", "_source_file", "record_id")
        .collect(),
        expected_rows,
    )


def test_micro_batch_retry_does_not_duplicate_manifest_batches(
    spark, odd_dir, monkeypatch
):
    workspace = Workspace(spark, odd_dir)
    replay = Replay.in_time_order(
        workspace.snapshot.manifests, "last_modified", n_increments=2
    )
    job = ManifestIngest(
        replay.stream,
        workspace.snapshot.feeds,
        workspace.loader,
        workspace.folder("job"),
    )
    crash_and_retry_backfill(job, replay, monkeypatch)
    stored_df = summarize_stored_batches(workspace.appended_rows()).drop("n_appends")
    assert_same_rows(
        stored_df.collect(), expected.stream_ingest_manifests(ReferenceModel(odd_dir))
    )
    rejected = [
        row[:2]
        for row in expected.ingest_manifest_rebuild(ReferenceModel(odd_dir))
        if row[2] == "REJECTED"
    ]
    assert_same_rows(
        job.rejections().select("target_table", "manifest_key").collect(), rejected
    )


def test_file_stream_resumes_after_batch_load(
    spark, tmp_path, landing, store, warehouse
):
    table = "lake.raw.cases"
    schema = (
        "target_table string, prefix string, manifest_prefix string, multiline boolean"
    )
    landing.put("in/0.json", {"record_id": "first", "extra": True})
    ingest_prefix(store, warehouse, "in/", table)

    feeds_df = create_local_df(spark, [(table, "in/", None, False)], schema)
    job = FileIngest(
        read_object_stream(spark, store.root),
        feeds_df,
        store,
        warehouse,
        str(tmp_path / "job"),
    )
    for i in (1, 2):
        landing.put(
            f"in/sp ace/{i}.json", {"record_id": i, "title": "streamed", f"new_{i}": 1}
        )
        job.catch_up()
    rows = (
        warehouse.read(table).select("record_id", "extra", "title", "new_2").collect()
    )
    assert_same_rows(
        rows,
        [
            ("first", True, None, None),
            ("1", None, "streamed", None),
            ("2", None, "streamed", 1),
        ],
    )


def test_micro_batch_does_not_shuffle_body_column(spark, odd_dir):
    workspace = Workspace(spark, odd_dir)
    job = FileIngest(
        workspace.snapshot.objects,
        workspace.snapshot.feeds,
        workspace.snapshot.store,
        workspace.warehouse,
        workspace.folder("job"),
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}), Scratch(
        spark
    ) as scratch:
        exchange_inputs = re.findall(
            r"Exchange\nInput.*", get_query_plan(job.new_files(job.changes, scratch))
        )
    assert exchange_inputs
    assert not any("body#" in columns for columns in exchange_inputs)
