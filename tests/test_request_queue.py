"""Tests that loading a whole request queue at once is equivalent to running the requests sequentially."""

from __future__ import annotations

import random
from dataclasses import replace

import pytest
from pyspark import TaskContext

from quayside import Loader, Snapshot
from quayside.operators import joins, prefixes
from quayside.operators.requests import build_prefix_requests, build_queued_requests
from quayside.plans import appends
from quayside.plans.drills import run_with_restarts
from quayside.plans.resolution import RequestQueue, Resolver
from quayside.reports.loads import summarize_stored_batches
from quayside.schemas import BRONZE_SCHEMA, CORE_FIELDS, LOADER_COLUMNS
from quayside.scratch import Scratch
from quayside.session import create_local_df
from tests.support import expected
from tests.support.compare import assert_same_rows
from tests.support.snapshots import LINES, SnapshotBuilder
from tests.support.world import ReferenceModel

# Synthetic files: parseable as both JSON Lines and multiline JSON, as only one, as neither, and with no records.
FILE_BODIES = [
    '{"record_id": 1}',
    '{\n"record_id": 2\n}',
    'junk\n{"record_id": 3}',
    "junk",
    "[]",
]
TABLES = [f"lake.raw.t{i}" for i in range(8)]


def build_overlapping_request_queue(seed: int) -> SnapshotBuilder:
    """Build a queue over a few files with many overlapping prefixes, manifests and batch IDs, so that runs interact."""
    rng = random.Random(seed)
    builder = SnapshotBuilder()
    keys = [f"in/{i:05b}.json" for i in range(32)]
    for key in keys:
        builder.land(key, rng.choice(FILE_BODIES), rng.randrange(8))
    for i in range(12):
        entries = [builder.entry(key) for key in rng.sample(keys, 2)]
        builder.manifest(
            f"m/{i}.json", entries, rng.randrange(8), batch_id=f"id-{i % 5}"
        )
    for _ in range(600):
        if rng.random() < 0.25:
            source = {"manifest_key": f"m/{rng.randrange(13)}.json"}
        else:
            source = {"prefix": rng.choice(keys)[: rng.randrange(5, 9)]}
        builder.request(
            rng.randrange(10),
            rng.choice(TABLES),
            multiline=rng.random() < 0.4,
            **source,
        )
    return builder


@pytest.mark.parametrize(("seed", "as_if_huge"), [(1, False), (2, True)])
def test_outcomes_rows_and_audit_log_match_sequential_run(
    spark, tmp_path, warehouse, monkeypatch, seed, as_if_huge
):
    if as_if_huge:
        monkeypatch.setattr(joins, "_ROW_OVERHEAD_BYTES", joins.MAX_BROADCAST_BYTES)
        monkeypatch.setattr(prefixes, "MAX_JOINED_KEY_BYTES", 0)
    snapshot_dir = build_overlapping_request_queue(seed).write(tmp_path / "snapshot")
    snapshot = Snapshot(spark, snapshot_dir)
    model = ReferenceModel(snapshot_dir)
    loader = Loader(
        snapshot.store, warehouse, CORE_FIELDS, audit_log=str(tmp_path / "log")
    )

    outcomes_df = loader.run(build_queued_requests(snapshot.load_requests))
    sequential_outcomes = list(expected.run_load_requests(model))
    audit_columns = ["batch_id", "source_files", "written_rows"]
    assert_same_rows(
        outcomes_df.select("request_id", "outcome", *audit_columns).collect(),
        sequential_outcomes,
    )
    assert len({outcome for _, outcome, *_ in sequential_outcomes}) == 6

    columns = [
        "target_table",
        "record_id",
        "_corrupt_record",
        "_batch_id",
        "_manifest_key",
        "_source_file",
    ]
    stored_df = warehouse.read_stacked(TABLES, BRONZE_SCHEMA).select(*columns)
    assert_same_rows(
        stored_df.collect(), [[row[name] for name in columns] for row in model.appended]
    )

    expected_loads = [
        audit_values
        for _, outcome, *audit_values in sequential_outcomes
        if outcome == "LOADED"
    ]
    assert_same_rows(
        loader.logged_loads().select(*audit_columns).collect(), expected_loads
    )


def test_duplicate_request_without_turn_column_loads_once(spark, odd_dir, warehouse):
    requests_df = create_local_df(
        spark, [(LINES, "in/done/")] * 2, "target_table string, prefix string"
    )
    outcomes_df = Loader(Snapshot(spark, odd_dir).store, warehouse).run(requests_df)
    assert sorted(row.outcome for row in outcomes_df.collect()) == [
        "LOADED",
        "NO_NEW_FILES",
    ]
    assert warehouse.read(LINES).count() == 2


def test_task_retries_do_not_duplicate_rows(spark, odd_dir, warehouse):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    snapshot = Snapshot(spark, odd_dir)
    objects_df, requests_df = (
        df.mapInArrow(fail_on_first_attempt, df.schema)
        for df in (snapshot.objects, build_prefix_requests(snapshot.feeds))
    )
    Loader(replace(snapshot.store, objects=objects_df), warehouse).run(requests_df)
    stored_df = summarize_stored_batches(
        warehouse.read_stacked(warehouse.written_tables(), LOADER_COLUMNS)
    )
    assert_same_rows(
        stored_df.drop("_manifest_key", "n_appends").collect(),
        expected.append_batch(ReferenceModel(odd_dir)),
    )


def test_write_failure_does_not_block_loads_or_audit_entries_for_other_tables(
    spark, tmp_path, odd_dir, warehouse, monkeypatch
):
    original_append = warehouse.append

    def append_or_fail(df, tables, n_rows):
        if LINES in tables:
            raise OSError("disk full")
        original_append(df, tables, n_rows)

    monkeypatch.setattr(warehouse, "append", append_or_fail)
    snapshot = Snapshot(spark, odd_dir)
    loader = Loader(snapshot.store, warehouse, audit_log=str(tmp_path / "log"))
    with pytest.raises(OSError, match="disk full"):
        loader.run(build_prefix_requests(snapshot.feeds))

    other_tables = sorted(
        {table for table, *_ in expected.append_batch(ReferenceModel(odd_dir))}
        - {LINES}
    )
    assert warehouse.written_tables() == other_tables
    assert (
        sorted(row.target_table for row in loader.logged_loads().collect())
        == other_tables
    )


@pytest.mark.parametrize("strict", [False, True])
def test_schema_and_rejections_match_separate_runs(
    spark, landing, store, warehouse, strict
):
    records = {"a/1": {"n": 1}, "a/2": {"n": "x", "extra": 1}, "b/3": {"extra": [1]}}
    entries = {
        key: landing.put(f"in/{key}.json", record) for key, record in records.items()
    }
    first, second = (
        landing.manifest(f"m/{key}.json", [entries[key]], batch_id="same")
        for key in ("a/2", "b/3")
    )
    sources = [("in/a/1", None), (None, first), (None, second), ("in/", None)]
    request_schema = "target_table string, turn int, prefix string, manifest_key string"
    loader = Loader(store, warehouse, strict_types=strict, batches_per_append=2)

    def run_requests(table: str, positions: list[int]) -> list[tuple]:
        requests_df = create_local_df(
            spark, [(table, pos, *sources[pos]) for pos in positions], request_schema
        )
        return sorted(
            loader.run(requests_df)
            .select("turn", "outcome", "clashes", "source_files", "written_rows")
            .collect()
        )

    outcomes = run_requests(TABLES[0], [0, 1, 2, 3])
    assert outcomes == [
        outcome for pos in range(4) for outcome in run_requests(TABLES[1], [pos])
    ]
    assert warehouse.schema(TABLES[0]) == warehouse.schema(TABLES[1])
    assert [outcome.clashes for outcome in outcomes] == (
        [None, ["n"], None, ["extra", "n"]] if strict else [None] * 4
    )


def test_requests_for_same_prefix_share_one_listing(spark, tmp_path, warehouse):
    builder = SnapshotBuilder()
    for i in range(50):
        builder.land(f"in/{i}.json", FILE_BODIES[i % len(FILE_BODIES)], 7 * i)
    for i in range(1000):
        builder.request(i // 3, TABLES[0], prefix="in/")
    snapshot_dir = builder.write(tmp_path / "snapshot")
    snapshot = Snapshot(spark, snapshot_dir)
    requests_df = build_queued_requests(snapshot.load_requests)

    with Scratch(spark) as scratch:
        resolution = Resolver(snapshot.store, warehouse.lineage([]), scratch).resolve(
            RequestQueue.of(requests_df, scratch)
        )
        assert resolution.members.count() == 48
    outcomes_df = Loader(snapshot.store, warehouse).run(requests_df)
    actual_df = outcomes_df.select(
        "request_id", "outcome", "batch_id", "source_files", "written_rows"
    )
    assert_same_rows(
        actual_df.collect(), expected.run_load_requests(ReferenceModel(snapshot_dir))
    )


def test_later_request_with_earlier_as_of_sees_fewer_files(spark, tmp_path, warehouse):
    builder = SnapshotBuilder()
    for hour, body in enumerate(["junk", "[]", "{}"]):
        builder.land(f"in/{hour}.json", body, hour)
    for hour in (1, 0, 2, 1, 0):
        builder.request(hour, TABLES[0], prefix="in/")
    snapshot = Snapshot(spark, builder.write(tmp_path / "snapshot"))
    requests_df = snapshot.load_requests.selectExpr(
        "*", "request_id AS turn", "requested_at AS as_of"
    )
    outcomes_df = (
        Loader(snapshot.store, warehouse)
        .run(requests_df)
        .orderBy("turn")
        .select("outcome", "source_files")
    )
    expected_rows = [
        ("NO_RECORDS", 2),
        ("NO_RECORDS", 1),
        ("LOADED", 3),
        ("NO_RECORDS", 1),
        ("NO_NEW_FILES", 0),
    ]
    assert list(map(tuple, outcomes_df.collect())) == expected_rows


def test_restart_between_batches_preserves_committed_batch(
    spark, landing, store, warehouse
):
    manifest_keys = [
        landing.manifest(f"m/{n}.json", [landing.put(f"in/{n}.json", {"id": n})])
        for n in range(3)
    ]
    rows = [(TABLES[0], pos, key) for pos, key in enumerate(manifest_keys)]
    requests_df = create_local_df(
        spark, rows, "target_table string, turn int, manifest_key string"
    )
    outcomes_df = run_with_restarts(Loader(store, warehouse), requests_df).orderBy(
        "turn"
    )
    assert [row.outcome for row in outcomes_df.collect()] == [
        "ALREADY_LOADED",
        "LOADED",
        "LOADED",
    ]
    assert sorted(row.id for row in warehouse.read(TABLES[0]).collect()) == [0, 1, 2]


def build_single_table_queue(spark, snapshot_dir, records: list[str]) -> Snapshot:
    """Build a snapshot of a single-table request queue, with one manifest and one file per synthetic record."""
    builder = SnapshotBuilder()
    for i, record in enumerate(records):
        builder.land(f"in/{i}.json", record)
        builder.manifest(
            f"m/{i}.json", [builder.entry(f"in/{i}.json")], batch_id=f"id-{i}"
        )
        builder.request(i + 1, LINES, manifest_key=f"m/{i}.json")
    return Snapshot(spark, builder.write(snapshot_dir))


def test_restarted_queue_collects_at_most_one_page_at_a_time(
    spark, tmp_path, warehouse, monkeypatch
):
    snapshot = build_single_table_queue(
        spark, tmp_path / "snapshot", ['{"record_id": 1}'] * 40
    )
    dataframe_cls = type(snapshot.feeds)
    row_counts = []
    original_collect = dataframe_cls.collect

    def spy_collect(df):
        row_counts.append(len(rows := original_collect(df)))
        return rows

    monkeypatch.setattr(appends, "APPENDS_PER_PAGE", 5, raising=False)
    monkeypatch.setattr(dataframe_cls, "collect", spy_collect)
    run_with_restarts(
        Loader(snapshot.store, warehouse), build_queued_requests(snapshot.load_requests)
    )
    assert max(row_counts) <= 5
    assert warehouse.read(LINES).count() == 40


def test_appends_preserve_order_and_schemas_across_pages(
    spark, tmp_path, warehouse, monkeypatch
):
    records = [
        '{"a": 1}',
        '{"a": 2}',
        '{"a": "x"}',
        '{"a": "y"}',
        '{"b": 3}',
        '{"a": 4}',
        '{"c": 5}',
        '{"a": "z"}',
    ]
    snapshot = build_single_table_queue(spark, tmp_path / "snapshot", records)
    columns = []
    original_append = warehouse.append

    def spy_append(df, tables, n_rows):
        columns.append("".join(tables[LINES].names[: -len(LOADER_COLUMNS)]))
        original_append(df, tables, n_rows)

    monkeypatch.setattr(appends, "APPENDS_PER_PAGE", 2)
    monkeypatch.setattr(warehouse, "append", spy_append)
    loader = Loader(snapshot.store, warehouse, strict_types=True, batches_per_append=1)
    loader.run(build_queued_requests(snapshot.load_requests))
    assert columns == ["a", "a", "ab", "ab", "abc"]
    assert_same_rows(
        warehouse.read(LINES).select("_batch_id").collect(),
        [(f"id-{n}",) for n in (0, 1, 4, 5, 6)],
    )
