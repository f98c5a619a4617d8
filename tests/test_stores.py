"""Tests that file-backed and table-backed landing zone stores return the same results."""

from __future__ import annotations

from dataclasses import replace
from itertools import count
from threading import get_ident

import pytest

from quayside import FileStore, Snapshot
from quayside.operators.records import explode_records, read_records
from quayside.session import settings, create_local_df
from quayside.sinks.batches import read_and_split_files
from quayside.sources import file_store
from quayside.sources.file_store import s3_options
from tests.support.compare import assert_same_rows
from tests.support.plans import get_query_plan
from tests.support.rules import sha256
from tests.support.snapshots import SnapshotBuilder

OBJECT_BODIES = {
    "in/a.json": b"{}",
    "in/B.JSON": b"[]",
    "in/empty.json": b"",
    "in/_hidden.json": b"1",
    "in/.dir/dt=1/b[1]* %20+é.json": b"22",
    "in/notes.txt": b"text",
    "inbox/c.json": b"333",
}


@pytest.fixture(params=["files", "rows", "rows, too many to broadcast"])
def any_store(request, spark, tmp_path, landing, store):
    builder = SnapshotBuilder()
    for key, body in OBJECT_BODIES.items():
        landing.put(key, body)
        builder.land(key, body)
    if request.param == "files":
        return store
    table_store = Snapshot(spark, builder.write(tmp_path / "snapshot")).store
    return (
        table_store
        if request.param == "rows"
        else replace(table_store, max_broadcast_bytes=0)
    )


def test_prefixes_are_matched_literally(spark, any_store):
    prefixes = ["//in/", "in", "in/.dir/dt=1/b[1]*", "in/*", "IN/", "/"]
    listing_df = any_store.list_files(
        create_local_df(spark, [(prefix,) for prefix in prefixes], "prefix string")
    )
    assert_same_rows(
        listing_df.select("prefix", "object_key", "size_bytes").collect(),
        [
            (prefix, key, len(body))
            for prefix in prefixes
            for key, body in OBJECT_BODIES.items()
            if key.startswith(prefix.lstrip("/")) and key != "in/notes.txt"
        ],
    )


def test_returns_object_sizes_checksums_and_bodies(spark, any_store):
    declared = [
        ("in/a.json", 2),
        ("in/a.json", 2),
        ("in/empty.json", 0),
        ("in/gone.json", 1),
    ]
    declared = create_local_df(spark, declared, "object_key string, size_bytes bigint")
    inspected_df = any_store.inspect(declared).join(declared, "object_key", "left_semi")
    assert_same_rows(
        inspected_df.select("object_key", "actual_size", "actual_sha256").collect(),
        [("in/a.json", 2, sha256(b"{}")), ("in/empty.json", 0, sha256(b""))],
    )
    keys_df = create_local_df(
        spark, [(key,) for key in OBJECT_BODIES], "object_key string"
    )
    assert (
        dict(any_store.with_bodies(keys_df).select("object_key", "body").collect())
        == OBJECT_BODIES
    )


def test_inspect_skips_checksum_on_size_mismatch(spark, any_store):
    row = any_store.inspect(
        create_local_df(
            spark, [("in/a.json", 3)], "object_key string, size_bytes bigint"
        )
    ).first()
    assert (row.actual_size, row.actual_sha256) == (2, None)


def test_invalid_keys_and_path_traversal_are_treated_as_missing(spark, landing, store):
    landing.put("../outside.json", "{}")
    landing.put("in/a.json", "{}")
    keys = [
        "../outside.json",
        "in//a.json",
        "./in/a.json",
        "in/a.json/b.json",
        "\0.json",
        "x" * 300,
        "x/" * 5000,
    ]
    declared_df = create_local_df(
        spark, [(key, 2) for key in keys], "object_key string, size_bytes bigint"
    )
    assert store.inspect(declared_df).isEmpty()
    assert store.list_files(
        create_local_df(spark, [("../",)], "prefix string")
    ).isEmpty()


@pytest.mark.parametrize("part_bytes", [1, 2, 7, 16, 1000])
def test_splitting_file_into_partitions_preserves_records(spark, landing, part_bytes):
    # Synthetic input: only the leading U+FEFF is a byte order mark, so the second one makes its line corrupt.
    body = '﻿{"a": "é"}\r\n﻿{}\n\n{"b": 2}\r[{"c": 3}]\nlast'.encode() + b"\xff"
    keys = ["_in/dt=1/a b+[1]{*}%20é\\.json", "12:30.json", "_hidden.json"]
    rows = [
        (key, landing.put(key, body)["size_bytes"], multiline)
        for key in keys
        for multiline in (False, True)
    ]
    files_df = create_local_df(
        spark, rows, "object_key string, size_bytes bigint, multiline boolean"
    )
    store = FileStore(str(landing.root), split_above_bytes=0)
    unsplit_rows = (
        read_records(store.with_bodies(files_df))
        .select("object_key", "record")
        .collect()
    )
    assert len(unsplit_rows) == 12
    with settings(spark, {"spark.sql.files.maxPartitionBytes": str(part_bytes)}):
        assert_same_rows(
            explode_records(read_and_split_files(files_df, store))
            .select("object_key", "record")
            .collect(),
            unsplit_rows,
        )
    assert "Arrow" not in get_query_plan(store.by_size(files_df)[1])


def test_s3_client_options_are_read_from_session_config(spark):
    # Dummy values: neither the hosts nor the access key exist.
    s3a_conf = {
        "fs.s3a.endpoint": "any.invalid",
        "fs.s3a.bucket.zone.endpoint": "own.invalid",
        "fs.s3a.access.key": "made-up",
    }
    with settings(spark, s3a_conf):
        options = s3_options(spark, "zone")
    assert options == {
        "endpoint_override": "own.invalid",
        "access_key": "made-up",
        "scheme": "https",
    }


@pytest.mark.parametrize(("seconds_per_call", "n_alone"), [(0.00001, 200), (0.02, 3)])
def test_worker_threads_are_used_only_for_slow_stores(
    monkeypatch, seconds_per_call, n_alone
):
    clock = count(step=seconds_per_call)
    monkeypatch.setattr(file_store, "perf_counter", lambda: next(clock))
    items, thread_ids = zip(
        *file_store._map_concurrently(
            lambda item: (item, get_ident()), iter(range(200))
        )
    )
    assert items == tuple(range(200))
    assert thread_ids.count(get_ident()) == n_alone
