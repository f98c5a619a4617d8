"""Tests for individual loads of on-disk files, as run by a scheduler. The corrupt files are synthetic."""

from __future__ import annotations

import json
import logging
from datetime import UTC, datetime
from uuid import uuid4

import pytest

from quayside import (
    CatalogWarehouse,
    FileStore,
    IncompatibleSchema,
    Loader,
    LoadError,
    LoadResult,
    SourceNotFound,
    ingest,
    ingest_manifest,
    ingest_prefix,
)
from quayside.__main__ import main
from quayside.plans.repairs import reload_overwritten_files, repair_incomplete_files
from quayside.schemas import CORE_FIELDS, LOADER_COLUMNS
from quayside.scratch import shared_root
from quayside.session import create_local_df
from quayside.sinks.manifests import build_manifests
from tests.support.compare import assert_same_rows
from tests.support.rules import make_prefix_batch_id

TABLE = "lake.bronze.cases"


def test_prefix_load_ingests_each_file_once(landing, store, warehouse, caplog):
    keys = ["in/a.json", "in/deep/sp ace+[1]%20é.JSON", "in/dt=1/_dir/c.json"]
    for i, key in enumerate(keys[:2]):
        landing.put(key, f'{{"id": {i}}}\nbad {i}\n')
    landing.put("in/notes.txt", "not listed")
    started_at = datetime.now(UTC)

    with caplog.at_level(logging.INFO, "quayside"):
        initial = ingest_prefix(store, warehouse, "/in", TABLE)
        rerun = ingest_prefix(store, warehouse, "/in", TABLE)
    assert initial == LoadResult(
        "LOADED", TABLE, make_prefix_batch_id("/in", keys[:2]), 2, 4, 4
    )
    assert rerun == LoadResult("NO_NEW_FILES", TABLE, initial.batch_id, 0, 0, 0)
    assert caplog.messages == [
        f"batch_complete batch_id={initial.batch_id} source_files=2 source_rows=4 written_rows=4 target={TABLE}"
    ]

    landing.put(keys[0], {"id": "changed, and so skipped"})
    landing.put(keys[2], {"id": 2, "fresh": {"a": [1]}})
    incremental = ingest_prefix(store, warehouse, "/in", TABLE)
    assert incremental == LoadResult(
        "LOADED", TABLE, make_prefix_batch_id("/in", keys), 1, 1, 1
    )

    df = warehouse.read(TABLE)
    uris = [f"{landing.root}/{key}" for key in keys]
    assert_same_rows(
        df.drop("_ingested_at").collect(),
        [
            *((i, None, None, initial.batch_id, None, uris[i]) for i in range(2)),
            *(
                (None, None, f"bad {i}", initial.batch_id, None, uris[i])
                for i in range(2)
            ),
            (2, ([1],), None, incremental.batch_id, None, uris[2]),
        ],
    )
    ingestion_times = {
        row[0].astimezone(UTC) for row in df.select("_ingested_at").collect()
    }
    assert len(ingestion_times) == 2
    assert (
        started_at <= min(ingestion_times) <= max(ingestion_times) <= datetime.now(UTC)
    )


def test_manifest_load_ingests_each_batch_id_once_and_shares_state_with_prefix_loads(
    landing, store, warehouse
):
    entry_a = landing.put("in/a.json", json.dumps([{"id": 1}, {"id": 2}], indent=2))
    entry_b = landing.put("in/b.json", {"id": 3})
    first, duplicate = (
        landing.manifest(f"m/{n}.json", [entry], batch_id=7)
        for n, entry in enumerate([entry_a, entry_b])
    )

    assert ingest_manifest(
        store, warehouse, first, TABLE, multiline=True
    ) == LoadResult("LOADED", TABLE, "7", 1, 2, 2)
    assert ingest_manifest(store, warehouse, duplicate, TABLE) == LoadResult(
        "ALREADY_LOADED", TABLE, "7", 1, 0, 0
    )
    assert ingest_prefix(store, warehouse, "in/", TABLE).source_files == 1
    assert_same_rows(
        warehouse.read(TABLE).select("id", "_manifest_key").collect(),
        [(1, first), (2, first), (3, None)],
    )


@pytest.mark.parametrize(
    ("change", "error", "code", "values"),
    [
        ({"key": "in/gone.json"}, FileNotFoundError, "MISSING_OBJECT", ""),
        ({"size_bytes": 1}, ValueError, "SIZE_MISMATCH", "expected 1 bytes, found 9"),
        (
            {"sha256": "f" * 64},
            ValueError,
            "SHA256_MISMATCH",
            "expected f{64}, found [0-9a-f]{64}",
        ),
    ],
)
def test_invalid_manifest_entry_rejects_entire_batch(
    landing, store, warehouse, change, error, code, values
):
    invalid_entry = landing.put("in/b.json", {"id": 2}) | change
    manifest = landing.manifest(
        "m.json", [landing.put("in/a.json", {"id": 1}), invalid_entry]
    )
    with pytest.raises(error, match=f"{code}: '{invalid_entry['key']}'.*{values}"):
        ingest_manifest(store, warehouse, manifest, TABLE)
    assert warehouse.schema(TABLE) is None


@pytest.mark.parametrize(
    ("arguments", "error", "code"),
    [
        ({"table": "a.b; DROP", "prefix": "in/"}, LoadError, "BAD_TABLE_NAME"),
        ({}, LoadError, "NO_SOURCE"),
        ({"prefix": "in/", "manifest_key": "m.json"}, LoadError, "BOTH_SOURCES"),
        ({"prefix": "elsewhere/"}, SourceNotFound, "NOT_FOUND"),
        ({"manifest_key": "m.json"}, SourceNotFound, "NOT_FOUND"),
        ({"prefix": "in/"}, LoadError, "NO_RECORDS"),
    ],
)
def test_rejected_load_writes_no_output(
    landing, store, warehouse, arguments, error, code
):
    landing.put("in/none.json", "[]")
    landing.put("in/junk.json", "<html>")
    with pytest.raises(error) as exc_info:
        ingest(Loader(store, warehouse), **arguments)
    assert exc_info.value.code == code
    assert not warehouse.root.exists()


def test_type_conflict_fails_in_strict_mode_and_falls_back_to_text_by_default(
    landing, store, warehouse
):
    landing.put("in/1.json", {"n": 1})
    ingest_prefix(store, warehouse, "in/", TABLE)
    schema_before = warehouse.schema(TABLE)

    landing.put("in/2.json", '{"n": 2}\n{"n": 2.5, "N": true}')
    with pytest.raises(IncompatibleSchema) as exc_info:
        ingest(Loader(store, warehouse, strict_types=True), TABLE, prefix="in/")
    assert exc_info.value.fields == ["n"]
    assert warehouse.schema(TABLE) == schema_before

    ingest_prefix(store, warehouse, "in/", TABLE)
    rows = warehouse.read(TABLE).select("n", "n_text", "N_2").collect()
    assert_same_rows(rows, [(1, None, None), (2, "2", None), (None, "2.5", True)])


def test_catalog_table_is_created_and_schema_evolves(spark, landing, store):
    table = f"spark_catalog.bronze_{uuid4().hex}.cases"
    warehouse = CatalogWarehouse(spark)
    for i, record in enumerate(
        [{"id": 1, "old": "x"}, {"id": "two", "ID": 2, "${env:HOME}": [1.5]}]
    ):
        landing.put(f"in/{i}.json", record)
        assert ingest_prefix(store, warehouse, "in/", table).written_rows == 1
    rows = (
        spark.table(table)
        .select("id", "old", "id_text", "ID_2", "${env:HOME}")
        .collect()
    )
    assert_same_rows(rows, [(1, "x", None, None, None), (None, None, "two", 2, [1.5])])


def test_catalog_table_adds_nested_fields_and_is_recovered_after_catalog_reset(
    spark, landing, store
):
    namespace = f"spark_catalog.bronze_{uuid4().hex}"
    table = f"{namespace}.cases"
    for i, record in enumerate([{"o": {"x": 1}}, {"o": {"x": 1, "y": 2}}]):
        landing.put(f"in/{i}.json", record)
        assert (
            ingest_prefix(store, CatalogWarehouse(spark), "in/", table).written_rows
            == 1
        )

    # Simulate a new process, which starts with an empty catalog.
    spark.sql(f"DROP TABLE {table}")
    assert (
        ingest_prefix(store, CatalogWarehouse(spark), "in/", table).outcome
        == "NO_NEW_FILES"
    )
    assert_same_rows(spark.table(table).select("o.*").collect(), [(1, None), (1, 2)])


def test_loads_large_files_and_long_paths_and_cleans_up_scratch_dirs(
    spark, landing, warehouse
):
    large_entry = landing.put(
        "in/large.json", "".join(f'{{"id": {i}}}\n' for i in range(1000)) + "bad"
    )
    long_path_entry = landing.put(f"in/{('d' * 219 + '/') * 5}a.json", {"id": 1000})
    store = FileStore(str(landing.root), split_above_bytes=1000)
    dirs_before = shared_root(spark).child_names()
    ingest_prefix(store, warehouse, "in/", TABLE)
    ingest_manifest(
        store,
        warehouse,
        landing.manifest("m.json", [large_entry, long_path_entry]),
        TABLE,
    )
    assert_same_rows(
        warehouse.read(TABLE).select("id").collect(),
        [(i,) for i in [*range(1001), None]] * 2,
    )
    assert shared_root(spark).child_names() == dirs_before


def test_loads_case_variants_of_reserved_names_and_oversized_values(
    landing, store, warehouse
):
    names = [
        variant
        for name in LOADER_COLUMNS.names
        for variant in (name.upper(), name.title())
    ]
    text, number = "x" * 25_000_000, "9" * 39
    lines = [
        json.dumps(dict.fromkeys(names, 1)),
        json.dumps({"scan": text, "who": "z"}),
        f'{{"huge": {number}}}',
    ]
    manifest = landing.manifest("m.json", [landing.put("in/a.json", "\n".join(lines))])
    ingest_prefix(store, warehouse, "in/", TABLE)
    ingest_manifest(store, warehouse, manifest, TABLE)

    sum_exprs = [
        " + ".join(
            sorted(
                set(warehouse.read(TABLE).columns)
                - {*LOADER_COLUMNS.names, "scan", "who", "huge"}
            )
        )
    ]
    rows = (
        warehouse.read(TABLE)
        .selectExpr(*sum_exprs, "length(scan)", "who", "huge", "_corrupt_record")
        .collect()
    )
    expected = [
        (10, None, None, None, None),
        (None, len(text), "z", None, None),
        (None, None, None, number, None),
    ]
    assert_same_rows(rows, expected * 2)


def test_document_exceeding_variant_size_limit_loads_without_data_loss(
    landing, store, warehouse
):
    landing.put(
        "in/a.json",
        {"id": 1, "data": [{"page": "x" * 1_000_000}] * 140 + [{"last": True}]},
    )
    ingest_prefix(store, warehouse, "in/", TABLE, multiline=True)
    result_df = warehouse.read(TABLE).selectExpr(
        "id", "size(data)", "length(data[139].page)", "data[140].last"
    )
    assert tuple(result_df.first()) == (1, 141, 1_000_000, True)


def test_repair_restores_only_missing_records_when_ids_are_duplicated(
    spark, landing, store, warehouse
):
    feeds_df = create_local_df(
        spark,
        [(TABLE, "in/", False)],
        "target_table string, prefix string, multiline boolean",
    )
    landing.put("in/a.json", [{"record_id": 1, "note": note} for note in "abbc"])
    ingest(Loader(store, warehouse, CORE_FIELDS), TABLE, prefix="in/")
    warehouse.rewrite([TABLE], lambda df: df.filter("note != 'b'"))
    repair_incomplete_files(store.feed_files(feeds_df), store, warehouse)
    assert sorted(row.note for row in warehouse.read(TABLE).collect()) == list("abbc")


def test_loads_generated_manifest_and_reloads_overwritten_files(
    spark, landing, store, warehouse
):
    feeds_df = create_local_df(
        spark,
        [(TABLE, "in/", False)],
        "target_table string, prefix string, multiline boolean",
    )
    for name in "ab":
        landing.put(f"in/{name}.json", {"name": name})
    manifests_df = build_manifests(store.with_bodies(store.feed_files(feeds_df)))
    assert [store.put_manifests(manifests_df) for _ in range(2)] == [1, 0]
    assert (
        ingest_manifest(
            store, warehouse, "manifests/in/part-00000.json", TABLE
        ).written_rows
        == 2
    )

    landing.put("in/b.json", {"name": "b", "revised": True})
    reload_overwritten_files(store.feed_files(feeds_df), store, warehouse)
    rows = warehouse.read(TABLE).select("name", "revised", "_batch_id").collect()
    assert_same_rows(rows, [("a", None, "in/#0"), ("b", True, "reload")])


def test_command_line(spark, landing, warehouse, capsys, monkeypatch):
    monkeypatch.setattr("quayside.__main__.build_session", lambda: spark)
    landing.put("in/a.json", {"id": 1})
    target_args = ["--table", TABLE, "--warehouse", warehouse.root.uri]

    for extra_args, should_exist in [(["--dry-run"], False), ([], True)]:
        assert (
            main([str(landing.root), "prefix", "in/", *target_args, *extra_args]) == 0
        )
        assert json.loads(capsys.readouterr().out)["written_rows"] == 1
        assert (warehouse.schema(TABLE) is not None) == should_exist

    assert main([str(landing.root), "manifest", "in/a.json", *target_args]) == 1
    assert capsys.readouterr().err.startswith("NOT_COMPLETE")
