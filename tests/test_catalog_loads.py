"""Tests for incremental loads of on-disk files into catalog tables. Generated records are synthetic."""

from __future__ import annotations

import json
from datetime import UTC, datetime

import pytest
from pyspark.errors import PythonException

from quayside import CatalogWarehouse, LoadError
from quayside.queries.catalog import ingest_files_to_catalog
from quayside.session import create_local_df
from tests.support.compare import assert_same_rows
from tests.support.rules import as_row, make_prefix_batch_id, filter_valid_records
from tests.support.snapshots import SnapshotBuilder, build_edge_case_snapshot
from tests.support.world import NOW, ReferenceModel


def get_number_at_path(value, *path: str) -> float | None:
    for name in path:
        value = value.get(name) if isinstance(value, dict) else None
    return float(value) if type(value) in (int, float) else None


def get_expected_rows_after_two_runs(reference: ReferenceModel):
    for feed in reference.feeds:
        files, loaded_uris = list(reference.files([feed])), set()
        for cutoff in (datetime(2025, 4, 7, tzinfo=UTC), NOW):
            listed = [file for file in files if file.last_modified < cutoff]
            records = [
                (file.uri, record)
                for file in listed
                if file.uri not in loaded_uris
                for record in file.records
            ]
            if not filter_valid_records([record for _, record in records]):
                continue
            batch_id = make_prefix_batch_id(feed.prefix, [file.key for file in listed])
            for uri, record in records:
                row = as_row(record)
                coords = [
                    get_number_at_path(record, "place", "geo", name)
                    for name in ("lat", "lon")
                ]
                ward = row["place"] and row["place"]["ward"]
                yield feed.table, batch_id, uri, row["record_id"], row[
                    "title"
                ], ward, *coords, row["_corrupt_record"]
                loaded_uris.add(uri)


def assert_incremental_loads_match_reference(spark, snapshot_dir: str) -> None:
    namespaces = spark.catalog.listDatabases()
    assert_same_rows(
        ingest_files_to_catalog(spark, snapshot_dir).collect(),
        get_expected_rows_after_two_runs(ReferenceModel(snapshot_dir)),
    )
    assert spark.catalog.listDatabases() == namespaces


def add_place_files(
    builder: SnapshotBuilder, feed_name: str, early_places: list, late_places: list
) -> None:
    builder.feed(f"lake.geo.{feed_name}", f"geo/{feed_name}/")
    for day, places in ((0, early_places), (35, late_places)):
        builder.land(
            f"geo/{feed_name}/{day}.json",
            "\n".join(json.dumps({"place": place}) for place in places),
            day,
        )


def test_incremental_load_of_sample_matches_reference(spark, sample_dir):
    assert_incremental_loads_match_reference(spark, sample_dir)


def test_incremental_load_handles_edge_cases_and_coordinate_schema_drift(
    spark, tmp_path
):
    builder = build_edge_case_snapshot()
    for row in builder.rows["landing_objects"]:
        row["object_key"] = row["object_key"].replace("//", "/")
    add_place_files(
        builder,
        "added",
        [{"ward": 1}],
        [{"ward": 2, "geo": {"lat": 1.5, "lon": 2}}, {"Geo": {"lat": 9}}],
    )
    add_place_files(
        builder,
        "Added",
        [{"geo": {"lat": 1}}],
        [{"geo": {"lat": 1.5}}, '{"geo": {"lat": 3}}'],
    )
    add_place_files(
        builder,
        "mixed",
        [{"geo": {"lat": "1.5", "lon": 2}}, {"geo": {"lat": 1.5}}],
        [{"geo": "none"}],
    )
    assert_incremental_loads_match_reference(
        spark, builder.write(tmp_path / "snapshot")
    )


def test_place_text_column_is_added_only_when_coordinates_require_it(
    spark, tmp_path, monkeypatch
):
    builder = SnapshotBuilder()
    feeds_with_place_text = set()
    original_append = CatalogWarehouse.append
    add_place_files(builder, "plain", [{"ward": 1}], [{"geo": {"lat": 1.5, "lon": 2}}])
    add_place_files(builder, "void", [{"geo": {"lat": None}}], [{"geo": {"lat": 1.5}}])
    add_place_files(builder, "text", [{"geo": "none"}], [{"geo": {"lon": 2.5}}])
    add_place_files(
        builder,
        "taken",
        [{"ward": 1}],
        [{"geo": {"lat": "1.5"}}, {"geo": {"lat": 2.5}}],
    )
    builder.land(
        "geo/taken/own.json",
        json.dumps({"place": {}, "place_text": '{"geo": {"lat": 9}}'}),
        0,
    )

    def spy_append(warehouse, rows, tables, n_rows):
        feeds_with_place_text.update(
            name.split("_")[-2]
            for name, schema in tables.items()
            if "place_text" in schema.names
        )
        original_append(warehouse, rows, tables, n_rows)

    monkeypatch.setattr(CatalogWarehouse, "append", spy_append)
    assert_incremental_loads_match_reference(
        spark, builder.write(tmp_path / "snapshot")
    )
    assert feeds_with_place_text == {"void", "text", "taken"}


@pytest.mark.parametrize("key", ["../outside.json", "in//a.json"])
def test_put_objects_rejects_invalid_object_key(spark, store, key):
    with pytest.raises(PythonException, match="can have the key"):
        store.put_objects(
            create_local_df(spark, [(key, b"{}")], "object_key string, body binary")
        )


def test_append_with_row_count_mismatch_leaves_table_unchanged(spark, tmp_path):
    table = "spark_catalog.miscounted.cases"
    warehouse = CatalogWarehouse(spark, root=str(tmp_path))
    wide_df = create_local_df(
        spark, [(table, 1, 2)], "target_table string, a bigint, b bigint"
    )

    def append(df, n_rows: int) -> None:
        warehouse.append(df, {table: df.drop("target_table").schema}, n_rows)

    with pytest.raises(LoadError):
        append(wide_df, 2)
    assert warehouse.schema(table) is None
    append(wide_df.drop("b"), 1)
    with pytest.raises(LoadError):
        append(wide_df, 2)
    assert_same_rows(spark.table(table).collect(), [(1,)])
    append(wide_df, 1)
    assert_same_rows(spark.table(table).collect(), [(1, None), (1, 2)])
