"""Tests for repairs, compaction and refined tables. The malformed JSON is synthetic."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from quayside import FolderWarehouse, Snapshot
from quayside.functions.json_repair import recover_objects
from quayside.plans import repairs
from quayside.plans.compaction import compact_tables
from quayside.plans.refining import CurrentRecords
from quayside.queries import maintenance
from quayside.reports.loads import batch_layout
from quayside.schemas import BRONZE_SCHEMA
from quayside.sinks.json_lines import DailyBundles
from tests.support.compare import assert_same_rows
from tests.support.rules import RESERVED_COLUMNS, RAW_ZONE_URI
from tests.support.snapshots import LINES, SnapshotBuilder
from tests.support.world import ReferenceModel, group_by


@pytest.fixture
def snapshot(spark, odd_dir) -> Snapshot:
    return Snapshot(spark, odd_dir)


@pytest.mark.parametrize(
    "repair",
    [
        repairs.reload_overwritten_files,
        repairs.repair_incomplete_files,
        lambda files, store, warehouse: repairs.rollback_raced_appends(
            warehouse, [LINES]
        ),
    ],
)
def test_repair_is_idempotent(spark, tmp_path, snapshot, repair):
    files_after_run = []
    for _ in range(2):
        repair(
            snapshot.files(),
            snapshot.store,
            FolderWarehouse(spark, str(tmp_path), snapshot.bronze_rows),
        )
        files_after_run.append(set(tmp_path.rglob("*.parquet")))
    assert files_after_run[0]
    assert files_after_run[0] == files_after_run[1]


def test_compaction_preserves_rows_and_splits_only_oversized_batches(spark, tmp_path):
    builder = SnapshotBuilder()
    for i in range(6000):
        table = f"lake.raw.t{i % 2}"
        if i % 3 == 0:
            builder.row(table, "copies.json", "hot", 1, record_id=0)
        else:
            builder.row(
                table, f"{i % 500}.json", f"small-{i % 100}", 1, record_id=i // 4
            )
    bronze_df = Snapshot(spark, builder.write(tmp_path / "snapshot")).bronze_rows
    warehouse = FolderWarehouse(spark, str(tmp_path / "tables"), bronze_df)

    target_file_bytes = (tmp_path / "snapshot/bronze_rows.parquet").stat().st_size // 12
    compact_tables(warehouse, warehouse.adopted_tables, target_file_bytes)
    compacted_df = warehouse.without_adopted().read_stacked(
        warehouse.adopted_tables, BRONZE_SCHEMA
    )
    assert_same_rows(compacted_df.collect(), bronze_df.collect())
    assert 10 <= len(compacted_df.inputFiles()) <= 16
    assert {
        row["_batch_id"]
        for row in batch_layout(compacted_df).collect()
        if row.n_data_files > 1
    } == {"hot"}


def test_compaction_preserves_batch_control_totals(spark, data_dir):
    expected_rows = []
    for table, table_rows in ReferenceModel(data_dir).tables.items():
        for batch_id, rows in group_by(
            table_rows, lambda row: row["_batch_id"]
        ).items():
            column_values = {
                name: [row[name] for row in rows if row[name] is not None]
                for name in rows[0]
            }
            counts = (
                len(rows),
                len(set(column_values["_source_file"])),
                len(column_values["_corrupt_record"]),
            )
            total_amount = (
                sum(column_values["amount"]) if column_values["amount"] else None
            )
            expected_rows.append(
                (
                    table,
                    batch_id,
                    *counts,
                    total_amount,
                    min(column_values["_ingested_at"]),
                    1,
                )
            )
    assert_same_rows(
        maintenance.compact_bronze_tables(spark, data_dir).collect(), expected_rows
    )


def test_bundles_preserve_all_records_and_fields(spark, tmp_path, odd_dir, snapshot):
    DailyBundles(spark, str(tmp_path / "bundles")).write(snapshot.files())
    lines = [
        line
        for file in tmp_path.rglob("part-*")
        for line in file.read_bytes().splitlines()
    ]
    expected_records = [
        (
            {"_corrupt_record": record, "_source_file": file.uri}
            if isinstance(record, str)
            else {
                name: value
                for name, value in record.items()
                if name not in RESERVED_COLUMNS
            }
            | {"_source_file": file.uri}
        )
        for file in ReferenceModel(odd_dir).files()
        for record in file.records
    ]
    to_canonical_json = json.JSONEncoder(sort_keys=True).encode
    assert_same_rows(
        [to_canonical_json(json.loads(line)) for line in lines],
        map(to_canonical_json, expected_records),
    )


def test_current_records_merge_is_order_independent_and_idempotent(snapshot, warehouse):
    bronze_df = snapshot.bronze_rows
    bulk, incremental = (
        CurrentRecords(warehouse, f"lake.silver.{name}")
        for name in ("at_once", "piecemeal")
    )
    bulk.merge(bronze_df)
    for bucket in (2, 0, 1, 0):
        incremental.merge(
            bronze_df.filter(pmod(F.hash("_batch_id", "amount"), lit(3)) == bucket)
        )
    assert_same_rows(incremental.read().collect(), bulk.read().collect())


@pytest.mark.parametrize(
    ("text", "objects"),
    [
        ('{"a": 1, "b": "cu', [({"a": 1}, False)]),
        ('{"a": "whole", "b": 12', [({"a": "whole"}, False)]),
        ('[{"a": 1},\n {"a": 2, "b": {"c": ', [({"a": 1}, True), ({"a": 2}, False)]),
        ("{a: 1, 'b': 'x',}", [({"a": 1, "b": "x"}, True)]),
        ('{"a": "say "hi" now", "b": NaN}', [({"a": 'say "hi" now', "b": None}, True)]),
        ("<html>{}</html>", []),
    ],
)
def test_recovers_objects_from_malformed_json(text, objects):
    assert list(recover_objects(text)) == objects


def test_recovery_of_truncated_json_returns_only_original_values():
    record = {
        "record_id": 1234,
        "title": 'a "b", "c": "d"}',
        "amount": -12.5e3,
        "topics": ["x"],
        "place": {"ward": 17},
    }
    text = json.dumps([record, record])
    recovered = [list(recover_objects(text[:length])) for length in range(len(text))]
    assert all(
        fields.items() <= record.items()
        for objects in recovered
        for fields, _ in objects
    )
    assert recovered[-1] == [(record, True)] * 2


def test_salvaged_records_keep_their_lineage(spark, odd_dir):
    salvaged_df = maintenance.salvage_corrupt_records(spark, odd_dir)
    columns = [
        "target_table",
        "record_id",
        "status",
        "title",
        "is_complete",
        "_batch_id",
        "_source_file",
    ]
    assert_same_rows(
        salvaged_df.select(*columns).collect(),
        [
            (
                LINES,
                60,
                "open",
                None,
                False,
                "before",
                f"{RAW_ZONE_URI}in/lines/gone.json",
            )
        ],
    )
