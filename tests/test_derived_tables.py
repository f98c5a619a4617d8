"""Tests for persisted silver and flattened tables. All records, including malformed timestamps, are synthetic."""

from __future__ import annotations

import json
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql.types import AtomicType

from quayside import Snapshot
from quayside.plans.flattening import read_array_values, flatten_files
from quayside.plans.silver import promote_rows
from quayside.schemas import CORE_FIELDS, LINEAGE_SCHEMA
from tests.support import expected
from tests.support.compare import assert_same_rows
from tests.support.snapshots import SnapshotBuilder
from tests.support.world import ReferenceModel

TABLE = "lake.raw.cases"
VALID_TIMESTAMPS = {
    " 2024-02-29T23:59:59Z  ": "2024-02-29 23:59:59",
    "2025-03-01T00:00:00-18:00": "2025-03-01 18:00:00",
    "2025-03-01T00:00:00+05:45": "2025-02-28 18:15:00",
    "2999-12-31T23:59:59-00:00": "2999-12-31 23:59:59",
    "01/02/2025 03:04": "2025-01-31 20:04:00",
    "01/01/1900 00:00": "1899-12-31 17:00:00",
}
INVALID_TIMESTAMPS = [
    *(
        None,
        "",
        "2025-03-01",
        "2025-03-01T00:00:00",
        "2025-03-01T00:00:00z",
        "2025-03-01T00:00:00.5Z",
    ),
    *(
        "2025-02-29T00:00:00Z",
        "2025-03-01T24:00:00Z",
        "2025-03-01T00:00:60Z",
        "1899-12-31T23:59:59Z",
    ),
    *(
        "2025-03-01T00:00:00+18:01",
        "2025-03-01T00:00:00+01:60",
        "2025-03-01T00:00:00Z\n",
        "\t01/02/2025 03:04",
    ),
    *(
        "1/2/2025 03:04",
        "31/04/2025 03:04",
        "01/13/2025 03:04",
        "01/02/3000 03:04",
        "０1/02/2025 03:04",
    ),
]
NESTED_RECORDS = [
    {
        "id": 1,
        "o": {"p": {"tags": ["a", None, ""]}, "n": 2},
        "grid": [[1, 2.5], None, [], [None, 3]],
    },
    {
        "id": 2,
        "parts": [
            {"name": "x", "Name": True, "in": [{"in": [{"in": [{"in": [{"n": 7}]}]}]}]},
            None,
            {},
        ],
    },
    {
        "mixed": [1, "1", {"b": [1], "a": None}, [2], False],
        "either": [1],
        "huge": [10**40, 1],
        "_batch_id": [1],
    },
    {
        "either": {"list": [1]},
        "records": [{"record_no": 5, "position_1": 6, "": "e", "a.b": "f", "a b": "g"}],
    },
    {
        "": ["nameless"],
        "text_value": ["t"],
        "hollow": [{}],
        "void": [None],
        "../é`": [1],
    },
]


def test_promote_rows_writes_silver_and_reject_tables(spark, tmp_path):
    builder = SnapshotBuilder()
    for text in [*VALID_TIMESTAMPS, *INVALID_TIMESTAMPS]:
        builder.row(
            TABLE,
            "a.json",
            "b",
            0,
            record_id=1,
            updated_at=text,
            status=" OPÉN\t ",
            unit_code="  ",
        )
    for _ in range(2):
        builder.row(TABLE, "a.json", "b", 0, unit_code=" uß1")
    builder.row(TABLE, "a.json", "b", 0, _corrupt_record="{")
    bronze_df = Snapshot(spark, builder.write(tmp_path / "snapshot")).bronze_rows

    promote_rows(bronze_df, str(tmp_path / "silver"), str(tmp_path / "rejects"))

    silver_df, rejects_df = (
        spark.read.parquet(str(tmp_path / name)) for name in ("silver", "rejects")
    )
    assert set(silver_df.columns) == {
        "target_table",
        "changed_at",
        *CORE_FIELDS.names,
        *LINEAGE_SCHEMA.names,
    }
    assert_same_rows(
        silver_df.selectExpr(
            "updated_at", "unix_seconds(changed_at)", "status", "unit_code"
        ).collect(),
        [
            (
                text,
                int(datetime.fromisoformat(utc).replace(tzinfo=UTC).timestamp()),
                "opÉn\t",
                None,
            )
            for text, utc in VALID_TIMESTAMPS.items()
        ],
    )
    reasons_df = rejects_df.select(
        "reject_reason",
        "unit_code",
        "original.unit_code",
        "original.updated_at",
        "_batch_id",
    )
    assert_same_rows(
        reasons_df.collect(),
        [("NO_TIME", None, "  ", text, "b") for text in INVALID_TIMESTAMPS]
        + [("NO_ID", "Uß1", " uß1", None, "b")] * 2,
    )


def test_flattened_tables_preserve_array_elements_and_join_to_parents(spark, tmp_path):
    builder = SnapshotBuilder()
    builder.feed(TABLE, "in/")
    builder.land(
        "in/a.json",
        "\n".join(["junk", *map(json.dumps, [*NESTED_RECORDS, NESTED_RECORDS[0]])]),
    )
    builder.feed("lake.raw.hollow", "hollow/")
    builder.land("hollow/a.json", "{}\n{}")
    snapshot_dir = builder.write(tmp_path / "snapshot")

    flat_tables = flatten_files(
        Snapshot(spark, snapshot_dir).files(), str(tmp_path / "flat")
    )

    assert_same_rows(
        read_array_values(spark, flat_tables).collect(),
        expected.flatten_nested_arrays(ReferenceModel(snapshot_dir)),
    )
    assert all(
        Path(table.folder).parent == tmp_path / "flat" / table.feed
        for table in flat_tables
    )
    assert all(
        isinstance(column.dataType, AtomicType)
        for table in flat_tables
        for column in table.schema
    )
    assert [
        table.read(spark).count() for table in flat_tables if table.feed != TABLE
    ] == [2]

    def read_flat_table(name: str):
        return spark.read.parquet(str(tmp_path / "flat" / TABLE / name))

    parent_rows = (
        read_flat_table("records").select("record_no", "id", "o_n", "either").collect()
    )
    assert_same_rows(
        parent_rows,
        [
            (0, 1, 2, None),
            (1, 2, None, None),
            (2, None, None, "[1]"),
            (3, None, None, '{"list":[1]}'),
        ]
        + [(4, None, None, None), (5, 1, 2, None)],
    )
    parts_df = read_flat_table("records").join(
        read_flat_table("parts"), ["source_file", "record_no"]
    )
    assert_same_rows(
        parts_df.select("id", "position_1").collect(), [(2, 0), (2, 1), (2, 2)]
    )
    nested_df = parts_df.join(
        read_flat_table("parts_in"), ["source_file", "record_no", "position_1"]
    )
    assert_same_rows(
        nested_df.select("id", "position_1", "position_2").collect(), [(2, 0, 0)]
    )
