"""Tests for manifest parsing and verification. All faults are synthetic."""

from __future__ import annotations

import json
import random

import pytest

from quayside import Snapshot
from quayside.operators.integrity import verify_manifests, verify_payloads
from quayside.operators.manifests import explode_entries, parse_manifests
from quayside.session import create_local_df
from quayside.sinks.manifests import build_manifests
from tests.support.compare import assert_same_rows
from tests.support.damage import corrupt_body
from tests.support.rules import Manifest
from tests.support.snapshots import SnapshotBuilder


@pytest.fixture(scope="module")
def verdicts(spark, odd_dir) -> dict[str, tuple]:
    snapshot = Snapshot(spark, odd_dir)
    rows = verify_manifests(
        parse_manifests(snapshot.manifests), snapshot.store
    ).collect()
    return {
        row.manifest_key.removeprefix("m/checked/"): (row.code, row.pos) for row in rows
    }


@pytest.mark.parametrize(
    ("manifest", "code", "pos"),
    [
        pytest.param("3-first.json", "OK", None, id="leading slashes are ignored"),
        pytest.param(
            "raw-1.json", "MALFORMED_MANIFEST", None, id="text follows the object"
        ),
        pytest.param("status-0.json", "NOT_COMPLETE", None, id="status in lower case"),
        pytest.param("faulty-0.json", "NO_FILES", None, id="no entries"),
        pytest.param("faulty-1.json", "INVALID_KEY", 0, id="null entry"),
        pytest.param(
            "faulty-2.json", "NOT_JSON", 1, id="a bad key beats an earlier bad digest"
        ),
        pytest.param(
            "faulty-3.json",
            "DUPLICATE_KEY",
            None,
            id="a repeated key beats a bad digest",
        ),
        pytest.param(
            "faulty-4.json", "ENTRY_NOT_OBJECT", 1, id="a bare key cannot be verified"
        ),
        pytest.param(
            "faulty-5.json",
            "SHA256_MISMATCH",
            0,
            id="bad digest before a missing object",
        ),
        pytest.param(
            "faulty-6.json",
            "MISSING_OBJECT",
            0,
            id="missing object before a bad digest",
        ),
        pytest.param(
            "faulty-7.json", "SIZE_MISMATCH", 0, id="an empty object is not missing"
        ),
        pytest.param("faulty-8.json", "INVALID_SIZE_METADATA", 0, id="true is no size"),
        pytest.param(
            "faulty-16.json", "INVALID_SHA256_METADATA", 0, id="digest in upper case"
        ),
    ],
)
def test_verification_reports_first_failure(verdicts, manifest, code, pos):
    assert verdicts[manifest] == (code, pos)


def test_corrupt_manifest_parsing_matches_strict_parser(spark):
    files = [
        "/$a.json",
        '{"key": "x"}',
        {"key": 'b"\\.json', "size_bytes": 120, "sha256": "1" * 64},
        5,
    ]
    rng = random.Random(1)
    bodies = [
        corrupt_body(
            json.dumps(
                {"batch_id": batch_id, "status": "COMPLETE", "files": files}
            ).encode(),
            rng,
        )
        for batch_id in [10, "10", "$"] * 2000
    ]
    manifests_df = create_local_df(
        spark, [("m", body) for body in bodies], "manifest_key string, body binary"
    )
    parsed_df = parse_manifests(manifests_df).select(
        "readable", "status", "batch_id", "entries"
    )
    expected_rows = [
        (
            m.readable,
            m.status,
            m.batch_id,
            [(e.key, e.size, e.digest, e.is_object) for e in m.entries],
        )
        for m in (Manifest("m", None, body) for body in bodies)
    ]
    assert_same_rows(parsed_df.collect(), expected_rows)


def test_changing_any_byte_fails_verification(spark, tmp_path):
    builder = SnapshotBuilder()
    body = '{"title": "é"}\n'.encode()
    builder.land("intact.json", body)
    for offset, byte in enumerate(body):
        builder.land(
            f"{offset}.json", body[:offset] + bytes([byte ^ 1]) + body[offset + 1 :]
        )
    builder.land("short.json", body[:-1])
    builder.manifest(
        "m.json", [builder.entry("intact.json", key=key) for key in builder.bodies]
    )

    snapshot = Snapshot(spark, builder.write(tmp_path))
    codes = [
        row.code
        for row in verify_payloads(snapshot.entries(), snapshot.objects)
        .orderBy("pos")
        .collect()
    ]
    assert codes == ["OK", *["SHA256_MISMATCH"] * len(body), "SIZE_MISMATCH"]


def test_build_manifests_batches_files_in_key_order(spark, tmp_path):
    builder = SnapshotBuilder()
    for record_id in random.Random(1).sample(range(25), 25):
        builder.land(f"in/{record_id:02d}.json", {"record_id": record_id})
    manifests_df = build_manifests(
        Snapshot(spark, builder.write(tmp_path)).objects, files_per_manifest=10
    )
    entries_df = explode_entries(parse_manifests(manifests_df)).select(
        "batch_id", "pos", "object_key"
    )
    assert_same_rows(
        entries_df.collect(),
        [(f"in/#{n // 10}", n % 10, f"in/{n:02d}.json") for n in range(25)],
    )
