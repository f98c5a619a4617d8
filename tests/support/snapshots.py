"""Builders for small test snapshots. All data, including the malformed text, is synthetic."""

from __future__ import annotations

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support.rules import (
    RAW_ZONE_URI,
    as_row,
    make_prefix_batch_id,
    read_file,
    sha256,
)

START = datetime(2025, 3, 3, tzinfo=UTC)

_TEXT = pa.string()
_LONG = pa.int64()
_BYTES = pa.binary()
_TIME = pa.timestamp("us", "UTC")
_TABLES = {
    "feeds": {
        "target_table": _TEXT,
        "prefix": _TEXT,
        "manifest_prefix": _TEXT,
        "multiline": pa.bool_(),
    },
    "landing_objects": {
        "object_key": _TEXT,
        "size_bytes": _LONG,
        "last_modified": _TIME,
        "uploader": _TEXT,
        "body": _BYTES,
    },
    "manifests": {"manifest_key": _TEXT, "last_modified": _TIME, "body": _BYTES},
    "bronze_rows": {
        "target_table": _TEXT,
        **dict.fromkeys(["record_id", "revision"], _LONG),
        **dict.fromkeys(["updated_at", "unit_code", "status", "title"], _TEXT),
        "amount": pa.float64(),
        "topics": pa.list_(_TEXT),
        "place": pa.struct({"district": _TEXT, "ward": _LONG}),
        "_corrupt_record": _TEXT,
        "_ingested_at": _TIME,
        **dict.fromkeys(["_batch_id", "_manifest_key", "_source_file"], _TEXT),
    },
    "load_requests": {
        "request_id": _LONG,
        "requested_at": _TIME,
        **dict.fromkeys(["target_table", "manifest_key", "prefix"], _TEXT),
        "multiline": pa.bool_(),
    },
    "job_logs": {
        "run_id": _LONG,
        "received_at": _TIME,
        "host_name": _TEXT,
        "log_text": _TEXT,
    },
    "events": {
        "event_id": _LONG,
        "ts": pa.timestamp("us"),
        "user_id": _LONG,
        "event_type": _TEXT,
        "value": pa.float64(),
        "props": _TEXT,
    },
}


def day_to_timestamp(days: float) -> datetime:
    """Return the timestamp ``days`` days after ``START`` (a Monday at 00:00 UTC)."""
    return START + timedelta(days=days)


def as_bytes(body) -> bytes:
    if isinstance(body, bytes):
        return body
    return (body if isinstance(body, str) else json.dumps(body)).encode()


class SnapshotBuilder:
    def __init__(self) -> None:
        self.rows: dict[str, list[dict]] = {name: [] for name in _TABLES}
        self.bodies: dict[str, bytes] = {}

    def add(self, table: str, *values) -> None:
        self.rows[table].append(dict(zip(_TABLES[table], values, strict=True)))

    def feed(
        self,
        table: str,
        prefix: str,
        manifest_prefix: str | None = None,
        multiline: bool = False,
    ) -> None:
        self.add("feeds", table, prefix, manifest_prefix, multiline)

    def land(
        self, key: str, body, day: float = 0, uploader: str | None = "clerk"
    ) -> None:
        self.bodies[key] = as_bytes(body)
        self.add(
            "landing_objects",
            key,
            len(self.bodies[key]),
            day_to_timestamp(day),
            uploader,
            self.bodies[key],
        )

    def entry(self, key: str, /, **overrides) -> dict:
        return {
            "key": key,
            "size_bytes": len(self.bodies[key]),
            "sha256": sha256(self.bodies[key]),
        } | overrides

    def manifest(self, key: str, files: list, day: float = 1, **fields) -> None:
        self.raw_manifest(key, {"status": "COMPLETE", "files": files} | fields, day)

    def raw_manifest(self, key: str, body, day: float = 1) -> None:
        self.add("manifests", key, day_to_timestamp(day), as_bytes(body))

    def row(self, table: str, key: str, batch_id: str, day: float, **values) -> None:
        lineage = {
            "_ingested_at": day_to_timestamp(day),
            "_batch_id": batch_id,
            "_source_file": RAW_ZONE_URI + key,
        }
        self.rows["bronze_rows"].append({"target_table": table} | lineage | values)

    def loaded(
        self,
        table: str,
        key: str,
        batch_id: str,
        day: float,
        record_slice: slice = slice(None),
    ) -> None:
        for record in read_file(key, self.bodies[key], multiline=False)[record_slice]:
            self.row(table, key, batch_id, day, **as_row(record))

    def request(
        self,
        day: float,
        table: str | None,
        manifest_key=None,
        prefix=None,
        multiline=None,
    ) -> None:
        self.add(
            "load_requests",
            len(self.rows["load_requests"]),
            day_to_timestamp(day),
            table,
            manifest_key,
            prefix,
            multiline,
        )

    def write(self, output_dir: Path) -> str:
        output_dir.mkdir(exist_ok=True)
        for name, columns in _TABLES.items():
            pq.write_table(
                pa.Table.from_pylist(self.rows[name], pa.schema(columns)),
                output_dir / f"{name}.parquet",
            )
        return str(output_dir)


LINES = "lake.raw.lines"
DOCS = "lake.raw.docs"
NESTED = "lake.raw.nested"
FRESH = "_lake.raw.Fresh"
CHECKED = "lake.raw.checked"
CHECKED_DOCS = "lake.raw.checked_docs"
JUNK = "lake.raw.junk"
DONE = "lake.raw.done"

EDGE_CASE_LINES = [
    '{"record_id": 1, "revision": 1, "status": "open", "amount": 1.5, "topics": ["a", null], "place": {"ward": 2}}',
    '{"record_id": 1, "revision": 1, "status": "open", "amount": 1.5, "topics": ["a", null], "place": {"ward": 2}}',
    '{"record_id": "2", "revision": 2.0, "status": 7, "title": {"a": [1.0, true]}, "amount": "3", "topics": "x"}',
    '{"record_id": 9223372036854775808, "revision": true, "title": 12.0, "amount": 100000000000000000000}',
    '{"record_id": 1, "record_id": 3, "title": "v1.0 \\"q.0\\" \\\\", "amount": -0.0, "topics": [1, {}, []]} trailing',
    ' \t[{"record_id": 4, "amount": 1e3}, {}] ]',
    '{"record_id": 5, "Status": "x", "TITLE": null, "_BATCH_ID": 1, "_batch_id": "b", "_source_file": "f"}',
    '{"record_id": 6, "a b": 1, "q\\"`\'": 2, "${env:HOME}": 3, "é": [], "hollow": {},'
    ' "target_table": "t", "count": 1}',
    '{"record_id": 7, "title": "\\u00e9\\ud83d\\ude00\\n\u2028",'
    ' "place": {"district": 5, "ward": "5", "geo": {"x": 1}}}',
    "[]",
    " \t ",
    "\u00a0",
    '[{"record_id": 8}, null]',
    "[[]]",
    '{"record_id": 9, "amount": NaN}',
    "{'record_id': 10}",
    '{"record_id": 11, "title": "cut',
    "  42 ",
    "null",
]


def build_edge_case_snapshot() -> SnapshotBuilder:
    """Build a snapshot covering each file, manifest, row, request and log message edge case at least once."""
    builder = SnapshotBuilder()
    for add_cases in (
        _add_edge_case_files,
        _add_edge_case_manifests,
        _add_edge_case_rows,
        _add_edge_case_requests,
        _add_edge_case_logs,
        _add_edge_case_events,
    ):
        add_cases(builder)
    return builder


def _add_edge_case_files(built: SnapshotBuilder) -> None:
    built.feed(LINES, "/in/lines")
    built.feed(NESTED, "in/lines/deep/", multiline=True)
    built.feed(DOCS, "in/docs/", multiline=True)
    built.feed(FRESH, "in/fresh/")
    built.feed(JUNK, "in/junk/")
    built.feed(DONE, "in/done/")
    built.feed("lake.raw.silent", "in/%/")
    built.feed(CHECKED, "in/checked/", "m/checked/")
    built.feed(CHECKED_DOCS, "in/docs/", "m/docs/", multiline=True)

    built.land("in/lines/odd.json", "\n".join(EDGE_CASE_LINES), 8)
    built.land("in/lines/short.json", "\n".join(EDGE_CASE_LINES), 0)
    built.land(
        "in/lines/ends.JSON",
        b'\xef\xbb\xbf{"record_id": 20}\r\n{"title": "\xff\xe2\x82"}\rbad \xc3\r\n\r\n',
        7,
    )
    built.land(
        "in/lines/sp ace+[1]%20é=.json", {"record_id": 21}, 6.999999, uploader=None
    )
    built.land(
        "in/lines/deep//two.json", '{"record_id": 22}\n{"record_id": 23}', 15 / 1440
    )
    built.land("in/lines/\U0001f600.json", {"record_id": 24}, 30 / 1440)
    built.land("in/lines/\uffee.json", {"record_id": 24}, 45.001 / 1440)
    built.land(
        "in/lines_old/pretty.json",
        json.dumps([{"record_id": 25}, {"record_id": 26}], indent=2),
        2,
    )
    built.land(
        "in/lines/changed.json", {"record_id": 27, "fresh_field": [{"a": 1}]}, 40
    )
    built.land("in/lines/emptied.json", "", 40)
    built.land("in/lines/manifest.json", {"status": "COMPLETE", "files": []}, 3)
    for key in (
        "in/lines/_hidden.json",
        "in/lines/.json",
        "in/lines/_dir/shown.json",
        "in/lines/a.json\n",
        "top.json",
    ):
        built.land(key, {"record_id": 28}, 3)
    built.land(
        "IN/lines/stray.json", {"record_id": 29, "AMOUNT": 1, "_corrupt_record": "x"}, 3
    )
    built.land("in/lines/_SUCCESS", "", 3)

    built.land(
        "in/docs/array.json",
        "\r\n"
        + json.dumps([{"record_id": 30, "amount": 2}, {"amount": 2.5}], indent=1),
    )
    built.land(
        "in/docs/broken.json",
        '[\n {"record_id": 31},\n {"record_id": 32, "title": "cu\n',
    )
    built.land("in/docs/blank.json", " \n\r\n")
    built.land("in/docs/none.json", "[ ]")
    built.land("in/junk/bad.json", "oops\n<html>", 1)
    built.land("in/junk/empty.json", "", 9)
    built.land("in/done/a.json", {"record_id": 33})
    built.land("in/done/b.json", {"record_id": 34})

    built.land("in/fresh/0.json", "not json", 0)
    built.land(
        "in/fresh/1.json",
        '{"n": 1, "x": 1}\n{"x": 2.0, "s": null, "o": {}, "l": [], "b": true}',
        7,
    )
    built.land("in/fresh/2.json", {"n": 1.5, "s": [], "b": 1, "lost": 1}, 14)
    built.land(
        "in/fresh/3.json",
        {"n": 10**20, "x": 3, "s": 4, "o": {"k": 1}, "l": [{"k": 1}], "N": "upper"},
        21,
    )
    built.land(
        "in/fresh/4.json",
        '{"o": {"k": "text"}, "s": {}}\n{"s": "mixed", "n": null}',
        28,
    )


def _add_edge_case_manifests(built: SnapshotBuilder) -> None:
    for name in "abcdef":
        built.land(
            f"in/checked/{name}.json",
            f'{{"record_id": {ord(name)}, "{name}": 1}}\nbad {name}',
            0.5,
        )
    built.land("in/checked/late.json", {"record_id": 50}, 5)
    built.land("in/checked/unlisted.json", {"record_id": 51})
    built.land("in/checked/bad.json", "only junk")
    built.land("in/checked/_hidden.json", {"record_id": 52})
    built.land("in/checked/notes.txt", "text")
    a, b, c, d, e, f, late, corrupt, hidden = (
        built.entry(f"in/checked/{name}.json")
        for name in [*"abcdef", "late", "bad", "_hidden"]
    )
    missing = a | {"key": "in/checked/gone.json"}
    bad_checksum = a | {"sha256": "0" * 64}

    built.manifest("m/checked/loaded-before.json", [a], batch_id="old")
    built.manifest("m/checked/1-invalid.json", [bad_checksum], batch_id="shared")
    built.manifest("m/checked/2-junk.json", [corrupt, hidden], batch_id="shared")
    built.manifest(
        "m/checked/3-first.json",
        [a | {"key": "//in/checked/a.json"}, b, corrupt, hidden],
        batch_id="shared",
    )
    built.manifest("m/checked/0-reused.json", [c], 2, batch_id="shared")
    built.manifest("m/checked/4-junk-again.json", [corrupt], 3, batch_id="shared")
    built.manifest("m/checked/early.json", [d, late], batch_id="with space: é")
    built.manifest(
        "m/checked/prefix-id.json",
        [f],
        batch_id=make_prefix_batch_id("in/checked/e", [e["key"]]),
    )
    for index, batch_id in enumerate(
        [None, "", 0, False, True, 1.0, [1], {"a": 1}, -7, 10**20, " ", "0"]
    ):
        built.manifest(f"m/checked/id-{index}.json", [e], 4 + index, batch_id=batch_id)
    built.manifest(
        "m/docs/both.json",
        [built.entry("in/docs/array.json"), built.entry("in/docs/broken.json")],
    )
    built.manifest("elsewhere/valid.json", [a])

    invalid_file_lists = [
        [],
        [None, 7, [], {}, {"key": 7}, {"key": " \t\u3000"}, "", "/"],
        [bad_checksum, built.entry("in/checked/notes.txt"), {"key": "x.json\n"}],
        [bad_checksum, b, "/in/checked/b.json", b | {"key": "in/checked/B.json"}, b],
        [b, "in/checked/a.json"],
        [bad_checksum, missing],
        [missing, bad_checksum],
        [built.entry("in/junk/empty.json", size_bytes=1)],
        *(
            [a | {"size_bytes": size}]
            for size in (True, 0, -1, "31", 31.0, None, 2**63, 2**63 - 1)
        ),
        *(
            [a | {"sha256": digest}]
            for digest in (a["sha256"].upper(), a["sha256"] + "\n", "abc", None, 10**63)
        ),
    ]
    for index, files in enumerate(invalid_file_lists):
        built.manifest(f"m/checked/faulty-{index}.json", files)
    for index, status in enumerate(["complete", "COMPLETE ", None, 1]):
        built.manifest(f"m/checked/status-{index}.json", [c], status=status)

    text = json.dumps({"status": "COMPLETE", "files": [c]})
    bodies = [
        *(text + suffix for suffix in (" \r\n", "x", "]", ",1", ',"x"]', text)),
        *(
            b"",
            text[:-1],
            f"[{text}]",
            "null",
            b"\xef\xbb\xbf" + text.encode(),
            text.encode("utf-16"),
        ),
        text.encode().replace(b"{", b'{"note": "\xff", ', 1),
        text.replace("{", '{"status": "FAILED", "files": 1, ', 1),
        {"status": "COMPLETE", "files": {"key": "a.json"}},
        text[:-1] + ', "files": "[]"}',
        text.replace("}]", ', "size_bytes": true}]'),
    ]
    for index, body in enumerate(bodies):
        built.raw_manifest(f"m/checked/raw-{index}.json", body, 20)


def _add_edge_case_rows(built: SnapshotBuilder) -> None:
    built.loaded(LINES, "in/lines/short.json", "b", 1, slice(0, 1))
    built.loaded(LINES, "in/lines/short.json", "a", 1, slice(3, 6))
    built.loaded(LINES, "in/lines/short.json", "a", 2, slice(3, 7))
    built.loaded(LINES, "in/lines/deep//two.json", "two", 15 / 1440)
    built.row(LINES, "in/lines/changed.json", "before", 3, record_id=27)
    built.row(LINES, "in/lines/changed.json", "again", 4, record_id=27)
    built.row(LINES, "in/lines/emptied.json", "before", 3, _corrupt_record="")
    built.row(
        LINES,
        "in/lines/gone.json",
        "before",
        3,
        _corrupt_record='{"record_id": 60, "status": "open", "tit',
    )
    built.loaded(
        DONE,
        "in/done/a.json",
        make_prefix_batch_id("in/done/", ["in/done/a.json", "in/done/b.json"]),
        1,
    )
    built.row(
        CHECKED,
        "in/checked/a.json",
        "old",
        2,
        record_id=97,
        _manifest_key="m/checked/loaded-before.json",
    )
    built.row(CHECKED, "in/checked/unlisted.json", "old", 2, _manifest_key="")

    retired_table = "lake.raw.retired"
    built.row(
        retired_table,
        "in/lines/odd.json",
        "shared",
        1,
        place={"district": None, "ward": None},
    )
    built.row(retired_table, "in/lines/odd.json", "shared", 1, topics=[])
    versions = [
        (0, 2, "new", 1.0),
        (20, 1, "late and old", 1.0),
        (9, None, None, None),
        (0, 2, "new", float("nan")),
    ]
    for day, revision, title, amount in versions:
        built.row(
            retired_table,
            "x.json",
            f"versions-{day}",
            day,
            record_id=1,
            revision=revision,
            title=title,
            amount=amount,
        )
    for index, n_rows in enumerate([10, 11, 12, 13, 14, 61, 2, 12, 60, *range(5, 25)]):
        for _ in range(n_rows):
            built.row(
                retired_table,
                f"{index % 3}.json",
                f"size-{index:02d}",
                21 + index // 2,
                record_id=2,
                status=" ",
            )


def _add_edge_case_requests(built: SnapshotBuilder) -> None:
    for table in (
        "",
        "a.b",
        "a.b.c.d",
        "a.b.1c",
        "a.b.c\n",
        "a.é.c",
        " a.b.c",
        "a.b.c;x",
    ):
        built.request(50, table, prefix="in/")
    for manifest_key, prefix in [
        (None, None),
        ("", ""),
        ("m", "p"),
        (" ", None),
        ("", " "),
        ("", "in/done/"),
    ]:
        built.request(50, None, manifest_key, prefix)
    built.request(50, DONE, prefix="in/done/")
    built.request(50, DONE, prefix="/in/done/")
    built.request(50, DONE, prefix="in/done/")
    for day in (6, 5, 1, 0.9):
        built.request(day, CHECKED, "m/checked/early.json", "")
    built.request(7, CHECKED, "m/checked/prefix-id.json")
    built.request(7, CHECKED, prefix="in/checked/e")
    built.request(8, CHECKED, prefix="in/checked/")
    built.request(9, CHECKED, "m/checked/3-first.json", multiline=True)
    for day, prefix, multiline in [
        (3, "in/lines_", False),
        (4, "in/lines", False),
        (5, "in/lines_", True),
    ]:
        built.request(day, "lake.raw.new", prefix=prefix, multiline=multiline)
    built.request(-1, LINES, prefix="in/lines/")


def _add_edge_case_logs(built: SnapshotBuilder) -> None:
    def format_log(
        batch_id, n_rows="1", timestamp="2025-03-04 23:59:59,999", table=LINES
    ):
        counts = f"source_files=1 source_rows={n_rows} written_rows={n_rows}"
        return f"{timestamp} INFO batch_complete batch_id={batch_id} {counts} target={table}"

    messages = [
        *(
            format_log("b"),
            format_log("b"),
            format_log("two"),
            format_log("a", "009"),
            format_log("before", "2"),
        ),
        format_log(
            "é: x source_files=2 source_rows=2 written_rows=2 target=a.b.c\u2028"
        ),
        *(
            format_log("x", timestamp=timestamp)
            for timestamp in (
                "2025-02-30 00:00:00,000",
                "2025-03-04 24:00:00,000",
                "2025-3-4 1:2:3,4",
            )
        ),
        *(
            format_log("x") + "\n",
            " " + format_log("x"),
            format_log(""),
            format_log("x\ny"),
            format_log("x", "1" * 13),
            format_log("x", "٣"),
        ),
        *(
            format_log("x", table="a.b"),
            format_log("x").lower(),
            format_log("x")[:60],
            "",
            None,
        ),
    ]
    for index, message in enumerate(messages):
        built.add("job_logs", 1, day_to_timestamp(30 - index), None, message)
    built.add("job_logs", 2, day_to_timestamp(3), "host", format_log("two"))


def _add_edge_case_events(built: SnapshotBuilder) -> None:
    midnight = datetime(2024, 1, 2)
    for row in [
        (1, midnight, 1, "click", 1.0, '{"k": 1}'),
        (1, midnight, 1, "click", 1.0, '{"k": 1}'),
        (2, midnight - timedelta.resolution, None, "click", float("nan"), None),
        (3, None, 2, "click", 1e-7, "line\nbreak"),
        (4, midnight, 2, "Click ", float("-inf"), ""),
        (5, None, None, None, None, None),
        (6, midnight, 3, "", 1e21, None),
    ]:
        built.add("events", *row)
