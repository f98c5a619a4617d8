"""Pure-Python parsing and validation rules for individual files, records and manifests."""

from __future__ import annotations

import hashlib
import json
import re
from dataclasses import dataclass
from datetime import date, datetime, timedelta

RAW_ZONE_URI = "s3a://rawzone/"
CORE_COLUMNS = [
    "record_id",
    "revision",
    "updated_at",
    "unit_code",
    "status",
    "title",
    "amount",
    "topics",
    "place",
]
RESERVED_COLUMNS = [
    "_corrupt_record",
    "_ingested_at",
    "_batch_id",
    "_manifest_key",
    "_source_file",
]
JSON_TYPE_NAMES = {
    type(None): "null",
    bool: "boolean",
    int: "integer",
    float: "fraction",
    str: "string",
    list: "array",
    dict: "object",
}


def _reject_json_constant(constant):
    raise ValueError(constant)


STRICT_JSON_DECODER = json.JSONDecoder(parse_constant=_reject_json_constant)


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def is_json(key: str) -> bool:
    return key[-5:].lower() == ".json"


def is_hidden(key: str) -> bool:
    return key.split("/")[-1].startswith(("_", "."))


def get_week_start(timestamp: datetime) -> date:
    return timestamp.date() - timedelta(days=timestamp.weekday())


def make_prefix_batch_id(prefix: str, keys: list[str]) -> str:
    return "prefix:" + prefix + ":" + sha256("\n".join(sorted(keys)).encode())[:16]


def read_file(key: str, body: bytes, multiline: bool) -> list[dict | str]:
    """Parse a JSON file, returning a dict for each valid record and the raw text for each corrupt record."""
    if is_hidden(key):
        return []
    text = body.decode("utf-8-sig", "replace")
    records = []
    for raw_json in [text] if multiline else re.split("\r\n|\r|\n", text):
        if not raw_json.strip(" \t\r\n"):
            continue
        try:
            value, _ = STRICT_JSON_DECODER.raw_decode(raw_json.lstrip(" \t\r\n"))
        except ValueError:
            value = None
        objects = value if isinstance(value, list) else [value]
        records += (
            objects if all(isinstance(item, dict) for item in objects) else [raw_json]
        )
    return records


def filter_valid_records(records: list[dict | str]) -> list[dict]:
    return [record for record in records if isinstance(record, dict)]


def infer_merged_type(values) -> str:
    json_types = {JSON_TYPE_NAMES[type(value)] for value in values} - {"null"}
    if json_types == {"integer", "fraction"}:
        return "fraction"
    return (
        "null"
        if not json_types
        else json_types.pop() if len(json_types) == 1 else "string"
    )


def group_values_by_field(objects) -> dict[str, list]:
    fields = {}
    for item in objects:
        for name, value in (item or {}).items():
            fields.setdefault(name, []).append(value)
    return fields


def as_bigint(value):
    return value if type(value) is int and -(2**63) <= value < 2**63 else None


def as_text(value):
    if value is None or isinstance(value, str):
        return value
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False, sort_keys=True)


def as_row(record: dict | str) -> dict:
    """Convert a record to a row containing the core columns and ``_corrupt_record``."""
    if isinstance(record, str):
        return dict.fromkeys(CORE_COLUMNS) | {"_corrupt_record": record}
    amount = record.get("amount")
    topics = record.get("topics")
    place = record.get("place")
    if isinstance(place, dict):
        place = {
            "district": as_text(place.get("district")),
            "ward": as_bigint(place.get("ward")),
        }
    return {
        **{name: as_bigint(record.get(name)) for name in ("record_id", "revision")},
        **{
            name: as_text(record.get(name))
            for name in ("updated_at", "unit_code", "status", "title")
        },
        "amount": float(amount) if type(amount) in (int, float) else None,
        "topics": (
            [as_text(topic) for topic in topics] if isinstance(topics, list) else None
        ),
        "place": place if isinstance(place, dict) else None,
        "_corrupt_record": None,
    }


@dataclass
class ManifestEntry:
    pos: int
    key: str | None
    size: int | None
    digest: str | None
    is_object: bool

    @classmethod
    def of(cls, pos: int, element) -> ManifestEntry:
        fields = element if isinstance(element, dict) else {"key": element}
        key = fields.get("key")
        size = as_bigint(fields.get("size_bytes"))
        digest = fields.get("sha256")
        key = key.lstrip("/") if isinstance(key, str) else ""
        is_valid_digest = (
            isinstance(digest, str)
            and len(digest) == 64
            and set(digest) <= set("0123456789abcdef")
        )
        size = size if size and size > 0 else None
        return cls(
            pos,
            key if key.strip() else None,
            size,
            digest if is_valid_digest else None,
            fields is element,
        )

    @property
    def key_code(self) -> str:
        return (
            "INVALID_KEY"
            if self.key is None
            else "OK" if is_json(self.key) else "NOT_JSON"
        )

    @property
    def metadata_code(self) -> str:
        return first_true(
            ENTRY_NOT_OBJECT=not self.is_object,
            INVALID_SIZE_METADATA=self.size is None,
            INVALID_SHA256_METADATA=self.digest is None,
            OK=True,
        )

    def content_code(self, actual_size: int | None, body: bytes) -> str:
        if self.metadata_code != "OK":
            return self.metadata_code
        return first_true(
            MISSING_OBJECT=actual_size is None,
            SIZE_MISMATCH=actual_size != self.size,
            SHA256_MISMATCH=sha256(body) != self.digest,
            OK=True,
        )


class Manifest:
    def __init__(self, manifest_key: str, last_modified: datetime, body: bytes) -> None:
        self.key = manifest_key
        self.last_modified = last_modified
        try:
            document = STRICT_JSON_DECODER.decode(body.decode())
        except ValueError:
            document = None
        self.readable = isinstance(document, dict)
        fields = document if self.readable else {}
        status = fields.get("status")
        declared_batch_id = fields.get("batch_id")
        files = fields.get("files")
        self.status = status if isinstance(status, str) else None
        self.id_from_key = not (
            type(declared_batch_id) in (str, int) and declared_batch_id
        )
        self.batch_id = manifest_key if self.id_from_key else str(declared_batch_id)
        self.entries = (
            [ManifestEntry.of(*item) for item in enumerate(files)]
            if isinstance(files, list)
            else []
        )
        self.keys = {entry.key for entry in self.entries} - {None}
        self.code = first_true(
            MALFORMED_MANIFEST=not self.readable,
            NOT_COMPLETE=self.status != "COMPLETE",
            NO_FILES=not self.entries,
            OK=True,
        )

    def verdict(self, objects: dict[str, dict]) -> tuple[str, int | None, str | None]:
        results = [(self.code, None, None)]
        results += [(entry.key_code, entry.pos, entry.key) for entry in self.entries]
        results += [
            (
                "DUPLICATE_KEY" if len(self.keys) < len(self.entries) else "OK",
                None,
                None,
            )
        ]
        for entry in self.entries:
            obj = objects.get(entry.key, {"size_bytes": None, "body": b""})
            results += [
                (
                    entry.content_code(obj["size_bytes"], obj["body"]),
                    entry.pos,
                    entry.key,
                )
            ]
        return next(
            (result for result in results if result[0] != "OK"), ("OK", None, None)
        )


def first_true(**conditions) -> str | None:
    return next((name for name, condition in conditions.items() if condition), None)
