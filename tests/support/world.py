"""In-memory reference model of a snapshot, with a loader that processes requests sequentially."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from datetime import UTC, datetime
from types import SimpleNamespace
from typing import NamedTuple

import pyarrow.parquet as pq

from tests.support.rules import (
    RAW_ZONE_URI,
    Manifest,
    as_row,
    is_json,
    make_prefix_batch_id,
    read_file,
    filter_valid_records,
)

NOW = datetime(2100, 1, 1, tzinfo=UTC)


class LoadResult(NamedTuple):
    outcome: str
    batch_id: str | None = None
    source_files: int = 0
    n_rows: int = 0


def group_by(items, key) -> dict:
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


class ReferenceModel:
    def __init__(self, snapshot_dir: str) -> None:
        def read_table(name):
            return pq.read_table(f"{snapshot_dir}/{name}.parquet").to_pylist()

        self.feeds = [
            SimpleNamespace(**feed, table=feed["target_table"])
            for feed in read_table("feeds")
        ]
        self.prefix_feeds = [
            feed for feed in self.feeds if feed.manifest_prefix is None
        ]
        self.manifest_feeds = [
            feed for feed in self.feeds if feed.manifest_prefix is not None
        ]
        self.objects = {row["object_key"]: row for row in read_table("landing_objects")}
        self.manifests = {
            row["manifest_key"]: Manifest(**row) for row in read_table("manifests")
        }
        self.requests = read_table("load_requests")
        self.tables = group_by(
            read_table("bronze_rows"), lambda row: row["target_table"]
        )
        self.appended: list[dict] = []

    def listing(self, prefix: str) -> list[str]:
        return sorted(
            key
            for key in self.objects
            if key.startswith(prefix.lstrip("/")) and is_json(key)
        )

    def feeds_of(self, key: str) -> list:
        return [feed for feed in self.feeds if key.startswith(feed.prefix.lstrip("/"))]

    def records(self, key: str, multiline: bool) -> list[dict | str]:
        return read_file(key, self.objects[key]["body"], multiline)

    def files(self, feeds=None) -> Iterator[SimpleNamespace]:
        """Yield each feed's files with their parsed records and the rows already loaded into the target table."""
        for feed in self.feeds if feeds is None else feeds:
            rows_by_file = group_by(
                self.tables.get(feed.table, []), lambda row: row["_source_file"]
            )
            for key in self.listing(feed.prefix):
                yield SimpleNamespace(
                    **self.objects[key],
                    feed=feed,
                    table=feed.table,
                    key=key,
                    uri=RAW_ZONE_URI + key,
                    records=self.records(key, feed.multiline),
                    rows=rows_by_file[RAW_ZONE_URI + key],
                )

    def feed_manifests(self) -> Iterator[tuple[SimpleNamespace, Manifest]]:
        ordered = sorted(
            self.manifests.values(),
            key=lambda manifest: (manifest.last_modified, manifest.key),
        )
        for feed in self.manifest_feeds:
            yield from (
                (feed, manifest)
                for manifest in ordered
                if manifest.key.startswith(feed.manifest_prefix)
            )

    def entries(self) -> Iterator[tuple]:
        return (
            (manifest, entry)
            for manifest in self.manifests.values()
            for entry in manifest.entries
        )

    def append(
        self,
        table: str,
        key: str,
        records: list,
        batch_id: str,
        manifest_key: str | None = None,
    ) -> None:
        lineage = {
            "_ingested_at": NOW,
            "_batch_id": batch_id,
            "_manifest_key": manifest_key,
        }
        rows = [
            {
                "target_table": table,
                "_source_file": RAW_ZONE_URI + key,
                **as_row(record),
                **lineage,
            }
            for record in records
        ]
        self.tables[table] += rows
        self.appended += rows

    def load(
        self, table: str, multiline: bool, *, prefix=None, manifest_key=None, as_of=NOW
    ) -> LoadResult:
        if not re.fullmatch(
            r"[A-Za-z_]\w*\.[A-Za-z_]\w*\.[A-Za-z_]\w*", table, re.ASCII
        ):
            return LoadResult("BAD_REQUEST")
        if [bool(prefix), bool(manifest_key)].count(True) != 1:
            return LoadResult("BAD_REQUEST")
        existing_rows = self.tables.get(table, [])

        if manifest_key:
            manifest = self.manifests.get(manifest_key)
            if manifest is None or manifest.last_modified > as_of:
                return LoadResult("NOT_FOUND")
            if (
                manifest.verdict(
                    self._visible(manifest.keys & self.objects.keys(), as_of)
                )[0]
                != "OK"
            ):
                return LoadResult("REJECTED")
            batch_id, keys = manifest.batch_id, manifest.keys
        else:
            listed_keys = list(self._visible(self.listing(prefix), as_of))
            if not listed_keys:
                return LoadResult("NOT_FOUND")
            batch_id = make_prefix_batch_id(prefix, listed_keys)
            keys = set(listed_keys) - {
                row["_source_file"].removeprefix(RAW_ZONE_URI) for row in existing_rows
            }

        if not keys:
            return LoadResult("NO_NEW_FILES", batch_id)
        if any(row["_batch_id"] == batch_id for row in existing_rows):
            return LoadResult("ALREADY_LOADED", batch_id, len(keys))
        records_by_key = {key: self.records(key, multiline) for key in keys}
        if not any(
            filter_valid_records(file_records)
            for file_records in records_by_key.values()
        ):
            return LoadResult("NO_RECORDS", batch_id, len(keys))
        for key, file_records in records_by_key.items():
            self.append(table, key, file_records, batch_id, manifest_key or None)
        return LoadResult(
            "LOADED", batch_id, len(keys), sum(map(len, records_by_key.values()))
        )

    def _visible(self, keys, as_of: datetime) -> dict[str, dict]:
        return {
            key: self.objects[key]
            for key in keys
            if self.objects[key]["last_modified"] <= as_of
        }

    def load_prefix_feeds(self) -> list[tuple]:
        return [
            (feed, self.load(feed.table, feed.multiline, prefix=feed.prefix))
            for feed in self.prefix_feeds
        ]

    def load_manifest_feeds(self) -> list[tuple]:
        return [
            (
                feed,
                manifest,
                self.load(feed.table, feed.multiline, manifest_key=manifest.key),
            )
            for feed, manifest in self.feed_manifests()
        ]
