"""A snapshot of a landing zone and its loader state, exported as six Parquet tables in one folder."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quayside.operators.feeds import feed_files, feed_manifests
from quayside.operators.manifests import explode_entries, parse_manifests
from quayside.schemas import BRONZE_SCHEMA, with_target_table
from quayside.sources.table_store import TableStore


@dataclass(frozen=True)
class Snapshot:
    """Reads the tables at ``<folder>/<name>.parquet``. ``root`` is the URI of the bucket they describe."""

    spark: SparkSession
    folder: str
    root: str = "s3a://rawzone"

    def _read(self, name: str, schema: str | StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}.parquet")

    @cached_property
    def feeds(self) -> DataFrame:
        """One row per target table. ``manifest_prefix`` is null if the feed loads by prefix."""
        return self._read(
            "feeds",
            "target_table string, prefix string, manifest_prefix string, multiline boolean",
        )

    @cached_property
    def objects(self) -> DataFrame:
        """The landing zone objects, excluding manifests."""
        return self._read(
            "landing_objects",
            "object_key string, size_bytes bigint, last_modified timestamp, uploader string, body binary",
        )

    @cached_property
    def manifests(self) -> DataFrame:
        return self._read(
            "manifests", "manifest_key string, last_modified timestamp, body binary"
        )

    @cached_property
    def bronze_rows(self) -> DataFrame:
        """The rows of all target tables, identified by a ``target_table`` column."""
        return self._read("bronze_rows", with_target_table(BRONZE_SCHEMA))

    @cached_property
    def load_requests(self) -> DataFrame:
        """The scheduler's request queue, with raw arguments as submitted."""
        return self._read(
            "load_requests",
            "request_id bigint, requested_at timestamp, target_table string,"
            " manifest_key string, prefix string, multiline boolean",
        )

    @cached_property
    def job_logs(self) -> DataFrame:
        """Log messages from previous runs, as received by the log collector."""
        return self._read(
            "job_logs",
            "run_id bigint, received_at timestamp, host_name string, log_text string",
        )

    @cached_property
    def store(self) -> TableStore:
        return TableStore(self.root, self.objects, self.manifests)

    def files(self, feeds: DataFrame | None = None) -> DataFrame:
        """Return one row per (feed, file), with the file's URI as ``_source_file``. Defaults to all feeds."""
        files = feed_files(self.objects, self.feeds if feeds is None else feeds)
        return files.withColumn("_source_file", self.store.uri())

    def entries(self) -> DataFrame:
        """Return one row per manifest entry."""
        return explode_entries(parse_manifests(self.manifests))

    def parsed_feed_manifests(self) -> DataFrame:
        """Return the parsed manifests, one row per (feed, manifest)."""
        return parse_manifests(feed_manifests(self.manifests, self.feeds))
