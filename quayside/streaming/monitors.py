"""Streaming monitors for uploads and loads. None uses a watermark, so late data is never dropped."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    floor,
    greatest,
    lag,
    sha2,
    spark_partition_id,
    struct,
    to_json,
    unhex,
    unix_micros,
    when,
    window,
)

from quayside.functions.dates import utc_day
from quayside.functions.keys import is_json
from quayside.operators.audit import parse_audit_lines
from quayside.operators.feeds import feed_files
from quayside.operators.manifests import COMPLETE, distinct_keys, parse_manifests
from quayside.streaming.job import AppendingJob, UpdatingJob


def _deduplicate_stream(rows: DataFrame, n_salts: int = 64) -> DataFrame:
    """Drop duplicate rows, keeping a 32-byte digest of each in state regardless of row size.

    Streaming deduplication shuffles all duplicates of a row to the same task. To avoid skew, rows
    are first salted into ``n_salts`` buckets and deduplicated within each bucket.
    """
    digest = unhex(sha2(to_json(struct("*")), 256))
    salted = rows.withColumn("digest", digest).withColumn(
        "salt", spark_partition_id() % n_salts
    )
    return (
        salted.dropDuplicates(["digest", "salt"])
        .dropDuplicates(["digest"])
        .drop("digest", "salt")
    )


class ArrivalWindows(UpdatingJob):
    """Counts files, empty uploads and bytes per feed and hour. Late files update their event-time window."""

    key = ("target_table", "window_start")

    def __init__(self, objects: DataFrame, feeds: DataFrame, folder: str) -> None:
        hourly_stats = (
            feed_files(objects, feeds)
            .select(
                "*", window("last_modified", "1 hour")["start"].alias("window_start")
            )
            .groupBy(*self.key)
            .agg(
                count("*").alias("n_files"),
                count_if(col("size_bytes") == 0).alias("n_empty"),
                F.sum("size_bytes").alias("total_bytes"),
                F.max("size_bytes").alias("largest_bytes"),
            )
        )
        super().__init__(hourly_stats, folder)


class AuditTotals(UpdatingJob):
    """Counts loads, files and rows per table and day, from audit lines deduplicated within each run."""

    key = ("target_table", "load_day")

    def __init__(self, logs: DataFrame, folder: str) -> None:
        daily_totals = (
            _deduplicate_stream(parse_audit_lines(logs.select("run_id", "log_text")))
            .withColumn("load_day", utc_day("logged_at"))
            .groupBy(*self.key)
            .agg(
                count("*").alias("n_loads"),
                F.sum("source_files").alias("source_files"),
                F.sum("written_rows").alias("written_rows"),
                F.max("logged_at").alias("last_logged_at"),
            )
        )
        super().__init__(daily_totals, folder)


class NewRecordVersions(AppendingJob):
    """Emits each record version exactly once, no matter how often or how late it is reloaded."""

    VERSION = ("target_table", "record_id", "revision", "updated_at", "status", "title")

    def __init__(self, rows: DataFrame, folder: str) -> None:
        versions = rows.filter(
            "record_id IS NOT NULL AND _corrupt_record IS NULL"
        ).select(*self.VERSION)
        super().__init__(_deduplicate_stream(versions), folder)


class UploadSessions(UpdatingJob):
    """Sessionizes uploads per uploader. Inactivity longer than ``gap`` ends a session.

    The state holds one partial session per uploader and time slot. Slots are ``gap`` long, so a
    session boundary cannot fall between uploads in the same slot. This spreads a high-volume
    uploader across all partitions, and each micro-batch writes only the partial sessions it
    updated, even when a late object merges two sessions. Without a watermark, ``session_window``
    would have to re-emit every session in every micro-batch.
    """

    key = ("uploader", "slot")

    def __init__(
        self, objects: DataFrame, folder: str, gap: timedelta = timedelta(minutes=15)
    ) -> None:
        self._gap_micros = gap // timedelta(microseconds=1)
        partial_sessions = (
            objects.filter("uploader IS NOT NULL")
            .groupBy(
                "uploader",
                floor(unix_micros("last_modified") / self._gap_micros).alias("slot"),
            )
            .agg(
                F.min("last_modified").alias("started_at"),
                F.max("last_modified").alias("ended_at"),
                count("*").alias("n_objects"),
                count_if(is_json("object_key")).alias("n_json"),
                F.sum("size_bytes").alias("total_bytes"),
            )
        )
        super().__init__(partial_sessions, folder)

    def result(self) -> DataFrame:
        """Return one row per session, including open ones. The window sorts at most one row per uploader and slot."""
        uploader_window = Window.partitionBy("uploader").orderBy("slot")
        idle_micros = unix_micros("started_at") - unix_micros(
            lag("ended_at").over(uploader_window)
        )
        return (
            super()
            .result()
            .withColumn(
                "session_no",
                count_if(idle_micros > self._gap_micros).over(uploader_window),
            )
            .groupBy("uploader", "session_no")
            .agg(
                F.min("started_at").alias("started_at"),
                F.max("ended_at").alias("ended_at"),
                *(
                    F.sum(name).alias(name)
                    for name in ("n_objects", "n_json", "total_bytes")
                ),
            )
            .drop("session_no")
        )


class BatchReadiness(AppendingJob):
    """Tracks batch readiness by joining complete manifests to their files, which may arrive in any order.

    The stream writes one event when a manifest arrives and one for each of its files. The join key
    is salted and each object is replicated ``n_salts`` times, so a file referenced by many
    manifests does not overload a single state partition.
    """

    # Keeps both sides of the join in one RocksDB instance per partition instead of four.
    extra_settings = {"spark.sql.streaming.join.stateFormatVersion": "3"}

    def __init__(
        self, manifests: DataFrame, objects: DataFrame, folder: str, n_salts: int = 4
    ) -> None:
        complete_manifests = (
            parse_manifests(manifests)
            .filter(col("status") == COMPLETE)
            .select(
                "manifest_key",
                col("last_modified").alias("announced_at"),
                distinct_keys().alias("keys"),
            )
            .selectExpr("*", "bigint(array_size(keys)) AS n_expected")
            .filter("n_expected > 0")
        )
        expected_files = complete_manifests.selectExpr(
            "* EXCEPT (keys)",
            f"pmod(hash(manifest_key), {n_salts}) AS salt",
            "explode(keys) AS object_key",
        )
        landed_files = objects.selectExpr(
            "object_key",
            "last_modified AS landed_at",
            f"explode(sequence(0, {n_salts - 1})) AS salt",
        )
        arrivals = expected_files.join(landed_files, ["object_key", "salt"]).drop(
            "object_key", "salt"
        )
        super().__init__(
            arrivals.unionByName(
                complete_manifests.drop("keys"), allowMissingColumns=True
            ),
            folder,
        )

    def result(self) -> DataFrame:
        """Return expected, arrived and late file counts per manifest, with ``ready_at`` set once all have arrived."""
        all_files_arrived = count("landed_at") == col("n_expected")
        return (
            super()
            .result()
            .groupBy("manifest_key", "n_expected")
            .agg(
                count("landed_at").alias("n_arrived"),
                count_if(expr("landed_at > announced_at")).alias("n_late"),
                when(
                    all_files_arrived, F.max(greatest("announced_at", "landed_at"))
                ).alias("ready_at"),
            )
        )
