"""Queries that read, validate and write a snapshot's manifests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size

from quayside.operators import integrity
from quayside.operators.manifests import (
    document_error_code,
    duplicate_keys,
    explode_entries,
    key_error_code,
    metadata_error_code,
    first_error_or_ok,
    parse_manifests,
)
from quayside.queries.workspace import Workspace
from quayside.reports.manifests import (
    batch_row_counts,
    find_overlap_groups,
    reused_batch_ids,
)
from quayside.scratch import materialize
from quayside.sinks.manifests import write_manifests
from quayside.sources.snapshot import Snapshot


def read_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each manifest's status, its entry count, and whether it is readable, complete and non-empty."""
    return parse_manifests(Snapshot(spark, data_dir).manifests).select(
        "manifest_key",
        "status",
        array_size("entries").cast("bigint").alias("n_files"),
        first_error_or_ok(document_error_code()).alias("code"),
    )


def explode_manifest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per manifest entry with its position, normalized key, URI, size and checksum."""
    snapshot = Snapshot(spark, data_dir)
    uri = snapshot.store.uri().alias("uri")
    return snapshot.entries().select(
        "manifest_key", "pos", "object_key", uri, "size_bytes", "sha256"
    )


def check_manifest_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return two independent validation codes per entry: one for its key, one for its size and checksum."""
    validation_codes = first_error_or_ok(key_error_code()).alias(
        "key_code"
    ), first_error_or_ok(metadata_error_code()).alias("metadata_code")
    return (
        Snapshot(spark, data_dir)
        .entries()
        .select("manifest_key", "pos", *validation_codes)
    )


def check_manifest_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List entries whose key is missing, blank or not a JSON file, for producers to fix."""
    entries = Snapshot(spark, data_dir).entries()
    return entries.select(
        "manifest_key", "pos", "object_key", key_error_code().alias("code")
    ).filter("code IS NOT NULL")


def check_integrity_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """List entries that lack the valid size or checksum needed for verification, for producers to fix."""
    entries = Snapshot(spark, data_dir).entries()
    return entries.select(
        "manifest_key", "pos", "object_key", metadata_error_code().alias("code")
    ).filter("code IS NOT NULL")


def find_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files listed more than once in the same manifest."""
    return duplicate_keys(Snapshot(spark, data_dir).entries())


def find_missing_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys that are listed in a manifest but missing from the object store."""
    snapshot = Snapshot(spark, data_dir)
    return integrity.missing_objects(snapshot.entries(), snapshot.objects)


def check_object_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare declared and stored sizes without reading file contents."""
    snapshot = Snapshot(spark, data_dir)
    return integrity.check_sizes(snapshot.entries(), snapshot.objects)


def check_object_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare declared and recomputed checksums for listed files whose size matches."""
    snapshot = Snapshot(spark, data_dir)
    return integrity.check_checksums(
        snapshot.entries(), snapshot.objects, snapshot.store
    )


def verify_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify each entry against the file contents, ignoring the store's metadata."""
    snapshot = Snapshot(spark, data_dir)
    return integrity.verify_payloads(snapshot.entries(), snapshot.objects)


def verify_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the loader's all-or-nothing validation on each manifest and report its first failure, if any."""
    snapshot = Snapshot(spark, data_dir)
    parsed_manifests = materialize(parse_manifests(snapshot.manifests))
    return integrity.verify_manifests(parsed_manifests, snapshot.store).select(
        "manifest_key", "code", "pos", "object_key"
    )


def build_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and verify manifests for every folder's files, then read back and return their entries."""
    workspace = Workspace(spark, data_dir)
    manifests = write_manifests(workspace.snapshot.store, workspace.folder("manifests"))
    return explode_entries(manifests).select(
        "batch_id", "pos", "object_key", "size_bytes", "sha256"
    )


def count_batch_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run each feed manifest, counting the files and rows it would load and flagging empty batches."""
    snapshot = Snapshot(spark, data_dir)
    return batch_row_counts(snapshot.parsed_feed_manifests(), snapshot.store)


def find_reused_batch_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find batch IDs reused for different file sets. A load would silently skip all but the first set."""
    return reused_batch_ids(Snapshot(spark, data_dir).parsed_feed_manifests())


def manifest_overlap_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups of overlapping manifests that must be replayed together, with their replay order."""
    return find_overlap_groups(Snapshot(spark, data_dir).parsed_feed_manifests())
