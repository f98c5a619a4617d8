"""Queries for a snapshot's batch ids and load state, which determine what a load would skip."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.operators import batches
from quayside.operators.bloom import build_filter, probe_filter
from quayside.operators.feeds import prefix_feeds
from quayside.operators.manifests import parse_manifests
from quayside.queries.workspace import Workspace
from quayside.sources.snapshot import Snapshot


def resolve_manifest_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the batch id and the files to read for each valid manifest."""
    snapshot = Snapshot(spark, data_dir)
    return batches.resolve_manifests(
        parse_manifests(snapshot.manifests), snapshot.store
    ).select(
        "manifest_key",
        "pos",
        "batch_id",
        "id_from_key",
        "object_key",
        snapshot.store.uri().alias("uri"),
    )


def resolve_prefix_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the batch id of each configured or requested prefix, based on a fingerprint of its full listing."""
    snapshot = Snapshot(spark, data_dir)
    prefixes = snapshot.feeds.select("prefix").union(
        snapshot.load_requests.select("prefix")
    )
    return batches.resolve_prefixes(prefixes, snapshot.store)


def skip_loaded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan an incremental load: return the prefix feed files not yet loaded into their target tables."""
    snapshot = Snapshot(spark, data_dir)
    pending = batches.skip_loaded_files(
        snapshot.files(prefix_feeds(snapshot.feeds)), snapshot.bronze_rows
    )
    return pending.selectExpr(
        "target_table", "object_key", "_source_file AS uri", "size_bytes"
    )


def skip_loaded_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and when each readable feed manifest's batch id was loaded into the target table."""
    snapshot = Snapshot(spark, data_dir)
    load_status = batches.mark_loaded_batches(
        snapshot.parsed_feed_manifests().filter("readable"), snapshot.bronze_rows
    )
    return load_status.select(
        "target_table", "manifest_key", "batch_id", "already_loaded", "loaded_at"
    )


def approx_loaded_file_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist a Bloom filter of the loaded files, and check every feed file against it."""
    workspace = Workspace(spark, data_dir, empty=True)
    table = "lake.state.loaded_files"
    workspace.warehouse.overwrite(
        table, build_filter(workspace.snapshot.bronze_rows, batches.FILE_KEY)
    )
    probe_results = probe_filter(
        workspace.snapshot.files(),
        batches.FILE_KEY,
        workspace.warehouse.read(table),
        "maybe_loaded",
    )
    return probe_results.select("target_table", "object_key", "maybe_loaded")
