"""Write manifests for files that landed without one, so that they can be loaded in verified mode."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_agg,
    col,
    concat_ws,
    current_timestamp,
    expr,
    format_string,
    lit,
    sha2,
    sort_array,
    struct,
    to_json,
)

from quayside.errors import LoadError
from quayside.functions.keys import IS_HIDDEN, parent_prefix, is_json
from quayside.operators.integrity import verify_manifests
from quayside.operators.manifests import COMPLETE, OK, parse_manifests
from quayside.operators.ordering import with_row_number
from quayside.scratch import materialize
from quayside.sources.table_store import TableStore

FILES_PER_MANIFEST = 1000


def build_manifests(
    objects_df: DataFrame, files_per_manifest: int = FILES_PER_MANIFEST
) -> DataFrame:
    """Build manifests (``manifest_key, last_modified, body``) for all non-empty, non-hidden JSON files.

    Each folder's files are sorted by key and split into batches with the ids ``<folder>#0``,
    ``<folder>#1`` and so on. Bodies are hashed once, during the scan, so only digests are shuffled.
    """
    files_df = (
        objects_df.filter(is_json("object_key"))
        .filter(f"size_bytes > 0 AND NOT {IS_HIDDEN}")
        .select(
            parent_prefix("object_key").alias("folder"),
            col("object_key").alias("key"),
            "size_bytes",
            sha2("body", 256).alias("sha256"),
        )
    )
    batches_df = (
        with_row_number(materialize(files_df), ["folder"], ["key"], "file_no")
        .groupBy(
            "folder", expr(f"(file_no - 1) DIV {files_per_manifest}").alias("group_no")
        )
        .agg(
            sort_array(array_agg(struct("key", "size_bytes", "sha256"))).alias("files")
        )
    )
    batch_id = concat_ws("#", "folder", "group_no")
    manifest_struct = struct(
        batch_id.alias("batch_id"), lit(COMPLETE).alias("status"), "files"
    )
    return batches_df.select(
        format_string("manifests/%spart-%05d.json", "folder", "group_no").alias(
            "manifest_key"
        ),
        current_timestamp().alias("last_modified"),
        to_json(manifest_struct).cast("binary").alias("body"),
    )


def write_manifests(store: TableStore, folder: str) -> DataFrame:
    """Write manifests for the store's files as a table, verify them as a load would, and return them parsed."""
    manifests_df = build_manifests(store.objects)
    manifests_df.write.parquet(folder)
    written_df = manifests_df.sparkSession.read.schema(manifests_df.schema).parquet(
        folder
    )
    parsed_df = materialize(parse_manifests(written_df))
    failure = (
        verify_manifests(parsed_df, replace(store, manifests=written_df))
        .filter(col("code") != OK)
        .first()
    )
    if failure is not None:
        raise LoadError(
            failure.code, f"{failure.manifest_key} was written but does not verify"
        )
    return parsed_df
