"""Batch IDs and load-state checks that determine whether a file or batch is new.

There is no separate state store: a file or batch ID is *loaded* if it appears in the lineage
columns of the target table. Lineage is reduced to one row per file or batch before any join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from quayside.functions.columns import first_matching_code
from quayside.operators.integrity import verify_manifests
from quayside.operators.joins import join_skewed
from quayside.operators.manifests import OK, explode_entries
from quayside.operators.prefixes import materialize_and_fingerprint, prefix_batch_id
from quayside.scratch import Scratch, materialize
from quayside.sources.store import LandingStore

FILE_KEY = ["target_table", "_source_file"]
BATCH_KEY = ["target_table", "_batch_id"]


def file_loads(lineage_df: DataFrame) -> DataFrame:
    """Return ``stored_rows``, ``first_loaded_at`` and ``last_loaded_at`` for each table and loaded file."""
    return lineage_df.groupBy(*FILE_KEY).agg(
        count("*").alias("stored_rows"),
        F.min("_ingested_at").alias("first_loaded_at"),
        F.max("_ingested_at").alias("last_loaded_at"),
    )


def batch_loads(lineage_df: DataFrame) -> DataFrame:
    """Return the first append time, ``loaded_at``, for each table and loaded ``batch_id``."""
    return lineage_df.groupBy("target_table", col("_batch_id").alias("batch_id")).agg(
        F.min("_ingested_at").alias("loaded_at")
    )


def skip_loaded_files(files_df: DataFrame, lineage_df: DataFrame) -> DataFrame:
    """Return files with no rows in their target table. Files are matched by URI, so modified files are not reloaded."""
    return files_df.join(lineage_df.select(*FILE_KEY).distinct(), FILE_KEY, "left_anti")


def mark_loaded_files(files_df: DataFrame, lineage_df: DataFrame) -> DataFrame:
    """Add an ``is_loaded`` flag that is true if :func:`skip_loaded_files` would skip the file."""
    loaded_df = (
        lineage_df.select(*FILE_KEY).distinct().selectExpr("*", "true AS is_loaded")
    )
    return files_df.join(loaded_df, FILE_KEY, "left").fillna({"is_loaded": False})


def mark_loaded_batches(batches_df: DataFrame, lineage_df: DataFrame) -> DataFrame:
    """Add ``already_loaded`` and ``loaded_at`` by joining on ``target_table`` and ``batch_id``."""
    joined_df = join_skewed(
        batches_df, batch_loads(lineage_df), ["target_table", "batch_id"], "left"
    )
    return joined_df.selectExpr("*", "loaded_at IS NOT NULL AS already_loaded")


def resolve_manifests(manifests_df: DataFrame, store: LandingStore) -> DataFrame:
    """Return the entries of valid parsed manifests, each with its manifest's batch ID."""
    manifests_df = materialize(manifests_df)
    valid_df = verify_manifests(manifests_df, store).filter(col("code") == OK)
    return explode_entries(manifests_df.join(valid_df, "manifest_key", "left_semi"))


def resolve_prefixes(prefixes_df: DataFrame, store: LandingStore) -> DataFrame:
    """Return the file count and batch ID for each distinct ``prefix``, or ``NOT_FOUND`` if it has no files."""
    prefixes_df = prefixes_df.select("prefix").filter("prefix != ''").distinct()
    files_df = store.list_files(prefixes_df).select("prefix", "object_key")
    _, fingerprints_df = materialize_and_fingerprint(
        files_df, "prefix", Scratch(prefixes_df.sparkSession)
    )
    return prefixes_df.join(fingerprints_df, "prefix", "left").select(
        "prefix",
        coalesce("n_files", lit(0)).alias("n_files"),
        prefix_batch_id("prefix", "fingerprint").alias("batch_id"),
        first_matching_code(OK, NOT_FOUND="fingerprint IS NULL").alias("code"),
    )
