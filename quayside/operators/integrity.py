"""Validate manifest entries against the store. Each object is hashed once, even if referenced repeatedly."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, expr, sha2

from quayside.functions.columns import first_matching_code
from quayside.operators.joins import join_skewed, disable_broadcast
from quayside.operators.manifests import (
    distinct_keys,
    document_error_code,
    explode_entries,
    key_error_code,
    metadata_error_code,
    first_error_or_ok,
)
from quayside.scratch import Scratch, materialize
from quayside.sources.store import LandingStore

# An entry's first failure, as a struct that sorts by validation phase and then by entry position.
_RANKED_FAILURE = """cast(
    CASE
        WHEN document_fault IS NOT NULL THEN struct(1, NULL AS pos, NULL AS object_key, document_fault AS code, NULL)
        WHEN key_fault IS NOT NULL THEN struct(2, pos, object_key, key_fault AS code, NULL)
        WHEN repeat_fault IS NOT NULL THEN struct(3, NULL AS pos, NULL AS object_key, repeat_fault AS code, NULL)
        WHEN object_fault IS NOT NULL THEN struct(4, pos, object_key, object_fault AS code,
            CASE object_fault
                WHEN 'SIZE_MISMATCH' THEN concat('expected ', size_bytes, ' bytes, found ', actual_size)
                WHEN 'SHA256_MISMATCH' THEN concat('expected ', sha256, ', found ', actual_sha256)
            END)
    END AS struct<phase: int, pos: int, object_key: string, code: string, detail: string>)"""


def _content_error_code() -> Column:
    return first_matching_code(
        MISSING_OBJECT="actual_size IS NULL",
        SIZE_MISMATCH="actual_size != size_bytes",
        SHA256_MISMATCH="actual_sha256 IS DISTINCT FROM sha256",
    )


def missing_objects(entries_df: DataFrame, objects_df: DataFrame) -> DataFrame:
    """Return keys listed in a manifest but missing from the store, with their first position in the manifest."""
    keyed_entries_df = entries_df.filter("object_key IS NOT NULL")
    missing_df = join_skewed(
        keyed_entries_df, objects_df.select("object_key"), ["object_key"], "left_anti"
    )
    return missing_df.groupBy("manifest_key", "object_key").agg(
        F.min("pos").alias("first_pos")
    )


def check_sizes(entries_df: DataFrame, objects_df: DataFrame) -> DataFrame:
    """Compare declared and actual sizes for entries that have both, using only metadata."""
    actual_sizes_df = objects_df.selectExpr("object_key", "size_bytes AS actual_size")
    return (
        entries_df.filter("size_bytes IS NOT NULL")
        .join(actual_sizes_df, "object_key")
        .selectExpr(
            "manifest_key",
            "pos",
            "object_key",
            "size_bytes AS expected_size",
            "actual_size",
        )
        .withColumn(
            "code",
            first_matching_code("OK", SIZE_MISMATCH="actual_size != expected_size"),
        )
    )


def check_checksums(
    entries_df: DataFrame, objects_df: DataFrame, store: LandingStore
) -> DataFrame:
    """Compare declared and computed SHA-256 checksums. Only objects of the declared size are fetched and hashed."""
    join_keys = ["object_key", "size_bytes"]
    size_matched_df = materialize(
        entries_df.filter("sha256 IS NOT NULL")
        .join(objects_df.select(*join_keys), join_keys, "left_semi")
        .selectExpr("manifest_key", "pos", "object_key", "sha256 AS expected_sha256")
    )
    checksums_df = store.with_bodies(
        size_matched_df.select("object_key").distinct()
    ).select("object_key", sha2("body", 256).alias("actual_sha256"))
    code = first_matching_code("OK", SHA256_MISMATCH="actual_sha256 != expected_sha256")
    joined_df = join_skewed(size_matched_df, checksums_df, ["object_key"])
    return joined_df.select(
        *size_matched_df.columns, "actual_sha256", code.alias("code")
    )


def verify_payloads(entries_df: DataFrame, payloads_df: DataFrame) -> DataFrame:
    """Validate each JSON object entry against the ``body`` bytes for its key, ignoring the store's size metadata."""
    payload_stats_df = payloads_df.selectExpr(
        "object_key",
        "bigint(octet_length(body)) AS actual_size",
        "sha2(body, 256) AS actual_sha256",
    )
    return (
        entries_df.filter("is_object")
        .join(payload_stats_df, "object_key")
        .select(
            "manifest_key",
            "pos",
            "actual_size",
            first_error_or_ok(metadata_error_code(), _content_error_code()).alias(
                "code"
            ),
        )
    )


def verify_manifests(
    manifests_df: DataFrame, store: LandingStore, scratch: Scratch | None = None
) -> DataFrame:
    """Return one all-or-nothing validation result per parsed manifest: ``code`` is ``OK`` or its first failure.

    Failures are ranked by phase (document, keys, uniqueness, objects), then by entry position.
    ``pos`` and ``object_key`` identify the entry for entry-level failures, and ``detail`` gives the
    expected and actual values of a mismatch. The result retains ``last_modified`` and ``batch_id``, and
    adds ``n_entries`` and ``complete_at``, the latest upload time of the manifest's objects.
    """
    declared_sizes_df = (
        explode_entries(manifests_df.filter(document_error_code().isNull()))
        .select("object_key", "size_bytes")
        .dropna()
    )
    checked_df = manifests_df.withColumns(
        {
            "n_entries": expr("bigint(array_size(entries))"),
            "document_fault": document_error_code(),
            "repeat_fault": first_matching_code(
                DUPLICATE_KEY=array_size(distinct_keys()) < array_size("entries")
            ),
        }
    )
    objects_df = disable_broadcast(store.inspect(declared_sizes_df, scratch))
    entries_df = join_skewed(
        explode_entries(checked_df, keep_empty=True), objects_df, ["object_key"], "left"
    )
    return (
        entries_df.withColumns(
            {
                "key_fault": key_error_code(),
                "object_fault": coalesce(metadata_error_code(), _content_error_code()),
            }
        )
        .groupBy("manifest_key", "last_modified", "batch_id", "n_entries")
        .agg(
            expr(f"min({_RANKED_FAILURE}) AS failure"),
            F.max("uploaded_at").alias("complete_at"),
        )
        .selectExpr(
            "* EXCEPT (failure)",
            "coalesce(failure.code, 'OK') AS code",
            "failure.* EXCEPT (phase, code)",
        )
    )
