"""Reports on landing zone contents, including orphaned and duplicate files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    map_from_arrays,
    octet_length,
    percentile_approx,
    sha2,
    struct,
)

from quayside.functions.columns import first_matching_code
from quayside.functions.keys import parent_prefix, is_json
from quayside.operators.feeds import files_with_feeds
from quayside.operators.joins import join_skewed
from quayside.operators.ordering import with_row_number
from quayside.scratch import materialize


def numbered_listing(files: DataFrame) -> DataFrame:
    """List each feed's files with their ``uri`` and a row number, ``file_no``, ordered by key."""
    listing = files.selectExpr(
        "target_table", "object_key", "_source_file AS uri", "size_bytes"
    )
    return with_row_number(listing, ["target_table"], ["object_key"], "file_no").drop(
        "group_total"
    )


def storage_rollup(objects: DataFrame) -> DataFrame:
    """Roll up object counts and bytes for every folder at every depth.

    Objects are pre-aggregated by parent folder, so only the subtotals are exploded to ancestor folders.
    """
    aggregations = {
        "n_objects": count("*"),
        "n_json": count_if(is_json("object_key")),
        "n_empty": count_if(col("size_bytes") == 0),
        "total_bytes": F.sum("size_bytes"),
    }
    folder_totals = objects.groupBy(parent_prefix("object_key").alias("innermost")).agg(
        *(total.alias(name) for name, total in aggregations.items()),
        F.max("last_modified").alias("newest"),
    )
    return (
        folder_totals.filter("innermost != ''")
        .selectExpr(
            "*",
            "explode(sequence(1, length(innermost) - length(replace(innermost, '/', '')))) AS depth",
        )
        .groupBy(
            expr("concat(substring_index(innermost, '/', depth), '/')").alias("folder"),
            "depth",
        )
        .agg(
            *(F.sum(name).alias(name) for name in aggregations),
            F.max("newest").alias("newest"),
        )
    )


def orphan_files(objects: DataFrame, feeds: DataFrame, entries: DataFrame) -> DataFrame:
    """Find JSON files that are not covered by any prefix feed or manifest entry.

    ``reason`` is ``UNLISTED`` under a manifest feed's prefix and ``NO_FEED`` otherwise.
    """
    return (
        files_with_feeds(objects, feeds)
        .filter("NOT exists(feeds, feed -> feed.manifest_prefix IS NULL)")
        .withColumn(
            "reason", first_matching_code("NO_FEED", UNLISTED=array_size("feeds") > 0)
        )
        .select("object_key", "reason", "size_bytes", "last_modified", "uploader")
        .join(entries.select("object_key").distinct(), "object_key", "left_anti")
    )


def identical_files(objects: DataFrame) -> DataFrame:
    """Return non-empty JSON files with duplicate content, each with the key of the earliest copy."""
    checksums = materialize(
        objects.filter(is_json("object_key") & (octet_length("body") > 0)).select(
            "object_key", "last_modified", sha2("body", 256).alias("sha256")
        )
    )
    earliest_key = F.min(struct("last_modified", "object_key"))["object_key"]
    copy_counts = checksums.groupBy("sha256").agg(
        count("*").alias("n_copies"), earliest_key.alias("original_key")
    )
    duplicates = join_skewed(checksums, copy_counts.filter("n_copies > 1"), ["sha256"])
    return duplicates.select("object_key", "sha256", "n_copies", "original_key")


def file_size_quantiles(
    files: DataFrame, percentiles: Sequence[int] = (10, 50, 90, 99)
) -> DataFrame:
    """Estimate file size percentiles per feed, using a mergeable sketch with a rank error of 0.1%."""
    sizes = percentile_approx(
        "size_bytes", [percentile / 100 for percentile in percentiles], 1000
    )
    return (
        files.groupBy("target_table")
        .agg(
            count("*").alias("n_files"),
            map_from_arrays(lit(list(percentiles)), sizes).alias("sizes"),
        )
        .select(
            "target_table", "n_files", explode("sizes").alias("pct", "approx_bytes")
        )
        .select("target_table", "pct", "n_files", "approx_bytes")
    )
