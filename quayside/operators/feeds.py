"""Feeds: saved configurations that map a prefix, and optionally manifests, to a target table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from quayside.functions.keys import is_json, strip_leading_slashes
from quayside.operators.prefixes import PrefixSet


def prefix_feeds(feeds_df: DataFrame) -> DataFrame:
    """Return the feeds that load all files under their prefix."""
    return feeds_df.filter("manifest_prefix IS NULL")


def manifest_feeds(feeds_df: DataFrame) -> DataFrame:
    """Return the feeds that load only files listed in a manifest."""
    return feeds_df.filter("manifest_prefix IS NOT NULL")


def table_names(df: DataFrame) -> list[str]:
    """Return the sorted, distinct target table names. Collects one row per table, regardless of table size."""
    return sorted(
        row.target_table for row in df.select("target_table").distinct().collect()
    )


def _data_prefixes(feeds_df: DataFrame) -> PrefixSet:
    return PrefixSet(feeds_df, strip_leading_slashes("prefix"))


def feed_files(objects_df: DataFrame, feeds_df: DataFrame) -> DataFrame:
    """Return one row per feed and JSON file under its prefix, with ``target_table`` and ``multiline``."""
    files_df = objects_df.filter(is_json("object_key"))
    return (
        _data_prefixes(feeds_df)
        .pair(files_df, "object_key")
        .drop("prefix", "manifest_prefix")
    )


def files_with_feeds(objects_df: DataFrame, feeds_df: DataFrame) -> DataFrame:
    """Return one row per JSON file, with its matching feeds in a possibly empty ``feeds`` array."""
    return _data_prefixes(feeds_df).tag(
        objects_df.filter(is_json("object_key")), "object_key", "feeds"
    )


def feed_manifests(manifests_df: DataFrame, feeds_df: DataFrame) -> DataFrame:
    """Return one row per feed and matching manifest, with ``target_table`` and ``multiline``."""
    prefixes = PrefixSet(feeds_df, col("manifest_prefix"))
    return prefixes.pair(manifests_df, "manifest_key").drop("prefix", "manifest_prefix")
