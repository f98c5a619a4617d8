"""Validate load requests and build them from feed definitions.

A request specifies a ``target_table``, a layout (``multiline``) and exactly one source, either a
``manifest_key`` or a ``prefix``. It may also have a ``turn``, a sort key that orders the requests for
its table, and an ``as_of`` cutoff, after which uploads are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from quayside.functions.columns import first_matching_code
from quayside.functions.dates import utc_midnight, utc_week_start
from quayside.functions.keys import is_table_name
from quayside.operators.feeds import feed_files, feed_manifests, prefix_feeds
from quayside.session import create_local_df

DEFAULT_TABLE = "lake.bronze.raw_json"


def validate_requests(requests_df: DataFrame) -> DataFrame:
    """Fill in the default table and layout, add a validation ``code``, and set ``load_mode`` where it is ``OK``."""
    has_manifest, has_prefix = (
        coalesce(col(source) != "", lit(False)) for source in ("manifest_key", "prefix")
    )
    code = first_matching_code(
        "OK",
        BAD_TABLE_NAME=~is_table_name("target_table"),
        BOTH_SOURCES=has_manifest & has_prefix,
        NO_SOURCE=~has_manifest & ~has_prefix,
    )
    return (
        requests_df.fillna({"target_table": DEFAULT_TABLE, "multiline": False})
        .withColumn("code", code)
        .withColumn(
            "load_mode",
            when(
                col("code") == "OK",
                first_matching_code("prefix", manifest=has_manifest),
            ),
        )
    )


def build_single_request(
    spark: SparkSession,
    table: str,
    *,
    manifest_key: str | None = None,
    prefix: str | None = None,
    multiline: bool = False,
) -> DataFrame:
    schema = (
        "target_table string, manifest_key string, prefix string, multiline boolean"
    )
    return create_local_df(spark, [(table, manifest_key, prefix, multiline)], schema)


def build_queued_requests(queue_df: DataFrame) -> DataFrame:
    """Build requests from a scheduler queue, using the due time as both sort key and upload cutoff."""
    return queue_df.selectExpr(
        "*", "struct(requested_at, request_id) AS turn", "requested_at AS as_of"
    )


def build_prefix_requests(feeds_df: DataFrame) -> DataFrame:
    """Build one request per prefix feed."""
    return prefix_feeds(feeds_df).select("target_table", "multiline", "prefix")


def build_weekly_prefix_requests(
    feeds_df: DataFrame, objects_df: DataFrame
) -> DataFrame:
    """Build one request per prefix feed and week in which a file landed, with ``run_at`` at the end of that week."""
    week_end = utc_midnight(date_add(utc_week_start("last_modified"), 7))
    schedule_df = (
        feed_files(objects_df, prefix_feeds(feeds_df))
        .select("target_table", week_end.alias("run_at"))
        .distinct()
    )
    return (
        build_prefix_requests(feeds_df)
        .join(schedule_df, "target_table")
        .withColumns(
            {
                "turn": col("run_at"),
                "as_of": timestamp_micros(unix_micros("run_at") - 1),
            }
        )
    )


def build_manifest_requests(feeds_df: DataFrame, manifests_df: DataFrame) -> DataFrame:
    """Build one request per feed manifest, to be run in upload order."""
    return feed_manifests(manifests_df, feeds_df).selectExpr(
        "target_table",
        "multiline",
        "manifest_key",
        "struct(last_modified, manifest_key) AS turn",
    )
