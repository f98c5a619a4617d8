"""Reports on manifest contents and overlap. ``parsed_df`` holds parsed feed manifests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_size,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    explode,
    explode_outer,
    lit,
    sha2,
    sort_array,
    struct,
    to_json,
    transform,
    zeroifnull,
)

from quayside.functions.keys import is_json
from quayside.operators.components import connected_components
from quayside.operators.joins import join_skewed
from quayside.operators.manifests import COMPLETE, distinct_keys
from quayside.operators.ordering import with_row_number
from quayside.operators.records import validate_file_records
from quayside.scratch import materialize
from quayside.sources.store import LandingStore


def batch_row_counts(parsed_df: DataFrame, store: LandingStore) -> DataFrame:
    """Count the files and rows of each non-empty manifest as a dry run. Shared files are parsed once."""
    file_cols = ["object_key", "multiline"]
    entries_df = materialize(
        parsed_df.filter("array_size(entries) > 0").select(
            "target_table",
            "manifest_key",
            "multiline",
            explode_outer(distinct_keys()).alias("object_key"),
        )
    )
    counts_df = validate_file_records(
        store.with_bodies(
            entries_df.filter(is_json("object_key")).select(*file_cols).distinct()
        )
    )
    return (
        join_skewed(
            entries_df,
            counts_df.select(*file_cols, "n_records", "n_corrupt"),
            file_cols,
            "left",
        )
        .groupBy("target_table", "manifest_key")
        .agg(
            count("n_records").alias("source_files"),
            zeroifnull(F.sum("n_records")).alias("source_rows"),
            zeroifnull(F.sum("n_corrupt")).alias("corrupt_rows"),
        )
        .withColumn("is_empty", col("source_rows") == 0)
    )


def reused_batch_ids(parsed_df: DataFrame) -> DataFrame:
    """Find batch ids shared by complete manifests that list different sets of files.

    Only the first manifest of a batch id is loaded; ``n_skipped_files`` counts files listed only by the others.
    """
    batch_cols = ["target_table", "batch_id"]
    manifests_df = materialize(
        parsed_df.filter(col("status") == COMPLETE)
        .select(
            *batch_cols,
            "last_modified",
            "manifest_key",
            sort_array(distinct_keys()).alias("keys"),
        )
        .filter("array_size(keys) > 0")
    )
    reused_df = (
        manifests_df.groupBy(*batch_cols)
        .agg(
            count("*").alias("n_manifests"),
            count_distinct(sha2(to_json("keys"), 256)).alias("n_file_sets"),
            F.min(
                struct(
                    "last_modified", "manifest_key", array_size("keys").alias("n_keys")
                )
            ).alias("earliest"),
        )
        .filter("n_file_sets > 1")
    )
    file_counts_df = (
        manifests_df.select(*batch_cols, explode("keys"))
        .distinct()
        .groupBy(*batch_cols)
        .count()
    )
    return reused_df.join(file_counts_df, batch_cols).selectExpr(
        *batch_cols,
        "n_manifests",
        "n_file_sets",
        "earliest.manifest_key AS first_manifest",
        "count - earliest.n_keys AS n_skipped_files",
    )


def find_overlap_groups(parsed_df: DataFrame) -> DataFrame:
    """Group each feed's readable manifests that are connected by shared files or batch ids, in replay order.

    Manifests that share a file or batch id are linked to the one with the smallest key rather than
    pairwise, so the number of edges grows linearly with the number of manifests.
    """
    overlap_keys = array_append(
        transform(distinct_keys(), lambda key: concat(lit("file "), key)),
        concat(lit("batch "), "batch_id"),
    )
    manifests_df = materialize(
        parsed_df.filter("readable").select(
            "target_table",
            "manifest_key",
            "last_modified",
            concat_ws(" ", "target_table", "manifest_key").alias("node"),
            overlap_keys.alias("things"),
        )
    )
    join_keys = ["target_table", "thing"]
    node_keys_df = manifests_df.select(
        "target_table", "node", explode("things").alias("thing")
    )
    hubs_df = (
        node_keys_df.groupBy(*join_keys)
        .agg(F.min("node").alias("parent"), count("*").alias("n"))
        .filter("n > 1")
    )
    components_df = connected_components(
        join_skewed(node_keys_df, hubs_df, join_keys).filter("node != parent")
    )

    grouped_df = manifests_df.join(components_df, "node", "left").selectExpr(
        "target_table",
        "manifest_key",
        "last_modified",
        "substring(coalesce(parent, node), length(target_table) + 2) AS group_key",
    )
    ordered_df = with_row_number(
        grouped_df,
        ["target_table", "group_key"],
        ["last_modified", "manifest_key"],
        "replay_no",
    )
    return ordered_df.selectExpr(
        "target_table",
        "manifest_key",
        "group_key",
        "group_total AS group_size",
        "replay_no",
    )
