"""Tests for code paths that handle large or skewed data, triggered on small inputs by lowering thresholds."""

from __future__ import annotations

import random
from itertools import accumulate, pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode

from quayside import Snapshot
from quayside.operators.bloom import build_filter, probe_filter
from quayside.operators.components import connected_components
from quayside.operators.joins import join_skewed
from quayside.operators.ordering import with_running_total
from quayside.operators.prefixes import PrefixSet, fingerprint_in_blocks
from quayside.reports.loads import unusual_batches
from quayside.session import settings, create_local_df
from tests.support.compare import assert_same_rows
from tests.support.plans import get_query_plan
from tests.support.rules import sha256


@pytest.fixture(autouse=True)
def as_on_a_cluster(spark):
    """Simulate a cluster: use multiple shuffle partitions, disable auto-broadcast and lower the skew thresholds."""
    conf_overrides = {
        "spark.sql.shuffle.partitions": "7",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with settings(spark, conf_overrides):
        yield


def test_skew_join_splits_hot_key_when_joining_to_own_aggregate(spark):
    skewed_df = spark.range(0, 90_000, 1, 8).selectExpr(
        "id", "if(id % 3 = 0, -1, id % 1000) AS key"
    )
    joined_df = join_skewed(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    totals_df = joined_df.groupBy("key", "count").agg(
        count("*").alias("n"), F.sum("id")
    )
    assert sum(row["count"] == row.n for row in totals_df.collect()) == 1001
    assert "skew=true" in get_query_plan(totals_df)


def test_running_totals_continue_across_range_partitions(spark):
    groups = {"hot": range(900), "cold": range(5), "single": range(1)}
    df = create_local_df(
        spark,
        [(name, n) for name in groups for n in reversed(groups[name])],
        "name string, n bigint",
    )
    totals_df = with_running_total(df, ["name"], ["n"], col("n"), "total").select(
        "name", "n", "total", "group_total"
    )
    assert_same_rows(
        totals_df.collect(),
        [
            (name, n, total, sum(groups[name]))
            for name in groups
            for n, total in enumerate(accumulate(groups[name]))
        ],
    )


def test_fingerprints_do_not_depend_on_blocks_or_partitions(spark):
    keys = [f"in/{char}{i}.json" for char in "aZ￮\U0001f600" for i in range(100)]
    listings = {"hot": keys, "few": keys[:3], "one": keys[-1:]}
    rows = [(name, key) for name in listings for key in listings[name]]
    fingerprints_df = fingerprint_in_blocks(
        create_local_df(spark, rows, "name string, object_key string"), "name", 16
    )
    assert_same_rows(
        fingerprints_df.collect(),
        [
            (name, len(listing), sha256("\n".join(sorted(listing)).encode()))
            for name, listing in listings.items()
        ],
    )


@pytest.mark.parametrize("max_inline", [0, 64])
def test_prefix_matches_do_not_depend_on_inline_threshold(spark, max_inline):
    prefixes = ["", "a", "a/", "a/", "a/b", "b/", "ab", "é😀/", "%", "a/b/c/d"]
    keys = ["a", "a/b/c", "ab/c", "b", "é😀/x", "%x", "A/b"]
    keys_df = create_local_df(spark, [(key,) for key in keys], "key string")
    matcher = PrefixSet(
        create_local_df(spark, [(p,) for p in prefixes], "prefix string"),
        col("prefix"),
        max_inline,
    )
    expected = [
        (key, prefix) for key in keys for prefix in prefixes if key.startswith(prefix)
    ]
    assert_same_rows(
        matcher.pair(keys_df, "key").select("key", "prefix").collect(), expected
    )
    assert_same_rows(
        matcher.tag(keys_df, "key", "found")
        .select("key", explode("found.prefix"))
        .collect(),
        expected,
    )


def test_connected_components_merges_chain_and_star_graphs_across_tasks(spark):
    nodes = [f"{i:03d}" for i in random.Random(1).sample(range(300), 300)]
    chain = nodes[:150]
    star = nodes[150:298]
    pair = nodes[298:]
    edges = [*pairwise(chain), *((star[0], node) for node in star[1:]), pair]
    edges = create_local_df(
        spark, [(max(edge), min(edge)) for edge in edges], "node string, parent string"
    )
    assert_same_rows(
        connected_components(edges, links_per_chunk=10).collect(),
        [
            (node, min(component))
            for component in (chain, star, pair)
            for node in component
            if node != min(component)
        ],
    )


def test_batch_history_spans_chunk_boundaries(spark, odd_dir):
    bronze_df = Snapshot(spark, odd_dir).bronze_rows
    assert_same_rows(
        unusual_batches(bronze_df, stretch=7).collect(),
        unusual_batches(bronze_df).collect(),
    )


@pytest.mark.parametrize(
    ("max_blocks", "false_positives"), [(None, 200), (100, 20_000)]
)
def test_bloom_filter_has_no_false_negatives(spark, max_blocks, false_positives):
    keys_df = spark.range(40_000).selectExpr("id", "concat('file-', id) AS key")
    bloom_filter_df = build_filter(keys_df.filter("id < 20000"), ["key"], max_blocks)
    matched_df = probe_filter(keys_df, ["key"], bloom_filter_df, "maybe").filter(
        "maybe"
    )
    n_true_positives, n_false_positives = matched_df.selectExpr(
        "count_if(id < 20000)", "count_if(id >= 20000)"
    ).first()
    assert n_true_positives == 20_000
    assert n_false_positives < false_positives
    assert bloom_filter_df.count() * len(bloom_filter_df.columns) * 8 <= 4 * 20_000
