"""Tests that query plans avoid expensive operations regardless of data size."""

from __future__ import annotations

import re

import pytest

from quayside import Snapshot
from quayside.operators.requests import build_single_request
from quayside.plans.resolution import RequestQueue, Resolver
from quayside.queries import all_queries
from quayside.scratch import Scratch
from quayside.session import settings
from tests.support.plans import get_query_plan

METADATA_ONLY_QUERIES = [
    "approx_file_size_quantiles",
    "check_object_sizes",
    "feed_backlog",
    "find_missing_objects",
    "find_orphan_files",
    "landing_storage_rollup",
    "plan_landing_cleanup",
    "predict_file_rows",
    "skip_loaded_files",
    "trace_record_lineage",
]


@pytest.fixture
def plan(spark, sample_dir, name) -> str:
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan_text = get_query_plan(all_queries()[name](spark, sample_dir))
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan_text)
    return plan_text


@pytest.mark.parametrize("name", METADATA_ONLY_QUERIES)
def test_metadata_queries_prune_body_column(plan):
    scans = re.findall(r"ReadSchema: struct<object_key.*", plan)
    assert scans
    assert not any("body" in scan for scan in scans)


@pytest.mark.parametrize("name", ["skip_loaded_files"])
def test_feed_prefix_filters_are_pushed_down(plan):
    assert re.search(r"PushedFilters: .*StringStartsWith\(object_key,", plan)


def test_batch_id_prefix_filter_is_pushed_down(spark, odd_dir):
    snapshot = Snapshot(spark, odd_dir)
    with Scratch(spark) as scratch:
        queue = RequestQueue.of(
            build_single_request(spark, "lake.raw.done", prefix="in/done/"), scratch
        )
        runs_df = (
            Resolver(snapshot.store, snapshot.bronze_rows, scratch).resolve(queue).runs
        )
        assert "StringStartsWith(_batch_id,prefix:in/done/)" in get_query_plan(runs_df)


def test_inspect_does_not_broadcast_large_object_list(spark, odd_dir):
    declared_df = spark.range(100_000).selectExpr(
        "concat('in/', id, '.json') AS object_key", "id AS size_bytes"
    )
    inspected_df = Snapshot(spark, odd_dir).store.inspect(declared_df)
    broadcast_inputs = re.findall(
        r"\) BroadcastExchange\nInput.*", get_query_plan(inspected_df)
    )
    assert broadcast_inputs
    assert not any("object_key" in columns for columns in broadcast_inputs)
