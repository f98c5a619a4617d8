from __future__ import annotations

import random
import re
from collections import defaultdict
from itertools import pairwise, product

import pytest
from pyspark.sql.functions import col, count_distinct, lit

from quayside.llm.sharding import hilbert_index, shard_by_hilbert_curve, write_shards
from tests.llm.support import (
    assert_passed_through,
    executed_plan,
    create_df,
    with_conflicting_columns,
)


def assert_balanced_and_contiguous(rows, n_shards: int) -> None:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    counts = [len(slots_by_shard[shard]) for shard in range(n_shards)]
    assert sum(counts) == len(rows) and max(counts) - min(counts) <= 1
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@pytest.mark.parametrize("n, bits", [(1, 4), (2, 4), (3, 3), (4, 2), (5, 2)])
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(spark, n, bits):
    columns = [f"x{axis}" for axis in range(n)]
    points_df = create_df(
        spark,
        list(product(range(1 << bits), repeat=n)),
        ", ".join(f"{name} int" for name in columns),
    )
    curve = sorted(
        points_df.select(
            hilbert_index([col(name) for name in columns], bits), *columns
        ).collect()
    )
    assert [row[0] for row in curve] == list(range(1 << n * bits))
    assert all(
        sum(abs(a - b) for a, b in zip(prev[1:], curr[1:])) == 1
        for prev, curr in pairwise(curve)
    )


def test_shards_allow_data_skipping_on_every_dimension_despite_skew(spark, tmp_path):
    rows = [(2.0**x, f"name-{y:02d}") for x in range(32) for y in range(32)]
    sharded_df = shard_by_hilbert_curve(
        create_df(spark, rows, "x double, y string"), ["x", col("y")], 16
    )
    assert not re.search("Python|Arrow|Pandas", executed_plan(sharded_df))
    write_shards(sharded_df, path := str(tmp_path / "shards"))
    cardinality_df = (
        spark.read.parquet(path)
        .groupBy("shard")
        .agg(count_distinct("x"), count_distinct("y"))
    )
    assert sorted(map(tuple, cardinality_df.collect())) == [
        (shard, 8, 8) for shard in range(16)
    ]


def test_shards_stay_balanced_with_nulls_ties_and_duplicates(spark):
    rng = random.Random(1)
    rows = [
        (
            n,
            rng.choice([None, "", "a", "z" * 100_000]),
            rng.choice([None, float("nan"), -1.5, n]),
        )
        for n in range(200)
    ]
    rows += [(7, "hot", 1.0)] * 301
    input_df = create_df(spark, rows, "id long, name string, value double").withColumn(
        "nothing", lit(None).cast("int")
    )

    def collect_assignments(df) -> list:
        sharded_df = shard_by_hilbert_curve(df, ["name", "value", "nothing"], 8, ["id"])
        return sorted(sharded_df.select("id", "shard", "slot").collect())

    assignments = collect_assignments(input_df)
    assert [row.id for row in assignments] == sorted(row[0] for row in rows)
    assert_balanced_and_contiguous(assignments, 8)
    assert collect_assignments(input_df.repartition(7)) == assignments


def test_handles_small_and_empty_inputs_and_preserves_extra_columns(spark):
    docs_df = with_conflicting_columns(
        create_df(spark, [(1, "a"), (2, "b"), (3, None)]),
        "rank",
        "count",
        "key_0",
        "Shard",
    )
    sharded_df = shard_by_hilbert_curve(docs_df, ["text"], 8)
    assert_balanced_and_contiguous(sharded_df.collect(), 8)
    assert_passed_through(sharded_df, "rank", "count", "key_0")
    assert (
        shard_by_hilbert_curve(create_df(spark, []), ["text", "doc_id"], 8).collect()
        == []
    )
