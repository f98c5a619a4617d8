from __future__ import annotations

import numpy as np
import pytest

from quayside.llm.top_k import TopKSearch, Vectors, top_inner_products
from tests.llm.support import create_df, with_conflicting_columns

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force(queries: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    def filter_valid(rows: list[tuple]) -> list[tuple]:
        return [
            (vec_id, tuple(vector))
            for vec_id, vector in rows
            if None not in (vec_id, vector, *(vector or ()))
        ]

    def score(left: tuple, right: tuple) -> int:
        return min(max(sum(a * b for a, b in zip(left, right)), -(2**63)), 2**63 - 1)

    results = []
    for query_id, query in set(filter_valid(queries)):
        ranked = sorted(
            (-score(query, item), item_id)
            for item_id, item in filter_valid(items)
            if item_id != query_id
        )
        results += [
            (query_id, rank, item_id, -neg_score)
            for rank, (neg_score, item_id) in enumerate(ranked[:k], 1)
        ]
    return sorted(results)


@pytest.mark.parametrize(
    "dimensions, spread", [(2, 0.2), (3, 1.0), (16, 1.5), (1, 0.5)]
)
def test_all_pruning_strategies_are_exact(dimensions, spread):
    rng = np.random.default_rng(dimensions)
    matrix = (
        rng.standard_normal((6000, dimensions)) * rng.lognormal(4, spread, (6000, 1))
    ).astype(np.int64)
    matrix[::7], matrix[50] = matrix[0], 0
    items = Vectors(np.arange(6000), matrix)
    search = TopKSearch(items[::50], k=5)
    for batch in (items[3000:], items[:3000]):
        for bucket in batch.buckets():
            search.visit(bucket)

    scores = matrix[::50] @ matrix.T
    scores[np.arange(120), np.arange(0, 6000, 50)] = -(2**62)
    assert np.array_equal(
        search.item_ids.reshape(-1, 5),
        np.argsort(-scores, axis=1, kind="stable")[:, :5],
    )
    assert search.choices["skipped"] > search.choices["length"] > 0
    # In one dimension a coordinate only gives the sign, which is never selective enough for pruning.
    assert (search.choices["coordinates"] > 0) == (dimensions > 1)


@pytest.mark.parametrize("k, block_bytes", [(3, 1000), (500, 1 << 20)])
def test_ties_and_edge_case_vectors_match_brute_force(spark, k, block_bytes):
    items = list(enumerate(np.random.default_rng(1).integers(-2, 3, (150, 3)).tolist()))
    edge_cases = [
        (200, None),
        (201, [1, None]),
        (None, [9, 9, 9]),
        (202, []),
        (203, [5]),
        (204, [1, 1, 1, 7]),
        (-5, [0, 0, 0]),
    ]
    edge_cases += [
        (205, [2**62, 2**62]),
        (206, [-(2**63), 1]),
        (207, [2**31 + 1, 3]),
        (208, [2**31 + 3]),
        *[(209, [3, 1, 2])] * 2,
    ]
    queries = [*items[::10], *edge_cases, (209, [-1, 0, 0])]
    items_df = with_conflicting_columns(
        create_df(spark, items + edge_cases, VECTOR_SCHEMA), "score", "rank", "query_id"
    )
    result_df = top_inner_products(
        create_df(spark, queries, VECTOR_SCHEMA), items_df, k, block_bytes
    )
    assert sorted(map(tuple, result_df.collect())) == brute_force(
        queries, items + edge_cases, k
    )


def test_empty_queries_or_items_return_no_rows(spark):
    vectors_df = create_df(spark, [(1, [1])], VECTOR_SCHEMA)
    empty_df = create_df(spark, [], VECTOR_SCHEMA)
    assert (
        top_inner_products(vectors_df, empty_df, 3).collect()
        == top_inner_products(empty_df, vectors_df, 3).collect()
        == []
    )
