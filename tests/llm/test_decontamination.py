from __future__ import annotations

import random
import re

import pytest

from quayside.llm.decontamination import BenchmarkIndex, find_benchmark_items
from tests.llm.support import (
    assert_passed_through,
    executed_plan,
    create_df,
    random_prose,
    with_conflicting_columns,
)

ITEM_SCHEMA = "item_id long, text string"


def shingle_set(text: str | None) -> set[tuple]:
    tokens = re.findall(r"[^\W_]+", (text or "").casefold())
    return set(zip(*(tokens[start:] for start in range(5))))


def brute_force(text: str | None, items: list[tuple]) -> list[tuple]:
    doc_shingles = shingle_set(text)
    containments = [
        (len(doc_shingles & item_shingles) / len(item_shingles), item_id)
        for item_id, item in set(items)
        if (item_shingles := shingle_set(item))
    ]
    return sorted(
        (candidate for candidate in containments if candidate[0] >= 0.8), reverse=True
    )


@pytest.mark.parametrize("block_bytes", [1 << 20, 8000])
def test_items_and_containment_scores_match_brute_force(spark, block_bytes):
    rng = random.Random(1)
    items = list(
        enumerate(
            random_prose(rng, length, "bb")
            for length in (5, 6, 19, 20, 21, 36, 37, 60, 70, 140, 900)
        )
    )
    texts = [
        None,
        "",
        "too short",
        random_prose(rng, 300, "bb"),
        f"{random_prose(rng, 80_000, 'bb')} {items[2][1]}",
    ]
    for _, item in items:
        tokens = item.split()
        texts += [
            item,
            f"{random_prose(rng, 33)} “{item.upper().replace(' ', ',\n')}” {random_prose(rng, 500)} {items[0][1]}",
        ]
        texts += [
            f"{random_prose(rng, 70)} {' '.join(tokens[: len(tokens) * pct // 100])}"
            for pct in (50, 80, 85, 90)
        ]
    items += [items[3], (50, None), (51, ""), (52, "too short"), (53, items[4][1])]

    result_df = find_benchmark_items(
        create_df(spark, [(1, text) for text in texts]),
        create_df(spark, items, ITEM_SCHEMA),
        block_bytes=block_bytes,
    )
    actual = [
        (row.text, list(map(tuple, row.benchmark_items))) for row in result_df.collect()
    ]
    assert sorted(actual, key=repr) == sorted(
        ((text, brute_force(text, items)) for text in texts), key=repr
    )


def test_finds_passage_at_every_offset():
    rng = random.Random(2)
    item = random_prose(rng, 20)
    index = BenchmarkIndex([None], [item.encode()], 5, 0.8)
    texts = [
        f"{random_prose(rng, offset, 'bb')} {item} {random_prose(rng, 100, 'bb')}".encode()
        for offset in range(150)
    ]
    assert index.matches(texts) == [[{"containment": 1.0, "item_id": None}]] * 150


def test_handles_empty_inputs_and_preserves_extra_columns(spark):
    docs_df = with_conflicting_columns(
        create_df(spark, [(None, "one two three four five")]),
        "_found",
        "item_id",
        "benchmark_items",
    )
    result_df = find_benchmark_items(docs_df, create_df(spark, [], ITEM_SCHEMA))
    assert result_df.first().benchmark_items == []
    assert_passed_through(result_df, "_found", "item_id")
    assert "Exchange" not in executed_plan(result_df)
    assert (
        find_benchmark_items(
            create_df(spark, []), create_df(spark, [(1, "a b c d e")], ITEM_SCHEMA)
        ).collect()
        == []
    )
