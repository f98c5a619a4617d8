from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

import pytest

from quayside.llm.jaccard import Similarity, keep_one_per_group, find_near_duplicates
from tests.llm.support import (
    assert_passed_through,
    create_df,
    random_prose,
    with_conflicting_columns,
    words,
)


def shingle_set(text: str | None, width: int) -> set[tuple]:
    tokens = (text or "").encode().lower().split()
    return {
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def brute_force(rows: list[tuple], similarity: Similarity) -> list[tuple]:
    shingle_sets = [shingle_set(text, similarity.width) for _, text in rows]
    groups = list(range(len(rows)))
    for left, right in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if overlap and overlap >= similarity.threshold * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            groups = [
                groups[left] if group == groups[right] else group for group in groups
            ]
    memberships = [
        (group, doc_id)
        for group, (doc_id, _) in zip(groups, rows)
        if doc_id is not None
    ]
    min_id_by_group = dict(sorted(memberships, reverse=True))
    return [
        (doc_id, len(shingles), min_id_by_group.get(group))
        for (doc_id, _), shingles, group in zip(rows, shingle_sets, groups)
    ]


def generate_near_duplicates(rng: random.Random) -> list[str]:
    """Generate clusters of texts of varying lengths by repeatedly copying a cluster member with small edits."""
    texts = []
    for length, n_copies in [
        (2, 4),
        (6, 8),
        (12, 12),
        (30, 25),
        (90, 70),
        (90, 6),
        (400, 15),
    ]:
        cluster = [words(rng, length)]
        for _ in range(n_copies):
            variant = list(rng.choice(cluster))
            start = rng.choice([0, rng.randrange(len(variant) + 1), len(variant)])
            variant[start : start + rng.randint(0, 1 + length // 20)] = words(
                rng, rng.randint(0, 1 + length // 20)
            )
            cluster.append(variant)
        texts += [" ".join(tokens) for tokens in cluster]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "similarity, crowd_size",
    [
        (Similarity(3, Fraction(9, 10)), 3),
        (Similarity(), 1000),
        (Similarity(1, Fraction(1, 2)), 12),
    ],
)
def test_groups_match_brute_force(spark, similarity, crowd_size):
    rng = random.Random(similarity.width)
    long_text = random_prose(rng, 60_000)
    short_text = "a b c d e f g h i j k"
    rows = list(enumerate(generate_near_duplicates(rng), 100))
    rows += [
        (1, None),
        (2, None),
        (3, ""),
        (4, " \t\n"),
        (5, "One\x0btwo"),
        (6, "one two "),
        (7, "É"),
        (8, "é"),
    ]
    rows += [
        (9, "nul\0"),
        (10, "nul"),
        (11, short_text),
        (12, f"{short_text} l"),
        (13, long_text),
        (-14, f"{long_text} more"),
    ]
    rows += [
        (20, "same row"),
        (20, "same row"),
        (20, "ONE TWO"),
        (None, "same row"),
        (None, "no id"),
        (None, None),
    ]
    actual = find_near_duplicates(
        create_df(spark, rows), similarity, crowd_size
    ).collect()
    assert sorted(map(tuple, actual), key=repr) == sorted(
        brute_force(rows, similarity), key=repr
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(create_df(spark, [])).collect() == []


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    rng = random.Random(4)
    text = random_prose(rng, 100)
    other_text = random_prose(rng, 100)
    rows = [
        (5, text),
        (3, f"{text} end"),
        (3, f"{text} end"),
        (None, text),
        (3, other_text),
        (7, None),
        (8, None),
        (9, ""),
    ]
    deduped_df = keep_one_per_group(
        with_conflicting_columns(
            create_df(spark, rows), "row_hash", "_verdict", "count"
        )
    )
    expected = [(3, f"{text} end"), (3, other_text), (7, None), (8, None), (9, "")]
    assert sorted((row[:2] for row in deduped_df.collect()), key=repr) == sorted(
        expected, key=repr
    )
    assert_passed_through(deduped_df, "row_hash", "_verdict", "count")
