from __future__ import annotations

import os
import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quayside.llm.anchors import Passage, Windows
from quayside.llm.repeats import remove_duplicate_substrings
from quayside.llm.suffix_runs import (
    Suffix,
    decode_run,
    encode_run,
    merge_runs,
    common_prefix_lengths,
)
from tests.llm.support import (
    assert_passed_through,
    executed_plan,
    create_df,
    random_prose,
    with_conflicting_columns,
)


def brute_force(
    texts: list[str | None], length: int
) -> list[tuple[list[tuple[int, int]], bytes]]:
    """Return the duplicate byte ranges of each text and the bytes that remain after removing them."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        data[start : start + length]
        for data in encoded
        for start in range(len(data) - length + 1)
    )
    results = []
    for data in encoded:
        spans: list[tuple[int, int]] = []
        for start in range(len(data) - length + 1):
            if counts[data[start : start + length]] > 1:
                spans.append(
                    (
                        spans.pop()[0] if spans and spans[-1][1] >= start else start,
                        start + length,
                    )
                )
        deduped = bytearray(data)
        for start, end in reversed(spans):
            del deduped[start:end]
        results.append((spans, bytes(deduped)))
    return results


def assert_matches_brute_force(spark, rows, length, **options):
    result = remove_duplicate_substrings(
        create_df(spark, rows), length, **options
    ).collect()
    actual = [
        (row.doc_id, row.text, [tuple(span) for span in row.removed], bytes(row.kept))
        for row in result
    ]
    expected = [
        (*row, *outcome)
        for row, outcome in zip(rows, brute_force([text for _, text in rows], length))
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_shared_passages_duplicates_and_edge_cases_match_brute_force(spark):
    rng = random.Random(1)
    passage = random_prose(rng, 200)
    shared_text = random_prose(rng, 80, "cc")
    dup_row_text = random_prose(rng, 70)
    rows = [
        (
            n,
            f"{random_prose(rng, 30)}<{n}{passage[: 195 + n]}{n}>{random_prose(rng, 30)}",
        )
        for n in range(9)
    ]
    rows += [
        (10, shared_text),
        (11, shared_text),
        (12, dup_row_text),
        (12, dup_row_text),
        (12, random_prose(rng, 70)),
        (None, shared_text[3:-5]),
    ]
    rows += [
        (20, None),
        (21, ""),
        (22, "short"),
        (23, "short"),
        (24, "x" * 200),
        (25, "y" * 201),
        (26, "ab" * 5000),
    ]
    rows += [
        (
            30,
            f"{random_prose(rng, 20_000)}{passage[300:700]}{random_prose(rng, 9000)}{passage[500:900]}",
        ),
        (None, None),
    ]
    assert_matches_brute_force(spark, rows, 200)


@pytest.mark.parametrize(
    "length, crowd_size", [(1, 1000), (13, 1000), (16, 2), (40, 3)]
)
def test_binary_alphabet_matches_brute_force_with_and_without_hot_keys(
    spark, length, crowd_size
):
    rng = random.Random(length)
    patterns = ["".join(rng.choices("ab", k=rng.randint(1, length))) for _ in range(12)]
    rows = [
        (n, "".join(rng.choices(patterns, k=rng.randint(0, 12)))) for n in range(60)
    ]
    assert_matches_brute_force(spark, rows, length, crowd_size=crowd_size)


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(create_df(spark, [])).collect() == []


def test_preserves_extra_columns(spark):
    docs_df = with_conflicting_columns(
        create_df(spark, [(1, "z" * 300)]), "_repeats", "id_hash", "KEPT"
    )
    assert_passed_through(remove_duplicate_substrings(docs_df), "_repeats", "id_hash")


def test_scans_input_once(spark, tmp_path):
    create_df(spark, [(1, "z" * 300), (2, "other")]).write.parquet(
        path := str(tmp_path / "docs")
    )
    plan = executed_plan(remove_duplicate_substrings(spark.read.parquet(path)))
    assert plan.count("FileScan") == 1


@given(
    st.lists(
        st.lists(st.text("ab", min_size=1, max_size=6).map(str.encode)),
        min_size=1,
        max_size=9,
    )
)
@settings(deadline=None)
def test_merged_runs_are_sorted_with_correct_common_prefix_lengths(runs):
    encoded = [
        encode_run(
            [Suffix(data, data[::-1], -1, 2, 3) for data in run],
            common_prefix_lengths(run),
        )
        for run in map(sorted, runs)
    ]
    expected = sorted(data for run in runs for data in run)
    lcp_lengths = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *expected], expected)
    ]
    merged = list(merge_runs([decode_run(run) for run in encoded]))
    assert merged == [
        (lcp, Suffix(data, data[::-1], -1, 2, 3))
        for lcp, data in zip(lcp_lengths, expected)
    ]


def test_sparse_anchors_cover_every_window_once():
    data = random_prose(random.Random(2), 30_000).encode()
    chunks = list(Windows(200).anchors([Passage(0, 0, data)]))
    starts = [
        start
        for anchors in chunks
        for first, end in zip(anchors.first, anchors.end)
        for start in range(first, end)
    ]
    assert starts == list(range(len(data) - 199))
    assert sum(len(anchors.first) for anchors in chunks) < len(data) / 60


def test_splits_hot_key_across_groups():
    rng, windows = random.Random(3), Windows(200)
    segments = [rng.randbytes(150) + b"c" * 50 + rng.randbytes(150) for _ in range(50)]
    (hot_key,) = {
        group[0]
        for segment in segments
        for group in windows.spread(segment, 150, set())
    }
    group_sizes = Counter(
        group[0]
        for segment in segments
        for group in windows.spread(segment, 150, {hot_key})
    )
    assert max(group_sizes.values()) == 1
