"""Detect benchmark contamination in long documents using MinHash containment search.

A short item has a very low Jaccard similarity with a long document that contains it. Items are
therefore partitioned by size, and each partition is queried with document windows of a matching size.
Within a partition, the containment threshold implies a minimum Jaccard similarity, which determines
the number of hash functions. See Zhu et al., "LSH Ensemble: Internet-Scale Domain Search" (VLDB 2016).
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, concat, length, sort_array, struct

from quayside.llm.frames import (
    iter_hash_blocks,
    apply_text_udf,
    broadcast_model,
    unique_column_name,
    stored,
    text_bytes,
    with_struct_fields,
)
from quayside.llm.tokens import (
    Tokens,
    distinct,
    indices_within_runs,
    tokenize_alphanumeric,
    splitmix64,
    shingles,
)

# Bytes of benchmark text to index and broadcast per pass. Larger benchmarks need multiple passes.
BENCHMARK_BLOCK_BYTES = 16 * 1024 * 1024
# False negative rate for a passage whose containment is right at the threshold.
MISS_RATE = 1e-6

# Maximum shingles per item in the smallest partition. The limit doubles with each level.
_STRIDE = 16
_INDEX_BYTES_PER_ITEM = 256
_PREFILTER_SLOTS_PER_KEY = 64


@dataclass(frozen=True)
class _SizePartition:
    """Sorted MinHash values for items with up to ``_STRIDE << level`` shingles, with a bitmap prefilter."""

    n_hashes: int
    keys: np.ndarray
    items: np.ndarray
    screen: np.ndarray

    @classmethod
    def of(
        cls, level: int, shingle_sets: dict[int, np.ndarray], threshold: float
    ) -> _SizePartition:
        min_size = min(map(len, shingle_sets.values()))
        window_size = 2 * _STRIDE << level
        min_jaccard = (
            threshold * min_size / (min_size + window_size - threshold * min_size)
        )
        n_hashes = math.ceil(math.log(MISS_RATE) / math.log1p(-min_jaccard))
        signatures = [
            np.multiply.outer(hashes, _minhash_multipliers(n_hashes)).min(axis=0)
            for hashes in shingle_sets.values()
        ]
        keys = np.concatenate(signatures)
        items = np.repeat(np.array(list(shingle_sets), np.int32), n_hashes)
        order = np.argsort(keys)
        prefilter = np.zeros(
            1 << min((_PREFILTER_SLOTS_PER_KEY * len(keys)).bit_length(), 24), bool
        )
        prefilter[keys % len(prefilter)] = True
        return cls(n_hashes, keys[order], items[order], prefilter)

    def collisions(self, signatures: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the window index and item index of each MinHash collision with the window ``signatures``."""
        minhashes = signatures[:, : self.n_hashes].ravel()
        prefilter_hits = np.flatnonzero(
            self.screen.take(minhashes.view(np.int64) & (len(self.screen) - 1))
        )
        starts = self.keys.searchsorted(minhashes[prefilter_hits])
        counts = self.keys.searchsorted(minhashes[prefilter_hits], "right") - starts
        return (
            np.repeat(prefilter_hits // self.n_hashes, counts),
            self.items[np.repeat(starts, counts) + indices_within_runs(counts)],
        )


class BenchmarkIndex:
    """Index of benchmark items, storing their shingle sets and size-partitioned MinHash signatures."""

    def __init__(
        self,
        ids: Sequence[int | None],
        texts: Sequence[bytes],
        width: int,
        threshold: float,
    ) -> None:
        self.ids = list(ids)
        self.width = width
        self.threshold = threshold
        self.sets: dict[int, np.ndarray] = {}
        sets_by_level: dict[int, dict[int, np.ndarray]] = defaultdict(dict)
        words = tokenize_alphanumeric(texts)
        for item_idx, (n_words, item_shingles) in enumerate(
            zip(words.counts, shingles(words, width))
        ):
            if n_words >= width:
                self.sets[item_idx] = distinct(item_shingles)
                sets_by_level[((len(self.sets[item_idx]) - 1) // _STRIDE).bit_length()][
                    item_idx
                ] = self.sets[item_idx]
        self.partitions = {
            level: _SizePartition.of(level, sets, threshold)
            for level, sets in sets_by_level.items()
        }

    def matches(self, texts: Sequence[bytes]) -> list[list[dict]]:
        """Return the items contained in each text, verifying candidates against the text's full shingle set."""
        doc_shingles = shingles(tokenize_alphanumeric(texts), self.width)
        results: list[list[dict]] = [[] for _ in texts]
        for doc_idx, item_indices in self._candidates(doc_shingles).items():
            doc_set = distinct(doc_shingles[doc_idx])
            for item_idx in item_indices:
                item_set = self.sets[item_idx]
                containment = np.mean(
                    doc_set.take(doc_set.searchsorted(item_set), mode="clip")
                    == item_set
                )
                if containment >= self.threshold:
                    results[doc_idx].append(
                        {"containment": containment, "item_id": self.ids[item_idx]}
                    )
        return results

    def _candidates(self, doc_shingles: Tokens) -> dict[int, set[int]]:
        """Find candidate items per document using two-stride windows, which cover any passage up to one stride long.

        Every second window is reused as a stride at the next level, so each shingle is hashed only once.
        """
        candidates: dict[int, set[int]] = defaultdict(set)
        if not self.partitions:
            return candidates
        signatures, counts = _stride_signatures(
            doc_shingles,
            max(partition.n_hashes for partition in self.partitions.values()),
        )
        for level in range(max(self.partitions) + 1):
            doc_indices = np.repeat(np.arange(len(counts)), counts)
            positions = indices_within_runs(counts)
            windows = np.minimum(
                signatures,
                signatures[
                    np.arange(len(doc_indices)) + (positions + 1 < counts[doc_indices])
                ],
            )
            if level in self.partitions:
                window_indices, item_indices = self.partitions[level].collisions(
                    windows
                )
                for doc_idx, item_idx in zip(
                    doc_indices[window_indices].tolist(), item_indices.tolist()
                ):
                    candidates[doc_idx].add(item_idx)
            signatures = windows[positions % 2 == 0]
            counts = (counts + 1) // 2
        return candidates


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Add ``benchmark_items``: the ``containment`` and ``item_id`` of each item found in ``text``, best match first.

    Containment is the fraction of an item's distinct ``width``-word shingles that occur in the document,
    ignoring case and punctuation. Reported values are exact and at least ``threshold``. An item that
    appears as a contiguous passage is missed with probability at most ``MISS_RATE``; recall is lower for
    fragmented items. Items shorter than ``width`` words are too weak a signal and never match, nor do
    null texts on either side. Duplicate items count once. The documents are never shuffled.
    """
    if not 0 < threshold <= 1 or width < 1:
        raise ValueError(
            "the threshold must be above 0 and at most 1, and the width at least 1"
        )
    items = benchmark.select(col("item_id").cast("long"), text_bytes().alias("text"))
    matches_type = "array<struct<containment: double, item_id: long>>"
    matches_col = unique_column_name(docs, "found")
    docs = docs.withColumn(matches_col, array().cast(matches_type))
    for block_idx, block in enumerate(
        iter_hash_blocks(items, length("text") + _INDEX_BYTES_PER_ITEM, block_bytes)
    ):
        index = BenchmarkIndex(*block.toArrow().to_pydict().values(), width, threshold)
        index_bc = broadcast_model(docs.sparkSession, index)
        matches = apply_text_udf(
            lambda texts, index_bc=index_bc: {"items": index_bc.value.matches(texts)},
            f"items {matches_type}",
        )
        # Materialize the documents between passes so that a task never holds multiple indexes in memory.
        docs = stored(docs) if block_idx else docs
        docs = docs.withColumn(matches_col, concat(matches_col, matches["items"]))
    return with_struct_fields(
        docs, struct(sort_array(matches_col, asc=False).alias("benchmark_items"))
    ).drop(matches_col)


def _minhash_multipliers(n_hashes: int) -> np.ndarray:
    """Return odd multipliers, each defining a permutation of the shingle hashes."""
    return splitmix64(np.arange(1, n_hashes + 1, dtype=np.uint64)) | np.uint64(1)


def _stride_signatures(
    doc_shingles: Tokens, n_hashes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return one MinHash signature per ``_STRIDE`` consecutive shingles, and the stride count of each document."""
    counts = -(-doc_shingles.counts // _STRIDE)
    starts = np.repeat(
        doc_shingles.offsets[:-1], counts
    ) + _STRIDE * indices_within_runs(counts)
    last_indices = np.repeat(doc_shingles.offsets[1:] - 1, counts)
    # Pad each document's final stride with its last shingle, which leaves the signature unchanged.
    strides = doc_shingles.hashes[
        np.minimum(starts + np.arange(_STRIDE)[:, None], last_indices)
    ]
    minhashes = np.empty((n_hashes, len(starts)), np.uint64)
    permuted = np.empty_like(strides)
    for row, multiplier in zip(minhashes, _minhash_multipliers(n_hashes)):
        np.multiply(strides, multiplier, out=permuted).min(axis=0, out=row)
    return np.ascontiguousarray(minhashes.T), counts
