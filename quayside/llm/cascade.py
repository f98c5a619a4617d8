"""A Bloom filter cascade: exact membership tests over a known universe of keys, using a few bits per member.

The first level stores the members. Each later level stores the false positives of the previous one,
so levels alternate between members and non-members until no false positives remain. See Larisch et
al., "CRLite: A Scalable System for Pushing All TLS Revocations to All Browsers" (S&P 2017).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, sha2, substring, unhex

from quayside.llm.arrays import aggregate_to_array
from quayside.llm.frames import broadcast_model
from quayside.llm.tokens import splitmix64
from quayside.scratch import Scratch

_DIGEST_BYTES = 16
# Maximum false positive rate per level. A rate of 1/2 would give a smaller cascade but require more passes.
_MAX_ERROR_RATE = 1 / 16


def key_digest(key: Column) -> Column:
    """Hash a key for the filters using 128 bits of SHA-256, making it infeasible to craft a collision with it."""
    return unhex(substring(sha2(key, 256), 1, 2 * _DIGEST_BYTES))


def digests_to_pairs(digests: pa.Array) -> np.ndarray:
    """Convert a column of digests to a uint64 array of shape ``(n, 2)``."""
    if len(digests) == 0:
        return np.empty((0, 2), np.uint64)
    packed = digests.cast(pa.binary(_DIGEST_BYTES))
    return np.frombuffer(
        packed.buffers()[1], np.uint64, 2 * len(packed), packed.offset * _DIGEST_BYTES
    ).reshape(-1, 2)


@dataclass(frozen=True)
class BloomLevel:
    """A single Bloom filter. Hashes are seeded with ``depth`` so that false positives are independent across levels."""

    depth: int
    n_hashes: int
    words: np.ndarray

    def add(self, digests: np.ndarray) -> None:
        for word_indices, bit_masks in self._bits(digests):
            np.bitwise_or.at(self.words, word_indices, bit_masks)

    def accepts(self, digests: np.ndarray) -> np.ndarray:
        accepted = np.ones(len(digests), bool)
        for word_indices, bit_masks in self._bits(digests):
            accepted &= (self.words[word_indices] & bit_masks) != 0
        return accepted

    def _bits(self, digests: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        state = splitmix64(digests[:, 0] + np.uint64(self.depth))
        for _ in range(self.n_hashes):
            state = splitmix64(state + digests[:, 1])
            position = (state % np.uint64(64 * len(self.words))).astype(np.int64)
            yield position >> 6, 1 << (position & 63)


@dataclass(frozen=True)
class BloomCascade:
    levels: tuple[BloomLevel, ...]

    def contains(self, digests: np.ndarray) -> np.ndarray:
        """Return a membership mask. A key is a member if an odd number of levels accept it before any rejects it."""
        is_member = np.zeros(len(digests), bool)
        candidates = np.arange(len(digests))
        for level in self.levels:
            candidates = candidates[level.accepts(digests[candidates])]
            is_member[candidates] = level.depth % 2 == 0
        return is_member


def build_cascade(
    members: DataFrame, universe: DataFrame, universe_size: int
) -> BloomCascade:
    """Build a cascade that is exact for every ``digest`` in ``members`` and ``universe``.

    The universe is scanned once, and only keys that pass the first level are shuffled. ``universe_size``
    can be an estimate: it sizes that level to produce about as many false positives as there are members.
    """
    levels: list[BloomLevel] = []
    with Scratch(members.sparkSession) as scratch:
        included, metrics = scratch.keep_and_measure(
            members.distinct(), size=count("*")
        )
        excluded, n_excluded = universe, universe_size
        while n_included := metrics["size"]:
            levels.append(
                _build_level(included, n_included, n_excluded, depth=len(levels))
            )
            matches = _filter_by_level(levels[-1], excluded)
            false_positives = (
                matches.distinct().subtract(included) if len(levels) == 1 else matches
            )
            excluded, n_excluded = included, n_included
            included, metrics = scratch.keep_and_measure(
                false_positives, size=count("*")
            )
    return BloomCascade(tuple(levels))


def _build_level(
    keys: DataFrame, n_keys: int, n_excluded: int, depth: int
) -> BloomLevel:
    n_hashes = math.ceil(-math.log2(min(n_keys / max(n_excluded, 1), _MAX_ERROR_RATE)))
    n_words = math.ceil(n_keys * n_hashes / math.log(2) / 64)

    def add_batch(words: np.ndarray, batch: pa.RecordBatch) -> None:
        BloomLevel(depth, n_hashes, words).add(digests_to_pairs(batch["digest"]))

    return BloomLevel(
        depth, n_hashes, aggregate_to_array(keys, n_words, add_batch, np.bitwise_or)
    )


def _filter_by_level(level: BloomLevel, keys: DataFrame) -> DataFrame:
    broadcast_level = broadcast_model(keys.sparkSession, level)

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(
                broadcast_level.value.accepts(digests_to_pairs(batch["digest"]))
            )

    return keys.mapInArrow(filter_batches, keys.schema)
