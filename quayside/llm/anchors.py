"""Select anchors: a sparse set of text positions whose suffixes represent all fixed-length windows.

A window's anchor is the position whose *core*, the byte k-gram starting there, has the minimum
fingerprint (Schleimer et al., "Winnowing", SIGMOD 2003). Selection depends only on the window's bytes,
so identical windows select the same core at the same offset, and adjacent windows usually share an anchor.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator, Set
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np

from quayside.llm.tokens import GOLDEN_RATIO, counts_to_offsets

MAX_WINDOW_BYTES = 4096

_CHUNK_BYTES = 1 << 15
_POSITION_BITS = 17
_POSITION_MASK = np.uint64((1 << _POSITION_BITS) - 1)
_CANDIDATE_REDUCTION_BITS = 5


class Passage(NamedTuple):
    """A byte slice of the text in ``row``, beginning at offset ``start``."""

    row: int
    start: int
    data: bytes


class Anchors(NamedTuple):
    """Anchors as parallel arrays. Each was selected by the windows of ``row`` that start in ``[first, end)``."""

    row: np.ndarray
    position: np.ndarray
    first: np.ndarray
    end: np.ndarray
    fingerprint: np.ndarray


@dataclass(frozen=True)
class Windows:
    """Anchor selection for sliding windows of ``length`` bytes."""

    length: int

    @property
    def core(self) -> int:
        """The core length in bytes. Shorter cores give fewer anchors; longer ones give fewer chance matches."""
        return max(self.length // 4, 1)

    @cached_property
    def reaches(self) -> list[int]:
        """The maximum number of windows per anchor, initially and after each split of a skewed anchor."""
        group_sizes = [self.length - self.core + 1]
        while group_sizes[-1] > 1:
            group_sizes.append(max(group_sizes[-1] // _CANDIDATE_REDUCTION_BITS, 1))
        return group_sizes

    def anchors(self, passages: Iterable[Passage]) -> Iterator[Anchors]:
        """Yield the anchors of all windows fully contained in a passage, in batches of bounded size."""
        chunk, size = [], 0
        for row, start, data in passages:
            for offset in range(0, len(data) - self.length + 1, _CHUNK_BYTES):
                chunk.append(
                    Passage(
                        row,
                        start + offset,
                        data[offset : offset + _CHUNK_BYTES + self.length - 1],
                    )
                )
                size += len(chunk[-1].data)
                if size >= _CHUNK_BYTES:
                    yield self._winnow(chunk)
                    chunk, size = [], 0
        if chunk:
            yield self._winnow(chunk)

    def spread(
        self, segment: bytes, anchor: int, hot_keys: Set[int]
    ) -> Iterator[tuple[int, int, int, int]]:
        """Reduce skew by regrouping the ``segment`` windows that share ``anchor`` to avoid checksums in ``hot_keys``.

        Nearby windows overlap more, so smaller groups have longer cores, which fewer unrelated windows
        share. Identical windows still get identical cores. Yields ``(checksum, start, anchor, end)``
        for each group: the checksum of its core, followed by offsets within the segment.
        """
        stack = [(0, anchor, len(segment), 0)]
        group_sizes = self.reaches
        while stack:
            start, anchor, end, level = stack.pop()
            checksum = zlib.crc32(
                segment[anchor : anchor + self.length - group_sizes[level] + 1]
            )
            if checksum not in hot_keys or level + 1 == len(group_sizes):
                yield checksum, start, anchor, end
                continue
            group_size = group_sizes[level + 1]
            for new_anchor in range(anchor, start - 1, -group_size):
                first = max(new_anchor - group_size + 1, start)
                last = min(new_anchor, end - self.length)
                if first <= last:
                    stack.append((first, new_anchor, last + self.length, level + 1))

    def _winnow(self, passages: list[Passage]) -> Anchors:
        rows, starts, buffers = zip(*passages)
        offsets = counts_to_offsets([len(buffer) for buffer in buffers])
        fingerprints = self._fingerprints(b"".join(buffers))
        # Pack the position into the low bits so that the minimum key identifies the leftmost minimum fingerprint.
        keys = fingerprints & ~_POSITION_MASK
        keys |= self._tables[2][: len(keys)]
        min_keys = _sliding_minimum(keys, self.length - self.core + 1)

        is_boundary = np.ones(len(min_keys) + 1, bool)
        np.not_equal(min_keys[1:], min_keys[:-1], out=is_boundary[1:-1])
        start_limits = offsets[1:] - self.length + 1
        is_boundary[offsets[:-1]] = is_boundary[start_limits] = True
        boundaries = np.flatnonzero(is_boundary)
        passage_indices = offsets.searchsorted(boundaries[:-1], "right") - 1
        is_valid = boundaries[:-1] < start_limits[passage_indices]
        firsts = boundaries[:-1][is_valid]
        ends = boundaries[1:][is_valid]
        passage_indices = passage_indices[is_valid]

        positions = (min_keys[firsts] & _POSITION_MASK).astype(np.int64)
        shift = (np.array(starts) - offsets[:-1])[passage_indices]
        return Anchors(
            np.array(rows)[passage_indices],
            positions + shift,
            firsts + shift,
            ends + shift,
            fingerprints[positions],
        )

    def _fingerprints(self, data: bytes) -> np.ndarray:
        """Compute a polynomial rolling hash of the core at each position using prefix sums."""
        powers, inverse_powers, _ = self._tables
        prefix_sums = np.zeros(len(data) + 1, np.uint64)
        np.multiply(
            np.frombuffer(data, np.uint8), powers[: len(data)], out=prefix_sums[1:]
        )
        np.cumsum(prefix_sums, out=prefix_sums)
        hashes = prefix_sums[self.core :] - prefix_sums[: -self.core]
        hashes *= inverse_powers[: len(hashes)]
        return hashes

    @cached_property
    def _tables(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Lookup tables of ``base**(i + 1)``, ``base**-i`` (both mod 2**64) and ``i`` for each chunk position ``i``."""
        size = 1 << _POSITION_BITS
        inverse = np.uint64(pow(int(GOLDEN_RATIO), -1, 1 << 64))
        powers, inverse_powers = (
            np.cumprod(np.full(size, base)) for base in (GOLDEN_RATIO, inverse)
        )
        return powers, inverse_powers * GOLDEN_RATIO, np.arange(size, dtype=np.uint64)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Compute the sliding minimum over ``width`` values by doubling. Overwrites ``values`` as scratch space."""
    buffer, current_width = np.empty_like(values), 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values, buffer = (
            np.minimum(values[:-step], values[step:], out=buffer[: len(values) - step]),
            values,
        )
        current_width += step
    return values
