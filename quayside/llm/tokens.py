"""Words and shingles as 64-bit hashes, computed for many texts at once inside a task."""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are processed about this many bytes at a time, so that the work arrays stay in the CPU's cache.
CHUNK_BYTES = 256 * 1024
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)

_ROW_COST_BYTES = 32
_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def byte_class(members: bytes) -> bytes:
    """A table for :func:`belongs` that is true for the given bytes."""
    return bytes(value in members for value in range(256))


NON_ASCII = bytes(range(128, 256))
NOT_SPACE = byte_class(bytes(range(256)).translate(None, string.whitespace.encode()))
_ALPHANUMERIC = byte_class((string.ascii_letters + string.digits).encode() + NON_ASCII)


def byte_class_mask(data: bytes, table: bytes) -> np.ndarray:
    """For each byte, whether it is in the class."""
    return np.frombuffer(data.translate(table), bool)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 finaliser: a bijection of 64-bit values in which every bit affects every other."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def counts_to_offsets(counts: Sequence[int] | np.ndarray) -> np.ndarray:
    """Where each of a series of runs starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def indices_within_runs(counts: np.ndarray) -> np.ndarray:
    """``0 .. count - 1`` for each count, end to end."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], counts)


def text_chunks(column: pa.Array) -> Iterator[tuple[slice, list[bytes]]]:
    """Consecutive rows of a binary column and their values, null as empty. No text is cut."""
    costs = pc.binary_length(column).fill_null(0).to_numpy() + _ROW_COST_BYTES
    firsts = np.flatnonzero(
        np.diff(counts_to_offsets(costs)[:-1] // CHUNK_BYTES, prepend=-1)
    )
    for first, end in pairwise([*firsts.tolist(), len(column)]):
        yield slice(first, end), [text or b"" for text in column[first:end].to_pylist()]


@dataclass(frozen=True)
class Tokens:
    """The token hashes of several texts, end to end; text ``i`` has ``offsets[i]:offsets[i + 1]``."""

    hashes: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """For each token, the number of its text."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)

    def __getitem__(self, text: int) -> np.ndarray:
        return self.hashes[self.offsets[text] : self.offsets[text + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.hashes[start:end] for start, end in pairwise(self.offsets.tolist())
        )


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in order; on short arrays this is several times faster than ``np.unique``."""
    values = np.sort(values)
    is_new = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_new[1:])
    return values[is_new]


def concat_texts(texts: Sequence[bytes]) -> tuple[bytes, np.ndarray]:
    """The texts, each followed by a line feed, and their offsets."""
    return b"\n".join([*texts, b""]), counts_to_offsets(
        [len(text) + 1 for text in texts]
    )


def run_bounds(inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and ends of the maximal runs of true values."""
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    return edges[::2], edges[1::2]


def tokenize_whitespace(texts: Sequence[bytes]) -> Tokens:
    """What lies between ASCII white space, with A to Z in lower case."""
    data, offsets = concat_texts(texts)
    return _hash_runs(data.lower(), byte_class_mask(data, NOT_SPACE), offsets)


def tokenize_alphanumeric(texts: Sequence[bytes]) -> Tokens:
    """Runs of letters and digits with their case folded, so that punctuation and layout do not matter."""
    data, offsets = concat_texts(
        [text.decode(errors="replace").casefold().encode() for text in texts]
    )
    inside = byte_class_mask(data, _ALPHANUMERIC).copy()
    values = np.frombuffer(data, np.uint8)
    # In UTF-8, Latin-1 signs start with C2, general punctuation with E2 80 and CJK punctuation with E3 80.
    signs = np.flatnonzero(values == 0xC2)
    marks = np.flatnonzero((values | 1) == 0xE3)
    marks = marks[values[marks + 1] == 0x80]
    inside[np.concatenate([signs, signs + 1, marks, marks + 1, marks + 2])] = False
    return _hash_runs(data, inside, offsets)


def shingles(words: Tokens, width: int) -> Tokens:
    """Every ``width`` consecutive words, in order and with repeats. A shorter text is one shingle, if it has words."""
    padded = np.zeros(len(words.hashes) + (width - 1) * len(words.offsets), np.uint64)
    padded[np.arange(len(words.hashes)) + (width - 1) * words.owners] = words.hashes
    size = len(padded) - width + 1
    combined = padded[:size].copy()
    for step in range(1, width):
        combined *= GOLDEN_RATIO
        combined += padded[step : step + size]
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    firsts = words.offsets[:-1] + (width - 1) * np.arange(len(counts))
    return Tokens(
        splitmix64(combined[np.repeat(firsts, counts) + indices_within_runs(counts)]),
        counts_to_offsets(counts),
    )


def _hash_runs(data: bytes, inside: np.ndarray, offsets: np.ndarray) -> Tokens:
    """Hash each run eight bytes at a time. Most words need only the first step."""
    starts, ends = run_bounds(inside)
    lengths = ends - starts
    eight_bytes_at = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    hashes = splitmix64(eight_bytes_at[starts] & _LOW_BYTES[np.minimum(lengths, 8)])

    long = np.flatnonzero(lengths > 8)
    further = (lengths[long] - 1) // 8
    skipped = 8 * (indices_within_runs(further) + 1)
    left = np.repeat(lengths[long], further) - skipped
    pieces = (
        eight_bytes_at[np.repeat(starts[long], further) + skipped]
        & _LOW_BYTES[np.minimum(left, 8)]
    )
    pieces = splitmix64(splitmix64(pieces) + skipped.astype(np.uint64))
    hashes[long] += np.add.reduceat(pieces, counts_to_offsets(further)[:-1])
    return Tokens(
        hashes + lengths.astype(np.uint64) * GOLDEN_RATIO,
        np.searchsorted(starts, offsets),
    )
