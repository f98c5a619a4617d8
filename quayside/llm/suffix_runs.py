"""Sorted suffix runs: front coding for the shuffle, and a k-way merge that skips known common prefixes.

See Bingmann, Sanders and Schimek, "Communication-Efficient String Sorting" (IPDPS 2020). A suffix's
*LCP* is the length of its longest common prefix with the preceding suffix.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import zstandard

_COUNT_FORMAT = "<I"
# Per-suffix header: LCP, tail length, length of `before`, id hash, text hash and position.
_HEADER_FORMAT = "<HHHqqI"
_EXHAUSTED = (-1, None)


class Suffix(NamedTuple):
    """An anchor's suffix: ``data`` runs to the end of its last window, ``before`` from its first window to the anchor."""

    data: bytes
    before: bytes
    id_hash: int
    text_hash: int
    position: int


def common_prefix(left: bytes, right: bytes, known_lcp: int = 0) -> int:
    """Return the length of the longest common prefix, skipping the first ``known_lcp`` bytes."""
    end = min(len(left), len(right))
    if known_lcp == end or left[known_lcp] != right[known_lcp]:
        return known_lcp
    difference = int.from_bytes(left[known_lcp:end]) ^ int.from_bytes(
        right[known_lcp:end]
    )
    return end - (difference.bit_length() + 7) // 8


def common_prefix_lengths(strings: Iterable[bytes]) -> list[int]:
    return [
        common_prefix(previous, string)
        for previous, string in pairwise([b"", *strings])
    ]


def encode_run(suffixes: Sequence[Suffix], lcps: Sequence[int]) -> bytes:
    """Front-code and compress sorted suffixes, omitting the prefix each shares with its predecessor."""
    headers = [struct.pack(_COUNT_FORMAT, len(suffixes))]
    bodies = []
    for (data, before, *location), lcp in zip(suffixes, lcps):
        headers.append(
            struct.pack(_HEADER_FORMAT, lcp, len(data) - lcp, len(before), *location)
        )
        bodies += (before, data[lcp:])
    return zstandard.compress(b"".join(headers + bodies), 1)


def decode_run(run: bytes) -> Iterator[tuple[int, Suffix]]:
    """Decode a run, yielding ``(lcp, suffix)`` pairs."""
    raw = zstandard.decompress(run)
    (count,), headers_offset = struct.unpack_from(_COUNT_FORMAT, raw), struct.calcsize(
        _COUNT_FORMAT
    )
    offset = headers_offset + count * struct.calcsize(_HEADER_FORMAT)
    data = b""
    for lcp, n_tail, n_before, *location in struct.iter_unpack(
        _HEADER_FORMAT, raw[headers_offset:offset]
    ):
        tail_start = offset + n_before
        before = raw[offset:tail_start]
        offset = tail_start + n_tail
        data = data[:lcp] + raw[tail_start:offset]
        yield lcp, Suffix(data, before, *location)


def merge_runs(
    runs: Sequence[Iterator[tuple[int, Suffix]]],
) -> Iterator[tuple[int, Suffix]]:
    """Merge one or more sorted runs with an LCP-aware loser tree, yielding ``(lcp, suffix)`` pairs.

    Each node stores the losing run and its head's LCP with the suffix that beat it. Once the winner
    is emitted, its successor and all losers on its path therefore have LCPs relative to the same
    string, and the one with the larger LCP sorts first. Bytes are compared only when the LCPs are
    equal, starting at the first position that can differ.
    """
    n_runs = len(runs)
    lcps, heads = map(list, zip(*(next(run, _EXHAUSTED) for run in runs)))
    losers: list[int | None] = [None] * n_runs

    def sift_up(winner: int) -> int | None:
        """Replay comparisons from a run's leaf to the root. During initialisation, stop at the first empty node."""
        node = (n_runs + winner) >> 1
        while node:
            opponent = losers[node]
            if opponent is None:
                losers[node] = winner
                return None
            known_lcp = lcps[winner]
            if lcps[opponent] > known_lcp:
                winner, losers[node] = opponent, winner
            elif lcps[opponent] == known_lcp >= 0:
                winner_data = heads[winner].data
                opponent_data = heads[opponent].data
                lcp = common_prefix(winner_data, opponent_data, known_lcp)
                if opponent_data[lcp : lcp + 1] < winner_data[lcp : lcp + 1]:
                    winner, losers[node] = opponent, winner
                lcps[losers[node]] = lcp
            node >>= 1
        return winner

    *_, winner = map(sift_up, range(n_runs))
    while heads[winner] is not None:
        yield lcps[winner], heads[winner]
        lcps[winner], heads[winner] = next(runs[winner], _EXHAUSTED)
        winner = sift_up(winner)
