"""Utilities for text spans, each packed into a long with the start in the high 32 bits and the end in the low 32."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from quayside.llm.arrays import flatten_list_column

_SPAN_RADIX = 1 << 32

# Parallel arrays of row indices, start offsets and end offsets.
type Spans = tuple[np.ndarray, np.ndarray, np.ndarray]


def pack_span[Positions: (int, np.ndarray)](
    start: Positions, end: Positions
) -> Positions:
    return start * _SPAN_RADIX + end


def merge_spans(rows: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Spans:
    """Merge adjacent or overlapping spans within each row. The result is sorted by row and start."""
    starts = np.sort(pack_span(rows, starts))
    ends = np.sort(pack_span(rows, ends))
    is_first = np.ones(len(rows), bool)
    is_first[1:] = starts[1:] > ends[:-1]
    rows, starts = np.divmod(starts[is_first], _SPAN_RADIX)
    return rows, starts, ends[np.roll(is_first, -1)] % _SPAN_RADIX


def merge_span_lists(lists: pa.Array) -> Spans:
    """Apply :func:`merge_spans` to a list column of packed spans."""
    values, offsets = flatten_list_column(lists)
    return merge_spans(
        np.repeat(np.arange(len(lists)), np.diff(offsets)),
        *np.divmod(values, _SPAN_RADIX),
    )


def merge_keyed_spans(keyed_spans: list[tuple[int, int, int]]) -> np.ndarray:
    """Apply :func:`merge_spans` to (id_hash, text_hash, packed span) rows, returning rows in the same format."""
    table = np.array(sorted(keyed_spans), np.int64).reshape(-1, 3)
    is_new_text = np.ones(len(table), bool)
    is_new_text[1:] = (table[1:, :2] != table[:-1, :2]).any(axis=1)
    text_idx, starts, ends = merge_spans(
        np.cumsum(is_new_text) - 1, *np.divmod(table[:, 2], _SPAN_RADIX)
    )
    return np.column_stack([table[is_new_text, :2][text_idx], pack_span(starts, ends)])


def cut_out(texts: pa.Array, lists: pa.Array) -> pa.Array:
    """Return each row's merged spans as ``removed`` and its remaining bytes as ``kept`` (null for rows with no spans)."""
    rows, starts, ends = merge_span_lists(lists)
    offsets = rows.searchsorted(np.arange(len(texts) + 1))
    kept: list[bytes | None] = [None] * len(texts)
    for row in np.flatnonzero(np.diff(offsets)).tolist():
        text, row_slice = texts[row].as_py(), slice(offsets[row], offsets[row + 1])
        kept[row] = b"".join(
            text[start:end]
            for start, end in zip([0, *ends[row_slice]], [*starts[row_slice], None])
        )
    ranges = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    removed = pa.ListArray.from_arrays(offsets.astype(np.int32), ranges)
    return pa.StructArray.from_arrays(
        [removed, pa.array(kept, pa.binary())], ["removed", "kept"]
    )
