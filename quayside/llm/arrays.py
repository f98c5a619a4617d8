"""NumPy arrays on their way between tasks, Arrow columns and the application."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame

from quayside.llm.tokens import counts_to_offsets

_CHUNK_LENGTH = 1 << 14
_TASKS_PER_GROUP = 1024
_CHUNK_SCHEMA = "task_group long, start long, values binary"


def to_list_column(arrays: Sequence[np.ndarray]) -> pa.Array:
    """One list for each of one or more arrays."""
    offsets = counts_to_offsets([len(array) for array in arrays]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(arrays))


def flatten_list_column(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """The elements of a list column end to end, and each list's offsets. Null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    lengths = column.value_lengths().fill_null(0).to_numpy()
    return column.flatten().to_numpy(zero_copy_only=False), counts_to_offsets(lengths)


def aggregate_to_array(
    rows: DataFrame,
    length: int,
    add_batch: Callable[[np.ndarray, pa.RecordBatch], None],
    merge: np.ufunc = np.add,
) -> np.ndarray:
    """Summarise all rows in one array of 64-bit integers, which does not depend on their order.

    Each task starts from zeros and lets ``add_batch`` update its array. The tasks' arrays are cut
    into pieces and merged on the executors in two levels, so that only the result is collected.
    """

    def as_batch(pieces: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        if pieces:
            group = TaskContext.get().partitionId() // _TASKS_PER_GROUP
            packed = [
                zstandard.compress(piece.tobytes(), 1) for piece in pieces.values()
            ]
            yield pa.record_batch(
                {
                    "task_group": [group] * len(pieces),
                    "start": list(pieces),
                    "values": packed,
                }
            )

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        array = np.zeros(length, np.int64)
        for batch in batches:
            add_batch(array, batch)
        pieces = (
            (start, array[start : start + _CHUNK_LENGTH])
            for start in range(0, length, _CHUNK_LENGTH)
        )
        return as_batch({start: piece for start, piece in pieces if piece.any()})

    def merge_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged: dict[int, np.ndarray] = {}
        for start, piece in _decode_chunks(batches):
            merged[start] = merge(merged[start], piece) if start in merged else piece
        return as_batch(merged)

    pieces = rows.mapInArrow(summarise, _CHUNK_SCHEMA)
    for key in (["task_group", "start"], ["start"]):
        pieces = pieces.repartition(*key).mapInArrow(merge_pieces, _CHUNK_SCHEMA)
    result = np.zeros(length, np.int64)
    for start, piece in _decode_chunks(pieces.toArrow().to_batches()):
        result[start : start + len(piece)] = piece
    return result


def _decode_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray]]:
    for batch in batches:
        for start, values in zip(
            batch["start"].to_pylist(), batch["values"].to_pylist()
        ):
            yield start, np.frombuffer(zstandard.decompress(values), np.int64)
