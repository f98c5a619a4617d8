"""Exact top-k inner product search over integer vectors.

Each task groups its items into buckets of similar norm and scans them in descending norm order. A
query's current k-th best score gives a *local threshold* on cosine similarity within a bucket, which
either skips the bucket or selects a pruning strategy. See Teflioudi et al., "LEMP: Fast Retrieval of
Large Entries in a Matrix Product" (SIGMOD 2015).
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import cached_property, partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, forall, isnotnull, row_number, xxhash64

from quayside.llm.arrays import flatten_list_column
from quayside.llm.frames import iter_hash_blocks
from quayside.llm.tokens import indices_within_runs
from quayside.scratch import Scratch

# Size budget for one broadcast block of queries. Each block requires a separate pass over the items.
QUERY_BLOCK_BYTES = 16 * 1024 * 1024

_BUCKET_SIZES = (32, 1024)
_BUCKET_LENGTH_RATIO = 0.9
_QUERIES_PER_STEP = 512
_FOCUS_COORDINATES = 4
# Cost of a random-access inner product relative to one in a dense matrix multiplication.
_RANDOM_ACCESS_COST = 32
# Pruning bounds use floating point, so widen them by a margin well above the rounding error.
_PRUNING_TOLERANCE = 1e-6
_LONG = np.iinfo(np.int64)
_HIT_SCHEMA = "query_id long, query_hash long, vec_id long, score long"


def top_inner_products(
    queries: DataFrame, items: DataFrame, k: int, block_bytes: int = QUERY_BLOCK_BYTES
) -> DataFrame:
    """Return up to ``k`` top-scoring items per query as ``query_id, rank, vec_id, score``.

    Both inputs need ``vec_id`` and an integer array ``vector``. Ties are broken by the smaller id, and
    items with the same id as the query are excluded. Rows with a null id, vector or component are dropped.
    Shorter vectors are zero-padded, and scores are clamped to the int64 range.
    Duplicate items are ranked separately, duplicate queries are deduplicated, and distinct queries that
    share an id are ranked independently. Only each task's top-k hits are shuffled, never the items.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = items.sparkSession
    scratch, results = Scratch(spark), []
    rank_window = Window.partitionBy("query_id", "query_hash").orderBy(
        desc("score"), "vec_id"
    )
    for block in iter_hash_blocks(
        _filter_valid_vectors(queries), 8 * (F.size("vector") + 2 * k), block_bytes
    ):
        table = block.withColumn("query_hash", xxhash64("vector")).toArrow()
        query_arrays = (
            table["vec_id"].to_numpy(),
            table["query_hash"].to_numpy(),
            _as_matrix(table["vector"]),
        )
        query_broadcast = spark.sparkContext.broadcast(query_arrays)
        hits = _filter_valid_vectors(items).mapInArrow(
            partial(_search_partition, query_broadcast, k), _HIT_SCHEMA
        )
        ranked = hits.withColumn("rank", row_number().over(rank_window)).filter(
            col("rank") <= k
        )
        results.append(
            scratch.keep(ranked.select("query_id", "rank", "vec_id", "score"))
        )
        query_broadcast.destroy()
    return reduce(DataFrame.union, results)


class Vectors:
    """Integer vectors with their ids, L2 norms (``lengths``) and unit vectors (``directions``)."""

    def __init__(self, ids: np.ndarray, int_values: np.ndarray) -> None:
        self.ids = ids
        self.exact = int_values
        self.values = int_values.astype(np.float64)
        self.lengths = np.linalg.norm(self.values, axis=1)

    def __getitem__(self, rows: np.ndarray | slice) -> Vectors:
        return Vectors(self.ids[rows], self.exact[rows])

    @cached_property
    def directions(self) -> np.ndarray:
        return self.values / np.maximum(self.lengths, 1)[:, None]

    @cached_property
    def focus(self) -> np.ndarray:
        """Indices of each vector's largest-magnitude coordinates, which give the tightest bounds."""
        return np.argsort(-np.abs(self.values), axis=1)[:, :_FOCUS_COORDINATES]

    @cached_property
    def coordinate_lists(self) -> tuple[np.ndarray, np.ndarray]:
        """One sorted list per coordinate of the unit vectors, flattened into ``(row indices, search keys)``.

        The keys of coordinate ``f`` are offset by ``4 * f``, so that one sorted array covers all coordinates.
        """
        rows = np.argsort(self.directions.T, axis=1)
        values = np.take_along_axis(self.directions.T, rows, axis=1)
        return rows.ravel(), (values + 4 * np.arange(len(rows))[:, None]).ravel()

    def buckets(self) -> Iterator[Vectors]:
        """Yield buckets of similar norm that fit in the CPU cache, in descending norm order."""
        order = np.lexsort((self.ids, -self.lengths))
        sorted_norms, start = self.lengths[order], 0
        while start < len(order):
            n_similar = (
                np.searchsorted(
                    -sorted_norms, -sorted_norms[start] * _BUCKET_LENGTH_RATIO, "right"
                )
                - start
            )
            size = int(np.clip(n_similar, *_BUCKET_SIZES))
            yield self[order[start : start + size]]
            start += size


class TopKSearch:
    """Running top-k results for a batch of queries. ``choices`` counts query-bucket pairs by pruning strategy."""

    def __init__(self, queries: Vectors, k: int) -> None:
        self.queries = queries
        self.k = k
        self.choices = Counter()
        self.rows = self.item_ids = self.scores = np.empty(0, np.int64)
        # Per-query threshold for entering the top k: the score and id of the k-th best item, once there is one.
        self._bar_scores = np.full(len(queries.ids), _LONG.min)
        self._bar_ids = np.full(len(queries.ids), _LONG.max)

    def visit(self, bucket: Vectors) -> None:
        thresholds = np.where(self._bar_scores == _LONG.min, -np.inf, self._bar_scores)
        min_norms = thresholds / np.maximum(self.queries.lengths, 1)
        min_cosines = min_norms / max(bucket.lengths[0], 1) - _PRUNING_TOLERANCE
        n_candidates = np.searchsorted(
            -bucket.lengths, -min_norms * (1 - _PRUNING_TOLERANCE), "right"
        )
        use_length_pruning = n_candidates > 0

        # Coordinate pruning applies only when the cosine threshold is positive.
        eligible = np.flatnonzero(use_length_pruning & (min_cosines > 0))
        if len(eligible):
            handled = self._prune_by_coordinates(
                bucket, eligible, min_cosines[eligible], n_candidates[eligible]
            )
            use_length_pruning[handled] = False
            self.choices["coordinates"] += len(handled)
        if use_length_pruning.any():
            self._prune_by_length(
                bucket,
                np.flatnonzero(use_length_pruning),
                n_candidates[use_length_pruning].max(),
            )
        self.choices.update(
            length=int(use_length_pruning.sum()), skipped=int((n_candidates == 0).sum())
        )

    def _prune_by_length(self, bucket: Vectors, rows: np.ndarray, count: int) -> None:
        """Score the bucket's ``count`` largest-norm items in one matrix multiplication and update the top k."""
        left, right = self._operands(bucket, rows, slice(count))
        scores = _as_longs(left @ right.T)
        eligible = self.queries.ids[rows, None] != bucket.ids[:count]
        eligible &= self._beats_bar(rows[:, None], bucket.ids[:count], scores)
        if count > self.k and eligible.sum() > self.k * len(rows):
            kth_best = np.partition(
                np.where(eligible, scores, _LONG.min), -self.k, axis=1
            )[:, [-self.k]]
            eligible &= scores >= kth_best
        query_idx, item_idx = np.nonzero(eligible)
        self._admit(rows[query_idx], bucket.ids[item_idx], scores[query_idx, item_idx])

    def _prune_by_coordinates(
        self,
        bucket: Vectors,
        rows: np.ndarray,
        min_cosines: np.ndarray,
        n_length_candidates: np.ndarray,
    ) -> np.ndarray:
        """Search with coordinate pruning where it is cheaper than length pruning; return the query rows handled.

        If an item is within some angle of the query, their angles to any axis differ by at most that much.
        Candidates are read from the sorted list of the most selective range, then filtered by the other ranges.
        """
        focus = self.queries.focus[rows]
        axis_angles = np.arccos(
            np.clip(self.queries.directions[rows[:, None], focus], -1, 1)
        )
        max_angles = np.arccos(np.minimum(min_cosines, 1))[:, None]
        lower_bounds = (
            np.cos(np.minimum(axis_angles + max_angles, np.pi)) - _PRUNING_TOLERANCE
        )
        upper_bounds = (
            np.cos(np.maximum(axis_angles - max_angles, 0)) + _PRUNING_TOLERANCE
        )
        sorted_items, sorted_values = bucket.coordinate_lists
        starts = sorted_values.searchsorted(lower_bounds + 4 * focus)
        sizes = sorted_values.searchsorted(upper_bounds + 4 * focus, "right") - starts

        selected = np.flatnonzero(
            sizes.min(axis=1) * _RANDOM_ACCESS_COST < n_length_candidates
        )
        most_selective = sizes[selected].argmin(axis=1)
        starts = starts[selected, most_selective]
        sizes = sizes[selected, most_selective]
        query_idx = np.repeat(selected, sizes)
        item_idx = sorted_items[np.repeat(starts, sizes) + indices_within_runs(sizes)]
        coordinates = bucket.directions[item_idx[:, None], focus[query_idx]]
        feasible = (
            (lower_bounds[query_idx] <= coordinates)
            & (coordinates <= upper_bounds[query_idx])
        ).all(axis=1)
        feasible &= self.queries.ids[rows[query_idx]] != bucket.ids[item_idx]
        query_rows = rows[query_idx[feasible]]
        item_idx = item_idx[feasible]

        left, right = self._operands(bucket, query_rows, item_idx)
        self._admit(
            query_rows, bucket.ids[item_idx], _as_longs((left * right).sum(axis=1))
        )
        return rows[selected]

    def _operands(
        self, bucket: Vectors, rows: np.ndarray, item_idx: np.ndarray | slice
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return float operands if their inner products are exact, otherwise arbitrary-precision Python integers."""
        if self.queries.lengths[rows].max(initial=0) * bucket.lengths[0] < 2.0**52:
            return self.queries.values[rows], bucket.values[item_idx]
        return self.queries.exact[rows].astype(object), bucket.exact[item_idx].astype(
            object
        )

    def _beats_bar(
        self, rows: np.ndarray, item_ids: np.ndarray, scores: np.ndarray
    ) -> np.ndarray:
        thresholds = self._bar_scores[rows]
        return (scores > thresholds) | (
            (scores == thresholds) & (item_ids <= self._bar_ids[rows])
        )

    def _admit(
        self, rows: np.ndarray, item_ids: np.ndarray, scores: np.ndarray
    ) -> None:
        if len(rows) == 0:
            return
        current_hits = (self.rows, self.item_ids, self.scores)
        rows, item_ids, scores = map(
            np.concatenate, zip(current_hits, (rows, item_ids, scores))
        )
        order = np.lexsort((item_ids, ~scores, rows))
        ranks = indices_within_runs(np.bincount(rows))
        top_k_idx = order[ranks < self.k]
        kth_idx = order[ranks == self.k - 1]
        self.rows, self.item_ids, self.scores = (
            rows[top_k_idx],
            item_ids[top_k_idx],
            scores[top_k_idx],
        )
        self._bar_scores[rows[kth_idx]], self._bar_ids[rows[kth_idx]] = (
            scores[kth_idx],
            item_ids[kth_idx],
        )


def _search_partition(
    shared: Broadcast, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    ids, hashes, matrix = shared.value
    query_chunks = [
        slice(start, start + _QUERIES_PER_STEP)
        for start in range(0, len(ids), _QUERIES_PER_STEP)
    ]
    searches = [
        TopKSearch(Vectors(ids[chunk], matrix[chunk]), k) for chunk in query_chunks
    ]
    for batch in batches:
        for bucket in Vectors(
            batch["vec_id"].to_numpy(), _as_matrix(batch["vector"], matrix.shape[1])
        ).buckets():
            for search in searches:
                search.visit(bucket)
    for chunk, search in zip(query_chunks, searches):
        columns = [
            ids[chunk][search.rows],
            hashes[chunk][search.rows],
            search.item_ids,
            search.scores,
        ]
        yield pa.record_batch(
            columns, names=["query_id", "query_hash", "vec_id", "score"]
        )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.select(
        col("vec_id").cast("long"), col("vector").cast("array<long>")
    )
    return typed.filter(col("vec_id").isNotNull() & forall("vector", isnotnull))


def _as_matrix(
    column: pa.Array | pa.ChunkedArray, width: int | None = None
) -> np.ndarray:
    """Convert vectors to a zero-padded matrix, dropping components past ``width`` (they would be multiplied by 0)."""
    values, offsets = flatten_list_column(column)
    counts = np.diff(offsets)
    matrix = np.zeros((len(counts), width or counts.max(initial=1)), np.int64)
    col_idx = indices_within_runs(counts)
    in_bounds = col_idx < matrix.shape[1]
    matrix[np.repeat(np.arange(len(counts)), counts)[in_bounds], col_idx[in_bounds]] = (
        values[in_bounds]
    )
    return matrix


def _as_longs(scores: np.ndarray) -> np.ndarray:
    return (
        np.clip(scores, _LONG.min, _LONG.max) if scores.dtype == object else scores
    ).astype(np.int64)
