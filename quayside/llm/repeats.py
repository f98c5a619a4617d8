"""Exact substring deduplication using a sparse suffix array built by distributed merge sort.

A *window* is a fixed-length substring. Sorting every suffix would shuffle the corpus size times the
window length, so only suffixes that start at anchors are sorted:

1. Shuffle all anchor fingerprints. An anchor with a unique core has no duplicate windows.
2. In each task, sort the remaining anchors' suffixes into front-coded runs, one per bucket of cores.
3. Merge each bucket's runs with a loser tree, which also yields the longest common prefix (LCP) array.
4. Compare windows: two are equal if their anchors' suffixes and preceding bytes both match far enough.

Hashes are used only for partitioning and filtering; every duplicate is verified by byte comparison.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence, Set
from functools import partial
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count_distinct,
    desc,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from quayside.llm.anchors import MAX_WINDOW_BYTES, Anchors, Passage, Windows
from quayside.llm.frames import unique_column_name, text_bytes, with_struct_fields
from quayside.llm.spans import (
    cut_out,
    merge_keyed_spans,
    merge_span_lists,
    merge_spans,
    pack_span,
)
from quayside.llm.suffix_runs import (
    Suffix,
    decode_run,
    encode_run,
    merge_runs,
    common_prefix_lengths,
)
from quayside.llm.tokens import splitmix64, text_chunks
from quayside.scratch import Scratch

# Target text size per bucket. If all of it is duplicated, the bucket's suffixes take four times this size.
TEXT_BYTES_PER_BUCKET = 4 * 1024 * 1024
# Estimated number of distinct contexts at which a core is considered hot and is split.
HOT_CORE_THRESHOLD = 1000
# Maximum number of hot cores to broadcast. They only reduce bucket skew and do not affect results.
MAX_HOT_CORES = 1 << 20

_HOT_CORE_SAMPLE_HITS = 10
_ANCHORS_PER_GROUP = 500_000
_SEGMENTS_PER_SORT = 50_000
_RUNS_PER_MERGE = 1024
_KEY_COLUMNS = ["id_hash", "text_hash"]
_SPAN_DDL = "id_hash long, text_hash long, span long"
_SPAN_SCHEMA = pa.schema(dict.fromkeys([*_KEY_COLUMNS, "span"], pa.int64()))
_RUN_SCHEMA = pa.schema(
    {"bucket": pa.int64(), "run": pa.binary(), "settled": pa.binary()}
)

# Confirmed duplicate spans, as (id_hash, text_hash, packed span) tuples.
type Settled = list[tuple[int, int, int]]


def remove_duplicate_substrings(
    docs: DataFrame, length: int = 200, crowd_size: int = HOT_CORE_THRESHOLD
) -> DataFrame:
    """Add ``removed``, the maximal duplicate ``start, end`` byte ranges of ``text``, and ``kept``, the remaining bytes.

    A byte is removed if it belongs to a ``length``-byte substring that also occurs at another position,
    in the same row or any other. All occurrences are removed, including overlapping ones, so duplicate
    rows all lose their text even if they share a ``doc_id``. Null text is treated as empty, and text
    shorter than ``length`` is unchanged. ``kept`` is binary because a range can split a multi-byte character.
    """
    if not 1 <= length <= MAX_WINDOW_BYTES:
        raise ValueError(f"the length must be from 1 to {MAX_WINDOW_BYTES}")
    spark = docs.sparkSession
    windows = Windows(length)
    # All three consumers reuse this shuffle. They read it in sorted order, so task retries are deterministic.
    partitioned = docs.repartition(*_key_values())
    texts = partitioned.select(
        *(value.alias(name) for name, value in zip(_KEY_COLUMNS, _key_values())),
        text_bytes().alias("text"),
    )

    candidates = texts.join(
        _group_spans_by_text(_find_candidate_windows(texts, windows)).hint(
            "shuffle_hash"
        ),
        _KEY_COLUMNS,
    )
    n_bytes, hot_cores = _profile_corpus(docs, windows, crowd_size)
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = n_partitions * (n_bytes // (n_partitions * TEXT_BYTES_PER_BUCKET) + 1)
    build_runs = partial(
        _build_sorted_runs, windows, spark.sparkContext.broadcast(hot_cores), n_buckets
    )
    runs = candidates.sortWithinPartitions(*_KEY_COLUMNS).mapInArrow(
        build_runs, "bucket long, run binary, settled binary"
    )
    shuffled_runs = runs.repartitionById(
        n_partitions, col("bucket").cast("int")
    ).sortWithinPartitions("bucket")
    duplicate_spans = shuffled_runs.mapInArrow(
        partial(_merge_buckets, windows), _SPAN_DDL
    )

    temp_name = unique_column_name(docs, "repeats")
    spans_by_text = _group_spans_by_text(duplicate_spans).select(
        struct("*").alias(temp_name)
    )
    temp_col = col(temp_name)
    id_hash, text_hash = _key_values()
    join_condition = (id_hash == temp_col["id_hash"]) & (
        text_hash == temp_col["text_hash"]
    )
    joined = partitioned.join(
        spans_by_text.hint("shuffle_hash"), join_condition, "left"
    )
    remove_spans_udf = arrow_udf(
        cut_out, "removed array<struct<start: long, end: long>>, kept binary"
    )
    # Only send texts that contain duplicates to the Python worker.
    joined = joined.withColumn(
        temp_name,
        remove_spans_udf(when(temp_col.isNotNull(), text_bytes()), temp_col["spans"]),
    )
    return with_struct_fields(
        joined, temp_col.withField("kept", coalesce(temp_col["kept"], text_bytes()))
    ).drop(temp_name)


def _key_values() -> list[Column]:
    return [xxhash64("doc_id"), xxhash64("text")]


def _group_spans_by_text(spans: DataFrame) -> DataFrame:
    """Collect the distinct spans of each text. The set size is bounded by the text's length in bytes."""
    return spans.groupBy(*_KEY_COLUMNS).agg(collect_set("span").alias("spans"))


def _find_candidate_windows(texts: DataFrame, windows: Windows) -> DataFrame:
    """Return spans of window start offsets for anchors whose fingerprint occurs more than once."""
    fingerprint_fn = partial(_fingerprint_batches, windows)
    fingerprints = texts.sortWithinPartitions(*_KEY_COLUMNS).mapInArrow(
        fingerprint_fn, f"{_SPAN_DDL}, fingerprint long, repeats boolean"
    )
    is_candidate = col("repeats") | (
        F.count("*").over(Window.partitionBy("fingerprint")) > 1
    )
    return (
        fingerprints.withColumn("repeats", is_candidate)
        .filter("repeats")
        .select(*_KEY_COLUMNS, "span")
    )


def _fingerprint_batches(
    windows: Windows, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit each fingerprint once per anchor group. Duplicates within a group are emitted under synthetic keys."""
    groups = (
        (batch, anchors)
        for batch in batches
        for anchors in _iter_anchor_groups(windows, batch["text"])
    )
    for batch, anchors in groups:
        _, unique_idx, inverse_idx, counts = np.unique_all(anchors.fingerprint)
        is_duplicate = counts[inverse_idx] > 1
        rows, starts, ends = merge_spans(
            anchors.row[is_duplicate],
            anchors.first[is_duplicate],
            anchors.end[is_duplicate],
        )
        synthetic_keys = splitmix64(
            anchors.fingerprint.sum() + np.arange(len(rows), dtype=np.uint64)
        )
        text_keys = batch.select(_KEY_COLUMNS).take(
            np.concatenate([anchors.row[unique_idx], rows])
        )
        spans = np.concatenate(
            [
                pack_span(anchors.first[unique_idx], anchors.end[unique_idx]),
                pack_span(starts, ends),
            ]
        )
        keys = np.concatenate([anchors.fingerprint[unique_idx], synthetic_keys]).view(
            np.int64
        )
        columns = [
            *text_keys.columns,
            spans,
            keys,
            np.arange(len(keys)) >= len(unique_idx),
        ]
        yield pa.record_batch(
            columns, names=[*_KEY_COLUMNS, "span", "fingerprint", "repeats"]
        )


def _profile_corpus(
    docs: DataFrame, windows: Windows, crowd_size: int
) -> tuple[int, frozenset[int]]:
    """Return the total text size in bytes and the hot cores estimated from a sample, in a single scan."""
    sample_interval = max(crowd_size // _HOT_CORE_SAMPLE_HITS, 1)
    observation = Observation()
    texts = docs.select(text_bytes().alias("text")).observe(
        observation, zeroifnull(F.sum(F.length("text"))).alias("bytes")
    )
    with Scratch(docs.sparkSession) as scratch:
        sample = scratch.keep(
            texts.filter(pmod(xxhash64("text"), lit(sample_interval)) == 0)
        )
        return observation.get["bytes"], _find_hot_cores(
            sample, windows, crowd_size // sample_interval
        )


def _find_hot_cores(
    sample: DataFrame, windows: Windows, crowd_size: int
) -> frozenset[int]:
    """Return the checksums of cores that occur in at least ``crowd_size`` distinct contexts."""

    def extract_core_contexts(
        crowded: Set[int], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contexts = {
                (checksum, segment[start:end])
                for _, _, segment, anchor in _iter_segments(
                    windows, _iter_full_passages(batch["text"])
                )
                for checksum, start, _, end in windows.spread(segment, anchor, crowded)
            }
            if contexts:
                yield pa.record_batch(list(zip(*contexts)), names=["core", "segment"])

    hot_cores: frozenset[int] = frozenset()
    for _ in windows.reaches[1:]:
        contexts = sample.mapInArrow(
            partial(extract_core_contexts, hot_cores), "core long, segment binary"
        )
        counts = contexts.groupBy("core").agg(
            count_distinct(xxhash64("segment")).alias("count")
        )
        ranked_cores = counts.filter(col("count") >= crowd_size).orderBy(
            desc("count"), "core"
        )
        if not (
            new_cores := {
                row["core"]
                for row in ranked_cores.limit(
                    MAX_HOT_CORES // len(windows.reaches)
                ).collect()
            }
        ):
            break
        hot_cores |= new_cores
    return hot_cores


def _build_sorted_runs(
    windows: Windows,
    crowded: Broadcast,
    n_buckets: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Sort candidate suffixes into runs. A segment repeated within a chunk is marked as a duplicate and emitted once."""
    for chunk in batched(
        _iter_candidate_segments(windows, batches), _SEGMENTS_PER_SORT
    ):
        locations_by_segment = defaultdict(list)
        for location, segment, anchor in chunk:
            locations_by_segment[segment, anchor].append(location)

        buckets: dict[int, tuple[list[Suffix], Settled]] = defaultdict(lambda: ([], []))
        for (segment, segment_anchor), locations in locations_by_segment.items():
            id_hash, text_hash, offset = locations[0]
            for checksum, start, anchor, end in windows.spread(
                segment, segment_anchor, crowded.value
            ):
                suffix = Suffix(
                    segment[anchor:end],
                    segment[start:anchor],
                    id_hash,
                    text_hash,
                    offset + anchor,
                )
                buckets[checksum % n_buckets][0].append(suffix)
            for id_hash, text_hash, offset in locations if len(locations) > 1 else ():
                _, duplicate_spans = buckets[(id_hash ^ text_hash) % n_buckets]
                duplicate_spans.append(
                    (id_hash, text_hash, pack_span(offset, offset + len(segment)))
                )

        rows = []
        for bucket, (suffixes, duplicate_spans) in buckets.items():
            suffixes.sort()
            run = encode_run(
                suffixes, common_prefix_lengths(suffix.data for suffix in suffixes)
            )
            rows.append(
                {
                    "bucket": bucket,
                    "run": run,
                    "settled": merge_keyed_spans(duplicate_spans).tobytes(),
                }
            )
        yield pa.RecordBatch.from_pylist(rows, _RUN_SCHEMA)


def _iter_candidate_segments(
    windows: Windows, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[tuple, bytes, int]]:
    for batch in batches:
        id_hashes, text_hashes, texts = (
            *(batch[name].to_pylist() for name in _KEY_COLUMNS),
            batch["text"],
        )
        passages = (
            Passage(
                row,
                start,
                texts[row].as_buffer()[start : end + windows.length - 1].to_pybytes(),
            )
            for row, start, end in zip(
                *(array.tolist() for array in merge_span_lists(batch["spans"]))
            )
        )
        for row, offset, segment, anchor in _iter_segments(windows, passages):
            yield (id_hashes[row], text_hashes[row], offset), segment, anchor


def _iter_segments(
    windows: Windows, passages: Iterable[Passage]
) -> Iterator[tuple[int, int, bytes, int]]:
    """Yield (row, segment offset, segment, anchor offset in segment) per anchor. A segment covers all its windows."""
    for group in batched(passages, 256):
        for anchors in windows.anchors(
            Passage(i, 0, passage.data) for i, passage in enumerate(group)
        ):
            for i, position, first, end in zip(
                *(array.tolist() for array in anchors[:4])
            ):
                row, start, data = group[i]
                yield row, start + first, data[
                    first : end + windows.length - 1
                ], position - first


def _merge_buckets(
    windows: Windows, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge each bucket's runs with bounded fan-in and yield the spans covered by duplicate windows."""
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    for _, bucket in groupby(rows, itemgetter(0)):
        suffixes, lcps = [], []
        for group in batched(bucket, _RUNS_PER_MERGE):
            runs = [zip(lcps, suffixes), *(decode_run(run) for _, run, _ in group)]
            suffixes, lcps, duplicate_spans = _deduplicate_suffixes(merge_runs(runs))
            map_side_spans = np.frombuffer(
                b"".join(spans for *_, spans in group), np.int64
            ).reshape(-1, 3)
            yield _span_batch(
                np.concatenate([map_side_spans, merge_keyed_spans(duplicate_spans)])
            )
        yield _span_batch(
            merge_keyed_spans(
                _find_duplicate_windows(suffixes, np.array(lcps), windows)
            )
        )


def _deduplicate_suffixes(
    merged: Iterator[tuple[int, Suffix]],
) -> tuple[list[Suffix], list[int], Settled]:
    """Deduplicate suffixes on ``data`` and ``before``, marking all windows of matching suffixes as duplicates."""
    suffixes, lcps, duplicate_spans = [], [], []
    first_by_context: dict[bytes, Suffix] = {}
    for lcp, suffix in merged:
        if lcp < len(suffix.data):
            first_by_context = {}
        first_seen = first_by_context.setdefault(suffix.before, suffix)
        if first_seen is suffix:
            suffixes.append(suffix)
            lcps.append(lcp)
        else:
            duplicate_spans += (
                _covered_span(dup, len(suffix.before), len(suffix.data))
                for dup in (first_seen, suffix)
            )
    return suffixes, lcps, duplicate_spans


def _find_duplicate_windows(
    suffixes: Sequence[Suffix], lcps: np.ndarray, windows: Windows
) -> Settled:
    """Return, for each sorted suffix, the span covered by the windows it shares with another suffix.

    Windows starting ``offset`` bytes before two anchors are equal if the suffixes have an LCP of at
    least ``length - offset`` and their reversed preceding bytes have an LCP of at least ``offset``.
    """
    same_core_as_previous = lcps >= windows.core
    candidate_idx = np.flatnonzero(
        same_core_as_previous | np.roll(same_core_as_previous, -1)
    )
    if len(candidate_idx) == 0:
        return []
    suffixes, forward_lcps = [suffixes[i] for i in candidate_idx], lcps[candidate_idx]
    contexts = list(
        zip(
            np.cumsum(forward_lcps < windows.core).tolist(),
            (suffix.before[::-1] for suffix in suffixes),
        )
    )
    order = np.array(sorted(range(len(contexts)), key=contexts.__getitem__))
    backward_lcps = np.array(common_prefix_lengths(contexts[i][1] for i in order))

    min_offsets = np.full(len(order), windows.length)
    max_offsets = np.full(len(order), -1)
    for offset in range(windows.reaches[0]):
        group_ids = np.cumsum(forward_lcps < windows.length - offset) * (len(order) + 1)
        group_ids[order] += np.cumsum(backward_lcps < offset)
        group_order = np.argsort(group_ids, kind="stable")
        matches = np.flatnonzero(np.diff(group_ids[group_order]) == 0)
        duplicate_idx = group_order[np.concatenate([matches, matches + 1])]
        min_offsets[duplicate_idx], max_offsets[duplicate_idx] = (
            np.minimum(min_offsets[duplicate_idx], offset),
            offset,
        )
    # Every window of an anchor contains its core, so the duplicate windows form one contiguous span.
    offset_ranges = zip(suffixes, min_offsets.tolist(), max_offsets.tolist())
    return [
        _covered_span(suffix, high, windows.length - low)
        for suffix, low, high in offset_ranges
        if high >= 0
    ]


def _iter_anchor_groups(windows: Windows, column: pa.Array) -> Iterator[Anchors]:
    """Batch by anchor count rather than text count, since a text of one repeated character has an anchor per byte."""
    chunks, count = [], 0
    for chunk in windows.anchors(_iter_full_passages(column)):
        chunks.append(chunk)
        count += len(chunk.row)
        if count >= _ANCHORS_PER_GROUP:
            yield Anchors(*map(np.concatenate, zip(*chunks)))
            chunks, count = [], 0
    if chunks:
        yield Anchors(*map(np.concatenate, zip(*chunks)))


def _iter_full_passages(column: pa.Array) -> Iterator[Passage]:
    for rows, texts in text_chunks(column):
        yield from (Passage(row, 0, text) for row, text in enumerate(texts, rows.start))


def _covered_span(suffix: Suffix, n_before: int, n_after: int) -> tuple[int, int, int]:
    return (
        suffix.id_hash,
        suffix.text_hash,
        pack_span(suffix.position - n_before, suffix.position + n_after),
    )


def _span_batch(table: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(list(np.ascontiguousarray(table.T)), schema=_SPAN_SCHEMA)
