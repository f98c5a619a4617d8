"""Prefix matching for object keys, and batch IDs derived from prefix listings."""

from __future__ import annotations

import hashlib
import json
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import batched, groupby
from operator import itemgetter, or_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_agg,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    expr,
    from_json,
    inline,
    left,
    lit,
    pmod,
    sort_array,
    struct,
    substring,
    when,
)
from pyspark.sql.types import ArrayType

from quayside.scratch import Scratch

# Up to this many prefixes are inlined in the query plan as literals to avoid a join.
MAX_INLINE_PREFIXES = 64
# If the total key size across all listings is within this limit, each listing is hashed as a single string.
MAX_JOINED_KEY_BYTES = 16 * 1024 * 1024
KEYS_PER_BLOCK = 1024
CUTOFFS_PER_PASS = 128
PREFIX_ID_START = "prefix:"

_JOINED_KEYS = "array_join(sort_array(array_agg(object_key)), char(10))"


class PrefixSet:
    """Matches keys against rows that each define a prefix. Prefixes are literal strings, not directories or patterns.

    Small prefix sets are pushed down to the scan as predicates. Large sets are matched with an
    equi-join on the key's leading substrings, one per distinct prefix length. Neither strategy
    compares every key with an unbounded number of prefixes.
    """

    def __init__(
        self, rows: DataFrame, prefix: Column, max_inline: int = MAX_INLINE_PREFIXES
    ) -> None:
        self._columns = rows.columns
        self._rows = rows.withColumn("_start", prefix).filter("_start IS NOT NULL")
        head = self._rows.take(max_inline + 1)
        self._inline = head if len(head) <= max_inline else None

    def pair(self, df: DataFrame, key: str) -> DataFrame:
        """Join each row of ``df`` to every prefix that its key starts with."""
        if self._inline is None:
            return self._join(df, key)
        predicates = [col(key).startswith(row["_start"]) for row in self._inline]
        matched_df = df.filter(reduce(or_, predicates, lit(False)))
        return matched_df.select("*", inline(self._matches(key))).drop("_start")

    def tag(self, df: DataFrame, key: str, name: str) -> DataFrame:
        """Add an array column ``name`` of matching prefix rows. Keys in ``df`` must be unique."""
        if self._inline is not None:
            return df.withColumn(name, self._matches(key))
        matches_df = (
            self._join(df.select(key), key)
            .groupBy(key)
            .agg(array_agg(struct(*self._columns)).alias(name))
        )
        return df.join(matches_df, key, "left").withColumn(
            name, coalesce(name, array())
        )

    def _matches(self, key: str) -> Column:
        prefix_array = from_json(
            lit(json.dumps([row.asDict() for row in self._inline])),
            ArrayType(self._rows.schema),
        )
        return F.filter(prefix_array, lambda row: col(key).startswith(row["_start"]))

    def _join(self, df: DataFrame, key: str) -> DataFrame:
        # The number of distinct lengths is bounded by the length of the longest prefix. If all prefixes of
        # a given length end in a slash, only keys with a slash at that position need to be shuffled.
        length = F.length("_start")
        lengths, non_slash_lengths = self._rows.agg(
            collect_set(length), collect_set(when(~col("_start").endswith("/"), length))
        ).first()
        candidates_df = (
            df.withColumn("_length", explode(lit(lengths).cast("array<int>")))
            .filter(F.length(key) >= col("_length"))
            .withColumn("_start", left(key, "_length"))
            .filter(
                col("_start").endswith("/") | col("_length").isin(non_slash_lengths)
            )
        )
        return candidates_df.join(self._rows, "_start").drop("_start", "_length")


def materialize_and_fingerprint(
    files_df: DataFrame, listing_col: str, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Materialize ``files_df`` and return it along with the fingerprint of each listing.

    Each value of ``listing_col`` gets ``n_files`` and a ``fingerprint``: the SHA-256 of its sorted keys,
    joined by line feeds.
    """
    files_df, metrics = scratch.keep_and_measure(
        files_df, key_bytes=expr("zeroifnull(sum(octet_length(object_key)))")
    )
    if metrics["key_bytes"] > MAX_JOINED_KEY_BYTES:
        return files_df, fingerprint_in_blocks(files_df, listing_col)
    fingerprint = expr(f"sha2({_JOINED_KEYS}, 256) AS fingerprint")
    return files_df, files_df.groupBy(listing_col).agg(
        count("*").alias("n_files"), fingerprint
    )


def fingerprint_in_blocks(
    files_df: DataFrame, listing_col: str, keys_per_block: int = KEYS_PER_BLOCK
) -> DataFrame:
    """Compute fingerprints incrementally, block by block, to support listings of any size."""
    blocks_df = _build_sorted_blocks(
        files_df.withColumn("visible_at", lit(0)), listing_col, keys_per_block
    )
    return _hash_in_order(
        blocks_df.withColumn("cutoffs", array(lit(0))), listing_col
    ).drop("cutoff")


def fingerprint_at_cutoffs(
    files_df: DataFrame,
    cutoffs_df: DataFrame,
    listing_col: str,
    keys_per_block: int = KEYS_PER_BLOCK,
) -> DataFrame:
    """Fingerprint the files with ``visible_at <= cutoff``, if any, for each listing and ``cutoff``.

    One pass over a listing updates the hashes for many cutoffs, which avoids replicating it per cutoff.
    """
    n_groups = ceil(count("*").over(Window.partitionBy(listing_col)) / CUTOFFS_PER_PASS)
    bucketed_df = cutoffs_df.distinct().withColumn(
        "group", pmod(F.hash("cutoff"), n_groups)
    )
    cutoff_groups_df = bucketed_df.groupBy(listing_col, "group").agg(
        sort_array(collect_list("cutoff")).alias("cutoffs")
    )
    return _hash_in_order(
        _build_sorted_blocks(files_df, listing_col, keys_per_block).join(
            cutoff_groups_df, listing_col
        ),
        listing_col,
    )


def _build_sorted_blocks(
    files_df: DataFrame, listing_col: str, keys_per_block: int
) -> DataFrame:
    """Sort keys into blocks in parallel before hashing, since SHA-256 itself must be computed sequentially."""
    return (
        files_df.select(listing_col, "object_key", "visible_at")
        .repartitionByRange(listing_col, "object_key")
        .sortWithinPartitions(listing_col, "object_key")
        .withColumn(
            "block", expr(f"monotonically_increasing_id() DIV {keys_per_block}")
        )
        .groupBy(listing_col, "block")
        .agg(
            expr(
                "sort_array(array_agg(struct(binary(object_key) AS key, visible_at))) AS files"
            )
        )
    )


def _hash_in_order(blocks_df: DataFrame, listing_col: str) -> DataFrame:
    """Hash a listing's blocks in order for its ``cutoffs`` in one task, holding one Arrow batch at a time."""
    sorted_df = blocks_df.repartition(listing_col, "cutoffs").sortWithinPartitions(
        listing_col, "cutoffs", "block"
    )
    listing_ddl = (
        f"{listing_col} {blocks_df.schema[listing_col].dataType.simpleString()}"
    )
    return sorted_df.select(
        listing_col, "cutoffs", "files.key", "files.visible_at"
    ).mapInArrow(
        _hash_blocks,
        f"{listing_ddl}, cutoff bigint, n_files bigint, fingerprint string",
    )


def _hash_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_fingerprints() -> Iterator[tuple]:
        blocks = (
            [value.as_py() for value in block]
            for batch in batches
            for block in zip(*batch.columns)
        )
        for (listing, cutoffs), listing_blocks in groupby(blocks, key=itemgetter(0, 1)):
            hashers, counts = {
                cutoff: hashlib.sha256() for cutoff in cutoffs
            }, Counter()
            for *_, keys, visibility_times in listing_blocks:
                for cutoff, hasher in hashers.items():
                    if visible_keys := [
                        key
                        for key, visible_at in zip(keys, visibility_times)
                        if visible_at <= cutoff
                    ]:
                        hasher.update(
                            b"\n".join(
                                [b"", *visible_keys] if counts[cutoff] else visible_keys
                            )
                        )
                        counts[cutoff] += len(visible_keys)
            yield from (
                (listing, cutoff, n_files, hashers[cutoff].hexdigest())
                for cutoff, n_files in counts.items()
            )

    for rows in batched(iter_fingerprints(), 10_000):
        yield pa.record_batch(
            list(zip(*rows)), names=["listing", "cutoff", "n_files", "fingerprint"]
        )


def prefix_batch_id(prefix: Column | str, fingerprint: Column | str) -> Column:
    """Build the batch ID ``prefix:<unnormalized prefix>:<first 16 hex digits of the fingerprint>``."""
    return concat(lit(PREFIX_ID_START), prefix, lit(":"), substring(fingerprint, 1, 16))
