"""A distributed Bloom filter, stored as a DataFrame so it never has to fit on a single machine.

This is a split-block filter (Putze, Sanders and Singler, "Cache-, Hash- and Space-Efficient Bloom
Filters", 2007): a key hashes to one block and sets one bit in each of the block's words. The filter
is built with a bitwise-OR aggregation and probed with an equi-join on the block index.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    pmod,
    xxhash64,
)

from quayside.operators.joins import MAX_BROADCAST_BYTES
from quayside.scratch import materialize

WORD_COLUMNS = [f"word_{i}" for i in range(8)]
# Two bytes per key gives a false positive rate of about 0.1%.
KEYS_PER_BLOCK = 32
_BLOCK_BYTES_IN_MEMORY = 128


def _block_index(key_cols: Sequence[str], n_blocks: int) -> Column:
    return pmod(xxhash64(*key_cols), lit(n_blocks))


def _bits(key_cols: Sequence[str]) -> dict[str, Column]:
    """Return the key's single-bit mask for each word, derived from six bits of a second hash."""
    second_hash = f"xxhash64('bits', {', '.join(key_cols)})"
    return {
        word: expr(f"shiftleft(1L, int(shiftright({second_hash}, {6 * i}) & 63))")
        for i, word in enumerate(WORD_COLUMNS)
    }


def build_filter(
    df: DataFrame, key_cols: Sequence[str], max_blocks: int | None = None
) -> DataFrame:
    """Build a Bloom filter over the distinct values of ``key_cols``. Duplicate rows have no effect.

    ``max_blocks`` caps the size. An undersized filter still has no false negatives.
    """
    n_keys = df.agg(approx_count_distinct(xxhash64(*key_cols))).first()[0]
    n_blocks = n_keys // KEYS_PER_BLOCK + 1
    n_blocks = min(n_blocks, max_blocks or n_blocks)
    word_aggs = [bit_or(mask).alias(word) for word, mask in _bits(key_cols).items()]
    return (
        df.groupBy(_block_index(key_cols, n_blocks).alias("block"))
        .agg(*word_aggs)
        .withColumn("n_blocks", lit(n_blocks))
    )


def probe_filter(
    df: DataFrame, key_cols: Sequence[str], bloom_df: DataFrame, output_col: str
) -> DataFrame:
    """Add ``output_col``, which is true for every key in the filter and for rare false positives."""
    first_block = bloom_df.select("n_blocks").first()
    if first_block is None:
        return df.withColumn(output_col, lit(False))
    all_bits_set = reduce(
        and_,
        [col(word).bitwiseAND(mask) != 0 for word, mask in _bits(key_cols).items()],
    )
    joined_df = df.join(
        bloom_df, _block_index(key_cols, first_block.n_blocks) == col("block"), "left"
    )
    return joined_df.select(
        *df.columns, coalesce(all_bits_set, lit(False)).alias(output_col)
    )


def screen(df: DataFrame, keys_df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Prefilter ``df`` by the keys in ``keys_df`` without shuffling it.

    All matching rows are kept, along with some false positives. The size of the broadcast Bloom
    filter is capped regardless of the number of keys.
    """
    bloom_df = materialize(
        build_filter(keys_df, key_cols, MAX_BROADCAST_BYTES // _BLOCK_BYTES_IN_MEMORY)
    )
    return (
        probe_filter(df, key_cols, broadcast(bloom_df), "_maybe")
        .filter("_maybe")
        .drop("_maybe")
    )
