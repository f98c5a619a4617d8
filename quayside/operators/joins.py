"""Join helpers for skewed keys and for DataFrames that hold entire file contents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

MAX_BROADCAST_BYTES = 128 * 1024 * 1024
_ROW_OVERHEAD_BYTES = 64


def join_skewed(
    rows: DataFrame, lookup_df: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows``, which may be heavily skewed, to ``lookup_df``, which has one row per join key.

    Adaptive query execution splits a skewed partition across tasks only if both sides come directly from
    a shuffle and nothing downstream relies on their partitioning. An aggregate on the join key prevents
    that. Adding the key's hash to the join forces dedicated shuffles and provides a cheap leading sort column.
    """
    key_hash = f"hash({', '.join(key)}) AS _key_hash"
    joined_df = rows.selectExpr("*", key_hash).join(
        lookup_df.selectExpr("*", key_hash), ["_key_hash", *key], how
    )
    return joined_df.drop("_key_hash")


def disable_broadcast(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join for ``rows``. Use when both sides of the join grow with the input.

    Spark estimates from compressed sizes, and keys compress so well that it would broadcast large key sets via the driver.
    """
    return rows.hint("merge")


def estimate_memory_bytes(rows: DataFrame) -> Column:
    """Return an aggregate expression that estimates the in-memory size of a hash table of ``rows``."""
    row_size_expr = " + ".join(
        f"8 + zeroifnull(octet_length(string({name})))" for name in rows.columns
    )
    return expr(f"zeroifnull(sum({_ROW_OVERHEAD_BYTES} + {row_size_expr}))")


def broadcast_or_shuffle_hash(
    rows: DataFrame, estimated_bytes: int, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Broadcast ``rows`` if it fits within ``max_bytes``, to avoid shuffling the file contents on the other side.

    Otherwise use a shuffle hash join with ``rows`` as the build side, to avoid sorting the file contents.
    """
    return rows.hint("broadcast" if estimated_bytes <= max_bytes else "shuffle_hash")
