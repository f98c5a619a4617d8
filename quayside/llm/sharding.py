"""Hilbert curve clustering into shards of equal row count, enabling data skipping on any of several columns.

Uses only DataFrame and SQL functions. The curve follows Hamilton, "Compact Hilbert Indices" (2006).
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_get,
    broadcast,
    call_function,
    col,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.types import ArrayType

from quayside.operators.ordering import with_running_total
from quayside.scratch import Scratch, materialize
from quayside.session import create_local_df

MAX_DIMENSIONS = 5
# Number of low bits that `monotonically_increasing_id` uses for the row number within a partition.
_ROW_BITS = 33


def shard_by_hilbert_curve(
    df: DataFrame,
    dimensions: Sequence[Column | str],
    n_shards: int,
    tie_breakers: Sequence[Column | str] = (),
    bits: int = 8,
) -> DataFrame:
    """Add ``shard`` and ``slot``, a consecutive row number within the shard. Both are zero-based.

    Each dimension is quantised by rank into ``2 ** bits`` cells, nulls first, so any scalar type
    and any skew are supported. Rows are sorted by their cell's Hilbert index and split into shards
    whose row counts differ by at most one. Rows in the same cell are ordered by ``tie_breakers``;
    remaining ties get adjacent slots in arbitrary order. With fewer rows than shards, some shards
    are empty. Empty input gives an empty result.
    """
    if (
        not 1 <= len(dimensions) <= MAX_DIMENSIONS
        or not 1 <= bits <= 12
        or n_shards < 1
    ):
        raise ValueError(
            f"give 1 to {MAX_DIMENSIONS} dimensions, 1 to 12 bits and at least one shard"
        )
    cells = [
        _rank_cell(df, col(dim) if isinstance(dim, str) else dim, bits)
        for dim in dimensions
    ]
    sort_keys = [hilbert_index(cells, bits), *tie_breakers]

    # Temporarily rename columns by position, because Parquet does not support every set of column names.
    sort_cols = [f"key_{i}" for i in range(len(sort_keys))]
    original_names = {f"column_{i}": name for i, name in enumerate(df.columns)}
    keyed = df.select(*sort_keys, "*").toDF(*sort_cols, *original_names)
    ranked, total = _with_rank(keyed, sort_cols)

    shard = expr(f"rank * {n_shards} div {max(total, 1)}")
    first_rank = call_function("div", shard * total + n_shards - 1, lit(n_shards))
    return ranked.select(
        *(
            col(temp_name).alias(name)
            for temp_name, name in original_names.items()
            if name.lower() not in ("shard", "slot")
        ),
        shard.cast("int").alias("shard"),
        (col("rank") - first_rank).alias("slot"),
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard. Rows are already in Hilbert order, so no further shuffle is needed."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def hilbert_index(cells: Sequence[Column], bits: int) -> Column:
    """Compute the Hilbert index of a point with ``bits``-bit coordinates, most significant bit first."""
    n = len(cells)
    table = expr(f"array({', '.join(map(str, _hilbert_table(n)))})")

    def apply_transition(acc: Column, bit: Column) -> Column:
        corner = sum(
            bit_get(acc["point"][axis], bit).cast("int") * (1 << axis)
            for axis in range(n)
        )
        transition = get(table, acc["state"] * (1 << n) + corner)
        return _hilbert_state(
            acc["point"],
            shiftright(transition, n),
            acc["index"] * (1 << n) + transition % (1 << n),
        )

    initial = _hilbert_state(array(*cells), lit(0), lit(0).cast("long"))
    return aggregate(
        sequence(lit(bits - 1), lit(0)),
        initial,
        apply_transition,
        lambda acc: acc["index"],
    )


def _hilbert_state(point: Column, state: Column, index: Column) -> Column:
    return struct(point.alias("point"), state.alias("state"), index.alias("index"))


def _hilbert_table(n: int) -> list[int]:
    """Build the state transition table from (orientation, corner) to the sub-cube's packed (orientation, index).

    An orientation consists of the curve's entry corner and exit axis.
    """

    def rotate_left(value: int, shift: int) -> int:
        shift %= n
        return (value << shift | value >> n - shift) % (1 << n)

    def gray_code(value: int) -> int:
        return value ^ value >> 1

    inverse_gray = {gray_code(index): index for index in range(1 << n)}
    table = []
    for entry, axis, corner in product(range(1 << n), range(n), range(1 << n)):
        index = inverse_gray[rotate_left(corner ^ entry, -(axis + 1))]
        odd_index = max(index - 1, 0) | 1
        inner_entry = gray_code(odd_index - 1)
        inner_axis = (odd_index ^ odd_index + 1).bit_length() - 1 if index else 0
        state = (entry ^ rotate_left(inner_entry, axis + 1)) * n + (
            axis + inner_axis + 1
        ) % n
        table.append(state << n | index)
    return table


def _rank_cell(df: DataFrame, value: Column, bits: int) -> Column:
    """Assign each value to one of ``2 ** bits`` equal-frequency cells by its mid-rank.

    Uses exact counts. Only each cell's lower bound is sent to the tasks, which binary search the bounds.
    """
    cell = expr(f"int((2 * up_to - count) * {1 << bits} div (2 * group_total))")
    with Scratch(df.sparkSession) as scratch:
        counts = scratch.keep(
            df.groupBy(value.alias("value")).count().withColumn("whole", lit(0))
        )
        totals = with_running_total(
            counts, ["whole"], ["value"], col("count"), "up_to", scratch
        )
        bounds_df = (
            totals.filter("value IS NOT NULL")
            .groupBy(cell.alias("cell"))
            .agg(F.min("value").alias("value"))
        )
        bounds = sorted(bounds_df.collect(), key=lambda bound: bound["cell"])
    lower_bounds = lit([bound["value"] for bound in bounds]).cast(
        ArrayType(bounds_df.schema["value"].dataType)
    )

    def binary_search_step(index: Column, step: Column) -> Column:
        return when(
            get(lower_bounds, index + step - 1) <= value, index + step
        ).otherwise(index)

    steps = lit([1 << bit for bit in reversed(range(bits + 1))])
    return get(
        lit([0, *(bound["cell"] for bound in bounds)]),
        aggregate(steps, lit(0), binary_search_step),
    )


def _with_rank(df: DataFrame, sort_cols: Sequence[str]) -> tuple[DataFrame, int]:
    """Add a zero-based global ``rank`` and return the row count. Each range partition is sorted and numbered locally.

    The input partition id is the last range key, so heavily skewed keys still spread over several partitions.
    """
    partitioned = df.withColumn("origin", spark_partition_id()).repartitionByRange(
        *sort_cols, "origin"
    )
    numbered = partitioned.sortWithinPartitions(*sort_cols).withColumn(
        "number", monotonically_increasing_id()
    )
    numbered = materialize(numbered.drop(*sort_cols, "origin")).withColumn(
        "range", shiftright("number", _ROW_BITS)
    )

    # Collects only one row per shuffle partition.
    sizes = sorted(numbered.groupBy("range").count().collect())
    *offsets, total = accumulate((size for _, size in sizes), initial=0)
    partition_offsets = [(row["range"], offset) for row, offset in zip(sizes, offsets)]
    ranked = numbered.join(
        broadcast(
            create_local_df(
                df.sparkSession, partition_offsets, "range long, first long"
            )
        ),
        "range",
    )
    return (
        ranked.withColumn("rank", col("first") + col("number") % (1 << _ROW_BITS)),
        total,
    )
