"""Running totals and row numbers for groups that are too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from quayside.scratch import Scratch


def with_running_total(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    weight: Column,
    output_col: str,
    scratch: Scratch | None = None,
) -> DataFrame:
    """Add ``output_col``, the sum of ``weight`` up to and including each row, and ``group_total``.

    ``order_cols`` must be unique within a group, so pre-aggregate the weights of tied rows.

    A window over ``group_cols`` would sort a skewed group in one task. Instead, rows are range-partitioned,
    summed within each partition, and offset by the total of the preceding partitions. Range boundaries
    are sampled, so the partitioned data is materialized once for both consumers. Sampling recomputes
    the last stage of ``df``, so materialize it first if that stage is expensive.
    """
    scratch = scratch or Scratch(df.sparkSession)
    partitioned_df = scratch.keep(
        df.repartitionByRange(*group_cols, *order_cols).withColumn(
            "_range", spark_partition_id()
        )
    )
    partition_cols = [*group_cols, "_range"]
    group_window = Window.partitionBy(*group_cols)
    offsets_df = (
        partitioned_df.groupBy(*partition_cols)
        .agg(F.sum(weight).alias("_weight"))
        .select(
            *partition_cols,
            (
                F.sum("_weight").over(group_window.orderBy("_range")) - col("_weight")
            ).alias("_offset"),
            F.sum("_weight").over(group_window).alias("group_total"),
        )
    )
    running_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        partitioned_df.join(offsets_df, partition_cols)
        .withColumn(output_col, col("_offset") + F.sum(weight).over(running_window))
        .drop("_range", "_offset")
    )


def with_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    output_col: str,
    scratch: Scratch | None = None,
) -> DataFrame:
    """Add ``output_col``, the one-based row number within each group, and ``group_total``, the group's row count."""
    return with_running_total(df, group_cols, order_cols, lit(1), output_col, scratch)
