"""Estimate a file's row count from listing metadata alone."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    lit,
    log2,
    min_by,
    rint,
    when,
)

from quayside.functions.columns import lookup
from quayside.functions.keys import IS_HIDDEN
from quayside.operators.batches import FILE_KEY

# Fallback used only when no files have been loaded yet.
DEFAULT_BYTES_PER_ROW = 256.0
# Row sizes are quantized into this many log-scale bins per doubling, so the median needs only a histogram.
_STEPS_PER_DOUBLING = 128


@dataclass(frozen=True)
class RowCountModel:
    """Median bytes per row for each table, with the overall median as a fallback for tables without history.

    The median is robust to files that were truncated, overwritten or partially deleted.
    """

    bytes_per_row: dict[str, float]
    overall: float

    @classmethod
    def fit(cls, files: DataFrame, rows: DataFrame) -> RowCountModel:
        """Fit the model on loaded feed files, using the row count from each file's first load."""
        appends = rows.groupBy(*FILE_KEY, "_ingested_at").count()
        labels = appends.groupBy(*FILE_KEY).agg(
            min_by("count", "_ingested_at").alias("n_rows")
        )
        size_bin = rint(log2(col("size_bytes") / col("n_rows")) * _STEPS_PER_DOUBLING)
        medians = (
            files.filter("size_bytes > 0")
            .join(labels, FILE_KEY)
            .rollup("target_table")
            .agg(F.median(size_bin))
        )
        row_sizes = {
            table: 2 ** (median / _STEPS_PER_DOUBLING)
            for table, median in medians.collect()
        }
        overall = row_sizes.pop(None, DEFAULT_BYTES_PER_ROW)
        return cls(row_sizes, overall)

    def predict(self, files: DataFrame) -> DataFrame:
        """Add ``predicted_rows`` to feed files. The prediction is 0 for hidden files."""
        row_size = coalesce(
            lookup(self.bytes_per_row, "target_table"), lit(self.overall)
        )
        estimate = rint(greatest("size_bytes", lit(0)) / row_size)
        return files.withColumn(
            "predicted_rows", when(expr(IS_HIDDEN), 0.0).otherwise(estimate)
        )
