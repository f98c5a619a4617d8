"""Materialize intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from quayside.operators.joins import broadcast_or_shuffle_hash, estimate_memory_bytes
from quayside.storage import Location, ManagedFolder

_WRITE_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    # Rows may hold whole files: keep row groups small and check their size from the first row on.
    "parquet.block.size": str(32 * 1024 * 1024),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary#records.list.element": "false",
}


def shared_root(spark: SparkSession) -> Location:
    """The folder named by ``spark.checkpoint.dir``. Only local mode may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return Location(spark, checkpoint_dir)
    if sc.master.startswith("local"):
        return Location(spark, f"file:{tempfile.gettempdir()}")
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that every executor can reach"
    )


class Scratch(ManagedFolder):
    """A temporary folder under the shared root.

    It is removed at the end of a ``with`` block or, without one, when the application ends.
    """

    def __init__(self, spark: SparkSession) -> None:
        super().__init__(shared_root(spark) / f"quayside-{uuid4().hex}")

    def keep(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Write ``df`` to Parquet and read it back, truncating its lineage and giving it accurate size statistics."""
        folder = self / uuid4().hex
        df.write.options(**_WRITE_OPTIONS).partitionBy(*partition_by).parquet(
            folder.uri
        )
        return self.spark.read.schema(df.schema).parquet(folder.uri)

    def keep_and_measure(
        self, df: DataFrame, **aggregates: Column
    ) -> tuple[DataFrame, dict]:
        """Materialize ``df`` with :meth:`keep` and evaluate ``aggregates`` in the same pass."""
        observation = Observation()
        metric_cols = [aggregate.alias(name) for name, aggregate in aggregates.items()]
        return self.keep(df.observe(observation, *metric_cols)), observation.get

    def keep_for_join(self, df: DataFrame) -> DataFrame:
        """Materialize the build side of a join, and broadcast it only if its measured size is small enough."""
        materialized_df, metrics = self.keep_and_measure(
            df, size=estimate_memory_bytes(df)
        )
        return broadcast_or_shuffle_hash(materialized_df, metrics["size"])


def materialize(df: DataFrame) -> DataFrame:
    """Store ``df`` until the application ends, for lazy results that read it more than once."""
    return Scratch(df.sparkSession).keep(df)
