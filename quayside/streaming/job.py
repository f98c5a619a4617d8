"""Base classes for streaming jobs, covering checkpointing, state store configuration and sinks."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, max_by
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import LongType, StructType

from quayside.session import settings, create_local_df
from quayside.storage import Location

# No job drops late rows, so state grows with the data. RocksDB keeps it off the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamingJob(ABC):
    """A job that writes the ``changes`` stream to a sink, with its checkpoint under ``folder``.

    Restarting with the same folder resumes from the checkpoint.
    """

    extra_settings: dict[str, str] = {}

    def __init__(self, changes: DataFrame, folder: str) -> None:
        self.spark = changes.sparkSession
        self.changes = changes
        self.folder = folder
        self._rows_folder = f"{folder}/rows"

    @abstractmethod
    def _writer(self) -> DataStreamWriter:
        """Return the writer for ``changes``. Replaying a micro-batch must not affect the result."""

    def start(self, **trigger) -> StreamingQuery:
        """Start the streaming query. Without a trigger, micro-batches run back to back."""
        writer = self._writer().option("checkpointLocation", f"{self.folder}/progress")
        with settings(
            self.spark,
            _STATE_SETTINGS | self._partition_setting() | self.extra_settings,
        ):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> None:
        """Process all data that has arrived since the last checkpoint, then stop."""
        self.start(availableNow=True).awaitTermination()

    def _partition_setting(self) -> dict[str, str]:
        """Use one shuffle partition per core unless configured, because each partition opens a state store."""
        conf_key = "spark.sql.shuffle.partitions"
        return {
            conf_key: self.spark.conf.get(conf_key, None)
            or str(self.spark.sparkContext.defaultParallelism)
        }

    def _stored_rows(self, schema: str | StructType) -> DataFrame:
        """Read the output written so far, or return an empty DataFrame before the first micro-batch."""
        if not Location(self.spark, self._rows_folder).exists():
            return create_local_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(self._rows_folder)


class AppendingJob(StreamingJob):
    """Appends finalized rows using Spark's exactly-once file sink."""

    def _writer(self) -> DataStreamWriter:
        return self.changes.writeStream.format("parquet").option(
            "path", self._rows_folder
        )

    def result(self) -> DataFrame:
        return self._stored_rows(self.changes.schema)


class UpdatingJob(StreamingJob):
    """Writes only the groups updated by each micro-batch. The result is the latest row per ``key``."""

    key: Sequence[str]

    def _writer(self) -> DataStreamWriter:
        return self.changes.writeStream.outputMode("update").foreachBatch(self._store)

    def _store(self, updates: DataFrame, epoch_id: int) -> None:
        updates.withColumn("epoch", lit(epoch_id).cast("bigint")).write.mode(
            "append"
        ).parquet(self._rows_folder)

    def result(self) -> DataFrame:
        value_columns = [name for name in self.changes.columns if name not in self.key]
        versions = self._stored_rows(
            self.changes.schema.toNullable().add("epoch", LongType())
        )
        return versions.groupBy(*self.key).agg(
            *(max_by(name, "epoch").alias(name) for name in value_columns)
        )
