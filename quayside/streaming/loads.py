"""Streaming ingestion jobs.

Both jobs check every micro-batch against the target tables' lineage, which makes them idempotent.
A micro-batch replayed after a failure appends only the data that has not already been loaded.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from quayside.operators.batches import FILE_KEY, skip_loaded_files
from quayside.operators.feeds import feed_files, prefix_feeds, table_names
from quayside.operators.records import split_files
from quayside.operators.requests import build_manifest_requests
from quayside.plans.loader import Loader
from quayside.schemas import CORE_FIELDS
from quayside.scratch import Scratch
from quayside.sinks.batches import append_files, with_lineage
from quayside.sinks.warehouse import Warehouse
from quayside.sources.store import LandingStore
from quayside.streaming.job import StreamingJob


class FileIngest(StreamingJob):
    """Appends each incoming file exactly once, with lineage, to the tables of its matching prefix feeds.

    Tables start with the core fields, and their schemas evolve as they do in a batch load.
    A key may reappear in a later micro-batch but, as with any file source, must be unique within one.
    """

    def __init__(
        self,
        objects: DataFrame,
        feeds: DataFrame,
        store: LandingStore,
        warehouse: Warehouse,
        folder: str,
    ) -> None:
        feeds = prefix_feeds(feeds)
        super().__init__(
            feed_files(objects, feeds).withColumn("_source_file", store.uri()), folder
        )
        self.tables = table_names(feeds)
        self._store = store
        self._warehouse = warehouse

    def _writer(self) -> DataStreamWriter:
        return self.changes.writeStream.foreachBatch(self.load)

    def load(self, files: DataFrame, epoch_id: int) -> None:
        now = datetime.now(UTC)
        with Scratch(self.spark) as scratch:
            staged = scratch.keep(
                split_files(self.new_files(files, scratch)),
                partition_by=["target_table"],
            )
            staged = with_lineage(
                staged,
                self._store,
                now,
                lit(f"stream:{epoch_id}:{now:%Y%m%dT%H%M%S%f}"),
            )
            append_files(self._warehouse, staged, CORE_FIELDS)

    def new_files(self, files: DataFrame, scratch: Scratch) -> DataFrame:
        """Return the files that have not been loaded yet.

        Only the file keys are joined against the lineage, which is filtered to their URI range.
        """
        uri = col("_source_file")
        keys, bounds = scratch.keep_and_measure(
            files.select(*FILE_KEY), first=F.min(uri), last=F.max(uri)
        )
        lineage = self._warehouse.lineage(self.tables).filter(
            uri.between(bounds["first"], bounds["last"])
        )
        return files.join(
            scratch.keep_for_join(skip_loaded_files(keys, lineage)),
            FILE_KEY,
            "left_semi",
        )


class ManifestIngest(StreamingJob):
    """Verifies and loads incoming manifests for manifest feeds. A rejected manifest does not block the others."""

    _REJECTION = (
        "target_table string, manifest_key string, code string, failed_key string"
    )

    def __init__(
        self, manifests: DataFrame, feeds: DataFrame, loader: Loader, folder: str
    ) -> None:
        super().__init__(manifests, folder)
        self._feeds = feeds
        self._loader = loader

    def _writer(self) -> DataStreamWriter:
        return self.changes.writeStream.foreachBatch(self.load)

    def load(self, manifests: DataFrame, epoch_id: int) -> None:
        manifests = manifests.dropDuplicates(["manifest_key"])
        with Scratch(self.spark) as scratch:
            outcomes = self._loader.run(
                build_manifest_requests(self._feeds, manifests),
                manifests=manifests,
                results=scratch,
            )
            rejected = outcomes.filter("outcome = 'REJECTED'").to(
                StructType.fromDDL(self._REJECTION)
            )
            rejected.write.mode("append").parquet(self._rows_folder)

    def rejections(self) -> DataFrame:
        """Return the manifests rejected so far, each with its first verification failure, to report to senders."""
        return self._stored_rows(self._REJECTION).distinct()
