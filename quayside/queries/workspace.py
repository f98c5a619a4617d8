"""Scratch workspace for queries that write tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.operators.feeds import table_names
from quayside.plans.loader import Loader
from quayside.schemas import BRONZE_SCHEMA, CORE_FIELDS
from quayside.scratch import Scratch
from quayside.sinks.folders import FolderWarehouse
from quayside.sources.snapshot import Snapshot


class Workspace:
    """A snapshot and a new warehouse, seeded with the snapshot's tables unless ``empty`` is set."""

    def __init__(
        self, spark: SparkSession, data_dir: str, *, empty: bool = False
    ) -> None:
        self.snapshot = Snapshot(spark, data_dir)
        self._scratch = Scratch(spark)
        self.warehouse = FolderWarehouse(
            spark, self.folder("tables"), None if empty else self.snapshot.bronze_rows
        )
        self.loader = Loader(
            self.snapshot.store,
            self.warehouse,
            CORE_FIELDS,
            audit_log=self.folder("audit_log"),
        )

    def folder(self, name: str) -> str:
        return (self._scratch / name).uri

    def stored_rows(self, feeds: DataFrame) -> DataFrame:
        """Return all rows currently in the feeds' tables."""
        return self.warehouse.read_stacked(table_names(feeds), BRONZE_SCHEMA)

    def appended_rows(self) -> DataFrame:
        """Return the rows appended in this workspace, read back from storage."""
        return self.warehouse.without_adopted().read_stacked(
            self.warehouse.written_tables(), BRONZE_SCHEMA
        )
