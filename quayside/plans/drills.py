"""Crash recovery drills: inject failures into a load to verify that restarts neither lose nor duplicate data."""

from __future__ import annotations

from collections.abc import Mapping
from contextlib import suppress
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from quayside.plans.loader import Loader
from quayside.sinks.folders import FolderWarehouse
from quayside.storage import Location


class SimulatedCrash(RuntimeError):
    """Raised to simulate a job crash during a drill."""


class FaultInjectingWarehouse(FolderWarehouse):
    """Uses the same tables as ``warehouse``, but crashes the job on its first append.

    The crash happens either ``during`` the append, with data files written but not published, or
    right after it, before the remaining tables are processed or anything is reported.
    """

    tables_at_once = 1

    def __init__(self, warehouse: FolderWarehouse, *, during: bool) -> None:
        super().__init__(warehouse.spark, warehouse.root.uri, warehouse.adopted)
        self._during = during
        self._stopped = False

    def append(
        self,
        df: DataFrame,
        schemas: Mapping[str, StructType],
        n_rows: int | None = None,
    ) -> None:
        if self._stopped:
            raise SimulatedCrash
        super().append(df, schemas, n_rows)

    def publish(self, folder: Location, schema: StructType) -> None:
        self._stopped = True
        if not self._during:
            super().publish(folder, schema)
        raise SimulatedCrash


def run_with_restarts(loader: Loader, requests_df: DataFrame) -> DataFrame:
    """Run the same requests three times: crashing during an append, crashing after one, then to completion.

    The crashing attempts append one batch at a time, so the second fails between batches if a table
    has several. Attempts share only storage. Returns the outcomes of the final attempt.
    """
    for during in (True, False):
        with suppress(SimulatedCrash):
            faulty_warehouse = FaultInjectingWarehouse(loader.warehouse, during=during)
            replace(loader, warehouse=faulty_warehouse, batches_per_append=1).run(
                requests_df
            )
    return loader.run(requests_df)
