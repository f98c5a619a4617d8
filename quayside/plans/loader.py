"""Run any number of prefix and manifest load requests as one set of Spark jobs."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, nullif
from pyspark.sql.types import StructType

from quayside.functions.columns import lookup
from quayside.operators.audit import audit_lines, parse_audit_lines
from quayside.operators.evolution import Evolution, evolve
from quayside.plans.appends import LoadPlan, Planner
from quayside.plans.outcomes import IS_LOADED
from quayside.plans.resolution import RequestQueue, Resolver
from quayside.scratch import Scratch
from quayside.sinks.batches import (
    FILE_READ_COLUMNS,
    stage_files,
    to_table_rows,
    with_lineage,
)
from quayside.sinks.warehouse import Warehouse
from quayside.sources.store import LandingStore
from quayside.storage import Location

_WORKING_COLUMNS = "run_id place cutoff file_set n_entries already_loaded n_files has_sound n_records append_no".split()


@dataclass(frozen=True)
class Loader:
    """Appends JSON files from ``store`` to the tables of ``warehouse``.

    ``declared``
        Initial columns and types for every new table. All other fields are inferred.
    ``audit_log``
        Folder for the audit log's text files, with one line per committed load.
    ``strict_types``
        Reject a batch if a field's type conflicts with its column, instead of adding a secondary column.
    ``batches_per_append``
        Maximum number of batches per table append. Limits the work lost if a long queue is interrupted.
    ``evolution``
        Function that evolves a table's schema for a batch. A custom one may add columns to the result of ``evolve``.
    """

    store: LandingStore
    warehouse: Warehouse
    declared: StructType = field(default_factory=StructType)
    audit_log: str | None = None
    strict_types: bool = False
    batches_per_append: int = 10_000
    evolution: Evolution = evolve

    def run(
        self,
        requests_df: DataFrame,
        *,
        dry_run: bool = False,
        manifests: DataFrame | None = None,
        results: Scratch | None = None,
    ) -> DataFrame:
        """Run the requests with the same result as running them sequentially in ``turn`` order.

        Returns each request with its ``outcome``, ``batch_id``, ``source_files``, ``source_rows``
        and ``written_rows``; ``code``, ``failed_key``, ``detail`` and ``clashes`` explain a rejection. The
        outcome is the first match among ``BAD_REQUEST``, ``NOT_FOUND``, ``REJECTED`` (manifest
        verification failed), ``NO_NEW_FILES``, ``ALREADY_LOADED``, ``NO_RECORDS`` (no valid records),
        ``INCOMPATIBLE_SCHEMA`` and ``LOADED``. Only ``LOADED`` modifies a table, and a failed request does not
        block the others. A ``dry_run`` returns the same result without appending or logging.

        All requests share their Spark jobs; extra jobs run only when one run's outcome affects another's.
        Every append fails unless the number of rows written matches the number read.

        Pass already loaded ``manifests``, one row per key, to avoid fetching them from the store.
        The outcomes stay readable for as long as ``results`` exists; by default until the application ends.
        """
        spark = self.warehouse.spark
        ingested_at = datetime.now(UTC)
        with Scratch(spark) as scratch:
            queue = RequestQueue.of(requests_df, scratch)
            resolution = Resolver(
                self.store, self.warehouse.lineage(queue.tables), scratch, manifests
            ).resolve(queue)
            files_df = resolution.members.select(*FILE_READ_COLUMNS, "size_bytes")
            staged_df = stage_files(
                files_df if queue.has_one_run_per_table else files_df.distinct(),
                self.store,
                scratch,
            )

            schemas = {
                table: self.warehouse.schema(table) or self.declared
                for table in queue.tables
            }
            results = results or Scratch(spark)
            planner = Planner(
                schemas,
                self.strict_types,
                self.evolution,
                self.batches_per_append,
                scratch,
                results,
            )
            plan = planner.plan(queue, resolution, staged_df)
            outcomes_df = plan.outcomes.withColumn("written_rows", col("source_rows"))
            if plan.appends and not dry_run:
                self._append(plan, outcomes_df.filter(IS_LOADED), ingested_at)
        return outcomes_df.drop(*_WORKING_COLUMNS)

    def logged_loads(self) -> DataFrame:
        """Read the audit log and parse its lines into typed columns."""
        spark = self.warehouse.spark
        folders = (
            [self.audit_log]
            if self.audit_log and Location(spark, self.audit_log).exists()
            else []
        )
        return parse_audit_lines(
            spark.read.schema("log_text string").text(folders, recursiveFileLookup=True)
        )

    def _append(
        self, plan: LoadPlan, loads_df: DataFrame, ingested_at: datetime
    ) -> None:
        manifest_key = nullif("manifest_key", lit(""))
        files_df = with_lineage(
            plan.files, self.store, ingested_at, col("batch_id"), manifest_key
        )
        last_committed: dict[str, int] = {}

        def run_table_appends(table: str) -> None:
            for append_no, schema, n_rows in plan.appends[table]:
                append_files_df = files_df.filter(
                    (col("target_table") == table) & (col("append_no") == append_no)
                )
                self.warehouse.append(
                    to_table_rows(append_files_df, schema), {table: schema}, n_rows
                )
                last_committed[table] = append_no

        try:
            self.warehouse.for_each_table(sorted(plan.appends), run_table_appends)
        finally:
            if last_committed and self.audit_log is not None:
                self._log(
                    loads_df.filter(
                        col("append_no") <= lookup(last_committed, "target_table")
                    )
                )

    def _log(self, loads_df: DataFrame) -> None:
        now = datetime.now(UTC)
        audit_lines(loads_df, now).write.text(
            f"{self.audit_log}/{now:%Y%m%dT%H%M%S}-{uuid4().hex}"
        )
