"""Second phase of a load: plan table appends from resolved runs and their staged files."""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, lit, sort_array
from pyspark.sql.types import StructField, StructType

from quayside.functions.columns import lookup
from quayside.operators.evolution import Evolution, conflicting_fields
from quayside.operators.inference import collect_profiles, keep_profiles, parse_shape
from quayside.operators.joins import disable_broadcast
from quayside.operators.ordering import with_row_number
from quayside.plans.outcomes import (
    IS_LOADED,
    IS_APPEND_ATTEMPTED,
    compute_independent_outcomes,
    resolve_outcomes,
)
from quayside.plans.resolution import RequestQueue, Resolution
from quayside.schemas import first_columns, json_name
from quayside.scratch import Scratch
from quayside.session import create_local_df
from quayside.sinks.batches import FILE_READ_COLUMNS

APPENDS_PER_PAGE = 1000


class Append(NamedTuple):
    """A planned append, with the resulting table schema and the expected number of new rows."""

    append_no: int
    schema: StructType
    n_rows: int


@dataclass(frozen=True)
class QueuedAppends:
    """A table's appends in order. There can be one per batch, so they are collected a page at a time.

    ``batches`` has the ``append_no`` and ``n_records`` of each accepted batch. ``schemas`` maps an
    append number to the schema in effect from that append onward.
    """

    batches: DataFrame
    schemas: dict[int, StructType]
    last_append_no: int

    def __iter__(self) -> Iterator[Append]:
        change_points = sorted(self.schemas)
        for start in range(change_points[0], self.last_append_no + 1, APPENDS_PER_PAGE):
            page_df = self.batches.filter(
                col("append_no").between(start, start + APPENDS_PER_PAGE - 1)
            )
            for append_no, n_rows in sorted(
                page_df.groupBy("append_no").agg(F.sum("n_records")).collect()
            ):
                yield Append(
                    append_no,
                    self.schemas[
                        change_points[bisect_right(change_points, append_no) - 1]
                    ],
                    n_rows,
                )


class LoadPlan(NamedTuple):
    """The run outcomes, staged files and appends planned for a request queue.

    ``outcomes`` has one row per run, and ``files`` has one row per staged file and load that uses it.
    In both, each load has a ``batch_id``, a ``manifest_key`` and an ``append_no``, which identifies
    one of its table's ``appends``. Each table's appends are in run order.
    """

    outcomes: DataFrame
    files: DataFrame
    appends: dict[str, Iterable[Append]]


class SchemaEvolution:
    """Tracks table schemas as batches are applied. ``history`` holds them by table and append number."""

    def __init__(
        self, initial_schemas: dict[str, StructType], strict: bool, evolution: Evolution
    ) -> None:
        self._strict = strict
        self._evolve = evolution
        self.schemas = dict(initial_schemas)
        self.history: dict[str, dict[int, StructType]] = defaultdict(dict)

    def offer(self, table: str, shape: str, append_no: int = 0) -> list[str] | None:
        """Merge a batch shape into the table schema for an append, or return the conflicting fields if rejected."""
        batch_schema = parse_shape(shape)
        if self._strict and (
            conflicts := conflicting_fields(self.schemas[table], batch_schema)
        ):
            return conflicts
        self.schemas[table] = self._evolve(self.schemas[table], batch_schema)
        self.history[table][append_no] = self.schemas[table]
        return None


@dataclass(frozen=True)
class Planner:
    """Builds a load plan. ``schemas`` holds each table's initial schema. Outcomes are stored in ``results``."""

    schemas: dict[str, StructType]
    strict_types: bool
    evolution: Evolution
    batches_per_append: int
    scratch: Scratch
    results: Scratch

    def plan(
        self, queue: RequestQueue, resolution: Resolution, staged_df: DataFrame
    ) -> LoadPlan:
        if queue.has_one_run_per_table:
            return self._side_by_side(resolution, staged_df)
        return self._in_turn(queue, resolution, staged_df)

    def _side_by_side(self, resolution: Resolution, staged_df: DataFrame) -> LoadPlan:
        """Plan independent runs, one per table.

        Each table's files form one batch, so a single pass computes its counts and schema without shuffling files.
        """
        tracker = SchemaEvolution(self.schemas, self.strict_types, self.evolution)
        batches = [
            (table, has_valid_record, n_records, tracker.offer(table, shape))
            for table, shape, n_records, has_valid_record, _ in collect_profiles(
                staged_df, ["target_table"]
            )
        ]
        schema = "target_table string, has_sound boolean, n_records bigint, clashes array<string>"
        runs_df = resolution.runs.join(
            create_local_df(staged_df.sparkSession, batches, schema),
            "target_table",
            "left",
        )
        outcomes_df = self.results.keep(
            compute_independent_outcomes(runs_df, resolution.members).withColumn(
                "append_no", lit(0)
            )
        )

        loads = outcomes_df.filter(IS_LOADED).collect()
        batch_columns = {
            name: lookup(
                {load.target_table: load[name] for load in loads}, "target_table"
            )
            for name in ("batch_id", "manifest_key", "append_no")
        }
        row_counts = {load.target_table: load.source_rows for load in loads}
        appends = {
            table: [Append(0, tracker.schemas[table], row_counts[table])]
            for table in row_counts
        }
        return LoadPlan(outcomes_df, staged_df.withColumns(batch_columns), appends)

    def _in_turn(
        self, queue: RequestQueue, resolution: Resolution, staged_df: DataFrame
    ) -> LoadPlan:
        """Plan sequential runs.

        Rejecting a batch frees its id and files for later runs, so outcomes and rejections are
        recomputed until they converge.
        """
        runs_df = resolution.runs.withColumn("clashes", lit(None).cast("array<string>"))
        while True:
            outcomes_df, candidates_df = resolve_outcomes(
                Resolution(runs_df, resolution.members), staged_df, queue, self.scratch
            )
            outcomes_df = self._with_append_numbers(outcomes_df)
            batches_df = outcomes_df.filter(IS_APPEND_ATTEMPTED).select(
                "place", "outcome", "batch_id", "manifest_key", "append_no"
            )
            files_df = staged_df.join(
                self.scratch.keep_for_join(
                    candidates_df.join(disable_broadcast(batches_df), "place")
                ),
                FILE_READ_COLUMNS,
            )

            tracker = SchemaEvolution(self.schemas, self.strict_types, self.evolution)
            appends, rejections_df = self._offer_in_turn(files_df, tracker)
            validated_df = outcomes_df.withColumnRenamed("clashes", "assumed").join(
                rejections_df, "place", "left"
            )
            if (
                not self.strict_types
                or validated_df.filter("clashes IS DISTINCT FROM assumed").isEmpty()
            ):
                return LoadPlan(outcomes_df, files_df.filter(IS_LOADED), appends)
            runs_df = self.scratch.keep(validated_df.select(*runs_df.columns))

    def _with_append_numbers(self, outcomes_df: DataFrame) -> DataFrame:
        outcomes_df, metrics = self.results.keep_and_measure(
            outcomes_df, n_offered=expr(f"count_if({IS_APPEND_ATTEMPTED})")
        )
        if metrics["n_offered"] <= self.batches_per_append:
            return outcomes_df.withColumn("append_no", lit(0))
        attempted_df = outcomes_df.filter(IS_APPEND_ATTEMPTED).select(
            "target_table", "place"
        )
        numbered_df = with_row_number(
            attempted_df, ["target_table"], ["place"], "number", self.scratch
        )
        append_numbers_df = numbered_df.selectExpr(
            "place", f"(number - 1) DIV {self.batches_per_append} AS append_no"
        )
        return self.results.keep(
            outcomes_df.join(disable_broadcast(append_numbers_df), "place", "left")
        )

    def _offer_in_turn(
        self, files: DataFrame, tracker: SchemaEvolution
    ) -> tuple[dict[str, QueuedAppends], DataFrame]:
        """Apply batch schemas in order. Return the appends, and the ``place`` and ``clashes`` of rejected batches.

        A table's first decision to accept or reject a shape is final, so only distinct shapes are collected.
        """
        profiles_df = keep_profiles(
            files, ["target_table", "append_no", "place"], self.scratch
        )
        shapes_df = profiles_df.groupBy("target_table", "shape").agg(
            F.min("place").alias("place"), F.min("append_no"), F.max("append_no")
        )
        rejected_shapes, added_by_run, last_append_no = set(), {}, defaultdict(int)
        for table, shape, sort_key, first_no, last_no in (
            shapes_df.coalesce(1).sortWithinPartitions("place").collect()
        ):
            old_schema = tracker.schemas[table]
            if tracker.offer(table, shape, first_no):
                rejected_shapes.add((table, shape))
            else:
                last_append_no[table] = max(last_append_no[table], last_no)
            added_by_run |= {
                (table, json_name(column)): sort_key.run_id
                for column in _added_columns(old_schema, tracker.schemas[table])
            }

        # A field conflicts only in runs after the one that added its column.
        conflict_rows = [
            (table, shape, field, added_by_run.get((table, field)))
            for table, shape in rejected_shapes
            for field in conflicting_fields(tracker.schemas[table], parse_shape(shape))
        ]
        conflicts_df = create_local_df(
            files.sparkSession,
            conflict_rows,
            "target_table string, shape string, field string, run_id long",
        )
        rejections_df = (
            conflicts_df.join(
                profiles_df.selectExpr("place.run_id", "place AS since"),
                "run_id",
                "left",
            )
            .join(profiles_df, ["target_table", "shape"])
            .filter("coalesce(since < place, true)")
            .groupBy("place")
            .agg(sort_array(collect_list("field")).alias("clashes"))
        )
        accepted_df = profiles_df.join(
            conflicts_df, ["target_table", "shape"], "left_anti"
        )
        appends = {
            table: QueuedAppends(
                accepted_df.filter(col("target_table") == table),
                tracker.history[table],
                last_no,
            )
            for table, last_no in last_append_no.items()
        }
        return appends, rejections_df


def _added_columns(old_schema: StructType, new_schema: StructType) -> list[StructField]:
    """Return the primary columns of fields that had no column in ``old_schema``."""
    return [
        column
        for column in first_columns(new_schema)
        if column.name not in old_schema.names
    ]
