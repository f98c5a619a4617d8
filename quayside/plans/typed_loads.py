"""Weekly batch loads with strict schema evolution: new columns are allowed, but type conflicts reject the batch."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructType

from quayside.errors import IncompatibleSchema
from quayside.functions.dates import utc_week_start
from quayside.operators.batches import skip_loaded_files
from quayside.operators.evolution import evolve, new_fields
from quayside.operators.feeds import table_names
from quayside.operators.inference import infer_schemas
from quayside.operators.records import record_count_aggregates
from quayside.plans.outcomes import LOADED
from quayside.scratch import Scratch
from quayside.session import create_local_df
from quayside.sinks.batches import (
    FILE_READ_COLUMNS,
    stage_files,
    to_table_rows,
    with_lineage,
)
from quayside.sinks.warehouse import Warehouse
from quayside.sources.store import LandingStore

_WEEK_KEY = ("target_table", "week_start")
_REPORT_SCHEMA = (
    "target_table string, week_start date, outcome string,"
    " added_columns string, clashing_columns string, written_rows bigint"
)


def load_weekly_batches_strict(
    files: DataFrame, store: LandingStore, warehouse: Warehouse
) -> DataFrame:
    """Load new feed files as one batch per table and arrival week, oldest first.

    Returns one row per batch: ``NO_RECORDS``, ``INCOMPATIBLE_SCHEMA`` with the conflicting fields, or
    ``LOADED`` with the added fields. The first loaded batch defines a table's schema, and a rejected
    batch leaves its rows and schema unchanged. Files are parsed and schemas inferred in a single
    pass; only appends to the same table run sequentially.
    """
    new_files = skip_loaded_files(files, warehouse.lineage(table_names(files)))
    new_files = new_files.select(
        *FILE_READ_COLUMNS,
        "size_bytes",
        utc_week_start("last_modified").alias("week_start"),
    )
    with Scratch(warehouse.spark) as scratch:
        staged = stage_files(new_files, store, scratch, by=_WEEK_KEY)
        staged = with_lineage(
            staged, store, datetime.now(UTC), expr("concat('week:', week_start)")
        )
        schemas = infer_schemas(staged, _WEEK_KEY)
        totals = staged.groupBy(*_WEEK_KEY).agg(*record_count_aggregates())
        weeks_by_table = defaultdict(list)
        for week in sorted(totals.collect()):
            weeks_by_table[week.target_table].append(week)

        def load_table(table: str) -> list[tuple]:
            return [
                (table, week.week_start, *_load_week(week, staged, schemas, warehouse))
                for week in weeks_by_table[table]
            ]

        reports = warehouse.for_each_table(weeks_by_table, load_table)
    return create_local_df(
        warehouse.spark, [row for report in reports for row in report], _REPORT_SCHEMA
    )


def _load_week(
    week: Row,
    staged: DataFrame,
    schemas: Mapping[tuple, StructType],
    warehouse: Warehouse,
) -> tuple[str, str, str, int]:
    if not week.has_sound:
        return "NO_RECORDS", "", "", 0
    table = week.target_table
    inferred_schema = schemas[week.target_table, week.week_start]
    existing_schema = warehouse.schema(table) or StructType()
    try:
        schema = evolve(existing_schema, inferred_schema, strict=True)
    except IncompatibleSchema as error:
        return error.code, "", ",".join(error.fields), 0
    batch = staged.filter(
        (col("target_table") == table) & (col("week_start") == week.week_start)
    )
    warehouse.append(to_table_rows(batch, schema), {table: schema})
    return (
        LOADED,
        ",".join(new_fields(existing_schema, inferred_schema)),
        "",
        week.n_records,
    )
