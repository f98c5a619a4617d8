"""Idempotent jobs that reconcile tables with the landing zone.

``files`` are feed files: ``target_table, object_key, _source_file, size_bytes, last_modified, multiline``.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    lit,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import StructType

from quayside.functions.columns import quoted
from quayside.operators.batches import (
    BATCH_KEY,
    FILE_KEY,
    file_loads,
    skip_loaded_files,
)
from quayside.operators.evolution import evolve, payload_schema
from quayside.operators.feeds import table_names
from quayside.operators.inference import infer_schemas
from quayside.operators.records import (
    explode_records,
    parse_records,
    with_typed_structs,
)
from quayside.schemas import BRONZE_SCHEMA, CORE_FIELDS, LINEAGE_SCHEMA, first_columns
from quayside.scratch import Scratch, materialize
from quayside.sinks.batches import (
    FILE_READ_COLUMNS,
    append_files,
    read_and_split_files,
    stage_files,
    to_table_rows,
    with_lineage,
)
from quayside.sinks.warehouse import Warehouse, group_by_schema
from quayside.sources.store import LandingStore

_READ_COLUMNS = [*FILE_READ_COLUMNS, "size_bytes", "_source_file"]


def catch_up(
    files: DataFrame, store: LandingStore, warehouse: Warehouse, batch_id: str
) -> None:
    """Backfill all files not yet loaded as one batch per table, whether or not a manifest lists them."""
    with Scratch(warehouse.spark) as scratch:
        pending = scratch.keep(
            skip_loaded_files(files, warehouse.lineage(table_names(files))).select(
                *_READ_COLUMNS
            )
        )
        staged = stage_files(pending, store, scratch)
        append_files(
            warehouse,
            with_lineage(staged, store, datetime.now(UTC), lit(batch_id)),
            CORE_FIELDS,
        )


def reload_overwritten_files(
    files: DataFrame, store: LandingStore, warehouse: Warehouse
) -> None:
    """Reload files that were overwritten after their last load, replacing their existing rows.

    The new rows have the batch id ``reload``. Each affected table is updated atomically, and only
    data files containing rows from an overwritten file are rewritten.
    """
    loads = file_loads(warehouse.lineage(table_names(files)))
    with Scratch(warehouse.spark) as scratch:
        stale = scratch.keep(
            files.join(loads, FILE_KEY)
            .filter("last_modified > last_loaded_at")
            .select(*_READ_COLUMNS)
        )
        staged = with_lineage(
            stage_files(stale, store, scratch), store, datetime.now(UTC), lit("reload")
        )
        inferred = infer_schemas(staged, ["target_table"])

        def replace_stale_rows(table: str) -> None:
            schema = evolve(
                warehouse.schema(table), inferred.get((table,), StructType())
            )
            reloaded = to_table_rows(
                staged.filter(col("target_table") == table), schema
            )
            warehouse.swap(table, stale.select(*FILE_KEY), reloaded, schema)

        warehouse.for_each_table(table_names(stale), replace_stale_rows)


def repair_incomplete_files(
    files: DataFrame, store: LandingStore, warehouse: Warehouse
) -> None:
    """Append missing records: those that occur more often in a loaded, unchanged file than in its table.

    Source records and table rows are compared on their core fields and corrupt text. Per-file checksums
    on both sides identify the few files that differ, so only their records are shuffled and matched.
    Among records that compare equal, those whose non-core values are missing from the table are restored.
    A restored row gets the lineage of its file's first load, so that it is not mistaken for a
    duplicate append from a concurrent run.
    """
    stored = warehouse.read_stacked(table_names(files), BRONZE_SCHEMA)
    checksum = F.sum(
        xxhash64(_content_key(struct(*CORE_FIELDS.names))).cast("decimal(20, 0)")
    ).alias("checksum")
    loads = (
        stored.groupBy("target_table", *LINEAGE_SCHEMA.names)
        .agg(checksum)
        .groupBy(*FILE_KEY)
        .agg(
            expr("min(struct(_ingested_at, _batch_id, _manifest_key)) AS load"),
            F.sum("checksum").alias("checksum"),
        )
    )
    with Scratch(warehouse.spark) as scratch:
        unchanged = scratch.keep(
            files.join(loads, FILE_KEY)
            .filter("last_modified <= load._ingested_at")
            .select(*_READ_COLUMNS, "load.*", "checksum")
        )
        source_checksums = (
            _read_core_records(unchanged.select(*_READ_COLUMNS), store)
            .groupBy(*FILE_KEY)
            .agg(checksum)
        )
        mismatched = scratch.keep(
            unchanged.join(source_checksums, [*FILE_KEY, "checksum"], "left_anti")
        )
        for schema, tables in group_by_schema(
            {table: warehouse.schema(table) for table in table_names(mismatched)}
        ):
            extra_fields = [
                column
                for column in first_columns(payload_schema(schema))
                if column.name not in CORE_FIELDS.names
            ]
            group_files = mismatched.filter(col("target_table").isin(tables))
            target_rows = warehouse.read_stacked(
                tables, StructType([*BRONZE_SCHEMA, *extra_fields])
            )
            target_rows = target_rows.join(
                scratch.keep_for_join(group_files.select(*FILE_KEY)),
                FILE_KEY,
                "left_semi",
            )
            source_records = explode_records(read_and_split_files(group_files, store))
            missing = _find_missing_records(
                source_records, target_rows, StructType([*CORE_FIELDS, *extra_fields])
            )
            append_files(
                warehouse,
                scratch.keep(missing, partition_by=["target_table"]),
                CORE_FIELDS,
            )


def _read_core_records(files: DataFrame, store: LandingStore) -> DataFrame:
    return parse_records(
        explode_records(read_and_split_files(files, store)), CORE_FIELDS, keep=FILE_KEY
    )


def _find_missing_records(
    source_records: DataFrame, target_rows: DataFrame, schema: StructType
) -> DataFrame:
    """Return the lineage columns and a ``records`` array with one entry per missing row.

    The ``content`` key determines how many rows are missing. All fields in ``schema`` determine which ones.
    """
    match_keys = [
        _content_key(col("_fields")).alias("content"),
        to_json("_fields").alias("variant"),
    ]
    source_counts = (
        with_typed_structs(source_records, {"_fields": schema})
        .groupBy("target_table", *LINEAGE_SCHEMA.names, *match_keys)
        .agg(count("*").alias("n_landed"), F.min("record").alias("example"))
    )
    target_rows = target_rows.select(
        *FILE_KEY,
        "_corrupt_record",
        struct(*map(quoted, schema.names)).alias("_fields"),
    )
    content_window = Window.partitionBy(*FILE_KEY, "content")
    return (
        source_counts.join(
            target_rows.groupBy(*FILE_KEY, *match_keys).count(),
            [*FILE_KEY, "content", "variant"],
            "full",
        )
        .withColumn("surplus", expr("zeroifnull(n_landed) - zeroifnull(count)"))
        .withColumn("n_missing", F.sum("surplus").over(content_window))
        .filter("surplus > 0")
        .withColumn(
            "n_before",
            F.sum("surplus").over(content_window.orderBy("variant")) - col("surplus"),
        )
        .filter("n_before < n_missing")
        .withColumn(
            "records",
            expr("array_repeat(example, int(least(surplus, n_missing - n_before)))"),
        )
        .select("target_table", *LINEAGE_SCHEMA.names, "records")
    )


def _content_key(fields: Column) -> Column:
    core = struct(
        *(fields[name].alias(name) for name in CORE_FIELDS.names), "_corrupt_record"
    )
    # Add zero to normalize -0.0 to 0.0, so that equal amounts produce the same key.
    return to_json(core.withField("amount", fields["amount"] + 0.0))


def rollback_raced_appends(warehouse: Warehouse, tables: Sequence[str]) -> DataFrame:
    """Keep only the first append of each batch id, and return per-batch counts of what was kept and removed.

    Only data files containing a duplicate append are rewritten.
    """
    append_key = [*BATCH_KEY, "_ingested_at"]
    appends = warehouse.lineage(tables).groupBy(*append_key).count()
    first_appends = appends.groupBy(*BATCH_KEY).agg(
        F.min("_ingested_at").alias("_ingested_at")
    )
    duplicate_appends = materialize(
        appends.join(first_appends, append_key, "left_anti")
    )
    warehouse.for_each_table(
        table_names(duplicate_appends),
        lambda table: warehouse.swap(table, duplicate_appends[append_key]),
    )

    retained_counts = (
        warehouse.lineage(tables)
        .groupBy(*append_key)
        .agg(
            count_distinct("_source_file").alias("kept_files"),
            count("*").alias("kept_rows"),
        )
    )
    removed_counts = duplicate_appends.groupBy(*BATCH_KEY).agg(
        F.sum("count").alias("removed_rows")
    )
    return retained_counts.join(removed_counts, BATCH_KEY, "left").fillna(
        0, ["removed_rows"]
    )
