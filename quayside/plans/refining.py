"""Tables derived from bronze rows: clean and quarantined rows, salvaged records, and current state."""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    pandas_udf,
    posexplode_outer,
    struct,
    when,
)

from quayside.functions.columns import first_matching_code
from quayside.functions.dates import utc_week_start
from quayside.functions.json_repair import recover_objects
from quayside.operators.batches import BATCH_KEY
from quayside.operators.records import parse_records
from quayside.schemas import CORE_FIELDS, LINEAGE_SCHEMA
from quayside.scratch import Scratch
from quayside.sinks.warehouse import Warehouse

_RECORD_KEY = ["source_table", "record_id"]
# Columns compared to pick a record's current version, in order of precedence.
_VERSION_COLUMNS = [
    "revision",
    "_ingested_at",
    "_source_file",
    "status",
    "title",
    "amount",
]


def quarantine_bad_rows(
    bronze_df: DataFrame, clean_path: str, quarantine_path: str
) -> DataFrame:
    """Split bronze rows into new clean and quarantine tables, and return per-batch counts.

    ``CORRUPT`` rows and ``BLANK`` rows (all core fields null) are quarantined with their
    ``reason``, raw text and lineage.
    """
    is_blank = expr(" AND ".join(f"{name} IS NULL" for name in CORE_FIELDS.names))
    is_corrupt = isnotnull("_corrupt_record")
    classified = bronze_df.withColumn(
        "reason", first_matching_code(CORRUPT=is_corrupt, BLANK=is_blank)
    )
    bronze_df.where(~(is_corrupt | is_blank)).drop("_corrupt_record").write.parquet(
        clean_path
    )
    classified.where(is_corrupt | is_blank).drop(*CORE_FIELDS.names).write.parquet(
        quarantine_path
    )

    written = bronze_df.sparkSession.read.schema(classified.schema).parquet(
        clean_path, quarantine_path
    )
    return written.groupBy(*BATCH_KEY).agg(
        count_if(isnull("reason")).alias("clean_rows"),
        count_if(col("reason") == "CORRUPT").alias("corrupt_rows"),
        count_if(col("reason") == "BLANK").alias("blank_rows"),
        count_distinct(when(isnotnull("reason"), col("_source_file"))).alias(
            "bad_files"
        ),
    )


def salvage_records(bronze_df: DataFrame) -> DataFrame:
    """Recover records from corrupt bronze rows, with their core fields and lineage.

    A truncated array yields its intact elements, and a truncated object the fields before the truncation.
    Extra commas, unquoted keys and unescaped quotes inside strings are tolerated. ``is_complete``
    indicates whether the object was fully parsed, ``record_no`` is its position in the text, and
    ``salvaged_json`` contains all recovered fields. Records without a ``record_id`` are dropped.
    """

    @pandas_udf("array<struct<salvaged_json: string, is_complete: boolean>>")
    def salvage_json(texts: pd.Series) -> pd.Series:
        return texts.map(
            lambda text: [
                (json.dumps(fields), is_complete)
                for fields, is_complete in recover_objects(text)
            ]
        )

    lineage_columns = ["target_table", *LINEAGE_SCHEMA.names]
    objects = (
        bronze_df.where(col("_corrupt_record").contains("{"))
        .select(
            *lineage_columns,
            posexplode_outer(salvage_json("_corrupt_record")).alias(
                "record_no", "found"
            ),
        )
        .selectExpr(
            *lineage_columns, "record_no", "found.*", "found.salvaged_json AS record"
        )
    )
    records = parse_records(
        objects,
        CORE_FIELDS,
        keep=[*lineage_columns, "record_no", "is_complete", "salvaged_json"],
    )
    return records.where("record_id IS NOT NULL").drop("_corrupt_record")


class CurrentRecords:
    """A persisted table with the latest version of each record in each bronze table.

    Versions are ranked by revision, then by ingestion time. Merging takes the maximum, so it is
    idempotent and independent of the order of increments.
    """

    def __init__(self, warehouse: Warehouse, name: str) -> None:
        self._warehouse = warehouse
        self._name = name

    def read(self) -> DataFrame:
        return self._warehouse.read(self._name).withColumnRenamed(
            "source_table", "target_table"
        )

    def merge(self, increment: DataFrame) -> None:
        """Upsert rows from a union of bronze tables: insert new records and update those with a newer version."""
        self._merge_versions(_select_versions(increment))

    def merge_by_week(self, bronze_df: DataFrame) -> None:
        """Merge bronze rows as one increment per ingestion week, scanning the input only once."""
        with Scratch(bronze_df.sparkSession) as scratch:
            versions = _select_versions(bronze_df).withColumn(
                "week", utc_week_start("_ingested_at")
            )
            increments = scratch.keep(
                _get_latest_versions(versions, "week"), partition_by=["week"]
            )
            weeks = sorted(
                row.week for row in increments.select("week").distinct().collect()
            )
            for week in weeks or [None]:
                self._merge_versions(increments.where(col("week") == week).drop("week"))

    def _merge_versions(self, versions: DataFrame) -> None:
        """Upsert versions, range-partitioned by record key. Only data files with an updated record are rewritten."""
        if self._warehouse.schema(self._name) is None:
            self._warehouse.overwrite(
                self._name,
                _get_latest_versions(versions).repartitionByRange(*_RECORD_KEY),
            )
            return
        current = self._warehouse.read(self._name).select(
            *_RECORD_KEY, struct(*_VERSION_COLUMNS).alias("current")
        )
        should_upsert = isnull("current") | (struct(*_VERSION_COLUMNS) > col("current"))
        with Scratch(versions.sparkSession) as scratch:
            upserts = scratch.keep(
                _get_latest_versions(versions)
                .join(current, _RECORD_KEY, "left")
                .where(should_upsert)
                .drop("current")
            )
            rows = upserts.repartitionByRange(*_RECORD_KEY).withColumn(
                "target_table", lit(self._name)
            )
            self._warehouse.swap(self._name, upserts.select(*_RECORD_KEY), rows)


def _select_versions(bronze_df: DataFrame) -> DataFrame:
    valid_df = bronze_df.where("record_id IS NOT NULL AND _corrupt_record IS NULL")
    return valid_df.selectExpr(
        "target_table AS source_table", "record_id", *_VERSION_COLUMNS
    )


def _get_latest_versions(versions: DataFrame, *extra_keys: str) -> DataFrame:
    group_keys = [*extra_keys, *_RECORD_KEY]
    return (
        versions.groupBy(*group_keys)
        .agg(F.max(struct(*_VERSION_COLUMNS)).alias("winner"))
        .select(*group_keys, "winner.*")
    )
