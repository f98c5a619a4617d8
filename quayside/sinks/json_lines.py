"""Write JSON Lines files partitioned by day."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    lit,
    to_date,
    when,
)
from pyspark.sql.types import DoubleType, FloatType, StructType, TimestampType

from quayside.functions.dates import utc_day
from quayside.functions.json_text import (
    from_json,
    has_long_number,
    mark_values,
    minify_json,
    unmarked_json,
)
from quayside.operators.records import IS_VALID_RECORD, read_records, parse_records
from quayside.schemas import LOADER_COLUMNS
from quayside.session import with_sql_settings

# Spark's default formats would truncate timestamps to milliseconds.
_TIMESTAMP_FORMAT_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}

# Coalescing small shuffle partitions would reduce write parallelism without reducing the file count.
_NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}

_SOURCE_FILE_JSON_PREFIX = "trim(TRAILING '}' FROM to_json(struct(_source_file)))"
# The fast minification path rounds long numbers and fails on strings of millions of characters.
_IS_PLAIN = f"""text IS NOT NULL AND text != '{{}}' AND NOT contains(text, '"_') AND NOT {has_long_number("record")}"""
_PAYLOAD_FIELDS = f"""transform(
    filter(
        map_entries({from_json(mark_values("record"), "map<string, string>")}),
        field -> substring(field.key, 2) NOT IN {tuple(LOADER_COLUMNS.names)}),
    field -> concat({unmarked_json("field.key")}, ':', {unmarked_json("field.value")}))"""
# Serialize a record and its source file as one line. Only records that cannot use the fast path,
# or may contain a reserved name, are rebuilt field by field.
_BUNDLED_LINE = f"""
    CASE
        WHEN kind = 'corrupt' THEN to_json(struct(record AS _corrupt_record, _source_file))
        WHEN {_IS_PLAIN} THEN concat({_SOURCE_FILE_JSON_PREFIX}, ',', substring(text, 2))
        ELSE concat(concat_ws(',', {_SOURCE_FILE_JSON_PREFIX}, {_PAYLOAD_FIELDS}), '}}')
    END"""


def export_daily(
    df: DataFrame, time_column: str, folder: str, rows_per_file: int = 1_000_000
) -> None:
    """Export all columns of a table as JSON Lines under ``folder/day=<UTC day>/``.

    Rows with a null ``time_column`` go to ``day=undated``. JSON has no non-finite numbers, so those become null.
    """
    is_timestamp = isinstance(df.schema[time_column].dataType, TimestampType)
    day = utc_day(time_column) if is_timestamp else to_date(time_column)
    finite_cols = {
        field.name: when(F.abs(field.name) < float("inf"), col(field.name))
        for field in df.schema
        if isinstance(field.dataType, DoubleType | FloatType)
    }
    export_df = df.withColumns(
        {**finite_cols, "day": coalesce(day.cast("string"), lit("undated"))}
    )
    writer = (
        with_sql_settings(export_df, _NO_COALESCE_SETTINGS)
        .hint("rebalance", "day")
        .write.partitionBy("day")
    )
    writer.options(
        ignoreNullFields=False,
        maxRecordsPerFile=rows_per_file,
        **_TIMESTAMP_FORMAT_OPTIONS,
    ).json(folder)


@dataclass(frozen=True)
class DailyBundles:
    """Compacts many small landed files into a few large ones under ``folder``.

    ``kind=sound/target_table=<feed>/landed_day=<day>/`` has one line per valid record, with all its
    payload fields and its ``_source_file``. Malformed records are quarantined in ``kind=corrupt/``
    with their raw text and source file.
    """

    spark: SparkSession
    folder: str

    def write(self, files_df: DataFrame) -> None:
        """Compact feed files in one pass. Each daily partition is one file, unless Spark splits it due to size."""
        partition_cols = ["kind", "target_table", "landed_day"]
        lines_df = (
            read_records(files_df.withColumn("landed_day", utc_day("last_modified")))
            .selectExpr(
                "*",
                f"{minify_json('record')} AS text",
                f"if({IS_VALID_RECORD}, 'sound', 'corrupt') AS kind",
            )
            .selectExpr(*partition_cols, f"{_BUNDLED_LINE} AS line")
        )
        rebalanced_df = with_sql_settings(lines_df, _NO_COALESCE_SETTINGS).hint(
            "rebalance", *partition_cols
        )
        rebalanced_df.write.partitionBy(*partition_cols).text(self.folder)

    def totals(self) -> DataFrame:
        """Summarize the written bundles per feed and day: source file count, record counts and total ``amount``."""
        # If nothing was written, partition discovery cannot supply the last three columns.
        line_schema = StructType.fromDDL(
            "record string, kind string, target_table string, landed_day string"
        )
        lines_df = (
            self.spark.read.schema("record string").text(self.folder).to(line_schema)
        )
        record_schema = StructType.fromDDL("_source_file string, amount double")
        return (
            parse_records(
                lines_df, record_schema, keep=["kind", "target_table", "landed_day"]
            )
            .groupBy("target_table", to_date("landed_day").alias("landed_day"))
            .agg(
                count_distinct("_source_file").alias("n_sources"),
                count_if(col("kind") == "sound").alias("n_records"),
                count_if(col("kind") == "corrupt").alias("n_corrupt"),
                F.sum("amount").alias("total_amount"),
            )
        )
