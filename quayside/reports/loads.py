"""Load history reports derived from the bronze tables' lineage columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_agg,
    col,
    count,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    input_file_name,
    isnotnull,
    sort_array,
    struct,
    when,
    xxhash64,
)

from quayside.functions.columns import first_matching_code
from quayside.functions.dates import utc_day, utc_week_start
from quayside.operators.batches import BATCH_KEY, FILE_KEY
from quayside.operators.ordering import with_row_number

# 2^14 registers give a standard error below one percent.
_SKETCH_BITS = 14


def double_loaded_files(rows: DataFrame) -> DataFrame:
    """Find files appended to the same table more than once. ``surplus_rows`` counts rows after the first append."""
    return (
        rows.groupBy(*FILE_KEY, "_ingested_at", "_batch_id")
        .count()
        .groupBy(*FILE_KEY)
        .agg(
            count("*").alias("n_appends"),
            count_distinct("_batch_id").alias("n_batches"),
            F.min(struct("_ingested_at", "_batch_id", "count")).alias("earliest"),
            F.sum("count").alias("n_rows"),
        )
        .filter("n_appends > 1")
        .selectExpr(
            *FILE_KEY,
            "n_appends",
            "n_batches",
            "earliest._batch_id AS first_batch_id",
            "n_rows",
            "n_rows - earliest.count AS surplus_rows",
        )
    )


def summarize_stored_files(rows: DataFrame) -> DataFrame:
    """Count rows, corrupt rows and appends per table, batch and source file."""
    return rows.groupBy(*BATCH_KEY, "_source_file").agg(
        count("*").alias("n_rows"),
        count("_corrupt_record").alias("n_corrupt"),
        count_distinct("_ingested_at").alias("n_appends"),
    )


def summarize_stored_batches(rows: DataFrame) -> DataFrame:
    """Return the manifest key and the file, row, corrupt row and append counts per table and batch."""
    return (
        rows.groupBy(*BATCH_KEY, "_manifest_key", "_source_file", "_ingested_at")
        .agg(count("*").alias("n_rows"), count("_corrupt_record").alias("n_corrupt"))
        .groupBy(*BATCH_KEY)
        .agg(
            F.min("_manifest_key").alias("_manifest_key"),
            count_distinct("_source_file").alias("n_files"),
            F.sum("n_rows").alias("n_rows"),
            F.sum("n_corrupt").alias("n_corrupt"),
            count_distinct("_ingested_at").alias("n_appends"),
        )
    )


def batch_layout(rows: DataFrame) -> DataFrame:
    """Return control totals and the data file count per table and batch."""
    return (
        rows.withColumn("data_file", input_file_name())
        .groupBy(*BATCH_KEY)
        .agg(
            count("*").alias("n_rows"),
            count_distinct("_source_file").alias("n_sources"),
            count("_corrupt_record").alias("n_corrupt"),
            F.sum("amount").alias("total_amount"),
            F.min("_ingested_at").alias("first_ingested_at"),
            count_distinct("data_file").alias("n_data_files"),
        )
    )


def record_lineage(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """Summarize each record's source files and batches, and the state of its latest source.

    ``sources`` holds the landed objects with their URI as ``_source_file``. ``source_state`` is
    ``GONE``, ``CHANGED`` (overwritten since ingestion) or ``PRESENT``.
    """
    record_key = ["target_table", "record_id"]
    lineage = struct("_ingested_at", "_source_file", "_batch_id")
    by_record = rows.filter("record_id IS NOT NULL").groupBy(*record_key)
    # Distinct counts expand the rows and struct min/max needs a sort, so separate aggregations are cheaper.
    distinct_counts = by_record.agg(
        count_distinct("_source_file").alias("n_files"),
        count_distinct("_batch_id").alias("n_batches"),
    )
    first_last_loads = by_record.agg(
        count("*").alias("n_rows"),
        F.min(lineage)["_source_file"].alias("first_source_file"),
        F.max(lineage).alias("latest"),
    )
    records = first_last_loads.join(distinct_counts, record_key).selectExpr(
        "* EXCEPT (latest)", "latest.*"
    )
    source_state = first_matching_code(
        "PRESENT", GONE="last_modified IS NULL", CHANGED="last_modified > _ingested_at"
    )
    return records.join(
        sources.select("_source_file", "last_modified", "uploader"),
        "_source_file",
        "left",
    ).select(
        *record_key,
        "n_rows",
        "n_files",
        "n_batches",
        "first_source_file",
        col("_source_file").alias("last_source_file"),
        col("_batch_id").alias("last_batch_id"),
        source_state.alias("source_state"),
        "uploader",
    )


def daily_loads(rows: DataFrame) -> DataFrame:
    """Report batch, file and row counts, the corrupt row ratio and cumulative rows per table and load day."""
    group_columns = ["target_table", "load_day"]
    count_columns = {
        "n_rows": "*",
        "manifest_rows": "_manifest_key",
        "corrupt_rows": "_corrupt_record",
    }
    return (
        rows.withColumn("load_day", utc_day("_ingested_at"))
        .groupBy(*group_columns, "_batch_id", "_source_file")
        .agg(*(count(column).alias(name) for name, column in count_columns.items()))
        .groupBy(*group_columns)
        .agg(
            count_distinct("_batch_id").alias("n_batches"),
            count_distinct("_source_file").alias("n_files"),
            *(F.sum(name).alias(name) for name in count_columns),
        )
        .withColumn("corrupt_share", col("corrupt_rows") / col("n_rows"))
        .withColumn(
            "table_rows",
            F.sum("n_rows").over(
                Window.partitionBy("target_table").orderBy("load_day")
            ),
        )
    )


def unusual_batches(
    rows: DataFrame,
    lookback: int = 20,
    min_history: int = 5,
    outlier_factor: int = 5,
    stretch: int = 10_000,
) -> DataFrame:
    """Compare each batch's row count with ``usual_rows``, the median of the previous ``lookback`` batches.

    A batch is ``LARGE`` or ``SMALL`` if it differs by more than a factor of ``outlier_factor``.
    For parallelism, each table's batches are split into window partitions of ``stretch`` batches,
    each padded with a copy of the preceding ``lookback`` batches.
    """
    batches = rows.groupBy(*BATCH_KEY).agg(
        count("*").alias("n_rows"), F.min("_ingested_at").alias("loaded_at")
    )
    numbered_batches = with_row_number(
        batches, ["target_table"], ["loaded_at", "_batch_id"], "batch_no"
    )
    partitioned_batches = numbered_batches.selectExpr(
        "*",
        f"explode(sequence(batch_no DIV {stretch}, (batch_no + {lookback}) DIV {stretch})) AS stretch",
    )
    lookback_window = (
        Window.partitionBy("target_table", "stretch")
        .orderBy("batch_no")
        .rowsBetween(-lookback, -1)
    )
    median = "(get(recent, int((size(recent) - 1) DIV 2)) + get(recent, int(size(recent) DIV 2))) / 2"
    size_category = first_matching_code(
        "USUAL",
        NO_HISTORY="usual_rows IS NULL",
        LARGE=col("n_rows") > outlier_factor * col("usual_rows"),
        SMALL=outlier_factor * col("n_rows") < col("usual_rows"),
    )
    return (
        partitioned_batches.withColumn(
            "recent", sort_array(array_agg("n_rows").over(lookback_window))
        )
        .filter(f"stretch = batch_no DIV {stretch}")
        .selectExpr(
            *BATCH_KEY,
            "n_rows",
            f"if(size(recent) >= {min_history}, {median}, NULL) AS usual_rows",
        )
        .withColumn("verdict", size_category)
    )


def table_profile(rows: DataFrame) -> DataFrame:
    """Estimate distinct record, file and batch counts per table and ``load_week``, and for ``all`` weeks.

    A single scan builds weekly HyperLogLog sketches, which are merged for the overall estimates.
    """
    sketch_columns = {
        "approx_records": "record_id",
        "approx_files": "_source_file",
        "approx_batches": "_batch_id",
    }
    weekly_sketches = rows.groupBy(
        "target_table", utc_week_start("_ingested_at").alias("week")
    ).agg(
        count("*").alias("n_rows"),
        *(_hll_sketch(column).alias(name) for name, column in sketch_columns.items()),
    )
    return (
        weekly_sketches.selectExpr(
            "*", "explode(array(string(week), 'all')) AS load_week"
        )
        .groupBy("target_table", "load_week")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in sketch_columns
            ),
        )
    )


def _hll_sketch(column: str) -> Column:
    return hll_sketch_agg(when(isnotnull(column), xxhash64(column)), _SKETCH_BITS)
