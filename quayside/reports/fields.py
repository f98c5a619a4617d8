"""Reports on the feeds' inferred schemas, schema drift and field coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    flatten,
    json_object_keys,
    lit,
    pmod,
    transform,
    xxhash64,
)

from quayside.functions.columns import lookup
from quayside.operators.inference import infer_schemas, leaves
from quayside.operators.records import explode_records, split_files, with_valid_records
from quayside.operators.values import count_values
from quayside.schemas import LOADER_COLUMNS
from quayside.session import create_local_df

_N_SAMPLE_BUCKETS = 1000


def infer_leaf_fields(files: DataFrame) -> DataFrame:
    """Return the leaf fields of the schema that a full load of each feed would infer."""
    schemas = infer_schemas(split_files(files), ["target_table"])
    leaf_fields = sorted(
        {
            (table, *leaf)
            for (table,), schema in schemas.items()
            for leaf in leaves(schema)
        }
    )
    return create_local_df(
        files.sparkSession,
        leaf_fields,
        "target_table string, field_path string, data_type string",
    )


def schema_drift(files: DataFrame) -> DataFrame:
    """Report value counts, file counts and first/last seen times per feed, field path and JSON type.

    ``is_mixed`` marks paths with more than one non-null type.
    """
    value_counts = count_values(
        explode_records(with_valid_records(files)),
        ["target_table", "object_key", "last_modified"],
    )
    path_window = Window.partitionBy("target_table", "field_path")
    return (
        value_counts.groupBy("target_table", "field_path", "kind")
        .agg(
            F.sum("n_values").alias("n_values"),
            count_distinct("object_key").alias("n_files"),
            F.min("last_modified").alias("first_seen"),
            F.max("last_modified").alias("last_seen"),
        )
        .withColumn("is_mixed", count_if(col("kind") != "null").over(path_window) > 1)
    )


def estimate_field_coverage(
    files: DataFrame, sample_fraction: float = 0.1, min_sample_size: int = 200
) -> DataFrame:
    """Estimate the fraction of each feed's files that contain each payload field, parsing only a sample.

    Files are hashed by key into 1,000 buckets, which makes the sample deterministic. Buckets are
    selected in order until the sample covers ``sample_fraction`` of the feed's files and at least
    ``min_sample_size`` files, or the whole feed if it is smaller.
    """
    files = files.withColumn(
        "lot", pmod(xxhash64("target_table", "object_key"), lit(_N_SAMPLE_BUCKETS))
    )
    feed_window = Window.partitionBy("target_table")
    samples = (
        files.groupBy("target_table", "lot")
        .count()
        .withColumns(
            {
                "n_files": F.sum("count").over(feed_window),
                "n_taken": F.sum("count").over(feed_window.orderBy("lot")),
            }
        )
        .filter(
            f"n_taken >= least(n_files, greatest({min_sample_size}, {sample_fraction} * n_files))"
        )
        .groupBy("target_table")
        .agg(F.min("lot").alias("last_lot"), F.min("n_taken").alias("n_taken"))
        .collect()
    )
    last_bucket = lookup(
        {sample.target_table: sample.last_lot for sample in samples}, "target_table"
    )
    sample_size = lookup(
        {sample.target_table: sample.n_taken for sample in samples}, "target_table"
    )

    field_names = flatten(transform("records", lambda record: json_object_keys(record)))
    return (
        with_valid_records(files.filter(col("lot") <= last_bucket))
        .select(
            "target_table",
            explode(array_except(field_names, lit(LOADER_COLUMNS.names))).alias(
                "field_name"
            ),
        )
        .groupBy("target_table", "field_name")
        .agg((count("*") / sample_size).alias("file_share"))
    )
