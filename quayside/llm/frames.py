"""DataFrame utilities shared by the LLM operators."""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    explode,
    floor,
    lit,
    log2,
    pmod,
    shiftrightunsigned,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from quayside.llm.tokens import text_chunks
from quayside.operators.joins import broadcast_or_shuffle_hash, estimate_memory_bytes
from quayside.scratch import Scratch, materialize

# Lower than the loader's broadcast limit because executors share memory with Python workers here.
MAX_BROADCAST_BYTES = 32 * 1024 * 1024
_BANDS_PER_DOUBLING = 32


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model with its class definitions, so executors do not need this package installed."""

    class ByValue:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(model),)

    return spark.sparkContext.broadcast(ByValue())


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, replacing null with empty bytes."""
    return coalesce(col("text").cast("binary"), lit(b""))


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``, ignoring case."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Append the fields of a struct as top-level columns, replacing existing columns of the same name.

    The struct goes through ``explode`` so that a downstream filter on a field does not evaluate it twice.
    """
    temp_col = unique_column_name(df, "fields")
    df = df.withColumn(temp_col, explode(array(struct_expr)))
    return (
        df.drop(*df.schema[temp_col].dataType.names)
        .select("*", f"{temp_col}.*")
        .drop(temp_col)
    )


def apply_text_udf(
    func: Callable[[list[bytes]], Mapping[str, Sequence]], schema: str
) -> Column:
    """Apply a struct-valued Arrow UDF to ``text``. ``func`` maps a batch of whole texts (null as empty) to field values."""
    struct_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(struct_type))

    def to_struct_array(values: Mapping[str, Sequence]) -> pa.Array:
        return pa.StructArray.from_arrays(
            [pa.array(values[field.name], field.type) for field in fields],
            fields=fields,
        )

    def process_batch(column: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [to_struct_array(func(texts)) for _, texts in text_chunks(column)]
        )

    return arrow_udf(process_batch, struct_type)(text_bytes())


def binary_labels(labels: DataFrame) -> DataFrame:
    """Return the distinct ``(doc_id, label)`` pairs with a non-null ID and a label of 0 or 1."""
    int_labels = labels.select("doc_id", col("label").cast("int"))
    return int_labels.where("doc_id IS NOT NULL AND label IN (0, 1)").distinct()


def stratified_sample(
    df: DataFrame, stratum_col: str, cost: Column, budget: int, seed: int = 0
) -> DataFrame:
    """Sample rows with a total ``cost`` of at most ``budget``, split equally across the non-null strata.

    Rows are selected in hash order, so the sample is deterministic. A log-scale histogram of the
    hashes gives each stratum's cutoff without a global sort or a single-task bottleneck.
    Rows that individually cost more than half of a stratum's budget are excluded.
    """
    uniform = (
        shiftrightunsigned(xxhash64(lit(seed), *df.columns), 1).cast("double") + 1
    ) / 2.0**63
    banded = df.where(col(stratum_col).isNotNull()).withColumns(
        {"_band": floor(log2(uniform) * _BANDS_PER_DOUBLING), "_cost": cost}
    )
    stratum_budget = budget // max(banded.select(stratum_col).distinct().count(), 1)
    banded = banded.where(col("_cost") <= max(stratum_budget // 2, 1))
    histogram = banded.groupBy(stratum_col, "_band").agg(F.sum("_cost").alias("_cost"))
    cumulative = histogram.withColumn(
        "_spent", F.sum("_cost").over(Window.partitionBy(stratum_col).orderBy("_band"))
    )
    cutoffs = (
        cumulative.where(col("_spent") <= stratum_budget)
        .groupBy(stratum_col)
        .agg(F.max("_band").alias("_last_band"))
    )
    # Safe to broadcast: every stratum in `cutoffs` uses part of the budget, which bounds the row count.
    return (
        banded.join(broadcast(cutoffs), stratum_col)
        .where("_band <= _last_band")
        .select(*df.columns)
    )


def iter_hash_blocks(df: DataFrame, cost: Column, budget: int) -> Iterator[DataFrame]:
    """Deduplicate rows and hash-partition them into one or more blocks, each costing roughly ``budget`` or less.

    Each block is only valid until the iterator advances.
    """
    df = df.distinct()
    n_blocks = math.ceil(df.agg(zeroifnull(F.sum(cost))).first()[0] / budget)
    if n_blocks <= 1:
        yield df
        return
    with Scratch(df.sparkSession) as scratch:
        partitioned = df.withColumn(
            "_block", pmod(xxhash64(*df.columns), lit(n_blocks))
        )
        partitioned = scratch.keep(
            partitioned.repartition("_block"), partition_by=["_block"]
        )
        for block_idx in range(n_blocks):
            yield partitioned.where(col("_block") == block_idx).drop("_block")


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df``. Columns are written under positional names because Parquet may not support the originals."""
    return materialize(df.toDF(*(f"column_{i}" for i in range(len(df.columns))))).toDF(
        *df.columns
    )


def keep_for_join(scratch: Scratch, df: DataFrame) -> DataFrame:
    """Materialize the narrow side of a join with texts. Broadcast it if small, otherwise use a shuffle hash join."""
    materialized, metrics = scratch.keep_and_measure(df, size=estimate_memory_bytes(df))
    return broadcast_or_shuffle_hash(materialized, metrics["size"], MAX_BROADCAST_BYTES)
