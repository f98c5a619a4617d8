"""SparkSession settings and helpers. Every library function also works with a caller-provided session."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from uuid import uuid4

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # A row can hold a whole file, so columnar batches must be smaller than the default.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # Compressed JSON is expensive to process per byte, so split even small tables across all cores.
    "spark.sql.files.openCostInBytes": "1m",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A load runs many short stages, so planning and codegen overhead matters.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings; storage and credentials come from the cluster."""
    options = {
        "spark.app.name": "quayside",
        **RECOMMENDED_SETTINGS,
        **(overrides or {}),
    }
    return SparkSession.builder.config(map=options).getOrCreate()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply SQL settings, restoring the previous values on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def with_sql_settings(df: DataFrame, values: Mapping[str, str]) -> DataFrame:
    """Rebind ``df`` to an isolated session with the given SQL settings, so other threads are unaffected."""
    spark = df.sparkSession
    view_name = f"quayside_{uuid4().hex}"
    isolated_session = spark.newSession()
    for name, value in {
        **spark.conf.getAll,
        **values,
    }.items() - isolated_session.conf.getAll.items():
        isolated_session.conf.set(name, value)
    df.createGlobalTempView(view_name)
    try:
        return isolated_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def run_concurrently[T, R](
    spark: SparkSession, job: Callable[[T], R], items: Iterable[T], max_workers: int
) -> list[R]:
    """Run ``job`` on each item in a thread pool. A failure cancels no other job and is raised once all finish."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]


def create_local_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame as a local relation, which needs no Python worker and has exact size statistics."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
