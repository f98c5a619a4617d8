"""Queries that load a snapshot's feeds into session catalog tables under a temporary namespace."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import reduce
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    expr,
    format_string,
    lit,
    replace,
    when,
)
from pyspark.sql.types import DoubleType, StringType, StructType

from quayside.functions.columns import quoted
from quayside.functions.json_text import convert_marked, mark_values
from quayside.operators.evolution import (
    iter_path_columns,
    evolve,
    resolve_numeric_column,
    resolve_text_column_name,
)
from quayside.operators.feeds import files_with_feeds, table_names
from quayside.operators.inference import infer_schemas
from quayside.operators.records import split_files
from quayside.operators.requests import build_prefix_requests
from quayside.plans.loader import Loader
from quayside.reports.loads import summarize_stored_batches
from quayside.schemas import CORE_FIELDS, LOADER_COLUMNS
from quayside.scratch import Scratch, materialize
from quayside.session import create_local_df
from quayside.sinks.catalog import CatalogWarehouse
from quayside.sources.file_store import FileStore
from quayside.sources.snapshot import Snapshot

_FIRST_RUN = datetime(2025, 4, 7, tzinfo=UTC)
_COORDINATES = StructType().add(
    "geo", StructType().add("lat", DoubleType()).add("lon", DoubleType())
)
_GEO_ROW_SCHEMA = (
    "target_table string, _batch_id string, _source_file string, record_id bigint, title string,"
    " ward bigint, lat double, lon double, _corrupt_record string"
)


def create_table_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create an empty catalog table for each feed with valid records and list its columns."""
    schemas = infer_schemas(
        split_files(Snapshot(spark, data_dir).files()).filter("has_sound"),
        ["target_table"],
    )
    columns = []
    with _temporary_namespace(spark) as (warehouse, namespace):
        for (feed,), schema in schemas.items():
            table = f"{namespace}.{feed.replace('.', '__')}"
            warehouse.create_if_absent(table, evolve(StructType(), schema))
            for position, column in enumerate(warehouse.schema(table), start=1):
                columns.append(
                    (feed, position, column.name, column.dataType.simpleString())
                )
    return create_local_df(
        spark,
        columns,
        "target_table string, position int, column_name string, data_type string",
    )


def append_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each prefix feed's files to a catalog table as one batch and summarize the stored batches."""
    snapshot = Snapshot(spark, data_dir)
    with _temporary_namespace(spark) as (warehouse, namespace):
        requests = build_prefix_requests(snapshot.feeds).withColumns(
            {
                "feed": col("target_table"),
                "target_table": _catalog_table_name(namespace),
            }
        )
        Loader(snapshot.store, warehouse).run(requests)
        batches = summarize_stored_batches(
            warehouse.read_stacked(table_names(requests), LOADER_COLUMNS)
        )
        return materialize(
            batches.join(requests, "target_table").selectExpr(
                "feed AS target_table", "_batch_id", "n_files", "n_rows", "n_corrupt"
            )
        )


def ingest_files_to_catalog(
    spark: SparkSession, data_dir: str, first_run: datetime = _FIRST_RUN
) -> DataFrame:
    """Load physical files into catalog tables in two runs. The second run recovers the tables from storage."""
    snapshot = Snapshot(spark, data_dir)
    landing_uri = Scratch(spark).qualified_uri()
    files = files_with_feeds(snapshot.objects, snapshot.feeds).filter("size(feeds) > 0")
    in_first_run = col("last_modified") < lit(first_run)
    with _temporary_namespace(spark) as (warehouse, namespace):
        requests = snapshot.feeds.select(
            _catalog_table_name(namespace).alias("target_table"),
            col("target_table").alias("feed"),
            "prefix",
            "multiline",
        )
        for new_files in (files.filter(in_first_run), files.filter(~in_first_run)):
            # Simulate a new process: each run starts without the namespace or its tables in the catalog.
            _drop_namespace(spark, namespace)
            store = FileStore(landing_uri, known_as=snapshot.root)
            store.put_objects(new_files)
            reopened_warehouse = CatalogWarehouse(spark, root=warehouse.root.uri)
            Loader(
                store,
                reopened_warehouse,
                CORE_FIELDS,
                evolution=_evolve_with_coordinates,
            ).run(requests)

        feed_by_table = dict(requests.select("target_table", "feed").collect())
        tables = [
            _select_geo_rows(spark.table(name), feed)
            for name, feed in feed_by_table.items()
            if warehouse.schema(name)
        ]
        return reduce(
            DataFrame.union, tables, create_local_df(spark, [], _GEO_ROW_SCHEMA)
        )


def _evolve_with_coordinates(stored: StructType, batch: StructType) -> StructType:
    """Evolve the schema, adding a raw JSON column for ``place`` if a coordinate is typed as a string.

    Mixed-type coordinates widen to string, which makes 1.5 and "1.5" indistinguishable.
    Other tables omit the raw column to avoid parsing every record twice.
    """
    evolved_schema = evolve(stored, batch)
    columns = (
        column
        for name in ("lat", "lon")
        for column in iter_path_columns(evolved_schema, ["place", "geo", name])
    )
    if any(isinstance(column.dataType, StringType) for column in columns):
        return evolve(evolved_schema, StructType().add("place", StringType()))
    return evolved_schema


def _select_geo_rows(table: DataFrame, feed: str) -> DataFrame:
    """Select rows with their coordinates, using the raw JSON only for numbers the typed column cannot hold."""
    place_json = (
        quoted(column)
        if (column := resolve_text_column_name(table.schema, "place"))
        else "string(NULL)"
    )
    parsed_place = expr(convert_marked(mark_values(place_json), _COORDINATES)).cast(
        _COORDINATES
    )

    def resolve_coordinate(name: str) -> Column:
        fallback = when(
            expr(f"place IS NOT NULL AND contains({place_json}, 'geo')"),
            parsed_place["geo"][name],
        )
        return coalesce(
            resolve_numeric_column(table.schema, ["place", "geo", name]), fallback
        )

    geo_columns = ["place.ward", resolve_coordinate("lat"), resolve_coordinate("lon")]
    return table.select(
        lit(feed),
        "_batch_id",
        "_source_file",
        "record_id",
        "title",
        *geo_columns,
        "_corrupt_record",
    )


def _catalog_table_name(namespace: str) -> Column:
    """Build a feed's qualified table name.

    The catalog is case-insensitive, so a checksum suffix disambiguates names that differ only in case.
    """
    name = replace("target_table", lit("."), lit("__"))
    return format_string(f"{namespace}.%s_%x", name, crc32("target_table"))


def _drop_namespace(spark: SparkSession, namespace: str) -> None:
    """Drop a namespace from the catalog. Its tables are external, so their data files are not deleted."""
    spark.sql(f"DROP NAMESPACE IF EXISTS {namespace} CASCADE")


@contextmanager
def _temporary_namespace(spark: SparkSession) -> Iterator[tuple[CatalogWarehouse, str]]:
    """Yield a warehouse in a scratch folder and a unique namespace name. Drop the namespace on exit."""
    namespace = f"spark_catalog.quayside_{uuid4().hex}"
    try:
        yield CatalogWarehouse(spark, root=Scratch(spark).uri), namespace
    finally:
        _drop_namespace(spark, namespace)
