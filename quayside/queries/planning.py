"""Predictive queries over a snapshot for load planning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.models.arrivals import backtest_last_week
from quayside.models.routing import route_files
from quayside.models.row_counts import RowCountModel
from quayside.models.shapes import cluster_files
from quayside.operators.batches import skip_loaded_files
from quayside.sources.snapshot import Snapshot


def predict_file_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each pending feed file's row count from past loads, without reading file contents."""
    snapshot = Snapshot(spark, data_dir)
    files = snapshot.files()
    predictions = RowCountModel.fit(files, snapshot.bronze_rows).predict(
        skip_loaded_files(files, snapshot.bronze_rows)
    )
    return predictions.select(
        "target_table", "object_key", "size_bytes", "predicted_rows"
    )


def route_stray_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a target table for files that match no feed and for held-out files whose table is known."""
    snapshot = Snapshot(spark, data_dir)
    return route_files(snapshot.objects, snapshot.feeds)


def forecast_daily_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's forecast and actual arrivals for the last seven days, training on earlier days."""
    snapshot = Snapshot(spark, data_dir)
    return backtest_last_week(snapshot.feeds, snapshot.files(), snapshot.objects)


def cluster_file_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster files by structure and content, and flag prefixes that contain multiple datasets."""
    snapshot = Snapshot(spark, data_dir)
    return cluster_files(snapshot.objects, snapshot.feeds)
