"""Forecast how many files each feed will receive."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    date_add,
    datediff,
    lit,
    median,
    pmod,
    posexplode,
    zeroifnull,
)

from quayside.functions.dates import utc_day

RECENT_WEEKS = 3


def daily_arrivals(files: DataFrame) -> DataFrame:
    """Count files as ``n_files`` per feed and ``day``. Days without arrivals are omitted."""
    return files.groupBy("target_table", utc_day("last_modified").alias("day")).agg(
        count("*").alias("n_files")
    )


def forecast_week(
    feeds: DataFrame, arrivals: DataFrame, history_start: date, forecast_start: date
) -> DataFrame:
    """Forecast ``predicted_files`` per feed and ``day`` for the week from ``forecast_start``, using only earlier days.

    A feed's weekly level is the median of its recent weekly totals, which tracks growth but is robust to backfills.
    It is split by day-of-week seasonality pooled across all feeds, because a single feed is too bursty.
    """
    n_weeks = min(RECENT_WEEKS, max(1, (forecast_start - history_start).days // 7))
    days_ago = datediff(lit(forecast_start), "day")
    history = (
        arrivals.filter(days_ago > 0)
        .withColumns(
            {"weeks_ago": ceil(days_ago / 7), "day_no": pmod(-days_ago, lit(7))}
        )
        .withColumn(
            "week_files",
            F.sum("n_files").over(Window.partitionBy("target_table", "weeks_ago")),
        )
    )
    # Sum the shares as decimals so that the total does not depend on summation order.
    share = (col("n_files") / col("week_files")).cast("decimal(12, 9)")
    seasonality = dict(history.groupBy("day_no").agg(F.sum(share)).collect())
    day_shares = [
        float(seasonality.get(day_no, 0) / (sum(seasonality.values()) or 1))
        for day_no in range(7)
    ]

    weeks = feeds.selectExpr(
        "target_table", f"explode(sequence(1L, {n_weeks}L)) AS weeks_ago"
    )
    levels = (
        weeks.join(
            history.select("target_table", "weeks_ago", "week_files").distinct(),
            weeks.columns,
            "left",
        )
        .groupBy("target_table")
        .agg(median(zeroifnull("week_files")).alias("level"))
    )
    return levels.select(
        "*", posexplode(lit(day_shares)).alias("day_no", "share")
    ).select(
        "target_table",
        date_add(lit(forecast_start), "day_no").alias("day"),
        (col("level") * col("share")).alias("predicted_files"),
    )


def backtest_last_week(
    feeds: DataFrame, files: DataFrame, objects: DataFrame
) -> DataFrame:
    """Forecast the landing zone's last seven days from earlier data, and return predicted and actual counts."""
    first_day, last_day = objects.agg(
        utc_day(F.min("last_modified")), utc_day(F.max("last_modified"))
    ).first()
    if last_day is None:
        feeds = feeds.filter(lit(False))
        first_day = date.today()
        last_day = date.today()
    arrivals = daily_arrivals(files)
    return (
        forecast_week(feeds, arrivals, first_day, last_day - timedelta(days=6))
        .join(arrivals, ["target_table", "day"], "left")
        .selectExpr(
            "target_table",
            "day AS forecast_day",
            "zeroifnull(n_files) AS actual_files",
            "predicted_files",
        )
    )
