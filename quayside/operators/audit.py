"""Format audit log lines for completed loads and parse them from noisy logs."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, format_string, regexp_extract

from quayside.functions.keys import TABLE_NAME

# The audit message template and the audit result fields that fill it, in placeholder order.
AUDIT_MESSAGE = "batch_complete batch_id=%s source_files=%d source_rows=%d written_rows=%d target=%s"
AUDIT_FIELDS = (
    "batch_id",
    "source_files",
    "source_rows",
    "written_rows",
    "target_table",
)

_AUDIT_LINE = (
    r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d,\d{3} INFO batch_complete batch_id=([^\r\n]+)"
    r" source_files=(\d{1,12}) source_rows=(\d{1,12}) written_rows=(\d{1,12})"
    rf" target=({TABLE_NAME})\z"
)


def audit_lines(loads: DataFrame, logged_at: datetime) -> DataFrame:
    """Format each audit result as a ``log_text`` line that :func:`parse_audit_lines` can parse."""
    timestamp = f"{logged_at.astimezone(UTC):%Y-%m-%d %H:%M:%S},{logged_at.microsecond // 1000:03d}"
    return loads.select(
        format_string(f"{timestamp} INFO {AUDIT_MESSAGE}", *AUDIT_FIELDS).alias(
            "log_text"
        )
    )


def parse_audit_lines(logs: DataFrame) -> DataFrame:
    """Keep rows whose ``log_text`` fully matches the audit format, adding ``logged_at`` and the typed audit fields."""
    text = col("log_text")
    types = ("string", "bigint", "bigint", "bigint", "string")
    fields = {
        name: regexp_extract(text, _AUDIT_LINE, group).try_cast(sql_type)
        for group, (name, sql_type) in enumerate(zip(AUDIT_FIELDS, types), start=1)
    }
    logged_at = expr(
        "try_cast(concat(replace(left(log_text, 23), ',', '.'), 'Z') AS timestamp_ltz)"
    )
    lines = logs.filter(
        text.contains(" INFO batch_complete ") & text.rlike(_AUDIT_LINE)
    )
    return lines.withColumns({"logged_at": logged_at, **fields}).filter(
        "logged_at IS NOT NULL"
    )


def logged_loads(logs: DataFrame) -> DataFrame:
    """Deduplicate audit lines per run, adding each line's delivery count and when the collector first received it."""
    dedup_cols = [
        "run_id",
        "logged_at",
        "target_table",
        "batch_id",
        "source_files",
        "source_rows",
        "written_rows",
    ]
    return (
        parse_audit_lines(logs)
        .groupBy(*dedup_cols, "log_text")
        .agg(
            count("*").alias("n_deliveries"),
            F.min("received_at").alias("first_received_at"),
        )
        .drop("log_text")
    )
