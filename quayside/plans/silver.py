"""Silver layer: bronze rows with parsed timestamps and normalized codes, ready for analysis."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, nullif, struct, translate, trim

from quayside.functions.columns import first_matching_code
from quayside.functions.dates import parse_timestamp

# Default UTC offset for source timestamps that do not specify one.
OFFICE_OFFSET = "+07:00"


def promote_rows(
    bronze_df: DataFrame,
    silver_path: str,
    rejects_path: str,
    offset: str = OFFICE_OFFSET,
) -> DataFrame:
    """Split non-corrupt bronze rows into new silver and rejects tables, and return the rows of both.

    ``changed_at`` is ``updated_at`` parsed by :func:`parse_timestamp`. ``status`` and ``unit_code`` are
    trimmed and set to null if empty. ASCII letters are lowercased in ``status`` and uppercased in
    ``unit_code``. All other columns are unchanged, and rows are not deduplicated.

    Rejected rows have a ``reject_reason`` of ``NO_ID`` (checked first) or ``NO_TIME``, and keep the raw
    source values in ``original``. No shuffle is required.
    """
    cleaned_columns = {
        "original": struct("updated_at", "unit_code", "status"),
        "changed_at": parse_timestamp(trim("updated_at"), offset),
        "unit_code": _normalize_code("unit_code", ascii_lowercase, ascii_uppercase),
        "status": _normalize_code("status", ascii_uppercase, ascii_lowercase),
    }
    classified = (
        bronze_df.filter("_corrupt_record IS NULL")
        .drop("_corrupt_record")
        .withColumns(cleaned_columns)
        .withColumn(
            "reject_reason",
            first_matching_code(
                NO_ID="record_id IS NULL", NO_TIME="changed_at IS NULL"
            ),
        )
    )
    classified.filter("reject_reason IS NULL").drop(
        "reject_reason", "original"
    ).write.parquet(silver_path)
    classified.filter("reject_reason IS NOT NULL").write.parquet(rejects_path)
    return bronze_df.sparkSession.read.schema(classified.schema).parquet(
        silver_path, rejects_path
    )


def _normalize_code(column: str, letters: str, replacements: str) -> Column:
    return translate(nullif(trim(column), lit("")), letters, replacements)
