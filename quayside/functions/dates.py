"""Timestamp parsing and UTC day and week helpers, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    date_sub,
    floor,
    next_day,
    regexp_extract,
    regexp_replace,
    timestamp_micros,
    unix_date,
    unix_micros,
)
from pyspark.sql.types import TimestampType

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND

_DAY_FIRST_PATTERN = r"\A(\d\d)/(\d\d)/(\d{4}) (\d\d:\d\d)\z"
_ISO_TIMESTAMP_PATTERN = r"\A(19|2\d)\d\d-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))\z"


def parse_timestamp(text: Column | str, local_offset: str) -> Column:
    """Parse ``text``, returning null unless the entire string is a valid timestamp from 1900 to 2999.

    Supported formats are ``2025-03-31T09:30:00`` followed by ``Z`` or an offset such as ``+02:00``,
    and ``31/03/2025 09:30``, which is interpreted using ``local_offset``.
    """
    iso = regexp_replace(text, _DAY_FIRST_PATTERN, f"$3-$2-$1T$4:00{local_offset}")
    return regexp_extract(iso, _ISO_TIMESTAMP_PATTERN, 0).try_cast(TimestampType())


def utc_day(timestamp: Column | str) -> Column:
    return date_from_unix_date(
        floor(unix_micros(timestamp) / MICROS_PER_DAY).cast("int")
    )


def utc_week_start(timestamp: Column | str) -> Column:
    """Return the Monday of the UTC week containing ``timestamp``."""
    return date_sub(next_day(utc_day(timestamp), "Monday"), 7)


def utc_midnight(day: Column | str) -> Column:
    """Return the timestamp of 00:00 UTC on ``day``."""
    return timestamp_micros(unix_date(day) * MICROS_PER_DAY)
