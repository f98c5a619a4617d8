"""Helpers for comparing results as multisets of rows."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from datetime import UTC, datetime


def _normalize_value(value):
    if isinstance(value, float):
        return f"{value + 0.0:.11g} (float)"
    if isinstance(value, datetime):
        return value.astimezone(UTC)
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    return value


def assert_same_rows(actual: Iterable, expected: Iterable) -> None:
    actual = Counter(map(_normalize_value, actual))
    expected = Counter(map(_normalize_value, expected))
    unexpected = list(actual - expected)
    missing = list(expected - actual)
    if unexpected or missing:
        raise AssertionError(
            f"{len(unexpected)} unexpected rows, such as {sorted(unexpected, key=repr)[:3]}\n"
            f"{len(missing)} missing rows, such as {sorted(missing, key=repr)[:3]}"
        )
