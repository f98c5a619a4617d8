"""Exceptions that abort a load before it modifies the target table."""

from __future__ import annotations

from collections.abc import Sequence


class LoadError(ValueError):
    """A load was rejected. ``code`` is the error code, such as ``SHA256_MISMATCH``."""

    def __init__(self, code: str, detail: str) -> None:
        super().__init__(f"{code}: {detail}")
        self.code = code


class SourceNotFound(LoadError, FileNotFoundError):
    """The prefix contains no JSON files, or the manifest or a file it lists does not exist."""


class IncompatibleSchema(LoadError):
    """Fields in a batch are incompatible with the matching columns of the target table."""

    def __init__(self, fields: Sequence[str]) -> None:
        super().__init__("INCOMPATIBLE_SCHEMA", ", ".join(fields))
        self.fields = list(fields)


class ConcurrentWrite(RuntimeError):
    """The write was not committed because another job modified the table concurrently. Retry the write."""
