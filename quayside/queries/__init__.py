"""Built-in queries. Each takes a Spark session and a snapshot directory, and returns a DataFrame.

Snapshots are read-only. Queries that write use a new directory under ``spark.checkpoint.dir``,
where their results stay readable until the application ends. Each ``.sql`` file in this package is
the DuckDB equivalent of the query with the same name, and the tests compare the two.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from quayside.queries import (
    batches,
    catalog,
    maintenance,
    manifests,
    monitoring,
    planning,
    streams,
)

_MODULES = (catalog, manifests, batches, monitoring, maintenance, streams, planning)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all queries (the public functions of the query modules), keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def sql_statements() -> dict[str, str]:
    """Return the contents of each ``.sql`` file, keyed by query name."""
    sql_files = sorted(
        (file for file in files(__name__).iterdir() if file.name.endswith(".sql")),
        key=str,
    )
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in sql_files
    }
