"""Quayside: verified, repeatable loading of raw JSON files into bronze tables, on Spark."""

import sys

from pyspark import cloudpickle

from quayside.errors import (
    ConcurrentWrite,
    IncompatibleSchema,
    LoadError,
    SourceNotFound,
)
from quayside.plans.ingest import LoadResult, ingest, ingest_manifest, ingest_prefix
from quayside.plans.loader import Loader
from quayside.session import build_session
from quayside.sinks.catalog import CatalogWarehouse
from quayside.sinks.folders import FolderWarehouse
from quayside.sources.file_store import FileStore
from quayside.sources.snapshot import Snapshot
from quayside.sources.table_store import TableStore

__all__ = [
    "CatalogWarehouse",
    "ConcurrentWrite",
    "FileStore",
    "FolderWarehouse",
    "IncompatibleSchema",
    "LoadError",
    "LoadResult",
    "Loader",
    "Snapshot",
    "SourceNotFound",
    "TableStore",
    "build_session",
    "ingest",
]

# Pickle the Python helpers by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
