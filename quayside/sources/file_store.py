"""A landing zone in a bucket or folder. Listing, verification and downloads all run on the executors."""

from __future__ import annotations

import errno
import hashlib
import io
import os
import re
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import lru_cache
from itertools import batched, islice
from time import perf_counter
from urllib.parse import urlsplit
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit, substr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quayside.functions.keys import (
    IS_HIDDEN,
    parent_prefix,
    is_json,
    strip_leading_slashes,
)
from quayside.operators.joins import broadcast_or_shuffle_hash
from quayside.scratch import Scratch
from quayside.sources.store import LandingStore
from quayside.storage import Location

# JSON Lines files above this size are split across tasks, and are not copied during a load.
SPLIT_ABOVE_BYTES = 8 * 1024 * 1024
# Most files are small, so a task making sequential calls would spend most of its time waiting on I/O.
MAX_CONCURRENT_CALLS = 8
# Below this latency, the overhead of dispatching a call to a thread outweighs the benefit.
_FAST_CALL_THRESHOLD_SECONDS = 0.0003
_CALLS_BETWEEN_TIMINGS = 16 * MAX_CONCURRENT_CALLS
_FOLDER_CACHE_SIZE = 16 * 1024
_OUTPUT_BATCH_BYTES = 16 * 1024 * 1024
_HASH_BUFFER_BYTES = 4 * 1024 * 1024
_ROW_BYTES = 1024
# Maps S3A settings to the equivalent options of PyArrow's S3 client.
_S3A_SETTINGS = {
    "access.key": "access_key",
    "secret.key": "secret_key",
    "session.token": "session_token",
    "endpoint": "endpoint_override",
    "endpoint.region": "region",
}


class FileStore(LandingStore):
    """A landing store for the objects under ``root``, such as ``s3a://bucket`` or ``/mnt/landing``.

    Large JSON Lines files are read with Spark's text source. Everything else uses PyArrow, which
    includes empty and hidden files, never interprets keys as globs, and avoids listing many small
    files on the driver. Both use the active session's ``fs.s3a`` settings. If a custom
    ``filesystem`` is given, every file is read through it without splitting.

    For a copy of a landing zone, pass the original root as ``known_as``. Lineage then records the
    original URIs, so a file counts as loaded regardless of which location it was read from.
    """

    def __init__(
        self,
        root: str,
        filesystem: fs.FileSystem | None = None,
        split_above_bytes: int = SPLIT_ABOVE_BYTES,
        known_as: str | None = None,
    ) -> None:
        self.root = (
            root if filesystem or urlsplit(root).scheme else os.path.abspath(root)
        )
        self.known_as = known_as
        self._split_above_bytes = None if filesystem else split_above_bytes
        filesystem, base = (
            (filesystem, root.rpartition("://")[2])
            if filesystem
            else _open_root(self.root)
        )
        self._bucket = _BucketClient(filesystem, f"{base.rstrip('/')}/")

    def list_files(
        self, prefixes: DataFrame, scratch: Scratch | None = None
    ) -> DataFrame:
        """List files breadth-first, one folder level per pass, to distribute large subtrees across tasks."""
        scratch = scratch or Scratch(prefixes.sparkSession)
        key_prefix = strip_leading_slashes("prefix")
        folders = prefixes.select(
            "prefix",
            parent_prefix(key_prefix).alias("folder"),
            lit(True).alias("is_requested"),
        )
        listing = None
        while True:
            children = _flat_map_rows(
                folders,
                self._bucket.children,
                "object_key string, size_bytes bigint, last_modified timestamp, is_folder boolean",
            )
            level, metrics = scratch.keep_and_measure(
                children.where(col("object_key").startswith(key_prefix)),
                n_folders=count_if("is_folder"),
            )
            listing = level if listing is None else listing.union(level)
            if not metrics["n_folders"]:
                return listing.where(is_json("object_key")).drop(
                    "folder", "is_requested", "is_folder"
                )
            folders = level.where("is_folder").selectExpr(
                "prefix", "object_key AS folder", "false AS is_requested"
            )

    def read_manifests(self, keys: DataFrame) -> DataFrame:
        return _flat_map_rows(
            keys.select("manifest_key").distinct(),
            self._bucket.manifest,
            "last_modified timestamp, body binary",
        )

    def put_manifests(self, manifests: DataFrame) -> int:
        """Write each ``body`` to its ``manifest_key``, skipping existing keys. Return the number written."""
        return self.put_objects(
            manifests.selectExpr("manifest_key AS object_key", "body")
        )

    def put_objects(self, objects: DataFrame) -> int:
        """Write each ``body`` to its ``object_key``, skipping existing keys. Return the number written.

        Each task writes its own partition, so bodies are never shuffled.
        """
        bucket = self._bucket

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            create_dir = lru_cache(_FOLDER_CACHE_SIZE)(bucket.filesystem.create_dir)
            n_written = sum(
                _map_concurrently(
                    lambda row: bucket.put(row, create_dir), _iter_rows(batches)
                )
            )
            yield pa.record_batch({"n_written": [n_written]})

        write_counts = objects.select("object_key", "body").mapInArrow(
            write_partition, "n_written bigint"
        )
        return write_counts.agg(F.sum("n_written")).first()[0] or 0

    def inspect(self, declared: DataFrame, scratch: Scratch | None = None) -> DataFrame:
        """Fetch object metadata and checksums. Sizes are checked first to avoid downloading mismatched objects."""
        keys = declared.select("object_key").distinct()
        metadata = (scratch or Scratch(declared.sparkSession)).keep(
            _flat_map_rows(
                keys, self._bucket.describe, "size_bytes bigint, uploaded_at timestamp"
            )
        )
        size_matches = metadata.join(
            declared.distinct(), ["object_key", "size_bytes"], "left_semi"
        )
        digests = _flat_map_rows(
            size_matches.select("object_key"),
            self._bucket.digest,
            "actual_sha256 string",
        )
        return metadata.withColumnRenamed("size_bytes", "actual_size").join(
            digests, "object_key", "left"
        )

    def with_bodies(self, files: DataFrame) -> DataFrame:
        return _flat_map_rows(files, self._bucket.body, "body binary")

    def by_size(self, files: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        if self._split_above_bytes is None:
            return files, None
        # Hadoop paths cannot represent keys with a colon, or with an empty, "." or ".." segment.
        is_valid_hadoop_path = ~col("object_key").rlike(r":|(^|/)\.{0,2}/")
        should_split = expr(
            f"size_bytes > {self._split_above_bytes} AND NOT multiline AND NOT {IS_HIDDEN}"
        )
        should_split &= is_valid_hadoop_path
        # Spark plans input splits on the driver, so these keys must be collected.
        keys = [
            row.object_key
            for row in files.where(should_split).select("object_key").collect()
        ]
        if not keys:
            return files, None

        spark = files.sparkSession
        root = f"{Location(spark, self.root).qualified_uri().rstrip('/')}/"
        paths = [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", root + key) for key in set(keys)]
        path_lookup = spark.read.load(paths, "binaryFile").select(
            col("_metadata.file_path").alias("_path"),
            substr("path", lit(len(root) + 1)).alias("object_key"),
        )
        large_files = files.where(should_split).join(path_lookup, "object_key")
        large_files = broadcast_or_shuffle_hash(
            large_files, sum(_ROW_BYTES + 4 * len(key) for key in keys)
        )
        lines = spark.read.text(paths).selectExpr(
            "_metadata.file_path AS _path", "value AS line"
        )
        return files.where(~should_split), lines.join(large_files, "_path").drop(
            "_path"
        )


def s3_options(spark: SparkSession, bucket: str) -> dict[str, str]:
    """Convert the session's S3A settings for a bucket to ``pyarrow.fs.S3FileSystem`` arguments."""
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()

    def get_setting(name: str) -> str | None:
        return hadoop_conf.get(f"fs.s3a.bucket.{bucket}.{name}") or hadoop_conf.get(
            f"fs.s3a.{name}"
        )

    options = {
        option: value
        for name, option in _S3A_SETTINGS.items()
        if (value := get_setting(name))
    }
    return options | {
        "scheme": (
            "http" if get_setting("connection.ssl.enabled") == "false" else "https"
        )
    }


def _open_root(root: str) -> tuple[fs.FileSystem, str]:
    scheme, bucket, *_ = urlsplit(root)
    if scheme in ("", "file"):
        return fs.LocalFileSystem(), re.sub(r"^file:/*", "/", root)
    if scheme != "s3a":
        return fs.FileSystem.from_uri(root)
    return fs.S3FileSystem(
        **s3_options(SparkSession.active(), bucket)
    ), root.removeprefix("s3a://")


@dataclass(frozen=True)
class _BucketClient:
    """Per-row storage operations that run on the executors. Read methods yield the columns to add to the row."""

    filesystem: fs.FileSystem
    base: str

    def _can_hold(self, key: str) -> bool:
        segments = key.removesuffix("/").split("/") if key else []
        # On a local file system, an empty or "." segment would alias another key's file.
        invalid_segments = (
            {"..", "", "."}
            if isinstance(self.filesystem, fs.LocalFileSystem)
            else {".."}
        )
        return invalid_segments.isdisjoint(segments) and "\0" not in key

    def _find(self, key: str) -> fs.FileInfo:
        """Look up an untrusted key. Keys that escape the root or are invalid paths are reported as not found."""
        not_found = fs.FileInfo(key, fs.FileType.NotFound)
        if not self._can_hold(key):
            return not_found
        try:
            return self.filesystem.get_file_info(self.base + key)
        except OSError as error:
            if error.errno != errno.ENAMETOOLONG:
                raise
            return not_found

    def children(self, row: dict) -> Iterator[dict]:
        """List a folder. A missing folder is skipped if requested directly, but raises if a listing found it."""
        if (
            row["is_requested"]
            and self._find(row["folder"]).type != fs.FileType.Directory
        ):
            return
        for child in self.filesystem.get_file_info(
            fs.FileSelector(self.base + row["folder"])
        ):
            is_folder = child.type == fs.FileType.Directory
            key = row["folder"] + child.base_name + ("/" if is_folder else "")
            yield {
                "object_key": key,
                "size_bytes": child.size,
                "last_modified": child.mtime,
                "is_folder": is_folder,
            }

    def describe(self, row: dict) -> Iterator[dict]:
        if (file_info := self._find(row["object_key"])).is_file:
            yield {"size_bytes": file_info.size, "uploaded_at": file_info.mtime}

    def manifest(self, row: dict) -> Iterator[dict]:
        if (file_info := self._find(row["manifest_key"])).is_file:
            with self.filesystem.open_input_file(file_info.path) as file:
                yield {"last_modified": file_info.mtime, "body": file.read()}

    def put(self, row: dict, create_dir: Callable[[str], None]) -> bool:
        if not self._can_hold(row["object_key"]):
            raise ValueError(
                f"no file under {self.base} can have the key {row['object_key']!r}"
            )
        path = self.base + row["object_key"]
        if self.filesystem.get_file_info(path).is_file:
            return False
        # Write to a temporary file and rename it, so a failed task cannot leave a partial file at the final path.
        folder = path.rpartition("/")[0]
        temp_path = f"{folder}/.{uuid4().hex}.draft"
        create_dir(folder)
        with self.filesystem.open_output_stream(temp_path) as file:
            file.write(row["body"])
        self.filesystem.move(temp_path, path)
        return True

    def digest(self, row: dict) -> Iterator[dict]:
        with io.BufferedReader(self._open(row), _HASH_BUFFER_BYTES) as file:
            yield {"actual_sha256": hashlib.file_digest(file, "sha256").hexdigest()}

    def body(self, row: dict) -> Iterator[dict]:
        with self._open(row) as file:
            yield {"body": file.read()}

    def _open(self, row: dict) -> pa.NativeFile:
        return self.filesystem.open_input_file(self.base + row["object_key"])


def _map_concurrently[T, R](func: Callable[[T], R], items: Iterator[T]) -> Iterator[R]:
    """Yield ``func(item)`` for each item, in order, using threads only while storage latency is high.

    Only sequential calls are timed, because thread contention inflates latency. A single slow call
    may be an outlier, so it takes two in a row to enable concurrency.
    """
    n_slow_calls = 0
    with ThreadPoolExecutor(MAX_CONCURRENT_CALLS) as pool:
        for item in items:
            start_time = perf_counter()
            result = func(item)
            n_slow_calls = (
                n_slow_calls + 1
                if perf_counter() - start_time > _FAST_CALL_THRESHOLD_SECONDS
                else 0
            )
            yield result
            if n_slow_calls > 1:
                for batch in batched(
                    islice(items, _CALLS_BETWEEN_TIMINGS), MAX_CONCURRENT_CALLS
                ):
                    yield from pool.map(func, batch)


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _flat_map_rows(
    rows: DataFrame, func: Callable[[dict], Iterator[dict]], added_columns_ddl: str
) -> DataFrame:
    """Repartition ``rows`` and emit one row per result of ``func``, merged with its input row."""
    schema = StructType([*rows.schema, *StructType.fromDDL(added_columns_ddl)])
    arrow_schema = to_arrow_schema(schema)

    def iter_output_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for results in _map_concurrently(
            lambda row: [row | added for added in func(row)], _iter_rows(batches)
        ):
            yield from results

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for row in iter_output_rows(batches):
            buffer.append(row)
            buffer_bytes += _ROW_BYTES + len(row.get("body", b""))
            if buffer_bytes >= _OUTPUT_BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffer_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    # Input rows are tiny relative to the I/O they trigger, so their size must not determine the partition count.
    n_tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Sort by key so that each task accesses nearby objects, which improves cache locality in the store.
    return (
        rows.repartition(n_tasks, *rows.columns)
        .sortWithinPartitions(*rows.columns)
        .mapInArrow(map_batches, schema)
    )
