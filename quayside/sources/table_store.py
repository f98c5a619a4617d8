"""A landing zone backed by a DataFrame with one row per object."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    broadcast,
    col,
    collect_set,
    lit,
    sha2,
    substr,
    when,
)

from quayside.functions.keys import is_json, strip_leading_slashes
from quayside.operators.bloom import screen
from quayside.operators.joins import (
    MAX_BROADCAST_BYTES,
    broadcast_or_shuffle_hash,
    estimate_memory_bytes,
    disable_broadcast,
)
from quayside.operators.prefixes import PrefixSet
from quayside.scratch import Scratch
from quayside.sources.store import LandingStore
from quayside.storage import Location

# Above this size, select the objects to hash with a Bloom filter instead of a broadcast join.
# The filter needs only two bytes per key but takes a few jobs to build.
_FILTER_ABOVE_BYTES = 4 * 1024 * 1024


@dataclass(frozen=True)
class TableStore(LandingStore):
    """A landing store backed by ``objects`` (``object_key, size_bytes, last_modified, body``) and
    ``manifests`` (``manifest_key, last_modified, body``). Keys must be unique in both.
    """

    root: str
    objects: DataFrame
    manifests: DataFrame
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES

    @classmethod
    def from_folder(cls, spark: SparkSession, root: str) -> TableStore:
        """Create a store by reading ``root`` with Spark's ``binaryFile`` source, on any Hadoop file system.

        That source lists the whole folder eagerly, skips empty and hidden files, and cannot
        split files. :class:`~quayside.sources.file_store.FileStore` has none of these limitations.
        """
        root = Location(spark, root).qualified_uri()
        objects = _as_objects(
            spark.read.format("binaryFile").load(root, recursiveFileLookup=True), root
        )
        return cls(
            root,
            objects,
            objects.selectExpr("object_key AS manifest_key", "last_modified", "body"),
        )

    def list_files(
        self, prefixes: DataFrame, scratch: Scratch | None = None
    ) -> DataFrame:
        files = self.objects.select("object_key", "size_bytes", "last_modified").filter(
            is_json("object_key")
        )
        return PrefixSet(
            prefixes.select("prefix"), strip_leading_slashes("prefix")
        ).pair(files, "object_key")

    def read_manifests(self, keys: DataFrame) -> DataFrame:
        return self.manifests.join(
            keys.select("manifest_key").distinct(), "manifest_key", "left_semi"
        )

    def inspect(self, declared: DataFrame, scratch: Scratch | None = None) -> DataFrame:
        objects, declared_bytes = self._in_key_range(declared)
        if declared_bytes <= min(self.max_broadcast_bytes, _FILTER_ABOVE_BYTES):
            declared_sizes = declared.groupBy("object_key").agg(
                collect_set("size_bytes").alias("sizes")
            )
            digest = when(array_contains("sizes", col("size_bytes")), sha2("body", 256))
            inspected = objects.join(
                broadcast(declared_sizes), "object_key"
            ).withColumn("actual_sha256", digest)
        else:
            # Cast both sides to the same type, because Spark's hash of a number depends on its type.
            size = col("size_bytes").cast("bigint")
            objects = objects.withColumn("size_bytes", size)
            declared = declared.withColumn("size_bytes", size)
            # Hashing the Bloom filter's few false positives is far cheaper than shuffling every body.
            join_keys = ["object_key", "size_bytes"]
            digests = screen(objects, declared, join_keys).select(
                *join_keys, sha2("body", 256).alias("actual_sha256")
            )
            size_matches = digests.join(
                disable_broadcast(declared), join_keys, "left_semi"
            )
            inspected = objects.join(disable_broadcast(size_matches), join_keys, "left")
        return inspected.selectExpr(
            "object_key",
            "size_bytes AS actual_size",
            "last_modified AS uploaded_at",
            "actual_sha256",
        )

    def with_bodies(self, files: DataFrame) -> DataFrame:
        objects, estimated_bytes = self._in_key_range(files)
        if estimated_bytes > self.max_broadcast_bytes:
            objects = screen(objects, files, ["object_key"])
        files = broadcast_or_shuffle_hash(
            files, estimated_bytes, self.max_broadcast_bytes
        )
        return objects.select("object_key", "body").join(files, "object_key")

    def _in_key_range(self, df: DataFrame) -> tuple[DataFrame, int]:
        """Return the objects within the key range of ``df``, and the estimated in-memory size of ``df``."""
        size, min_key, max_key = df.agg(
            estimate_memory_bytes(df), F.min("object_key"), F.max("object_key")
        ).first()
        return self.objects.filter(col("object_key").between(min_key, max_key)), size


def read_object_stream(spark: SparkSession, root: str) -> DataFrame:
    """Read the same objects as :meth:`TableStore.from_folder`, as a source for the streaming jobs."""
    root = Location(spark, root).qualified_uri()
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    return _as_objects(
        spark.readStream.load(root, "binaryFile", schema, recursiveFileLookup=True),
        root,
    )


def _as_objects(binary_files: DataFrame, root: str) -> DataFrame:
    return binary_files.select(
        substr("path", lit(len(root.rstrip("/")) + 2)).alias("object_key"),
        col("length").alias("size_bytes"),
        col("modificationTime").alias("last_modified"),
        col("content").alias("body"),
    )
