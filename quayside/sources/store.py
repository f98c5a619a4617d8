"""The landing zone interface used by the loader."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame

from quayside.functions.keys import object_uri
from quayside.scratch import Scratch


class LandingStore(ABC):
    """A store of objects addressed by key under one ``root`` URI. All methods operate on keys in bulk.

    Results remain readable as long as their ``scratch`` exists, by default until the application ends.
    """

    root: str
    known_as: str | None = None

    def uri(self, key: Column | str = "object_key") -> Column:
        return object_uri(self.known_as or self.root, key)

    def feed_files(self, feeds: DataFrame) -> DataFrame:
        """Return one row per (feed, file), without the body, as input for reports and repairs."""
        listing = self.list_files(feeds.select("prefix").distinct())
        files = listing.join(
            feeds.select("prefix", "target_table", "multiline"), "prefix"
        )
        return files.drop("prefix").withColumn("_source_file", self.uri())

    @abstractmethod
    def list_files(
        self, prefixes: DataFrame, scratch: Scratch | None = None
    ) -> DataFrame:
        """Return ``prefix, object_key, size_bytes, last_modified`` for JSON files under each distinct ``prefix``.

        Leading slashes in a prefix are ignored. The listing is recursive and includes empty and hidden files.
        """

    @abstractmethod
    def read_manifests(self, keys: DataFrame) -> DataFrame:
        """Return ``manifest_key, last_modified, body`` for each distinct ``manifest_key`` that exists."""

    @abstractmethod
    def inspect(self, declared: DataFrame, scratch: Scratch | None = None) -> DataFrame:
        """Return ``object_key, actual_size, uploaded_at, actual_sha256`` for ``object_key, size_bytes`` rows.

        Each declared object that exists appears once; undeclared objects may also appear. An object
        that matches none of its declared sizes is not hashed and has a null digest.
        """

    @abstractmethod
    def with_bodies(self, files: DataFrame) -> DataFrame:
        """Add a ``body`` column with the full contents of the object at each row's ``object_key``."""

    def by_size(self, files: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        """Return the files to read whole, and one row per ``line`` of the remaining files (None if there are none).

        ``files`` must also have the ``size_bytes`` and ``multiline`` columns.
        """
        return files, None
