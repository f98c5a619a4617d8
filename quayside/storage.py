"""Folder and marker-file operations on any file system that Spark can write to."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A file or folder, accessed using the session's Hadoop configuration."""

    spark: SparkSession
    uri: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.uri.rstrip('/')}/{name}")

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)

    @cached_property
    def _file_system(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def qualified_uri(self) -> str:
        """Return the fully qualified URI, in the format used by Spark's file sources."""
        return self._file_system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def child_names(self) -> list[str]:
        """Return the sorted names of this folder's direct children, or an empty list if it does not exist."""
        if not self.exists():
            return []
        # Join the paths in the JVM to fetch them all in a single Py4J call.
        jvm = self.spark._jvm
        paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._file_system.listStatus(self._path)
        )
        listing = getattr(jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
        return sorted(path.rpartition("/")[2] for path in listing.split("\0") if path)

    def make_folder(self) -> None:
        self._file_system.mkdirs(self._path)

    def move_to(self, target: Location) -> None:
        if not self._file_system.rename(self._path, target._path):
            raise OSError(f"cannot move {self.uri} to {target.uri}")

    def read_text(self) -> str:
        stream = self._file_system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create this file atomically, so readers never see a partial write."""
        temp_file = Location(self.spark, f"{self.uri}.draft")
        stream = self._file_system.create(temp_file._path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        temp_file.move_to(self)


class ManagedFolder(Location):
    """A temporary folder created by this run. The library never deletes any other kind of folder."""

    def __init__(self, location: Location) -> None:
        super().__init__(location.spark, location.uri)
        if self.exists():
            raise FileExistsError(self.uri)
        self.make_folder()
        self._file_system.deleteOnExit(self._path)

    def remove(self) -> None:
        """Remove the folder now instead of when the application ends."""
        self._file_system.delete(self._path, True)
        self._file_system.cancelDeleteOnExit(self._path)

    def __enter__(self):
        return self

    def __exit__(self, *exc_info) -> None:
        self.remove()
