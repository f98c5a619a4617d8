"""Folder-based Parquet tables, for clusters without a transactional table format.

::

    <root>/<catalog>/<namespace>/<table>/<number>-append-<id>/part-*.parquet
                                                             /_schema.json

Every write goes to a new folder, with ``_schema.json`` as its commit marker. An interrupted write
therefore leaves the data and schema unchanged, even on object stores. A ``replace`` folder supersedes
all earlier folders, and a ``swap`` folder supersedes the data files listed in its ``_superseded.txt``.
Superseded files stay in place for readers that still use them.

Concurrency control is optimistic, with no locks. A write aborts if it finds that its table has changed
just before it commits, which keeps a compaction from superseding a load that finished in the meantime.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import cached_property
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, lit, substring_index
from pyspark.sql.types import StructType

from quayside.errors import ConcurrentWrite
from quayside.functions.keys import TABLE_NAME
from quayside.operators.feeds import table_names
from quayside.schemas import with_target_table
from quayside.session import create_local_df
from quayside.sinks.warehouse import (
    Warehouse,
    counted,
    split_table_name,
    replace_rows_by_key,
)
from quayside.storage import Location, ManagedFolder

_SCHEMA_FILE = "_schema.json"
_SUPERSEDED_FILE = "_superseded.txt"
_APPEND = "append"
_REPLACE = "replace"
_SWAP = "swap"


class FolderWarehouse(Warehouse):
    """Stores tables as Parquet folders under ``root``.

    ``adopted_df`` holds previously loaded rows that are stored elsewhere, tagged with ``target_table``.
    They form the initial contents of their tables; the source is never copied or modified.
    """

    def __init__(
        self, spark: SparkSession, root: str, adopted_df: DataFrame | None = None
    ) -> None:
        self.spark = spark
        self.root = Location(spark, root)
        self.adopted = adopted_df
        self._superseded_by: dict[str, list[str]] = {}

    @cached_property
    def adopted_tables(self) -> list[str]:
        return [] if self.adopted is None else table_names(self.adopted)

    def without_adopted(self) -> FolderWarehouse:
        """Return a view of this warehouse that excludes the adopted rows."""
        return FolderWarehouse(self.spark, self.root.uri)

    def written_tables(self) -> list[str]:
        """Return the sorted names of the tables with committed writes in this warehouse."""
        paths = [[]]
        for _ in ("catalog", "namespace", "table"):
            paths = [
                [*path, child]
                for path in paths
                for child in (self.root / "/".join(path)).child_names()
            ]
        names = (".".join(path) for path in paths)
        return [
            name
            for name in names
            if re.fullmatch(TABLE_NAME, name) and any(self._writes(name))
        ]

    def schema(self, name: str) -> StructType | None:
        for _, latest_folder in self._writes(name):
            return StructType.fromJson(
                json.loads((latest_folder / _SCHEMA_FILE).read_text())
            )
        return (
            self.adopted.drop("target_table").schema
            if name in self.adopted_tables
            else None
        )

    def read_stacked(self, names: Iterable[str], schema: StructType) -> DataFrame:
        written_df, adopted_df = self._read(names, schema)
        return written_df if adopted_df is None else written_df.union(adopted_df)

    def append(
        self, df: DataFrame, tables: Mapping[str, StructType], n_rows: int | None = None
    ) -> None:
        self._write(df, tables, _APPEND, n_rows=n_rows)

    def replace(
        self,
        df: DataFrame,
        tables: Mapping[str, StructType],
        sort_by: Sequence[str] = (),
    ) -> None:
        self._write(df, tables, _REPLACE, sort_by)

    def swap(
        self,
        name: str,
        keys_df: DataFrame,
        df: DataFrame | None = None,
        schema: StructType | None = None,
    ) -> None:
        """Rewrite only the data files that contain a key in ``keys_df``. The adopted rows count as one file."""
        schema = schema or self.schema(name)
        written_df, adopted_df = self._read([name], schema)
        affected_df, superseded = written_df.limit(0), []
        if any(self._writes(name)):
            file_keys_df = written_df.select(
                *keys_df.columns, _data_file(written_df).alias("_data_file")
            )
            matched_files_df = (
                file_keys_df.join(keys_df, keys_df.columns, "left_semi")
                .select("_data_file")
                .distinct()
            )
            superseded = [file for (file,) in matched_files_df.collect()]
            affected_df = written_df.filter(_is_in_data_files(written_df, superseded))
        if (
            adopted_df is not None
            and not adopted_df.join(keys_df, keys_df.columns, "left_semi").isEmpty()
        ):
            affected_df = affected_df.union(adopted_df)
            superseded = [*superseded, name]
        self._write(
            replace_rows_by_key(affected_df, keys_df, df),
            {name: schema},
            _SWAP,
            superseded=superseded,
        )

    def publish(self, folder: Location, schema: StructType) -> None:
        """Commit a written folder to its table by writing its schema file."""
        (folder / _SCHEMA_FILE).write_text(schema.json())

    def unused_folders(self, name: str) -> list[str]:
        """List the folders of replaced and uncommitted writes, which can be removed while no job uses the table."""
        table_folder = self._table(name)
        active_uris = {folder.uri for _, folder in self._writes(name)}
        return [
            uri
            for child in table_folder.child_names()
            if (uri := (table_folder / child).uri) not in active_uris
        ]

    def _table(self, name: str) -> Location:
        return self.root / "/".join(split_table_name(name))

    def _writes(self, name: str) -> Iterator[tuple[str, Location]]:
        """Yield the mode and folder of each write in the table's current snapshot, newest first.

        Committed folders are immutable, so their metadata is read once and cached on this instance.
        """
        table_folder = self._table(name)
        for child in reversed(table_folder.child_names()):
            folder = table_folder / child
            mode = child.partition("-")[2].partition("-")[0]
            if (
                folder.uri not in self._superseded_by
                and (folder / _SCHEMA_FILE).exists()
            ):
                self._superseded_by[folder.uri] = (
                    (folder / _SUPERSEDED_FILE).read_text().split()
                    if mode == _SWAP
                    else []
                )
            if folder.uri in self._superseded_by:
                yield mode, folder
                if mode == _REPLACE:
                    return

    def _read(
        self, names: Iterable[str], schema: StructType
    ) -> tuple[DataFrame, DataFrame | None]:
        """Return the tables' current rows as a pair: rows written to this warehouse, and adopted rows."""
        schema = with_target_table(schema)
        folders = []
        superseded = set()
        replaced_tables = set()
        for name in (names := list(names)):
            for mode, folder in self._writes(name):
                folders.append(folder.uri)
                superseded.update(self._superseded_by[folder.uri])
                replaced_tables.update([name] if mode == _REPLACE else [])
        written_df = (
            self.spark.read.schema(schema).parquet(*folders)
            if folders
            else create_local_df(self.spark, [], schema)
        )
        if superseded:
            written_df = written_df.filter(~_is_in_data_files(written_df, superseded))
        if self.adopted is None:
            return written_df, None
        intact_tables = sorted(set(names) - replaced_tables - superseded)
        return written_df, self.adopted.filter(
            col("target_table").isin(intact_tables)
        ).to(schema)

    def _next_folder(self, name: str, mode: str) -> Location:
        table_folder = self._table(name)
        table_folder.make_folder()
        versions = [folder.split("-")[0] for folder in table_folder.child_names()]
        latest_version = max(
            (int(version) for version in versions if version.isdigit()), default=0
        )
        return table_folder / f"{latest_version + 1:09d}-{mode}-{uuid4().hex}"

    def _write(
        self,
        df: DataFrame,
        tables: Mapping[str, StructType],
        mode: str,
        sort_by: Sequence[str] = (),
        *,
        n_rows: int | None = None,
        superseded: Sequence[str] = (),
    ) -> None:
        base_snapshots = {name: list(self._writes(name)) for name in tables}
        folders = {name: self._next_folder(name, mode) for name in tables}
        with counted(df, n_rows) as df:
            if len(folders) == 1:
                (folder,) = folders.values()
                (df.sortWithinPartitions(*sort_by) if sort_by else df).write.parquet(
                    folder.uri
                )
            elif folders:
                self._write_in_one_job(df, folders, sort_by)
        for name, folder in folders.items():
            if list(self._writes(name)) != base_snapshots[name]:
                raise ConcurrentWrite(name)
            if mode == _SWAP:
                (folder / _SUPERSEDED_FILE).write_text("\n".join(superseded))
            if mode == _REPLACE or folder.exists():
                self.publish(folder, tables[name])

    def _write_in_one_job(
        self, df: DataFrame, folders: Mapping[str, Location], sort_by: Sequence[str]
    ) -> None:
        index_col = f"table_{uuid4().hex}"
        indexed_df = df.withColumn(
            index_col, array_position(lit(list(folders)), col("target_table"))
        )
        with ManagedFolder(self.root / f".incoming-{uuid4().hex}") as staging:
            indexed_df.sortWithinPartitions(index_col, *sort_by).write.mode(
                "append"
            ).partitionBy(index_col).parquet(staging.uri)
            for index, folder in enumerate(folders.values(), start=1):
                if (partition_folder := staging / f"{index_col}={index}").exists():
                    partition_folder.move_to(folder)


def _data_file(df: DataFrame) -> Column:
    """Return the parent folder and name of the data file that each row was read from."""
    return substring_index(df.metadataColumn("_metadata")["file_path"], "/", -2)


def _is_in_data_files(df: DataFrame, data_files: Iterable[str]) -> Column:
    """Match rows read from ``data_files``. Spark uses this predicate to prune files without opening them."""
    return _data_file(df).isin(sorted(data_files))
