"""Warehouse backed by a Spark catalog, so that its tables can be queried with SQL."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import reduce
from threading import Lock
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import ArrayType, DataType, StructType

from quayside.errors import IncompatibleSchema
from quayside.functions.columns import quoted
from quayside.schemas import with_target_table
from quayside.scratch import Scratch
from quayside.session import settings, create_local_df
from quayside.sinks.warehouse import Warehouse, counted, split_table_name
from quayside.storage import Location, ManagedFolder

# Plain file formats, which have no table-level schema metadata of their own.
_PLAIN_FORMATS = ("parquet", "orc")
_SCHEMAS_FOLDER = ".schemas"


class CatalogWarehouse(Warehouse):
    """Stores tables in the ``provider`` format, in the catalog given by the first part of each table name.

    Transactional formats such as Iceberg make each write atomic. For plain file formats, an append is
    written to a staging folder, which is renamed into the table once the row count has been checked.
    This is atomic wherever renames are, such as on HDFS but not on S3.

    Plain-format tables are external tables at ``<root>/<namespace>.db/<table>``, with their schemas saved
    alongside. A session with a non-persistent catalog, such as the default one, can therefore re-register
    them with all their data. ``root`` defaults to ``spark.sql.warehouse.dir``.
    """

    def __init__(
        self,
        spark: SparkSession,
        provider: str = "parquet",
        properties: Mapping[str, str] | None = None,
        root: str | None = None,
    ) -> None:
        self.spark = spark
        self.provider = provider
        self.properties = dict(properties or {})
        self.root = Location(spark, root or spark.conf.get("spark.sql.warehouse.dir"))
        self._settings_lock = Lock()

    def schema(self, name: str) -> StructType | None:
        split_table_name(name)
        if not self.spark.catalog.tableExists(name):
            if (saved_schema := self._saved_schema(name)) is None:
                return None
            self._declare(name, saved_schema)
        return self.spark.table(name).schema

    def read_stacked(self, names: Iterable[str], schema: StructType) -> DataFrame:
        table_dfs = [
            self.spark.table(name)
            .withColumn("target_table", lit(name))
            .to(with_target_table(schema))
            for name in names
            if self.schema(name) is not None
        ]
        return reduce(
            DataFrame.union,
            table_dfs,
            create_local_df(self.spark, [], with_target_table(schema)),
        )

    def create_if_absent(self, name: str, schema: StructType) -> bool:
        """Create the namespace and an empty table if missing. Return whether the table was created."""
        if self.schema(name) is not None:
            return False
        self._save_schema(name, schema)
        self._declare(name, schema)
        return True

    def append(
        self, df: DataFrame, tables: Mapping[str, StructType], n_rows: int | None = None
    ) -> None:
        for name, schema in tables.items():
            if self.provider in _PLAIN_FORMATS and (
                self.schema(name) is None or self._is_own_folder(name)
            ):
                self._append_folder(df, name, schema, n_rows)
                continue
            with counted(df, n_rows) as observed_df:
                self._fit(observed_df, name, schema).write.insertInto(name)

    def replace(
        self,
        df: DataFrame,
        tables: Mapping[str, StructType],
        sort_by: Sequence[str] = (),
    ) -> None:
        # Not every format can overwrite a table while it is being read.
        with Scratch(self.spark) as scratch:
            df = scratch.keep(df, partition_by=["target_table"])
            for name, schema in tables.items():
                aligned_df = self._fit(df, name, schema)
                (
                    aligned_df.sortWithinPartitions(*sort_by) if sort_by else aligned_df
                ).write.insertInto(name, overwrite=True)

    def _append_folder(
        self, df: DataFrame, name: str, schema: StructType, n_rows: int | None
    ) -> None:
        """Append via a staging folder, creating or evolving the table only after all new rows are written."""
        folder_name = f"append-{uuid4().hex}"
        with ManagedFolder(self._folder(name, f".{folder_name}")) as staging:
            with counted(df, n_rows) as observed_df:
                observed_df.filter(col("target_table") == name).to(schema).write.save(
                    (staging / folder_name).uri, self.provider
                )
            self._provide_columns(name, schema)
            (staging / folder_name).move_to(self._folder(name) / folder_name)
        self.spark.catalog.refreshTable(name)

    def _fit(self, df: DataFrame, name: str, schema: StructType) -> DataFrame:
        """Ensure the table has every column of ``schema``, and return its rows from ``df`` in table column order."""
        self._provide_columns(name, schema)
        return df.filter(col("target_table") == name).to(self.schema(name))

    def _provide_columns(self, name: str, schema: StructType) -> None:
        if not self.create_if_absent(name, schema) and (
            new_columns := list(added_columns(self.schema(name), schema))
        ):
            self._widen(name, schema, new_columns)

    def _is_own_folder(self, name: str) -> bool:
        """Return whether an existing table is an external table that this class registered under its root."""
        return (
            self._saved_schema(name) is not None
            and self.spark.catalog.getTable(name).tableType == "EXTERNAL"
        )

    def _widen(self, name: str, schema: StructType, new_columns: Sequence[str]) -> None:
        if self._is_own_folder(name):
            current_schema = self.schema(name)
            self._save_schema(name, schema)
            if len(new_columns) > len(set(schema.names) - set(current_schema.names)):
                # Plain formats cannot add nested fields in place. Dropping an external table preserves its files.
                self._run(f"DROP TABLE {name}")
                self._declare(name, schema)
                return
        try:
            self._run(f"ALTER TABLE {name} ADD COLUMNS ({', '.join(new_columns)})")
        except AnalysisException as error:
            if error.getCondition() != "UNSUPPORTED_FEATURE.TABLE_OPERATION":
                raise
            raise IncompatibleSchema(new_columns) from error

    def _declare(self, name: str, schema: StructType) -> None:
        catalog, namespace, _ = split_table_name(name)
        namespace_ddl = f"CREATE NAMESPACE IF NOT EXISTS `{catalog}`.`{namespace}`"
        clauses = [f"USING {self.provider}"]
        if self.provider in _PLAIN_FORMATS:
            # Dropping a namespace deletes its location, so keep that separate from the table data.
            namespace_ddl += f" LOCATION {json.dumps((self.root / f'{namespace.lower()}.managed').qualified_uri())}"
            clauses.append("OPTIONS (recursiveFileLookup true)")
            clauses.append(f"LOCATION {json.dumps(self._folder(name).qualified_uri())}")
        self._run(namespace_ddl)
        if properties := ", ".join(
            f"{quoted(key)} = {json.dumps(value)}"
            for key, value in self.properties.items()
        ):
            clauses.append(f"TBLPROPERTIES ({properties})")
        self._run(
            f"CREATE TABLE IF NOT EXISTS {name} ({schema.toDDL()}) {' '.join(clauses)}"
        )

    def _folder(self, name: str, suffix: str = "") -> Location:
        _, namespace, table = split_table_name(name.lower())
        return self.root / f"{namespace}.db/{table}{suffix}"

    def _saved_schema(self, name: str) -> StructType | None:
        folder = self._folder(name, _SCHEMAS_FOLDER)
        versions = [
            version for version in folder.child_names() if version.endswith(".json")
        ]
        if not versions or not self._folder(name).exists():
            return None
        return StructType.fromJson(json.loads((folder / versions[-1]).read_text()))

    def _save_schema(self, name: str, schema: StructType) -> None:
        if self.provider in _PLAIN_FORMATS:
            self._folder(name).make_folder()
            folder = self._folder(name, _SCHEMAS_FOLDER)
            (folder / f"{len(folder.child_names()):09d}.json").write_text(schema.json())

    def _run(self, statement: str) -> None:
        # Column names are untrusted input: disable substitution so that ${env:NAME} in one is not expanded.
        with self._settings_lock, settings(
            self.spark, {"spark.sql.variable.substitute": "false"}
        ):
            self.spark.sql(statement)


def added_columns(current: DataType, target: DataType, path: str = "") -> Iterator[str]:
    """Yield the ``ADD COLUMNS`` entries that evolve ``current`` into ``target``, including nested fields."""
    if isinstance(target, ArrayType):
        yield from added_columns(
            current.elementType, target.elementType, f"{path}element."
        )
    elif isinstance(target, StructType):
        for field in target:
            if field.name in current.names:
                yield from added_columns(
                    current[field.name].dataType,
                    field.dataType,
                    f"{path}{quoted(field.name)}.",
                )
            else:
                yield path + StructType([field]).toDDL()
