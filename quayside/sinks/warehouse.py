"""The warehouse interface that jobs use to read and write tables."""

from __future__ import annotations

import re
from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.types import StructType

from quayside.errors import LoadError
from quayside.functions.keys import TABLE_NAME
from quayside.schemas import LINEAGE_SCHEMA
from quayside.session import run_concurrently


def split_table_name(name: str) -> list[str]:
    """Validate that a name is safe in paths and SQL, and split it into catalog, namespace and table."""
    if not re.fullmatch(TABLE_NAME, name):
        raise LoadError("BAD_TABLE_NAME", repr(name))
    return name.split(".")


def group_by_schema(
    tables: Mapping[str, StructType | None],
) -> list[tuple[StructType, list[str]]]:
    """Group table names by schema, so that each group can be written by a single job."""
    groups = defaultdict(list)
    for name, schema in tables.items():
        if schema is not None:
            groups[schema.json()].append(name)
    return [(tables[names[0]], names) for names in groups.values()]


def replace_rows_by_key(
    existing: DataFrame, keys: DataFrame, rows: DataFrame | None
) -> DataFrame:
    unmatched = existing.join(keys, keys.columns, "left_anti")
    return unmatched if rows is None else unmatched.unionByName(rows)


@contextmanager
def counted(rows: DataFrame, expected: int | None) -> Iterator[DataFrame]:
    """Observe the row count while the block writes ``rows``, and raise on exit if it differs from ``expected``."""
    if expected is None:
        yield rows
        return
    observation = Observation()
    yield rows.observe(observation, count("*").alias("n_rows"))
    if (n_written := observation.get["n_rows"]) != expected:
        raise LoadError(
            "ROW_COUNT_MISMATCH", f"expected {expected} rows, wrote {n_written}"
        )


class Warehouse(ABC):
    """Storage for tables named ``catalog.namespace.table``. Assumes one writer per table at a time.

    Rows are passed as *stacked* DataFrames: a ``target_table`` column identifies each row's table,
    so one Spark job can process many tables.
    """

    spark: SparkSession
    tables_at_once = 8

    @abstractmethod
    def schema(self, name: str) -> StructType | None:
        """Return the table's schema, or None if the table does not exist."""

    @abstractmethod
    def read_stacked(self, names: Iterable[str], schema: StructType) -> DataFrame:
        """Read the tables as stacked rows with ``schema``. Missing tables are skipped; missing columns are null."""

    @abstractmethod
    def append(
        self,
        rows: DataFrame,
        tables: Mapping[str, StructType],
        n_rows: int | None = None,
    ) -> None:
        """Append stacked rows to ``tables``, creating each table or evolving it to the given schema.

        Raises if the written row count differs from ``n_rows``, where possible before the rows become visible.
        """

    @abstractmethod
    def replace(
        self,
        rows: DataFrame,
        tables: Mapping[str, StructType],
        sort_by: Sequence[str] = (),
    ) -> None:
        """Overwrite ``tables`` with stacked rows, which may be read from those same tables."""

    def swap(
        self,
        name: str,
        keys: DataFrame,
        rows: DataFrame | None = None,
        schema: StructType | None = None,
    ) -> None:
        """Atomically delete the rows that match ``keys`` on all of its columns and insert stacked ``rows``."""
        schema = schema or self.schema(name)
        self.replace(
            replace_rows_by_key(self.read_stacked([name], schema), keys, rows),
            {name: schema},
        )

    def read(self, name: str) -> DataFrame:
        schema = self.schema(name)
        if schema is None:
            raise LookupError(f"there is no table {name}")
        return self.read_stacked([name], schema).drop("target_table")

    def overwrite(self, name: str, rows: DataFrame) -> None:
        """Overwrite a single table with ``rows``."""
        self.replace(
            rows.withColumn("target_table", lit(name)), {name: rows.schema.toNullable()}
        )

    def lineage(self, names: Iterable[str]) -> DataFrame:
        """Read only the tables' lineage columns, which record their load state."""
        return self.read_stacked(names, LINEAGE_SCHEMA)

    def rewrite(
        self,
        names: Iterable[str],
        transform: Callable[[DataFrame], DataFrame],
        sort_by: Sequence[str] = (),
    ) -> None:
        """Overwrite the tables with ``transform(rows)``, using one job per distinct schema."""
        for schema, group_names in group_by_schema(
            {name: self.schema(name) for name in names}
        ):
            self.replace(
                transform(self.read_stacked(group_names, schema)),
                dict.fromkeys(group_names, schema),
                sort_by,
            )

    def for_each_table[T](
        self, names: Iterable[str], job: Callable[[str], T]
    ) -> list[T]:
        """Run one job per table concurrently, so that small tables do not leave the cluster idle."""
        return run_concurrently(self.spark, job, names, self.tables_at_once)
