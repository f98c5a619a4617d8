"""Tests for atomic table writes in the folder and catalog warehouses."""

from __future__ import annotations

from uuid import uuid4

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter
from pyspark.sql.types import LongType, StringType, StructType

from quayside import (
    CatalogWarehouse,
    ConcurrentWrite,
    FolderWarehouse,
    IncompatibleSchema,
    LoadError,
)
from quayside.plans.drills import SimulatedCrash, FaultInjectingWarehouse
from quayside.scratch import Scratch
from quayside.session import create_local_df
from quayside.storage import Location
from tests.support.compare import assert_same_rows

BASE_SCHEMA = StructType().add("id", LongType())
EVOLVED_SCHEMA = StructType().add("id", LongType()).add("note", StringType())


@pytest.fixture
def name() -> str:
    return f"spark_catalog.tests_{uuid4().hex}.cases"


@pytest.fixture(params=["folders", "catalog"])
def any_warehouse(request, spark, warehouse):
    return warehouse if request.param == "folders" else CatalogWarehouse(spark)


def make_target_rows_df(spark, table_name: str, *ids: int):
    return create_local_df(
        spark,
        [(table_name, row_id) for row_id in ids],
        "target_table string, id bigint",
    )


def test_append_with_schema_evolution_and_rewrite(spark, any_warehouse, name):
    other_table = f"{name}_2"
    assert any_warehouse.schema(name) is None
    any_warehouse.append(
        make_target_rows_df(spark, name, 1, 2).union(
            make_target_rows_df(spark, other_table, 9)
        ),
        {name: BASE_SCHEMA, other_table: BASE_SCHEMA},
    )
    any_warehouse.append(
        make_target_rows_df(spark, name, 3).selectExpr("'x' AS note", "*"),
        {name: EVOLVED_SCHEMA},
    )
    assert_same_rows(
        any_warehouse.read(name).collect(), [(1, None), (2, None), (3, "x")]
    )

    any_warehouse.rewrite(
        [name, other_table, f"{name}_absent"], lambda df: df.filter("id IN (2, 3)")
    )
    assert_same_rows(
        any_warehouse.read_stacked([name, other_table], EVOLVED_SCHEMA).collect(),
        [(name, 2, None), (name, 3, "x")],
    )


def test_append_with_failed_task_adds_no_rows(spark, any_warehouse, name):
    any_warehouse.append(make_target_rows_df(spark, name, 1), {name: BASE_SCHEMA})
    failing_df = spark.range(0, 4, 1, 4).selectExpr(
        f"'{name}' AS target_table", "if(id < 3, id, raise_error('lost')) AS id"
    )
    with pytest.raises(PySparkException, match="lost"):
        any_warehouse.append(failing_df, {name: BASE_SCHEMA})
    assert_same_rows(any_warehouse.read(name).collect(), [(1,)])


@pytest.mark.parametrize(
    ("during", "rows"), [(True, [(1,)]), (False, [(1, None), (2, "x")])]
)
def test_interrupted_append_commits_rows_and_schema_atomically(
    spark, warehouse, name, during, rows
):
    warehouse.append(make_target_rows_df(spark, name, 1), {name: BASE_SCHEMA})
    evolved_df = make_target_rows_df(spark, name, 2).selectExpr("*", "'x' AS note")
    with pytest.raises(SimulatedCrash):
        FaultInjectingWarehouse(warehouse, during=during).append(
            evolved_df, {name: EVOLVED_SCHEMA}
        )
    assert_same_rows(
        FolderWarehouse(spark.newSession(), warehouse.root.uri).read(name).collect(),
        rows,
    )


def test_rewrite_fails_on_concurrent_append_without_data_loss(
    spark, warehouse, name, monkeypatch
):
    warehouse.append(make_target_rows_df(spark, name, 1), {name: BASE_SCHEMA})
    original_write = DataFrameWriter.parquet

    def write_with_concurrent_append(writer, path):
        original_write(writer, path)
        monkeypatch.undo()
        warehouse.append(make_target_rows_df(spark, name, 2), {name: BASE_SCHEMA})

    monkeypatch.setattr(DataFrameWriter, "parquet", write_with_concurrent_append)
    with pytest.raises(ConcurrentWrite):
        warehouse.rewrite([name], lambda df: df)
    assert_same_rows(warehouse.read(name).collect(), [(1,), (2,)])
    assert ["-replace-" in folder for folder in warehouse.unused_folders(name)] == [
        True
    ]


def test_create_if_absent_leaves_existing_catalog_table_unchanged(spark, name):
    warehouse = CatalogWarehouse(spark, properties={"layer": "bronze"})
    assert warehouse.create_if_absent(name, BASE_SCHEMA)
    assert not warehouse.create_if_absent(name, EVOLVED_SCHEMA)
    assert warehouse.schema(name) == BASE_SCHEMA
    assert spark.sql(f"SHOW TBLPROPERTIES {name} ('layer')").first().value == "bronze"


def test_managed_parquet_table_rejects_new_nested_field(spark, name):
    warehouse = CatalogWarehouse(spark)
    original_schema = StructType().add("inner", BASE_SCHEMA)
    spark.sql(f"CREATE NAMESPACE {name.rpartition('.')[0]}")
    spark.sql(f"CREATE TABLE {name} ({original_schema.toDDL()}) USING parquet")
    evolved_df = make_target_rows_df(spark, name, 1).selectExpr(
        "target_table", "struct(id, 'x' AS note) AS inner"
    )
    with pytest.raises(IncompatibleSchema, match="note"):
        warehouse.append(evolved_df, {name: StructType().add("inner", EVOLVED_SCHEMA)})
    assert warehouse.schema(name) == original_schema
    assert warehouse.read(name).isEmpty()


def test_swap_deletes_and_inserts_rows(spark, any_warehouse, name):
    for ids in [(1, 2), (3, 4)]:
        any_warehouse.append(
            make_target_rows_df(spark, name, *ids).coalesce(1), {name: BASE_SCHEMA}
        )
    any_warehouse.swap(
        name,
        make_target_rows_df(spark, name, 3, 9),
        make_target_rows_df(spark, name, 3).selectExpr("*", "'new' AS note"),
        EVOLVED_SCHEMA,
    )
    any_warehouse.swap(name, make_target_rows_df(spark, name, 4).select("id"))
    assert_same_rows(
        any_warehouse.read(name).collect(), [(1, None), (2, None), (3, "new")]
    )


def test_swap_rewrites_only_affected_data_files(spark, warehouse, name):
    def get_file_paths_by_id() -> dict:
        df = FolderWarehouse(spark, warehouse.root.uri).read(name)
        return dict(df.selectExpr("id", "input_file_name()").collect())

    warehouse.append(
        spark.range(0, 6, 1, 3).selectExpr(f"'{name}' AS target_table", "id"),
        {name: BASE_SCHEMA},
    )
    paths_before = get_file_paths_by_id()
    warehouse.swap(name, make_target_rows_df(spark, name, 2))
    assert {
        row_id for row_id, _ in get_file_paths_by_id().items() ^ paths_before.items()
    } == {2, 3}


def test_append_with_row_count_mismatch_is_not_committed(spark, warehouse, name):
    with pytest.raises(LoadError, match="expected 3 rows, wrote 2"):
        warehouse.append(
            make_target_rows_df(spark, name, 1, 2), {name: BASE_SCHEMA}, n_rows=3
        )
    assert warehouse.schema(name) is None


def test_schema_file_existence_is_checked_once_per_commit(
    spark, warehouse, name, monkeypatch
):
    for row_id in range(3):
        warehouse.append(make_target_rows_df(spark, name, row_id), {name: BASE_SCHEMA})
    checked_uris = []
    original_exists = Location.exists
    monkeypatch.setattr(
        Location,
        "exists",
        lambda location: checked_uris.append(location.uri) or original_exists(location),
    )
    reopened = FolderWarehouse(spark, warehouse.root.uri)
    reopened.append(
        reopened.read_stacked([name], reopened.schema(name)), {name: BASE_SCHEMA}
    )
    assert sum(uri.endswith("_schema.json") for uri in checked_uris) == 4


@pytest.mark.parametrize(
    "bad_name", ["a.b", "a.b.c.d", "a.b.1c", "a.b.c\n", "a.b./c", "a.b.c; SELECT 1"]
)
def test_invalid_table_names_are_rejected_before_use_in_paths_or_sql(
    any_warehouse, bad_name
):
    with pytest.raises(LoadError, match="BAD_TABLE_NAME"):
        any_warehouse.schema(bad_name)


def test_scratch_uses_checkpoint_dir_and_deletes_only_its_own_directory(spark):
    other_scratch = Scratch(spark)
    with Scratch(spark) as scratch:
        assert scratch.uri.startswith(spark.conf.get("spark.checkpoint.dir"))
        assert scratch.keep(spark.range(3)).count() == 3
    assert other_scratch.exists()
    assert not scratch.exists()
