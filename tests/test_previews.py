"""Tests for the queries that preview an initial load, and for the command that runs queries."""

from __future__ import annotations

import pytest

from quayside.queries import catalog
from tests.support.rules import RESERVED_COLUMNS, filter_valid_records
from tests.support.snapshots import FRESH
from tests.support.world import ReferenceModel


def test_created_tables_use_inferred_schema_and_are_dropped_after_query(spark, odd_dir):
    namespaces = spark.catalog.listDatabases()
    columns = (
        catalog.create_table_if_absent(spark, odd_dir).orderBy("position").collect()
    )
    assert spark.catalog.listDatabases() == namespaces

    expected_tables = {
        file.table
        for file in ReferenceModel(odd_dir).files()
        if filter_valid_records(file.records)
    }
    assert {column.target_table for column in columns} == expected_tables
    column_types = {
        column.column_name: column.data_type
        for column in columns
        if column.target_table == FRESH
    }
    assert list(column_types) == [
        "N",
        "b",
        "l",
        "lost",
        "n_2",
        "o",
        "s",
        "x",
        *RESERVED_COLUMNS,
    ]
    assert [column_types[name] for name in ("b", "l", "n_2")] == [
        "string",
        "array<struct<k:bigint>>",
        "double",
    ]
