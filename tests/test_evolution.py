"""Tests for schema evolution."""

from __future__ import annotations

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    LongType,
    NullType,
    StringType,
    StructField,
    StructType,
)

from quayside import IncompatibleSchema
from quayside.operators.evolution import evolve, payload_schema
from quayside.schemas import LOADER_COLUMNS, json_name
from quayside.sinks.catalog import added_columns


@pytest.fixture
def ddl(spark):
    return StructType.fromDDL


@pytest.mark.parametrize(
    ("stored", "batch", "grown"),
    [
        ("a bigint", "b void, c array<void>", "a:bigint,b:string,c:array<string>"),
        ("a double, b string", "a bigint, b array<bigint>", "a:double,b:string"),
        (
            "a array<struct<x: bigint>>",
            "a array<struct<y: string>>",
            "a:array<struct<x:bigint,y:string>>",
        ),
        ("a bigint", "a double", "a:bigint,a_text:string"),
        (
            "a struct<x: bigint>",
            "a struct<x: string, y: double>",
            "a:struct<x:bigint,y:double>,a_text:string",
        ),
        (
            "a bigint, a_text string",
            "a string",
            "a:bigint,a_text:string,a_text_2:string",
        ),
        (
            "a bigint",
            "A string, _BATCH_ID string, _batch_id bigint",
            "a:bigint,A_2:string,_BATCH_ID_2:string",
        ),
    ],
)
def test_evolve_merges_batch_schema_into_table_schema(ddl, stored, batch, grown):
    schema = evolve(ddl(stored), ddl(batch))
    assert payload_schema(schema).simpleString() == f"struct<{grown}>"
    assert schema[-len(LOADER_COLUMNS) :] == LOADER_COLUMNS


def test_strict_mode_reports_all_type_conflicts(ddl):
    table_schema = ddl("a bigint, b string, c double, d string, e boolean")
    with pytest.raises(IncompatibleSchema) as exc_info:
        evolve(
            table_schema,
            ddl("a double, b array<string>, c bigint, d boolean, e void"),
            strict=True,
        )
    assert exc_info.value.fields == ["a", "b"]


def test_added_nested_columns_use_alter_table_syntax(ddl):
    current = ddl("a array<struct<x: int>>")
    target = ddl("a array<struct<x: int, `y.z`: int>>, b string")
    assert list(added_columns(current, target)) == ["`a`.element.`y.z` INT", "b STRING"]


def _struct_types(field_types):
    fields = st.dictionaries(
        st.sampled_from(["a", "A", "a_2", "a_text", "", "target_table"]),
        field_types,
        max_size=3,
    )
    return fields.map(
        lambda types_by_name: StructType(
            [StructField(*field) for field in types_by_name.items()]
        )
    )


_LEAF_TYPES = st.sampled_from([NullType(), LongType(), DoubleType(), StringType()])
_BATCH_SCHEMAS = _struct_types(
    st.recursive(
        _LEAF_TYPES,
        lambda inner: inner.map(ArrayType) | _struct_types(inner),
        max_leaves=4,
    )
)


@given(st.lists(_BATCH_SCHEMAS, max_size=5))
def test_evolution_is_idempotent_and_only_adds_distinct_columns(batch_schemas):
    current = StructType()
    for batch_schema in batch_schemas:
        evolved = evolve(current, batch_schema)
        json_names = [json_name(column) for column in payload_schema(evolved)]
        assert (
            payload_schema(evolved).names[: len(payload_schema(current))]
            == payload_schema(current).names
        )
        assert (
            len({name.lower() for name in ["target_table", "", *evolved.names]})
            == len(evolved) + 2
        )
        assert all(json_names.count(name) in (1, 2) for name in batch_schema.names)
        assert evolve(evolved, batch_schema) == evolved
        current = evolved
