"""Tests for parsing file bytes into records. The files and their corruption are synthetic."""

from __future__ import annotations

import json
import random

import pytest

from quayside.operators.evolution import evolve, payload_schema
from quayside.operators.inference import infer_schemas, leaves
from quayside.operators.records import (
    validate_file_records,
    read_records,
    split_files,
    parse_records,
)
from quayside.operators.values import count_values
from quayside.schemas import CORE_FIELDS
from quayside.session import create_local_df
from quayside.sinks.json_lines import DailyBundles
from tests.support.compare import assert_same_rows
from tests.support.damage import corrupt_body
from tests.support.rules import CORE_COLUMNS, as_row, read_file

JSON_VALUES = [
    None,
    True,
    7,
    -2.5,
    3.0,
    2**63,
    "",
    "12",
    'é"\\\n{',
    [],
    ["a", None, 1],
    [[{}]],
    {},
]
JSON_VALUES += [{"district": value, "ward": value} for value in JSON_VALUES]


def make_files_df(spark, bodies: list[bytes], multiline: bool):
    rows = [(f"{i}.json", body, multiline) for i, body in enumerate(bodies)]
    return create_local_df(
        spark, rows, "object_key string, body binary, multiline boolean"
    )


def generate_random_body(rng: random.Random) -> bytes:
    def make_record() -> dict:
        return {name: rng.choice(JSON_VALUES) for name in rng.sample(CORE_COLUMNS, 4)}

    lines = [
        json.dumps(rng.choice([make_record(), [make_record(), make_record()]]))
        for _ in range(3)
    ]
    return rng.choice(["\n", "\r\n", "\r", "\n \n"]).join(lines).encode()


@pytest.mark.parametrize("multiline", [False, True])
def test_parses_every_json_type_in_every_core_field(spark, multiline):
    rng = random.Random(1)
    bodies = [generate_random_body(rng) for _ in range(500)]
    parsed_df = parse_records(
        read_records(make_files_df(spark, bodies, multiline)), CORE_FIELDS, keep=[]
    )
    expected_rows = [
        as_row(record)
        for body in bodies
        for record in read_file("a.json", body, multiline)
    ]
    assert [row.asDict(recursive=True) for row in parsed_df.collect()] == expected_rows


@pytest.mark.parametrize("multiline", [False, True])
def test_records_are_marked_corrupt_exactly_when_json_is_invalid(spark, multiline):
    rng = random.Random(2)
    bodies = [corrupt_body(generate_random_body(rng), rng) for _ in range(5000)]
    files_df = make_files_df(spark, bodies, multiline)
    df = parse_records(read_records(files_df), CORE_FIELDS, keep=["object_key"]).select(
        "object_key", "_corrupt_record"
    )
    expected_rows = [
        (f"{i}.json", as_row(record)["_corrupt_record"])
        for i, body in enumerate(bodies)
        for record in read_file("a.json", body, multiline)
    ]
    assert_same_rows(df.collect(), expected_rows)
    corrupt_df = validate_file_records(files_df).selectExpr(
        "object_key", "explode(corrupt)"
    )
    assert_same_rows(
        corrupt_df.collect(),
        [(key, text) for key, text in expected_rows if text is not None],
    )


def test_schema_and_rows_match_native_json_reader(spark, tmp_path):
    lines = [
        '{"big": 1, "list": [], "mixed": 1, "nested": {"a": [{"x": 1}]}, "never": null, "number": 1, "whole": 2.0}',
        '{"flag": true, "mixed": {"z": 1, "a": 2}, "nested": {"a": [{"y": "2025-01-01"}]}, "number": 0.5}',
        '[{"big": 12345678901234567890123456789012345678}, {"mixed": "x"}]',
    ]
    (tmp_path / "a.json").write_text("\n".join(lines))
    native_df = spark.read.option("mode", "FAILFAST").json(str(tmp_path))

    files_df = make_files_df(spark, [line.encode() for line in lines], multiline=False)
    (inferred_schema,) = infer_schemas(split_files(files_df), ["multiline"]).values()
    parsed_df = parse_records(
        read_records(files_df),
        payload_schema(evolve(CORE_FIELDS[:0], inferred_schema)),
        keep=[],
    )
    parsed_df = parsed_df.filter("_corrupt_record IS NULL").drop("_corrupt_record")
    assert parsed_df.schema == native_df.schema
    assert_same_rows(
        parsed_df.collect(),
        native_df.replace('{"z": 1, "a": 2}', '{"z":1,"a":2}').collect(),
    )


def test_large_files_are_not_truncated(spark):
    records = [
        {"record_id": i, "amount": 1.0, "title": '\\"' * 50} for i in range(20_000)
    ]
    records.append({"record_id": -1, "title": "x" * 3_000_000, "last": True})
    files_df = make_files_df(
        spark, [json.dumps(records, indent=1).encode()], multiline=True
    )
    (schema,) = infer_schemas(split_files(files_df), ["multiline"]).values()
    assert (
        schema.simpleString()
        == "struct<amount:double,last:boolean,record_id:bigint,title:string>"
    )
    totals_df = parse_records(read_records(files_df), schema, keep=[]).selectExpr(
        "count(*)", "max(length(title))"
    )
    assert tuple(totals_df.first()) == (20_001, 3_000_000)


def test_duplicate_key_uses_last_value_even_on_type_mismatch(spark):
    bodies = [
        b'{"record_id": 1, "record_id": "x", "place": {"ward": 2, "ward": [], "district": "d"}, "amount": 1e2}',
        b'{"record_id": "x", "record_id": 3, "place": {"ward": 2}, "place": "{}", "amount": "5"} trailing "',
    ]
    parsed_df = parse_records(
        read_records(make_files_df(spark, bodies, multiline=False)),
        CORE_FIELDS,
        keep=[],
    )
    assert_same_rows(
        parsed_df.select("record_id", "place", "amount").collect(),
        [(None, ("d", None), 100.0), (3, None, None)],
    )


def test_large_numbers_preserve_precision(spark):
    decimal = "12345678901234567890.123"
    big_int = "1" + "0" * 38
    record = f'{{"status": {decimal}, "topics": [1e400, {{"a$": [-{decimal}, "$\\"1"]}}], "amount": {decimal}, "n": {big_int}}}'
    files_df = make_files_df(
        spark, [record.encode(), f"[{record}]".encode()], multiline=False
    )
    df = parse_records(read_records(files_df), CORE_FIELDS, keep=[]).select(
        "status", "topics", "amount"
    )
    assert (
        list(map(tuple, df.collect()))
        == [(decimal, ["1e400", f'{{"a$":[-{decimal},"$\\"1"]}}'], float(decimal))] * 2
    )
    (schema,) = infer_schemas(split_files(files_df), ["multiline"]).values()
    assert dict(leaves(schema)) == {
        "status": "double",
        "topics[]": "string",
        "amount": "double",
        "n": "decimal",
    }


def test_bundles_preserve_numbers_duplicate_keys_and_long_strings(spark, tmp_path):
    payloads = [
        '"amount":5,"amount":"x"',
        '"a":12345678901234567890.123,"b":[1e400,"é"],"c":null',
        f'"t":"{"x" * 21_000_000}"',
    ]
    bodies = [
        f"{{{payload}{suffix}}}".encode()
        for payload in payloads
        for suffix in ("", ', "_batch_id": 1')
    ]
    metadata = [
        "'a.b.c' AS target_table",
        "'uri' AS _source_file",
        "timestamp'2025-01-01 12:00:00Z' AS last_modified",
    ]
    bundles = DailyBundles(spark, str(tmp_path / "bundles"))
    bundles.write(
        make_files_df(spark, bodies, multiline=False).selectExpr("*", *metadata)
    )
    lines = [row.value for row in spark.read.text(bundles.folder).collect()]
    assert sorted(lines) == sorted(
        f'{{"_source_file":"uri",{payload}}}' for payload in payloads * 2
    )
    assert bundles.totals().first()[2:] == (1, 6, 0, None)


def test_values_are_counted_at_any_depth(spark):
    records_df = create_local_df(
        spark,
        [(1, '{"a": 1, "a": ' + '[{"b": ' * 5 + "2.0" + "}]" * 5 + "}")] * 2,
        "file int, record string",
    )
    counts = {
        row.field_path: (row.kind, row.n_values)
        for row in count_values(records_df, ["file"]).collect()
    }
    assert len(counts) == 11
    assert (counts["a"], counts["a" + "[].b" * 5]) == (("array", 2), ("fraction", 2))


@pytest.mark.parametrize("escaped", [".01", r"\u002e01", r".\u00301"])
def test_inference_preserves_field_names_resembling_decimals_or_types(spark, escaped):
    body = f'{{"v1.0": 2.0, "v{escaped}": 0.00, "DECIMAL(2,1) `>": [1e3], "": {{"a": {"9" * 38}}}}}'.encode()
    (schema,) = infer_schemas(
        split_files(make_files_df(spark, [body], multiline=False)), ["multiline"]
    ).values()
    assert dict(leaves(schema)) == {
        "v1.0": "double",
        "v.01": "double",
        "DECIMAL(2,1) `>[]": "double",
        ".a": "decimal",
    }
    assert schema[""].dataType.simpleString() == "struct<a:decimal(38,0)>"
