"""Schema inference for many batches in one aggregation.

A batch's *shape* is its merged schema as a string, in the notation of Spark's ``VARIANT`` type.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from itertools import takewhile

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import arrow_udf, count, count_if, expr
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    LongType,
    NullType,
    StringType,
    StructField,
    StructType,
)

from quayside.functions.columns import with_column_evaluated_once
from quayside.functions.json_outline import MAX_DIGITS, reduce_json
from quayside.functions.json_text import first_non_whitespace_char
from quayside.operators.records import IS_VALID_RECORD, explode_records
from quayside.schemas import HUGE_INTEGER
from quayside.scratch import Scratch
from quayside.session import with_sql_settings

_SPARK_CONF = {
    # Use the last value for duplicate JSON keys, and treat keys that differ only in case as distinct.
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.caseSensitive": "true",
    # Schemas are small, so a task can buffer many of them before falling back to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
}
# VARIANT drops trailing zeros and would infer 12.0 as an integer. To prevent this, replace every ".0" with ".01",
# then restore the field names in the shape. The replacement only misses characters written as Unicode escapes.
_WITH_FRACTIONS = "replace({}, '.0', '.01')"
_HAS_ODD_ESCAPE = r"(contains(record, r'\u00') AND record RLIKE r'\\u00(2[eE]|30)')"
# Matching the first digit separately lets the regex skip non-digits without entering the counted repetition.
_HAS_HUGE_INTEGER = f"record RLIKE '[0-9][0-9]{{{MAX_DIGITS - 1}}}'"
_SHAPE = """replace(schema_of_variant_agg(coalesce(variant, parse_json('{"_corrupt_record": ""}'))), '.01', '.0')"""
_NEEDS_FALLBACK = f"""count(unparsed) > 0
    OR bool_or(may_be_huge) AND {_SHAPE} LIKE ANY ('%DOUBLE%', '%DECIMAL({MAX_DIGITS},0)%')"""
_SHAPE_TOKEN = re.compile(r"(?:`[^`]*`)+:|\w+[:<]|\w+(?:\(\d+,0\))?|>")
_SCALAR_TYPES = {
    "VOID": NullType(),
    "BOOLEAN": BooleanType(),
    "BIGINT": LongType(),
    f"DECIMAL({MAX_DIGITS},0)": HUGE_INTEGER,
    "DOUBLE": DoubleType(),
    "STRING": StringType(),
    "VARIANT": StringType(),
}
# Matches a shape through the next DECIMAL with a non-zero scale, ignoring quoted field names.
_UP_TO_FRACTION = r"\G((?:`[^`]*+`|(?!DECIMAL\(\d++,[1-9])[^`])*+)DECIMAL\([\d,]++\)"


def infer_schemas(
    split_files_df: DataFrame, group_cols: Sequence[str]
) -> dict[tuple, StructType]:
    """Infer the merged schema of each group of split files that has at least one record.

    Integers are inferred as ``bigint``, as ``decimal`` if any exceeds 64 bits, or as ``double`` if mixed
    with fractional values. Any other mix of types becomes ``string``. All-null fields stay ``void``.
    ``_corrupt_record`` is present if the group has a corrupt record.
    """
    return {
        profile[: len(group_cols)]: parse_shape(profile.shape)
        for profile in collect_profiles(split_files_df, group_cols)
    }


def collect_profiles(split_files_df: DataFrame, group_cols: Sequence[str]) -> list[Row]:
    """Collect ``shape``, ``n_records`` and ``has_sound`` for a small number of non-empty groups, usually in one pass."""

    def collect(profiles_df: DataFrame) -> tuple[list[Row], bool]:
        rows = profiles_df.collect()
        return rows, any(row.is_doubtful for row in rows)

    return _profile(split_files_df, group_cols, collect)


def keep_profiles(
    split_files_df: DataFrame, group_cols: Sequence[str], scratch: Scratch
) -> DataFrame:
    """Like :func:`collect_profiles`, but materialize to ``scratch`` to support any number of groups."""

    def materialize_profiles(profiles_df: DataFrame) -> tuple[DataFrame, bool]:
        materialized_df, metrics = scratch.keep_and_measure(
            profiles_df, n_doubtful=count_if("is_doubtful")
        )
        return materialized_df, metrics["n_doubtful"] > 0

    return _profile(split_files_df, group_cols, materialize_profiles)


def _profile[T](
    split_files_df: DataFrame,
    group_cols: Sequence[str],
    evaluate: Callable[[DataFrame], tuple[T, bool]],
) -> T:
    """Merge record schemas in the JVM, with partial aggregation in each task.

    ``VARIANT`` cannot hold very large records and parses huge integers as doubles. If any such
    records are found, a second pass replaces them with compact structural outlines.
    """
    records_df = with_sql_settings(explode_records(split_files_df), _SPARK_CONF).select(
        *group_cols, "record"
    )

    def parse(skip_condition: str) -> DataFrame:
        variant_expr = f"try_parse_json({_WITH_FRACTIONS.format('record')})"
        parsed_df = records_df.selectExpr(
            "*",
            f"if({first_non_whitespace_char('record')} != '{{' OR {skip_condition}, NULL, {variant_expr}) AS variant",
        )
        unparsed_expr = (
            f"if(variant IS NULL AND {IS_VALID_RECORD}, record, NULL) AS unparsed"
        )
        return parsed_df.selectExpr(
            *group_cols, "variant", unparsed_expr, f"{_HAS_HUGE_INTEGER} AS may_be_huge"
        )

    def aggregate(parsed_df: DataFrame) -> DataFrame:
        return parsed_df.groupBy(*group_cols).agg(
            expr(
                f"regexp_replace({_SHAPE}, r'{_UP_TO_FRACTION}', '$1DOUBLE') AS shape"
            ),
            count("*").alias("n_records"),
            expr("bool_or(variant IS NOT NULL) AS has_sound"),
            expr(f"{_NEEDS_FALLBACK} AS is_doubtful"),
        )

    result, needs_fallback = evaluate(aggregate(parse(skip_condition=_HAS_ODD_ESCAPE)))
    if not needs_fallback:
        return result
    parsed_df = with_column_evaluated_once(
        parse(skip_condition=f"{_HAS_ODD_ESCAPE} OR {_HAS_HUGE_INTEGER}"),
        "to_outline",
        "unparsed",
    )
    reduced_df = parsed_df.withColumn(
        "outline", arrow_udf(_reduce_records, "string")("to_outline")
    )
    variant_expr = expr(
        f"coalesce(variant, parse_json({_WITH_FRACTIONS.format('outline')}))"
    )
    return evaluate(aggregate(reduced_df.withColumn("variant", variant_expr)))[0]


def _reduce_records(records: pa.Array) -> pa.Array:
    return pa.array(
        [
            reduce_json(record.as_py()) if record.is_valid else None
            for record in records
        ],
        pa.string(),
    )


def parse_shape(shape: str) -> StructType:
    """Parse a ``VARIANT`` schema string into a ``StructType``."""
    tokens = iter(_SHAPE_TOKEN.findall(shape))

    def parse_type() -> DataType:
        token = next(tokens)
        if token == "OBJECT<":
            labels = takewhile(lambda label: label != ">", tokens)
            names = (
                label[1:-2].replace("``", "`") if label[0] == "`" else label[:-1]
                for label in labels
            )
            return StructType([StructField(name, parse_type()) for name in names])
        if token == "ARRAY<":
            array_type = ArrayType(parse_type())
            _ = next(tokens)
            return array_type
        return _SCALAR_TYPES.get(token, DecimalType(MAX_DIGITS, 0))

    return parse_type()


def leaves(data_type: DataType, path: str | None = None) -> Iterator[tuple[str, str]]:
    """Yield the path and type name of each leaf field, such as ``attachments[].name, string``."""
    match data_type:
        case StructType():
            for field in data_type:
                yield from leaves(
                    field.dataType,
                    field.name if path is None else f"{path}.{field.name}",
                )
        case ArrayType():
            yield from leaves(data_type.elementType, f"{path}[]")
        case NullType():
            yield path, "string"
        case DecimalType():
            yield path, "decimal"
        case _:
            yield path, data_type.simpleString()
