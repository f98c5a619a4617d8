"""Synthetic test documents and edge-case inputs that every operator must handle."""

from __future__ import annotations

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from quayside.session import create_local_df

# Synthetic languages, each with its own syllables.
SYLLABLES = {
    "aa": ["ka", "lo", "mi", "nu", "pa", "ki", "ma", "no"],
    "bb": ["sch", "ütz", "ber", "gen", "ung", "eit", "ver", "zö"],
    "cc": ["да", "ни", "ро", "ве", "ст", "ко", "ло", "пр"],
}


def words(rng: random.Random, n_words: int, language: str = "aa") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]


def random_prose(rng: random.Random, n_words: int, language: str = "aa") -> str:
    return (
        " ".join(
            word + "." * (i % 9 == 8)
            for i, word in enumerate(words(rng, n_words, language))
        )
        + "."
    )


def create_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    return create_local_df(spark, rows, schema).coalesce(3)


def with_conflicting_columns(df: DataFrame, *columns: str) -> DataFrame:
    """Add ``columns``, a column with special characters in its name, and two duplicates, all set to ``"own"``."""
    return df.select(
        "*", *(lit("own").alias(name) for name in (*columns, "a.b `c", "twin", "twin"))
    )


def assert_passed_through(result_df: DataFrame, *columns: str) -> None:
    """Assert that ``columns`` and the fixed columns added by ``with_conflicting_columns`` are unchanged."""
    preserved = [
        (name, value)
        for name, value in zip(result_df.columns, result_df.first())
        if value == "own"
    ]
    assert preserved == [(name, "own") for name in (*columns, "a.b `c", "twin", "twin")]


def executed_plan(df: DataFrame) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
