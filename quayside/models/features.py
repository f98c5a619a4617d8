"""Bag-of-words features built from the field names and values of a file's records."""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame

from quayside.functions.json_text import minify_json
from quayside.operators.records import with_valid_records

N_FEATURES = 2**14

_UNESCAPED = f"if(contains(record, char(92)), {minify_json('record')}, record)"
_WORDS = rf"""flatten(transform(
    records, record -> array_distinct(regexp_extract_all({_UNESCAPED}, r'[\p{{L}}_]{{2,}}', 0))))"""


def with_word_count_vectors(files: DataFrame) -> DataFrame:
    """Replace ``body`` with a sparse ``word_counts`` vector, dropping files that have no valid records.

    Each word is counted once per record, so repetition in long text values adds no weight.
    """
    passthrough_cols = [name for name in files.columns if name != "body"]
    words = (
        with_valid_records(files)
        .filter("array_size(records) > 0")
        .selectExpr(*passthrough_cols, f"{_WORDS} AS words")
    )
    return (
        HashingTF(inputCol="words", outputCol="word_counts", numFeatures=N_FEATURES)
        .transform(words)
        .drop("words")
    )
