"""Build sharded training data from loaded documents using five ``quayside.llm`` stages.

Each stage takes the Spark session, the output of the previous stage, and the table directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, size

from quayside.llm.decontamination import find_benchmark_items
from quayside.llm.jaccard import keep_one_per_group
from quayside.llm.language import UNDETERMINED, fit_languages, identify_languages
from quayside.llm.mixing import mix_sources
from quayside.llm.queries import plan_source_mix, read_table, shard_documents
from quayside.scratch import Scratch

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
# Keep a document only if its top language is at least as likely as all others combined.
MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters or a low language score, and fill null ``lang`` with the prediction.

    The model is trained on the input's ``lang`` labels. If no document is labelled, the result is empty.
    """
    predictions = identify_languages(docs, fit_languages(docs))
    filtered = predictions.filter(
        (col("lang_pred") != UNDETERMINED) & (col("score") >= MIN_LANGUAGE_SCORE)
    )
    return filtered.withColumn("lang", coalesce("lang", "lang_pred")).select(
        DOCUMENT_COLUMNS
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id row of each near-duplicate cluster (80% Jaccard similarity on five-word shingles)."""
    return keep_one_per_group(docs.select(DOCUMENT_COLUMNS))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Null and empty texts are kept."""
    annotated = find_benchmark_items(docs, read_table(spark, sf_dir, "benchmark"))
    return annotated.filter(size("benchmark_items") == 0).select(DOCUMENT_COLUMNS)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the source weights, emitting each document zero to three times. Null counts as its own source."""
    docs = docs.select(DOCUMENT_COLUMNS)
    return mix_sources(docs, plan_source_mix(docs)).select(DOCUMENT_COLUMNS)


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``shard`` and ``slot`` columns. Each copy of a document gets its own slot."""
    return shard_documents(docs.select(DOCUMENT_COLUMNS))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_to_weights),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each output as Parquet and then deleting the previous one."""
    docs = read_table(spark, sf_dir, "documents")
    previous_scratch = None
    for _, stage in STAGES:
        scratch = Scratch(spark)
        docs = scratch.keep(stage(spark, docs, sf_dir))
        if previous_scratch is not None:
            previous_scratch.remove()
        previous_scratch = scratch
    return docs
