"""Queries that run each operator with its production settings on a full table from a directory of Parquet tables.

``documents`` has ``doc_id, text, lang, source, n_chars``; ``labels`` has ``doc_id, quality, toxic``;
``benchmark`` has ``item_id, text``; ``pages`` has ``page_id, url``; ``embeddings`` has ``vec_id, embedding``.
"""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    crc32,
    floor,
    forall,
    get,
    isnull,
    length,
    lit,
    sha2,
    size,
    transform,
    xxhash64,
    zeroifnull,
)

from quayside.llm.decontamination import find_benchmark_items
from quayside.llm.frames import text_bytes
from quayside.llm.jaccard import Similarity, find_near_duplicates
from quayside.llm.language import fit_languages, identify_languages
from quayside.llm.mixing import (
    MixPlan,
    mix_sources,
    plan_mix,
    cyclic_weights,
    word_count,
)
from quayside.llm.quality import with_document_statistics, fit_quality, score_quality
from quayside.llm.repeats import remove_duplicate_substrings
from quayside.llm.sharding import shard_by_hilbert_curve
from quayside.llm.top_k import top_inner_products
from quayside.llm.toxicity import fit_toxicity, score_toxicity
from quayside.llm.urls import ALLOW, BLOCK, apply_url_rules
from quayside.operators.joins import join_skewed
from quayside.scratch import materialize
from quayside.session import create_local_df

N_SHARDS = 8
SOURCE_WEIGHTS = (5, 2, 1)
TOXICITY_THRESHOLD = 0.7
QUALITY_THRESHOLD = 0.3
URL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_sql_statement(query: Callable[[SparkSession, str], DataFrame]) -> str:
    """Read a query's DuckDB equivalent from the ``.sql`` file next to this module. Tests compare the two."""
    return (files(__package__) / f"{query.__name__}.sql").read_text(encoding="utf-8")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_table(spark, folder, "documents").withColumn(
        "held_out", _in_fold(2, of=4)
    )
    model = fit_languages(docs.filter(~col("held_out") & col("doc_id").isNotNull()))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's contamination flag, number of matched benchmark items and maximum containment."""
    docs = find_benchmark_items(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return docs.select(
        "doc_id",
        (size("benchmark_items") > 0).alias("contaminated"),
        size("benchmark_items").alias("n_items"),
        zeroifnull(get("benchmark_items", 0)["containment"]).alias("containment"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity, holding out a third of the labels from training."""
    docs = read_table(spark, folder, "documents")
    held_out = _in_fold(1, of=3)
    model = fit_toxicity(docs, _training_labels(spark, folder, "toxic", held_out))
    return _select_predictions(
        score_toxicity(docs, model), held_out, TOXICITY_THRESHOLD
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality, holding out a fifth of the labels from training."""
    stats_df = materialize(
        with_document_statistics(read_table(spark, folder, "documents")).select(
            "doc_id", "statistics"
        )
    )
    held_out = _in_fold(0, of=5)
    model = fit_quality(stats_df, _training_labels(spark, folder, "quality", held_out))
    return _select_predictions(
        score_quality(stats_df, model), held_out, QUALITY_THRESHOLD
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the allow/block verdict and matching rule for each page URL. Unmatched URLs are allowed."""
    rules = create_local_df(
        spark, URL_RULES, "verdict string, host string, path string"
    )
    verdicts = apply_url_rules(
        read_table(spark, folder, "pages").select("page_id", "url"), rules
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def shard_documents(docs: DataFrame) -> DataFrame:
    """Shard documents so that readers can skip files by language, source and length."""
    return shard_by_hilbert_curve(
        docs, ["lang", "source", "n_chars"], N_SHARDS, tie_breakers=["doc_id"]
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shard and slot, with its size and checksum for verification on read."""
    docs = read_table(spark, folder, "documents").select(
        "doc_id",
        "lang",
        "source",
        "n_chars",
        (length(text_bytes()).cast("long") + 1).alias("size"),
        crc32(text_bytes()).alias("text_crc32"),
    )
    return shard_documents(docs).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Report how much of each document is covered by duplicate 200-byte substrings, with a hash of the remainder."""
    cleaned = remove_duplicate_substrings(
        read_table(spark, folder, "documents").select("doc_id", "text"), length=200
    )
    n_bytes = length(text_bytes()).cast("long")
    return cleaned.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using a word-trigram Jaccard similarity threshold of 0.9."""
    return find_near_duplicates(
        read_table(spark, folder, "documents"),
        Similarity(width=3, threshold=Fraction(9, 10)),
    )


def best_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 10 inner-product neighbours of every 100th embedding, with components quantised to 1/1024."""
    components = col("embedding").cast("array<double>")
    vectors = (
        read_table(spark, folder, "embeddings")
        .filter(forall(components, lambda x: F.abs(x) < float("inf")))
        .select(
            "vec_id", transform(components, lambda x: floor(1024 * x)).alias("vector")
        )
    )
    return top_inner_products(vectors.filter(col("vec_id") % 100 == 0), vectors, k=10)


def plan_source_mix(docs: DataFrame) -> MixPlan:
    """Plan a source mix the same size as the corpus, with at most three epochs per document."""
    return plan_mix(docs, cyclic_weights(*SOURCE_WEIGHTS), share=1, max_epochs=3)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words each document contributes to the mix, with its source's size and target."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    plan = plan_source_mix(docs)
    join_keys = {
        "id_hash": xxhash64("doc_id"),
        "content_hash": xxhash64(isnull("source"), "source", "text"),
    }
    docs = docs.withColumns(join_keys)
    epoch_counts = (
        mix_sources(docs, plan)
        .groupBy(*join_keys)
        .agg(size(collect_set("epoch")).alias("times"))
    )
    doc_sizes = docs.select(
        *join_keys,
        "doc_id",
        col("source").alias("own_source"),
        word_count().alias("size"),
    )
    return (
        join_skewed(doc_sizes, epoch_counts, list(join_keys), "left")
        .join(
            broadcast(plan.sources(spark)), col("own_source").eqNullSafe(col("source"))
        )
        .select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (col("size") * zeroifnull("times")).alias("taken"),
        )
    )


def _in_fold(fold: int, of: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``of``, equals ``fold``. False for null ids."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(fold)


def _training_labels(
    spark: SparkSession, folder: str, label_col: str, held_out: Column
) -> DataFrame:
    return (
        read_table(spark, folder, "labels")
        .filter(~held_out)
        .select("doc_id", col(label_col).alias("label"))
    )


def _select_predictions(
    scored: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
