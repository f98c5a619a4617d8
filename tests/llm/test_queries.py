"""Validate the built-in queries on the sample tables against reference SQL, brute force or held-out labels."""

from __future__ import annotations

import hashlib
import zlib
from fractions import Fraction

import duckdb
import pandas as pd
import pytest

from quayside.llm import queries
from tests.llm.test_repeats import brute_force
from tests.llm.test_sharding import assert_balanced_and_contiguous
from tests.support.compare import assert_same_rows

QUERIES_WITH_SQL = [
    queries.benchmark_contamination,
    queries.best_inner_products,
    queries.near_duplicate_groups,
    queries.url_verdicts,
]


@pytest.fixture(scope="module")
def documents(sample_dir) -> pd.DataFrame:
    return pd.read_parquet(f"{sample_dir}/documents.parquet")


def hash_buckets(ids: pd.Series, n_buckets: int) -> pd.Series:
    return ids.map(lambda doc_id: zlib.crc32(str(doc_id).encode()) % n_buckets)


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, sample_dir, query):
    with duckdb.connect() as conn:
        for table in ("documents", "benchmark", "pages", "embeddings"):
            conn.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
        assert_same_rows(
            query(spark, sample_dir).collect(),
            conn.sql(queries.read_sql_statement(query)).fetchall(),
        )


def test_predicts_held_out_languages(spark, sample_dir, documents):
    result_pdf = (
        queries.document_languages(spark, sample_dir).toPandas().merge(documents)
    )
    assert len(result_pdf) == len(documents)
    assert result_pdf.held_out.equals(hash_buckets(result_pdf.doc_id, 4) == 2)
    assert (result_pdf.lang == result_pdf.lang_pred)[result_pdf.held_out].mean() > 0.98


@pytest.mark.parametrize(
    "query, label, fold, of",
    [
        (queries.toxicity_scores, "toxic", 1, 3),
        (queries.quality_scores, "quality", 0, 5),
    ],
)
def test_predicts_held_out_labels_without_leakage(
    spark, sample_dir, tmp_path, documents, query, label, fold, of
):
    labels_pdf = pd.read_parquet(f"{sample_dir}/labels.parquet")
    scores_pdf = query(spark, sample_dir).orderBy("doc_id").toPandas()
    held_out_pdf = scores_pdf[scores_pdf.held_out].merge(labels_pdf)
    assert len(scores_pdf) == len(documents)
    assert (held_out_pdf.predicted == held_out_pdf[label]).mean() > 0.93

    labels_pdf.loc[hash_buckets(labels_pdf.doc_id, of) == fold, label] ^= 1
    labels_pdf.to_parquet(tmp_path / "labels.parquet")
    documents.assign(lang="other", source="other").to_parquet(
        tmp_path / "documents.parquet"
    )
    pd.testing.assert_frame_equal(
        query(spark, str(tmp_path)).orderBy("doc_id").toPandas(), scores_pdf
    )


def test_assigns_every_document_a_shard_slot(spark, sample_dir, documents):
    rows = queries.document_shards(spark, sample_dir).collect()
    assert_balanced_and_contiguous(rows, queries.N_SHARDS)
    texts = documents.text.str.encode("utf-8")
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text))
        for doc_id, text in zip(documents.doc_id, texts)
    ]
    assert_same_rows([row[:3] for row in rows], expected)


def test_repeated_passages_match_brute_force(spark, sample_dir, documents):
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for doc_id, text, (spans, deduped) in zip(
            documents.doc_id, documents.text, brute_force(documents.text, 200)
        )
    ]
    assert_same_rows(queries.repeated_passages(spark, sample_dir).collect(), expected)


def test_source_mix_meets_iteratively_capped_and_redistributed_targets(
    spark, sample_dir, documents
):
    mix_pdf = queries.source_mix(spark, sample_dir).toPandas().merge(documents)
    assert mix_pdf["size"].tolist() == [
        len(text.encode().split()) for text in mix_pdf.text
    ]
    assert (
        len(mix_pdf) == len(documents) and (mix_pdf.taken <= 3 * mix_pdf["size"]).all()
    )

    sizes = mix_pdf.groupby("source")["size"].sum().to_dict()
    weights, capped = {
        source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted(sizes))
    }, {}
    while True:
        rate = Fraction(
            sum(sizes.values()) - sum(capped.values()),
            sum(weights[source] for source in sizes.keys() - capped),
        )
        targets = {
            source: capped.get(source, rate * weights[source]) for source in sizes
        }
        if not (
            newly_capped := {
                source: 3 * sizes[source]
                for source in sizes
                if targets[source] > 3 * sizes[source]
            }
        ):
            break
        capped |= newly_capped
    for source, source_pdf in mix_pdf.groupby("source"):
        assert set(zip(source_pdf.source_size, source_pdf.target)) == {
            (sizes[source], float(targets[source]))
        }
        assert (
            abs(source_pdf.taken.sum() - targets[source])
            <= source_pdf["size"].max() / 2
        )
