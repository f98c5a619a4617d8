from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.support import create_df, random_prose, with_conflicting_columns
from tests.llm.test_sharding import assert_balanced_and_contiguous

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LEAKED_TEXT = random_prose(random.Random(0), 30)


@pytest.fixture
def folder(spark, tmp_path) -> str:
    create_df(
        spark, [(1, LEAKED_TEXT), (2, None)], "item_id long, text string"
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_transforms_previous_stage_output(spark, folder, monkeypatch):
    rng = random.Random(1)
    rows = [
        (n, random_prose(rng, 120, language), language, f"s{n % 3}", n)
        for n, language in enumerate(["aa", "bb"] * 30)
    ]
    rows += [
        (60, random_prose(rng, 50, "bb"), None, None, None),
        (None, random_prose(rng, 30_000), "aa", "s0", 0),
    ]
    clean_ids = Counter(row[0] for row in rows)
    rows += [
        (70, None, "aa", "s0", 0),
        (71, "", None, "s1", 0),
        (72, "12 34", "bb", "s2", 5),
    ]
    rows += [rows[0], (80, *rows[1][1:]), (81, f"{rows[2][1]} kalo", *rows[2][2:])]
    rows += [(90, f"{random_prose(rng, 200)} {LEAKED_TEXT}", "aa", "s0", 1)]
    docs_df = with_conflicting_columns(
        create_df(spark, rows, DOCUMENT_SCHEMA), "score", "shard"
    ).drop("twin")
    docs_df.write.parquet(f"{folder}/documents.parquet")

    stage_inputs = []

    def record_inputs(stage):
        def run_stage(spark, df, sf_dir):
            stage_inputs.append(Counter(row.doc_id for row in df.collect()))
            return stage(
                spark,
                with_conflicting_columns(
                    df, "lang_pred", "benchmark_items", "epoch", "slot"
                ),
                sf_dir,
            )

        return run_stage

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, record_inputs(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    result_df = corpus_pipeline.run(spark, folder)
    _, language_filtered_ids, deduped_ids, decontaminated_ids, mixed_ids = stage_inputs
    assert language_filtered_ids == clean_ids + Counter([0, 80, 81, 90])
    assert deduped_ids == clean_ids + Counter([90])
    assert decontaminated_ids == clean_ids
    assert mixed_ids.keys() <= clean_ids.keys() and max(mixed_ids.values()) == 3

    assert result_df.columns == [*corpus_pipeline.DOCUMENT_COLUMNS, "shard", "slot"]
    assert Counter(row.doc_id for row in result_df.collect()) == mixed_ids
    assert result_df.filter("doc_id = 60").first().lang == "bb"
    assert_balanced_and_contiguous(result_df.collect(), 8)


def test_empty_input_returns_no_rows(spark, folder):
    create_df(spark, [], DOCUMENT_SCHEMA).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []
