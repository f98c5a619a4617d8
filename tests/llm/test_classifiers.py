"""Tests for the language, toxicity and quality classifiers. All toxic and low-quality text is synthetic."""

from __future__ import annotations

import random
from dataclasses import astuple

import numpy as np
import pytest

from quayside.llm.byte_network import ByteNetwork
from quayside.llm.language import fit_languages, identify_languages
from quayside.llm.quality import (
    FourierFeatureMap,
    with_document_statistics,
    fit_quality,
    isotonic_knots,
    score_quality,
)
from quayside.llm.toxicity import (
    fit_toxicity,
    hashed_features,
    score_toxicity,
    train_ftrl,
)
from tests.llm.support import (
    SYLLABLES,
    assert_passed_through,
    executed_plan,
    create_df,
    random_prose,
    with_conflicting_columns,
    words,
)

LABEL_SCHEMA = "doc_id long, label int"
EDGE_CASE_TEXTS = [
    (None, None),
    (-1, None),
    (-2, ""),
    (-2, ""),
    (-3, " \n"),
    (-4, "\0"),
]
EDGE_CASE_LABELS = [(None, 1), (-1, None), (-2, 0), (-2, 0), (-3, 7), (-99, 1)]


def scores_by_id(scored_df) -> dict:
    return dict(scored_df.select("doc_id", "score").collect())


@pytest.fixture(scope="module")
def language_model(spark):
    rng = random.Random(1)
    rows = [
        (random_prose(rng, rng.randint(5, 90), language), language)
        for language in SYLLABLES
        for _ in range(40)
    ]
    rows += [(None, "aa"), ("", "bb"), ("123", "digits"), ("unlabelled", None)]
    return fit_languages(create_df(spark, rows, "text string, lang string"), steps=150)


def test_identifies_language_of_unseen_texts(spark, language_model):
    rng = random.Random(2)
    rows = [
        (random_prose(rng, rng.randint(4, 300), language), language)
        for language in SYLLABLES
        for _ in range(30)
    ]
    predictions_df = identify_languages(
        create_df(spark, rows, "text string, lang string"), language_model
    )
    assert all(
        row.lang_pred == row.lang and 0.5 < row.score <= 1
        for row in predictions_df.collect()
    )
    assert language_model.languages == tuple(SYLLABLES)
    plan = executed_plan(predictions_df.filter("score > 0.5"))
    assert "Exchange" not in plan
    assert plan.count("ArrowEvalPython") == 1


def test_language_uses_full_text_and_is_undetermined_without_letters(
    spark, language_model
):
    rng = random.Random(3)
    rows = [
        (1, f"{random_prose(rng, 20_000, 'aa')} {random_prose(rng, 60_000, 'bb')}"),
        (2, "12 — ½ €"),
        *EDGE_CASE_TEXTS,
    ]
    docs_df = with_conflicting_columns(create_df(spark, rows), "_fields", "SCORE")
    long_doc, *other_docs = (
        identify_languages(docs_df, language_model)
        .select("lang_pred", "score")
        .collect()
    )
    assert long_doc.lang_pred == "bb" and 0.7 < long_doc.score < 0.9
    assert [tuple(row) for row in other_docs] == [("und", 0.0)] * (len(rows) - 1)
    assert_passed_through(identify_languages(docs_df, language_model), "_fields")


def test_language_is_undetermined_without_training_labels(spark):
    model = fit_languages(create_df(spark, [], "text string, lang string"))
    assert (
        identify_languages(create_df(spark, [(1, "words")]), model).first().lang_pred
        == "und"
    )
    assert identify_languages(create_df(spark, []), model).collect() == []


def test_network_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    embedding, filters, *rest = astuple(ByteNetwork.random(3, rng))
    network = ByteNetwork(
        np.float64(embedding), tuple(map(np.float64, filters)), *map(np.float64, rest)
    )
    windows = rng.integers(256, size=(5, 12))
    labels = rng.integers(3, size=5)

    def compute_loss() -> float:
        return -np.log(network.probabilities(windows)[np.arange(5), labels]).mean()

    for weights, gradient in zip(
        network.parameters, network.gradients(windows, labels)
    ):
        step = 1e-7 * rng.standard_normal(weights.shape)
        initial_loss = compute_loss()
        weights += step
        assert compute_loss() - initial_loss == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )
        weights -= step


def random_toxic_text(rng: random.Random, n_words: int) -> str:
    tokens = words(rng, n_words)
    for toxic_term in rng.sample(["Blorp!", "snarg,", "ZIBBLE", "“grünk”"], 2):
        tokens.insert(rng.randint(0, len(tokens)), toxic_term)
    return " ".join(tokens)


def test_detects_toxic_terms_at_any_position(spark):
    rng = random.Random(4)
    rows = [
        (n, random_toxic_text(rng, 40) if n % 5 == 0 else random_prose(rng, 40))
        for n in range(400)
    ] + EDGE_CASE_TEXTS
    labels_df = create_df(
        spark,
        [(n, int(n % 5 == 0)) for n in range(300)] + EDGE_CASE_LABELS,
        LABEL_SCHEMA,
    )
    docs_df = with_conflicting_columns(create_df(spark, rows), "label", "score")
    model = fit_toxicity(docs_df, labels_df)
    assert len(model.features) < 200

    scores = scores_by_id(score_toxicity(docs_df, model))
    assert [n for n, score in scores.items() if score >= 0.7] == list(range(0, 400, 5))
    assert scores[None] == scores[-2] == scores[-3]
    assert (
        score_toxicity(
            create_df(spark, [(1, f"{'filler ' * 200_000} blorp grünk")]), model
        )
        .first()
        .score
        > 0.7
    )
    assert_passed_through(score_toxicity(docs_df, model), "label")

    refit_model = fit_toxicity(create_df(spark, rows[::-1]).repartition(5), labels_df)
    assert np.array_equal(refit_model.weights, model.weights)


def test_learns_order_of_non_adjacent_words():
    rng = random.Random(5)
    texts = [
        f"{first} {' '.join(words(rng, n % 3))} {second}"
        for n in range(150)
        for first, second in ("xy", "yx")
    ]
    model = train_ftrl(hashed_features([text.encode() for text in texts]), [1, 0] * 150)
    assert (
        max(model.scores([b"y new words x", b"y x"]))
        < 0.5
        < min(model.scores([b"x new words y", b"x y"]))
    )


def test_hashed_features_are_independent_of_batching():
    texts = [b"a b c", b"", b"d", b"e f g h i"]
    assert all(
        np.array_equal(actual, *hashed_features([text]))
        for actual, text in zip(hashed_features(texts), texts)
    )


def random_low_quality_text(rng: random.Random) -> str:
    tokens = words(rng, rng.randint(20, 200))
    return rng.choice(
        [" | ".join(tokens), "!! ".join(tokens).upper(), " ".join(tokens[:2] * 50)]
    )


def test_distinguishes_prose_from_low_quality_text(spark):
    rng = random.Random(6)
    rows = [
        (
            n,
            (
                random_low_quality_text(rng)
                if n % 4 == 0
                else random_prose(rng, rng.randint(20, 200))
            ),
        )
        for n in range(400)
    ] + EDGE_CASE_TEXTS
    rows.append((400, random_prose(rng, 100) + " SPAM!!" * 100_000))
    labels_df = create_df(
        spark,
        [(n, int(n % 4 > 0)) for n in range(300)] + EDGE_CASE_LABELS,
        LABEL_SCHEMA,
    )
    stats_df = with_document_statistics(
        with_conflicting_columns(create_df(spark, rows), "label", "fold", "statistics")
    )
    model = fit_quality(stats_df, labels_df)

    scores = scores_by_id(score_quality(stats_df, model))
    assert [n for n in range(401) if scores[n] < 0.3] == list(range(0, 401, 4))
    assert all(0 <= score <= 1 for score in scores.values())
    assert scores[None] == scores[-2]
    assert_passed_through(score_quality(stats_df, model), "label", "fold")
    assert np.array_equal(
        fit_quality(stats_df.repartition(5), labels_df).weights, model.weights
    )


def test_untrained_models_score_one_half_and_handle_empty_input(spark):
    docs_df = create_df(spark, [(1, "words")])
    empty_df = create_df(spark, [])
    empty_labels_df = create_df(spark, [], LABEL_SCHEMA)
    toxicity_model = fit_toxicity(empty_df, empty_labels_df)
    quality_model = fit_quality(with_document_statistics(empty_df), empty_labels_df)
    assert score_toxicity(docs_df, toxicity_model).first().score == 0.5
    assert (
        score_quality(with_document_statistics(docs_df), quality_model).first().score
        == 0.5
    )
    assert score_toxicity(empty_df, toxicity_model).collect() == []
    assert (
        score_quality(with_document_statistics(empty_df), quality_model).collect() == []
    )


def test_fourier_features_approximate_the_gaussian_kernel():
    points = np.random.default_rng(1).standard_normal((6, 3))
    features = FourierFeatureMap.random(np.full(3, 2.0), 20_000, seed=2)(points)[:, :-1]
    kernel = np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / (2 * 2.0**2))
    assert np.abs(2 * features @ features.T / 20_000 - kernel).max() < 0.03


def test_isotonic_calibration_pools_non_monotonic_bins():
    scores, probabilities = isotonic_knots(
        np.arange(5.0), np.array([0, 3, 0, 1, 2]), np.array([2, 4, 0, 4, 2])
    )
    assert (scores.tolist(), probabilities.tolist()) == ([0, 1, 3, 4], [0, 0.5, 0.5, 1])
