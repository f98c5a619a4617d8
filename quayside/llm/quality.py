"""Document quality classifier: kernel ridge regression on document statistics with probability calibration.

Random Fourier features approximate a Gaussian kernel (Rahimi and Recht, NeurIPS 2007), so training
needs only fixed-size aggregates. All labelled documents are used, without sampling.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    lit,
    pmod,
    stddev_pop,
    struct,
    xxhash64,
)

from quayside.llm.arrays import aggregate_to_array, to_list_column, flatten_list_column
from quayside.llm.frames import (
    binary_labels,
    apply_text_udf,
    broadcast_model,
    with_struct_fields,
)
from quayside.llm.statistics import STATISTIC_NAMES, document_statistics
from quayside.scratch import Scratch

CALIBRATION_FOLDS = 4
# Bin centres of the ridge score histogram used for calibration.
_SCORE_GRID = np.linspace(-0.5, 1.5, 401)
# Fixed-point scale factor, which makes sums exact regardless of aggregation order.
_FIXED_POINT = 1024
_ROWS_PER_PRODUCT = 2048


@dataclass(frozen=True)
class FourierFeatureMap:
    """Random Fourier features plus an intercept. The mean feature product approximates half the Gaussian kernel."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def random(
        cls, length_scales: np.ndarray, n_features: int, seed: int
    ) -> FourierFeatureMap:
        rng = np.random.default_rng(seed)
        frequencies = (
            rng.standard_normal((len(length_scales), n_features))
            / length_scales[:, None]
        )
        return cls(frequencies, rng.uniform(0, 2 * np.pi, n_features))

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [
                np.cos(statistics @ self.frequencies + self.phases),
                np.ones(len(statistics)),
            ]
        )


@dataclass(frozen=True)
class QualityModel:
    """Ridge weights and the isotonic calibration knots that map ridge scores to probabilities."""

    features: FourierFeatureMap
    weights: np.ndarray
    knot_scores: np.ndarray
    knot_probabilities: np.ndarray

    def scores(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(
            self.features(statistics) @ self.weights,
            self.knot_scores,
            self.knot_probabilities,
        )


def with_document_statistics(docs: DataFrame) -> DataFrame:
    """Add a ``statistics`` array computed from the full ``text``, treating null as empty. Requires no shuffle.

    Training and scoring need only this column and ``doc_id``, so persist both to avoid rescanning the text.
    """

    def compute_statistics(texts: list[bytes]) -> dict[str, pa.Array]:
        return {"statistics": to_list_column(document_statistics(texts))}

    return with_struct_fields(
        docs, apply_text_udf(compute_statistics, "statistics array<double>")
    )


def fit_quality(
    stats_df: DataFrame,
    labels: DataFrame,
    n_features: int = 256,
    bandwidth: float = 5.0,
    ridge: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Train on the ``statistics`` of all rows whose ``doc_id`` has a ``label`` of 0 or 1 in ``labels``.

    ``bandwidth`` is the kernel width in standard deviations of each statistic. Calibration uses
    out-of-fold scores, with duplicate texts assigned to the same fold. The fold models need no extra
    passes because the normal equations are aggregated per fold. Rows with a null id or any other label
    are ignored. With a single class, every score equals that class; with no labels, every score is 0.5.
    """
    labelled = stats_df.select("doc_id", "statistics").join(
        binary_labels(labels), "doc_id"
    )
    fold = pmod(xxhash64("statistics"), lit(CALIBRATION_FOLDS))
    with Scratch(stats_df.sparkSession) as scratch:
        train_df = scratch.keep(
            labelled.select("label", fold.alias("fold"), "statistics")
        )
        feature_map = FourierFeatureMap.random(
            bandwidth * _standard_deviations(train_df), n_features, seed
        )
        fold_grams = _normal_equations(train_df, feature_map)
        total_gram = fold_grams.sum(axis=0)
        oof_weights = np.array(
            [_solve_ridge(total_gram - fold_gram, ridge) for fold_gram in fold_grams]
        )
        negatives, positives = _score_histogram(train_df, feature_map, oof_weights)
    return QualityModel(
        feature_map,
        _solve_ridge(total_gram, ridge),
        *isotonic_knots(_SCORE_GRID, positives, negatives + positives),
    )


def score_quality(stats_df: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability of high quality predicted from ``statistics``. Requires no shuffle."""
    model_broadcast = broadcast_model(stats_df.sparkSession, model)

    def score_batch(column: pa.Array) -> pa.Array:
        chunks = (
            column.slice(start, _ROWS_PER_PRODUCT)
            for start in range(0, len(column), _ROWS_PER_PRODUCT)
        )
        return pa.array(
            np.concatenate(
                [model_broadcast.value.scores(_as_matrix(chunk)) for chunk in chunks]
            )
        )

    return with_struct_fields(
        stats_df, struct(arrow_udf(score_batch, "double")("statistics").alias("score"))
    )


def isotonic_knots(
    scores: np.ndarray, positives: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run pool adjacent violators over ascending ``scores``; return the non-empty bins and their pooled positive rates."""
    non_empty = counts > 0
    if not non_empty.any():
        return np.zeros(1), np.full(1, 0.5)
    pools: list[np.ndarray] = []
    for pool in np.column_stack([positives, counts, np.ones_like(counts)])[non_empty]:
        while pools and pools[-1][0] / pools[-1][1] > pool[0] / pool[1]:
            pool = pool + pools.pop()
        pools.append(pool)
    positives, counts, n_bins = np.array(pools).T
    return scores[non_empty], np.repeat(positives / counts, n_bins)


def _standard_deviations(train_df: DataFrame) -> np.ndarray:
    """Return each statistic's standard deviation, rounded to remove summation-order noise and clamped above zero."""
    stddevs = train_df.agg(
        *(stddev_pop(col("statistics")[i]) for i in range(len(STATISTIC_NAMES)))
    ).first()
    return np.array([max(round(value or 0, 4), 0.02) for value in stddevs])


def _normal_equations(
    train_df: DataFrame, feature_map: FourierFeatureMap
) -> np.ndarray:
    """Compute the per-fold Gram matrix of the features, with the label appended as the last column."""
    dim = len(feature_map.phases) + 2

    def add_batch(sums: np.ndarray, batch: pa.RecordBatch) -> None:
        for fold, features, labels in _iter_folds(batch, feature_map):
            design = np.rint(np.column_stack([features, labels]) * _FIXED_POINT)
            sums.reshape(-1, dim, dim)[fold] += (design.T @ design).astype(np.int64)

    return (
        aggregate_to_array(train_df, CALIBRATION_FOLDS * dim**2, add_batch).reshape(
            -1, dim, dim
        )
        / _FIXED_POINT**2
    )


def _solve_ridge(gram: np.ndarray, ridge: float) -> np.ndarray:
    """Solve for the ridge weights. The penalty is scaled to the unnormalised features and is near zero for the intercept."""
    n_features = len(gram) - 2
    penalty = np.diag([ridge * n_features / 2] * n_features + [1e-6])
    return np.linalg.solve(gram[:-1, :-1] + penalty, gram[:-1, -1])


def _score_histogram(
    train_df: DataFrame, feature_map: FourierFeatureMap, oof_weights: np.ndarray
) -> np.ndarray:
    """Build a per-label histogram of out-of-fold ridge scores, binned to the nearest grid point."""
    edges = (_SCORE_GRID[1:] + _SCORE_GRID[:-1]) / 2

    def add_batch(counts: np.ndarray, batch: pa.RecordBatch) -> None:
        for fold, features, labels in _iter_folds(batch, feature_map):
            np.add.at(
                counts.reshape(2, -1),
                (labels, np.searchsorted(edges, features @ oof_weights[fold])),
                1,
            )

    return aggregate_to_array(train_df, 2 * len(_SCORE_GRID), add_batch).reshape(2, -1)


def _as_matrix(statistics: pa.Array) -> np.ndarray:
    return flatten_list_column(statistics)[0].reshape(len(statistics), -1)


def _iter_folds(
    batch: pa.RecordBatch, feature_map: FourierFeatureMap
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for start in range(0, len(batch), _ROWS_PER_PRODUCT):
        chunk = batch.slice(start, _ROWS_PER_PRODUCT)
        features = feature_map(_as_matrix(chunk["statistics"]))
        folds = chunk["fold"].to_numpy()
        labels = chunk["label"].to_numpy()
        for fold in range(CALIBRATION_FOLDS):
            yield fold, features[folds == fold], labels[folds == fold]
