"""Toxicity scoring with sparse logistic regression over hashed word n-grams and skip-grams.

The model is trained with FTRL-Proximal; see McMahan et al., "Ad Click Prediction: a View from the Trenches"
(KDD 2013). Per-feature learning rates let it learn rare toxic terms from a few
examples, and L1 regularization keeps nearly all other weights at exactly zero.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, length, lit, xxhash64

from quayside.llm.arrays import to_list_column, flatten_list_column
from quayside.llm.frames import (
    binary_labels,
    stratified_sample,
    apply_text_udf,
    broadcast_model,
    text_bytes,
    with_struct_fields,
)
from quayside.llm.tokens import (
    GOLDEN_RATIO,
    distinct,
    tokenize_alphanumeric,
    splitmix64,
)

# Unigrams hash into the first half of the feature space, and word pairs into the second.
HALF_HASH_SPACE = 1 << 21
# Distances between the words of a pair: 1 gives bigrams, larger values give skip-grams.
PAIR_DISTANCES = (1, 2, 3)
# Feature value of a word pair (unigrams use 1). Pairs are down-weighted as they are numerous and mostly noise.
PAIR_VALUE = 0.25


@dataclass(frozen=True)
class FtrlSettings:
    """FTRL hyperparameters. The per-feature learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``."""

    alpha: float = 3.0
    beta: float = 1.0
    l1: float = 5.0
    l2: float = 0.01
    epochs: int = 3
    # Small samples are trained for extra epochs to reach about this many updates.
    min_updates: int = 4000


@dataclass(frozen=True)
class ToxicityModel:
    """Sparse model that stores only non-zero weights, so it stays small regardless of the hash space size."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    @cached_property
    def _contributions(self) -> np.ndarray:
        dense = np.zeros(2 * HALF_HASH_SPACE, np.float32)
        dense[self.features] = self.weights * _feature_values(self.features)
        return dense

    def scores(self, texts: Sequence[bytes]) -> np.ndarray:
        margins = [
            self._contributions[features].sum(dtype=np.float64)
            for features in hashed_features(texts)
        ]
        return _sigmoid(self.bias + np.array(margins))


def hashed_features(texts: Sequence[bytes]) -> list[np.ndarray]:
    """Return each text's distinct feature indices. Presence features keep long texts from diluting toxic terms."""
    words = tokenize_alphanumeric(texts)
    hashes, text_idx = words.hashes, words.owners
    features = np.repeat(
        (hashes % HALF_HASH_SPACE).astype(np.int32)[:, None],
        1 + len(PAIR_DISTANCES),
        axis=1,
    )
    for column, distance in enumerate(PAIR_DISTANCES, 1):
        pairs = splitmix64(
            hashes[:-distance] * GOLDEN_RATIO
            + hashes[distance:]
            + np.uint64(distance > 1)
        )
        same_text = text_idx[:-distance] == text_idx[distance:]
        np.copyto(
            features[:-distance, column],
            (HALF_HASH_SPACE + pairs % HALF_HASH_SPACE).astype(np.int32),
            where=same_text,
        )
    return [
        distinct(features[start:end].ravel())
        for start, end in pairwise(words.offsets.tolist())
    ]


def train_ftrl(
    examples: Sequence[np.ndarray],
    labels: Sequence[int],
    settings: FtrlSettings = FtrlSettings(),
    seed: int = 0,
) -> ToxicityModel:
    """Train a model online, one example at a time. With no examples, every score is 0.5.

    The bias is corrected to a balanced class prior, so that scores are comparable across training samples.
    """
    z_accum = np.zeros(2 * HALF_HASH_SPACE, np.float32)
    grad_sq_accum = np.zeros(2 * HALF_HASH_SPACE, np.float32)
    bias = bias_grad_sq = 0.0

    def compute_weights(z: np.ndarray, grad_norm: np.ndarray) -> np.ndarray:
        soft_thresholded = z - np.clip(z, -settings.l1, settings.l1)
        return -soft_thresholded / (
            (settings.beta + grad_norm) / settings.alpha + settings.l2
        )

    rng = np.random.default_rng(seed)
    for _ in range(max(settings.epochs, settings.min_updates // max(len(examples), 1))):
        for example_idx in rng.permutation(len(examples)):
            features = examples[example_idx].astype(np.intp)
            values, z, grad_sq = (
                _feature_values(features),
                z_accum[features],
                grad_sq_accum[features],
            )
            grad_norm = np.sqrt(grad_sq)
            weights = compute_weights(z, grad_norm)
            error = float(_sigmoid(bias + weights @ values)) - labels[example_idx]
            grad_sq += (error * values) ** 2
            z_accum[features] = (
                z
                + error * values
                - (np.sqrt(grad_sq) - grad_norm) / settings.alpha * weights
            )
            grad_sq_accum[features] = grad_sq
            bias_grad_sq += error**2
            bias -= settings.alpha * error / (settings.beta + bias_grad_sq**0.5)

    active = np.flatnonzero(np.abs(z_accum) > settings.l1).astype(np.int32)
    prior_log_odds = (
        math.log((sum(labels) + 1) / (len(labels) - sum(labels) + 1))
        if len(set(labels)) > 1
        else 0
    )
    return ToxicityModel(
        active,
        compute_weights(z_accum[active], np.sqrt(grad_sq_accum[active])),
        bias - prior_log_odds,
    )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_text_bytes: int = 64 * 1024 * 1024,
    settings: FtrlSettings = FtrlSettings(),
    seed: int = 0,
) -> ToxicityModel:
    """Fit a model on the ``text`` of the ``docs`` whose ``doc_id`` has a ``label`` of 0 or 1 in ``labels``.

    The stratified sample is capped at ``max_examples`` labels and ``max_text_bytes`` of untruncated text,
    with half of each budget per class. Labels are sampled first, which bounds the broadcast join
    and avoids shuffling the texts. Rows with a null id or any other label are ignored.
    """
    sampled_labels = stratified_sample(
        binary_labels(labels), "label", lit(1), max_examples, seed
    )
    texts = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    texts = stratified_sample(
        texts, "label", length(text_bytes()) + 1, max_text_bytes, seed
    )
    features = apply_text_udf(
        lambda chunk: {"features": to_list_column(hashed_features(chunk))},
        "features array<int>",
    )
    sample = texts.select(
        xxhash64("text", "label").alias("order"),
        "label",
        features["features"].alias("features"),
    )

    examples = []
    for batch in sample.toArrow().to_batches():
        values, offsets = flatten_list_column(batch["features"])
        examples += zip(
            batch["order"].to_pylist(),
            batch["label"].to_pylist(),
            np.split(values, offsets[1:-1]),
        )
    examples.sort(key=lambda example: example[0])
    return train_ftrl(
        [features for *_, features in examples],
        [label for _, label, _ in examples],
        settings,
        seed,
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` between 0 and 1, computed over the full ``text`` without a shuffle.

    Texts that are null or contain no words are scored from the model's bias alone.
    """
    # Broadcast a copy, which holds only the sparse weights; each worker builds the dense array once.
    model_broadcast = broadcast_model(docs.sparkSession, replace(model))
    return with_struct_fields(
        docs,
        apply_text_udf(
            lambda texts: {"score": model_broadcast.value.scores(texts)}, "score double"
        ),
    )


def _feature_values(features: np.ndarray) -> np.ndarray:
    return np.where(features < HALF_HASH_SPACE, np.float32(1), np.float32(PAIR_VALUE))


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margins, -35, 35)))
