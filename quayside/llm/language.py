"""Language identification using a convolutional network over windows of UTF-8 bytes."""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    least,
    length,
    lit,
    pmod,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from quayside.llm.byte_network import PADDING, ByteNetwork, train_network
from quayside.llm.frames import (
    stratified_sample,
    apply_text_udf,
    broadcast_model,
    text_bytes,
    with_struct_fields,
)
from quayside.llm.tokens import (
    NON_ASCII,
    byte_class_mask,
    byte_class,
    counts_to_offsets,
)

UNDETERMINED = "und"
WINDOW_BYTES = 128

_WINDOWS_PER_EXAMPLE = 4
_LETTER_BYTES = byte_class(string.ascii_letters.encode() + NON_ASCII)


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier and its labels. ``network`` is ``None`` if there were no labelled examples."""

    languages: tuple[str, ...]
    network: ByteNetwork | None

    def predict(self, texts: Sequence[bytes]) -> dict[str, Sequence]:
        """Predict each text's language by averaging its window probabilities, weighted by letter byte count."""
        if self.network is None:
            return {
                "lang_pred": [UNDETERMINED] * len(texts),
                "score": np.zeros(len(texts)),
            }
        windows, offsets = _split_into_windows(texts)
        weights = (
            byte_class_mask(windows.tobytes(), _LETTER_BYTES)
            .reshape(windows.shape)
            .sum(axis=1, keepdims=True)
        )
        weighted_sums = np.add.reduceat(
            self.network.probabilities(windows) * weights, offsets
        )
        probs = weighted_sums / np.maximum(
            weighted_sums.sum(axis=1, keepdims=True), 1e-9
        )
        return {
            "lang_pred": [self.languages[idx] for idx in probs.argmax(axis=1)],
            "score": probs.max(axis=1),
        }


def fit_languages(
    labelled_docs: DataFrame, max_windows: int = 40_000, steps: int = 600, seed: int = 0
) -> LanguageModel:
    """Train a language classifier on ``text`` and ``lang``, ignoring rows with no label or no letters.

    Executors sample a few windows at pseudorandom offsets in each text. The network is trained for
    ``steps`` batches on at most ``max_windows`` windows, with an equal quota per language.
    """
    texts = labelled_docs.filter(_has_letter()).select(
        col("lang").cast("string"), text_bytes().alias("data")
    )
    n_bytes = length("data")
    n_windows = least(ceil(n_bytes / WINDOW_BYTES), lit(_WINDOWS_PER_EXAMPLE))
    draws = texts.withColumn("text_hash", xxhash64("data")).withColumn(
        "draw", explode(sequence(lit(1), n_windows))
    )
    start = pmod(
        xxhash64("text_hash", "draw"), greatest(n_bytes - WINDOW_BYTES + 1, lit(1))
    )
    windows = draws.select(
        "lang", substring("data", start.cast("int") + 1, WINDOW_BYTES).alias("window")
    )

    sample = stratified_sample(windows, "lang", lit(1), max_windows, seed).toArrow()
    examples = sorted(
        set(zip(sample["lang"].to_pylist(), sample["window"].to_pylist()))
    )
    if not examples:
        return LanguageModel((), None)
    languages, labels = np.unique(
        np.array([language for language, _ in examples], object), return_inverse=True
    )
    features, _ = _split_into_windows([window for _, window in examples])
    return LanguageModel(
        tuple(languages), train_network(features, labels, len(languages), steps, seed)
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score``, its probability averaged over the whole ``text``. Requires no shuffle.

    Null texts and texts without letters get ``und`` with a score of 0, as does every text if the
    model is untrained. Ties go to the first language in code point order.
    """
    model_bc = broadcast_model(docs.sparkSession, model)
    prediction = apply_text_udf(
        lambda texts: model_bc.value.predict(texts), "lang_pred string, score double"
    )
    undetermined = struct(lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score"))
    return with_struct_fields(
        docs, when(_has_letter(), prediction).otherwise(undetermined)
    )


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _split_into_windows(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into lowercased, padded rows of ``WINDOW_BYTES``. Return the matrix and each text's row offset."""
    counts = [max(-(-len(text) // WINDOW_BYTES), 1) for text in texts]
    padded = b"".join(
        text.ljust(count * WINDOW_BYTES, bytes([PADDING]))
        for text, count in zip(texts, counts)
    )
    return (
        np.frombuffer(padded.lower(), np.uint8).reshape(-1, WINDOW_BYTES),
        counts_to_offsets(counts)[:-1],
    )
