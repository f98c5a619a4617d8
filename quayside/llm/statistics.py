"""Language-independent document statistics for distinguishing prose from low-quality text."""

from __future__ import annotations

import string
from collections.abc import Sequence

import numpy as np

from quayside.llm.tokens import distinct, shingles, tokenize_whitespace

_BYTE_CLASSES = {
    "lower_case_share": string.ascii_lowercase.encode() + bytes(range(0xC0, 0x100)),
    "upper_case_share": string.ascii_uppercase.encode(),
    "digit_share": string.digits.encode(),
    "space_share": string.whitespace.encode(),
    "full_stop_share": b".",
    "pause_share": b",;:",
    "emphasis_share": b"!?",
    "symbol_share": string.punctuation.encode().translate(None, b".,;:!?"),
}
_BYTE_CLASS_MATRIX = np.array(
    [[value in members for members in _BYTE_CLASSES.values()] for value in range(256)],
    float,
)
_SENTENCE_ENDS = (b".", b"!", b"?", b'"')

STATISTIC_NAMES = (
    "log_words",
    "log_characters_per_word",
    "log_words_per_line",
    *_BYTE_CLASSES,
    "repeated_word_share",
    "stuttered_word_share",
    "repeated_trigram_share",
    "repeated_line_share",
    "unfinished_line_share",
)


def document_statistics(texts: Sequence[bytes]) -> np.ndarray:
    """Compute one row per text, ordered as :data:`STATISTIC_NAMES`. Fractions are square-rooted to spread small values."""
    histograms = np.array(
        [np.bincount(np.frombuffer(text, np.uint8), minlength=256) for text in texts]
    )
    char_counts = histograms.sum(axis=1) - histograms[:, 0x80:0xC0].sum(axis=1)
    words = tokenize_whitespace(texts)
    line_stats = np.array([_line_statistics(text) for text in texts])
    repetition_stats = [
        (
            _duplicate_fraction(tokens),
            np.count_nonzero(tokens[1:] == tokens[:-1]) / max(len(tokens), 1),
            _duplicate_fraction(trigrams),
        )
        for tokens, trigrams in zip(words, shingles(words, 3))
    ]
    length_stats = [
        words.counts,
        char_counts / np.maximum(words.counts, 1),
        words.counts / np.maximum(line_stats[:, 0], 1),
    ]
    fractions = [
        histograms @ _BYTE_CLASS_MATRIX / np.maximum(char_counts, 1)[:, None],
        repetition_stats,
        line_stats[:, 1:],
    ]
    return np.column_stack([*np.log1p(length_stats), np.sqrt(np.hstack(fractions))])


def _duplicate_fraction(hashes: np.ndarray) -> float:
    return 1 - len(distinct(hashes)) / len(hashes) if len(hashes) else 0.0


def _line_statistics(text: bytes) -> tuple[int, float, float]:
    """Return the non-blank line count and the byte fractions of duplicate lines and lines without terminal punctuation."""
    lines = [stripped for line in text.splitlines() if (stripped := line.strip())]
    total_bytes = sum(map(len, lines))
    duplicate_bytes = total_bytes - sum(map(len, set(lines)))
    unterminated_bytes = sum(
        len(line) for line in lines if not line.endswith(_SENTENCE_ENDS)
    )
    return (
        len(lines),
        duplicate_bytes / max(total_bytes, 1),
        unterminated_bytes / max(total_bytes, 1),
    )
