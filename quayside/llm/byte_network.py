"""A small convolutional classifier for fixed-length byte windows, implemented in NumPy.

The model applies a byte embedding, 1D convolutions of several widths, global max pooling, and a
softmax layer that outputs class probabilities. See Kim, "Convolutional Neural Networks for
Sentence Classification" (EMNLP 2014).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

PADDING = ord(" ")
FILTER_WIDTHS = (1, 2, 3, 5)
FILTERS_PER_WIDTH = 16
EMBEDDING_SIZE = 8
BATCH_WINDOWS = 64

_LEARNING_RATE = 0.02
_ADAM_DECAYS = (0.9, 0.999)


@dataclass(frozen=True)
class ByteNetwork:
    """Model weights. Intermediate arrays put the batch dimension last, so pooling operates on whole rows."""

    embedding: np.ndarray
    filters: tuple[np.ndarray, ...]
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def random(cls, n_classes: int, rng: np.random.Generator) -> ByteNetwork:
        def init_weights(fan_out: int, fan_in: int) -> np.ndarray:
            return rng.standard_normal((fan_out, fan_in), np.float32) / np.float32(
                fan_in**0.5
            )

        n_filters = FILTERS_PER_WIDTH * len(FILTER_WIDTHS)
        return cls(
            embedding=rng.standard_normal((EMBEDDING_SIZE, 256), np.float32) / 4,
            filters=tuple(
                init_weights(FILTERS_PER_WIDTH, width * EMBEDDING_SIZE)
                for width in FILTER_WIDTHS
            ),
            filter_bias=np.zeros((n_filters, 1), np.float32),
            output=init_weights(n_classes, n_filters),
            output_bias=np.zeros((n_classes, 1), np.float32),
        )

    @property
    def parameters(self) -> list[np.ndarray]:
        return [
            self.embedding,
            *self.filters,
            self.filter_bias,
            self.output,
            self.output_bias,
        ]

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return one row of class probabilities per byte window."""
        pooled = []
        for start in range(0, len(windows), BATCH_WINDOWS):
            patches = self._patches(
                _pad_and_transpose(windows[start : start + BATCH_WINDOWS])
            )
            pooled.append(
                np.concatenate(
                    [_convolve(bank, patches).max(axis=0) for bank in self.filters]
                )
            )
        return self._classify(np.concatenate(pooled, axis=1))[1].T

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute the gradient of the mean cross-entropy loss with respect to each of :attr:`parameters`."""
        byte_ids = _pad_and_transpose(windows)
        patches = self._patches(byte_ids)
        feature_maps = np.concatenate(
            [_convolve(bank, patches) for bank in self.filters], axis=1
        )
        max_indices = feature_maps.argmax(axis=0, keepdims=True)
        hidden, d_logits = self._classify(
            np.take_along_axis(feature_maps, max_indices, axis=0)[0]
        )
        d_logits[labels, np.arange(len(labels))] -= 1
        d_logits /= len(labels)

        d_hidden = (self.output.T @ d_logits) * (hidden > 0)
        d_feature_maps = np.zeros_like(feature_maps)
        np.put_along_axis(d_feature_maps, max_indices, d_hidden[None], axis=0)
        d_embedded = np.zeros(
            (len(byte_ids), EMBEDDING_SIZE, len(windows)), patches.dtype
        )
        d_filters = []
        for bank, d_conv in zip(
            self.filters, np.split(d_feature_maps, len(self.filters), axis=1)
        ):
            d_filters.append((d_conv @ patches[:, : bank.shape[1]].mT).sum(axis=0))
            for offset, d_slice in enumerate(
                np.split(bank.T @ d_conv, bank.shape[1] // EMBEDDING_SIZE, axis=1)
            ):
                d_embedded[offset : offset + len(patches)] += d_slice

        channels = d_embedded.swapaxes(0, 1)
        d_embedding = np.stack(
            [
                np.bincount(byte_ids.ravel(), channel.ravel(), 256)
                for channel in channels
            ]
        )
        d_biases = [
            gradient.sum(axis=1, keepdims=True) for gradient in (d_hidden, d_logits)
        ]
        return [d_embedding, *d_filters, d_biases[0], d_logits @ hidden.T, d_biases[1]]

    def _patches(self, byte_ids: np.ndarray) -> np.ndarray:
        """Return the byte embeddings under the widest filter at each position, as overlapping views of one array."""
        embedded = (
            self.embedding.take(byte_ids, axis=1)
            .swapaxes(0, 1)
            .reshape(-1, byte_ids.shape[1])
        )
        return sliding_window_view(
            embedded, max(FILTER_WIDTHS) * EMBEDDING_SIZE, axis=0
        )[::EMBEDDING_SIZE].mT

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled + self.filter_bias, 0)
        logits = self.output @ hidden + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=0))
        return hidden, exp_logits / exp_logits.sum(axis=0)


def train_network(
    windows: np.ndarray, labels: np.ndarray, n_classes: int, steps: int, seed: int
) -> ByteNetwork:
    """Train with Adam, randomly truncating about a quarter of each batch so the model also handles very short texts."""
    rng = np.random.default_rng(seed)
    network = ByteNetwork.random(n_classes, rng)
    moments = [
        (np.zeros_like(weights), np.zeros_like(weights))
        for weights in network.parameters
    ]
    beta1, beta2 = _ADAM_DECAYS
    length = windows.shape[1]
    for step in range(1, steps + 1):
        batch_indices = rng.integers(len(windows), size=BATCH_WINDOWS)
        seq_lengths = np.where(
            rng.random(BATCH_WINDOWS) < 0.25,
            rng.integers(1, length + 1, BATCH_WINDOWS),
            length,
        )
        batch = np.where(
            np.arange(length) < seq_lengths[:, None], windows[batch_indices], PADDING
        )
        step_size = (
            _LEARNING_RATE
            * (1 - (step - 1) / steps)
            * (1 - beta2**step) ** 0.5
            / (1 - beta1**step)
        )
        gradients = network.gradients(batch, labels[batch_indices])
        for weights, gradient, (first_moment, second_moment) in zip(
            network.parameters, gradients, moments
        ):
            first_moment += (1 - beta1) * (gradient - first_moment)
            second_moment += (1 - beta2) * (gradient**2 - second_moment)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network


def _pad_and_transpose(windows: np.ndarray) -> np.ndarray:
    """Transpose the windows into columns and pad them so that every filter can start at every byte."""
    byte_ids = np.full(
        (windows.shape[1] + max(FILTER_WIDTHS) - 1, len(windows)), PADDING, np.intp
    )
    byte_ids[: windows.shape[1]] = windows.T
    return byte_ids


def _convolve(bank: np.ndarray, patches: np.ndarray) -> np.ndarray:
    """Apply the filter bank for one width, returning feature maps indexed by (position, filter, window)."""
    return bank @ patches[:, : bank.shape[1]]
