"""A byte-level convolutional text classifier and its training loop, implemented in NumPy.

Each text is split into overlapping chunks. Every chunk passes through a convolution, max pooling
and a small hidden layer to produce a logit, and the mean logit over all chunks gives the text's
probability. Each byte also carries a flag marking local repetition, which the filters are too
narrow to detect on their own.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from mailtrail.llm.arrays import (
    SlidingWindows,
    to_byte_buffer,
    lengths_to_offsets,
    run_sums,
)

CHUNK_BYTES = 128
CHUNK_OVERLAP = 16

# A byte is flagged as a repeat if it ends an 8-byte sequence that also ended up to 32 bytes earlier.
_REPEAT_LOOKBACK = 32
# Vocabulary: plain bytes (0-255), repeat-flagged bytes (256-511), then padding for short chunks.
_PAD_SYMBOL = 512
_CHUNKS_PER_BLOCK = 48


@dataclass(frozen=True)
class TrainingConfig:
    """Network dimensions and training hyperparameters."""

    filters: int = 24
    filter_bytes: int = 4
    hidden: int = 16
    steps: int = 500
    texts_per_step: int = 32
    chunks_per_text: int = 4
    learning_rate: float = 0.01
    weight_decay: float = 0.1
    seed: int = 0


class ConvNet(NamedTuple):
    """Model weights. `byte_taps[k, b, f]` is the weight of byte b at offset k of filter f."""

    byte_taps: np.ndarray
    echo_taps: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, config: TrainingConfig) -> ConvNet:
        """Initialize with random filters and a zero output layer, so every text scores 0.5."""
        rng = np.random.default_rng(config.seed)
        weights = (
            rng.normal(0, 0.05, (config.filter_bytes, 256, config.filters)),
            np.zeros((config.filter_bytes, 1, config.filters)),
            rng.normal(0, config.filters**-0.5, (config.filters, config.hidden)),
            np.full(config.hidden, 0.1),
            np.zeros(config.hidden),
            np.zeros(1),
        )
        return cls(*(values.astype(np.float32) for values in weights))

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Predict the probability of label 1 for each text, using all of its chunks."""
        chunks = chunk_texts(texts)
        kernel = self._symbol_taps()
        logits = [
            self._head(_convolve(kernel, _pad_chunks(*block, len(kernel))).max(axis=0))[
                1
            ]
            for block in chunks.blocks(_CHUNKS_PER_BLOCK)
        ]
        weights = np.maximum(chunks.lengths, 1).astype(np.float64)
        weighted_sums = run_sums(np.concatenate(logits) * weights, chunks.per_text)
        return _sigmoid(weighted_sums / run_sums(weights, chunks.per_text))

    def gradient(
        self, content: np.ndarray, lengths: np.ndarray, labels: np.ndarray
    ) -> ConvNet:
        """Compute the gradient of the mean log loss. All texts must have the same chunk count."""
        kernel = self._symbol_taps()
        kernel_size, _, n_filters = kernel.shape
        symbols = _pad_chunks(content, lengths, kernel_size)
        feature_maps = _convolve(kernel, symbols)
        max_positions = feature_maps.argmax(axis=0)
        pooled = feature_maps.max(axis=0)
        activations, logits = self._head(pooled)

        chunk_weights = np.maximum(lengths, 1).reshape(len(labels), -1)
        chunk_weights = chunk_weights / chunk_weights.sum(axis=1, keepdims=True)
        errors = (
            _sigmoid((logits.reshape(chunk_weights.shape) * chunk_weights).sum(axis=1))
            - labels
        )
        grad_logits = (errors[:, None] * chunk_weights).ravel() / len(labels)
        grad_hidden = np.outer(grad_logits, self.output) * (activations > 0)
        grad_pooled = grad_hidden @ self.hidden.T

        # Max pooling passes the gradient only to the bytes in each filter's argmax window.
        grad_kernel = np.zeros_like(kernel)
        chunk_idx = np.arange(len(lengths))[:, None]
        for offset in range(kernel_size):
            max_symbols = symbols[max_positions + offset, chunk_idx]
            np.add.at(
                grad_kernel[offset], (max_symbols, np.arange(n_filters)), grad_pooled
            )
        grad_plain = grad_kernel[:, :256]
        grad_repeat = grad_kernel[:, 256:_PAD_SYMBOL]
        return ConvNet(
            grad_plain + grad_repeat,
            grad_repeat.sum(axis=1, keepdims=True),
            pooled.T @ grad_hidden,
            grad_hidden.sum(axis=0),
            grad_logits @ activations,
            grad_logits.sum(keepdims=True),
        )

    def _symbol_taps(self) -> np.ndarray:
        padding = np.zeros_like(self.echo_taps)
        return np.concatenate(
            [self.byte_taps, self.byte_taps + self.echo_taps, padding], axis=1
        )

    def _head(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        activations = np.maximum(
            pooled.astype(np.float64) @ self.hidden + self.hidden_bias, 0
        )
        return activations, activations @ self.output + self.output_bias


def chunk_texts(texts: pa.Array) -> SlidingWindows:
    """Encode texts as symbols and split them into overlapping chunks."""
    data, offsets = to_byte_buffer(texts)
    symbols = data + (_detect_repeats(data, offsets).astype(np.uint16) << 8)
    return SlidingWindows.over(symbols, offsets, CHUNK_BYTES, CHUNK_OVERLAP)


def fit(
    chunk_counts: np.ndarray,
    read_chunks: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]],
    labels: np.ndarray,
    config: TrainingConfig,
) -> ConvNet:
    """Train with AdamW on chunks sampled from class-balanced mini-batches of texts.

    `chunk_counts` is the number of chunks per text; chunks are indexed globally from 0. All
    sampling happens up front, and `read_chunks` returns the content and lengths for the sorted
    chunk indices, so the full texts are never held in memory here.
    """
    model = ConvNet.untrained(config)
    if not len(labels):
        return model
    rng = np.random.default_rng(config.seed)
    inv_freq = 1 / np.bincount(labels)[labels]
    batches = rng.choice(
        len(labels), (config.steps, config.texts_per_step), p=inv_freq / inv_freq.sum()
    )
    offsets = lengths_to_offsets(chunk_counts)
    text_ids = np.repeat(batches, config.chunks_per_text, axis=1)
    chunk_ids = rng.integers(offsets[text_ids], offsets[text_ids + 1])
    content, lengths = read_chunks(unique_ids := np.unique(chunk_ids))
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in model] for _ in range(2)
    )

    for step, (text_idx, chunk_idx) in enumerate(
        zip(batches, np.searchsorted(unique_ids, chunk_ids)), start=1
    ):
        grads = model.gradient(content[chunk_idx], lengths[chunk_idx], labels[text_idx])
        learning_rate = config.learning_rate * min(
            1, 2 * (1 - (step - 1) / config.steps)
        )
        for weights, grad, m, v in zip(model, grads, first_moments, second_moments):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            update = m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-3)
            weights -= learning_rate * (update + config.weight_decay * weights)
    return model


def _detect_repeats(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    # Separate texts with 0xFF, which never occurs in UTF-8, so repeats cannot match across texts.
    padded = np.insert(data, np.repeat(offsets[:-1], _REPEAT_LOOKBACK), 0xFF)
    is_text = padded != 0xFF
    is_repeat = np.zeros(len(padded), bool)
    for distance in range(1, _REPEAT_LOOKBACK + 1):
        matches = (padded[distance:] == padded[:-distance]) & is_text[distance:]
        for shift in (1, 2, 4):
            matches = matches[shift:] & matches[:-shift]
        is_repeat[len(is_repeat) - len(matches) :] |= matches
    return is_repeat[is_text]


def _pad_chunks(
    content: np.ndarray, lengths: np.ndarray, kernel_size: int
) -> np.ndarray:
    """Return symbols shaped (position, chunk), padded so a filter can start at every byte."""
    symbols = np.full(
        (CHUNK_BYTES + kernel_size - 1, len(lengths)), _PAD_SYMBOL, np.intp
    )
    np.copyto(
        symbols[:CHUNK_BYTES],
        content.T,
        where=np.arange(CHUNK_BYTES)[:, None] < lengths,
    )
    return symbols


def _convolve(kernel: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Return (position, chunk, filter) feature maps. One-hot input reduces products to lookups."""
    feature_maps = kernel[0].take(symbols[:CHUNK_BYTES], axis=0)
    for offset in range(1, len(kernel)):
        feature_maps += kernel[offset].take(
            symbols[offset : offset + CHUNK_BYTES], axis=0
        )
    return feature_maps


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
