"""A small byte-level convolutional network, implemented in NumPy and trained with Adam.

Each text is split into overlapping chunks, which are convolved and max-pooled per filter. A hidden
layer maps the pooled activations to chunk features. These are mean- and max-pooled across chunks
to predict one probability per text.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

CHUNK_BYTES = 128
# Larger than the filter width, so every convolution window fits entirely within some chunk.
OVERLAP_BYTES = 8
FILTER_WIDTH = 4
FILTERS = 32
HIDDEN_UNITS = 16
# Two special symbols follow the 256 byte values. PADDING pads texts shorter than a chunk. REPEAT
# replaces a byte that continues a repeated sequence, which narrow filters cannot detect alone.
PADDING, REPEAT, SYMBOLS = 256, 257, 258
_CHUNKS_PER_BATCH = 16

TRAIN_BATCH_SIZE = 32
LEARNING_RATE = 0.01
WEIGHT_DECAY = 0.1
# Adam's decay rates for the first and second moment estimates (beta1 and beta2).
_MOMENTUM, _SQUARE_MOMENTUM = 0.9, 0.99


class ByteNetwork(NamedTuple):
    """Network weights. ``filters`` is indexed by offset, symbol and filter."""

    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


def predict_proba(network: ByteNetwork, texts: Sequence[bytes]) -> np.ndarray:
    """Predict the probability of label 1 for each text, using all of its chunks."""
    chunks, counts = chunk_texts(texts)
    pooled = np.vstack(
        [activations.max(axis=0) for activations in _convolve(network, chunks)]
    )
    return _forward_head(network, pooled, counts)[-1]


def chunk_texts(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return all chunks and the chunk count per text. A text's last chunk is aligned to its end."""
    lengths = np.array([len(text) for text in texts])
    stride = CHUNK_BYTES - OVERLAP_BYTES
    last_starts = np.maximum(lengths - CHUNK_BYTES, 0)
    counts = 1 + (last_starts + stride - 1) // stride
    text_idx = np.repeat(np.arange(len(texts)), counts)
    chunk_idx = np.arange(len(text_idx)) - _start_offsets(counts)[text_idx]
    starts = _start_offsets(lengths)[text_idx] + np.minimum(
        chunk_idx * stride, last_starts[text_idx]
    )
    buffer = np.frombuffer(b"".join([*texts, bytes(CHUNK_BYTES)]), np.uint8)
    chunks = _mark_repeats(sliding_window_view(buffer, CHUNK_BYTES)[starts])
    chunks[np.arange(CHUNK_BYTES) >= lengths[text_idx, None]] = PADDING
    return chunks, counts


def _mark_repeats(chunks: np.ndarray) -> np.ndarray:
    """Replace the last byte of each 7-gram seen earlier in the same chunk with ``REPEAT``."""
    windows = sliding_window_view(chunks, 8, axis=1).view("<u8")[:, :, 0]
    # Pack the position instead of the eighth byte, so equal n-grams sort together, earliest first.
    ngrams = np.sort(
        windows << 8 | np.arange(windows.shape[1], dtype=np.uint64), axis=1
    )
    chunk_idx, ngram_idx = np.nonzero(ngrams[:, 1:] ^ ngrams[:, :-1] < 256)
    symbols = chunks.astype(np.uint16)
    symbols[chunk_idx, (ngrams[chunk_idx, ngram_idx + 1] & 255) + 6] = REPEAT
    return symbols


def _start_offsets(counts: np.ndarray) -> np.ndarray:
    return np.cumsum(counts) - counts


def _convolve(network: ByteNetwork, chunks: np.ndarray) -> Iterator[np.ndarray]:
    """Yield activations indexed by position, chunk and filter, in cache-sized batches.

    The input is one-hot, so each activation is the sum of one weight lookup per offset.
    """
    n_positions = CHUNK_BYTES - FILTER_WIDTH + 1
    for start in range(0, len(chunks), _CHUNKS_PER_BATCH):
        symbols = np.ascontiguousarray(
            chunks[start : start + _CHUNKS_PER_BATCH].T, np.intp
        )
        activations = network.filters[0].take(symbols[:n_positions], axis=0)
        for offset in range(1, FILTER_WIDTH):
            activations += network.filters[offset].take(
                symbols[offset:][:n_positions], axis=0
            )
        yield activations


def _forward_head(
    network: ByteNetwork, pooled: np.ndarray, counts: np.ndarray
) -> list[np.ndarray]:
    """Run the classifier head and return chunk features, text features and text probabilities."""
    chunk_features = np.maximum(pooled @ network.hidden + network.hidden_bias, 0)
    means = np.add.reduceat(chunk_features, _start_offsets(counts)) / counts[:, None]
    text_features = np.hstack(
        [means, np.maximum.reduceat(chunk_features, _start_offsets(counts))]
    )
    logits = text_features @ network.output + network.output_bias
    return [chunk_features, text_features, (1 + np.tanh(logits / 2)) / 2]


def compute_gradients(
    network: ByteNetwork, texts: Sequence[bytes], labels: np.ndarray
) -> ByteNetwork:
    """Compute the gradient of the mean cross-entropy loss with respect to each weight."""
    chunks, counts = chunk_texts(texts)
    batch_maxima = [
        (batch.max(axis=0), batch.argmax(axis=0))
        for batch in _convolve(network, chunks)
    ]
    pooled, max_positions = map(np.vstack, zip(*batch_maxima))
    chunk_features, text_features, probabilities = _forward_head(
        network, pooled, counts
    )

    d_logits = (probabilities - labels) / len(texts)
    text_idx = np.repeat(np.arange(len(texts)), counts)
    is_max = chunk_features == text_features[text_idx, HIDDEN_UNITS:]
    max_share = (
        is_max / np.add.reduceat(is_max, _start_offsets(counts), dtype=int)[text_idx]
    )
    mean_weights, max_weights = np.split(network.output, 2)
    d_chunk_features = mean_weights / counts[text_idx, None] + max_weights * max_share
    d_hidden = d_logits[text_idx, None] * d_chunk_features * (chunk_features > 0)
    d_pooled = d_hidden @ network.hidden.T
    d_filters = np.zeros(network.filters.shape)
    for offset, d_weights in enumerate(d_filters):
        symbols = np.take_along_axis(chunks, max_positions + offset, axis=1)
        flat_idx = symbols * FILTERS + np.arange(FILTERS)
        d_weights.flat = np.bincount(flat_idx.ravel(), d_pooled.ravel(), d_weights.size)
    return ByteNetwork(
        d_filters,
        pooled.T @ d_hidden,
        d_hidden.sum(axis=0),
        d_logits @ text_features,
        d_logits.sum(),
    )


def train(
    texts: Sequence[bytes], labels: np.ndarray, updates: int, seed: int
) -> ByteNetwork:
    """Train a network on 0/1 labels. With no training data, the network predicts 0.5."""
    rng = np.random.default_rng(seed)
    network = _init_network(rng, (labels.sum() + 1) / (len(labels) + 2))
    first_moments, second_moments = (
        [np.zeros(weights.shape) for weights in network] for _ in range(2)
    )
    for step in range(1, updates + 1 if texts else 0):
        batch_idx = rng.choice(
            len(texts), min(TRAIN_BATCH_SIZE, len(texts)), replace=False
        )
        grads = compute_gradients(
            network, [texts[i] for i in batch_idx], labels[batch_idx]
        )
        lr = LEARNING_RATE * (1 - (step - 1) / updates)
        for weights, grad, m, v in zip(network, grads, first_moments, second_moments):
            m += (1 - _MOMENTUM) * (grad - m)
            v += (1 - _SQUARE_MOMENTUM) * (grad**2 - v)
            denom = np.sqrt(v / (1 - _SQUARE_MOMENTUM**step)) + 1e-8
            weights -= lr * (m / (1 - _MOMENTUM**step) / denom + WEIGHT_DECAY * weights)
    return network


def _init_network(rng: np.random.Generator, prior: float) -> ByteNetwork:
    return ByteNetwork(
        filters=rng.normal(0, 0.1, (FILTER_WIDTH, SYMBOLS, FILTERS)).astype(np.float32),
        hidden=rng.normal(0, FILTERS**-0.5, (FILTERS, HIDDEN_UNITS)),
        hidden_bias=np.full(HIDDEN_UNITS, 0.5),
        output=np.zeros(2 * HIDDEN_UNITS),
        output_bias=np.array([np.log(prior / (1 - prior))]),
    )
