"""A small byte-level CNN text classifier implemented in NumPy.

Each text is split into overlapping chunks. Each chunk passes through a byte embedding, a 1D
convolution, global max pooling and a hidden layer to produce a logit. The text's probability is the
sigmoid of its mean chunk logit.
"""

from collections.abc import Iterable
from itertools import islice

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tributary.llm.batches import edges, flatten_to_bytes
from tributary.llm.optimize import Adam, Weights, sigmoid

CHANNELS, WIDTH, FILTERS, HIDDEN = 8, 6, 32, 16
CHUNK_SIZE = 132
# Chunks overlap by WIDTH - 1 bytes so that every convolution window fits within some chunk.
STRIDE = CHUNK_SIZE - WIDTH + 1
# This byte never occurs in valid UTF-8.
PAD_BYTE = 0xFF
CHUNKS_PER_MATMUL = 64
TEXTS_PER_STEP, CHUNKS_PER_TEXT = 48, 4


def split_into_chunks(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into overlapping chunks and return them with the per-text chunk offsets.

    The last chunk is aligned to the end of its text. A text that is null or shorter than
    ``CHUNK_SIZE`` produces a single padded chunk.
    """
    data, offsets = flatten_to_bytes(texts)
    sizes = np.diff(offsets)
    last_start = np.maximum(0, sizes - CHUNK_SIZE)
    chunk_counts = -(-last_start // STRIDE) + 1
    text_idx = np.repeat(np.arange(len(sizes)), chunk_counts)
    chunk_offsets = edges(chunk_counts)
    starts = np.minimum(
        (np.arange(len(text_idx)) - chunk_offsets[text_idx]) * STRIDE,
        last_start[text_idx],
    )
    chunks = sliding_window_view(np.pad(data, (0, CHUNK_SIZE)), CHUNK_SIZE)[
        offsets[text_idx] + starts
    ]
    short_idx = np.flatnonzero(sizes < CHUNK_SIZE)
    rows, columns = np.nonzero(np.arange(CHUNK_SIZE) >= sizes[short_idx, None])
    chunks[chunk_offsets[short_idx][rows], columns] = PAD_BYTE
    return chunks, chunk_offsets


def predict_probabilities(weights: Weights, texts: pa.Array) -> np.ndarray:
    """Predict the probability of label 1 for each text, using all of its chunks."""
    chunks, offsets = split_into_chunks(texts)
    blocks = np.split(chunks, range(CHUNKS_PER_MATMUL, len(chunks), CHUNKS_PER_MATMUL))
    pooled = np.concatenate([_convolve(weights, block).max(axis=0) for block in blocks])
    logits = _forward_head(weights, pooled.astype(float))[2]
    return sigmoid(np.add.reduceat(logits, offsets[:-1]) / np.diff(offsets))


def train(
    minibatches: Iterable[tuple[np.ndarray, np.ndarray]], steps: int, seed: int
) -> Weights:
    """Train the network on up to ``steps`` minibatches of per-text chunk samples and labels.

    With no minibatches, the returned weights predict 0.5 for every input.
    """
    weights = init_weights(np.random.default_rng(seed))
    optimizer = Adam(weights, rate=0.01, steps=steps, decay=0.1)
    for step, (inputs, labels) in enumerate(islice(minibatches, steps)):
        if step == 0:
            pooled = _convolve(weights, inputs.reshape(-1, CHUNK_SIZE)).max(axis=0)
            weights["filter_bias"] += 1 - pooled.mean(axis=0)
        optimizer.step(loss_and_gradients(weights, inputs, labels)[1])
    return weights


def init_weights(rng: np.random.Generator) -> Weights:
    weights = {
        "embedding": rng.normal(size=(256, CHANNELS)),
        "filters": rng.normal(size=(WIDTH * CHANNELS, FILTERS))
        / np.sqrt(WIDTH * CHANNELS),
        "filter_bias": np.zeros(FILTERS),
        "hidden": rng.normal(size=(FILTERS, HIDDEN)) / np.sqrt(FILTERS),
        "output": np.zeros(HIDDEN),
        "output_bias": np.zeros(1),
    }
    weights["hidden_bias"] = -weights["hidden"].sum(axis=0)
    return {name: value.astype(np.float32) for name, value in weights.items()}


def loss_and_gradients(
    weights: Weights, inputs: np.ndarray, labels: np.ndarray
) -> tuple[float, Weights]:
    """Return the mean cross-entropy and gradients for ``inputs`` of shape (text, chunk, byte)."""
    num_texts, chunks_per_text, _ = inputs.shape
    chunks = inputs.reshape(-1, CHUNK_SIZE)
    activations = _convolve(weights, chunks)
    pooled = activations.max(axis=0)
    features, hidden, chunk_logits = _forward_head(weights, pooled)
    logits = chunk_logits.reshape(num_texts, chunks_per_text).mean(axis=1)

    grad_logits = np.repeat(sigmoid(logits) - labels, chunks_per_text) / len(chunks)
    grad_hidden = np.outer(grad_logits, weights["output"]) * (1 - hidden**2)
    grad_pooled = grad_hidden @ weights["hidden"].T * (features > 0)
    # Max pooling backpropagates only to the bytes in each filter's argmax window. Accumulate the
    # gradient by filter, kernel position and byte value.
    max_positions = (activations == pooled).argmax(axis=0)
    max_windows = sliding_window_view(chunks, WIDTH, axis=1)[
        np.arange(len(chunks))[:, None], max_positions
    ]
    bins = np.arange(FILTERS * WIDTH).reshape(FILTERS, WIDTH) * 256 + max_windows
    grad_by_byte = np.bincount(
        bins.ravel(), np.repeat(grad_pooled, WIDTH), FILTERS * WIDTH * 256
    )
    grad_by_byte = grad_by_byte.reshape(FILTERS * WIDTH, 256)
    return float(np.mean(np.logaddexp(0, logits) - labels * logits)), {
        "embedding": grad_by_byte.T
        @ weights["filters"].T.reshape(FILTERS * WIDTH, CHANNELS),
        "filters": (grad_by_byte @ weights["embedding"])
        .reshape(FILTERS, WIDTH * CHANNELS)
        .T,
        "filter_bias": grad_pooled.sum(axis=0),
        "hidden": features.T @ grad_hidden,
        "hidden_bias": grad_hidden.sum(axis=0),
        "output": hidden.T @ grad_logits,
        "output_bias": grad_logits.sum(keepdims=True),
    }


def _convolve(weights: Weights, chunks: np.ndarray) -> np.ndarray:
    """Return activations of shape (position, chunk, filter), using zero-copy window views."""
    embedded = (
        weights["embedding"]
        .take(chunks, axis=0)
        .reshape(len(chunks), CHUNK_SIZE * CHANNELS)
    )
    windows = sliding_window_view(embedded, WIDTH * CHANNELS, axis=1)[:, ::CHANNELS]
    return windows.transpose(1, 0, 2) @ weights["filters"]


def _forward_head(
    weights: Weights, pooled: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    features = np.maximum(0, pooled + weights["filter_bias"])
    hidden = np.tanh(features @ weights["hidden"] + weights["hidden_bias"])
    return features, hidden, hidden @ weights["output"] + weights["output_bias"]
