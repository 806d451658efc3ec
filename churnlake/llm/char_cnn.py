"""A small character-level CNN that classifies a string using its surrounding context.

Characters are embedded and convolved, then max-pooled separately over the left context, the string
and the right context. The pooled features and the string's length pass through one hidden layer to
produce a single logit.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from churnlake.llm.arrays import RaggedArray, changes, concat_ranges

KERNEL_WIDTH = 24
EMBEDDING, KERNEL, FILTERS, HIDDEN = 16, 5, 32, 32
N_POOLING_ZONES = 3

POSITIONS_PER_BATCH = 1 << 14
TRAIN_BATCH_SIZE = 64
LEARNING_RATE = 0.005

# Character features are a one-hot code (all non-ASCII shares one code) plus character class flags.
CHAR_CLASS_PREDICATES = (str.islower, str.isupper, str.isdigit, str.isspace)
CHAR_FEATURES = np.hstack(
    [
        0.3 * np.eye(128),
        [
            [predicate(chr(code)) for predicate in CHAR_CLASS_PREDICATES]
            for code in range(128)
        ],
    ]
).astype(np.float32)


class Weights(NamedTuple):
    embedding: np.ndarray
    kernel: np.ndarray
    kernel_bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


def encode(snippets: Sequence[tuple[str, str, str]]) -> RaggedArray:
    """Encode each (before, string, after) as character codes, padding contexts to a fixed width."""
    width = KERNEL_WIDTH + KERNEL // 2
    rows = [
        before[-KERNEL_WIDTH:].rjust(width, "\0")
        + (string or "\0")
        + after[:KERNEL_WIDTH].ljust(width, "\0")
        for before, string, after in snippets
    ]
    codes = np.frombuffer("".join(rows).encode("utf-32-le"), "<u4")
    return RaggedArray.of_lengths(
        np.minimum(codes, 127).astype(np.uint8), list(map(len, rows))
    )


def compute_logits(weights: Weights, rows: RaggedArray) -> np.ndarray:
    """Return the logit for each encoded row. Long rows are convolved in chunks."""
    starts, zones = _locate_windows(rows)
    pooled = np.zeros((len(rows) * N_POOLING_ZONES, FILTERS), weights.kernel.dtype)
    for offset in range(0, len(starts), POSITIONS_PER_BATCH):
        chunk = slice(offset, offset + POSITIONS_PER_BATCH)
        _, _, activations = _convolve(weights, rows, starts[chunk])
        zone_starts = np.flatnonzero(changes(zones[chunk]))
        zone_ids = zones[chunk][zone_starts]
        pooled[zone_ids] = np.maximum(
            pooled[zone_ids], np.maximum.reduceat(activations, zone_starts)
        )
    return _classify(weights, rows, pooled)[-1]


def compute_gradients(
    weights: Weights, rows: RaggedArray, labels: np.ndarray
) -> Weights:
    """Return the gradient of the mean logistic loss with respect to the weights."""
    starts, zones = _locate_windows(rows)
    codes, inputs, activations = _convolve(weights, rows, starts)
    zone_starts = np.flatnonzero(changes(zones))
    maxima = np.maximum.reduceat(activations, zone_starts)
    features, hidden, logits = _classify(weights, rows, np.maximum(maxima, 0))

    d_logits = ((sigmoid(logits) - labels) / len(rows)).astype(logits.dtype)
    d_hidden = np.outer(d_logits, weights.output) * (hidden > 0)
    d_maxima = (d_hidden @ weights.hidden[:-1].T).reshape(maxima.shape) * (maxima > 0)
    # Split the gradient evenly among positions that tie for the maximum.
    max_mask = (activations == maxima[zones]).astype(activations.dtype)
    d_activations = (
        max_mask * (d_maxima / np.add.reduceat(max_mask, zone_starts))[zones]
    )
    d_inputs = (d_activations @ weights.kernel.T).reshape(-1, EMBEDDING)
    d_codes = np.column_stack(
        [np.bincount(codes.ravel(), d, len(CHAR_FEATURES)) for d in d_inputs.T]
    )
    return Weights(
        embedding=CHAR_FEATURES.T @ d_codes,
        kernel=inputs.T @ d_activations,
        kernel_bias=d_activations.sum(axis=0),
        hidden=features.T @ d_hidden,
        hidden_bias=d_hidden.sum(axis=0),
        output=hidden.T @ d_logits,
        output_bias=d_logits.sum(keepdims=True),
    )


def train(rows: RaggedArray, labels: np.ndarray, steps: int, seed: int = 0) -> Weights:
    """Fit the weights with ``steps`` Adam updates on random mini-batches."""
    rng = np.random.default_rng(seed)
    weights = init_weights(rng)
    first_moments, second_moments = (
        [np.zeros_like(param) for param in weights] for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch = rng.integers(len(rows), size=TRAIN_BATCH_SIZE)
        grads = compute_gradients(weights, rows.take(batch), labels[batch])
        step_size = LEARNING_RATE * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
        for param, grad, m, v in zip(weights, grads, first_moments, second_moments):
            m += 0.1 * (grad - m)
            v += 0.001 * (grad**2 - v)
            param -= step_size * m / (np.sqrt(v) + 1e-8)
    return weights


def init_weights(rng: np.random.Generator) -> Weights:
    def init_layer(n_inputs: int, n_outputs: int) -> np.ndarray:
        return rng.normal(0, np.sqrt(1 / n_inputs), (n_inputs, n_outputs))

    weights = Weights(
        embedding=rng.normal(0, 1, (CHAR_FEATURES.shape[1], EMBEDDING)),
        kernel=init_layer(KERNEL * EMBEDDING, FILTERS),
        kernel_bias=np.zeros(FILTERS),
        hidden=init_layer(N_POOLING_ZONES * FILTERS + 1, HIDDEN),
        hidden_bias=np.zeros(HIDDEN),
        output=init_layer(HIDDEN, 1).ravel(),
        output_bias=np.zeros(1),
    )
    return Weights(*(param.astype(np.float32) for param in weights))


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * np.asarray(values, float)))


def _locate_windows(rows: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's start offset and its center's pooling zone, numbered across all rows."""
    n_windows = rows.lengths - KERNEL + 1
    zone_sizes = np.full((len(rows), N_POOLING_ZONES), KERNEL_WIDTH)
    zone_sizes[:, 1] = n_windows - 2 * KERNEL_WIDTH
    return concat_ranges(rows.starts, n_windows), np.repeat(
        np.arange(zone_sizes.size), zone_sizes.ravel()
    )


def _convolve(
    weights: Weights, rows: RaggedArray, starts: np.ndarray
) -> tuple[np.ndarray, ...]:
    codes = sliding_window_view(rows.values, KERNEL)[starts]
    inputs = (
        (CHAR_FEATURES @ weights.embedding).take(codes, axis=0).reshape(len(starts), -1)
    )
    return codes, inputs, inputs @ weights.kernel + weights.kernel_bias


def _classify(
    weights: Weights, rows: RaggedArray, pooled: np.ndarray
) -> tuple[np.ndarray, ...]:
    log_length = np.log(
        rows.lengths - 2 * KERNEL_WIDTH - KERNEL + 1, dtype=pooled.dtype
    )
    features = np.column_stack(
        [pooled.reshape(len(rows), N_POOLING_ZONES * FILTERS), log_length]
    )
    hidden = np.maximum(features @ weights.hidden + weights.hidden_bias, 0)
    return features, hidden, hidden @ weights.output + weights.output_bias
