"""Forward and backward passes on a batch of rows, for a network with a shared ReLU layer and one head per horizon."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import accumulate, pairwise
from typing import Any

import numpy as np

from dryspell.functions.risk import CLASSES_BY_CODE
from dryspell.operators.features import FEATURES
from dryspell.schemas import HORIZONS

HIDDEN_UNITS = 128
HEADS = len(HORIZONS)
CLASSES = len(CLASSES_BY_CODE)

# BLAS multiplies matrices this small without copying them. Larger ones are first packed into an internal layout,
# which takes as long as the multiplication itself for such narrow layers.
TILE_ROWS = 128
CACHE_LINE_BYTES = 64

LAYER_SHAPES = {
    "hidden_weights": (HIDDEN_UNITS, len(FEATURES)),
    "hidden_bias": (HIDDEN_UNITS,),
    "head_weights": (HEADS * CLASSES, HIDDEN_UNITS),
    "head_bias": (HEADS * CLASSES,),
}


@dataclass(frozen=True, eq=False)
class Scaler:
    mean: np.ndarray
    scale: np.ndarray

    def apply(self, features: np.ndarray) -> np.ndarray:
        return (features - self.mean) / self.scale


@dataclass(frozen=True, eq=False)
class Model:
    """A scaler and a network, with 7,263 parameters regardless of data size. `weights` holds all layers, flattened."""

    scaler: Scaler
    weights: np.ndarray
    version: int | None = None

    @classmethod
    def from_record(cls, record: Mapping[str, Any]) -> Model:
        scaler = Scaler(
            np.array(record["scaler_mean"]), np.array(record["scaler_scale"])
        )
        return cls(
            scaler,
            np.concatenate([record[name] for name in LAYER_SHAPES]),
            record["model_version"],
        )

    def to_record(self) -> dict[str, list[float]]:
        arrays = {"scaler_mean": self.scaler.mean, "scaler_scale": self.scaler.scale}
        arrays.update(zip(LAYER_SHAPES, _unpack_layers(self.weights)))
        return {name: values.ravel().tolist() for name, values in arrays.items()}

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return logits with shape (heads, classes, rows)."""
        hidden_weights, hidden_bias, head_weights, head_bias = _unpack_layers(
            self.weights
        )
        hidden = self.scaler.apply(features) @ hidden_weights.T
        hidden += hidden_bias
        return _compute_logits(
            np.maximum(hidden, 0, out=hidden), head_weights, head_bias
        )

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return class codes with shape (heads, rows). Ties resolve to the lowest code."""
        return self.logits(features).argmax(axis=1)


@dataclass(frozen=True, eq=False)
class Dropout:
    """Dropout for one epoch. Each row's mask is derived from its key, so it is independent of batching."""

    rate: float
    multipliers: np.ndarray

    @classmethod
    def draw(cls, rate: float, seed: int, epoch: int) -> Dropout:
        random_ints = np.random.default_rng([seed, epoch]).integers(
            2**63, size=HIDDEN_UNITS // 4, dtype=np.uint64
        )
        return cls(rate, 2 * random_ints + 1)

    def kept_units(self, row_keys: np.ndarray) -> np.ndarray:
        """Return the keep mask. Each multiplier hashes a 64-bit key into four 16-bit pseudorandom values."""
        hashes = row_keys.view(np.uint64)[:, None] * self.multipliers
        hashes ^= hashes >> 32
        return hashes.view(np.uint16) >= round(self.rate * 2**16)


def initial_weights(seed: int) -> np.ndarray:
    """Sample each layer's weights and biases uniformly between -1/sqrt(fan_in) and 1/sqrt(fan_in)."""
    rng = np.random.default_rng(seed)
    fan_ins = (len(FEATURES), len(FEATURES), HIDDEN_UNITS, HIDDEN_UNITS)
    layers = (
        rng.uniform(-1, 1, shape) / np.sqrt(fan_in)
        for shape, fan_in in zip(LAYER_SHAPES.values(), fan_ins)
    )
    return np.concatenate([layer.ravel() for layer in layers])


def _unpack_layers(weights: np.ndarray) -> list[np.ndarray]:
    bounds = pairwise(accumulate(map(math.prod, LAYER_SHAPES.values()), initial=0))
    return [
        weights[start:end].reshape(shape)
        for (start, end), shape in zip(bounds, LAYER_SHAPES.values())
    ]


def _compute_logits(
    hidden: np.ndarray, head_weights: np.ndarray, head_bias: np.ndarray
) -> np.ndarray:
    return (head_weights @ hidden.T + head_bias[:, None]).reshape(HEADS, CLASSES, -1)


def cross_entropy(
    logits: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the per-label loss and its gradient with respect to the logits. `labels` has shape (heads, rows)."""
    shifted = logits - logits.max(axis=1, keepdims=True)
    grad = np.exp(shifted)
    sum_exp = grad.sum(axis=1, keepdims=True)
    one_hot = (labels[:, None, :] == np.arange(CLASSES, dtype=np.int8)[:, None]).astype(
        logits.dtype
    )
    shifted *= one_hot
    grad /= sum_exp
    grad -= one_hot
    return np.log(sum_exp[:, 0]) - shifted.sum(axis=1), grad


def compute_losses_and_gradient(
    weights: np.ndarray,
    inputs: np.ndarray,
    labels: np.ndarray,
    row_keys: np.ndarray,
    dropout: Dropout,
) -> np.ndarray:
    """Return the per-head losses followed by the total loss gradient, summed over the rows of the scaled `inputs`.

    The activations and their gradients share one buffer. Several buffers of that size would exceed the CPU
    cache and be reallocated from the operating system for every batch.
    """
    hidden_weights, hidden_bias, head_weights, head_bias = _unpack_layers(weights)
    is_active = (
        dropout.kept_units(row_keys)
        if dropout.rate
        else np.ones((len(inputs), HIDDEN_UNITS), bool)
    )
    hidden = _aligned_empty(
        (len(inputs), HIDDEN_UNITS), np.result_type(inputs, weights)
    )
    np.matmul(
        _split_into_tiles(inputs),
        _aligned_copy(hidden_weights.T),
        out=_split_into_tiles(hidden),
    )
    hidden += hidden_bias
    is_active &= hidden > 0
    active_mask = is_active.view(np.uint8)
    hidden *= active_mask

    # Inverted dropout: compensate for dropped units. Scaling the weights is cheaper than scaling the activations.
    dropout_scale = 1 / (1 - dropout.rate)
    head_weights = _aligned_copy(dropout_scale * head_weights)
    logits = (
        (_split_into_tiles(hidden) @ head_weights.T.copy())
        .reshape(len(inputs), -1)
        .T.copy()
    )
    logits += head_bias[:, None]
    losses, grad_logits = cross_entropy(logits.reshape(HEADS, CLASSES, -1), labels)
    grad_logits = grad_logits.reshape(HEADS * CLASSES, -1)
    grad_head_weights = dropout_scale * _tiled_transpose_matmul(grad_logits.T, hidden)
    grad_hidden = hidden
    np.matmul(
        _split_into_tiles(grad_logits.T),
        head_weights,
        out=_split_into_tiles(grad_hidden),
    )
    grad_hidden *= active_mask
    ones = np.ones(len(inputs), hidden.dtype)
    grads = (
        _tiled_transpose_matmul(inputs, grad_hidden).T,
        ones @ grad_hidden,
        grad_head_weights,
        grad_logits @ ones,
    )
    return np.concatenate([losses.sum(axis=1), *(grad.ravel() for grad in grads)])


def _split_into_tiles(matrix: np.ndarray) -> np.ndarray:
    """Return a view of the matrix as equal-sized row tiles, or as a single tile if they would be too small."""
    tile_rows = next(
        (
            size
            for size in range(TILE_ROWS, TILE_ROWS // 2, -1)
            if len(matrix) % size == 0
        ),
        len(matrix),
    )
    return matrix.reshape(-1, tile_rows, matrix.shape[1])


def _tiled_transpose_matmul(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute `left.T @ right` tile by tile."""
    return (_split_into_tiles(left).mT @ _split_into_tiles(right)).sum(axis=0)


def _aligned_empty(shape: tuple[int, ...], dtype: np.dtype) -> np.ndarray:
    """Allocate an uninitialized, cache-line-aligned array so that SIMD accesses never span two cache lines."""
    num_bytes = math.prod(shape) * dtype.itemsize
    buffer = np.empty(num_bytes + CACHE_LINE_BYTES, np.uint8)
    return np.ndarray(shape, dtype, buffer, -buffer.ctypes.data % CACHE_LINE_BYTES)


def _aligned_copy(values: np.ndarray) -> np.ndarray:
    copy = _aligned_empty(values.shape, values.dtype)
    copy[:] = values
    return copy
