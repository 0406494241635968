"""A dense ReLU network with a linear output, evaluated on one block of samples."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

# Process samples in chunks of this size so that activations stay in the CPU cache.
_CHUNK_ROWS = 512


class Network(NamedTuple):
    """`sizes` holds the input size and then each layer's width; `parameters` is a flat vector."""

    sizes: tuple[int, ...]
    parameters: np.ndarray

    def layers(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return each layer's weights, shaped (n_in, n_out), and biases as views of `parameters`."""
        end_offsets = np.cumsum(
            [(n_in + 1) * n_out for n_in, n_out in pairwise(self.sizes)]
        )
        layer_params = zip(np.split(self.parameters, end_offsets[:-1]), self.sizes[1:])
        return [
            (params[:-n_out].reshape(-1, n_out), params[-n_out:])
            for params, n_out in layer_params
        ]

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return one row of outputs per row of features."""
        layers = self.layers()
        return np.vstack(
            [
                _compute_activations(layers, features[chunk])[-1]
                for chunk in _chunk_slices(features)
            ]
        )

    def error(self, features: np.ndarray, targets: np.ndarray) -> float:
        """Return the absolute error (L1 loss), summed over all samples and outputs."""
        return float(np.abs(self.predict(features) - targets).sum(dtype=float))

    def error_and_gradient(
        self, features: np.ndarray, targets: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return the summed L1 loss and its gradient, using 0 at non-differentiable points."""
        layers, error = self.layers(), 0.0
        gradient = self._replace(parameters=np.zeros_like(self.parameters))
        reversed_layers = list(zip(layers, gradient.layers()))[::-1]
        for chunk in _chunk_slices(features):
            activations = _compute_activations(layers, features[chunk])
            outputs = activations.pop()
            residuals = outputs - targets[chunk]
            error += float(np.abs(residuals).sum(dtype=float))
            deltas = np.sign(residuals).astype(outputs.dtype)
            for (weights, _), (weight_grads, bias_grads) in reversed_layers:
                inputs = activations.pop()
                weight_grads += inputs.T @ deltas
                bias_grads += deltas.sum(axis=0)
                if activations:
                    deltas = deltas @ weights.T
                    deltas *= inputs > 0
        return error, gradient.parameters


def from_layers(layers: Sequence[tuple[np.ndarray, np.ndarray]]) -> Network:
    """Build a network from (weights, biases) pairs; the inverse of `Network.layers`."""
    sizes = (len(layers[0][0]), *(len(biases) for _, biases in layers))
    if [weights.shape for weights, _ in layers] != list(pairwise(sizes)):
        raise ValueError("the layers don't fit together")
    return Network(
        sizes, np.concatenate([params.ravel() for layer in layers for params in layer])
    )


def initialize_network(sizes: Sequence[int], seed: int) -> Network:
    """Create a network with Glorot uniform weights (Glorot and Bengio, 2010) and zero biases."""
    rng = np.random.default_rng(seed)
    return from_layers(
        [
            (rng.uniform(-1, 1, shape) * np.sqrt(6 / sum(shape)), np.zeros(shape[1]))
            for shape in pairwise(sizes)
        ]
    )


def _chunk_slices(samples: np.ndarray) -> list[slice]:
    return [
        slice(start, start + _CHUNK_ROWS)
        for start in range(0, max(len(samples), 1), _CHUNK_ROWS)
    ]


def _compute_activations(layers: list[tuple], features: np.ndarray) -> list[np.ndarray]:
    activations = [features]
    for weights, biases in layers:
        outputs = activations[-1] @ weights
        outputs += biases
        is_hidden = len(activations) < len(layers)
        activations.append(
            np.maximum(outputs, 0, out=outputs) if is_hidden else outputs
        )
    return activations
