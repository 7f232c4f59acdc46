"""Executor-side NumPy code for the neural model: a feed-forward network and per-partition Adam training."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import pairwise, zip_longest

import numpy as np

from curbcast.models.blocks import Block
from curbcast.session import register_module_by_value

register_module_by_value(__name__)

# Adam's published defaults for beta1, beta2 and epsilon, which prevents division by zero.
_MEAN_DECAY = 0.9
_SQUARE_DECAY = 0.999
_GUARD = 1e-8

# Weights and moments of inactive units decay into subnormal floats, which make arithmetic many times slower.
# Magnitudes below this threshold no longer affect any sum and are flushed to zero.
_NEGLIGIBLE = 1e-80


@dataclass(frozen=True)
class Network:
    """A fully connected network with the given layer `sizes`. Weights and biases are stored in one flat vector."""

    sizes: Sequence[int]

    def initial_weights(self, seed: int) -> np.ndarray:
        """Generate weights using Glorot uniform initialization (Glorot and Bengio, 2010)."""
        rng = np.random.default_rng(seed)
        layers = (
            rng.uniform(-1, 1, (m + 1) * n) * math.sqrt(6 / (m + n))
            for m, n in pairwise(self.sizes)
        )
        return np.concatenate(list(layers))

    def layers(self, weights: np.ndarray) -> list[np.ndarray]:
        """Return a view into `weights` for each layer, with one row per input and the biases as the last row."""
        views, start = [], 0
        for fan_in, fan_out in pairwise(self.sizes):
            end = start + (fan_in + 1) * fan_out
            views.append(weights[start:end].reshape(fan_in + 1, fan_out))
            start = end
        return views

    def predict(self, weights: np.ndarray, inputs: np.ndarray) -> np.ndarray:
        """Return the prediction for each row of `inputs`."""
        layers = [(layer[:-1], layer[-1]) for layer in self.layers(weights)]
        return _forward(layers, inputs, [0.0] * (len(layers) - 1))[-1][:, 0]

    def gradient(
        self,
        weights: np.ndarray,
        inputs: np.ndarray,
        labels: np.ndarray,
        penalty: float,
    ) -> tuple[float, np.ndarray]:
        """Return the sum of squared errors (SSE) and the gradient of (SSE + penalty * squared weights) / (2 * rows)."""
        return self.gradient_at(weights, penalty)(inputs, labels)

    def gradient_at(
        self, weights: np.ndarray, penalty: float
    ) -> Callable[[np.ndarray, np.ndarray], tuple[float, np.ndarray]]:
        """Return a function that computes `gradient` for a mini-batch and sees in-place updates to `weights`.

        Each call overwrites the previous gradient. Views and buffers are reused because allocating them for every
        small batch would cost as much as the computation itself.
        """
        gradient, decay, l2_grad = (
            _cache_aligned_copy(np.full_like(weights, penalty)) for _ in range(3)
        )
        for layer in self.layers(decay):
            layer[-1] = 0.0
        layers, grads = (
            [(layer[:-1], layer[-1]) for layer in self.layers(flat)]
            for flat in (weights, gradient)
        )
        reversed_layers = [
            (layer_weights.T, *grad) for (layer_weights, _), grad in zip(layers, grads)
        ][::-1]

        @cache
        def get_relu_zeros(num_rows: int) -> list[np.ndarray]:
            return [np.zeros((num_rows, size)) for size in self.sizes[1:-1]]

        def compute_gradient(
            inputs: np.ndarray, labels: np.ndarray
        ) -> tuple[float, np.ndarray]:
            activations = _forward(layers, inputs, get_relu_zeros(len(labels)))
            delta = activations.pop() - labels[:, None]
            sse = float(np.add.reduce(delta * delta, None))
            for transposed_weights, weight_grad, bias_grad in reversed_layers:
                layer_inputs = activations.pop()
                np.dot(layer_inputs.T, delta, weight_grad)
                np.add.reduce(delta, 0, None, bias_grad)
                if activations:
                    delta = delta.dot(transposed_weights)
                    delta *= (layer_inputs > 0.0).astype(float)
            np.add(gradient, np.multiply(decay, weights, l2_grad), gradient)
            # Multiplying by the reciprocal is faster than dividing, and gives identical results for powers of two.
            if len(labels).bit_count() == 1:
                return sse, np.multiply(gradient, 1 / len(labels), gradient)
            return sse, np.divide(gradient, len(labels), gradient)

        return compute_gradient


@dataclass(frozen=True)
class LocalTraining:
    """Trains the network on a single partition, one epoch at a time.

    The state is a flat vector of the step count, the weights and Adam's two moments. Labels are standardized
    during training so that the same step size works for both low- and high-demand cities.
    """

    network: Network
    label_mean: float
    label_scale: float
    holdout: float
    batch_size: int
    step_size: float
    penalty: float
    seed: int

    def initial_state(self) -> np.ndarray:
        """Return a state vector with initial weights and a zeroed step count and moments."""
        weights = self.network.initial_weights(self.seed)
        return np.concatenate([[0.0], weights, np.zeros(2 * len(weights))])

    def weights_of(self, state: np.ndarray) -> np.ndarray:
        """Return a view of the weights in `state`."""
        return state[1:].reshape(3, -1)[0]

    def in_label_units(self, weights: np.ndarray) -> np.ndarray:
        """Return a copy of `weights` with the output layer rescaled to predict unstandardized labels."""
        rescaled = weights.copy()
        output_layer = self.network.layers(rescaled)[-1]
        output_layer *= self.label_scale
        output_layer[-1] += self.label_mean
        return rescaled

    def run_pass(
        self,
        global_state: np.ndarray,
        epoch: int,
        partition_id: int,
        blocks: Iterator[Block],
    ) -> np.ndarray:
        """Evaluate the global state on the validation rows and train a copy of it on the remaining rows.

        Returns a flat vector of sums: the validation row count, label sum, squared label sum and SSE; the training
        row count and SSE; and the updated state weighted by the training row count.
        """
        state, sums = global_state.copy(), np.zeros(6)
        for block_id, (inputs, raw_labels) in enumerate(blocks):
            labels = (raw_labels - self.label_mean) / self.label_scale
            indices = np.random.default_rng(
                [self.seed, partition_id, block_id]
            ).permutation(len(labels))
            val, train = np.split(indices, [math.ceil(self.holdout * len(labels))])
            residuals = (
                self.network.predict(self.weights_of(global_state), inputs[val])
                - labels[val]
            )
            np.random.default_rng(
                [self.seed, partition_id, block_id, epoch + 1]
            ).shuffle(train)
            sse = self._train(state, inputs[train], labels[train])
            sums += [
                len(val),
                labels[val].sum(),
                labels[val] @ labels[val],
                residuals @ residuals,
                len(train),
                sse,
            ]
        return np.concatenate([sums, state * sums[4]])

    def _train(
        self, state: np.ndarray, inputs: np.ndarray, labels: np.ndarray
    ) -> float:
        state[np.abs(state) < _NEGLIGIBLE] = 0.0
        weights, first_moment, second_moment = map(
            _cache_aligned_copy, state[1:].reshape(3, -1)
        )
        compute_gradient = self.network.gradient_at(weights, self.penalty)
        buffer = _cache_aligned_copy(weights)
        total_sse, step = 0.0, float(state[0])
        for start in range(0, len(labels), self.batch_size):
            batch = slice(start, start + self.batch_size)
            sse, gradient = compute_gradient(inputs[batch], labels[batch])
            total_sse, step = total_sse + sse, step + 1
            _update_moving_average(first_moment, gradient, 1 - _MEAN_DECAY, buffer)
            _update_moving_average(
                second_moment, np.square(gradient, gradient), 1 - _SQUARE_DECAY, buffer
            )
            learning_rate = (
                self.step_size
                * math.sqrt(1 - _SQUARE_DECAY**step)
                / (1 - _MEAN_DECAY**step)
            )
            denominator = np.add(np.sqrt(second_moment, gradient), _GUARD, gradient)
            weights -= np.divide(
                np.multiply(first_moment, learning_rate, buffer), denominator, buffer
            )
        state[:] = np.hstack([step, weights, first_moment, second_moment])
        return total_sse


def _cache_aligned_copy(vector: np.ndarray) -> np.ndarray:
    """Return a copy of `vector` aligned to a cache line for faster SIMD operations."""
    buffer = np.empty(len(vector) + 8)
    aligned = buffer[-buffer.ctypes.data % 64 // 8 :][: len(vector)]
    aligned[:] = vector
    return aligned


def _update_moving_average(
    average: np.ndarray, value: np.ndarray, alpha: float, buffer: np.ndarray
) -> None:
    """Update an exponential moving average in place with smoothing factor `alpha`."""
    average += np.multiply(np.subtract(value, average, buffer), alpha, buffer)


def _forward(
    layers: Sequence[tuple[np.ndarray, np.ndarray]], inputs: np.ndarray, zeros: Sequence
) -> list[np.ndarray]:
    """Return every layer's activations. Hidden layers apply ReLU using `zeros`; full arrays are faster than scalars."""
    activations = [inputs]
    for (weights, biases), zero in zip_longest(layers, zeros):
        outputs = activations[-1].dot(weights)
        outputs += biases
        activations.append(
            outputs if zero is None else np.maximum(outputs, zero, out=outputs)
        )
    return activations
