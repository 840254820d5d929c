"""Task-local training computations: squared-error gradients and weight updates.

Each example is a column vector ending in a constant 1 for the bias term. Leading axes index stacked replicas of one
network, each with its own examples, which amortizes NumPy's per-call overhead over many rows.
"""

from collections.abc import Sequence
from itertools import accumulate, pairwise

import numpy as np

from neurotab.operators.network import layer_views


def split_inputs_and_targets(examples: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split rows ending in a 0/1 label into input columns and -1/+1 targets. Overwrites the labels in place."""
    targets = 2 * examples[..., -1:].mT - 1
    examples[..., -1] = 1
    return examples.mT, targets


class Gradient:
    """The MSE gradient for a batch of `count` examples. Holds views of `parameters`, so it sees in-place updates."""

    def __init__(self, sizes: Sequence[int], parameters: np.ndarray, count: int):
        def allocate_buffer(height: int) -> np.ndarray:
            return np.ones((*parameters.shape[:-1], height, count), parameters.dtype)

        self.values = np.empty_like(parameters)
        self._layers, self._slopes = layer_views(sizes, parameters), layer_views(
            sizes, self.values
        )
        self._backward = [layer[..., :-1].mT for layer in self._layers[1:]]
        self._signals = [allocate_buffer(size + 1) for size in sizes[1:-1]]
        self._outputs = [activation[..., :-1, :] for activation in self._signals]
        self._zeros = [
            np.zeros(activation.shape[-2:], parameters.dtype)
            for activation in self._signals
        ]
        self._one_wide_layer = len(sizes) == 3 and sizes[0] < sizes[1]
        self._deltas = (
            []
            if self._one_wide_layer
            else [allocate_buffer(size) for size in sizes[1:-1]]
        )
        self._scaled = np.empty(
            (*parameters.shape[:-1], count, sizes[0] + 1), parameters.dtype
        )
        self._summed = np.empty(self._layers[0].shape, parameters.dtype)
        self._gate_rows = [
            slice(*bounds) for bounds in pairwise(accumulate(sizes[1:-1], initial=0))
        ]
        self._count = count
        self._half = np.array(0.5, parameters.dtype)
        self._weight = np.array(0.25 / count, parameters.dtype)

    def compute(
        self,
        inputs: np.ndarray,
        targets: np.ndarray,
        dropout_mask: np.ndarray | None = None,
    ) -> float:
        """Write the gradient to `values` and return the loss. `dropout_mask` multiplies the hidden activations."""
        activations = [inputs, *self._signals]
        for depth, outputs in enumerate(self._outputs):
            np.matmul(self._layers[depth], activations[depth], out=outputs)
            np.maximum(
                activations[depth + 1], self._zeros[depth], out=activations[depth + 1]
            )
            if dropout_mask is not None:
                outputs *= dropout_mask[..., self._gate_rows[depth], :]

        # For t = tanh(s / 2), the sigmoid is (1 + t) / 2, with error (t - target) / 2 and derivative (1 - t * t) / 4.
        tanh_output = np.tanh(self._layers[-1] @ activations[-1] * self._half)
        residual = tanh_output - targets
        delta = (residual - residual * tanh_output * tanh_output) * self._weight
        loss = float(np.vdot(residual, residual)) / (4 * self._count)

        for depth in reversed(range(len(self._outputs))):
            np.matmul(delta, activations[depth + 1].mT, out=self._slopes[depth + 1])
            # The outputs are no longer needed; reusing their buffer keeps the stacked replicas in the CPU cache.
            relu_grad = np.greater(self._outputs[depth], 0, out=self._outputs[depth])
            if dropout_mask is not None:
                relu_grad *= dropout_mask[..., self._gate_rows[depth], :]
            if self._one_wide_layer:
                # The deltas factor into per-neuron and per-example terms, which are cheaper to apply separately.
                np.matmul(
                    relu_grad,
                    np.multiply(inputs.mT, delta.mT, out=self._scaled),
                    out=self._summed,
                )
                np.multiply(self._summed, self._backward[0], out=self._slopes[0])
                return loss
            delta = _matmul(self._backward[depth], delta, self._deltas[depth])
            delta *= relu_grad
        np.matmul(delta, inputs.mT, out=self._slopes[0])
        return loss


def _matmul(left: np.ndarray, right: np.ndarray, out: np.ndarray) -> np.ndarray:
    """Multiply matrices. `np.matmul` has no fast path for outer products, where `einsum` is several times faster."""
    if left.shape[-1] == 1:
        return np.einsum("...ik,...kj->...ij", left, right, out=out)
    return np.matmul(left, right, out=out)
