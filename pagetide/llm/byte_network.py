"""A convolutional network over byte windows: filters of several widths, max pooling, and a softmax layer.

Input bytes are one-hot encoded, so a filter is a lookup table with one row per offset and byte, and convolution
reduces to summing rows. Max pooling backpropagates to only one position per filter, which also keeps training cheap.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np

_ADAM_BETAS = (0.9, 0.99)
_WINDOW_BATCH_SIZE = 128


@dataclass(frozen=True)
class ByteNetwork:
    """``filters`` holds a ``(width, 256, channels)`` array per width; ``dense`` and ``bias`` form the output layer."""

    filters: list[np.ndarray]
    dense: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(
        cls, num_classes: int, widths: Sequence[int], channels: int
    ) -> ByteNetwork:
        """Initialize a network with small random weights from a fixed seed."""
        rng = np.random.default_rng(0)
        filters = [
            rng.normal(0, 0.1, (width, 256, channels)).astype(np.float32)
            for width in widths
        ]
        dense = rng.normal(0, 0.1, (len(widths) * channels, num_classes)).astype(
            np.float32
        )
        return cls(filters, dense, np.zeros(num_classes, np.float32))

    def parameters(self) -> list[np.ndarray]:
        """Return the trainable parameters."""
        return [*self.filters, self.dense, self.bias]

    def logits(self, windows: np.ndarray) -> np.ndarray:
        """Return the class logits for each row of a byte matrix."""
        pooled = [
            np.hstack([_convolve(kernel, batch).max(axis=0) for kernel in self.filters])
            for batch in np.split(
                windows, range(_WINDOW_BATCH_SIZE, len(windows), _WINDOW_BATCH_SIZE)
            )
        ]
        return np.maximum(np.vstack(pooled), 0) @ self.dense + self.bias

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradient of the mean cross-entropy loss with respect to each array in ``parameters``."""
        feature_maps = [_convolve(kernel, windows) for kernel in self.filters]
        hidden = np.maximum(
            np.hstack([feature_map.max(axis=0) for feature_map in feature_maps]), 0
        )
        logit_grads = softmax(hidden @ self.dense + self.bias)
        logit_grads[np.arange(len(labels)), labels] -= 1
        logit_grads /= len(labels)

        filter_grads = []
        pooled_grads = np.hsplit(
            logit_grads @ self.dense.T * (hidden > 0), len(self.filters)
        )
        for kernel, feature_map, pooled_grad in zip(
            self.filters, feature_maps, pooled_grads
        ):
            grad = np.zeros_like(kernel)
            max_indices = feature_map.argmax(axis=0)
            for offset, table in enumerate(grad):
                np.add.at(
                    table,
                    (
                        np.take_along_axis(windows, max_indices + offset, 1),
                        np.arange(table.shape[1]),
                    ),
                    pooled_grad,
                )
            filter_grads.append(grad)
        return [*filter_grads, hidden.T @ logit_grads, logit_grads.sum(axis=0)]

    def train(
        self,
        batches: Iterable[tuple[np.ndarray, np.ndarray]],
        learning_rates: Iterable[float],
    ) -> None:
        """Run one Adam step per learning rate, each on the next ``(windows, labels)`` batch."""
        first_moments, second_moments = (
            [np.zeros_like(param) for param in self.parameters()] for _ in range(2)
        )
        beta1, beta2 = _ADAM_BETAS
        for step, (lr, batch) in enumerate(zip(learning_rates, batches), start=1):
            for param, grad, m, v in zip(
                self.parameters(), self.gradients(*batch), first_moments, second_moments
            ):
                m += (1 - beta1) * (grad - m)
                v += (1 - beta2) * (grad**2 - v)
                param -= (
                    lr / (1 - beta1**step) * m / (np.sqrt(v / (1 - beta2**step)) + 1e-6)
                )


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to probabilities."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _convolve(kernel: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Return a ``(position, window, channel)`` feature map. Position comes first so pooling runs over whole rows."""
    columns = np.ascontiguousarray(windows.T, np.intp)
    num_positions = windows.shape[1] - len(kernel) + 1
    feature_map = kernel[0].take(columns[:num_positions], axis=0)
    for offset in range(1, len(kernel)):
        feature_map += kernel[offset].take(
            columns[offset : offset + num_positions], axis=0
        )
    return feature_map
