"""A small byte-level CNN (based on Kim, "Convolutional neural networks for sentence classification").

The network consists of a byte embedding, convolution filters of several widths, global max pooling over the window,
and a softmax output layer.
"""

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

EMBEDDING_SIZE = 8
FILTER_WIDTHS = (2, 3, 5)
FILTERS_PER_WIDTH = 16

_MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
# All filters share one weight matrix. Weights beyond a filter's width are masked to zero.
_FILTER_MASK = (
    np.arange(_MAX_FILTER_WIDTH * EMBEDDING_SIZE)[:, None]
    < np.repeat(FILTER_WIDTHS, FILTERS_PER_WIDTH) * EMBEDDING_SIZE
)
_BATCH_WINDOWS = 64
_LEARNING_RATE = 0.02


class ByteNetwork(NamedTuple):
    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return a row of class probabilities for each byte window."""
        pooled = np.empty((len(windows), len(self.filter_bias)), self.filters.dtype)
        for start in range(0, len(windows), _BATCH_WINDOWS):
            batch = slice(start, start + _BATCH_WINDOWS)
            pooled[batch] = self._responses(self._patches(windows[batch])).max(axis=0)
        return self._softmax(np.maximum(pooled + self.filter_bias, 0))

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> "ByteNetwork":
        """Compute gradients of the mean cross-entropy loss. Max pooling backpropagates only to the argmax position."""
        patches = self._patches(windows)
        rows = np.arange(len(windows))[:, None]
        responses = self._responses(patches)
        max_positions = responses.argmax(axis=0)
        hidden = np.maximum(responses.max(axis=0) + self.filter_bias, 0)
        d_logits = self._softmax(hidden)
        d_logits[rows[:, 0], labels] -= 1
        d_logits /= len(windows)

        d_pooled = d_logits @ self.output.T * (hidden > 0)
        patch_bytes = windows[
            rows[:, :, None], max_positions[:, :, None] + np.arange(_MAX_FILTER_WIDTH)
        ].ravel()
        d_patches = (d_pooled[:, :, None] * self.filters.T).reshape(-1, EMBEDDING_SIZE)
        d_embedding = np.column_stack(
            [
                np.bincount(patch_bytes, grad, len(self.embedding))
                for grad in d_patches.T
            ]
        )
        d_filters = (
            np.einsum("wft,wf->tf", patches[max_positions, rows], d_pooled)
            * _FILTER_MASK
        )
        return ByteNetwork(
            d_embedding,
            d_filters,
            d_pooled.sum(axis=0),
            hidden.T @ d_logits,
            d_logits.sum(axis=0),
        )

    def _patches(self, windows: np.ndarray) -> np.ndarray:
        """Return the byte embeddings in each receptive field, indexed by position and window."""
        embedded = self.embedding.take(windows, axis=0).reshape(len(windows), -1)
        patches = sliding_window_view(embedded, len(self.filters), axis=1)[
            :, ::EMBEDDING_SIZE
        ]
        return np.ascontiguousarray(patches.swapaxes(0, 1))

    def _responses(self, patches: np.ndarray) -> np.ndarray:
        return (patches.reshape(-1, len(self.filters)) @ self.filters).reshape(
            *patches.shape[:2], -1
        )

    def _softmax(self, hidden: np.ndarray) -> np.ndarray:
        logits = hidden @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def init_network(num_classes: int, rng: np.random.Generator) -> ByteNetwork:
    patch_size, num_filters = _FILTER_MASK.shape
    params = (
        rng.normal(size=(256, EMBEDDING_SIZE)) / 2,
        rng.normal(size=(patch_size, num_filters))
        * _FILTER_MASK
        / np.sqrt(_FILTER_MASK.sum(axis=0)),
        np.zeros(num_filters),
        rng.normal(size=(num_filters, num_classes)) / num_filters,
        np.zeros(num_classes),
    )
    return ByteNetwork(*(param.astype(np.float32) for param in params))


def train_network(windows: np.ndarray, labels: np.ndarray, steps: int) -> ByteNetwork:
    """Train with Adam and linear learning rate decay on class-balanced batches. The result is deterministic."""
    rng = np.random.default_rng(0)
    class_counts = np.bincount(labels)
    network = init_network(len(class_counts), rng)
    first_moments, second_moments = (
        [np.zeros_like(param) for param in network] for _ in range(2)
    )
    batches = rng.choice(
        len(windows),
        (steps, _BATCH_WINDOWS),
        p=1 / (class_counts[labels] * len(class_counts)),
    )
    for step, batch in enumerate(batches, 1):
        step_size = (
            _LEARNING_RATE
            * (1 - (step - 1) / steps)
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        gradients = network.gradients(windows[batch], labels[batch])
        for param, gradient, first_moment, second_moment in zip(
            network, gradients, first_moments, second_moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network
