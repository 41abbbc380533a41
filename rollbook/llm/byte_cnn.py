"""A small convolutional classifier for fixed-length byte windows, with its training loop.

The model applies a byte embedding, convolutions with several kernel widths, global max pooling,
and a softmax layer that outputs class probabilities. See Kim, "Convolutional Neural
Networks for Sentence Classification" (2014).
"""

from collections.abc import Iterable, Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

EMBEDDING_SIZE = 8

# Sized so that a batch's filter activations fit in the CPU cache.
_WINDOW_BATCH_SIZE = 16


class ByteCnn:
    """Byte-level CNN. Filters are zero-padded to the maximum width, so one matrix multiplication applies them all."""

    def __init__(
        self,
        num_classes: int,
        widths: Sequence[int],
        filters_per_width: int,
        rng: np.random.Generator,
    ):
        self.reach = max(widths)
        filter_widths = np.repeat(widths, filters_per_width)
        self._taps = (
            np.repeat(np.arange(self.reach), EMBEDDING_SIZE)[:, None] < filter_widths
        )

        def sample_normal(*shape: int) -> np.ndarray:
            return rng.standard_normal(shape, np.float32)

        self.embedding = 0.3 * sample_normal(256, EMBEDDING_SIZE)
        self.filters = (
            sample_normal(*self._taps.shape)
            * self._taps
            / np.sqrt(self._taps.sum(0), dtype=np.float32)
        )
        self.filter_bias = np.zeros(len(filter_widths), np.float32)
        self.output = 0.1 * sample_normal(len(filter_widths), num_classes)
        self.output_bias = np.zeros(num_classes, np.float32)

    @property
    def parameters(self) -> list[np.ndarray]:
        return [
            self.embedding,
            self.filters,
            self.filter_bias,
            self.output,
            self.output_bias,
        ]

    def _patches(self, windows: np.ndarray) -> np.ndarray:
        """Return the convolution's input patches, indexed by (position, window, kernel offset)."""
        return sliding_window_view(windows.T, self.reach, axis=0)

    def _responses(self, patches: np.ndarray) -> np.ndarray:
        embedded = self.embedding.take(patches, axis=0).reshape(-1, len(self.filters))
        return (embedded @ self.filters).reshape(*patches.shape[:2], -1)

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = np.maximum(pooled + self.filter_bias, 0)
        logits = features @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(1, keepdims=True))
        return features, exp_logits / exp_logits.sum(1, keepdims=True)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the class probabilities for each byte window."""
        patches = self._patches(windows)
        pooled = np.empty((len(windows), len(self.filter_bias)), self.filters.dtype)
        for start in range(0, len(windows), _WINDOW_BATCH_SIZE):
            batch = slice(start, start + _WINDOW_BATCH_SIZE)
            self._responses(patches[:, batch]).max(0, out=pooled[batch])
        return self._classify(pooled)[1]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute the gradient of the mean cross-entropy loss with respect to each of `parameters`."""
        patches = self._patches(windows)
        rows = np.arange(len(windows))
        activations = self._responses(patches)
        features, logit_grad = self._classify(activations.max(0))
        logit_grad[rows, labels] -= 1
        logit_grad /= len(windows)
        pooled_grad = (logit_grad @ self.output.T) * (features > 0)

        # Max pooling backpropagates the gradient only to each filter's argmax patch.
        max_patches = patches[activations.argmax(0), rows[:, None]]
        embedded = self.embedding[max_patches].reshape(*pooled_grad.shape, -1)
        filter_grad = np.einsum("wf,wft->tf", pooled_grad, embedded) * self._taps
        byte_grad = (pooled_grad[:, :, None] * self.filters.T).reshape(
            -1, EMBEDDING_SIZE
        )
        embedding_grad = np.stack(
            [np.bincount(max_patches.ravel(), column, 256) for column in byte_grad.T],
            axis=1,
        )
        return [
            embedding_grad,
            filter_grad,
            pooled_grad.sum(0),
            features.T @ logit_grad,
            logit_grad.sum(0),
        ]

    def train(
        self,
        batches: Iterable[tuple[np.ndarray, np.ndarray]],
        steps: int,
        learning_rate: float = 0.02,
    ) -> None:
        """Run `steps` Adam updates on (windows, labels) batches, decaying the learning rate linearly to zero."""
        first_moments = [np.zeros_like(param) for param in self.parameters]
        second_moments = [np.zeros_like(param) for param in self.parameters]
        for step, batch in zip(range(1, steps + 1), batches):
            step_size = (
                learning_rate
                * (1 - (step - 1) / steps)
                * (1 - 0.99**step) ** 0.5
                / (1 - 0.9**step)
            )
            for param, grad, m, v in zip(
                self.parameters, self.gradients(*batch), first_moments, second_moments
            ):
                m += 0.1 * (grad - m)
                v += 0.01 * (grad**2 - v)
                param -= step_size * m / (np.sqrt(v) + 1e-8)
