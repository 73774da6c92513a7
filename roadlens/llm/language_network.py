"""A small convolutional network over the bytes of a text window, trained and applied with numpy.

Each byte becomes a short vector. Filters of several widths slide over the window, each keeps its strongest response,
and a softmax layer turns the responses into class probabilities.
"""

from __future__ import annotations

import numpy as np

WIDTHS = (2, 3, 4, 5)
WIDEST = max(WIDTHS)


class ByteNetwork:
    """Network for windows of a fixed number of bytes, shaped (windows, bytes)."""

    def __init__(self, classes: int, filters_each: int = 12, byte_size: int = 8, seed: int = 3):
        rng = np.random.default_rng(seed)
        filters = filters_each * len(WIDTHS)
        # Narrow filters are wide ones whose last places are zero and stay so.
        reach = np.repeat(WIDTHS, filters_each)
        self.mask = (np.arange(WIDEST).repeat(byte_size)[:, None] < reach).astype(np.float32)
        self.weights = {
            "bytes": rng.normal(0, 0.5, (256, byte_size)).astype(np.float32),
            "filters": (rng.normal(0, 1, self.mask.shape) / np.sqrt(reach * byte_size)).astype(np.float32) * self.mask,
            "filter_bias": np.zeros(filters, np.float32),
            "classes": np.zeros((filters, classes), np.float32),
            "class_bias": np.zeros(classes, np.float32)}

    def _patches(self, windows: np.ndarray) -> np.ndarray:
        """Vectors of ``WIDEST`` neighbouring bytes for each position."""
        vectors = self.weights["bytes"][windows].reshape(len(windows), -1)
        size = self.weights["bytes"].shape[1]
        return np.lib.stride_tricks.sliding_window_view(vectors, WIDEST * size, axis=1)[:, ::size]

    def _responses(self, patches: np.ndarray) -> np.ndarray:
        flat = np.ascontiguousarray(patches).reshape(-1, patches.shape[2])
        return (flat @ self.weights["filters"]).reshape(*patches.shape[:2], -1)

    def _log_probabilities(self, pooled: np.ndarray) -> np.ndarray:
        scores = pooled @ self.weights["classes"] + self.weights["class_bias"]
        scores -= scores.max(axis=1, keepdims=True)
        return scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))

    def log_probabilities(self, windows: np.ndarray, at_once: int = 32) -> np.ndarray:
        """Log probability of each class for each window."""
        blocks = [self._responses(self._patches(windows[at:at + at_once])).max(axis=1)
                  for at in range(0, len(windows), at_once)]
        return self._log_probabilities(np.maximum(np.concatenate(blocks) + self.weights["filter_bias"], 0))

    def fit(self, windows: np.ndarray, labels: np.ndarray, epochs: int = 6, batch: int = 64, rate: float = 0.004,
            seed: int = 5) -> ByteNetwork:
        """Train with Adam on labelled windows; ``labels`` are class numbers."""
        rng, step = np.random.default_rng(seed), 0
        moments = {name: (np.zeros_like(x), np.zeros_like(x)) for name, x in self.weights.items()}
        for _ in range(epochs):
            order = rng.permutation(len(windows))
            for at in range(0, len(order), batch):
                step += 1
                some = order[at:at + batch]
                for name, slope in self._gradients(windows[some], labels[some]).items():
                    mean, square = moments[name]
                    mean += 0.1 * (slope - mean)
                    square += 0.001 * (slope * slope - square)
                    self.weights[name] -= rate * (mean / (1 - 0.9 ** step)) / (
                        np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
        return self

    def _gradients(self, windows: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Slopes of the mean cross entropy. Only the strongest position of a filter passes a slope on."""
        count, every = len(windows), np.arange(len(windows))
        patches = self._patches(windows)
        responses = self._responses(patches)
        strongest = responses.argmax(axis=1)
        reached = np.take_along_axis(responses, strongest[:, None], 1)[:, 0] + self.weights["filter_bias"]
        pooled = np.maximum(reached, 0)
        scores = np.exp(self._log_probabilities(pooled))
        scores[every, labels] -= 1
        scores /= count
        at_filters = (scores @ self.weights["classes"].T) * (reached > 0)
        seen = patches[every[:, None], strongest]
        to_bytes = at_filters[:, :, None] * self.weights["filters"].T
        places = windows[every[:, None, None], strongest[:, :, None] + np.arange(WIDEST)]
        byte_slopes = np.zeros_like(self.weights["bytes"])
        np.add.at(byte_slopes, places, to_bytes.reshape(*places.shape, -1))
        return {"bytes": byte_slopes, "filters": np.einsum("nf,nfd->df", at_filters, seen) * self.mask,
                "filter_bias": at_filters.sum(axis=0), "classes": pooled.T @ scores, "class_bias": scores.sum(axis=0)}
