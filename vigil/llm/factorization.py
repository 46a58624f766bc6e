"""Factorisation machine over sparse hashed features, for binary labels.

score(x) = w0 + sum_i w_i x_i + sum_{i<j} <v_i, v_j> x_i x_j

The pair sum takes time linear in the features, as half of (sum_i v_i x_i)^2 minus
sum_i (v_i x_i)^2 over the factors. A text's features are the buckets its words hash to
and the buckets of binned statistics; each counts once.

The model learns from a bounded sample of rows. It keeps the buckets whose rate of
positive labels differs most from the average, so its size is bounded too, and a long
text isn't decided by thousands of rare words.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BUCKETS = 1 << 18
FACTORS = 8


def distinct_features(buckets: np.ndarray, rows: np.ndarray, n_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Each bucket once a row, sorted, and the n_rows + 1 offsets of the rows."""
    keys = np.unique(rows.astype(np.int64) * BUCKETS + buckets)
    return keys % BUCKETS, np.searchsorted(keys, np.arange(n_rows + 1, dtype=np.int64) * BUCKETS)


def _row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    sums = np.concatenate([np.zeros((1, values.shape[1])), np.cumsum(values, axis=0, dtype=np.float64)])
    return sums[bounds[1:]] - sums[bounds[:-1]]


@dataclass
class FactorizationMachine:
    """``slot`` maps a bucket to its row of ``weights`` (linear weight, then factors), or to -1."""

    slot: np.ndarray
    bias: float
    weights: np.ndarray

    def _forward(self, slots: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        w = self.weights[slots]
        sums = _row_sums(np.hstack([w, w[:, 1:] ** 2]), bounds)
        k = w.shape[1]
        pairs = 0.5 * (sums[:, 1:k] ** 2 - sums[:, k:]).sum(axis=1)
        return self.bias + sums[:, 0] + pairs, sums[:, 1:k]

    def scores(self, buckets: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row; a row without known features gets that of the bias."""
        slots = self.slot[buckets]
        known = slots >= 0
        kept = np.concatenate([[0], np.cumsum(known)])
        logits, _ = self._forward(slots[known], kept[bounds])
        return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))


def informative_buckets(rows: np.ndarray, positive: np.ndarray, n_rows: int, n_positive: int, most: int) -> np.ndarray:
    """Buckets found in at least five rows whose share of positive rows is furthest from the average.

    ``rows`` and ``positive`` count, for each bucket, the rows and the positive rows that have it.
    """
    rate = n_positive / max(n_rows, 1)
    z = np.abs(positive - rows * rate) / np.sqrt(np.maximum(rows, 1) * max(rate * (1 - rate), 1e-9))
    z[rows < 5] = 0
    best = np.argsort(-z, kind="stable")[:most]
    return np.sort(best[z[best] > 2])


def fit(buckets: np.ndarray, bounds: np.ndarray, labels: np.ndarray, kept: np.ndarray, epochs: int = 20, batch: int = 256, rate: float = 0.1, decay: float = 1e-5, seed: int = 11) -> FactorizationMachine:
    """Adagrad on the logistic loss, for the ``kept`` buckets. Without rows, or with one label only, every score is the smoothed share of label 1."""
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    if not 0 < labels.sum() < len(labels):
        kept = np.zeros(0, dtype=np.int64)
    slot = np.full(BUCKETS, -1, dtype=np.int32)
    slot[kept] = np.arange(len(kept))
    rng = np.random.default_rng(seed)
    weights = np.hstack([np.zeros((len(kept), 1)), rng.normal(0, 0.01, (len(kept), FACTORS))])
    model = FactorizationMachine(slot, float(np.log(share / (1 - share))), weights)
    if not len(kept):
        return model
    slots = slot[buckets]
    offsets = np.concatenate([[0], np.cumsum(slots >= 0)])[bounds]
    slots = slots[slots >= 0]
    squares, bias_square = np.full_like(weights, 1e-8), 1e-8
    for _ in range(epochs):
        order = rng.permutation(len(labels))
        for rows in np.array_split(order, max(1, len(order) // batch)):
            sizes = offsets[rows + 1] - offsets[rows]
            ends = np.concatenate([[0], np.cumsum(sizes)])
            own = slots[np.arange(ends[-1]) + np.repeat(offsets[rows] - ends[:-1], sizes)]
            logits, sums = model._forward(own, ends)
            error = (1 / (1 + np.exp(-np.clip(logits, -30, 30))) - labels[rows]) / len(rows)
            each = np.repeat(error, sizes)
            factors = weights[own, 1:]
            parts = np.hstack([each[:, None], each[:, None] * (np.repeat(sums, sizes, axis=0) - factors)])
            gradient = np.stack([np.bincount(own, weights=parts[:, f], minlength=len(kept)) for f in range(FACTORS + 1)], axis=1)
            gradient += decay * weights
            squares += gradient**2
            weights -= rate * gradient / np.sqrt(squares)
            bias_square += error.sum() ** 2
            model.bias -= rate * error.sum() / np.sqrt(bias_square)
    return model
