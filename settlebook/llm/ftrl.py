"""Multinomial logistic regression on sparse rows, with probability calibration.

See McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013), for the optimiser, and
Guo et al., "On Calibration of Modern Neural Networks" (2017), for temperature scaling.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_TEMPERATURES = np.geomspace(0.05, 20, 121)


class SparseRows(NamedTuple):
    """A CSR matrix with no empty rows: row i spans `bounds[i]` to `bounds[i + 1]`."""

    features: np.ndarray
    values: np.ndarray
    bounds: np.ndarray


class LinearModel(NamedTuple):
    """Per-class weights of the active features; `slots` maps all others to a zero column."""

    slots: np.ndarray
    weights: np.ndarray


@dataclass(frozen=True)
class Ftrl:
    """Follow-the-regularised-leader with per-weight learning rates and elastic-net penalties."""

    rate: float = 1.0
    smoothing: float = 0.1
    l1: float = 0.01
    l2: float = 0.01
    epochs: int = 2

    def fit(
        self,
        rows: SparseRows,
        labels: np.ndarray,
        row_indices: np.ndarray,
        shape: tuple[int, int],
    ) -> LinearModel:
        """Train on the rows in `row_indices`, in order; `shape` is (n_features, n_classes)."""
        is_seen = np.zeros(shape[0], bool)
        is_seen[rows.features] = True
        seen_features = np.flatnonzero(is_seen)
        feature_to_column = np.cumsum(is_seen) - 1
        linear_acc, squared_acc = np.zeros(
            (2, len(seen_features), shape[1]), np.float32
        )
        for row in np.tile(row_indices, self.epochs):
            span = slice(rows.bounds[row], rows.bounds[row + 1])
            columns = feature_to_column[rows.features[span]]
            values = rows.values[span]
            z, n = linear_acc[columns], squared_acc[columns]
            weights = self._leader(z, n)
            error = softmax(values @ weights)
            error[labels[row]] -= 1
            gradient = np.outer(values, error)
            squared_acc[columns] = new_n = n + gradient**2
            linear_acc[columns] = (
                z + gradient - (np.sqrt(new_n) - np.sqrt(n)) / self.rate * weights
            )

        weights = self._leader(linear_acc, squared_acc)
        is_active = weights.any(axis=1)
        slots = np.zeros(shape[0], np.int32)
        slots[seen_features[is_active]] = 1 + np.arange(is_active.sum())
        return LinearModel(slots, np.pad(weights[is_active].T, [(0, 0), (1, 0)]).copy())

    def _leader(self, linear_acc: np.ndarray, squared_acc: np.ndarray) -> np.ndarray:
        """Compute the weights that minimise the cumulative linearised loss plus regularisation."""
        thresholded = np.clip(linear_acc, -self.l1, self.l1) - linear_acc
        return thresholded / (
            (self.smoothing + np.sqrt(squared_acc)) / self.rate + self.l2
        )


def logits(model: LinearModel, rows: SparseRows) -> np.ndarray:
    """Compute the logit for each row and class."""
    slots = model.slots[rows.features]
    per_class = [
        np.add.reduceat(w[slots] * rows.values, rows.bounds[:-1]) for w in model.weights
    ]
    return np.stack(per_class, axis=1).astype(np.float64)


def softmax(scores: np.ndarray) -> np.ndarray:
    """Convert scores to probabilities along the last axis."""
    exp_scores = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return exp_scores / exp_scores.sum(axis=-1, keepdims=True)


def fit_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises cross-entropy on held-out rows, or 1 if there are none.

    Labels are smoothed as if one extra row had been misclassified, since a perfectly classified
    sample would otherwise drive the temperature to zero.
    """
    n_rows, n_classes = scores.shape
    if not n_rows:
        return 1.0
    targets = (n_rows * np.eye(n_classes)[labels] + 1 / n_classes) / (n_rows + 1)
    losses = [
        -(targets * np.log(softmax(scores / t) + 1e-300)).sum() for t in _TEMPERATURES
    ]
    return float(_TEMPERATURES[np.argmin(losses)])
