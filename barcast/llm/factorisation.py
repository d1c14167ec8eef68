"""Factorisation machine over sparse features, trained with AdaGrad.

A pair of features interacts through the product of their low-rank factors. The sum over
all pairs equals half of (square of the sum minus sum of the squares) in each factor, so a
text is scored in time linear in its features. With rank 0 this is logistic regression.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from barcast.llm.features import Sparse

LEAST_UPDATES = 600


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _sum(values: np.ndarray, rows: Sparse) -> np.ndarray:
    """Sum of ``values`` over every row; every row has a feature."""
    return np.add.reduceat(values, rows.begins, axis=0)


@dataclass
class FactorisationMachine:
    """``weights[:, 0]`` are linear, the other columns the factors; ``bias`` stands alone."""

    bias: float
    weights: np.ndarray

    def margin(self, rows: Sparse) -> np.ndarray:
        if not len(rows.ends):
            return np.zeros(0)
        x = self.weights[rows.index] * rows.value[:, None]
        sums = _sum(x, rows)
        pairs = (sums[:, 1:] ** 2).sum(1) - _sum((x[:, 1:] ** 2).sum(1), rows)
        return self.bias + sums[:, 0] + 0.5 * pairs

    def predict(self, rows: Sparse) -> np.ndarray:
        return sigmoid(self.margin(rows))


def fit(rows: Sparse, labels: np.ndarray, features: int, rank: int = 8, epochs: int = 8, rate: float = 0.15,
        decay: float = 1e-5, batch: int = 128, seed: int = 7) -> FactorisationMachine:
    """Train on ``rows``; the rarer label weighs as much in all as the more frequent one.

    Few rows are gone through more often, until ``LEAST_UPDATES`` batches have been seen.
    """
    rng = np.random.default_rng(seed)
    weights = np.concatenate([np.zeros((features, 1)), rng.normal(0, 0.05, (features, rank))], 1).astype(np.float32)
    past = np.full((features, 1 + rank), 1e-6, np.float32)
    model = FactorisationMachine(0.0, weights)
    positive = labels.mean() if len(labels) else 0.5
    if positive in (0, 1) or not len(labels):  # one label only, or no rows
        model.bias = {0: -3.0, 1: 3.0}.get(positive, 0.0)
        return model
    weight = np.where(labels > 0, 0.5 / positive, 0.5 / (1 - positive))
    past_bias = 1e-4
    for _ in range(max(epochs, LEAST_UPDATES * batch // len(labels))):
        order = rng.permutation(len(labels))
        for start in range(0, len(order), batch):
            chosen = order[start:start + batch]
            part = rows.take(chosen)
            size = np.diff(part.ends, prepend=0)
            x = weights[part.index] * part.value[:, None]
            sums = _sum(x, part)
            margin = model.bias + sums[:, 0] + 0.5 * ((sums[:, 1:] ** 2).sum(1) - _sum((x[:, 1:] ** 2).sum(1), part))
            error = ((sigmoid(margin) - labels[chosen]) * weight[chosen] / len(chosen)).astype(np.float32)
            slope = np.repeat(sums, size, axis=0) - x
            slope[:, 0] = 1
            slope *= (np.repeat(error, size) * part.value)[:, None]
            order_ = np.argsort(part.index, kind="stable")
            index = part.index[order_]
            at = np.flatnonzero(np.diff(index, prepend=-1))
            slope, touched = np.add.reduceat(slope[order_], at, axis=0), index[at]
            slope += decay * weights[touched]
            past[touched] += slope ** 2
            weights[touched] -= rate * slope / np.sqrt(past[touched])
            total = float(error.sum())
            past_bias += total ** 2
            model.bias -= rate * total / past_bias ** 0.5
    return model
