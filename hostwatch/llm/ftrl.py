"""Logistic regression trained by follow-the-regularised-leader, for rows with few of many features.

Every weight has its own learning rate, and stays at exactly zero until the evidence for it exceeds the L1
penalty. Training is one pass after another over rows in a fixed order, so it runs in one task over a sample
of stated size; the weights that result are few and are broadcast.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

#: Feature numbers without repeats, their values, and the number of the row's class.
Row = tuple[np.ndarray, np.ndarray | float, int]


@dataclass(frozen=True)
class Penalties:
    rate: float = 0.1
    smoothing: float = 1.0
    l1: float = 1.0
    l2: float = 1.0


def softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def train(rows: Iterable[Row], features: int, classes: int, passes: int, penalties: Penalties) -> np.ndarray:
    """Weights of shape (features + 1, classes), the last row holding the unpenalised intercepts.

    With one class, its weights are those of a binary model for label 1 against label 0.
    """
    sums, squares = np.zeros((2, features + 1, classes))
    l1 = np.full(features + 1, penalties.l1)
    l2 = np.full(features + 1, penalties.l2)
    l1[-1] = l2[-1] = 0
    targets = np.eye(classes) if classes > 1 else np.array([[0.0], [1.0]])

    def weights(at) -> np.ndarray:
        z = sums[at]
        excess = np.sign(z) * np.maximum(np.abs(z) - l1[at][:, None], 0)
        return -excess / ((penalties.smoothing + np.sqrt(squares[at])) / penalties.rate + l2[at][:, None])

    for _ in range(passes):
        for at, values, label in rows:
            at = np.append(at, features)
            x = np.append(np.broadcast_to(values, len(at) - 1), 1.0)
            w = weights(at)
            scores = x @ w
            guess = softmax(scores) if classes > 1 else 1 / (1 + np.exp(-np.clip(scores, -50, 50)))
            slope = x[:, None] * (guess - targets[label])
            old = squares[at]
            new = old + slope * slope
            sums[at] += slope - (np.sqrt(new) - np.sqrt(old)) / penalties.rate * w
            squares[at] = new
    return weights(np.arange(features + 1))
