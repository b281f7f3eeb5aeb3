"""Sparse softmax regression trained online, shared by the text classifiers."""

from __future__ import annotations

import numpy as np


def softmax(logits: np.ndarray) -> np.ndarray:
    """Row-wise class probabilities."""
    e = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def train_ftrl(
    rows: list[tuple[np.ndarray, np.ndarray]],
    targets: np.ndarray,
    n_features: int,
    alpha: float = 0.5,
    beta: float = 1.0,
    l1: float = 0.1,
    l2: float = 0.1,
    epochs: int = 4,
    seed: int = 0,
) -> np.ndarray:
    """Weights ``(n_features + 1, classes)`` by follow-the-regularised-leader with an elastic net.

    ``rows`` holds per example the distinct feature indices and their values;
    ``targets`` its class probabilities, so soft labels work too. The last
    feature is the bias, which carries no penalty. ``l1`` keeps a feature at
    exactly zero until its summed gradient exceeds it.
    """
    classes = targets.shape[1]
    z = np.zeros((n_features + 1, classes))
    n = np.zeros((n_features + 1, classes))
    order = np.random.default_rng(seed)

    def weights(z: np.ndarray, n: np.ndarray, l1: np.ndarray | float, l2: np.ndarray | float) -> np.ndarray:
        shrunk = np.sign(z) * np.maximum(np.abs(z) - l1, 0)
        return -shrunk / ((beta + np.sqrt(n)) / alpha + l2)

    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            index = np.append(rows[i][0], n_features)
            value = np.append(rows[i][1], 1.0)[:, None]
            penalty = (index != n_features)[:, None]
            w = weights(z[index], n[index], l1 * penalty, l2 * penalty)
            g = value * (softmax((value * w).sum(axis=0)) - targets[i])
            grown = n[index] + g * g
            z[index] += g - (np.sqrt(grown) - np.sqrt(n[index])) / alpha * w
            n[index] = grown
    penalty = np.ones((n_features + 1, 1))
    penalty[-1] = 0
    return weights(z, n, l1 * penalty, l2 * penalty)
