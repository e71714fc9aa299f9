"""Histogram gradient-boosted trees for two classes, in numpy.

Features are cut into at most 64 bins by their quantiles, so that every split
search is a histogram.  The fitted trees are complete binary trees flattened
into arrays (feature, threshold, leaf value), which a batch of rows descends
together, one vectorised step per level.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS, DEPTH, TREES = 64, 4, 80
LEARNING_RATE, L2, LEAST_ROWS = 0.15, 1.0, 5


@dataclass
class BoostedTrees:
    base: float
    feature: np.ndarray     # (trees, inner nodes)
    threshold: np.ndarray   # (trees, inner nodes); rows at or below go left
    value: np.ndarray       # (trees, leaves)

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row."""
        margin = np.full(len(x), self.base)
        rows = np.arange(len(x))
        inner = self.feature.shape[1]
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(x), np.int64)
            while len(x) and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            margin += value[node - inner] if len(x) else 0
        return 1 / (1 + np.exp(-margin))


def fit(x: np.ndarray, y: np.ndarray, trees: int = TREES, depth: int = DEPTH) -> BoostedTrees:
    """Fit on rows ``x`` (n, features) with labels ``y`` of 0 and 1; without rows every score is 0.5."""
    n, width = x.shape
    inner, leaves = 2**depth - 1, 2**depth
    feature = np.zeros((trees, inner), np.int64)
    threshold = np.full((trees, inner), np.inf)
    value = np.zeros((trees, leaves))
    rate = (y.sum() + 0.5) / (n + 1)
    base = float(np.log(rate / (1 - rate)))
    if n == 0:
        return BoostedTrees(base, feature, threshold, value)
    cuts = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, BINS + 1)[1:-1])) for f in range(width)]
    binned = np.stack([np.searchsorted(cuts[f], x[:, f], side="left") for f in range(width)], 1)
    margin = np.full(n, base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-margin))
        grad, hess = p - y, p * (1 - p)
        node = np.zeros(n, np.int64)
        for level in range(depth):
            first, count = 2**level - 1, 2**level
            local = node - first
            best = np.full(count, 1e-6)
            for f in range(width):
                slot = local * BINS + binned[:, f]
                g, h, c = (np.bincount(slot, w, count * BINS).reshape(count, BINS).cumsum(1)
                           for w in (grad, hess, None))
                total_g, total_h, total_c = g[:, -1:], h[:, -1:], c[:, -1:]
                gain = g**2 / (h + L2) + (total_g - g) ** 2 / (total_h - h + L2) - total_g**2 / (total_h + L2)
                gain[(c < LEAST_ROWS) | (total_c - c < LEAST_ROWS)] = 0
                gain[:, len(cuts[f]):] = 0
                at = gain.argmax(1)
                top = gain[np.arange(count), at]
                for k in np.flatnonzero(top > best):
                    best[k] = top[k]
                    feature[t, first + k], threshold[t, first + k] = f, cuts[f][at[k]]
            node = 2 * node + 1 + (x[np.arange(n), feature[t, node]] > threshold[t, node])
        leaf = node - inner
        g, h = np.bincount(leaf, grad, leaves), np.bincount(leaf, hess, leaves)
        value[t] = -LEARNING_RATE * g / (h + L2)
        margin += value[t, leaf]
    return BoostedTrees(base, feature, threshold, value)
