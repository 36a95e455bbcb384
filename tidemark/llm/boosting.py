"""Gradient-boosted decision trees for two classes, in NumPy."""

from __future__ import annotations

import numpy as np


class BoostedTrees:
    """Trees of equal depth over binned features, fitted to the logistic loss."""

    def __init__(self, rounds: int = 80, depth: int = 4, rate: float = 0.2, bins: int = 32):
        self.rounds, self.depth, self.rate, self.bins = rounds, depth, rate, bins
        self.trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        cuts = [np.unique(np.quantile(c, np.linspace(0, 1, self.bins + 1)[1:-1])) for c in x.T]
        binned = np.array([np.searchsorted(c, v, side="left") for c, v in zip(cuts, x.T)])
        margin = np.zeros(len(y))
        for _ in range(self.rounds):
            p = 1 / (1 + np.exp(-margin))
            tree, leaf = self._grow(binned, cuts, y - p, p * (1 - p))
            self.trees.append(tree)
            margin += tree[2][leaf]
        return self

    def _grow(self, binned, cuts, gradient, weight):
        """One tree, level by level; where no split helps, all rows go left."""
        features = np.zeros(2 ** self.depth - 1, int)
        limits = np.full(2 ** self.depth - 1, np.inf)
        node = np.zeros(len(gradient), int)
        for level in range(self.depth):
            n, first = 2 ** level, 2 ** level - 1
            best = np.full(n, 1e-6)
            for f, column in enumerate(binned):
                cell = node * (self.bins + 1) + column
                g, h = (np.bincount(cell, v, n * (self.bins + 1)).reshape(n, -1).cumsum(1) for v in (gradient, weight))
                value = lambda a, b: a * a / (b + 1)
                gain = value(g, h) + value(g[:, -1:] - g, h[:, -1:] - h) - value(g[:, -1:], h[:, -1:])
                gain = gain[:, :len(cuts[f])]
                if not gain.shape[1]:
                    continue
                at = gain.argmax(1)
                for k in np.flatnonzero(gain[np.arange(n), at] > best):
                    best[k] = gain[k, at[k]]
                    features[first + k], limits[first + k] = f, cuts[f][at[k]]
            split, limit = features[first + node], limits[first + node]
            positions = np.array([np.searchsorted(cuts[f], v) if np.isfinite(v) else self.bins + 1
                                  for f, v in zip(features[first:first + n], limits[first:first + n])])
            node = 2 * node + (binned[split, np.arange(len(node))] > positions[node])
        sums = [np.bincount(node, v, 2 ** self.depth) for v in (gradient, weight)]
        return (features, limits, self.rate * sums[0] / (sums[1] + 1)), node

    def probability(self, x: np.ndarray) -> np.ndarray:
        margin, rows = np.zeros(len(x)), np.arange(len(x))
        for features, limits, leaves in self.trees:
            node = np.zeros(len(x), int)
            for level in range(self.depth):
                at = 2 ** level - 1 + node
                node = 2 * node + (x[rows, features[at]] > limits[at])
            margin += leaves[node]
        return 1 / (1 + np.exp(-margin))
