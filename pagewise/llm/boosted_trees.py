"""Small gradient-boosted trees for two classes, in numpy."""

from __future__ import annotations

import numpy as np


class BoostedTrees:
    """Adds up shallow regression trees fitted to the gradient of the logistic loss.

    Each tree has all its splits of one depth level on the same feature and threshold, so a row's leaf is a number whose
    bits are the outcomes of the splits.
    """

    def __init__(self, trees: int = 40, depth: int = 4, rate: float = 0.3, cuts: int = 16, ridge: float = 1.0):
        self.trees, self.depth, self.rate, self.cuts, self.ridge = trees, depth, rate, cuts, ridge
        self.model: list[tuple[list[tuple[int, float]], np.ndarray]] = []

    def fit(self, rows: np.ndarray, labels: np.ndarray) -> BoostedTrees:
        grid = [np.unique(np.quantile(column, np.linspace(0.02, 0.98, self.cuts))) for column in rows.T]
        tests = [(f, float(t)) for f, values in enumerate(grid) for t in values]
        outcomes = np.array([rows[:, f] > t for f, t in tests])
        odds = np.zeros(len(rows))
        for _ in range(self.trees):
            share = 1 / (1 + np.exp(-odds))
            gradient, weight = labels - share, share * (1 - share)
            leaf, splits = np.zeros(len(rows), int), []
            for _ in range(self.depth):
                gains = [self._gain(leaf * 2 + o, gradient, weight, len(splits)) for o in outcomes]
                best = int(np.argmax(gains))
                splits.append(tests[best])
                leaf = leaf * 2 + outcomes[best]
            up, down = (np.bincount(leaf, x, 1 << self.depth) for x in (gradient, weight))
            values = self.rate * up / (down + self.ridge)
            odds += values[leaf]
            self.model.append((splits, values))
        return self

    def _gain(self, leaf: np.ndarray, gradient: np.ndarray, weight: np.ndarray, level: int) -> float:
        size = 2 << level
        return float((np.bincount(leaf, gradient, size) ** 2 / (np.bincount(leaf, weight, size) + self.ridge)).sum())

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The chance of class 1 for each row."""
        odds = np.zeros(len(rows))
        for splits, values in self.model:
            leaf = np.zeros(len(rows), int)
            for feature, threshold in splits:
                leaf = leaf * 2 + (rows[:, feature] > threshold)
            odds += values[leaf]
        return 1 / (1 + np.exp(-odds))


def threshold_for(scores: np.ndarray, labels: np.ndarray, precision: float) -> float:
    """The lowest score from which on at least ``precision`` of the rows are of class 1; 1.1 if there is none."""
    order = np.argsort(-scores, kind="stable")
    right = np.cumsum(labels[order]) / np.arange(1, len(order) + 1)
    ends = np.append(scores[order][1:] != scores[order][:-1], True)
    good = np.flatnonzero((right >= precision) & ends)
    return float(scores[order][good[-1]]) if len(good) else 1.1
