"""Gradient-boosted trees for two classes, small enough to travel with a job."""

from __future__ import annotations

import numpy as np


class BoostedTrees:
    """Trees of fixed depth on binned features, fitted to the logistic loss.

    Fitting is for bounded samples of feature rows; scoring works on arrays of
    any number of rows.  Without rows of both classes every score is the
    smoothed share of the positive class.
    """

    def __init__(self, x: np.ndarray, y: np.ndarray, rounds: int = 40, depth: int = 3, rate: float = 0.3, bins: int = 48):
        share = (y.sum() + 0.5) / (len(y) + 1)
        self.start, self.depth, self.trees = float(np.log(share / (1 - share))), depth, []
        if len(y) == 0 or y.min() == y.max():
            return
        cuts = [np.unique(np.quantile(column, np.linspace(0, 1, bins))) for column in x.T]
        binned = np.stack([np.searchsorted(c, column) for c, column in zip(cuts, x.T, strict=True)], axis=1)
        score = np.full(len(y), self.start)
        for _ in range(rounds):
            p = 1 / (1 + np.exp(-score))
            gradient, weight = y - p, p * (1 - p)
            node, tests = np.zeros(len(y), np.int64), []
            for level in range(depth):
                for n in range(1 << level):
                    rows = np.flatnonzero(node == n)
                    feature, at = self._best_cut(binned[rows], gradient[rows], weight[rows], bins)
                    tests.append((feature, cuts[feature][min(at, len(cuts[feature]) - 1)]))
                node = 2 * node + self._side(x, node, tests[-(1 << level) :])
            leaves = 1 << depth
            value = rate * np.bincount(node, gradient, leaves) / (np.bincount(node, weight, leaves) + 1)
            self.trees.append((tests, value))
            score += value[node]

    @staticmethod
    def _best_cut(binned: np.ndarray, gradient: np.ndarray, weight: np.ndarray, bins: int) -> tuple[int, int]:
        best = (0.0, 0, bins)
        for feature in range(binned.shape[1]):
            g = np.cumsum(np.bincount(binned[:, feature], gradient, bins + 1))
            w = np.cumsum(np.bincount(binned[:, feature], weight, bins + 1))
            gain = g**2 / (w + 1) + (g[-1] - g) ** 2 / (w[-1] - w + 1) - g[-1] ** 2 / (w[-1] + 1)
            at = int(gain.argmax())
            best = max(best, (float(gain[at]), feature, at))
        return best[1], best[2]

    @staticmethod
    def _side(x: np.ndarray, node: np.ndarray, tests: list[tuple[int, float]]) -> np.ndarray:
        feature, cut = (np.array(part) for part in zip(*tests, strict=True))
        return (x[np.arange(len(x)), feature[node]] > cut[node]).astype(np.int64)

    def probability(self, x: np.ndarray) -> np.ndarray:
        """The probability of the positive class for each row."""
        score = np.full(len(x), self.start)
        for tests, value in self.trees:
            node = np.zeros(len(x), np.int64)
            for level in range(self.depth):
                node = 2 * node + self._side(x, node, tests[(1 << level) - 1 : (2 << level) - 1])
            score += value[node]
        return 1 / (1 + np.exp(-score))
