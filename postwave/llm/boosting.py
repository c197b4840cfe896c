"""Gradient-boosted trees for small tables of numbers and calibrated thresholds."""

import numpy as np


class BoostedTrees:
    """Logistic boosting with trees that ask the same question at all nodes of a level."""

    def __init__(self, trees: int = 80, depth: int = 4, rate: float = 0.3):
        self.trees, self.depth, self.rate = trees, depth, rate
        self.levels: list[tuple[list[tuple[int, float]], np.ndarray]] = []
        self.base = 0.0

    def fit(self, x: np.ndarray, y: np.ndarray, weight: np.ndarray, cuts: list[np.ndarray]) -> "BoostedTrees":
        """Fit rows that stand for ``weight`` equal ones each; questions compare a column with one of its ``cuts``."""
        mean = np.average(y, weights=weight)
        self.base = float(np.log((mean + 1e-3) / (1 - mean + 1e-3)))
        binned = [np.searchsorted(c, column, side="left") for c, column in zip(cuts, x.T)]
        score = np.full(len(y), self.base)
        for _ in range(self.trees):
            chance = 1 / (1 + np.exp(-score))
            slope, curve = weight * (y - chance), weight * chance * (1 - chance)
            leaf, questions = np.zeros(len(y), np.int64), []
            for _ in range(self.depth):
                questions.append(self._best(leaf, binned, cuts, slope, curve))
                leaf = leaf * 2 + (x[:, questions[-1][0]] > questions[-1][1])
            size = 2 ** self.depth
            values = self.rate * (np.bincount(leaf, slope, size) / (np.bincount(leaf, curve, size) + 0.1))
            self.levels.append((questions, values))
            score += values[leaf]
        return self

    def _best(self, leaf, binned, cuts, slope, curve):
        leaves, best = int(leaf.max()) + 1, (-1.0, (0, np.inf))
        for feature, (bin_of, cut) in enumerate(zip(binned, cuts)):
            shape = (leaves, len(cut) + 1)
            at = leaf * shape[1] + bin_of
            left_s, left_c = (np.bincount(at, w, leaves * shape[1]).reshape(shape).cumsum(1) for w in (slope, curve))
            right_s, right_c = left_s[:, -1:] - left_s, left_c[:, -1:] - left_c
            gain = (left_s ** 2 / (left_c + 0.1) + right_s ** 2 / (right_c + 0.1)).sum(0)[:-1]
            if len(gain) and gain.max() > best[0]:
                best = (float(gain.max()), (feature, float(cut[gain.argmax()])))
        return best[1]

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probability of the positive class for each row."""
        score = np.full(len(x), self.base)
        for questions, values in self.levels:
            leaf = np.zeros(len(x), np.int64)
            for feature, cut in questions:
                leaf = leaf * 2 + (x[:, feature] > cut)
            score += values[leaf]
        return 1 / (1 + np.exp(-score))


def calibrated_threshold(chance: np.ndarray, y: np.ndarray, weight: np.ndarray, precision: float) -> float:
    """The lowest score above which held-out rows reach ``precision``; infinite if none does.

    Each row stands for ``weight`` equal ones.
    """
    order = np.argsort(-chance, kind="stable")
    share = np.cumsum((weight * y)[order]) / np.cumsum(weight[order])
    last_of_tie = np.append(np.diff(chance[order]) != 0, True)[:len(y)]
    good = np.flatnonzero((share >= precision) & last_of_tie)
    return float(chance[order][good[-1]]) if len(good) else np.inf
