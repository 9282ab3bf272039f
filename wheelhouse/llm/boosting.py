"""Gradient-boosted trees for a few numeric features and some thousand rows."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

ROUNDS = 60
DEPTH = 3
RATE = 0.2
CUTS = 16
LEAST_ROWS = 10


@dataclass
class Tree:
    """A split (rows with ``feature`` <= ``cut`` go left) or, without a feature, a value."""

    value: float = 0.0
    feature: int | None = None
    cut: float = 0.0
    left: Tree | None = None
    right: Tree | None = None

    def __call__(self, x: np.ndarray) -> np.ndarray:
        if self.feature is None:
            return np.full(len(x), self.value)
        return np.where(x[:, self.feature] <= self.cut, self.left(x), self.right(x))


def grow(x: np.ndarray, slope: np.ndarray, bend: np.ndarray, depth: int = DEPTH) -> Tree:
    """Tree that lowers the logistic loss most, given its first and second derivatives."""
    worth = lambda rows: slope[rows].sum() ** 2 / (bend[rows].sum() + 1)
    best, every = (1e-6, None, 0.0), np.ones(len(x), bool)
    for feature in range(x.shape[1]) if depth else ():
        for cut in np.unique(np.quantile(x[:, feature], np.linspace(0, 1, CUTS), method="lower"))[:-1]:
            low = x[:, feature] <= cut
            if LEAST_ROWS <= low.sum() <= len(x) - LEAST_ROWS:
                best = max(best, (worth(low) + worth(~low) - worth(every), feature, cut), key=lambda b: b[0])
    _, feature, cut = best
    if feature is None:
        return Tree(-slope.sum() / (bend.sum() + 1))
    low = x[:, feature] <= cut
    parts = [grow(x[rows], slope[rows], bend[rows], depth - 1) for rows in (low, ~low)]
    return Tree(0.0, feature, cut, *parts)


def probability(trees: list[Tree], x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-RATE * sum((t(x) for t in trees), np.zeros(len(x)))))


def boost(x: np.ndarray, label: np.ndarray) -> list[Tree]:
    """Trees whose scaled sum is the log-odds of ``label`` (0 or 1)."""
    trees, total = [], np.zeros(len(x))
    for _ in range(ROUNDS):
        p = 1 / (1 + np.exp(-total))
        trees.append(grow(x, p - label, p * (1 - p)))
        total += RATE * trees[-1](x)
    return trees
