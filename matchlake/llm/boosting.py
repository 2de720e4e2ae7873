"""A small gradient-boosted tree classifier for short feature rows.

It is fitted on the driver from a bounded sample and applied inside tasks, so
the fitted trees travel with the function that uses them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np


@dataclass
class BoostedTrees:
    """Logistic gradient boosting with trees of fixed depth over binned features."""

    rounds: int = 40
    depth: int = 3
    rate: float = 0.3
    bins: int = 32
    least: float = 5.0  # smallest sum of hessians in a leaf
    _trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = field(default_factory=list)
    _start: float = 0.0

    def fit(self, rows: np.ndarray, labels: np.ndarray) -> BoostedTrees:
        """Fit to ``rows`` (n, features) and 0/1 ``labels``; one class only gives its constant probability."""
        share = np.clip(labels.mean() if len(labels) else 0.0, 1e-4, 1 - 1e-4)
        self._trees, self._start = [], float(np.log(share / (1 - share)))
        if len(labels) == 0 or labels.min() == labels.max():
            return self
        edges = [np.unique(np.quantile(c, np.linspace(0, 1, self.bins + 1)[1:-1])) for c in rows.T]
        binned = np.stack([np.searchsorted(e, c, side="left") for e, c in zip(edges, rows.T, strict=True)], axis=1)
        score = np.full(len(rows), self._start)
        for _ in range(self.rounds):
            chance = 1 / (1 + np.exp(-score))
            tree = self._grow(binned, edges, labels - chance, chance * (1 - chance))
            self._trees.append(tree)
            score += self._apply(tree, rows)
        return self

    def _grow(self, binned: np.ndarray, edges: list[np.ndarray], slope: np.ndarray, bend: np.ndarray):
        """One tree: split feature and threshold of each inner node, value of each leaf."""
        inner = 2**self.depth - 1
        feature, threshold = np.zeros(inner, np.int64), np.full(inner, np.inf)
        at = np.zeros(len(binned), np.int64)
        for node in range(inner):
            here = np.flatnonzero(at == node)
            best = 1e-9
            total, weight = slope[here].sum(), bend[here].sum()
            for f, edge in enumerate(edges):
                if len(edge) == 0 or weight < 2 * self.least:
                    continue
                left = np.cumsum(np.bincount(binned[here, f], slope[here], len(edge) + 1))[:-1]
                size = np.cumsum(np.bincount(binned[here, f], bend[here], len(edge) + 1))[:-1]
                gain = left**2 / (size + 1) + (total - left) ** 2 / (weight - size + 1) - total**2 / (weight + 1)
                gain[(size < self.least) | (weight - size < self.least)] = 0
                if gain.max() > best:
                    best, feature[node], threshold[node] = gain.max(), f, edge[gain.argmax()]
            if np.isfinite(threshold[node]):
                right = binned[here, feature[node]] > np.searchsorted(edges[feature[node]], threshold[node])
            else:
                right = np.zeros(len(here), bool)
            at[here] = 2 * node + 1 + right
        leaf = at - inner
        top, bottom = np.bincount(leaf, slope, inner + 1), np.bincount(leaf, bend, inner + 1)
        return feature, threshold, self.rate * top / (bottom + 1)

    def _apply(self, tree: tuple, rows: np.ndarray) -> np.ndarray:
        feature, threshold, value = tree
        at = np.zeros(len(rows), np.int64)
        for _ in range(self.depth):
            at = 2 * at + 1 + (rows[np.arange(len(rows)), feature[at]] > threshold[at])
        return value[at - len(feature)]

    def chances(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for every row."""
        score = np.full(len(rows), self._start)
        for tree in self._trees:
            score += self._apply(tree, rows)
        return 1 / (1 + np.exp(-score))


def precise_threshold(chances: np.ndarray, labels: np.ndarray, precision: float) -> float:
    """Smallest cut on ``chances`` whose selection has at least ``precision``; infinity if there is none."""
    if len(labels) == 0:
        return float("inf")
    order = np.argsort(-chances, kind="stable")
    ranked, hits = chances[order], np.cumsum(labels[order])
    last_of_tie = np.append(ranked[1:] != ranked[:-1], True)
    good = last_of_tie & (hits >= precision * np.arange(1, len(ranked) + 1))
    return float(ranked[np.flatnonzero(good)[-1]]) if good.any() else float("inf")
