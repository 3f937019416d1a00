"""Gradient-boosted decision trees for a yes-or-no label, for bounded samples of numeric features."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostedTrees:
    """Full binary trees of one depth. Node ``i`` has the children ``2 i + 1`` and ``2 i + 2``.

    ``feature`` and ``threshold`` have a row a tree and a column an inner node,
    ``value`` a column a leaf.
    """

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """The log odds of a yes for each row."""
        rows, inner = np.arange(len(features)), self.feature.shape[1]
        total = np.zeros(len(features))
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            at = np.zeros(len(features), np.int64)
            while at[0] < inner if len(at) else False:
                at = 2 * at + 1 + (features[rows, feature[at]] > threshold[at])
            total += value[at - inner]
        return total


def fit(
    features: np.ndarray, labels: np.ndarray, rounds: int = 60, depth: int = 5, rate: float = 0.2, bins: int = 32, smooth: float = 1.0
) -> BoostedTrees:
    """Fits trees to the log loss with Newton steps on binned features."""
    n, width = features.shape
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in features.T]
    binned = np.stack([np.searchsorted(e, column, side="left") for e, column in zip(edges, features.T)], axis=1)
    inner, leaves = 2**depth - 1, 2**depth
    trees = [np.zeros((rounds, inner), np.int64), np.full((rounds, inner), np.inf), np.zeros((rounds, leaves))]
    scores = np.zeros(n)
    offsets = np.arange(width) * bins
    for tree in range(rounds):
        share = 1 / (1 + np.exp(-scores))
        slope, bend = labels - share, share * (1 - share)
        at = np.zeros(n, np.int64)
        for level in range(depth):
            first, count = 2**level - 1, 2**level
            cells = ((at - first)[:, None] * width * bins + offsets + binned).ravel()
            g, h = (
                np.bincount(cells, np.repeat(x, width), count * width * bins).reshape(count, width, bins).cumsum(axis=2)
                for x in (slope, bend)
            )
            all_g, all_h = g[:, :, -1:], h[:, :, -1:]
            gain = g**2 / (h + smooth) + (all_g - g) ** 2 / (all_h - h + smooth) - all_g**2 / (all_h + smooth)
            best = gain[:, :, :-1].reshape(count, -1).argmax(axis=1)
            feature, cut = best // (bins - 1), best % (bins - 1)
            for node in range(count):
                own = edges[feature[node]]
                trees[0][tree, first + node] = feature[node]
                if cut[node] < len(own):
                    trees[1][tree, first + node] = own[cut[node]]
            node = at - first
            at = 2 * at + 1 + (features[np.arange(n), feature[node]] > trees[1][tree, at])
        leaf = at - inner
        value = rate * np.bincount(leaf, slope, leaves) / (np.bincount(leaf, bend, leaves) + smooth)
        trees[2][tree] = value
        scores += value[leaf]
    return BoostedTrees(*trees)
