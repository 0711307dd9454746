"""Histogram gradient-boosted trees for two classes, in numpy.

Features are cut into a few bins once, so the best split of a node is found
from sums per bin. Trees are complete binary trees laid out in arrays: node
``i`` has the children ``2 i + 1`` and ``2 i + 2``, and all rows walk down all
trees with a handful of array operations.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Trees:
    start: float  # log odds before any tree
    feature: np.ndarray  # trees x inner nodes
    threshold: np.ndarray  # rows with a larger value go right
    value: np.ndarray  # trees x leaves

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """The probability of class 1 for each row of features."""
        total, at_row = np.full(len(rows), self.start), np.arange(len(rows))
        inner = self.feature.shape[1] if len(self.feature) else 0
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(rows), np.int64)
            while inner and node[:1].size and node[0] < inner:
                node = 2 * node + 1 + (rows[at_row, feature[node]] > threshold[node])
            total += value[node - inner]
        return 1 / (1 + np.exp(-total))


def fit(
    rows: np.ndarray, labels: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15, bins: int = 64, smooth: float = 1.0, least: int = 5
) -> Trees:
    """Fit ``labels`` (0 or 1). With a single class, or no rows, every row gets the share of class 1 (0.5 without rows)."""
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    start, inner, leaves = float(np.log(share / (1 - share))), 2**depth - 1, 2**depth
    if len(np.unique(labels)) < 2:
        none = np.zeros((0, inner))
        return Trees(start, none.astype(int), none, np.zeros((0, leaves)))
    n, width = rows.shape
    edges = [np.unique(np.quantile(rows[:, f], np.linspace(0, 1, bins + 1)[1:-1])) for f in range(width)]
    binned = np.column_stack([np.searchsorted(e, rows[:, f]) for f, e in enumerate(edges)])  # bin b: value <= edge b
    flat = binned + np.arange(width) * bins
    total = np.full(n, start)
    made = Trees(start, np.zeros((trees, inner), int), np.full((trees, inner), np.inf), np.zeros((trees, leaves)))
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, curve = labels - p, p * (1 - p)
        node = np.zeros(n, np.int64)
        for level in range(depth):
            first, here = 2**level - 1, 2**level
            key = ((node - first)[:, None] * (width * bins) + flat).ravel()

            def through(weights: np.ndarray) -> np.ndarray:
                sums = np.bincount(key, np.repeat(weights, width), here * width * bins)
                return sums.reshape(here, width, bins).cumsum(axis=2)

            g, h, c = through(slope), through(curve), through(np.ones(n))
            all_g, all_h, all_c = g[:, :, -1:], h[:, :, -1:], c[:, :, -1:]
            gain = g**2 / (h + smooth) + (all_g - g) ** 2 / (all_h - h + smooth) - all_g**2 / (all_h + smooth)
            gain[(c < least) | (all_c - c < least)] = 0
            best = gain.reshape(here, -1).argmax(axis=1)
            for k in np.flatnonzero(gain.reshape(here, -1)[np.arange(here), best] > 1e-9):
                feature, cut = divmod(int(best[k]), bins)
                made.feature[t, first + k], made.threshold[t, first + k] = feature, edges[feature][cut]
            node = 2 * node + 1 + (rows[np.arange(n), made.feature[t, node]] > made.threshold[t, node])
        leaf = node - inner
        made.value[t] = rate * np.bincount(leaf, slope, leaves) / (np.bincount(leaf, curve, leaves) + smooth)
        total += made.value[t, leaf]
    return made
