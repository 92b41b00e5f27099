"""A small random forest for models that are fitted on a bounded sample and applied within tasks."""

from __future__ import annotations

import numpy as np


class Forest:
    """Binary classification by the mean of decision trees.

    Every tree sees a bootstrap sample, and each of its splits the best of a
    few random features. A node is (feature, threshold, left, right, share),
    with feature -1 for leaves.
    """

    def __init__(self, rows: np.ndarray, labels: np.ndarray, trees: int = 40, depth: int = 8, seed: int = 7):
        self.random = np.random.default_rng(seed)
        self.prior = labels.sum() / (len(labels) + 1)
        self.trees = []
        for _ in range(trees if len(np.unique(labels)) > 1 else 0):
            drawn = self.random.integers(0, len(rows), len(rows))
            nodes: list[list[float]] = []
            self.grow(nodes, rows[drawn], labels[drawn], depth)
            self.trees.append(np.array(nodes))

    def grow(self, nodes: list[list[float]], rows: np.ndarray, labels: np.ndarray, depth: int) -> int:
        at, share = len(nodes), labels.mean()
        nodes.append([-1, 0, 0, 0, share])
        split = self.split(rows, labels) if depth and 0 < share < 1 else None
        if split:
            feature, threshold = split
            low = rows[:, feature] <= threshold
            left = self.grow(nodes, rows[low], labels[low], depth - 1)
            right = self.grow(nodes, rows[~low], labels[~low], depth - 1)
            nodes[at] = [feature, threshold, left, right, share]
        return at

    def split(self, rows: np.ndarray, labels: np.ndarray) -> tuple[int, float] | None:
        """The feature and threshold that leave the least impurity, or none if all rows look alike."""
        best, chosen = np.inf, None
        some = self.random.permutation(rows.shape[1])[: max(1, int(np.sqrt(rows.shape[1])) + 1)]
        for feature in some.tolist():
            order = np.argsort(rows[:, feature], kind="stable")
            values, ones = rows[order, feature], np.cumsum(labels[order])
            ends = np.flatnonzero(values[1:] > values[:-1])
            if not len(ends):
                continue
            n, left = ends + 1, ones[ends]
            right, rest = ones[-1] - left, len(rows) - n
            impurity = left * (n - left) / n + right * (rest - right) / rest
            if impurity.min() < best:
                at = ends[impurity.argmin()]
                best, chosen = impurity.min(), (feature, float(values[at] + values[at + 1]) / 2)
        return chosen

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The mean share of label 1 in the leaves that each row reaches."""
        if not self.trees:
            return np.full(len(rows), self.prior)
        total = np.zeros(len(rows))
        for nodes in self.trees:
            at = np.zeros(len(rows), np.int64)
            while (inner := np.flatnonzero(nodes[at, 0] >= 0)).size:
                node = nodes[at[inner]]
                low = rows[inner, node[:, 0].astype(np.int64)] <= node[:, 1]
                at[inner] = np.where(low, node[:, 2], node[:, 3])
            total += nodes[at, 4]
        return total / len(self.trees)
