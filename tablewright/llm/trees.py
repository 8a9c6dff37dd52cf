"""Gradient-boosted trees with isotonic calibration for small tables of dense features."""

from __future__ import annotations

import numpy as np

BINS = 48


class BoostedTrees:
    """Logistic boosting of trees of fixed depth on binned features.

    A tree is an array of splits in heap order and one of leaf values. Without rows of both
    labels the score is the share of ones.
    """

    def __init__(self, trees: int = 80, depth: int = 3, rate: float = 0.15, least: float = 3.0):
        self.n_trees, self.depth, self.rate, self.least = trees, depth, rate, least
        self.trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self.base = 0.0

    def _binned(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, c, "right") for e, c in zip(self.edges, x.T, strict=True)], axis=1)

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        share = (y.sum() + 0.5) / (len(y) + 1)
        self.base = float(np.log(share / (1 - share)))
        # Edges halfway between distinct values, so that rare values keep bins of their own.
        self.edges = []
        for column in x.T:
            values = np.unique(column)
            if len(values) > BINS:
                values = np.unique(np.quantile(values, np.linspace(0, 1, BINS)))
            self.edges.append((values[1:] + values[:-1]) / 2)
        if not 0 < y.sum() < len(y):
            return self
        binned, margin = self._binned(x), np.full(len(y), self.base)
        for _ in range(self.n_trees):
            p = 1 / (1 + np.exp(-margin))
            tree = self._grow(binned, y - p, p * (1 - p))
            self.trees.append(tree)
            margin += self._values(tree, binned)
        return self

    def _grow(self, x: np.ndarray, gradient: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        inner = 2**self.depth - 1
        feature, cut = np.zeros(inner, np.int64), np.full(inner, BINS + 1)
        node = np.zeros(len(x), np.int64)
        for at in range(inner):
            rows = np.flatnonzero(node == at)
            best = 1e-6
            g, h = gradient[rows], weight[rows]
            whole = g.sum() ** 2 / (h.sum() + 1)
            for k in range(x.shape[1]):
                left_g = np.cumsum(np.bincount(x[rows, k], g, BINS + 1))[:-1]
                left_h = np.cumsum(np.bincount(x[rows, k], h, BINS + 1))[:-1]
                right_g, right_h = g.sum() - left_g, h.sum() - left_h
                gain = left_g**2 / (left_h + 1) + right_g**2 / (right_h + 1) - whole
                gain[np.minimum(left_h, right_h) < self.least / 10] = 0
                if gain.max() > best:
                    best, feature[at], cut[at] = gain.max(), k, int(gain.argmax()) + 1
            node[rows] = 2 * at + 1 + (x[rows, feature[at]] >= cut[at])
        leaf = node - inner
        n = 2**self.depth
        values = np.bincount(leaf, gradient, n) / (np.bincount(leaf, weight, n) + 1)
        return feature, cut, self.rate * values

    def _values(self, tree: tuple[np.ndarray, np.ndarray, np.ndarray], binned: np.ndarray) -> np.ndarray:
        feature, cut, values = tree
        node, rows = np.zeros(len(binned), np.int64), np.arange(len(binned))
        for _ in range(self.depth):
            node = 2 * node + 1 + (binned[rows, feature[node]] >= cut[node])
        return values[node - len(feature)]

    def margins(self, x: np.ndarray) -> np.ndarray:
        binned, total = self._binned(x), np.full(len(x), self.base)
        for tree in self.trees:
            total += self._values(tree, binned)
        return total


class IsotonicCurve:
    """The best non-decreasing map from margins to the share of ones."""

    def __init__(self, margins: np.ndarray, y: np.ndarray):
        order = np.argsort(margins, kind="stable")
        blocks: list[list[float]] = []
        for m, label in zip(margins[order].tolist(), y[order].tolist(), strict=True):
            blocks.append([label, 1, m, m])
            while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
                total, count, _, high = blocks.pop()
                blocks[-1] = [blocks[-1][0] + total, blocks[-1][1] + count, blocks[-1][2], high]
        # Half a row of either label keeps small blocks away from certainty.
        self.at = np.array([end for _, _, low, high in blocks for end in (low, high)])
        self.share = np.array([(total + 0.5 * (total > 0)) / (count + 1.0 * (total > 0)) for total, count, _, _ in blocks for _ in "ab"])
        self.share = np.maximum.accumulate(self.share)

    def __call__(self, margins: np.ndarray) -> np.ndarray:
        return np.interp(margins, self.at, self.share)
