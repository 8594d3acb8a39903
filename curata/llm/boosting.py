"""A small gradient-boosted tree classifier with isotonic calibration, for bounded samples."""

from __future__ import annotations

import numpy as np

BINS, DEPTH, ROUNDS, RATE, SHRINK = 32, 3, 40, 0.2, 1.0


def best_split(binned: np.ndarray, gradient: np.ndarray, curvature: np.ndarray) -> tuple[int, int]:
    """The feature and bin whose threshold gains most in a node; (0, BINS) where none does."""
    best, at = 1e-6, (0, BINS)
    total_g, total_h = gradient.sum(), curvature.sum()
    for feature in range(binned.shape[1]):
        g = np.bincount(binned[:, feature], gradient, BINS + 1).cumsum()
        h = np.bincount(binned[:, feature], curvature, BINS + 1).cumsum()
        gain = g**2 / (h + SHRINK) + (total_g - g)**2 / (total_h - h + SHRINK) - total_g**2 / (total_h + SHRINK)
        if (k := int(gain.argmax())) < BINS and gain[k] > best:
            best, at = gain[k], (feature, k)
    return at


class BoostedTrees:
    """Logistic boosting over binned features; scores are raw log-odds."""

    def __init__(self, features: np.ndarray, labels: np.ndarray):
        self.edges = [np.quantile(column, np.linspace(0, 1, BINS + 1)[1:]) for column in features.T]
        share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
        self.start, self.trees = float(np.log(share / (1 - share))), []
        binned, raw = self.binned(features), np.full(len(labels), self.start)
        for _ in range(ROUNDS):
            p = 1 / (1 + np.exp(-raw))
            gradient, curvature = labels - p, p * (1 - p)
            node, splits = np.zeros(len(labels), int), []
            for level in range(DEPTH):
                level_splits = np.array([best_split(binned[at], gradient[at], curvature[at])
                                         for k in range(1 << level) for at in [node == k]])
                splits.append(level_splits)
                node = self.descend(binned, node, level_splits)
            leaves = np.bincount(node, gradient, 1 << DEPTH) / (np.bincount(node, curvature, 1 << DEPTH) + SHRINK)
            self.trees.append((splits, RATE * leaves))
            raw += RATE * leaves[node]

    def binned(self, features: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(edges, column) for edges, column in zip(self.edges, features.T)])

    @staticmethod
    def descend(binned: np.ndarray, node: np.ndarray, splits: np.ndarray) -> np.ndarray:
        feature, threshold = splits[node].T
        return 2 * node + (binned[np.arange(len(binned)), feature] > threshold)

    def raw(self, features: np.ndarray) -> np.ndarray:
        binned, out = self.binned(features), np.full(len(features), self.start)
        for splits, leaves in self.trees:
            node = np.zeros(len(features), int)
            for level_splits in splits:
                node = self.descend(binned, node, level_splits)
            out += leaves[node]
        return out


def isotonic_knots(raw: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Points of the non-decreasing map from raw scores to the share of positive labels.

    Neighbouring blocks whose shares fall are pooled; interpolate between the points.
    """
    blocks: list[list[float]] = []  # sum of labels, rows, sum of scores
    for x, y in sorted(zip(raw.tolist(), labels.tolist())):
        blocks.append([y, 1, x])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    shares = np.array([(y + 0.01) / (n + 0.02) for y, n, _ in blocks])
    return np.array([x / n for _, n, x in blocks]), np.maximum.accumulate(shares)
