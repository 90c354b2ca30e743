"""Small gradient-boosted trees on NumPy arrays, for models that a task carries along."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Tree(NamedTuple):
    """A complete binary tree in level order; a row goes right if its feature exceeds the border."""

    feature: np.ndarray
    border: np.ndarray
    leaf: np.ndarray


def _grow(bins: np.ndarray, borders: list[np.ndarray], slope: np.ndarray, weight: np.ndarray, depth: int) -> Tree:
    """Split every node of a level on the feature and border with the largest gain."""
    rows, features = bins.shape
    width = max(len(b) for b in borders) + 1
    feature, border = np.zeros(2**depth - 1, int), np.full(2**depth - 1, np.inf)
    node = np.zeros(rows, int)
    for level in range(depth):
        nodes = 2**level
        gains = np.full((features, nodes, width), -np.inf)
        for f in range(features):
            at = node * width + bins[:, f]
            g = np.bincount(at, slope, nodes * width).reshape(nodes, width)
            h = np.bincount(at, weight, nodes * width).reshape(nodes, width)
            left_g, left_h = g.cumsum(1), h.cumsum(1)
            right_g, right_h = left_g[:, -1:] - left_g, left_h[:, -1:] - left_h
            gain = left_g**2 / (left_h + 1) + right_g**2 / (right_h + 1) - g.sum(1, keepdims=True) ** 2 / (
                h.sum(1, keepdims=True) + 1
            )
            gains[f] = np.where((left_h > 0.5) & (right_h > 0.5), gain, -np.inf)
            gains[f][:, len(borders[f]) :] = -np.inf
        flat = gains.transpose(1, 0, 2).reshape(nodes, -1)
        best = flat.argmax(1)
        cut = np.full(nodes, width)
        for i in np.flatnonzero(flat[np.arange(nodes), best] > 1e-6):
            f, b = divmod(int(best[i]), width)
            feature[nodes - 1 + i], border[nodes - 1 + i], cut[i] = f, borders[f][b], b
        node = 2 * node + (bins[np.arange(rows), feature[nodes - 1 + node]] > cut[node])
    g, h = (np.bincount(node, x, 2**depth) for x in (slope, weight))
    return Tree(feature, border, -g / (h + 1))


def fit_trees(x: np.ndarray, y: np.ndarray, trees: int = 40, depth: int = 4, rate: float = 0.3) -> list[Tree]:
    """Boosted trees for the log-odds of ``y`` being 1; features are cut at up to 32 quantiles."""
    borders = [np.unique(np.quantile(c, np.linspace(0, 1, 33)[:-1], method="lower")) for c in x.T]
    bins = np.stack([np.searchsorted(b, c, "left") for b, c in zip(borders, x.T)], axis=1)
    scores, grown = np.zeros(len(x)), []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-scores))
        tree = _grow(bins, borders, p - y, p * (1 - p), depth)
        tree = tree._replace(leaf=tree.leaf * rate)
        scores += log_odds([tree], x)
        grown.append(tree)
    return grown


def log_odds(trees: list[Tree], x: np.ndarray) -> np.ndarray:
    total, rows = np.zeros(len(x)), np.arange(len(x))
    for tree in trees:
        node = np.zeros(len(x), int)
        while len(x) and node[0] < len(tree.feature):
            node = 2 * node + 1 + (x[rows, tree.feature[node]] > tree.border[node])
        total += tree.leaf[node - len(tree.feature)] if len(x) else 0
    return total
