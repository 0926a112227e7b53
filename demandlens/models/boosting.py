"""Gradient-boosted regression trees with exact greedy splits (Chen and Guestrin, 2016).

Squared error, so every row has gradient ``prediction - y`` and hessian 1.
Trees grow to ``max_depth`` with the regularised gain

    gain = 1/2 [G_L^2/(H_L+lambda) + G_R^2/(H_R+lambda) - G^2/(H+lambda)]

splitting at the midpoint between consecutive distinct values; leaves hold
``-G/(H+lambda)`` shrunk by the learning rate. Boosting starts from the mean.
There is no sampling, so the fit is deterministic.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np


@dataclass
class Node:
    value: float = 0.0
    feature: int = -1
    threshold: float = 0.0
    left: Node | None = None
    right: Node | None = None


@dataclass
class BoostedTrees:
    base: float
    rate: float
    trees: list[Node] = field(default_factory=list)

    def predict(self, X: np.ndarray) -> np.ndarray:
        X = np.asarray(X, dtype=float)
        out = np.full(X.shape[0], self.base)
        for tree in self.trees:
            out += self.rate * _predict_tree(tree, X)
        return out


def _predict_tree(node: Node, X: np.ndarray) -> np.ndarray:
    if node.left is None:
        return np.full(X.shape[0], node.value)
    go_left = X[:, node.feature] < node.threshold
    out = np.empty(X.shape[0])
    out[go_left] = _predict_tree(node.left, X[go_left])
    out[~go_left] = _predict_tree(node.right, X[~go_left])
    return out


def _best_split(X: np.ndarray, g: np.ndarray, h: np.ndarray, lam: float, min_child_weight: float):
    """Best (gain, feature, threshold) over all features at once; ``feature`` is -1 when no split gains.

    Every feature is sorted in one call and scanned with running sums. Ties go
    to the lowest feature, then the lowest threshold.
    """
    G, H = g.sum(), h.sum()
    parent = G * G / (H + lam)
    order = np.argsort(X, axis=0, kind="mergesort")
    xs = np.take_along_axis(X, order, axis=0)
    GL, HL = np.cumsum(g[order], axis=0)[:-1], np.cumsum(h[order], axis=0)[:-1]
    GR, HR = G - GL, H - HL
    ok = (xs[1:] > xs[:-1]) & (HL >= min_child_weight) & (HR >= min_child_weight)
    if not ok.any():
        return (0.0, -1, 0.0)
    gain = np.where(ok, 0.5 * (GL**2 / (HL + lam) + GR**2 / (HR + lam) - parent), -np.inf)
    flat = gain.T.ravel()
    k = int(np.argmax(flat))
    if not flat[k] > 0.0:
        return (0.0, -1, 0.0)
    j, i = divmod(k, gain.shape[0])
    return (float(flat[k]), j, float((xs[i, j] + xs[i + 1, j]) / 2.0))


def _grow(X, g, h, depth, max_depth, lam, min_child_weight) -> Node:
    node = Node(value=float(-g.sum() / (h.sum() + lam)))
    if depth >= max_depth or X.shape[0] < 2:
        return node
    gain, j, thr = _best_split(X, g, h, lam, min_child_weight)
    if j < 0 or gain <= 0:
        return node
    left = X[:, j] < thr
    node.feature, node.threshold = j, thr
    node.left = _grow(X[left], g[left], h[left], depth + 1, max_depth, lam, min_child_weight)
    node.right = _grow(X[~left], g[~left], h[~left], depth + 1, max_depth, lam, min_child_weight)
    return node


def fit_boosted(
    X: np.ndarray,
    y: np.ndarray,
    trees: int = 200,
    rate: float = 0.05,
    max_depth: int = 6,
    lam: float = 1.0,
    min_child_weight: float = 1.0,
) -> BoostedTrees:
    """Fits ``trees`` boosting rounds of squared-error regression trees."""
    X = np.asarray(X, dtype=float)
    y = np.asarray(y, dtype=float)
    model = BoostedTrees(base=float(y.mean()), rate=rate)
    pred = np.full(y.shape[0], model.base)
    h = np.ones(y.shape[0])
    for _ in range(trees):
        g = pred - y
        tree = _grow(X, g, h, 0, max_depth, lam, min_child_weight)
        model.trees.append(tree)
        pred += rate * _predict_tree(tree, X)
    return model
