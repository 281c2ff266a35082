"""Gradient-boosted trees with monotonic features, scored from flat arrays.

Training runs on the driver over a bounded sample; the fitted trees are plain
numpy arrays that travel with the tasks and score many rows at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class TreeModel:
    """All trees' nodes side by side.

    Node ``i`` sends a row to ``left[i]`` if its ``feature[i]`` is at most
    ``threshold[i]``, else to ``right[i]``; a leaf points to itself. ``roots``
    holds each tree's first node, and a row's score is ``base`` plus the
    values of the leaves it reaches, as log odds.
    """

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    base: float

    def probability(self, x: np.ndarray) -> np.ndarray:
        at = np.tile(self.roots, (len(x), 1))
        row = np.arange(len(x))[:, None]
        for _ in range(self.depth):
            low = x[row, self.feature[at]] <= self.threshold[at]
            at = np.where(low, self.left[at], self.right[at])
        return 1 / (1 + np.exp(-(self.base + self.value[at].sum(1))))


def fit_trees(x: np.ndarray, y: np.ndarray, monotone: list[int], *, trees: int = 60, depth: int = 3,
              rate: float = 0.2, bins: int = 64, min_rows: int = 10, ridge: float = 1.0) -> TreeModel:
    """Fit log-loss boosted trees to 0/1 labels.

    ``monotone[f]`` is 1 if the probability may only rise with feature ``f``,
    -1 if it may only fall and 0 if it is free. A split on such a feature must
    order its sides' values, and each side's later values stay on its side of
    the middle between them. With one class only, or no rows, the model has
    no tree and gives that class's (smoothed) share for every row.
    """
    base = float(np.log((y.sum() + 0.5) / (len(y) - y.sum() + 0.5)))
    nodes: list[list[float]] = []
    roots: list[int] = []
    cuts = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) for c in x.T] if len(x) else []
    binned = np.array([np.searchsorted(c, v, side="left") for c, v in zip(cuts, x.T)])
    score = np.full(len(y), base)

    def leaf_value(g: float, h: float, low: float, high: float) -> float:
        return min(max(g / (h + ridge), low), high)

    def best_split(rows: np.ndarray, low: float, high: float) -> tuple | None:
        best, found = 1e-9, None
        g, h = grad[rows], hess[rows]
        total_g, total_h = g.sum(), h.sum()
        gain = lambda a, b: a * a / (b + ridge)
        for f, cut in enumerate(cuts):
            b = binned[f, rows]
            gs, hs, ns = (np.cumsum(np.bincount(b, w, len(cut) + 1))[:-1] for w in (g, h, None))
            if not len(gs):
                continue
            left = np.clip(gs / (hs + ridge), low, high)
            right = np.clip((total_g - gs) / (total_h - hs + ridge), low, high)
            gains = gain(gs, hs) + gain(total_g - gs, total_h - hs) - gain(total_g, total_h)
            fits = (ns >= min_rows) & (len(rows) - ns >= min_rows) & (monotone[f] * (right - left) >= 0)
            gains = np.where(fits, gains, -np.inf)
            k = int(gains.argmax())
            if gains[k] > best:
                best, found = gains[k], (f, k, (left[k] + right[k]) / 2)
        return found

    def grow(rows: np.ndarray, level: int, low: float, high: float) -> int:
        me = len(nodes)
        value = rate * leaf_value(grad[rows].sum(), hess[rows].sum(), low, high)
        nodes.append([0, 0.0, me, me, value])
        split = best_split(rows, low, high) if level < depth else None
        if split is None:
            score[rows] += value
            return me
        f, k, middle = split
        side = binned[f, rows] <= k
        bounds = {1: ((low, middle), (middle, high)), -1: ((middle, high), (low, middle)),
                  0: ((low, high), (low, high))}[monotone[f]]
        nodes[me] = [f, cuts[f][k], grow(rows[side], level + 1, *bounds[0]),
                     grow(rows[~side], level + 1, *bounds[1]), 0.0]
        return me

    for _ in range(trees if 0 < y.sum() < len(y) else 0):
        p = 1 / (1 + np.exp(-score))
        grad, hess = y - p, p * (1 - p)
        roots.append(grow(np.arange(len(y)), 0, -np.inf, np.inf))
    table = np.array(nodes, float).reshape(-1, 5)
    whole = table[:, [0, 2, 3]].astype(np.int64)
    return TreeModel(whole[:, 0], table[:, 1], whole[:, 1], whole[:, 2], table[:, 4],
                     np.array(roots, np.int64), depth, base)
