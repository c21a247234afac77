"""Gradient-boosted trees with monotonic features, kept as flat numpy node arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 64


@dataclass
class Forest:
    """All trees in one set of arrays.  A leaf points to itself, so every row walks ``depth`` steps."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    depth: int
    base: float

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Probability of the positive class for each row of ``x``."""
        total = np.full(len(x), self.base)
        rows = np.arange(len(x))
        for root in self.roots:
            at = np.full(len(x), root)
            for _ in range(self.depth):
                at = np.where(x[rows, self.feature[at]] <= self.threshold[at], self.left[at], self.right[at])
            total += self.value[at]
        return 1 / (1 + np.exp(-total))


def fit_forest(
    x: np.ndarray,
    y: np.ndarray,
    direction: np.ndarray,
    trees: int = 60,
    depth: int = 4,
    rate: float = 0.15,
    smoothing: float = 5.0,
) -> Forest:
    """Fit log-loss boosted trees to 0/1 labels.

    ``direction`` holds +1, -1 or 0 per feature: the score may then only rise,
    only fall, or do either as that feature grows.  A split that breaks the
    direction is not taken, and both children are kept on their side of the
    midpoint, which holds the rule over whole trees.  With a single class, or
    without rows, the forest is a constant.
    """
    share = np.clip(y.mean() if len(y) else 0.5, 1e-3, 1 - 1e-3)
    base = float(np.log(share / (1 - share)))
    edges = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, BINS + 1)[1:-1])) if len(x) else np.zeros(0) for f in range(x.shape[1])]
    binned = [np.searchsorted(e, x[:, f], side="left") for f, e in enumerate(edges)]
    nodes: list[list[float]] = []
    roots = []
    total = np.full(len(y), base)

    def leaf(value: float) -> int:
        nodes.append([0, np.inf, len(nodes), len(nodes), value])
        return len(nodes) - 1

    def grow(rows: np.ndarray, g: np.ndarray, h: np.ndarray, low: float, high: float, left_depth: int) -> int:
        weight = lambda gs, hs: np.clip(-gs / (hs + smoothing), low, high)
        gain_of = lambda gs, hs: -(gs * weight(gs, hs) + 0.5 * (hs + smoothing) * weight(gs, hs) ** 2)
        gs, hs = g[rows].sum(), h[rows].sum()
        own = float(weight(gs, hs))
        best = (1e-3, None)
        if left_depth and len(rows) >= 20:
            for f, e in enumerate(edges):
                if not len(e):
                    continue
                gl = np.cumsum(np.bincount(binned[f][rows], g[rows], len(e) + 1))[:-1]
                hl = np.cumsum(np.bincount(binned[f][rows], h[rows], len(e) + 1))[:-1]
                wl, wr = weight(gl, hl), weight(gs - gl, hs - hl)
                gain = gain_of(gl, hl) + gain_of(gs - gl, hs - hl) - gain_of(gs, hs)
                gain[(direction[f] * (wr - wl) < 0) | (hl < 1) | (hs - hl < 1)] = -np.inf
                i = int(np.argmax(gain))
                if gain[i] > best[0]:
                    best = (float(gain[i]), (f, i, float(wl[i] + wr[i]) / 2))
        if best[1] is None:
            return leaf(rate * own)
        f, i, middle = best[1]
        goes_left = binned[f][rows] <= i
        bounds = ((low, high), (low, high))
        if direction[f]:
            bounds = ((low, middle), (middle, high))[:: int(direction[f])]
        at = leaf(0.0)
        children = [grow(rows[m], g, h, *b, left_depth - 1) for m, b in zip((goes_left, ~goes_left), bounds, strict=True)]
        nodes[at] = [f, float(edges[f][i]), *children, 0.0]
        return at

    for _ in range(trees if len(np.unique(y)) > 1 else 0):
        p = 1 / (1 + np.exp(-total))
        first = len(nodes)
        roots.append(grow(np.arange(len(y)), p - y, p * (1 - p), -np.inf, np.inf, depth))
        grown = np.array(nodes[first:])
        tree = Forest(np.array([0]), grown[:, 0].astype(int), grown[:, 1], grown[:, 2].astype(int) - first,
                      grown[:, 3].astype(int) - first, grown[:, 4], depth, 0.0)
        p = tree.scores(x)
        total += np.log(p / (1 - p))
    flat = np.array(nodes or [[0, np.inf, 0, 0, 0.0]])
    return Forest(np.array(roots, dtype=int), flat[:, 0].astype(int), flat[:, 1], flat[:, 2].astype(int),
                  flat[:, 3].astype(int), flat[:, 4], depth, base)
