"""Boosted trees: an ensemble as arrays, and growing one from the rows of a single task.

Growing follows second-order boosting on binned features (Chen and Guestrin,
2016, arXiv:1603.02754), with its penalties on leaf weights.  Models are small
and many (calibration and validation folds), so Spark trains one model per task;
the number of training rows per model is bounded by the caller.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class TreeParams:
    """Boosted-tree settings: trees, depth, learning rate, sampling, leaf penalties, bins per feature, seed."""

    trees: int = 300
    depth: int = 5
    rate: float = 0.05
    row_sample: float = 0.8
    col_sample: float = 0.8
    least_weight: float = 5.0
    gain: float = 0.1
    l1: float = 0.1
    l2: float = 1.0
    bins: int = 64
    seed: int = 42


@dataclass
class TreeEnsemble:
    """Complete trees of one depth: node ``i`` has the children ``2 i + 1`` and ``2 i + 2``.

    A row goes right where its feature is above the threshold; a node that
    isn't split has an infinite one.  ``cover`` counts the training rows of
    every node and leaf.  The log-odds of a row are ``start`` plus its leaves' values.
    """

    feature: np.ndarray    # trees x inner nodes
    threshold: np.ndarray  # trees x inner nodes
    value: np.ndarray      # trees x leaves
    cover: np.ndarray      # trees x (inner nodes + leaves)
    start: float
    n_features: int

    @property
    def depth(self) -> int:
        return self.value.shape[1].bit_length() - 1

    @property
    def base_value(self) -> float:
        """Mean log-odds of the training rows."""
        leaves = self.cover[:, -self.value.shape[1]:]
        return self.start + float((self.value * leaves).sum(1) @ (1 / self.cover[:, 0])) if len(self.value) else self.start

    def margin(self, x: np.ndarray, block: int = 2_000) -> np.ndarray:
        """Log-odds of each row of ``x``."""
        out = np.full(len(x), self.start)
        inner, leaves = self.feature.shape[1], self.value.shape[1]
        trees = np.arange(len(self.value))
        feature, threshold, value = self.feature.ravel(), self.threshold.ravel(), self.value.ravel()
        for at in range(0, len(x), block):
            part = np.ascontiguousarray(x[at:at + block])
            cells, first = part.ravel(), np.arange(len(part))[:, None] * part.shape[1]
            node = np.zeros((len(part), len(trees)), np.int64)
            for _ in range(self.depth):
                place = node + trees * inner
                node = 2 * node + 1 + (cells.take(first + feature.take(place)) > threshold.take(place))
            out[at:at + block] += value.take(node - inner + trees * leaves).sum(1)
        return out

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.margin(x)))


def _pull(g: np.ndarray, p: TreeParams) -> np.ndarray:
    return np.sign(g) * np.maximum(np.abs(g) - p.l1, 0)


def _split(codes, node, columns, g, h, p: TreeParams):
    """Best column and bin for each node of a level, and whether the split gains anything.

    ``codes`` has a row of bins per entry of ``columns``; sums are taken column by
    column, so that the running sums stay in the processor's cache.
    """
    nodes, width, bins = int(node.max(initial=0)) + 1, len(columns), p.bins
    left_g, left_h = np.empty((2, nodes, width, bins))
    first = node * bins
    for i, own in enumerate(codes):
        key = first + own
        for left, v in ((left_g, g), (left_h, h)):
            left[:, i] = np.bincount(key, v, nodes * bins).reshape(nodes, bins).cumsum(1)
    all_g, all_h = left_g[:, :, -1:], left_h[:, :, -1:]
    right_g, right_h = all_g - left_g, all_h - left_h
    gain = sum(s * _pull(a, p) ** 2 / (b + p.l2) for s, a, b in ((1, left_g, left_h), (1, right_g, right_h), (-1, all_g, all_h)))
    gain = np.where(np.minimum(left_h, right_h) >= p.least_weight, gain / 2 - p.gain, -np.inf).reshape(nodes, -1)
    column, cut = np.divmod(gain.argmax(1), bins)
    return columns[column], cut, gain.max(1) > 0


def grow_trees(x: np.ndarray, y: np.ndarray, p: TreeParams) -> TreeEnsemble:
    """Fit an ensemble to the 0/1 labels ``y`` of the rows of ``x``; without rows it has no trees."""
    n, m = x.shape
    inner, leaves, trees = 2**p.depth - 1, 2**p.depth, p.trees if n else 0
    share = min(max(float(y.mean()), 1e-6), 1 - 1e-6) if n else 0.5
    out = TreeEnsemble(np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, leaves)),
                       np.zeros((trees, inner + leaves)), float(np.log(share / (1 - share))), m)
    if not n:
        return out
    cuts = np.full((m, p.bins), np.inf)
    for f in range(m):
        found = np.unique(np.quantile(x[:, f], np.linspace(0, 1, p.bins + 1)[1:-1]))
        cuts[f, :len(found)] = found
    codes = np.stack([np.searchsorted(cuts[f, :-1], x[:, f]) for f in range(m)])
    cells, first_cell = np.ascontiguousarray(x).ravel(), np.arange(n) * m
    rng, margin = np.random.default_rng(p.seed), np.full(n, out.start)
    for t in range(trees):
        odds = 1 / (1 + np.exp(-margin))
        g, h = odds - y, odds * (1 - odds)
        rows = np.flatnonzero(rng.random(n) < p.row_sample)
        columns = np.sort(rng.choice(m, max(round(p.col_sample * m), 1), replace=False))
        node, used_codes, used_g, used_h = np.zeros(n, np.int64), np.stack([codes[c].take(rows) for c in columns]), g[rows], h[rows]
        for level in range(p.depth):
            feature, cut, useful = _split(used_codes, node[rows], columns, used_g, used_h, p)
            first, used = 2**level - 1, len(feature)
            out.feature[t, first:first + used] = feature
            out.threshold[t, first:first + used] = np.where(useful, cuts[feature, cut], np.inf)
            at = first + node
            node = 2 * node + (cells.take(first_cell + out.feature[t].take(at)) > out.threshold[t].take(at))
        sums = [np.bincount(node[rows], v, leaves) for v in (used_g, used_h, np.ones(len(rows)))]
        out.value[t] = -p.rate * _pull(sums[0], p) / (sums[1] + p.l2)
        out.cover[t, inner:] = sums[2]
        for i in range(inner - 1, -1, -1):
            out.cover[t, i] = out.cover[t, 2 * i + 1] + out.cover[t, 2 * i + 2]
        margin += out.value[t, node]
    return out
