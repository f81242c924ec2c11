"""Gradient-boosted trees for a yes/no label, small enough to send to every task."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

TREES = 40
DEPTH = 4
RATE = 0.2
BINS = 32


@dataclass(frozen=True)
class Boosted:
    """Complete binary trees: a feature and threshold per inner node, a value per leaf."""

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def logits(self, x: np.ndarray) -> np.ndarray:
        out = np.full(len(x), self.base)
        rows = np.arange(len(x))
        for feature, threshold, leaf in zip(self.features, self.thresholds, self.leaves):
            node = np.zeros(len(x), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            out += leaf[node - len(feature)]
        return out


def boost(x: np.ndarray, y: np.ndarray) -> Boosted:
    """Fit trees to features ``x`` and labels ``y`` (0 or 1) by second-order boosting."""
    share = (y.sum() + 1) / (len(y) + 2)
    base = float(np.log(share / (1 - share)))
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in x.T]
    binned = np.array([np.searchsorted(e, column, "left") for e, column in zip(edges, x.T)])
    logits = np.full(len(y), base)
    inner = 2**DEPTH - 1
    trees = []
    for _ in range(TREES):
        p = 1 / (1 + np.exp(-logits))
        gradient, hessian = y - p, p * (1 - p)
        feature, threshold = np.zeros(inner, np.int64), np.full(inner, np.inf)
        node = np.zeros(len(y), np.int64)
        for depth in range(DEPTH):
            first, width = 2**depth - 1, 2**depth
            best = np.full(width, 1e-6)
            cut = np.full(width, BINS)
            for f, bins in enumerate(binned):
                at = (node - first) * BINS + bins
                g = np.bincount(at, gradient, width * BINS).reshape(width, BINS).cumsum(1)
                h = np.bincount(at, hessian, width * BINS).reshape(width, BINS).cumsum(1)
                g_all, h_all = g[:, -1:], h[:, -1:]
                gain = g**2 / (h + 1) + (g_all - g) ** 2 / (h_all - h + 1) - g_all**2 / (h_all + 1)
                gain = gain[:, : len(edges[f])]
                if not gain.shape[1]:
                    continue
                top = gain.argmax(1)
                better = np.flatnonzero(gain[np.arange(width), top] > best)
                best[better] = gain[better, top[better]]
                feature[first + better] = f
                cut[better] = top[better]
                threshold[first + better] = edges[f][top[better]]
            node = 2 * node + 1 + (binned[feature[node], np.arange(len(y))] > cut[node - first])
        leaf = node - inner
        value = RATE * np.bincount(leaf, gradient, inner + 1) / (np.bincount(leaf, hessian, inner + 1) + 1)
        logits += value[leaf]
        trees.append((feature, threshold, value))
    return Boosted(base, *(np.array(part) for part in zip(*trees)))
