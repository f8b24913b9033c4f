"""Histogram-based gradient-boosted trees for binary classification, stored in flat arrays.

See Friedman, "Greedy Function Approximation" (2001), and Ke et al., "A Highly Efficient Gradient
Boosting Decision Tree" (2017).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# A row moves to node `left`, or to `left + 1` if its feature exceeds the threshold. A leaf has an
# infinite threshold and its `left` points to itself, so rows that reach it early stay there. An
# internal node stores the value it would have as a leaf.
NODE_DTYPE = np.dtype(
    [("feature", "<i4"), ("threshold", "<f8"), ("left", "<i4"), ("value", "<f8")]
)

_ROWS_PER_BATCH = 2048


@dataclass(frozen=True)
class BoostingParams:
    """Training hyperparameters.

    Attributes:
        rate: the learning rate, which scales each tree's Newton step.
        feature_share: the fraction of features sampled for each tree. Subsampling makes the
            ensemble use all informative features rather than only the first.
        bins: the maximum number of quantile bins per feature.
        min_leaf_rows, penalty: the minimum training rows per leaf, and the L2 penalty on its value.
    """

    trees: int = 100
    depth: int = 4
    rate: float = 0.15
    feature_share: float = 0.5
    bins: int = 128
    min_leaf_rows: int = 3
    penalty: float = 0.1

    def __post_init__(self) -> None:
        if (
            min(self.trees, self.depth, self.rate, self.min_leaf_rows, self.penalty)
            <= 0
        ):
            raise ValueError(f"all of these must be positive: {self}")
        if not (2 <= self.bins <= 256 and 0 < self.feature_share <= 1):
            raise ValueError(
                "bins must be from 2 to 256, and feature_share above 0 and at most 1"
            )


class Forest(NamedTuple):
    """A tree ensemble in one `nodes` array. A row's log-odds are `base` plus its leaf values."""

    base: float
    nodes: np.ndarray
    roots: np.ndarray
    depth: int

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Predict each row's probability of label 1. Batches traverse all trees level by level."""
        feature, threshold, left, value = (
            self.nodes[name].copy() for name in NODE_DTYPE.names
        )
        log_odds = np.full(len(features), self.base)
        for start in range(0, len(features), _ROWS_PER_BATCH):
            rows = features[start : start + _ROWS_PER_BATCH]
            node = np.tile(self.roots, (len(rows), 1))
            for _ in range(self.depth):
                node = left[node] + (
                    np.take_along_axis(rows, feature[node], axis=1) > threshold[node]
                )
            log_odds[start : start + len(rows)] += value[node].sum(axis=1)
        return _logistic(log_odds)

    @property
    def prior(self) -> float:
        """The baseline log-odds, before any feature contributions."""
        return self.base + float(self.nodes["value"][self.roots].sum())

    def effects(self, features: np.ndarray) -> np.ndarray:
        """Return each feature's contribution to each row's log-odds, relative to `prior`.

        The change in value from a node to its child is attributed to the node's split feature.
        """
        feature, threshold, left, value = (
            self.nodes[name].copy() for name in NODE_DTYPE.names
        )
        contributions = np.zeros(features.shape)
        for start in range(0, len(features), _ROWS_PER_BATCH):
            rows = features[start : start + _ROWS_PER_BATCH]
            row_ids = start + np.arange(len(rows))[:, None]
            node = np.tile(self.roots, (len(rows), 1))
            for _ in range(self.depth):
                child = left[node] + (
                    np.take_along_axis(rows, feature[node], axis=1) > threshold[node]
                )
                np.add.at(
                    contributions, (row_ids, feature[node]), value[child] - value[node]
                )
                node = child
        return contributions


def fit_forest(
    features: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> Forest:
    """Minimize the log loss of `labels` between 0 and 1. Without rows, every chance is a half."""
    if not len(labels):
        return Forest(0.0, np.empty(0, NODE_DTYPE), np.empty(0, np.int64), 0)
    edges = np.array([_bin_edges(column, params.bins) for column in features.T])
    binned = np.array(list(map(np.searchsorted, edges, features.T)), np.uint8)
    base = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
    log_odds = np.full(len(labels), base)
    trees = []
    roots = []
    rng = np.random.default_rng(0)
    n_sampled = math.ceil(params.feature_share * len(edges))
    for _ in range(params.trees):
        sampled = np.sort(rng.choice(len(edges), n_sampled, replace=False))
        probs = _logistic(log_odds)
        grad_stats = np.array(
            [probs - labels, probs * (1 - probs), np.ones(len(labels))]
        )
        tree, values = _grow_tree(binned[sampled], edges[sampled], grad_stats, params)
        roots.append(sum(map(len, trees)))
        tree["feature"], tree["left"] = (
            sampled[tree["feature"]],
            roots[-1] + tree["left"],
        )
        trees.append(tree)
        log_odds += values
    return Forest(base, np.concatenate(trees), np.array(roots), params.depth)


def _bin_edges(values: np.ndarray, bins: int) -> np.ndarray:
    """Return each bin's upper edge, midway between two observed values. The last is infinite."""
    distinct = np.unique(values)
    split_indices = np.arange(len(distinct))
    if len(distinct) > bins:
        quantiles = np.quantile(values, np.arange(1, bins) / bins, method="lower")
        split_indices = np.unique(np.searchsorted(distinct, quantiles))
    split_indices = split_indices[split_indices < len(distinct) - 1]
    midpoints = (distinct[split_indices] + distinct[split_indices + 1]) / 2
    return np.pad(midpoints, (0, bins - len(midpoints)), constant_values=np.inf)


def _grow_tree(
    binned: np.ndarray,
    edges: np.ndarray,
    grad_stats: np.ndarray,
    params: BoostingParams,
) -> tuple[np.ndarray, np.ndarray]:
    """Grow one tree and return its nodes in breadth-first order and its prediction for each row.

    `grad_stats` holds each row's gradient, Hessian and a count of 1. Only the smaller child's
    histogram is built from its rows; the sibling's is derived by subtraction from the parent's.
    """

    def build_histogram(rows: np.ndarray) -> np.ndarray:
        columns = binned.take(rows, axis=1).astype(np.intp)
        weights = grad_stats.take(rows, axis=1)
        return np.array(
            [[np.bincount(col, w, params.bins) for col in columns] for w in weights]
        )

    all_rows, nodes = np.arange(binned.shape[1]), []
    values = np.empty(len(all_rows))
    queue = [(all_rows, build_histogram(all_rows), 0)]
    for rows, hist, depth in queue:
        split = _best_split(hist, params) if depth < params.depth else None
        gradient, hessian, _ = hist[:, 0].sum(axis=1)
        value = -params.rate * gradient / (hessian + params.penalty)
        if split is None:
            values[rows] = value
            nodes.append((0, np.inf, len(nodes), value))
            continue
        feature, last_bin = split
        nodes.append((feature, edges[split], len(queue), value))
        goes_right = binned[feature, rows] > last_bin
        children = rows[~goes_right], rows[goes_right]
        smaller = min(children, key=len)
        small_hist = build_histogram(smaller)
        for child in children:
            queue.append(
                (
                    child,
                    small_hist if child is smaller else hist - small_hist,
                    depth + 1,
                )
            )
    return np.array(nodes, NODE_DTYPE), values


def _best_split(hist: np.ndarray, params: BoostingParams) -> tuple[int, int] | None:
    """Return the first (feature, last left bin) with the highest gain, or `None` without a gain."""

    def leaf_score(sums: np.ndarray) -> np.ndarray:
        return sums[0] ** 2 / (sums[1] + params.penalty)

    left = hist.cumsum(axis=2)
    total = left[:, :, -1:]
    gain = leaf_score(left) + leaf_score(total - left) - leaf_score(total)
    gain[np.minimum(left[2], total[2] - left[2]) < params.min_leaf_rows] = 0
    gain = gain.round(9)
    return np.unravel_index(gain.argmax(), gain.shape) if gain.max() > 0 else None


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
