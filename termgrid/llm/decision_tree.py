"""A binary classification tree for small datasets, split by Gini impurity (Breiman et al., 1984)."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np


class Split(NamedTuple):
    """Internal node: rows whose ``feature`` is at most ``threshold`` go to ``low``. Leaves are bools."""

    feature: int
    threshold: float
    low: "Split | bool"
    high: "Split | bool"


Tree = Split | bool


def grow_tree(
    features: np.ndarray,
    labels: np.ndarray,
    depth: int,
    leaf_cost: float,
    feature_limits: Sequence[int] = (),
) -> Tree:
    """Fit a tree of at most ``depth`` levels, pruned so that each extra leaf avoids more than ``leaf_cost`` errors.

    ``feature_limits[i]`` restricts splits at level ``i`` to that many leading features; deeper levels use all.
    Ties and empty training data predict False.
    """
    return _grow(
        features,
        labels,
        [*feature_limits, *[features.shape[1]] * depth][:depth],
        leaf_cost,
    )[0]


def classify(tree: Tree, features: Sequence[float]) -> bool:
    while not isinstance(tree, bool):
        tree = tree.low if features[tree.feature] <= tree.threshold else tree.high
    return tree


def _grow(
    features: np.ndarray,
    labels: np.ndarray,
    feature_limits: list[int],
    leaf_cost: float,
) -> tuple[Tree, float]:
    """Return a subtree and its cost (errors plus leaf penalties). ``feature_limits`` has one entry per level left."""
    errors = min(labels.sum(), len(labels) - labels.sum())
    leaf = bool(2 * labels.sum() > len(labels)), errors + leaf_cost
    if not feature_limits or errors <= leaf_cost:
        return leaf
    impurity, feature, threshold = min(
        _find_best_split(features, i, labels) for i in range(feature_limits[0])
    )
    if impurity == np.inf:
        return _grow(features, labels, feature_limits[1:], leaf_cost)
    is_low = features[:, feature] <= threshold
    low, low_cost = _grow(
        features[is_low], labels[is_low], feature_limits[1:], leaf_cost
    )
    high, high_cost = _grow(
        features[~is_low], labels[~is_low], feature_limits[1:], leaf_cost
    )
    return min(
        leaf,
        (Split(feature, threshold, low, high), low_cost + high_cost),
        key=lambda option: option[1],
    )


def _find_best_split(
    features: np.ndarray, feature: int, labels: np.ndarray
) -> tuple[float, int, float]:
    order = np.argsort(features[:, feature], kind="stable")
    values = features[order, feature]
    low_positives = np.cumsum(labels[order])[:-1]
    n_low = np.arange(1, len(labels))
    n_high = len(labels) - n_low
    high_positives = labels.sum() - low_positives
    impurity = (
        low_positives * (n_low - low_positives) / n_low
        + high_positives * (n_high - high_positives) / n_high
    )
    impurity[values[1:] == values[:-1]] = np.inf
    best_idx = impurity.argmin()
    return (
        float(impurity[best_idx]),
        feature,
        float(values[best_idx] + values[best_idx + 1]) / 2,
    )
