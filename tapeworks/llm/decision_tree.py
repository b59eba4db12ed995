"""A small decision tree classifier that splits on Gini impurity."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Split:
    """An internal node that routes rows to ``low`` if their ``feature`` is at most ``bound``.

    Other rows go to ``high``. Leaves are represented by their predicted boolean label.
    """

    feature: int
    bound: float
    low: "Tree"
    high: "Tree"


Tree = Split | bool


def fit_tree(
    features: np.ndarray,
    labels: np.ndarray,
    max_depth: int = 7,
    min_samples_leaf: int = 2,
) -> Tree:
    """Fit a tree of at most ``max_depth`` to boolean labels. Split ties go to the first feature."""
    majority_label = bool(2 * labels.sum() > len(labels))
    if max_depth == 0 or labels.all() or not labels.any():
        return majority_label
    candidates = [
        (*_find_best_threshold(values, labels, min_samples_leaf), i)
        for i, values in enumerate(features.T)
    ]
    impurity, threshold, feature = min(candidates, key=lambda candidate: candidate[0])
    if impurity == np.inf:
        return majority_label
    is_low = features[:, feature] <= threshold
    low = fit_tree(features[is_low], labels[is_low], max_depth - 1, min_samples_leaf)
    high = fit_tree(features[~is_low], labels[~is_low], max_depth - 1, min_samples_leaf)
    return low if low == high else Split(feature, threshold, low, high)


def predict(tree: Tree, features: np.ndarray) -> np.ndarray:
    if not isinstance(tree, Split):
        return np.full(len(features), tree)
    is_low = features[:, tree.feature] <= tree.bound
    predictions = np.empty(len(features), bool)
    predictions[is_low] = predict(tree.low, features[is_low])
    predictions[~is_low] = predict(tree.high, features[~is_low])
    return predictions


def _find_best_threshold(
    values: np.ndarray, labels: np.ndarray, min_samples_leaf: int
) -> tuple[float, float]:
    """Return ``(impurity, threshold)`` for the split on ``values`` with the lowest impurity."""
    order = np.argsort(values, kind="stable")
    values = values[order]
    low_positives = np.cumsum(labels[order])[:-1]
    low_count = np.arange(1, len(values))
    high_count = len(values) - low_count
    high_positives = labels.sum() - low_positives
    impurity = (
        low_positives * (low_count - low_positives) / low_count
        + high_positives * (high_count - high_positives) / high_count
    )
    impurity[
        (values[:-1] == values[1:])
        | (np.minimum(low_count, high_count) < min_samples_leaf)
    ] = np.inf
    best_idx = impurity.argmin()
    return float(impurity[best_idx]), float(values[best_idx] + values[best_idx + 1]) / 2
