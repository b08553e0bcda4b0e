"""A binary decision tree (CART), fitted on a small table and applied as a column expression."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when


@dataclass(frozen=True)
class Split:
    """Rows whose ``feature`` is at most ``threshold`` go to ``low``, the others to ``high``."""

    feature: str
    threshold: float
    low: "Tree"
    high: "Tree"


Tree = Split | bool


def fit_tree(
    rows: np.ndarray, labels: np.ndarray, features: Sequence[str], depth: int
) -> Tree:
    """Fit up to ``depth`` levels by minimising Gini impurity. Ties go to the earlier feature."""
    majority = bool(2 * labels.sum() > len(labels))
    if not depth or labels.all() or not labels.any():
        return majority
    splits = [
        _find_best_split(rows[:, column], labels) for column in range(len(features))
    ]
    column = min(range(len(features)), key=lambda column: splits[column][0])
    impurity, threshold = splits[column]
    if impurity == np.inf:
        return majority
    is_low = rows[:, column] <= threshold
    low, high = (
        fit_tree(rows[s], labels[s], features, depth - 1) for s in (is_low, ~is_low)
    )
    return low if low == high else Split(features[column], threshold, low, high)


def predict(tree: Tree, row: Column) -> Column:
    """Predict the label for ``row``, a struct with a field for each feature."""
    if not isinstance(tree, Split):
        return lit(tree)
    is_low = row[tree.feature] <= tree.threshold
    return when(is_low, predict(tree.low, row)).otherwise(predict(tree.high, row))


def _find_best_split(values: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Return ``(impurity, threshold)`` for the split of ``values`` with the lowest impurity."""
    uniques, inverse = np.unique(values, return_inverse=True)
    if len(uniques) == 1:
        return np.inf, 0.0
    low, low_true = (
        np.cumsum(np.bincount(inverse, weights))[:-1] for weights in (None, labels)
    )
    high = len(labels) - low
    high_true = labels.sum() - low_true
    impurity = low_true * (low - low_true) / low + high_true * (high - high_true) / high
    best = impurity.argmin()
    return float(impurity[best]), float(uniques[best : best + 2].mean())
