"""Logistic regression on discrete features, in a single pass over the training data.

For low-cardinality features, the counts per combination of values are sufficient statistics.
Spark aggregates them once, so the solver's iterations never reread the training data.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeworks.session import collect_bounded

MAX_COMBINATIONS = 100_000

# L2 regularization keeps the weights finite when the data is empty or perfectly separable.
_RIDGE = 1.0
_NEWTON_STEPS = 50


def fit_logistic(train_df: DataFrame, features: Sequence[str], label: Column) -> Column:
    """Fit on non-null numeric SQL ``features`` and return a column of ``label`` probabilities."""
    counts_df = train_df.groupBy(*map(F.expr, features)).agg(
        F.count("*"), F.count_if(label)
    )
    rows = collect_bounded(
        counts_df, MAX_COMBINATIONS, "combinations of feature grades"
    )
    table = np.array(sorted(rows), float).reshape(-1, len(features) + 2)
    design_matrix = np.column_stack([np.ones(len(table)), table[:, :-2]])
    weights = _newton(design_matrix, trials=table[:, -2], hits=table[:, -1])
    logit = " + ".join(
        f"{weight}D * ({term})" for weight, term in zip(weights, ["1", *features])
    )
    return F.expr(f"1 / (1 + exp(-({logit})))")


def _newton(
    design_matrix: np.ndarray, trials: np.ndarray, hits: np.ndarray
) -> list[float]:
    weights = np.zeros(design_matrix.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = (1 + np.tanh(design_matrix @ weights / 2)) / 2
        gradient = design_matrix.T @ (hits - trials * probs) - _RIDGE * weights
        hessian = (design_matrix.T * (trials * probs * (1 - probs))) @ design_matrix
        weights += np.linalg.solve(hessian + _RIDGE * np.eye(len(weights)), gradient)
    return weights.tolist()
