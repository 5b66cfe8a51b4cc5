"""Gradient-boosted trees, fitted on a bounded sample and evaluated as a single SQL expression."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from starkeep.llm.linear import sigmoid


@dataclass(frozen=True)
class SplitNode:
    """Decision tree split: rows go to `low` if their `feature` is at most `limit`, else `high`.

    A child that is a float is a leaf value.
    """

    feature: int
    limit: int
    low: SplitNode | float
    high: SplitNode | float


def fit_trees(
    features: np.ndarray,
    labels: np.ndarray,
    trees: int,
    depth: int,
    learning_rate: float = 0.4,
) -> list[SplitNode | float]:
    """Fit trees by Newton boosting on the log loss. Their outputs sum to the log odds.

    Features must be small non-negative integers.
    """

    def grow_tree(indices: np.ndarray, remaining_depth: int) -> SplitNode | float:
        residual_sum = residuals[indices].sum()
        hessian_sum = hessians[indices].sum()
        best_score = residual_sum**2 / (hessian_sum + 1) + 0.1
        best_split = None
        for feature, values in (
            enumerate(features[indices].T) if remaining_depth and len(indices) else ()
        ):
            cum_residuals = np.cumsum(np.bincount(values, residuals[indices]))
            cum_hessians = np.cumsum(np.bincount(values, hessians[indices]))
            scores = cum_residuals**2 / (cum_hessians + 1) + (
                residual_sum - cum_residuals
            ) ** 2 / (hessian_sum - cum_hessians + 1)
            if scores.max() > best_score:
                best_score = scores.max()
                best_split = (feature, int(scores.argmax()))
        if best_split is None:
            return float(learning_rate * residual_sum / (hessian_sum + 1))
        is_low = features[indices, best_split[0]] <= best_split[1]
        return SplitNode(
            *best_split,
            grow_tree(indices[is_low], remaining_depth - 1),
            grow_tree(indices[~is_low], remaining_depth - 1),
        )

    ensemble, margins = [], np.zeros(len(labels))
    for _ in range(trees):
        probabilities = sigmoid(margins)
        residuals, hessians = labels - probabilities, probabilities * (
            1 - probabilities
        )
        ensemble.append(grow_tree(np.arange(len(labels)), depth))
        margins += predict_margins(ensemble[-1:], features)
    return ensemble


def predict_margins(
    trees: Sequence[SplitNode | float], features: np.ndarray
) -> np.ndarray:
    """Return each row's raw margin: the sum of its leaf values across all trees."""

    def predict_tree(node: SplitNode | float) -> np.ndarray | float:
        if not isinstance(node, SplitNode):
            return node
        is_low = features[:, node.feature] <= node.limit
        return np.where(is_low, predict_tree(node.low), predict_tree(node.high))

    return sum(map(predict_tree, trees), np.zeros(len(features)))


def margin_column(
    trees: Sequence[SplitNode | float], feature_cols: Sequence[str]
) -> Column:
    """Build the SQL expression equivalent to `predict_margins` over `feature_cols`."""

    def to_sql(node: SplitNode | float) -> str:
        if not isinstance(node, SplitNode):
            return f"{node!r}D"
        return f"if({feature_cols[node.feature]} <= {node.limit}, {to_sql(node.low)}, {to_sql(node.high)})"

    return F.expr(" + ".join(map(to_sql, [0.0, *trees])))
