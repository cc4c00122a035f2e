"""Gradient-boosted trees for binary classification, trained by DataFrame aggregations and applied as CASE expressions.

Features are binned by quantile. One aggregation per tree level builds a histogram of logistic loss gradients by node,
feature and bin, and window functions over it find each node's best split. Only the splits are collected to the driver.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    count,
    count_if,
    expr,
    lit,
    percentile_approx,
    posexplode,
    struct,
)

from threadmill.workspace import cached

_BINS = 32
_L2_PENALTY = 1.0
_MIN_GAIN = 1.0


@dataclass
class Tree:
    """A decision tree rooted at node 1. From node n, a row goes to 2n if feature <= threshold, otherwise to 2n + 1."""

    splits: dict[int, tuple[str, float]] = field(default_factory=dict)
    values: dict[int, float] = field(default_factory=dict)

    def sql(self, leaf_values: bool = True, node: int = 1) -> str:
        """Return a SQL expression for the value of a row's leaf, or for its node ID if ``leaf_values`` is false."""
        if node not in self.splits:
            return f"{self.values[node]!r}D" if leaf_values else str(node)
        feature, threshold = self.splits[node]
        left, right = (
            self.sql(leaf_values, child) for child in (2 * node, 2 * node + 1)
        )
        return f"CASE WHEN `{feature}` <= {threshold!r}D THEN {left} ELSE {right} END"


def probability(trees: Sequence[Tree]) -> Column:
    """Return the predicted probability of the positive class, or 0.5 if there are no trees."""
    log_odds = " + ".join(["0D", *(tree.sql() for tree in trees)])
    return expr(f"1 / (1 + exp(-({log_odds})))")


def _bin_features(
    examples: DataFrame, features: Sequence[str], label: str
) -> DataFrame:
    """Round each feature up to a quantile bin edge, then aggregate identical rows into ``count`` and ``positives``."""
    percentiles = [(i + 1) / _BINS for i in range(_BINS)]
    edges = examples.agg(
        *(percentile_approx(col(name).cast("double"), percentiles) for name in features)
    ).first()

    def upper_bin_edge(name: str, quantiles: list[float] | None) -> Column:
        return array_min(
            F.filter(
                lit(sorted(set(quantiles or [0.0]))), lambda edge: edge >= col(name)
            )
        )

    bins = (
        upper_bin_edge(name, quantiles).alias(name)
        for name, quantiles in zip(features, edges)
    )
    return examples.groupBy(*bins).agg(
        count("*").alias("count"), count_if(label).alias("positives")
    )


def _find_best_splits(
    bins: DataFrame, features: Sequence[str], prev_trees: Sequence[Tree], tree: Tree
) -> list[Row]:
    """Find the best split for each leaf of ``tree``, with its gain and the values of both children."""
    predicted = col("predicted")
    gradients = bins.withColumns(
        {
            "predicted": probability(prev_trees),
            "node": expr(tree.sql(leaf_values=False)),
        }
    ).select(
        "node",
        (col("positives") - col("count") * predicted).alias("slope"),
        (col("count") * predicted * (1 - predicted)).alias("curvature"),
        posexplode(array(*features)).alias("feature", "limit"),
    )
    histogram = gradients.groupBy("node", "feature", "limit").agg(
        *(F.sum(n).alias(n) for n in ("slope", "curvature"))
    )

    window = Window.partitionBy("node", "feature")
    neg_grad = F.sum("slope").over(window)
    hess = F.sum("curvature").over(window)
    left_neg_grad, left_hess = (
        F.sum(name).over(window.orderBy("limit")) for name in ("slope", "curvature")
    )
    parent_value = neg_grad / (hess + _L2_PENALTY)
    left_value = left_neg_grad / (left_hess + _L2_PENALTY)
    right_value = (neg_grad - left_neg_grad) / (hess - left_hess + _L2_PENALTY)
    gain = (
        left_value * left_neg_grad
        + right_value * (neg_grad - left_neg_grad)
        - parent_value * neg_grad
    )
    # Round so that floating-point summation order across tasks does not break ties between equally good splits.
    split_stats = {
        "gain": gain,
        "unsplit": parent_value,
        "left": left_value,
        "right": right_value,
    }
    candidates = histogram.coalesce(1).withColumns(
        {name: F.round(value, 6) for name, value in split_stats.items()}
    )
    best_split = F.max(struct("gain", "feature", "limit", "unsplit", "left", "right"))
    return (
        candidates.groupBy("node")
        .agg(best_split.alias("best"))
        .select("node", "best.*")
        .collect()
    )


def fit_trees(
    examples: DataFrame,
    features: Sequence[str],
    label: str,
    max_trees: int = 12,
    max_depth: int = 3,
    learning_rate: float = 0.5,
) -> list[Tree]:
    """Fit up to ``max_trees`` trees to a boolean ``label`` and non-null numeric features.

    Training stops early once a tree has no split that reaches the minimum gain.
    """
    trees: list[Tree] = []
    with cached(_bin_features(examples, features, label), "boosting-bins") as bins:
        while len(trees) < max_trees and (not trees or trees[-1].splits):
            tree = Tree(values={1: 0.0})
            for _ in range(max_depth):
                prev_split_count = len(tree.splits)
                for split in _find_best_splits(bins, features, trees, tree):
                    tree.values[split.node] = learning_rate * split.unsplit
                    if split.gain >= _MIN_GAIN:
                        tree.splits[split.node] = features[split.feature], split.limit
                        tree.values[2 * split.node] = learning_rate * split.left
                        tree.values[2 * split.node + 1] = learning_rate * split.right
                if len(tree.splits) == prev_split_count:
                    break
            trees.append(tree)
    return trees
