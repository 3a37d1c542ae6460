"""Gradient-boosted trees for binary classification (Friedman, 2001), trained and scored using only Spark SQL.

Features are integers from 0 to ``BINS - 1``. Each tree level requires one aggregation, which sums the gradients
by node, feature and bin; only that histogram is collected. A model compiles to a single SQL expression.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from airstrata.functions.sql import aggregate, array, double
from airstrata.limits import TASK_ROWS
from airstrata.storage.checkpoints import checkpoint_with_metrics

BINS = 256
# Gradients are summed in fixed point with this resolution, so trees do not depend on row order.
_FIXED_POINT_UNIT = 2.0**-20
# L2 penalty on leaf values, and the minimum log-likelihood gain required to split a node.
_PENALTY, _LEAST_GAIN = 1.0, 0.5


@dataclass(frozen=True)
class Tree:
    """A decision tree rooted at node 1. Node ``n`` has children ``2n`` (feature <= threshold) and ``2n + 1``."""

    splits: Mapping[int, tuple[str, int]]
    values: Mapping[int, float]

    def sql(self, leaf_exprs: Mapping[int, str], node: int = 1) -> str:
        """Build a SQL expression that evaluates to the ``leaf_exprs`` entry for each row's leaf."""
        if node not in self.splits:
            return leaf_exprs[node]
        feature, threshold = self.splits[node]
        return f"if({feature} <= {threshold}, {self.sql(leaf_exprs, 2 * node)}, {self.sql(leaf_exprs, 2 * node + 1)})"


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble whose log odds for class 1 are ``base`` plus one leaf value from each tree."""

    base: float
    trees: Sequence[Tree] = ()

    @property
    def probability(self) -> str:
        """The probability of class 1, as a SQL expression over the feature columns."""
        terms = (
            tree.sql({node: double(value) for node, value in tree.values.items()})
            for tree in self.trees
        )
        return f"1 / (1 + exp(-({' + '.join([double(self.base), *terms])})))"


def _leaf_score(gradient: float, hessian: float) -> float:
    return gradient**2 / (hessian + _PENALTY) / 2


def _candidate_splits(
    histogram: Sequence[tuple[int, float, float]],
) -> Iterable[tuple[float, int, list[tuple[float, float]]]]:
    """Yield the gain, threshold and per-child (gradient, Hessian) sums for each split of one feature."""
    total = (sum(entry[1] for entry in histogram), sum(entry[2] for entry in histogram))
    left = (0.0, 0.0)
    for threshold, gradient, hessian in histogram[:-1]:
        left = (left[0] + gradient, left[1] + hessian)
        right = (total[0] - left[0], total[1] - left[1])
        yield _leaf_score(*left) + _leaf_score(*right) - _leaf_score(
            *total
        ), threshold, [left, right]


def _grow_tree(
    gradients_df: DataFrame, features: Sequence[str], depth: int, learning_rate: float
) -> Tree:
    splits, values, active_nodes = {}, {1: 0.0}, [1]
    for _ in range(depth):
        leaf_expr = Tree(splits, values).sql({node: str(node) for node in values})
        active_df = gradients_df.selectExpr("*", f"{leaf_expr} AS node").where(
            f"array_contains({array(active_nodes)}, node)"
        )
        active_df = active_df.selectExpr(
            "node",
            "gradient",
            "curvature",
            f"posexplode({array(features)}) AS (feature, bin)",
        )
        histogram_df = aggregate(
            active_df, ["node", "feature", "bin"], "sum(gradient)", "sum(curvature)"
        )
        histograms = defaultdict(list)
        for node, feature, bin_id, gradient, hessian in sorted(
            histogram_df.coalesce(1).collect()
        ):
            histograms[node, feature].append(
                (bin_id, gradient * _FIXED_POINT_UNIT, hessian * _FIXED_POINT_UNIT)
            )
        best_gains = {}
        for (node, feature), histogram in histograms.items():
            for gain, threshold, child_stats in _candidate_splits(histogram):
                if gain > best_gains.get(node, _LEAST_GAIN):
                    best_gains[node], splits[node] = gain, (
                        features[feature],
                        threshold,
                    )
                    values[2 * node], values[2 * node + 1] = (
                        -learning_rate * g / (h + _PENALTY) for g, h in child_stats
                    )
        if not (
            active_nodes := [2 * node + side for node in best_gains for side in (0, 1)]
        ):
            break
    return Tree(splits, values)


def fit_boosted_trees(
    train_df: DataFrame,
    features: Sequence[str],
    *,
    trees: int = 12,
    depth: int = 4,
    learning_rate: float = 0.5,
) -> BoostedTrees:
    """Fit up to ``trees`` trees to the ``label`` column (0 or 1), using Newton steps on the log loss.

    Rows with identical features are aggregated first. Training stops early if no split exceeds the minimum gain.
    """
    counts_df = aggregate(
        train_df, features, "count(1) AS n", "sum(label) AS positives"
    )
    counts_df, metrics = checkpoint_with_metrics(
        counts_df,
        count="count(1)",
        n="coalesce(sum(n), 0)",
        positives="coalesce(sum(positives), 0)",
    )
    counts_df = counts_df.coalesce(
        max(1, math.ceil(metrics["count"] / TASK_ROWS.of(counts_df)))
    )
    model = BoostedTrees(
        math.log(
            (metrics["positives"] + 0.5) / (metrics["n"] - metrics["positives"] + 0.5)
        )
    )
    for _ in range(trees):
        gradients_df = counts_df.selectExpr(
            "*", f"{model.probability} AS p"
        ).selectExpr(
            *features,
            f"bigint((n * p - positives) / {double(_FIXED_POINT_UNIT)}) AS gradient",
            f"bigint(n * p * (1 - p) / {double(_FIXED_POINT_UNIT)}) AS curvature",
        )
        tree = _grow_tree(gradients_df, features, depth, learning_rate)
        if not tree.splits:
            break
        model = BoostedTrees(model.base, [*model.trees, tree])
    return model
