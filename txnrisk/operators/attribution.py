"""Per-row feature attribution: each split on a decision path credits its feature with the change in mean leaf value.

The contributions along a path depend only on the leaf it ends in. The first pass therefore counts rows per leaf to
build a per-leaf contribution table, and the second pass looks the contributions up. Neither shuffles the input rows.
"""

from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from txnrisk.columns import MODEL_INPUTS
from txnrisk.operators.ensemble import Tree, TreeEnsemble

EFFECT_COLUMNS = {name: f"{name}_effect" for name in MODEL_INPUTS}


def _compute_path_contributions(
    tree: Tree, leaf_counts: Mapping[int, int], node_idx: int = 0
) -> tuple[int, float, dict[int, np.ndarray]]:
    """Return a node's row count, its mean leaf value, and the feature contributions along the path to each leaf."""
    node = tree[node_idx]
    if node.feature is None:
        return (
            leaf_counts[node_idx],
            node.leaf_value,
            {node_idx: np.zeros(len(MODEL_INPUTS))},
        )
    children = [
        _compute_path_contributions(tree, leaf_counts, child)
        for child in (node.left_node, node.right_node)
    ]
    n_rows = sum(count for count, _, _ in children)
    mean = sum(count * child_mean for count, child_mean, _ in children) / max(n_rows, 1)
    for _, child_mean, leaf_contributions in children:
        for contributions in leaf_contributions.values():
            contributions[MODEL_INPUTS.index(node.feature)] += child_mean - mean
    return n_rows, mean, children[0][2] | children[1][2]


def with_feature_contributions(df: DataFrame, model: TreeEnsemble) -> DataFrame:
    """Add `base_value`, the mean log-odds of `df`, and each feature's contribution to the row's difference from it.

    `df` is scanned twice, so materialize it first if it is expensive to compute.
    """
    attributions = [
        _compute_path_contributions(tree, counts)
        for tree, counts in zip(model.trees, model.leaf_counts(df))
    ]
    effects = model.leaf_sums(
        [by_leaf for _, _, by_leaf in attributions], list(EFFECT_COLUMNS.values())
    )
    base_value = lit(float(sum(mean for _, mean, _ in attributions))).alias(
        "base_value"
    )
    return df.select("*", base_value, effects.alias("_effects")).select(
        *df.columns, "base_value", "_effects.*"
    )
