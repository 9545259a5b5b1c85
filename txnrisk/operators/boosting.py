"""Training of class-weighted gradient-boosted trees in a small number of passes over the data.

Splits depend only on binned values, so rows are first aggregated into cells, one per distinct combination of bins.
Every row keeps its full weight, while the number of cells plateaus as the table grows. Each pass is a single
Spark aggregation of gradient histograms over all cells, and splits are chosen from those histograms.

MLlib's `GBTClassifier` makes one pass per level of every tree, or 1,500 at the default model size. Here trees are
pipelined in groups: each pass starts a new group, adds a level to those in progress and finalizes the oldest,
for a total of 20 passes. A tree's splits are therefore chosen before the preceding few groups are finished,
using a random feature subset to decorrelate the trees in a group. Its leaf values are still fitted to the
residuals of all earlier trees. Each of these approximations can be disabled through `BoostingParams`.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, lit

from txnrisk.columns import LABEL, MODEL_INPUTS, CATEGORICAL_INPUTS
from txnrisk.functions.statistics import total
from txnrisk.operators.binning import MAX_BINS, Binning, InputCounts, BinningConfig
from txnrisk.operators.ensemble import TreeNode, Tree, TreeEnsemble
from txnrisk.operators.kernels import FULL_WORD_MASK, WORD_BITS, GradientAccumulator
from txnrisk.runtime import materialize_with_stats

# Cap on a full Newton step in log-odds, since the second-order approximation only holds locally.
MAX_DELTA_STEP = 3.0

# Minimum work (cells times trees per group) that justifies the startup cost of another task.
TREE_CELLS_PER_TASK = 300_000

# Partial sums from up to this many tasks are collected directly. Beyond that, they are first reduced in a shuffle.
MAX_FETCHED_TASKS = 16


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for model size, learning rate and training approximations.

    - `leaf_shrinkage` is the L2 penalty on leaf values, as a fraction of the weight of one minority-class row.
    - `resolution` configures feature binning, and `inputs_per_split` is the number of features sampled per level.
    - A group has as many trees as make up one full Newton step, capped at `max_group_size`. The aggregates of a pass
      grow quadratically with group size. With `overlap_groups`, a group starts before earlier ones have finished.
    """

    n_trees: int = 300
    learning_rate: float = 0.05
    max_depth: int = 5
    leaf_shrinkage: float = 0.03
    resolution: BinningConfig = BinningConfig()
    inputs_per_split: int = 2
    max_group_size: int = 25
    overlap_groups: bool = True

    def __post_init__(self) -> None:
        if (
            self.n_trees < 1
            or not 0 < self.learning_rate <= 1
            or not 2 <= self.max_leaves <= WORD_BITS
        ):
            raise ValueError(
                f"Expected some trees, a learning rate in (0, 1] and 2 to {WORD_BITS} leaves: {self}"
            )
        if (
            self.leaf_shrinkage <= 0
            or self.inputs_per_split < 1
            or self.max_group_size < 1
        ):
            raise ValueError(
                f"Expected some shrinkage, an input per split and a tree per group: {self}"
            )

    def without_shortcuts(self) -> "BoostingParams":
        """Return parameters for standard boosting: maximum bins, no feature subsampling and sequential trees."""
        max_resolution = BinningConfig(MAX_BINS // 2 + 1, MAX_BINS // 2 + 1, MAX_BINS)
        return replace(
            self,
            resolution=max_resolution,
            inputs_per_split=len(MODEL_INPUTS),
            max_group_size=1,
            overlap_groups=False,
        )

    def recorded(self) -> dict[str, float]:
        """Return all hyperparameters as the flat dict that is stored with a model."""
        settings = asdict(self)
        settings |= settings.pop("resolution")
        return {name: float(value) for name, value in settings.items()}

    @property
    def max_leaves(self) -> int:
        return 2**self.max_depth

    @property
    def group_size(self) -> int:
        return min(int(1 / self.learning_rate), self.max_group_size)

    @property
    def first_passes(self) -> np.ndarray:
        """The index of the pass in which each tree's root is split."""
        return (
            np.arange(self.n_trees)
            // self.group_size
            * (1 if self.overlap_groups else self.max_depth + 1)
        )

    @property
    def n_passes(self) -> int:
        return int(self.first_passes[-1]) + self.max_depth + 1


@dataclass(frozen=True)
class FittedModel:
    """A trained ensemble and its training metadata."""

    ensemble: TreeEnsemble
    params: BoostingParams
    class_weight: float
    category_codes: Mapping[str, Sequence[str]]


def compute_class_balance(df: DataFrame) -> DataFrame:
    """Return one row with the class counts and `scale_pos_weight`, the fraud weight that balances the classes."""
    return df.agg(
        *_class_balance_columns(count_if(col(LABEL) == 0), count_if(col(LABEL) == 1))
    )


def _class_balance_columns(negatives: Column, positives: Column) -> list[Column]:
    return [
        (negatives + positives).alias("n_train"),
        negatives.alias("n_negative"),
        positives.alias("n_positive"),
        (negatives / greatest(positives, lit(1))).alias("scale_pos_weight"),
    ]


class Trainer:
    """Aggregates labelled feature rows into cells once, so that multiple models can be fitted on them.

    Without `input_counts`, `df` is scanned three times, so stage it first if it is expensive to compute. The cells
    are checkpointed and passes keep no executor state, so losing an executor only costs its running tasks.
    """

    def __init__(
        self,
        df: DataFrame,
        resolution: BinningConfig = BinningConfig(),
        input_counts: InputCounts | None = None,
    ):
        self.resolution = resolution
        self.binning = Binning.of(input_counts or InputCounts.of(df), resolution)
        cell_counts_df = (
            self.binning.cells(df)
            .groupBy("cell")
            .agg(
                count_if(col(LABEL) == 1).alias("frauds"),
                count_if(col(LABEL) == 0).alias("cleans"),
            )
        )
        self.max_tasks = df.sparkSession.sparkContext.defaultParallelism
        self.cells, self.balance = materialize_with_stats(
            cell_counts_df.repartition(self.max_tasks, "cell"),
            *_class_balance_columns(total("cleans"), total("frauds")),
        )

    @property
    def has_both_labels(self) -> bool:
        """Whether the training data contains both classes."""
        return self.balance.n_positive > 0 and self.balance.n_negative > 0

    def fit(self, params: BoostingParams) -> FittedModel:
        """Fit a model. If either class is missing, the model is a single leaf that predicts the smoothed fraud rate."""
        if params.resolution != self.resolution:
            raise ValueError(
                f"The rows were cut at {self.resolution}, not at {params.resolution}"
            )
        if self.has_both_labels:
            builder = _EnsembleBuilder(
                self.binning,
                params,
                self.balance.scale_pos_weight,
                2 * self.balance.n_negative,
            )
            n_tasks = min(
                self.balance.n_rows * params.group_size // TREE_CELLS_PER_TASK + 1,
                self.max_tasks,
            )
            for pass_idx in range(params.n_passes):
                accumulator = builder.sums_for_pass(pass_idx)
                builder.advance(accumulator, self._add_up(accumulator, n_tasks))
            trees = [builder.nodes(tree_idx) for tree_idx in range(params.n_trees)]
        else:
            trees = [
                [
                    TreeNode(
                        leaf_value=math.log(
                            (self.balance.n_positive + 1)
                            / (self.balance.n_negative + 1)
                        )
                    )
                ]
            ]
        return FittedModel(
            TreeEnsemble(trees),
            params,
            self.balance.scale_pos_weight,
            self.binning.codes,
        )

    def _add_up(self, accumulator: GradientAccumulator, n_tasks: int) -> np.ndarray:
        sums_df = self.cells.coalesce(n_tasks).mapInArrow(
            accumulator.of_partition, "place long, amount double"
        )
        if n_tasks > MAX_FETCHED_TASKS:
            sums_df = sums_df.groupBy("place").agg(F.sum("amount").alias("amount"))
        sums_table = sums_df.toArrow()
        totals = accumulator.zeros()
        np.add.at(
            totals, sums_table["place"].to_numpy(), sums_table["amount"].to_numpy()
        )
        return totals


class _EnsembleBuilder:
    """Holds the partially built trees over binned features. An unsplit node routes all rows left."""

    def __init__(
        self,
        binning: Binning,
        params: BoostingParams,
        fraud_weight: float,
        total_weight: int,
    ):
        self.binning = binning
        self.params = params
        self.fraud_weight = fraud_weight
        self.shrinkage = params.leaf_shrinkage * max(fraud_weight, 1.0)
        self.unit = 2.0 ** (total_weight.bit_length() - 50)
        self.reachable = np.full(
            (len(MODEL_INPUTS), binning.n_bins, params.n_trees),
            FULL_WORD_MASK,
            np.uint32,
        )
        self.leaf_values = np.zeros((params.n_trees, params.max_leaves))
        self.splits: dict[tuple[int, int, int], tuple[str, list[int]]] = {}

    def sums_for_pass(self, pass_idx: int) -> GradientAccumulator:
        """Build the gradient accumulator for a pass. Once started, a tree grows by one level per pass."""
        depth = self.params.max_depth
        levels = pass_idx - self.params.first_passes
        active_levels = levels[(0 <= levels) & (levels < depth)]
        random_keys = np.random.default_rng(pass_idx).random(
            (len(active_levels), len(MODEL_INPUTS))
        )
        return GradientAccumulator(
            reachable=np.ascontiguousarray(self.reachable[:, :, levels >= 0]),
            leaf_values=self.leaf_values[levels > depth],
            n_shaped=int(np.sum(levels == depth)),
            levels=active_levels.tolist(),
            inputs=random_keys.argsort(axis=1)[:, : self.params.inputs_per_split],
            depth=depth,
            fraud_weight=self.fraud_weight,
            unit=self.unit,
        )

    def advance(self, accumulator: GradientAccumulator, totals: np.ndarray) -> None:
        """Fit leaf values for the trees that have reached full depth, and add a level to those still growing."""
        (residuals, hessians), leaf_residuals, leaf_hessians = accumulator.results(
            totals
        )
        n_finished = len(accumulator.leaf_values)
        leaf_values = self.leaf_values[n_finished : n_finished + accumulator.n_shaped]
        for tree_idx in range(accumulator.n_shaped):
            adjusted_residuals = leaf_residuals[tree_idx] - np.einsum(
                "tij,tj->i", leaf_hessians[tree_idx, :tree_idx], leaf_values[:tree_idx]
            )
            newton_step = adjusted_residuals / (
                leaf_hessians[tree_idx, tree_idx].diagonal() + self.shrinkage
            )
            leaf_values[tree_idx] = self.params.learning_rate * newton_step.clip(
                -MAX_DELTA_STEP, MAX_DELTA_STEP
            )
        for tree_idx, split_args in enumerate(
            zip(accumulator.levels, accumulator.inputs, residuals, hessians),
            n_finished + accumulator.n_shaped,
        ):
            self._split_level(tree_idx, *split_args)

    def _split_level(
        self,
        tree_idx: int,
        level: int,
        inputs: np.ndarray,
        residuals: np.ndarray,
        hessians: np.ndarray,
    ) -> None:
        """Apply the highest-gain split to each node of a level. Histograms are indexed by feature, node and bin."""
        histograms = np.array([residuals[:, : 2**level], hessians[:, : 2**level]])
        # Numeric bins keep their natural order; categorical bins are sorted by their residual-to-Hessian ratio.
        is_categorical = np.array(
            [MODEL_INPUTS[feature_idx] in CATEGORICAL_INPUTS for feature_idx in inputs]
        )[:, None, None]
        order = np.argsort(
            is_categorical * histograms[0] / (histograms[1] + self.shrinkage),
            kind="stable",
        )
        left_sums = np.take_along_axis(histograms, order[None], axis=-1).cumsum(axis=-1)
        parent_sums = left_sums[..., -1:]
        gains = (
            self._loss_saved(left_sums)
            + self._loss_saved(parent_sums - left_sums)
            - self._loss_saved(parent_sums)
        )

        leaves_per_child = self.params.max_leaves >> (level + 1)
        for node in np.flatnonzero(gains.max(axis=(0, 2)) > 0).tolist():
            best_candidate, split_idx = divmod(
                gains[:, node].argmax(), self.binning.n_bins
            )
            left_bins, right_bins = np.split(
                order[best_candidate, node], [split_idx + 1]
            )
            left_leaf_mask = (2**leaves_per_child - 1) << (2 * leaves_per_child * node)
            self.reachable[inputs[best_candidate], right_bins, tree_idx] &= (
                FULL_WORD_MASK ^ left_leaf_mask
            )
            self.splits[tree_idx, level, node] = (
                MODEL_INPUTS[inputs[best_candidate]],
                left_bins.tolist(),
            )

    def _loss_saved(self, sums: np.ndarray) -> np.ndarray:
        return sums[0] ** 2 / (sums[1] + self.shrinkage)

    def nodes(
        self, tree_idx: int, level: int = 0, node: int = 0, offset: int = 0
    ) -> Tree:
        """Return a finished tree or subtree in the model registry's format, with node indices starting at `offset`."""
        if level == self.params.max_depth:
            return [TreeNode(leaf_value=float(self.leaf_values[tree_idx, node]))]
        if (tree_idx, level, node) not in self.splits:
            return self.nodes(tree_idx, level + 1, 2 * node, offset)
        left = self.nodes(tree_idx, level + 1, 2 * node, offset + 1)
        right = self.nodes(tree_idx, level + 1, 2 * node + 1, offset + 1 + len(left))
        split_node = self.binning.node(
            *self.splits[tree_idx, level, node], offset + 1, offset + 1 + len(left)
        )
        return [split_node, *left, *right]
