"""Scoring rows with a stored tree ensemble.

A single SQL expression for hundreds of trees exceeds the JVM's compilation limits. The model is instead converted to
the lookup tables described in `kernels` and applied to Arrow batches within each partition, without a shuffle.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, coalesce, col, lit, when

from txnrisk.columns import MODEL_INPUTS, CATEGORICAL_INPUTS
from txnrisk.operators.kernels import (
    FULL_WORD_MASK,
    WORD_BITS,
    Scorer,
    score_with_selected_scorers,
)

# The lookup tables are shipped to every executor, so their size is capped.
MAX_TABLE_BYTES = 512 * 2**20


class TreeNode(NamedTuple):
    """A leaf if `feature` is None, otherwise a split. Children are indices into the tree's node list.

    Numeric values go left if at most `threshold`, categorical values if in `categories`, and nulls if `null_left`.
    """

    feature: str | None = None
    threshold: float | None = None
    categories: Sequence[str] | None = None
    null_left: bool | None = None
    left_node: int | None = None
    right_node: int | None = None
    leaf_value: float | None = None


Tree = Sequence[TreeNode]


@dataclass(frozen=True)
class TreeEnsemble:
    """An ensemble of trees whose leaf values sum to the log-odds of fraud."""

    trees: Sequence[Tree]

    def probability(
        self, without: str | None = None, only: Column | None = None
    ) -> Column:
        """Return each row's fraud probability, computed from the model input columns.

        `without` names a feature to treat as null. Rows that do not satisfy `only` skip scoring and get null.
        """
        return _score_by_model_index(
            [self], lit(0) if only is None else when(only, 0), without
        )

    def staged_probabilities(self, tree_counts: Sequence[int]) -> Column:
        """Return an array of each row's probability using the first n trees, for each n in `tree_counts`."""
        scorer = self._scorer
        end_offsets = [self._first_words[count] for count in tree_counts]
        field_names = [f"stage_{stage}" for stage in range(len(end_offsets))]

        def fraud_scores(*columns: pa.Array) -> pa.Array:
            return pa.StructArray.from_arrays(
                scorer.scores(columns, end_offsets), field_names
            )

        stages = arrow_udf(
            fraud_scores, ", ".join(f"{name} double" for name in field_names)
        )(*_model_input_columns())
        return array(*(stages[name] for name in field_names))

    def leaf_counts(self, df: DataFrame) -> list[dict[int, int]]:
        """Count the rows reaching each leaf, by tree and node index. The collected result is no larger than the model."""
        partial_counts_df = df.select(*_model_input_columns()).mapInArrow(
            self._scorer.count_leaves, "place long, n long"
        )
        counts = np.zeros(self._scorer.leaf_values.shape, np.int64)
        for flat_idx, n_rows in partial_counts_df.groupBy("place").sum("n").collect():
            counts.flat[flat_idx] = n_rows
        return [
            {node_idx: int(counts[slot]) for node_idx, slot in slots.items()}
            for slots in self._slots()
        ]

    def leaf_sums(
        self,
        leaf_vectors: Sequence[Mapping[int, np.ndarray]],
        field_names: Sequence[str],
    ) -> Column:
        """Sum `leaf_vectors`, keyed by tree and node index, over each row's leaves into a struct of `field_names`."""
        scorer = self._scorer
        table = np.zeros((*self._scorer.leaf_values.shape, len(field_names)))
        for tree_vectors, slots in zip(leaf_vectors, self._slots()):
            for node_idx, slot in slots.items():
                table[slot] = tree_vectors[node_idx]

        def summed_over_leaves(*columns: pa.Array) -> pa.Array:
            return pa.StructArray.from_arrays(
                list(scorer.sums(columns, table).T), field_names
            )

        return arrow_udf(
            summed_over_leaves, ", ".join(f"{name} double" for name in field_names)
        )(*_model_input_columns())

    def _slots(self) -> Iterator[dict[int, tuple[int, int]]]:
        """Yield, for each tree, a mapping from leaf node index to its (word, bit) position."""
        for leaf_indices, first_word in zip(self._leaves, self._first_words):
            yield {
                node_idx: divmod(first_word * WORD_BITS + i, WORD_BITS)
                for i, node_idx in enumerate(leaf_indices)
            }

    @cached_property
    def _tested(self) -> dict[str, np.ndarray | pa.Array]:
        """The sorted thresholds or categories that each feature is split on."""
        split_values = {name: set() for name in MODEL_INPUTS}
        for node in (
            node for tree in self.trees for node in tree if node.feature is not None
        ):
            is_categorical = node.feature in CATEGORICAL_INPUTS
            split_values[node.feature].update(
                (node.categories or ()) if is_categorical else [node.threshold]
            )
        sorted_values = {
            name: sorted(values - {None}) for name, values in split_values.items()
        }
        return {
            name: (
                pa.array(values, pa.string())
                if name in CATEGORICAL_INPUTS
                else np.array(values, float)
            )
            for name, values in sorted_values.items()
        }

    def _lines_going_left(self, node: TreeNode) -> np.ndarray:
        """Flag the lookup rows that go left. There is one per category or threshold, then other values, then null."""
        split_values = self._tested[node.feature]
        if node.feature in CATEGORICAL_INPUTS:
            goes_left = pc.is_in(
                split_values, pa.array(node.categories or (), pa.string())
            ).to_numpy(zero_copy_only=False)
        else:
            goes_left = split_values <= np.float64(node.threshold)
        return np.append(goes_left, [False, bool(node.null_left)])

    @cached_property
    def _leaves(self) -> list[list[int]]:
        return [
            [node_idx for node_idx, node in enumerate(tree) if node.feature is None]
            for tree in self.trees
        ]

    @cached_property
    def _first_words(self) -> list[int]:
        """The starting word offset of each tree, followed by the total word count. Large trees span several words."""
        return list(
            accumulate(
                (-(-len(leaves) // WORD_BITS) for leaves in self._leaves), initial=0
            )
        )

    @cached_property
    def _scorer(self) -> Scorer:
        n_words = self._first_words[-1]
        shapes = {
            name: (n_words, len(split_values) + 2)
            for name, split_values in self._tested.items()
        }
        if (
            sum(words * ranges for words, ranges in shapes.values()) * WORD_BITS // 8
            > MAX_TABLE_BYTES
        ):
            raise ValueError(
                f"A model of {len(self.trees):,} trees is too large to send to the executors"
            )

        reachable = {
            name: np.full(shape, FULL_WORD_MASK, np.uint32)
            for name, shape in shapes.items()
        }
        # The extra zero entry is used for the words of a multi-word tree that do not contain the reached leaf.
        leaf_values = np.zeros((n_words, WORD_BITS + 1))
        for tree, leaf_indices, first_word in zip(
            self.trees, self._leaves, self._first_words
        ):
            for word_idx, offset in enumerate(
                range(0, len(leaf_indices), WORD_BITS), first_word
            ):
                word_leaves = leaf_indices[offset : offset + WORD_BITS]
                leaf_values[word_idx, : len(word_leaves)] = [
                    tree[node_idx].leaf_value for node_idx in word_leaves
                ]
                feature_masks = {
                    name: table[word_idx] for name, table in reachable.items()
                }
                leaf_bits = {
                    node_idx: 1 << bit for bit, node_idx in enumerate(word_leaves)
                }
                feature_masks[MODEL_INPUTS[0]] &= self._rule_out_leaves(
                    tree, 0, leaf_bits, feature_masks
                )
        tables = [np.ascontiguousarray(table.T) for table in reachable.values()]
        return Scorer(list(self._tested.values()), tables, leaf_values)

    def _rule_out_leaves(
        self,
        tree: Tree,
        at: int,
        leaf_bits: Mapping[int, int],
        feature_masks: dict[str, np.ndarray],
    ) -> int:
        """Clear the leaves that each split under node `at` excludes from `feature_masks`; return the subtree's leaf mask."""
        node = tree[at]
        if node.feature is None:
            return leaf_bits.get(at, 0)
        left_mask = self._rule_out_leaves(
            tree, node.left_node, leaf_bits, feature_masks
        )
        right_mask = self._rule_out_leaves(
            tree, node.right_node, leaf_bits, feature_masks
        )
        feature_masks[node.feature] &= ~np.where(
            self._lines_going_left(node), np.uint32(right_mask), np.uint32(left_mask)
        )
        return left_mask | right_mask


def _model_input_columns(without: str | None = None) -> list[Column]:
    return [
        (lit(None) if name == without else col(name)).cast(
            "string" if name in CATEGORICAL_INPUTS else "double"
        )
        for name in MODEL_INPUTS
    ]


def _score_by_model_index(
    models: Sequence[TreeEnsemble], model_idx: Column, without: str | None = None
) -> Column:
    scorers = [model._scorer for model in models]

    def fraud_score(*columns: pa.Array) -> pa.Array:
        return score_with_selected_scorers(scorers, columns[0], columns[1:])

    return arrow_udf(fraud_score, "double")(model_idx, *_model_input_columns(without))


def score_with_selected_model(
    model_key: Column, models: Mapping[object, TreeEnsemble]
) -> Column:
    """Score each row with the model selected by `model_key`, or null if none matches. Rows are sent to Python once."""
    index_exprs = (when(model_key == key, i) for i, key in enumerate(models))
    return _score_by_model_index(
        list(models.values()), coalesce(*index_exprs, lit(None).cast("int"))
    )
