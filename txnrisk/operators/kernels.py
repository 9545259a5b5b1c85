"""Vectorized kernels that run on Arrow batches for tree inference and gradient accumulation.

Inference uses bitmasks instead of tree traversal. Each feature has a lookup table that maps a value range to its
reachable leaves, one bit per leaf. After ANDing a row's masks, the lowest set bit identifies its exit leaf
(based on Lucchese et al., "QuickScorer", SIGIR 2015).
"""

import math
import sys
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value, so executors need NumPy and PyArrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

WORD_BITS = 32
FULL_WORD_MASK = (1 << WORD_BITS) - 1

# Process rows in chunks of about this many bitmask words, so that each chunk fits in the CPU cache.
WORDS_PER_CHUNK = 30_000


def find_exit_leaves(
    mask_tables: Sequence[np.ndarray], lookup_indices: Sequence[np.ndarray]
) -> np.ndarray:
    """Return the exit leaf per word and row from per-feature bitmask lookups, or `WORD_BITS` if there is none."""
    n_words = mask_tables[0].shape[1]
    n_rows = len(lookup_indices[0])
    leaves = np.empty((n_words, n_rows), np.uint8)
    chunk_rows = WORDS_PER_CHUNK // max(n_words, 1) + 1
    for start in range(0, n_rows, chunk_rows):
        chunk = slice(start, start + chunk_rows)
        masks = mask_tables[0].take(lookup_indices[0][chunk], axis=0)
        for table, indices in zip(mask_tables[1:], lookup_indices[1:]):
            masks &= table.take(indices[chunk], axis=0)
        leaves[:, chunk] = np.bitwise_count(~masks & (masks - 1)).T
    return leaves


def iter_cumulative_log_odds(
    leaves: np.ndarray, leaf_values: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield each row's sum of leaf values, initially and after each word. The same array is updated in place."""
    log_odds = np.zeros(leaves.shape[1])
    yield log_odds
    for leaf_indices, values in zip(leaves, leaf_values):
        log_odds += values.take(leaf_indices)
        yield log_odds


def probability(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities with the logistic function."""
    return 1 / (1 + np.exp(-log_odds))


def _get_lookup_indices(tested: np.ndarray | pa.Array, column: pa.Array) -> np.ndarray:
    """Return each value's index in its feature's lookup table. The last two entries are all other values and null."""
    if isinstance(tested, pa.Array):
        indices = pc.index_in(column, tested).fill_null(len(tested)).to_numpy()
        return indices + column.is_null().to_numpy(zero_copy_only=False)
    # Nulls are converted to NaN, which NumPy sorts above infinity.
    return np.searchsorted(
        np.append(tested, np.inf), column.to_numpy(zero_copy_only=False)
    )


@dataclass(frozen=True)
class Scorer:
    """An array-encoded model: split thresholds or categories and leaf bitmasks per feature, leaf values per word."""

    tested: Sequence[np.ndarray | pa.Array]
    reachable: Sequence[np.ndarray]
    leaf_values: np.ndarray

    def _leaves(self, features: Sequence[pa.Array]) -> np.ndarray:
        return find_exit_leaves(
            self.reachable, list(map(_get_lookup_indices, self.tested, features))
        )

    def scores(
        self, features: Sequence[pa.Array], word_counts: Sequence[int]
    ) -> list[np.ndarray]:
        """Return staged scores using the first n words, for each n in `word_counts`."""
        stages = enumerate(
            iter_cumulative_log_odds(self._leaves(features), self.leaf_values)
        )
        scores = {
            n_words: probability(log_odds)
            for n_words, log_odds in stages
            if n_words in word_counts
        }
        return [scores[word_count] for word_count in word_counts]

    def sums(
        self, features: Sequence[pa.Array], leaf_vectors: np.ndarray
    ) -> np.ndarray:
        """Sum `leaf_vectors`, indexed by word and leaf, over each row's exit leaves."""
        return sum(
            vectors.take(leaf_indices, axis=0)
            for vectors, leaf_indices in zip(leaf_vectors, self._leaves(features))
        )

    def count_leaves(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Count a partition's rows per exit leaf. `place` is the leaf's flat index into `leaf_values`."""
        counts = np.zeros(self.leaf_values.shape, np.int64)
        for batch in batches:
            for leaf_counts, leaf_indices in zip(counts, self._leaves(batch.columns)):
                leaf_counts += np.bincount(leaf_indices, minlength=len(leaf_counts))
        yield pa.record_batch(
            {"place": np.flatnonzero(counts), "n": counts[counts > 0]}
        )


def score_with_selected_scorers(
    scorers: Sequence[Scorer], scorer_indices: pa.Array, features: Sequence[pa.Array]
) -> pa.Array:
    """Score each row with the scorer selected by `scorer_indices`. A null index yields a null score."""
    scores = np.zeros(len(scorer_indices))
    for scorer_index in scorer_indices.unique().drop_null().to_pylist():
        scorer, row_indices = scorers[scorer_index], pc.indices_nonzero(
            pc.equal(scorer_indices, scorer_index)
        )
        selected_features = (
            features
            if len(row_indices) == len(scorer_indices)
            else [column.take(row_indices) for column in features]
        )
        (scores[row_indices.to_numpy()],) = scorer.scores(
            selected_features, [len(scorer.leaf_values)]
        )
    return pa.array(
        scores, mask=scorer_indices.is_null().to_numpy(zero_copy_only=False)
    )


@dataclass(frozen=True)
class GradientAccumulator:
    """Accumulates residual and Hessian sums for one boosting pass.

    Each input row holds packed bin indices, one byte per feature, with their fraud and non-fraud counts.
    `reachable` holds three consecutive groups of trees: finished trees, which have `leaf_values`; `n_shaped` trees
    with a final structure but no leaf values yet; and growing trees, each with its current depth in `levels` and
    its candidate split features in `inputs`.
    Every term is rounded to a multiple of `unit`, so the sums are exact and independent of summation order.
    """

    reachable: np.ndarray
    leaf_values: np.ndarray
    n_shaped: int
    levels: Sequence[int]
    inputs: np.ndarray
    depth: int
    fraud_weight: float
    unit: float

    @property
    def shapes(self) -> list[tuple[int, ...]]:
        """Shapes of the three result arrays, which are concatenated in one flat buffer.

        1. Residual and Hessian histograms by growing tree, feature, node and bin.
        2. Residual sums by shaped tree and leaf.
        3. Hessian sums by pair of shaped trees (second index <= first) and one leaf of each.
        """
        n_leaves = 2**self.depth
        n_bins = self.reachable.shape[1]
        return [
            (2, *self.inputs.shape, n_leaves // 2, n_bins),
            (self.n_shaped, n_leaves),
            (self.n_shaped, self.n_shaped, n_leaves, n_leaves),
        ]

    def results(self, buffer: np.ndarray) -> list[np.ndarray]:
        """Split the flat buffer into views of the three result arrays."""
        end_offsets = np.cumsum([math.prod(shape) for shape in self.shapes])
        return [
            part.reshape(shape)
            for part, shape in zip(np.split(buffer, end_offsets), self.shapes)
        ]

    def zeros(self) -> np.ndarray:
        """Return a zero-initialized buffer. Its size depends only on the model."""
        return np.zeros(sum(map(math.prod, self.shapes)))

    def of_partition(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield a partition's partial sums as the index (`place`) and value (`amount`) of each nonzero entry."""
        buffer = self.zeros()
        for batch in batches:
            self._add(
                [column.to_numpy() for column in batch.columns], *self.results(buffer)
            )
        nonzero_indices = np.flatnonzero(buffer)
        yield pa.record_batch(
            {"place": nonzero_indices, "amount": buffer[nonzero_indices]}
        )

    def _add(
        self,
        columns: Sequence[np.ndarray],
        histograms: np.ndarray,
        leaf_residuals: np.ndarray,
        pair_hessians: np.ndarray,
    ) -> None:
        packed_bins, fraud_counts, non_fraud_counts = columns
        bins = [
            packed_bins >> (8 * feature_index) & 0xFF
            for feature_index in range(len(self.reachable))
        ]
        leaves = find_exit_leaves(self.reachable, bins)
        *_, log_odds = iter_cumulative_log_odds(leaves, self.leaf_values)
        score = probability(log_odds)
        target = self.fraud_weight * fraud_counts
        expected = (target + non_fraud_counts) * score
        residual, hessian = (
            np.rint(np.array([target - expected, expected * (1 - score)]) / self.unit)
            * self.unit
        )

        shaped_leaves, growing_leaves = np.split(
            leaves[len(self.leaf_values) :], [self.n_shaped]
        )
        for tree, (leaf, level) in enumerate(zip(growing_leaves, self.levels)):
            node_offset = (leaf >> (self.depth - level)).astype(
                np.intp
            ) * histograms.shape[-1]
            for candidate_index, feature_index in enumerate(self.inputs[tree]):
                flat_indices = node_offset + bins[feature_index]
                _scatter_add(
                    histograms[0, tree, candidate_index], flat_indices, residual
                )
                _scatter_add(
                    histograms[1, tree, candidate_index], flat_indices, hessian
                )
        for tree, leaf in enumerate(shaped_leaves):
            _scatter_add(leaf_residuals[tree], leaf, residual)
            pair_offset = leaf.astype(np.intp) << self.depth
            for other_tree in range(tree + 1):
                _scatter_add(
                    pair_hessians[tree, other_tree],
                    pair_offset + shaped_leaves[other_tree],
                    hessian,
                )


def _scatter_add(sums: np.ndarray, indices: np.ndarray, values: np.ndarray) -> None:
    sums += np.bincount(indices, values, sums.size).reshape(sums.shape)
