"""Exact top-k cosine similarity search with a block-max inverted index (Ding and Suel, 2011)."""

from collections.abc import Sequence

import numpy as np

from txnrisk.llm.arrays import lengths_to_offsets, concat_ranges
from txnrisk.llm.csr import Csr

BLOCK_SIZE = 512
# Terms that occur in more than this fraction of the vectors are stored densely instead of as long posting lists.
DENSE_TERM_FRACTION = 1 / 16
SHORT_LIST_LENGTH = 16
# Scores are rounded to this many decimals before comparison, so that summation order cannot affect ties.
SCORE_DECIMALS = 10
_POSITION_BITS = 28
_MAX_POSITION = (1 << _POSITION_BITS) - 1

# Distinct term ids and their positive, L2-normalized weights.
SparseVector = tuple[np.ndarray, np.ndarray]


def stack_sparse_vectors(vectors: Sequence[SparseVector], n_terms: int) -> Csr:
    """Stack sparse vectors as the rows of a CSR matrix."""
    terms = np.concatenate([np.zeros(0, np.int64), *(terms for terms, _ in vectors)])
    weights = np.concatenate([np.zeros(0), *(weights for _, weights in vectors)])
    return Csr(
        lengths_to_offsets([len(terms) for terms, _ in vectors]),
        terms,
        weights,
        n_terms,
    )


class _PostingBlock:
    """Posting lists for a block of consecutive vectors, with each term's maximum weight in the block."""

    def __init__(self, vectors: Csr, start: int, is_dense: np.ndarray):
        self.positions = start + np.arange(vectors.n_rows)
        self.maxima = np.zeros(vectors.n_columns, np.float32)
        np.maximum.at(
            self.maxima,
            vectors.columns,
            np.nextafter(vectors.values.astype(np.float32), np.inf),
        )
        self._dense = vectors.dense_columns(is_dense).T
        postings = vectors.only(~is_dense[vectors.columns]).transposed()
        self._offsets = postings.offsets.astype(np.int32)
        self._rows = postings.columns.astype(np.int32)
        self._weights = postings.values

    def scores(self, dense: np.ndarray, sparse: Csr) -> np.ndarray:
        """Return the dot products of the queries, given as dense and sparse parts, with every vector in the block."""
        scores = dense @ self._dense
        starts = self._offsets[sparse.columns]
        lengths = self._offsets[1:][sparse.columns] - starts
        nonempty = np.flatnonzero(lengths)
        lengths, postings = lengths[nonempty], concat_ranges(
            starts[nonempty], lengths[nonempty]
        )
        indices = (
            np.repeat(sparse.row_numbers()[nonempty] * len(self.positions), lengths)
            + self._rows[postings]
        )
        np.add.at(
            scores.reshape(-1),
            indices,
            np.repeat(sparse.values[nonempty], lengths) * self._weights[postings],
        )
        return scores


class BlockMaxIndex:
    """An inverted index split into blocks of consecutive vectors, each storing its maximum weight per term.

    The dot product of a query with a block's maxima is an upper bound on every score in that block. Each query visits
    blocks in descending order of upper bound and prunes those that cannot beat its current k-th best score. Queries
    that visit the same block are scored as a batch.
    """

    def __init__(
        self,
        vectors: Sequence[SparseVector],
        n_terms: int,
        block_size: int = BLOCK_SIZE,
    ):
        matrix = stack_sparse_vectors(vectors, n_terms)
        doc_freq = np.bincount(matrix.columns, minlength=n_terms)
        self._is_dense = doc_freq > max(
            DENSE_TERM_FRACTION * len(vectors), SHORT_LIST_LENGTH
        )
        self._blocks = [
            _PostingBlock(
                matrix.rows(start, min(start + block_size, len(vectors))),
                start,
                self._is_dense,
            )
            for start in range(0, len(vectors), block_size)
        ]

    def search(self, query: SparseVector, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and scores of the top `k` vectors that share a term with the query.

        Ties are broken by lowest position.
        """
        positions, scores = self.search_all(
            stack_sparse_vectors([query], len(self._is_dense)), k
        )
        return positions[positions >= 0], scores[positions >= 0]

    def search_all(self, queries: Csr, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Run `search` for each query row. Rows with fewer than `k` results are padded with position -1 and score 0."""
        dense = queries.dense_columns(self._is_dense)
        sparse = queries.only(~self._is_dense[queries.columns])
        rows = queries.row_numbers()
        upper_bounds = np.zeros((len(self._blocks), queries.n_rows))
        for bound, block in zip(upper_bounds, self._blocks):
            bound += np.bincount(
                rows, queries.values * block.maxima[queries.columns], queries.n_rows
            )

        # Pack each result into one int64 (quantized score, then inverted position), so that larger values rank higher.
        top_k = np.zeros((queries.n_rows, k), np.int64)
        for block_ids in np.argsort(-upper_bounds, axis=0, kind="stable"):
            bound = upper_bounds[block_ids, np.arange(queries.n_rows)]
            can_improve = (bound > 0) & (
                _quantize_scores(bound) >= top_k.min(axis=1) >> _POSITION_BITS
            )
            for block_id in np.unique(block_ids[can_improve]):
                block = self._blocks[block_id]
                query_rows = np.flatnonzero(can_improve & (block_ids == block_id))
                scores = block.scores(dense[query_rows], sparse.take(query_rows))
                candidates = (
                    _quantize_scores(scores) << _POSITION_BITS
                    | _MAX_POSITION - block.positions
                ) * (scores > 0)
                top_k[query_rows] = np.partition(
                    np.hstack([top_k[query_rows], candidates]), -k, axis=1
                )[:, -k:]
        top_k = np.sort(top_k, axis=1)[:, ::-1]
        return (
            np.where(top_k > 0, ~top_k & _MAX_POSITION, -1),
            (top_k >> _POSITION_BITS) / 10**SCORE_DECIMALS,
        )


def _quantize_scores(scores: np.ndarray) -> np.ndarray:
    return np.rint(scores * 10**SCORE_DECIMALS).astype(np.int64)
