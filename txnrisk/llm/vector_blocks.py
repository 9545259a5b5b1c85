"""Executor-side kernels that compute pairwise similarities for a bounded block of vectors in one matrix product."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from txnrisk.llm.arrays import label_components, rebatch_by_key
from txnrisk.llm.fingerprints import mix_hashes

AUDIT_ROWS = 1024


def l2_normalise_rows(vectors: pa.ListArray) -> np.ndarray:
    """L2-normalise vectors of one dimension as float64 rows. Exact power-of-two prescaling avoids over- and underflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.sqrt(np.einsum("ij,ij->i", matrix, matrix))[:, None]


def random_projections(
    seed: int, n_directions: int, vectors: pa.ListArray, nodes: pa.Array
) -> pa.Array:
    """Each unit vector along random directions. A trace of its node keeps parallel vectors from tying at a median."""
    dims = pc.list_value_length(vectors).to_numpy()
    projections = np.repeat(
        mix_hashes(nodes.to_numpy().view(np.uint64))[:, None] * 2.0**-90,
        n_directions,
        axis=1,
    )
    for dim in np.unique(dims):
        directions = np.random.default_rng(seed).standard_normal((dim, n_directions))
        projections[dims == dim] += (
            l2_normalise_rows(vectors.filter(dims == dim)) @ directions
        )
    return pa.ListArray.from_arrays(
        np.arange(len(projections) + 1) * n_directions, projections.ravel()
    )


def _leaves(
    unit_vectors: np.ndarray, leaf_size: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Split the rows at the median of a random projection until every leaf has at most `leaf_size` rows."""
    leaves = [np.arange(len(unit_vectors))]
    while len(leaves[0]) > leaf_size:
        projection = unit_vectors @ rng.standard_normal(unit_vectors.shape[1])
        leaves = [
            half
            for leaf in leaves
            for half in np.array_split(
                leaf[np.argsort(projection[leaf], kind="stable")], 2
            )
        ]
    return [leaf for leaf in leaves if len(leaf)]


@dataclass(frozen=True)
class LocalJoin:
    """Compares all pairs within each group and emits the candidates that would improve a node's neighbour list.

    If `leaf_size` is set, groups are subtrees of random projection trees. They are split into leaves, which only
    initialise the lists: each node gets its nearest `neighbours` candidates, unless its leaf alone has enough matches
    to fill a list of `max_neighbours`.
    """

    threshold: float
    neighbours: int
    max_neighbours: int
    leaf_size: int | None = None

    def _proposals(
        self, nodes: np.ndarray, unit_vectors: np.ndarray, min_cosines: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        cosines = unit_vectors @ unit_vectors.T
        np.fill_diagonal(cosines, -np.inf)
        top_indices = np.argsort(-cosines, axis=1)[:, : self.max_neighbours]
        top_cosines = np.take_along_axis(cosines, top_indices, axis=1)
        is_candidate = top_cosines >= self.threshold
        if self.leaf_size:
            is_candidate &= is_candidate[:, -1:]
        is_candidate[:, : self.neighbours] |= (
            top_cosines[:, : self.neighbours] > min_cosines[:, None]
        )
        yield np.repeat(nodes, is_candidate.sum(axis=1)), nodes[
            top_indices[is_candidate]
        ], top_cosines[is_candidate]

        # Edges that overflow the neighbour lists still matter for connectivity, so emit a spanning forest without cosines.
        if len(saturated_rows := np.flatnonzero(top_cosines[:, -1] >= self.threshold)):
            rows, columns = np.nonzero(cosines[saturated_rows] >= self.threshold)
            members, roots = label_components(saturated_rows[rows], columns)
            yield nodes[members], nodes[roots], np.full(len(members), np.nan)

    def _stragglers(
        self, unit_vectors: np.ndarray, leaves: list[np.ndarray]
    ) -> Iterator[np.ndarray]:
        """Yield extra blocks pairing low-degree nodes with a matching dense leaf, as median splits can divide a cluster."""
        degrees = np.zeros(len(unit_vectors), np.int64)
        for leaf in leaves:
            degrees[leaf] = (
                unit_vectors[leaf] @ unit_vectors[leaf].T >= self.threshold
            ).sum(axis=1)
        unassigned = np.flatnonzero(degrees <= self.max_neighbours)
        for leaf in leaves:
            if degrees[hub := leaf[degrees[leaf].argmax()]] > self.max_neighbours:
                matches_hub = (
                    unit_vectors[unassigned] @ unit_vectors[hub] >= self.threshold
                ) & ~np.isin(unassigned, leaf)
                assigned = unassigned[matches_hub]
                unassigned = unassigned[~matches_hub]
                for start in range(0, len(assigned), self.leaf_size):
                    yield np.concatenate(
                        [leaf, assigned[start : start + self.leaf_size]]
                    )

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, group_offsets in rebatch_by_key(batches, "group"):
            nodes = batch["node"].to_numpy()
            min_cosines = batch["floor"].to_numpy()
            vectors = batch["vector"]
            candidates = []
            for start, end in pairwise(group_offsets):
                unit_vectors = l2_normalise_rows(vectors[start:end])
                blocks = [slice(None)]
                if self.leaf_size:
                    blocks = _leaves(
                        unit_vectors,
                        self.leaf_size,
                        np.random.default_rng(abs(batch["group"][start].as_py())),
                    )
                    blocks += list(self._stragglers(unit_vectors, blocks))
                for block in blocks:
                    candidates += self._proposals(
                        nodes[start:end][block],
                        unit_vectors[block],
                        min_cosines[start:end][block],
                    )
            node, other, cosine = map(np.concatenate, zip(*candidates))
            yield pa.record_batch(
                {
                    "node": node,
                    "other": other,
                    "cosine": pa.array(cosine, from_pandas=True),
                }
            )


def count_tile_links(
    threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count each tile's row-to-column links, plus the reverse links of column nodes that are not a row in any tile.

    Each count comes with one of its linked nodes in `other`. The remaining pairs are not emitted.
    """
    for batch, group_offsets in rebatch_by_key(batches, "group"):
        for start, end in pairwise(group_offsets):
            tile = batch[start:end]
            nodes, weights, is_row, is_only_column = (
                tile[name].to_numpy(zero_copy_only=False)
                for name in ("node", "weight", "is_row", "is_only_column")
            )
            unit_vectors = l2_normalise_rows(tile["vector"])
            is_linked = (
                unit_vectors[is_row] @ unit_vectors[~is_row].T >= threshold
            ) & (nodes[is_row, None] != nodes[~is_row])
            if not is_linked.any():
                continue
            counts = np.zeros(len(nodes), np.int64)
            linked_nodes = np.empty_like(nodes)
            counts[is_row] = is_linked @ weights[~is_row]
            counts[~is_row] = weights[is_row] @ is_linked * is_only_column[~is_row]
            linked_nodes[is_row] = nodes[~is_row][is_linked.argmax(axis=1)]
            linked_nodes[~is_row] = nodes[is_row][is_linked.argmax(axis=0)]
            yield pa.record_batch(
                {"node": nodes, "n_links": counts, "other": linked_nodes}
            ).filter(counts > 0)


def pair_close_balls(
    reach: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit each tile's row-column pairs whose bounding balls (angular `radius` around `vector`) are within `reach`."""
    for batch, group_offsets in rebatch_by_key(batches, "group"):
        for start, end in pairwise(group_offsets):
            tile = batch[start:end]
            nodes, radii, is_row = (
                tile[name].to_numpy(zero_copy_only=False)
                for name in ("node", "radius", "is_row")
            )
            unit_vectors = l2_normalise_rows(tile["vector"])
            distances = (
                np.arccos(
                    np.clip(unit_vectors[is_row] @ unit_vectors[~is_row].T, -1, 1)
                )
                - radii[is_row, None]
                - radii[~is_row]
            )
            rows, columns = np.nonzero(
                (distances <= reach) & (nodes[is_row, None] != nodes[~is_row])
            )
            yield pa.record_batch(
                {"label": nodes[is_row][rows], "facing": nodes[~is_row][columns]}
            )


def count_true_links(
    queries: pa.Table, threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count each query's links to the vectors in a partition by brute force, weighting each node by its `weight`."""
    query_nodes = queries["node"].to_numpy()
    query_vectors = queries["vector"].combine_chunks()
    query_dims = pc.list_value_length(query_vectors).to_numpy()
    counts = np.zeros(len(queries), np.int64)
    for batch in batches:
        for dim in np.unique(query_dims):
            query_indices = np.flatnonzero(query_dims == dim)
            unit_queries = l2_normalise_rows(query_vectors.take(query_indices))
            same_dim_rows = batch.filter(
                pc.equal(pc.list_value_length(batch["vector"]), dim)
            )
            for start in range(0, len(same_dim_rows), AUDIT_ROWS):
                block = same_dim_rows[start : start + AUDIT_ROWS]
                is_other = query_nodes[query_indices, None] != block["node"].to_numpy()
                is_linked = (
                    unit_queries @ l2_normalise_rows(block["vector"]).T >= threshold
                ) & is_other
                counts[query_indices] += is_linked @ block["weight"].to_numpy()
    yield pa.record_batch(
        {"node": query_nodes[counts > 0], "n_links": counts[counts > 0]}
    )
