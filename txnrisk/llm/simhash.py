"""Near-duplicate detection with SimHash, using meet-in-the-middle Hamming ball hashing.

Two fingerprints are within a given Hamming distance if and only if their balls of half that radius intersect. Each
distinct fingerprint therefore emits every variant in its half-radius ball. Equal variants are grouped, and colliding
fingerprints are verified and connected by an edge.

A ball of radius 2 has 2,081 variants, too many to shuffle individually. Variants are instead partitioned by their
*fold*, the XOR of their fixed-width bit slices. XOR folding is linear, so a ball's variants map to a few dozen folds,
and one (fold, fingerprint) row represents all its variants with that fold. They are expanded after the shuffle.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations, pairwise, repeat
from operator import xor

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from txnrisk.llm.arrays import (
    concat_ranges,
    run_offsets,
    label_components,
    rebatch_by_key,
)
from txnrisk.llm.components import min_value_per_component
from txnrisk.llm.frames import (
    content_hash,
    broadcast_if_small,
    configure_arrow_batch_size,
    release_memory,
    unique_column_name,
    join_lookup,
)
from txnrisk.runtime import materialize, materialize_with_stats, shuffle_partitions

FINGERPRINT_BITS = 64
SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4
HASH_SEED = 42
MIN_FOLD_BITS = 10
VARIANTS_PER_FOLD = 1_000_000
MAX_PENDING_EDGES = 500_000


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash of a text as a signed long, by bitwise majority vote over its shingles' XXH64 hashes.

    ASCII letters are lowercased and words are split on ASCII whitespace. Repeated shingles count once per occurrence.
    A text shorter than one shingle is treated as a single shingle. Null texts and texts without words hash to zero.
    """

    def hash_text(encoded: bytes | None) -> int:
        words = (encoded or b"").lower().split()
        shingles = map(
            b" ".join,
            zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), ">u8"
        )
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.uint32)
        )
        return int.from_bytes(
            np.packbits(bit_counts > len(hashes) // 2).tobytes(), signed=True
        )

    @arrow_udf("long")
    def simhash(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from (
            pa.array([hash_text(encoded.as_py()) for encoded in texts], pa.int64())
            for texts in batches
        )
        release_memory()

    return simhash(text.cast("binary"))


@dataclass(frozen=True)
class _HalfBall:
    """The XOR masks that generate a fingerprint's half-radius Hamming ball, sorted by fold."""

    max_distance: int
    fold_bits: int
    masks: np.ndarray

    @classmethod
    def sized_for(cls, n_fingerprints: int, max_distance: int) -> "_HalfBall":
        bit_flips = (
            bits
            for n in range(math.ceil(max_distance / 2) + 1)
            for bits in combinations(range(FINGERPRINT_BITS), n)
        )
        masks = np.array(
            [sum(1 << bit for bit in bits) for bits in bit_flips], np.uint64
        )
        fold_bits = max(
            MIN_FOLD_BITS,
            (n_fingerprints * len(masks) // VARIANTS_PER_FOLD).bit_length(),
        )
        return cls(
            max_distance,
            fold_bits,
            masks[np.argsort(_xor_fold(masks, fold_bits), kind="stable")],
        )

    def with_folds(self, nodes_df: DataFrame) -> DataFrame:
        """Explode each fingerprint `node` into one row per distinct `fold` of its variants."""
        slices = (
            shiftrightunsigned("node", shift)
            for shift in range(0, FINGERPRINT_BITS, self.fold_bits)
        )
        node_fold = reduce(
            lambda left, right: left.bitwiseXOR(right), slices
        ).bitwiseAND((1 << self.fold_bits) - 1)
        mask_folds = lit(np.unique(_xor_fold(self.masks, self.fold_bits)).tolist())
        exploded_df = nodes_df.select(
            "node", node_fold.alias("own"), explode(mask_folds).alias("step")
        )
        return exploded_df.select(
            col("own").bitwiseXOR(col("step")).alias("fold"), "node"
        )

    def links_in(self, fold: int, fingerprints: np.ndarray) -> np.ndarray:
        """Expand the variants of `fingerprints` in this fold and return verified edges between those that collide.

        Fingerprints that share a variant are connected to the one nearest to it (the hub) rather than pairwise. If
        any pair needs this variant as its midpoint, the hub is within `max_distance` of all of them.
        """
        mask_folds = _xor_fold(self.masks, self.fold_bits)
        target_folds = _xor_fold(fingerprints, self.fold_bits) ^ np.uint64(fold)
        starts = np.searchsorted(mask_folds, target_folds)
        counts = np.searchsorted(mask_folds, target_folds, side="right") - starts
        sources = np.repeat(fingerprints, counts)
        variants = sources ^ self.masks[concat_ranges(starts, counts)]

        sorted_variants = np.sort(variants)
        duplicate_variants = pa.array(
            sorted_variants[1:][sorted_variants[1:] == sorted_variants[:-1]]
        )
        is_collision = pc.is_in(pa.array(variants), duplicate_variants).to_numpy(
            zero_copy_only=False
        )
        sources = sources[is_collision]
        variants = variants[is_collision]
        order = np.lexsort((sources, np.bitwise_count(sources ^ variants), variants))
        sources = sources[order]
        run_bounds = run_offsets(variants[order])
        hubs = np.repeat(sources[run_bounds[:-1]], np.diff(run_bounds))
        is_edge = (hubs != sources) & (
            np.bitwise_count(hubs ^ sources) <= self.max_distance
        )
        return np.stack([hubs[is_edge], sources[is_edge]]).view(np.int64)

    def spanning_links(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Find the edges in each fold of a partition, reducing them to a spanning forest before emitting them."""
        pending_edges, n_pending = [], 0
        for batch, run_bounds in rebatch_by_key(batches, "fold"):
            folds = batch["fold"].to_numpy()
            fingerprints = batch["node"].to_numpy().view(np.uint64)
            for start, end in pairwise(run_bounds):
                pending_edges.append(
                    self.links_in(int(folds[start]), fingerprints[start:end])
                )
                n_pending += pending_edges[-1].shape[1]
                if n_pending > MAX_PENDING_EDGES:
                    yield _build_spanning_forest(pending_edges)
                    pending_edges, n_pending = [], 0
        if pending_edges:
            yield _build_spanning_forest(pending_edges)
        release_memory()


def _xor_fold(values: np.ndarray, bits: int) -> np.ndarray:
    return reduce(
        xor, (values >> shift for shift in range(0, FINGERPRINT_BITS, bits))
    ) & ((1 << bits) - 1)


def _build_spanning_forest(edges: list[np.ndarray]) -> pa.RecordBatch:
    nodes, roots = label_components(*np.concatenate(edges, axis=1))
    return pa.record_batch({"a": roots[nodes != roots], "b": nodes[nodes != roots]})


def with_component_min(
    fingerprints_df: DataFrame, max_distance: int = MAX_HAMMING_DISTANCE
) -> DataFrame:
    """Add `smallest`, the minimum `value` per connected component of `fingerprint`s within `max_distance` bits."""
    distinct_df, stats = materialize_with_stats(
        fingerprints_df.groupBy(col("fingerprint").alias("node")).agg(
            F.min("value").alias("value"), count("*").alias("n_copies")
        )
    )
    ball = _HalfBall.sized_for(stats.n_rows, max_distance)
    # Materialize the edges: pipelining into the next Python step would need a second, mostly idle worker per task.
    edges_df = materialize(
        ball.with_folds(distinct_df.select("node"))
        .repartition(shuffle_partitions(distinct_df.sparkSession), "fold")
        .sortWithinPartitions("fold")
        .mapInArrow(ball.spanning_links, "a long, b long")
    )
    components_df = (
        distinct_df.join(
            min_value_per_component(edges_df, distinct_df.select("node", "value")),
            "node",
            "left",
        )
        .where(col("smallest").isNotNull() | (col("n_copies") > 1))
        .select(
            col("node").alias("key"), coalesce("smallest", "value").alias("smallest")
        )
    )
    return join_lookup(
        fingerprints_df,
        col("fingerprint"),
        components_df,
        lambda group: {"smallest": coalesce(group.smallest, "value")},
    )


def find_simhash_groups(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, `fingerprint` and `component_id`, the smallest id in its connected component.

    Fingerprints are connected if they differ in at most `max_distance` bits. Exact duplicates share a fingerprint and
    are searched once. Null and empty texts have fingerprint zero and are matched like any other. Duplicate rows are
    preserved. Null ids never label a component, so `component_id` is null only if every id in the group is null.
    Other columns are ignored, and empty input produces empty output.
    """
    configure_arrow_batch_size(docs.sparkSession)
    fingerprints_df = docs.select(
        col(id_col).alias("value"),
        fingerprint(col(text_col), shingle_words).alias("fingerprint"),
    )
    components_df = with_component_min(materialize(fingerprints_df), max_distance)
    return components_df.select(
        col("value").alias(id_col), "fingerprint", col("smallest").alias("component_id")
    )


def with_group_key(
    docs: DataFrame, group_col: str, *, text_col: str = "text"
) -> DataFrame:
    """Add `group_col`, a key that uniquely identifies each `find_simhash_groups` group. Other columns pass through."""
    key = content_hash(col(text_col))
    groups_df = find_simhash_groups(
        docs.select(key.alias("key"), col(text_col).alias("text")), id_col="key"
    )
    lookup_df = (
        groups_df.where("key != component_id").select("key", "component_id").distinct()
    )
    return join_lookup(
        docs,
        key,
        lookup_df,
        lambda group: {group_col: coalesce(group.component_id, key)},
        sparse=True,
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group found by `find_simhash_groups`.

    The row with the smallest id is kept, with null ids sorted last. Ties are broken by a hash of the text. If both
    id and text are equal, an arbitrary row is kept.
    """
    configure_arrow_batch_size(docs.sparkSession)
    rank = struct(
        col(id_col).isNull().alias("unnamed"),
        col(id_col).alias("id"),
        xxhash64(text_col).alias("text_hash"),
    )
    fingerprints_df = docs.select(
        rank.alias("value"),
        fingerprint(col(text_col), shingle_words).alias("fingerprint"),
    )
    rank_col = unique_column_name(docs, "rank")
    duplicates_df = materialize(
        with_component_min(materialize(fingerprints_df), max_distance)
        .groupBy(col("value").alias(rank_col))
        .agg(
            bool_or(col("value") == col("smallest")).alias("stays"),
            count("*").alias("n_rows"),
        )
        .where(~col("stays") | (col("n_rows") > 1))
    )
    ranked_df = docs.withColumn(rank_col, rank)
    deduplicated_df = ranked_df.join(
        broadcast_if_small(duplicates_df.select(rank_col)), rank_col, "left_anti"
    )
    ties_df = duplicates_df.where("stays").select(rank_col)
    if not ties_df.isEmpty():
        deduplicated_df = deduplicated_df.union(
            ranked_df.join(
                broadcast_if_small(ties_df), rank_col, "left_semi"
            ).dropDuplicates([rank_col])
        )
    return deduplicated_df.drop(rank_col)
