"""Exact substring deduplication with suffix arrays (Lee et al., 2022), sharded without missing any duplicates.

A *window* is a substring of the minimum length. It is a duplicate if an equal window starts earlier. Equal windows
are adjacent in a suffix array, so sharding only has to route them to the same shard:

1. A window's *anchor* (minimizer) is its half-length substring with the smallest fingerprint, so equal windows have
   equal anchors. A window whose anchor is unique in the corpus can neither be a duplicate nor have one.
2. Text is split into fixed-size *stretches*. One stretch containing an anchor is its *owner* and serves as the
   partition key. Anchors along a duplicated passage share an owner, so the passage is shuffled as one *piece* rather
   than as overlapping windows.
3. Each task sorts the suffixes of its pieces by external induced sorting and finds duplicates from the longest common
   prefixes (LCP). Among identical pieces, only the earliest needs sorting.
4. The pieces of a very frequent anchor are salted across several shards to avoid skew. The few windows that occur
   first in their shard go through another pass, each as its own anchor, until no anchor needs salting.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    lag,
    lit,
    octet_length,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from txnrisk.llm import fingerprints as fp
from txnrisk.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    segment_sums,
    unpack_binary_column,
)
from txnrisk.llm.frames import (
    content_hash,
    broadcast_if_small,
    broadcast_task_function,
    call_and_release_memory,
    join_lookup,
)
from txnrisk.llm.induced_sort import sort_suffixes
from txnrisk.llm.spilling import ScratchAllocator
from txnrisk.runtime import materialize_with_stats, staged

MIN_LENGTH = 100
# Once this limit is reached, shards grow larger instead and their sorts spill to disk.
MAX_SHARDS = 200_000

_PIECE_SCHEMA = "start long, text binary, owner long, salted boolean"
_MATCH_SCHEMA = "start long, n_windows long, text binary"


@dataclass(frozen=True)
class ShardingConfig:
    """Partitioning and memory settings. None of them affects the result.

    Each shard holds about `shard_bytes` of text, and its sort keeps up to `memory_bytes` of arrays in memory. An owner
    is a stretch of `stretch_windows` windows, and gets one more salt per `copies_per_salt` occurrences of an anchor.
    """

    shard_bytes: int = 3 << 20
    memory_bytes: int = 128 << 20
    anchors_per_block: int = 400_000
    stretch_windows: int = 4_096
    copies_per_salt: int = 128

    def __post_init__(self):
        if self.copies_per_salt < 4:
            raise ValueError(
                "With fewer than 4 copies per salt, salted windows might never become fewer"
            )


@dataclass(frozen=True)
class _Segments:
    """Runs of windows in a block that share an anchor and a stretch, as offsets into the concatenated texts.

    `n_places` is the number of anchor occurrences not already counted by an earlier segment.
    """

    starts: np.ndarray
    ends: np.ndarray
    anchors: np.ndarray
    n_places: np.ndarray
    stretch_hashes: np.ndarray


@dataclass(frozen=True)
class _AnchorPartitioner:
    """Finds the anchors in a block of regions (`document`, `origin`, `start`, `text`) and extracts its pieces."""

    min_length: int
    anchor_length: int
    seed: int
    n_buckets: int
    sharding: ShardingConfig

    def tally(self, regions: pa.Table) -> pa.Table:
        """Count the block's anchors. Each anchor's mark is the minimum hash of the stretches containing it."""
        segments = self._segments(regions)
        order = np.argsort(segments.anchors)
        run_bounds = run_offsets(segments.anchors[order])
        counts = segment_sums(segments.n_places[order], run_bounds)
        owners = np.minimum.reduceat(
            segments.stretch_hashes[order] >> 32, run_bounds[:-1]
        )
        return fp.tally(
            regions["block"][0].as_py(),
            segments.anchors[order[run_bounds[:-1]]],
            counts,
            owners,
        )

    def pieces(self, regions: pa.Table, shared_anchors: pa.Table) -> pa.Table:
        """Extract the windows whose anchor is in `shared_anchors`, merged into pieces that each map to one shard."""
        keys, offsets = unpack_binary_column(shared_anchors["keys"], np.uint32)
        anchors = (
            np.repeat(
                shared_anchors["bucket"].to_numpy().view(np.uint64) << 32,
                np.diff(offsets),
            )
            | keys
        )
        segments = self._segments(regions if len(anchors) else regions[:0])
        order = np.argsort(anchors)
        anchor_indices = order.take(
            np.searchsorted(anchors[order], segments.anchors), mode="clip"
        )
        is_shared = anchors[anchor_indices] == segments.anchors
        anchor_indices, starts, ends = (
            anchor_indices[is_shared],
            segments.starts[is_shared],
            segments.ends[is_shared],
        )
        stretch_hashes = segments.stretch_hashes[is_shared]

        # Round the salt count to a power of two, so anchors along a passage share it despite slightly different counts.
        totals = unpack_binary_column(shared_anchors["totals"], np.int64)[0][
            anchor_indices
        ]
        salt_masks = (
            (1 << np.frexp((totals - 1) // self.sharding.copies_per_salt)[1]) - 1
        ).astype(np.uint64)
        owners = (
            salt_masks + (stretch_hashes & salt_masks)
        ) << 32 | unpack_binary_column(shared_anchors["least_marks"], np.uint32)[0][
            anchor_indices
        ]
        is_boundary = np.ones(len(starts) + 1, bool)
        is_boundary[1:-1] = (
            (starts[1:] != ends[:-1])
            | (owners[1:] != owners[:-1])
            | (stretch_hashes[1:] != stretch_hashes[:-1])
        )
        piece_bounds = np.flatnonzero(is_boundary)
        first_segments, starts, ends = (
            piece_bounds[:-1],
            starts[piece_bounds[:-1]],
            ends[piece_bounds[1:] - 1] + self.min_length - 1,
        )

        data, offsets = unpack_binary_column(regions["text"], np.uint8)
        rows = np.searchsorted(offsets, starts, "right") - 1
        return pa.table(
            {
                "document": regions["document"].take(rows),
                "start": regions["start"].to_numpy()[rows] + starts - offsets[rows],
                "text": pa.array(
                    [data[start:end].tobytes() for start, end in zip(starts, ends)],
                    pa.binary(),
                ),
                "owner": owners[first_segments].view(np.int64),
                "salted": salt_masks[first_segments] > 0,
            }
        )

    def _segments(self, regions: pa.Table) -> _Segments:
        data, offsets = unpack_binary_column(regions["text"], np.uint8)
        stretch_size = self.sharding.stretch_windows
        n_windows = np.maximum(np.diff(offsets) - self.min_length + 1, 0)
        n_stretches = -(-n_windows // stretch_size)
        rows = np.repeat(np.arange(len(regions)), n_stretches)
        stretch_offsets = stretch_size * concat_ranges(0 * n_windows, n_stretches)
        boundaries = (
            offsets[rows]
            + [
                stretch_offsets,
                np.minimum(stretch_offsets + stretch_size, n_windows[rows]),
            ]
        ).ravel("F")
        stretch_hashes = fp.mix_hashes(
            (regions["origin"].to_numpy()[rows] + stretch_offsets).view(np.uint64)
        )

        change_points, fingerprints = self._anchor_moves(data)
        starts = _deduplicate_sorted(change_points, boundaries)
        # A window is inside a stretch if an odd number of boundaries precede it. The rest cross the end of a text.
        n_boundaries = np.searchsorted(boundaries, starts, "right")
        valid_indices = np.flatnonzero(n_boundaries & 1)
        starts, ends, stretch_ids = (
            starts[valid_indices],
            starts[valid_indices + 1],
            n_boundaries[valid_indices] >> 1,
        )
        last_changes = np.searchsorted(change_points, starts, "right") - 1
        is_new_occurrence = (change_points[last_changes] == starts) | (
            starts == offsets[rows[stretch_ids]]
        )
        anchors = fp.to_bucket_addresses(
            fp.mix_hashes(fingerprints[last_changes] + self.seed), self.n_buckets
        )

        run_bounds = _deduplicate_sorted(run_offsets(anchors), run_offsets(stretch_ids))
        run_starts = run_bounds[:-1]
        n_occurrences = segment_sums(is_new_occurrence, run_bounds)
        return _Segments(
            starts[run_starts],
            ends[run_bounds[1:] - 1],
            anchors[run_starts],
            n_occurrences,
            stretch_hashes[stretch_ids[run_starts]],
        )

    def _anchor_moves(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the window offsets at which the anchor position changes, and the new anchors' fingerprints."""
        hasher = fp.RabinKarp()
        n_candidates = self.min_length - self.anchor_length + 1
        change_points = [np.zeros(0, np.int64)]
        anchors = [np.zeros(0, np.uint64)]
        for start in range(0, len(data) - self.min_length + 1, fp.CHUNK_BYTES):
            # Overlap chunks by one window to detect an anchor change at the chunk's first window.
            overlap = min(start, 1)
            chunk = data[start - overlap : start + fp.CHUNK_BYTES + self.min_length - 1]
            offsets = np.arange(len(chunk) + 1)
            mask = (1 << len(chunk).bit_length()) - 1
            fingerprints = fp.window_fingerprints(
                hasher.prefixes(chunk, offsets), self.anchor_length
            )
            sort_keys = (fingerprints | mask) - offsets[: len(fingerprints)].view(
                np.uint64
            )
            minima = _sliding_window_min(sort_keys, n_candidates)
            chunk_changes = run_offsets(minima)[overlap:-1]
            change_points.append(chunk_changes + start - overlap)
            anchors.append(fingerprints[~minima[chunk_changes] & mask])
        return np.concatenate(change_points), np.concatenate(anchors)


def _deduplicate_sorted(*sorted_arrays: np.ndarray) -> np.ndarray:
    values = np.sort(np.concatenate(sorted_arrays), kind="stable")
    return values[run_offsets(values)[:-1]]


def _sliding_window_min(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


_NO_WINDOW, _FIRST, _REPEAT = 0, 1, 2


def _mark_first_occurrences(
    states: np.ndarray, suffixes: Iterable[np.ndarray], min_length: int
) -> None:
    """Mark the earliest position in each run of suffixes that start with the same window."""
    earliest = sentinel = len(states)
    for rows in suffixes:
        positions = np.where(states[rows[:, 0]] == _NO_WINDOW, sentinel, rows[:, 0])
        run_starts = np.flatnonzero(np.append(True, rows[:, 1] < min_length))
        minima = np.minimum.reduceat(np.append(earliest, positions), run_starts)
        states[minima[:-1][minima[:-1] < sentinel]], earliest = _FIRST, minima[-1]
    states[earliest : earliest + 1] = _FIRST


def _search_shard(
    min_length: int, memory_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Find runs of duplicate windows. Pieces must be sorted by document and start, and end in a separator byte.

    The remaining windows of salted pieces may have duplicates in another shard, so their runs are also returned,
    with `text` populated.
    """
    scratch = ScratchAllocator(memory_bytes)
    chunks = []
    for batch in batches:
        data, offsets = unpack_binary_column(batch["text"], np.uint8)
        # `take` copies the rows out of the buffer they share with the text.
        chunks.append(
            (
                batch.drop_columns("text").take(np.arange(len(batch))),
                scratch.keep(data),
                offsets,
            )
        )
    chunk_bounds = lengths_to_offsets([len(data) for _, data, _ in chunks])
    all_states = scratch.zeros(int(chunk_bounds[-1]), np.uint8)
    states_by_chunk = np.split(all_states, chunk_bounds[1:-1])
    for (_, _, offsets), states in zip(chunks, states_by_chunk):
        for start, end in zip(offsets, offsets[1:] - min_length):
            states[start:end] = _REPEAT
    _mark_first_occurrences(
        all_states,
        sort_suffixes((data for _, data, _ in chunks), min_length, scratch),
        min_length,
    )

    for (pieces, data, offsets), states in zip(chunks, states_by_chunk):
        run_bounds = run_offsets(states)
        rows = np.searchsorted(offsets, run_bounds[:-1], "right") - 1
        run_states = states[run_bounds[:-1]]
        is_unresolved = (run_states == _FIRST) & pieces["salted"].to_numpy(
            zero_copy_only=False
        )[rows]
        output_runs = np.flatnonzero(is_unresolved | (run_states == _REPEAT))
        texts = [
            (
                data[run_bounds[run] : run_bounds[run + 1] + min_length - 1].tobytes()
                if is_unresolved[run]
                else None
            )
            for run in output_runs
        ]
        yield pa.record_batch(
            {
                "document": pieces["document"].take(rows[output_runs]),
                "start": (pieces["start"].to_numpy() - offsets[:-1])[rows[output_runs]]
                + run_bounds[output_runs],
                "n_windows": run_bounds[output_runs + 1] - run_bounds[output_runs],
                "text": pa.array(texts, pa.binary()),
            }
        )


def _extract_candidate_pieces(
    regions_df: DataFrame,
    n_windows: int,
    pass_index: int,
    min_length: int,
    sharding: ShardingConfig,
) -> DataFrame:
    """Extract the windows that may have a duplicate. After the first pass, each window is its own anchor."""
    spark = regions_df.sparkSession
    document_ddl = regions_df.select("document").schema.toDDL()
    anchor_length = min_length if pass_index else (min_length + 1) // 2
    n_anchors = 2 * n_windows // (min_length - anchor_length + 2) + 1
    n_blocks = math.ceil(
        n_anchors / fp.block_size(spark, n_anchors, sharding.anchors_per_block)
    )
    partitioner = _AnchorPartitioner(
        min_length, anchor_length, pass_index, n_blocks, sharding
    )

    # Both consumers of the blocks reuse the same shuffle.
    routing_cols = {
        "origin": xxhash64("document", "start"),
        "block": fp.assign_block("text", n_blocks),
    }
    regions_by_block = (
        regions_df.withColumns(routing_cols)
        .repartition(n_blocks, "block")
        .groupBy("block")
    )
    anchor_counts_df = regions_by_block.applyInArrow(
        lambda rows: call_and_release_memory(partitioner.tally, rows),
        fp.BLOCK_COUNTS_SCHEMA,
    )
    shared_anchors_df = fp.filter_frequent_entries(anchor_counts_df, 2, n_blocks).drop(
        "counts", "marks"
    )
    anchors_by_block = shared_anchors_df.repartition(n_blocks, "block").groupBy("block")
    pieces_df = regions_by_block.cogroup(anchors_by_block).applyInArrow(
        lambda rows, anchors: call_and_release_memory(
            partitioner.pieces, rows, anchors
        ),
        f"{document_ddl}, {_PIECE_SCHEMA}",
    )
    return staged(
        pieces_df.distinct().withColumn("key", content_hash(col("text").cast("string")))
    )


def _find_matches(
    pieces_df: DataFrame, min_length: int, sharding: ShardingConfig
) -> DataFrame:
    """Run `_search_shard` on the pieces. Each later copy of an entire piece is returned as one run of duplicates."""
    spark = pieces_df.sparkSession
    document_ddl = pieces_df.select("document").schema.toDDL()
    position = struct("document", "start")
    duplicate_keys_df = (
        pieces_df.groupBy("key")
        .agg(F.min(position).alias("first"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    flagged_df = pieces_df.join(
        broadcast_if_small(duplicate_keys_df), "key", "left"
    ).withColumn("is_copy", col("first") != position)
    n_windows = octet_length("text") - min_length + 1
    copies_df = flagged_df.where("is_copy").select(
        "document", "start", n_windows, lit(None)
    )
    originals_df = flagged_df.where("is_copy IS NOT TRUE")

    n_bytes = originals_df.agg(F.sum(octet_length("text"))).first()[0] or 1
    n_shards = min(
        math.ceil(n_bytes / fp.block_size(spark, n_bytes, sharding.shard_bytes)),
        MAX_SHARDS,
    )
    search_fn = broadcast_task_function(
        spark, partial(_search_shard, min_length, sharding.memory_bytes)
    )
    return (
        originals_df.repartition(n_shards, "owner")
        .sortWithinPartitions("document", "start")
        .select(
            "document", "start", "salted", concat("text", lit(b"\xff")).alias("text")
        )
        .mapInArrow(search_fn, f"{document_ddl}, {_MATCH_SCHEMA}")
        .union(copies_df)
    )


def _document_key(id_col: str, text_col: str) -> Column:
    """Build the composite key that identifies and orders documents."""
    is_null_id = col(id_col).isNull().alias("unnamed")
    return struct(
        is_null_id, col(id_col).alias("id"), xxhash64(text_col).alias("text_hash")
    )


def _text_as_binary(text_col: str) -> Column:
    return coalesce(col(text_col).cast("binary"), lit(b""))


def _find_duplicate_spans(
    docs: DataFrame,
    min_length: int,
    sharding: ShardingConfig,
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Return one row (`document`, `start`, `end`) per maximal span of bytes to remove."""
    if min_length < 1:
        raise ValueError("A repeat is at least one byte long")
    regions_df = docs.select(
        _document_key(id_col, text_col), expr("0L"), _text_as_binary(text_col)
    ).toDF("document", "start", "text")
    n_windows = regions_df.agg(F.sum(octet_length("text"))).first()[0] or 0
    duplicate_dfs = []
    for pass_index in count():
        matches_df, stats = materialize_with_stats(
            _find_matches(
                _extract_candidate_pieces(
                    regions_df, n_windows, pass_index, min_length, sharding
                ),
                min_length,
                sharding,
            ),
            F.sum(when(col("text").isNotNull(), col("n_windows"))).alias("n_open"),
        )
        duplicate_dfs.append(matches_df.where("text IS NULL"))
        regions_df = matches_df.where("text IS NOT NULL").drop("n_windows")
        n_windows = stats.n_open
        if not n_windows:
            break

    window_spec = Window.partitionBy("document").orderBy("start")
    return (
        reduce(DataFrame.union, duplicate_dfs)
        .withColumn("end", col("start") + col("n_windows") + min_length - 1)
        .withColumn("after_gap", col("start") > lag("end").over(window_spec))
        .withColumn("span", count_if("after_gap").over(window_spec))
        .groupBy("document", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("span")
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    def remove_from_text(text: bytes, text_spans: list[dict]) -> bytes:
        boundaries = [
            0,
            *(span[field] for span in text_spans for field in ("start", "end")),
            len(text),
        ]
        return b"".join(
            text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        )

    rows = zip(texts, spans.to_pylist())
    return pa.array(
        [
            text_spans and remove_from_text(text.as_py(), text_spans)
            for text, text_spans in rows
        ],
        pa.binary(),
    )


def with_repeats_removed(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    sharding: ShardingConfig = ShardingConfig(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every byte covered by a substring of `min_length` bytes that also starts earlier in the corpus.

    Adds `removed_spans`, the maximal removed spans as sorted byte offsets (`start`, `end`), and `kept`, the remaining
    bytes. These may contain partial characters; use `make_valid_utf8` to convert them to text. "Earlier" means a
    smaller id, or a smaller offset in the same document. Occurrences may overlap, are matched against the original
    input, and never cross document boundaries.

    Null texts are treated as empty. Null ids sort last, and ties on id are broken by a hash of the text. Rows with the
    same id and text count as one document and get the same result. Every input row is returned, and empty input
    produces empty output. The new columns overwrite existing columns of the same name; all others pass through.
    """
    spans = _find_duplicate_spans(docs, min_length, sharding, id_col, text_col)
    sorted_spans = sort_array(collect_list(struct("start", "end"))).alias("spans")
    edits_df = spans.groupBy(col("document").alias("key")).agg(sorted_spans)
    text = _text_as_binary(text_col)

    def build_output_columns(edit: Column) -> dict[str, Column]:
        # Only send texts that need editing to the Python worker.
        remaining_text = arrow_udf(_remove_spans, "binary")(
            when(edit.isNotNull(), text), edit.spans
        )
        return {
            "removed_spans": coalesce(edit.spans, array()),
            "kept": coalesce(remaining_text, text),
        }

    return join_lookup(
        docs,
        _document_key(id_col, text_col),
        edits_df,
        build_output_columns,
        32 * size("spans"),
        sparse=True,
    )
