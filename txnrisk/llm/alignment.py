"""Token alignment between two tokenizers, for distillation and vocabulary transfer.

Each tokenization is a token-by-byte incidence matrix. Each entry of the product `A @ B.T` counts the bytes shared by an
A token and a B token, so its nonzero entries are the *overlap links*. The product is block diagonal: it splits into
*groups* wherever both tokenizers have a token boundary. The same product over token-by-group incidence matrices gives
the *shared-group links*, which pair every A token with every B token in its group.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    shiftright,
)

from txnrisk.llm.arrays import (
    lengths_to_offsets,
    run_offsets,
    segment_sums,
    iter_text_slices,
    unpack_binary_column,
)
from txnrisk.llm.csr import Csr
from txnrisk.llm.frames import (
    get_broadcast_threshold,
    broadcast_if_small,
    broadcast_task_function,
)
from txnrisk.llm.tokenizer_pair import TokenizerPair
from txnrisk.runtime import materialize_with_stats, staged

CHUNK_TOKENS = 1 << 14
LINKS_PER_BATCH = 1 << 18
MAX_PENDING_PAIRS = 1 << 20
PAIR_BYTES = 17
# When serializing groups, a delimiter and a token id of up to seven digits fit in one 64-bit word.
_PAIR_KEY_DTYPE = np.dtype("S8")

_COUNT_COLUMNS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")


@dataclass(frozen=True)
class _TokenChunk:
    """One tokenizer's side of a chunk. Text `i` starts at `cuts[i]` and has `skipped[i]` tokens in earlier chunks."""

    ids: np.ndarray
    byte_offsets: np.ndarray
    cuts: np.ndarray
    skipped: np.ndarray

    def places(self, token_indices: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
        """Convert chunk-relative token indices to positions within their texts."""
        return token_indices + (self.skipped - self.cuts[:-1])[text_indices]


@dataclass(frozen=True)
class _AlignmentChunk:
    """A chunk of complete groups from consecutive texts, in both tokenizations."""

    a: _TokenChunk
    b: _TokenChunk

    @cached_property
    def overlaps(self) -> Csr:
        """Matrix of shared byte counts, with A tokens as rows and B tokens as columns."""
        return (
            Csr.of_spans(self.a.byte_offsets)
            @ Csr.of_spans(self.b.byte_offsets).transposed()
        )

    @cached_property
    def groups(self) -> tuple[Csr, Csr]:
        """Group-by-token incidence matrices for A and B.

        An A token starts a new group if it shares no B token with the previous A token.
        """
        links = self.overlaps
        inner_offsets = self.overlaps.offsets[1:-1]
        a_starts = np.flatnonzero(
            np.append(
                True, links.columns[inner_offsets] != links.columns[inner_offsets - 1]
            )
        )
        b_starts = links.columns[links.offsets[a_starts]]
        return Csr.of_spans(np.append(a_starts, links.n_rows)), Csr.of_spans(
            np.append(b_starts, links.n_columns)
        )

    def shared_groups(self) -> Iterator[tuple[int, Csr]]:
        """Yield the matrix that links each A token to the B tokens in its group.

        Groups can be large, so the matrix is yielded in row blocks, each with the index of its first row.
        """
        a_to_group = self.groups[0].transposed()
        group_to_b = self.groups[1]
        link_offsets = lengths_to_offsets(
            np.diff(group_to_b.offsets)[a_to_group.columns]
        )[:-1]
        for start, end in pairwise(
            run_offsets(link_offsets // LINKS_PER_BATCH).tolist()
        ):
            yield start, a_to_group.rows(start, end) @ group_to_b

    def id_pairs(self) -> np.ndarray:
        """Return the two token ids of each overlap link, packed into one int64."""
        a_ids = np.repeat(self.a.ids, np.diff(self.overlaps.offsets))
        return a_ids.astype(np.int64) << 32 | self.b.ids[self.overlaps.columns]

    def listings(self, id_strings: np.ndarray) -> Iterator[tuple[int, bytes]]:
        """Yield the index of each text with tokens in this chunk and its groups, serialized as `;a1,a2|b1;a3|b2,b3`."""
        a_groups, b_groups = self.groups
        words = np.empty(len(self.a.ids) + len(self.b.ids), np.uint64)
        words[
            a_groups.columns
            + np.repeat(b_groups.offsets[:-1], np.diff(a_groups.offsets))
        ] = id_strings[self.a.ids]
        words[
            b_groups.columns
            + np.repeat(a_groups.offsets[1:], np.diff(b_groups.offsets))
        ] = id_strings[self.b.ids]
        delimiters = words.view(np.uint8)[:: _PAIR_KEY_DTYPE.itemsize]
        delimiters[a_groups.offsets[:-1] + b_groups.offsets[:-1]] = ord(";")
        delimiters[a_groups.offsets[1:] + b_groups.offsets[:-1]] = ord("|")
        offsets = self.a.cuts + self.b.cuts
        for text_index in np.flatnonzero(np.diff(offsets)).tolist():
            yield text_index, words[
                offsets[text_index] : offsets[text_index + 1]
            ].tobytes().translate(None, b"\0")


@dataclass(frozen=True)
class _PairCounts:
    """Corpus-wide counts of id pairs, sorted by pair. `is_best` flags the most frequent pairs for each B id."""

    pairs: np.ndarray
    counts: np.ndarray
    is_best: np.ndarray


@dataclass(frozen=True)
class _Aligner:
    """Executor-side alignment over batches of `row`, `id`, `a_ids` and `b_ids`. Token sizes are in bytes."""

    a_sizes: np.ndarray
    b_sizes: np.ndarray
    id_type: np.dtype

    def stretches(self, batch: pa.RecordBatch) -> Iterator[_AlignmentChunk]:
        """Split texts at group boundaries into chunks of bounded size, to avoid large matrices for long texts."""
        sides = [
            unpack_binary_column(batch[name], self.id_type)
            for name in ("a_ids", "b_ids")
        ]
        starts, chunk_size = [0, 0], CHUNK_TOKENS
        while starts[0] < len(sides[0][0]):
            a_ends, b_ends = ends = [
                lengths_to_offsets(sizes[ids[start : start + chunk_size]])
                for sizes, (ids, _), start in zip(
                    (self.a_sizes, self.b_sizes), sides, starts
                )
            ]
            n_a, n_b = len(a_ends) - 1, len(b_ends) - 1
            while a_ends[n_a] != b_ends[n_b]:
                n_a, n_b = (
                    np.searchsorted(side, min(a_ends[n_a], b_ends[n_b]), "right") - 1
                    for side in ends
                )
            if n_a:
                yield _AlignmentChunk(
                    *map(_slice_tokens, sides, ends, starts, (n_a, n_b))
                )
            starts, chunk_size = [starts[0] + n_a, starts[1] + n_b], (
                CHUNK_TOKENS if n_a else 2 * chunk_size
            )

    def links(
        self, by_group: bool, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Emit one row per overlap link, or per shared-group link if `by_group` is set."""
        for batch in _split_batches(batches):
            for chunk in self.stretches(batch):
                for row_offset, links in (
                    chunk.shared_groups() if by_group else [(0, chunk.overlaps)]
                ):
                    a_indices = links.row_numbers() + row_offset
                    b_indices = links.columns
                    rows = np.searchsorted(chunk.a.cuts, a_indices, "right") - 1
                    columns = {
                        "a_index": chunk.a.places(a_indices, rows),
                        "b_index": chunk.b.places(b_indices, rows),
                        "a_id": chunk.a.ids[a_indices].astype(np.int64),
                        "b_id": chunk.b.ids[b_indices].astype(np.int64),
                        "weight": links.values,
                    }
                    yield pa.record_batch(
                        {name: batch[name].take(rows) for name in ("row", "id")}
                        | columns
                    )

    def count_pairs(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Count overlap links per id pair, pre-aggregating within the task as far as memory allows."""
        pending = [
            pa.table({"values": np.zeros(0, np.int64), "counts": np.zeros(0, np.int64)})
        ]

        def aggregate_pending() -> pa.Table:
            sums = (
                pa.concat_tables(pending)
                .group_by("values", use_threads=False)
                .aggregate([("counts", "sum")])
            )
            return sums.select(["values", "counts_sum"]).rename_columns(
                ["values", "counts"]
            )

        for batch in _split_batches(batches):
            if pairs := [chunk.id_pairs() for chunk in self.stretches(batch)]:
                pending.append(
                    pa.Table.from_struct_array(pa.chunked_array(pairs).value_counts())
                )
            if sum(map(len, pending)) > MAX_PENDING_PAIRS:
                pending = [aggregate_pending()]
                if len(pending[0]) > MAX_PENDING_PAIRS // 2:
                    yield from pending[0].to_batches()
                    pending = [pending[0][:0]]
        yield from aggregate_pending().to_batches()

    def summarise(
        self, lookup: _PairCounts | None, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Emit one summary row per text. Without a pair count `lookup`, `n_best` and `count_sum` are zero."""
        n_ids = max(len(self.a_sizes), len(self.b_sizes))
        id_strings = (
            np.strings.add(b",", np.arange(n_ids).astype(_PAIR_KEY_DTYPE))
            .astype(_PAIR_KEY_DTYPE)
            .view(np.uint64)
        )
        for batch in _split_batches(batches):
            totals, fragments = np.zeros((len(_COUNT_COLUMNS), len(batch)), np.int64), [
                [] for _ in range(len(batch))
            ]
            for chunk in self.stretches(batch):
                link_offsets = chunk.overlaps.offsets[chunk.a.cuts]
                group_offsets = np.searchsorted(chunk.groups[0].offsets, chunk.a.cuts)
                totals[:4] += np.diff(
                    [chunk.a.cuts, chunk.b.cuts, group_offsets, link_offsets]
                )
                if lookup:
                    pairs = pa.array(chunk.id_pairs()).dictionary_encode()
                    indices = np.searchsorted(
                        lookup.pairs, pairs.dictionary.to_numpy()
                    )[pairs.indices.to_numpy()]
                    totals[4:] += [
                        segment_sums(values[indices], link_offsets)
                        for values in (lookup.is_best, lookup.counts)
                    ]
                for text_index, fragment in chunk.listings(id_strings):
                    fragments[text_index].append(fragment)
            groups = pa.array(
                [b"".join(parts)[1:] for parts in fragments], pa.binary()
            ).view(pa.string())
            yield pa.record_batch(
                [batch["row"], batch["id"], *totals, groups],
                ["row", "id", *_COUNT_COLUMNS, "groups"],
            )


def _slice_tokens(
    side: tuple[np.ndarray, np.ndarray], ends: np.ndarray, start: int, n_tokens: int
) -> _TokenChunk:
    ids = side[0][start : start + n_tokens]
    offsets = side[1] - start
    return _TokenChunk(
        ids,
        ends[: n_tokens + 1],
        offsets.clip(0, n_tokens),
        np.maximum(-offsets[:-1], 0),
    )


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (
            batch[start : start + len(ids)]
            for start, ids in iter_text_slices(batch["a_ids"])
        )


def _encode_batches(
    tokenizers: TokenizerPair, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, texts in iter_text_slices(batch["text"]):
            ids = batch["id"][start : start + len(texts)]
            yield pa.record_batch(
                [ids, *tokenizers.encode(texts)], ["id", "a_ids", "b_ids"]
            )


class TokenAlignment:
    """Aligns two tokenizations of a corpus, which is encoded once, staged in shared storage and aligned on each read.

    Each text is prefixed with a space before tokenization, and special token strings are treated as plain text. A text
    has no tokens if it is null or empty, or if either tokenizer fails to round-trip its bytes. Every row is a separate
    text, even if its id is null or duplicated. Other columns are ignored, and empty input gives empty results.
    """

    def __init__(
        self,
        docs: DataFrame,
        tokenizers: TokenizerPair,
        *,
        id_col: str = "doc_id",
        text_col: str = "text",
    ):
        sizes = (
            np.array([len(token) for token in vocab])
            for vocab in (tokenizers.a_tokens, tokenizers.b_tokens)
        )
        self._spark = docs.sparkSession
        self._id_col = id_col
        self._aligner = _Aligner(*sizes, tokenizers.id_type)
        prefixed_text = concat(
            lit(b" "), coalesce(col(text_col).cast("binary"), lit(b""))
        )
        texts_df = docs.select(col(id_col).alias("id"), prefixed_text.alias("text"))
        self._id = f"id {texts_df.schema['id'].dataType.simpleString()}"
        encode = broadcast_task_function(
            self._spark, partial(_encode_batches, tokenizers)
        )
        encoded_df = texts_df.mapInArrow(
            encode, f"{self._id}, a_ids binary, b_ids binary"
        )
        self._encoded = staged(
            encoded_df.withColumn("row", monotonically_increasing_id())
        )

    def overlap_links(self) -> DataFrame:
        """Return one row per overlapping token pair: text id, `a_index`, `b_index`, `a_id`, `b_id` and `n_bytes`."""
        return (
            self._links(by_group=False)
            .drop("row")
            .withColumnsRenamed({"id": self._id_col, "weight": "n_bytes"})
        )

    def shared_group_links(self) -> DataFrame:
        """Return one row per token pair in the same group: text id, `a_index`, `b_index`, `a_id` and `b_id`."""
        return (
            self._links(by_group=True)
            .drop("row", "weight")
            .withColumnRenamed("id", self._id_col)
        )

    def pair_counts(self) -> DataFrame:
        """Return the overlap link `count` per (`a_id`, `b_id`). `is_best` flags the highest count for each `b_id`."""
        counts_df, _ = materialize_with_stats(
            self._encoded.mapInArrow(
                broadcast_task_function(self._spark, self._aligner.count_pairs),
                "values long, counts long",
            )
            .groupBy(
                shiftright("values", 32).alias("a_id"),
                col("values").bitwiseAND(2**32 - 1).alias("b_id"),
            )
            .agg(F.sum("counts").alias("count"))
        )
        max_counts_df = broadcast_if_small(
            counts_df.groupBy("b_id").agg(F.max("count").alias("highest"))
        )
        return counts_df.join(max_counts_df, "b_id").selectExpr(
            "a_id", "b_id", "count", "count = highest AS is_best"
        )

    def summary(self) -> DataFrame:
        """Return one row per text with its id, its token, group and overlap link counts, and link frequency statistics.

        The columns are `n_a`, `n_b`, `n_groups`, `n_links`, `n_best` (links whose id pair `is_best`, ties included),
        `count_sum` (sum of the links' pair counts) and `groups` (token ids serialized as `a1,a2|b1;a3|b2,b3`). The pair
        counts are broadcast if their measured size is within the threshold. Otherwise they are joined to each text's
        pairs with a sort-merge join.
        """
        counts_df, stats = materialize_with_stats(self.pair_counts())
        lookup = None
        if stats.n_rows * PAIR_BYTES <= get_broadcast_threshold(self._spark):
            table = counts_df.selectExpr(
                "shiftleft(a_id, 32) + b_id AS pair", "count", "is_best"
            ).toArrow()
            lookup = _PairCounts(
                *(column.to_numpy() for column in table.sort_by("pair").columns)
            )
        schema = f"row long, {self._id}, {', '.join(f'{name} long' for name in _COUNT_COLUMNS)}, groups string"
        summary_df = self._encoded.mapInArrow(
            broadcast_task_function(
                self._spark, partial(self._aligner.summarise, lookup)
            ),
            schema,
        )
        if lookup is None:
            text_pairs_df = (
                self._links(by_group=False)
                .groupBy("row", "a_id", "b_id")
                .agg(count("*").alias("n"))
            )
            agg_exprs = expr("sum(if(is_best, n, 0)) AS n_best"), expr(
                "sum(n * count) AS count_sum"
            )
            link_stats_df = (
                text_pairs_df.join(counts_df.hint("merge"), ["a_id", "b_id"])
                .groupBy("row")
                .agg(*agg_exprs)
            )
            summary_df = (
                summary_df.drop("n_best", "count_sum")
                .join(link_stats_df, "row", "left")
                .fillna(0, ["n_best", "count_sum"])
            )
        return summary_df.select(
            col("id").alias(self._id_col), *_COUNT_COLUMNS, "groups"
        )

    def _links(self, by_group: bool) -> DataFrame:
        schema = f"row long, {self._id}, a_index long, b_index long, a_id long, b_id long, weight long"
        return self._encoded.mapInArrow(
            broadcast_task_function(
                self._spark, partial(self._aligner.links, by_group)
            ),
            schema,
        )
