"""Pack document chunks into training sequences with minimal padding.

Only the histogram of chunk lengths is collected to the driver. Column generation turns it into packing patterns,
each used for a number of sequences, which gives a range of slots per pattern and length. Chunks of each length are
ranked in parallel, and a chunk's rank determines its slot.
"""

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    pmod,
    row_number,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)

from txnrisk.llm.cutting_stock import PatternUse, plan_patterns
from txnrisk.llm.tokenization import ID_TYPE, SEQUENCE_TOKENS
from txnrisk.runtime import collect_small, create_local_df, shuffle_partitions, staged

SHARDS_PER_TASK = 4
_SLOT_SCHEMA = "length long, first_rank long, end_rank long, per_sequence long, first_sequence long, first_offset long"


def _iter_slot_ranges(patterns: Sequence[PatternUse]) -> Iterator[dict[str, int]]:
    """Yield the range of chunk ranks assigned to each pattern and length."""
    next_rank, first_sequence = Counter(), 0
    for pattern, n_sequences in patterns:
        offset = 0
        for length, per_sequence in sorted(pattern.items(), reverse=True):
            yield {
                "length": length,
                "first_rank": next_rank[length],
                "end_rank": next_rank[length] + n_sequences * per_sequence,
                "per_sequence": per_sequence,
                "first_sequence": first_sequence,
                "first_offset": offset,
            }
            next_rank[length] += n_sequences * per_sequence
            offset += length * per_sequence
        first_sequence += n_sequences


def _rank_within_length(df: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Add a zero-based `rank` within each `length`, sharding each length in proportion to its rows to avoid skew.

    The shard count is at most the number of lengths plus a few per task, which bounds the size of both broadcasts.
    """
    spark = df.sparkSession
    rows_per_shard = (
        sum(histogram.values()) // (SHARDS_PER_TASK * shuffle_partitions(spark)) + 1
    )
    shard_counts = [
        {"length": length, "n_shards": count // rows_per_shard + 1}
        for length, count in histogram.items()
    ]
    sharded = df.join(
        broadcast(create_local_df(spark, shard_counts, "length long, n_shards long")),
        "length",
    ).withColumn("shard", pmod(xxhash64("identity"), col("n_shards")))
    preceding_rows = F.sum("count").over(
        Window.partitionBy("length").orderBy("shard")
    ) - col("count")
    shard_starts = (
        sharded.groupBy("length", "shard")
        .count()
        .select("length", "shard", preceding_rows.alias("shard_start"))
    )
    rank_in_shard = (
        row_number().over(Window.partitionBy("length", "shard").orderBy("identity")) - 1
    )
    return sharded.join(broadcast(shard_starts), ["length", "shard"]).withColumn(
        "rank", col("shard_start") + rank_in_shard
    )


def pack_pieces(
    pieces: DataFrame,
    *,
    max_tokens: int = SEQUENCE_TOKENS,
    identity: Sequence[str] = ("doc_id", "start")
) -> DataFrame:
    """Assign each chunk a `sequence_id` and an `offset` within that sequence, based on its `length`.

    Sequences are numbered from 0, filled contiguously from offset 0, and hold at most `max_tokens`. The `identity`
    columns order chunks of the same length; ties, including nulls, still get distinct slots. All input columns are
    preserved, except that existing `sequence_id` and `offset` columns are overwritten. Empty input gives empty output.
    """
    staged_pieces = staged(pieces)
    histogram = dict(collect_small(staged_pieces.groupBy("length").count(), max_tokens))
    slots = create_local_df(
        pieces.sparkSession,
        _iter_slot_ranges(plan_patterns(histogram, max_tokens)),
        _SLOT_SCHEMA,
    )

    keyed = staged_pieces.select(
        "length", struct(*identity).alias("identity"), struct("*").alias("piece")
    )
    assigned = (
        _rank_within_length(keyed, histogram)
        .join(broadcast(slots), "length")
        .where("first_rank <= rank AND rank < end_rank")
    )
    piece = (
        col("piece")
        .withField(
            "sequence_id", expr("first_sequence + (rank - first_rank) div per_sequence")
        )
        .withField(
            "offset", expr("first_offset + (rank - first_rank) % per_sequence * length")
        )
    )
    return assigned.select(piece.alias("piece")).select("piece.*")


def assemble_sequences(
    packed: DataFrame, *, max_tokens: int = SEQUENCE_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Concatenate packed chunks into one row per sequence, with `n_tokens`, chunk `offsets` and padded `ids`.

    A sequence is padded to `max_tokens` unless its length is a power of two, which already batches well.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "ids"))).alias("pieces")
    n_tokens = col("n_tokens")
    padded_length = when(bit_count(n_tokens) == 1, n_tokens).otherwise(max_tokens)
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padding = lit(np.array([pad_id], ID_TYPE).tobytes())
    padded_ids = rpad(
        concatenated_ids, (padded_length * ID_TYPE.itemsize).cast("int"), padding
    )
    return (
        packed.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), sorted_pieces)
        .select(
            "sequence_id",
            "n_tokens",
            col("pieces.offset").alias("offsets"),
            padded_ids.alias("ids"),
        )
    )
