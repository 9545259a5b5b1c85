"""Bloom filter joins for a large table whose other side is too big to broadcast but matches few of its rows.

The smaller side's join keys are hashed into a Bloom filter of at most two bytes per key, and only the filter is
broadcast. Rows it rejects skip the shuffle. The rest are joined normally, so false positives cost time but do not
affect the result.

The filter is blocked: all bits for a key fall in one 64-bit word (Putze, Sanders and Singler, 2007). Building it
takes a single `bit_or` aggregation, and probing it takes one array lookup per row in generated code.
"""

import math
from collections.abc import Sequence
from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    collect_list,
    lit,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    xxhash64,
)

from txnrisk.runtime import KEY_ROWS, materialize

JoinType = Literal["left", "left_semi", "left_anti"]

FILTER_BYTES = 64 << 20
BITS_SET_PER_KEY = 4
# The false positive rate is 0.5% at this load, rising to at most 17% when the size limit forces a smaller filter.
KEYS_PER_WORD = 4
MAX_KEYS_PER_WORD = 16
WORDS_PER_PAGE = 512


def _hash_to_word_and_mask(on: Sequence[str], n_words: int) -> tuple[Column, Column]:
    """Hash the join key to a word index (from the high bits) and a bitmask within that word (from the low bits)."""
    key_hash = xxhash64(*on)
    one = lit(1).cast("long")
    positions = (
        shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(BITS_SET_PER_KEY)
    )
    mask = reduce(
        lambda acc, pos: acc.bitwiseOR(call_function("shiftleft", one, pos)),
        positions,
        lit(0),
    )
    return shiftright(shiftrightunsigned(key_hash, 33) * n_words, 31), mask


def _page_index(word_idx: Column) -> Column:
    return shiftright(word_idx, WORDS_PER_PAGE.bit_length() - 1)


def _build_filter_pages(keys: DataFrame, on: Sequence[str], n_words: int) -> DataFrame:
    """Build the Bloom filter as a DataFrame with one row per `page` and its array of `words`."""
    word_idx, mask = _hash_to_word_and_mask(on, n_words)
    zero_words_df = keys.sparkSession.range(n_words).select("id", lit(0).cast("long"))
    return materialize(
        keys.select(word_idx.alias("word"), mask.alias("bits"))
        .union(zero_words_df)
        .groupBy("word")
        .agg(bit_or("bits").alias("bits"))
        .groupBy(_page_index(col("word")).alias("page"))
        .agg(sort_array(collect_list(struct("word", "bits"))).bits.alias("words"))
    )


def split_by_keys(
    rows: DataFrame,
    keys: DataFrame,
    n_keys: int,
    on: Sequence[str],
    max_bytes: int = FILTER_BYTES,
) -> tuple[DataFrame, DataFrame] | None:
    """Split `rows`, without shuffling them, into possible matches and definite non-matches of the materialized `keys`.

    Return None if no useful filter for `n_keys` keys fits in `max_bytes`, or if equal keys could hash differently
    (mismatched types or collated strings).
    """
    row_types, key_types = (
        [dtype for _, dtype in df.select(*on).dtypes] for df in (rows, keys)
    )
    n_words = min(math.ceil(max(n_keys, 1) / KEYS_PER_WORD), max_bytes // 8)
    if (
        row_types != key_types
        or "collate" in "".join(row_types)
        or n_words * MAX_KEYS_PER_WORD < max(n_keys, 1)
    ):
        return None
    unique_suffix = "_" * max(map(len, rows.columns))
    page_col = f"page{unique_suffix}"
    words_col = f"words{unique_suffix}"
    word_idx, mask = _hash_to_word_and_mask(on, n_words)
    joined_df = rows.join(
        broadcast(_build_filter_pages(keys, on, n_words).toDF(page_col, words_col)),
        _page_index(word_idx) == col(page_col),
    )
    may_match = (
        col(words_col)[word_idx.bitwiseAND(WORDS_PER_PAGE - 1)].bitwiseAND(mask) == mask
    )
    return joined_df.where(may_match).drop(page_col, words_col), joined_df.where(
        ~may_match
    ).drop(page_col, words_col)


def bloom_filter_join(
    rows: DataFrame,
    side: DataFrame,
    n_side_rows: int,
    on: Sequence[str],
    how: JoinType,
    max_bytes: int = FILTER_BYTES,
) -> DataFrame:
    """Compute `rows.join(side, on, how)` for a materialized `side`, shuffling only the rows that may match.

    Except in a semi join, `rows` is scanned twice and must be deterministic. If `split_by_keys` cannot build a
    filter, all rows are shuffled.
    """
    candidates_df, unmatched_df = split_by_keys(
        rows, side, n_side_rows, on, max_bytes
    ) or (rows, None)
    if unmatched_df is None or how == "left":
        joined_df = candidates_df.join(side.hint("merge"), list(on), how)
    else:
        # Use an outer join: Spark would push a semi or anti join below the Bloom filter and shuffle every row.
        match_col = f"found{'_' * max(map(len, rows.columns))}"
        keys_df = side.select(*on).distinct().withColumn(match_col, lit(True))
        flagged_df = candidates_df.join(keys_df.hint("merge"), list(on), "left")
        joined_df = flagged_df.where(
            col(match_col).isNull() == (how == "left_anti")
        ).drop(match_col)
    return (
        joined_df
        if unmatched_df is None or how == "left_semi"
        else joined_df.unionByName(unmatched_df, allowMissingColumns=True)
    )


def join_with_keys(
    rows: DataFrame, keys: DataFrame, n_keys: int, how: JoinType, on: Sequence[str] = ()
) -> DataFrame:
    """Join materialized `keys`, on all their columns by default. Broadcast them if small, else use a Bloom filter."""
    on = list(on or keys.columns)
    if n_keys <= KEY_ROWS:
        return rows.join(broadcast(keys), on, how)
    return bloom_filter_join(rows, keys, n_keys, on, how)
