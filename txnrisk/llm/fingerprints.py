"""Compute Rabin-Karp fingerprints of text windows and count their occurrences across the corpus.

There is a fingerprint every few bytes, too many to shuffle as individual rows. Texts are therefore grouped into
*blocks* and pre-aggregated: each block lists every distinct fingerprint once, with a count and a caller-defined *mark*.
A block's entries for one hash *bucket* are shuffled as a single row of packed arrays. This limits skew: however
frequent a fingerprint is, its bucket receives at most one entry for it per block.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, spark_partition_id, xxhash64

from txnrisk.llm.arrays import (
    lengths_to_offsets,
    packed,
    run_offsets,
    segment_sums,
    unpack_binary_column,
)
from txnrisk.llm.frames import call_and_release_memory
from txnrisk.runtime import shuffle_partitions

# Any odd constant with well-mixed bits works. This one is 2^64 divided by the golden ratio.
HASH_BASE = 0x9E3779B97F4A7C15
HASH_MODULUS = 1 << 64
CHUNK_BYTES = 1 << 16
# A small corpus uses smaller blocks to keep all cores busy, down to this fraction of the default size.
MIN_BLOCK_SHARE = 1 / 16

BLOCK_COUNTS_SCHEMA = (
    "block long, bucket long, keys binary, counts binary, marks binary"
)


class RabinKarp:
    """Polynomial rolling hash modulo 2^64. Any substring's hash is derived from the prefix hashes at its two ends."""

    def __init__(self):
        self._powers, self._inverse_powers = (
            np.cumprod(np.full(CHUNK_BYTES, base, np.uint64))
            for base in (HASH_BASE, pow(HASH_BASE, -1, HASH_MODULUS))
        )

    def prefixes(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the prefix hash at each ascending offset, and the factor that normalizes a window starting there."""
        sums = np.empty(len(offsets), np.uint64)
        scales = np.empty(len(offsets), np.uint64)
        carry = 0
        for start in range(0, len(data) + 1, CHUNK_BYTES):
            chunk = data[start : start + CHUNK_BYTES]
            shift = pow(HASH_BASE, start + 1, HASH_MODULUS)
            chunk_sums = np.zeros(len(chunk) + 1, np.uint64)
            np.cumsum(chunk * self._powers[: len(chunk)], out=chunk_sums[1:])
            in_chunk = slice(*np.searchsorted(offsets, [start, start + CHUNK_BYTES]))
            local_offsets = offsets[in_chunk] - start
            sums[in_chunk] = chunk_sums[local_offsets] * shift + carry
            scales[in_chunk] = self._inverse_powers[local_offsets] * pow(
                HASH_BASE, -start, HASH_MODULUS
            )
            carry = (carry + int(chunk_sums[-1]) * shift) % HASH_MODULUS
        return sums, scales


def window_fingerprints(
    prefixes: tuple[np.ndarray, np.ndarray], length: int
) -> np.ndarray:
    """Return the fingerprint of each window that spans `length` consecutive offset intervals of `RabinKarp.prefixes`."""
    sums, scales = prefixes
    return (sums[length:] - sums[:-length]) * scales[:-length]


def mix_hashes(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit values, spreading their differences across all bits."""
    values = (values ^ values >> 32) * HASH_BASE
    return values ^ values >> 32


def to_bucket_addresses(fingerprints: np.ndarray, n_buckets: int) -> np.ndarray:
    """Map mixed fingerprints to addresses: a bucket in the high 32 bits and a key within it in the low 32 bits.

    Buckets preserve fingerprint order. Their number grows with the corpus, so the collision rate stays below 0.1%.
    """
    return (fingerprints >> 32) * n_buckets >> 32 << 32 | fingerprints & 0xFFFFFFFF


def argsort_by_top_bits(values: np.ndarray) -> np.ndarray:
    """Return a stable argsort of unsigned 64-bit values, ignoring the low bits needed to store an index."""
    index_bits = len(values).bit_length()
    sort_keys = values >> index_bits << index_bits | np.arange(
        len(values), dtype=np.uint64
    )
    sort_keys.sort()
    return (sort_keys & (1 << index_bits) - 1).view(np.int64)


def block_size(spark: SparkSession, total_size: int, default_size: int) -> int:
    """Return the block size for `total_size`: `default_size`, or less if that would leave shuffle partitions empty."""
    return math.ceil(
        min(
            default_size,
            max(total_size / shuffle_partitions(spark), default_size * MIN_BLOCK_SHARE),
        )
    )


def assign_block(text_col: str, n_blocks: Column | int) -> Column:
    """Hash a text to a block. Salting with the partition ID spreads duplicates and is stable across task retries."""
    return pmod(xxhash64(text_col, spark_partition_id()), lit(n_blocks))


def tally(
    block_id: int, addresses: np.ndarray, counts: np.ndarray, marks: np.ndarray
) -> pa.Table:
    """Pack addresses, sorted by bucket, into rows of `BLOCK_COUNTS_SCHEMA`. Counts and marks are stored as 32 bits."""
    buckets = (addresses >> 32).view(np.int64)
    bucket_offsets = run_offsets(buckets)
    arrays = {"keys": addresses, "counts": counts, "marks": marks}
    columns = {
        name: packed(values.astype(np.uint32), bucket_offsets)
        for name, values in arrays.items()
    }
    return pa.table(
        {
            "block": np.full(len(bucket_offsets) - 1, block_id),
            "bucket": buckets[bucket_offsets[:-1]],
            **columns,
        }
    )


def _filter_frequent_in_bucket(min_count: int, rows: pa.Table) -> pa.Table:
    (keys, offsets), (counts, _), (marks, _) = (
        unpack_binary_column(rows[name], np.uint32)
        for name in ("keys", "counts", "marks")
    )
    order = argsort_by_top_bits(keys.astype(np.uint64) << 32)
    key_offsets = run_offsets(keys[order])
    totals = np.empty(len(keys), np.int64)
    min_marks = np.empty_like(marks)
    totals[order] = np.repeat(
        segment_sums(counts[order], key_offsets), np.diff(key_offsets)
    )
    min_marks[order] = np.repeat(
        np.minimum.reduceat(marks[order], key_offsets[:-1]), np.diff(key_offsets)
    )

    is_frequent = totals >= min_count
    offsets = lengths_to_offsets(is_frequent)[offsets]
    arrays = {
        "keys": keys,
        "counts": counts,
        "marks": marks,
        "totals": totals,
        "least_marks": min_marks,
    }
    columns = {
        name: packed(values[is_frequent], offsets) for name, values in arrays.items()
    }
    return pa.table(dict(zip(rows.column_names, rows.columns)) | columns).filter(
        np.diff(offsets) > 0
    )


def filter_frequent_entries(
    block_counts_df: DataFrame, min_count: int, n_buckets: int
) -> DataFrame:
    """Filter each row to the entries whose address occurs at least `min_count` times across all blocks.

    Adds two packed arrays: `totals`, the address's total count (64 bits), and `least_marks`, its minimum mark.
    """
    schema = f"{block_counts_df.schema.toDDL()}, totals binary, least_marks binary"
    by_bucket = block_counts_df.repartition(n_buckets, "bucket").groupBy("bucket")
    return by_bucket.applyInArrow(
        lambda rows: call_and_release_memory(
            partial(_filter_frequent_in_bucket, min_count), rows
        ),
        schema,
    )
