"""Disk-spilling arrays and a priority queue for tasks whose data may not fit in memory.

Data beyond the memory budget spills to anonymous temporary files in the executor's shuffle spill directory. The files
are scoped to one task attempt and deleted with it, so a retry recomputes anything lost with an executor.
"""

import math
import mmap
import os
import tempfile
import weakref
from collections import deque
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np

from txnrisk.llm.arrays import run_offsets

MIN_SPILL_FILE_BYTES = 16 << 20
MAX_BLOCK_ROWS = 1 << 14
# Budget reserved per block row, so that each step's temporary arrays also fit within the memory budget.
BUDGET_BYTES_PER_ROW = 1 << 12
# Buffer several blocks before bucketing their rows, because each bucket's list of chunks stays in memory.
MAX_BUFFERED_BLOCKS = 4
FAN_OUT = 12
# A queue with at most this many keys starts with one bucket per key.
SMALL_KEY_RANGE = 1 << 10


class ScratchAllocator:
    """Allocates arrays in memory up to `memory_bytes`, and in memory-mapped files beyond that.

    Both kinds are freed once their last view is garbage collected. `block_rows` is the batch size for processing.
    """

    def __init__(self, memory_bytes: int):
        self.block_rows = min(
            max(memory_bytes // BUDGET_BYTES_PER_ROW, 4), MAX_BLOCK_ROWS
        )
        self.spilled_bytes = 0
        self._free_bytes = memory_bytes
        self._rest_of_file = np.zeros(0, np.uint8)

    def zeros(self, shape: int | tuple[int, ...], dtype: type) -> np.ndarray:
        """Allocate a zero-filled array."""
        n_bytes = (shape if isinstance(shape, int) else math.prod(shape)) * np.dtype(
            dtype
        ).itemsize
        if n_bytes <= self._free_bytes:
            array = np.zeros(shape, dtype)
            self._count_free(-n_bytes)
            weakref.finalize(array, self._count_free, n_bytes)
            return array
        aligned_bytes = n_bytes + -n_bytes % 8
        if aligned_bytes > len(self._rest_of_file):
            self._rest_of_file = _mmap_temp_file(
                max(aligned_bytes, MIN_SPILL_FILE_BYTES)
            )
        buffer, self._rest_of_file = (
            self._rest_of_file[:n_bytes],
            self._rest_of_file[aligned_bytes:],
        )
        self.spilled_bytes += n_bytes
        return buffer.view(dtype).reshape(shape)

    def keep(self, array: np.ndarray) -> np.ndarray:
        """Return a copy of `array` that counts against the memory budget."""
        copy = self.zeros(array.shape, array.dtype)
        copy[...] = array
        return copy

    def concatenate(self, chunks: Iterable[np.ndarray], dtype: type) -> np.ndarray:
        """Concatenate a stream of one-dimensional arrays."""
        buffered = deque(map(self.keep, chunks))
        result = self.zeros(sum(map(len, buffered)), dtype)
        start = 0
        for chunk in _drain(buffered):
            result[start : start + len(chunk)] = chunk
            start += len(chunk)
        return result

    def blocks(self, length: int) -> Iterator[slice]:
        """Split `range(length)` into slices of at most `block_rows` rows."""
        return (
            slice(start, min(start + self.block_rows, length))
            for start in range(0, length, self.block_rows)
        )

    def in_blocks(self, chunks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
        """Coalesce a stream of small arrays into blocks."""
        buffered, n_rows = [], 0
        for chunk in chunks:
            buffered.append(chunk)
            n_rows += len(chunk)
            if n_rows >= self.block_rows:
                yield np.concatenate(buffered)
                buffered, n_rows = [], 0
        if n_rows:
            yield np.concatenate(buffered)

    def _count_free(self, n_bytes: int) -> None:
        self._free_bytes += n_bytes


def _mmap_temp_file(n_bytes: int) -> np.ndarray:
    with tempfile.TemporaryFile(
        dir=os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0] or None
    ) as file:
        file.truncate(n_bytes)
        return np.frombuffer(mmap.mmap(file.fileno(), n_bytes), np.uint8)


def _drain(chunks: deque) -> Iterator[np.ndarray]:
    while chunks:
        yield chunks.popleft()


def _pop_rows(chunks: deque, n_rows: int) -> Iterator[np.ndarray]:
    while n_rows > 0:
        chunk = chunks.popleft()
        if len(chunk) > n_rows:
            chunks.appendleft(chunk[n_rows:])
        yield chunk[:n_rows]
        n_rows -= len(chunk)


def stable_argsort(keys: np.ndarray, upper_bound: int) -> np.ndarray:
    """Return the stable sort order of keys below `upper_bound`. Keys that fit in 16 bits use NumPy's radix sort."""
    return np.argsort(keys.astype(np.min_scalar_type(upper_bound - 1)), kind="stable")


class SpillingPriorityQueue:
    """A stable priority queue of integer matrix rows, keyed by their first column.

    Implemented as a radix heap: rows are stored unsorted in key-range buckets, and a bucket that is too large to sort
    when popped is split. Spilled rows are thus written and read in blocks. A pushed key must not be smaller than any
    key already popped.
    """

    def __init__(self, scratch: ScratchAllocator, n_keys: int):
        self._scratch = scratch
        self._bounds = np.array([0, n_keys])
        self._parts = [deque()]
        self._sizes = [0]
        self._unfiled, self._n_unfiled = [], 0
        self._split(0, n_keys if n_keys <= SMALL_KEY_RANGE else FAN_OUT)

    def push(self, rows: np.ndarray) -> None:
        """Add a matrix of rows."""
        self._unfiled.append(rows)
        self._n_unfiled += len(rows)
        if self._n_unfiled >= MAX_BUFFERED_BLOCKS * self._scratch.block_rows:
            self._file_unfiled()

    def pop(self, limit: int) -> np.ndarray | None:
        """Pop up to `limit` rows in key order, or None if empty. Only a full batch can split a run of equal keys."""
        self._file_unfiled()
        popped = []
        remaining = limit
        bucket = 0
        last_bucket = 0
        while bucket < len(self._sizes) and remaining:
            if self._sizes[bucket] > remaining:
                if popped:
                    break
                if self._bounds[bucket + 1] - self._bounds[bucket] > 1:
                    self._split(bucket, FAN_OUT)
                    continue
            if n_rows := min(self._sizes[bucket], remaining):
                popped += _pop_rows(self._parts[bucket], n_rows)
                self._sizes[bucket] -= n_rows
                remaining = remaining - n_rows
                last_bucket = bucket
            bucket += 1
        if not popped:
            return None
        rows = np.concatenate(popped)
        low = self._bounds[0]
        high = self._bounds[last_bucket + 1]
        self._bounds = self._bounds[last_bucket:]
        del self._parts[:last_bucket], self._sizes[:last_bucket]
        keys = rows[:, 0] - low
        return (
            rows
            if keys.min() == keys.max()
            else rows.take(stable_argsort(keys, high - low), axis=0)
        )

    def _split(self, bucket: int, n_buckets: int) -> None:
        low, high = self._bounds[bucket : bucket + 2].tolist()
        starts = np.arange(low, high, math.ceil((high - low) / n_buckets))
        chunks = self._parts[bucket]
        self._bounds = np.concatenate(
            [self._bounds[:bucket], starts, self._bounds[bucket + 1 :]]
        )
        self._parts[bucket : bucket + 1] = [deque() for _ in range(len(starts))]
        self._sizes[bucket : bucket + 1] = [0] * len(starts)
        for rows in self._scratch.in_blocks(_drain(chunks)):
            self._file(rows)

    def _file_unfiled(self) -> None:
        if self._n_unfiled:
            self._file(np.concatenate(self._unfiled))
        self._unfiled, self._n_unfiled = [], 0

    def _file(self, rows: np.ndarray) -> None:
        buckets = rows[:, 0] - self._bounds[0]
        if self._bounds[-1] - self._bounds[0] > len(self._parts):
            buckets = np.searchsorted(self._bounds[1:], rows[:, 0], "right")
        order = stable_argsort(buckets, len(self._parts))
        rows = self._scratch.keep(rows.take(order, axis=0))
        buckets = buckets[order]
        run_bounds = run_offsets(buckets)
        for bucket, (start, end) in zip(
            buckets[run_bounds[:-1]].tolist(), pairwise(run_bounds.tolist())
        ):
            self._parts[bucket].append(rows[start:end])
            self._sizes[bucket] += end - start
