"""Build suffix and longest common prefix (LCP) arrays by external induced sorting (Bingmann, Fischer and Osipov, 2013).

A suffix is *L-type* if it is greater than the next suffix in the text, and *S-type* otherwise. An *LMS* (leftmost
S-type) suffix is an S-type suffix directly after an L-type one. The sorted LMS suffixes induce the order of all L-type
suffixes in an ascending pass, and those induce the order of the S-type suffixes in a descending pass: each suffix
popped from a priority queue pushes its predecessor. LMS suffixes are sorted recursively, using a reduced text with one
name (rank) per LMS substring. The recursion stops once the text is short enough to sort in memory.

Each suffix is represented as a tuple that includes its preceding symbols and its LCP with the previous tuple. The
queues and all arrays that grow with the text come from a `ScratchAllocator`, so they spill to disk when memory runs
out. Each pass works in batches, taking all tuples that cannot be preceded by a tuple induced from the same batch.
"""

from collections.abc import Iterable, Iterator

import numpy as np

from txnrisk.llm.arrays import run_offsets
from txnrisk.llm.spilling import ScratchAllocator, SpillingPriorityQueue, stable_argsort

# Tuple columns. KEY is twice the first symbol, counted in the direction of the pass, plus one for seed tuples. BEFORE
# packs the preceding symbols, nearest in the lowest bits. RUN is the leading run length, and COMMON is the LCP.
KEY = 0
BEFORE = 1
RUN = 2
POSITION = -2
COMMON = -1
N_COLUMNS = 5

MIN_POP_ROWS = 1 << 10
MAX_GENERATIONS = 1 << 10
# A reduced text of at most this many blocks is sorted in memory, ending the recursion.
BLOCKS_IN_MEMORY = 80

Batches = Iterator[np.ndarray]


def sort_suffixes(
    chunks: Iterable[np.ndarray], max_lcp: int, scratch: ScratchAllocator
) -> Iterator[np.ndarray]:
    """Sort all suffixes of the bytes in `chunks`.

    Yields matrices of (position, LCP with the previous suffix) rows in sorted order, with the LCP capped at `max_lcp`.
    The order of suffixes that share their first `max_lcp` symbols is unspecified.
    """
    symbols = (
        chunk[block].astype(np.uint16) + 1
        for chunk in chunks
        for block in scratch.blocks(len(chunk))
    )
    return _RecursionLevel(
        _build_terminated_text(symbols, np.uint16, scratch), 257, max_lcp, scratch
    ).sort()


def _build_terminated_text(
    symbols: Iterable[np.ndarray], dtype: type, scratch: ScratchAllocator
) -> np.ndarray:
    """Concatenate positive symbols and append a zero sentinel, which also serves as a leading sentinel at index -1."""

    def append_sentinel() -> Batches:
        yield from symbols
        yield np.zeros(1, dtype)

    return scratch.concatenate(append_sentinel(), dtype)


def _sort_suffixes_in_memory(text: np.ndarray, max_lcp: int) -> np.ndarray:
    """Return the sorted positions and LCPs of a zero-terminated text of under 2^21 names, using prefix doubling."""
    bits = len(text).bit_length()
    positions = np.arange(len(text))
    ranks = [text]
    for width in 1 << np.arange(max(max_lcp - 1, 1).bit_length()):
        pairs = ranks[-1].astype(np.int64) << bits | ranks[-1].take(
            positions + width, mode="clip"
        )
        pairs = np.sort(pairs << bits | positions)
        order = pairs & (1 << bits) - 1
        pairs = pairs >> bits
        ranks.append(np.zeros(len(text), np.int32))
        ranks[-1][order[1:]] = np.cumsum(pairs[1:] != pairs[:-1])
    lcp = np.zeros(len(text) - 1, np.int64)
    while ranks:
        rank = ranks.pop()
        lcp += (rank[order[:-1] + lcp] == rank[order[1:] + lcp]) << len(ranks)
    return np.stack([order[1:], np.minimum(lcp, max_lcp)], axis=1)


class _LcpRangeMinima:
    """Range minimum queries over the LCP values between a suffix in the current batch and any earlier suffix.

    From earlier batches, only values smaller than all later ones are retained, so at most one per possible length.
    """

    def __init__(self, max_lcp: int):
        self._ranks = np.zeros(0, np.int64)
        self._values = np.zeros(0, np.min_scalar_type(max_lcp))
        self._n_older = 0
        self.n_ranked = 0

    def extend(self, values: np.ndarray) -> None:
        """Compact the earlier values and append `values` as the current batch."""
        keep_mask = np.ones(len(self._values), bool)
        keep_mask[:-1] = (
            self._values[:-1] < np.minimum.accumulate(self._values[:0:-1])[::-1]
        )
        ranks = self._ranks[keep_mask]
        self._values = np.concatenate(
            [self._values[keep_mask], values.astype(self._values.dtype)]
        )
        self._ranks = np.concatenate(
            [ranks, np.arange(self.n_ranked, self.n_ranked + len(values))]
        )
        self._n_older, self.n_ranked = len(ranks), self.n_ranked + len(values)

    def between(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Return the minimum over each rank range `(start, end]` via a sparse table. `end` is in the current batch."""
        offset = self.n_ranked - len(self._values)
        first, last = start + 1 - offset, end - offset
        older_indices = np.flatnonzero(first < self._n_older)
        first[older_indices] = np.searchsorted(
            self._ranks[: self._n_older], start[older_indices], "right"
        )
        levels = np.frexp(last - first + 1)[1].astype(np.int64) - 1
        table = np.empty((levels.max() + 1, len(self._values)), self._values.dtype)
        table[0] = self._values
        for level in range(len(table) - 1):
            width = 1 << level
            np.minimum(
                table[level, :-width],
                table[level, width:],
                out=table[level + 1, :-width],
            )
        row_starts = levels * table.shape[1]
        return np.minimum(
            table.take(row_starts + first),
            table.take(row_starts + last + 1 - (1 << levels)),
        )


class _RecursionLevel:
    """One level of the recursive sort, over a text whose symbols are all less than `n_symbols`."""

    def __init__(
        self, text: np.ndarray, n_symbols: int, max_lcp: int, scratch: ScratchAllocator
    ):
        self.text = text
        self.n_symbols = n_symbols
        self.max_common = max_lcp
        self.scratch = scratch
        self.bits = (n_symbols - 1).bit_length()

    def sort(self) -> Batches:
        """Return batches of (position, LCP) rows in ascending suffix order."""
        lms_positions = self.scratch.concatenate(self._valleys(), np.int64)
        descending = self._induce_all(self._sorted_valleys(lms_positions), step=1)
        return self._reversed(rows[:, POSITION:] for rows in descending)

    def _valleys(self) -> Batches:
        run_starts = np.zeros(0, np.int64)
        for block in self.scratch.blocks(len(self.text) - 1):
            new_run_starts = (
                np.flatnonzero(self.text[block] != self.text[1:][block])
                + block.start
                + 1
            )
            run_starts = np.concatenate([run_starts[-1:], new_run_starts])
            is_descent = self.text[run_starts] < self.text[run_starts - 1]
            yield run_starts[:-1][is_descent[:-1] & ~is_descent[1:]]

    def _sorted_valleys(self, lms_positions: np.ndarray) -> Batches:
        """Yield the LMS tuples in sorted order. LCPs in the reduced text are converted to symbols, then extended."""
        prev_positions = np.array([len(self.text) - 1])
        for rows in self._order_by_names(lms_positions):
            lms_indices, reduced_lcp = rows.T
            positions = lms_positions[lms_indices]
            prev_positions = np.concatenate([prev_positions[-1:], positions])
            lcp = self._extended(
                prev_positions[:-1],
                positions,
                lms_positions[lms_indices + reduced_lcp] - positions,
            )
            run_lengths = 1 + self._extended(
                positions, positions + 1, np.zeros_like(positions)
            )
            yield self._tuples(positions, np.minimum(run_lengths, self.max_common), lcp)

    def _order_by_names(self, lms_positions: np.ndarray) -> Batches:
        if not len(lms_positions):
            return iter(())
        reduced_text, n_names = self._names(lms_positions)
        # Each name represents at least two symbols.
        max_lcp = (self.max_common + 1) // 2
        if len(reduced_text) > BLOCKS_IN_MEMORY * self.scratch.block_rows:
            return _RecursionLevel(
                reduced_text, n_names + 1, max_lcp, self.scratch
            ).sort()
        order = _sort_suffixes_in_memory(reduced_text, max_lcp)
        return (order[block] for block in self.scratch.blocks(len(lms_positions)))

    def _names(self, lms_positions: np.ndarray) -> tuple[np.ndarray, int]:
        """Return the reduced text, which holds the rank of each LMS substring, and the number of distinct ranks.

        Inducing from unsorted LMS suffixes sorts the LMS substrings. With a step of 0, COMMON only flags equal ones.
        """
        unsorted_lms = (
            self._tuples(lms_positions[block], 0, 1)
            for block in self.scratch.blocks(len(lms_positions))
        )
        dtype = np.int32 if len(lms_positions) < 2**31 - 1 else np.int64
        # LMS positions are never adjacent, so position // 2 is a unique index.
        descending_ranks = self.scratch.zeros(len(self.text) // 2 + 1, dtype)
        n_classes = n_names = last_named_class = 0
        for rows in self.scratch.in_blocks(self._induce_all(unsorted_lms, step=0)):
            classes = n_classes + np.cumsum(rows[:, COMMON] == 0)
            is_lms = (rows[:, KEY] & 1 == 0) & (
                self._next_keys(rows, upwards=False) < rows[:, KEY]
            )
            n_classes, classes = classes[-1], classes[is_lms]
            if len(classes):
                names = n_names + np.cumsum(
                    np.diff(classes, prepend=last_named_class) > 0
                )
                descending_ranks[rows[is_lms, POSITION] // 2] = names
                n_names, last_named_class = int(names[-1]), classes[-1]
        ranks = (
            n_names + 1 - descending_ranks[lms_positions[block] // 2]
            for block in self.scratch.blocks(len(lms_positions))
        )
        return _build_terminated_text(ranks, dtype, self.scratch), n_names

    def _extended(
        self, left: np.ndarray, right: np.ndarray, known_lcp: np.ndarray
    ) -> np.ndarray:
        """Return the capped LCP of each pair of suffixes, given that their first `known_lcp` symbols match."""
        lcp = np.minimum(known_lcp, self.max_common)
        active = np.flatnonzero(lcp < self.max_common)
        while len(active):
            active = active[
                self.text[left[active] + lcp[active]]
                == self.text[right[active] + lcp[active]]
            ]
            lcp[active] += 1
            active = active[lcp[active] < self.max_common]
        return lcp

    def _tuples(
        self,
        positions: np.ndarray,
        run_lengths: np.ndarray | int,
        lcp: np.ndarray | int,
    ) -> np.ndarray:
        rows = np.empty((len(positions), N_COLUMNS), np.int64)
        rows[:, KEY] = 2 * self.text[positions].astype(np.int64) + 1
        rows[:, BEFORE], rows[:, RUN] = self._preceding(positions), run_lengths
        rows[:, POSITION], rows[:, COMMON] = positions, lcp
        return rows

    def _preceding(self, positions: np.ndarray) -> np.ndarray:
        packed = np.zeros(len(positions), np.int64)
        for offset in range(min(63 // self.bits, len(self.text)), 0, -1):
            packed = packed << self.bits | self.text[positions - offset]
        return packed

    def _next_keys(self, rows: np.ndarray, upwards: bool) -> np.ndarray:
        """Return the sort key of each tuple's predecessor."""
        symbols = rows[:, BEFORE] & (1 << self.bits) - 1
        return 2 * (symbols if upwards else self.n_symbols - symbols)

    def _induce_all(self, lms_batches: Batches, step: int) -> Batches:
        """Induce the tuples of all suffixes in descending order from the LMS tuples in ascending order."""

        def generate_seeds() -> Batches:
            yield self._tuples(np.array([len(self.text) - 1]), 0, 0)
            yield from lms_batches

        def induce_l_type() -> Batches:
            ascending = self.scratch.in_blocks(
                self._sweep(generate_seeds(), step, upwards=True)
            )
            for rows in self._reversed(
                rows.compress(rows[:, KEY] & 1 == 0, axis=0) for rows in ascending
            ):
                rows[:, KEY] = 2 * self.n_symbols - rows[:, KEY] + 1
                yield rows

        return self._sweep(induce_l_type(), step, upwards=False)

    def _reversed(self, batches: Batches) -> Batches:
        """Yield the rows in reverse order, shifting each LCP by one row so it still refers to the previous row."""
        stack = [self.scratch.keep(rows) for rows in self.scratch.in_blocks(batches)]
        carry = 0
        while stack:
            rows = stack.pop()[::-1].copy()
            rows[:, COMMON], carry = (
                np.append(carry, rows[:-1, COMMON]),
                rows[-1, COMMON],
            )
            yield rows

    def _sweep(self, seeds: Batches, step: int, upwards: bool) -> Batches:
        """Yield the seeds and all tuples they induce, in order. Induced LCPs exceed those of the inducers by `step`."""
        sentinel_key = 2 * self.n_symbols
        block_rows = self.scratch.block_rows
        queue = SpillingPriorityQueue(self.scratch, sentinel_key)
        lcp_minima = _LcpRangeMinima(self.max_common)
        for rows in seeds:
            queue.push(rows)
        # For each symbol, 1 + the rank of the last suffix that induced a predecessor starting with that symbol.
        inducer_ends = self.scratch.zeros(self.n_symbols, np.int64)
        prev_row = np.full(N_COLUMNS, -2)
        limit = min(MIN_POP_ROWS, block_rows)

        while (head := queue.pop(limit)) is not None:
            # All pending tuples with a key below this bound are in `head`.
            key_bound = head[-1, KEY] + (len(head) < limit)
            while len(head):
                keys = head[:, KEY]
                next_keys = self._next_keys(head, upwards)
                next_keys[(next_keys < keys) | (next_keys == 0)] = sentinel_key
                batch_size = 1 + np.count_nonzero(
                    keys[1:] <= np.minimum.accumulate(next_keys[:-1])
                )
                batch, head = head[:batch_size], head[batch_size:]
                _set_key_boundary_lcp(batch, prev_row)
                lcp_minima.extend(batch[:, COMMON])
                prev_row = batch[-1].copy()
                limit = min(
                    max(MIN_POP_ROWS, (limit + 4 * batch_size) // 2), block_rows
                )

                induced = self._predecessors(
                    batch, next_keys[:batch_size], lcp_minima, inducer_ends, step
                )
                n_to_merge = np.searchsorted(induced[:, KEY], key_bound)
                queue.push(induced[n_to_merge:])
                if n_to_merge:
                    key = batch[0, KEY]
                    to_merge = induced[:n_to_merge]
                    if (
                        n_to_merge == batch_size
                        and to_merge[-1, KEY] == key
                        and not (len(head) and head[0, KEY] == key)
                    ):
                        to_merge = self._along_runs(to_merge, step)
                        inducer_ends[key // 2] = (
                            lcp_minima.n_ranked + len(to_merge) - batch_size
                        )
                    head = np.concatenate([head, to_merge])
                    head = head.take(np.argsort(head[:, KEY], kind="stable"), axis=0)
                yield batch

    def _predecessors(
        self,
        batch: np.ndarray,
        next_keys: np.ndarray,
        lcp_minima: _LcpRangeMinima,
        inducer_ends: np.ndarray,
        step: int,
    ) -> np.ndarray:
        """Return the tuples a batch induces, sorted by key. Within a key, the LCP is the inducers' LCP plus `step`."""
        inducers = np.flatnonzero(next_keys < 2 * self.n_symbols)
        if not len(inducers):
            return batch[:0]
        inducers = inducers[stable_argsort(next_keys[inducers] >> 1, self.n_symbols)]
        rows = batch.take(inducers, axis=0)
        keys = next_keys[inducers]
        ranks = inducers + (lcp_minima.n_ranked - len(batch))
        key_offsets = run_offsets(keys)
        symbols = keys[key_offsets[:-1]] >> 1
        prev_ranks = np.concatenate([ranks[:1], ranks[:-1]])
        prev_ranks[key_offsets[:-1]] = inducer_ends[symbols] - 1
        inducer_ends[symbols] = ranks[key_offsets[1:] - 1] + 1

        rows[:, COMMON] = (
            np.minimum(lcp_minima.between(prev_ranks, ranks), self.max_common - step)
            + step
        )
        rows[:, RUN] = np.minimum(
            rows[:, RUN] * (rows[:, KEY] == keys) + step, self.max_common
        )
        rows[:, KEY] = keys
        rows[:, POSITION] -= 1
        rows[:, BEFORE] >>= self.bits
        if len(exhausted := np.flatnonzero(rows[:, BEFORE] == 0)):
            rows[exhausted, BEFORE] = self._preceding(rows[exhausted, POSITION])
        return rows

    def _along_runs(self, rows: np.ndarray, step: int) -> np.ndarray:
        """Extend a symbol's last tuples with the following generations in which every tuple induces that same symbol.

        Without this fast path, a long run of one symbol would need one batch per suffix.
        """
        positions = rows[:, POSITION]
        offsets = np.arange(
            max(min(self.scratch.block_rows // len(rows), MAX_GENERATIONS), 1)
        )
        is_in_run = (
            self.text.take(positions - offsets[:, None], mode="wrap")
            == self.text[positions[0]]
        ).all(axis=1)
        offsets = offsets[np.logical_and.accumulate(is_in_run), None]
        generations = np.tile(rows, (len(offsets), 1, 1))
        generations[..., POSITION] -= offsets
        for column in (RUN, COMMON):
            generations[..., column] = np.minimum(
                generations[..., column] + step * offsets, self.max_common
            )
        generations[:-1, :, BEFORE] = 0
        generations[-1, :, BEFORE] = self._preceding(generations[-1, :, POSITION])
        return generations.reshape(-1, N_COLUMNS)


def _set_key_boundary_lcp(batch: np.ndarray, prev_row: np.ndarray) -> None:
    """Set the LCP at each key boundary to zero, or to the shorter run length if only the suffix type differs."""
    key_starts = np.flatnonzero(
        batch[:, KEY] != np.append(prev_row[KEY], batch[:-1, KEY])
    )
    rows = batch.take(key_starts, axis=0)
    prev_rows = batch.take(key_starts - 1, axis=0)
    if len(key_starts) and not key_starts[0]:
        prev_rows[0] = prev_row
    batch[key_starts, COMMON] = np.minimum(rows[:, RUN], prev_rows[:, RUN]) * (
        rows[:, KEY] >> 1 == prev_rows[:, KEY] >> 1
    )
