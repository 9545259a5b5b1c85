"""The cutting-stock problem over a length histogram, solved by column generation (Gilmore and Gomory, 1961).

A *pattern* specifies how many pieces of each length are packed into one sequence. The linear program minimizes the
number of sequences subject to placing every piece. Its size depends only on the capacity, not on the number of pieces.
"""

import itertools
import logging
from collections.abc import Iterator, Mapping

import numpy as np

logger = logging.getLogger(__name__)

# The solver stops when the optimality gap is less than one sequence or within this relative tolerance.
RELATIVE_GAP = 1e-3
# Rounding errors accumulate in the basis inverse, so it is recomputed after this many pricing iterations.
REINVERSION_INTERVAL = 2_000
MAX_PENDING_UPDATES = 48
COLUMNS_PER_PRICING = 8
EPSILON = 1e-7

# A pattern as {length: piece count}, and the number of sequences that use it.
PatternUse = tuple[dict[int, int], int]


def price_columns(
    lengths: np.ndarray, prices: np.ndarray, capacity: int, n_columns: int
) -> np.ndarray:
    """Solve the unbounded-knapsack pricing problem by dynamic programming. Returns patterns as rows, best first.

    The DP table holds the best value for each capacity. Lengths are added in descending order of price per token, and
    most are skipped because earlier ones dominate them. The table also gives the best pattern containing each length.
    """
    best_values = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    candidates = np.argsort(-prices / lengths, kind="stable")
    while len(
        candidates := candidates[
            prices[candidates] > best_values[lengths[candidates]] + EPSILON / capacity
        ]
    ):
        item = candidates[0]
        width, value = int(lengths[item]), prices[item]
        while width <= capacity:
            new_values = best_values[:-width] + value
            last_item[width:][new_values > best_values[width:]] = item
            np.maximum(best_values[width:], new_values, out=best_values[width:])
            width, value = 2 * width, 2 * value

    seed_items = np.argsort(-(prices + best_values[capacity - lengths]), kind="stable")[
        :n_columns
    ]
    columns = np.zeros((len(seed_items), len(lengths)))
    for column, item in zip(columns, seed_items):
        remaining_capacity = capacity
        while item >= 0:
            column[item] += 1
            remaining_capacity -= lengths[item]
            item = last_item[remaining_capacity]
    return columns


def _build_greedy_pattern(
    lengths: np.ndarray, available: np.ndarray, capacity: int
) -> np.ndarray:
    pattern = np.zeros(len(lengths), np.int64)
    remaining_capacity = capacity
    while len(
        candidates := np.flatnonzero(
            (lengths <= remaining_capacity) & (pattern < available)
        )
    ):
        item = candidates[-1]
        pattern[item] = min(remaining_capacity // lengths[item], available[item])
        remaining_capacity -= pattern[item] * lengths[item]
    return pattern


def _build_initial_basis(
    lengths: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build a feasible, triangular basis from greedy patterns that each exhaust the demand for one length."""
    residual = demand.astype(float)
    is_active = np.ones(len(lengths), bool)
    patterns = np.zeros((len(lengths), len(lengths)))
    usage = np.zeros(len(lengths))
    for row in range(len(lengths)):
        patterns[row] = _build_greedy_pattern(
            lengths, is_active * np.maximum(np.ceil(residual), 1), capacity
        )
        nonzero = np.flatnonzero(patterns[row])
        limiting_item = nonzero[(residual[nonzero] / patterns[row, nonzero]).argmin()]
        usage[row] = residual[limiting_item] / patterns[row, limiting_item]
        residual = np.maximum(residual - usage[row] * patterns[row], 0)
        is_active[limiting_item] = False
    return patterns, usage


class _BasisInverse:
    """The basis inverse, stored as a matrix minus pending rank-one updates that are applied in batches for speed."""

    def __init__(self, patterns: np.ndarray):
        self._matrix = np.linalg.inv(patterns.T)
        self._left, self._right = np.zeros((2, MAX_PENDING_UPDATES, len(patterns)))
        self._n_pending = 0
        self.prices = self._matrix.sum(axis=0)

    def times(self, column: np.ndarray) -> np.ndarray:
        """Multiply the basis inverse by `column`, expressing that pattern in terms of the basis."""
        nonzero = np.flatnonzero(column)
        n = self._n_pending
        return (
            self._matrix[:, nonzero] @ column[nonzero]
            - (self._right[:n, nonzero] @ column[nonzero]) @ self._left[:n]
        )

    def exchange(self, leaving: int, direction: np.ndarray) -> None:
        """Pivot: replace basis pattern `leaving` with the entering pattern, for which `times` returned `direction`."""
        n = self._n_pending
        self._right[n] = (
            self._matrix[leaving] - self._left[:n, leaving] @ self._right[:n]
        ) / direction[leaving]
        self._left[n] = direction
        self._left[n, leaving] -= 1
        self.prices = self.prices - self._left[n].sum() * self._right[n]
        self._n_pending = (n + 1) % MAX_PENDING_UPDATES
        if not self._n_pending:
            self._matrix -= self._left.T @ self._right


def solve_relaxation(
    lengths: np.ndarray,
    demand: np.ndarray,
    capacity: int,
    max_gap: float = RELATIVE_GAP,
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the LP relaxation with the revised simplex method and return the patterns and their fractional usage.

    `lengths` must be sorted in ascending order. Each pricing iteration also gives a lower bound (Farley, 1990), and the
    solver stops only once it is within a relative gap of `max_gap` from the optimum.
    """
    patterns, usage = _build_initial_basis(lengths, demand, capacity)
    lower_bound = lengths @ demand / capacity
    for iteration in itertools.count():
        if iteration % REINVERSION_INTERVAL == 0:
            basis = _BasisInverse(patterns)
        columns = price_columns(lengths, basis.prices, capacity, COLUMNS_PER_PRICING)
        best_value = columns[0] @ basis.prices
        lower_bound = max(lower_bound, basis.prices @ demand / max(best_value, 1))
        has_converged = np.ceil(usage.sum() - EPSILON) <= np.ceil(
            lower_bound - EPSILON
        ) * (1 + max_gap)
        if has_converged or best_value <= 1 + 2 * EPSILON:
            break
        while (values := columns @ basis.prices).max() > 1 + EPSILON:
            entering = columns[values.argmax()]
            direction = basis.times(entering)
            candidate_rows = np.flatnonzero(direction > EPSILON)
            leaving = candidate_rows[
                ((usage[candidate_rows] + EPSILON) / direction[candidate_rows]).argmin()
            ]
            step = usage[leaving] / direction[leaving]
            usage = np.maximum(usage - step * direction, 0)
            patterns[leaving], usage[leaving] = entering, step
            basis.exchange(leaving, direction)
    logger.info(
        "Planned %.1f sequences in %d pricings; %.1f are needed at least",
        usage.sum(),
        iteration,
        lower_bound,
    )
    return patterns.astype(np.int64), usage


def _round_solution(
    patterns: np.ndarray,
    usage: np.ndarray,
    lengths: np.ndarray,
    demand: np.ndarray,
    capacity: int,
) -> Iterator[tuple[np.ndarray, int]]:
    """Round usage down, then up by largest remainder while demand remains. Pack the rest greedily, longest first."""
    residual = demand.copy()

    def allocate(pattern: np.ndarray, max_count: int) -> int:
        count = min(max_count, (residual[pattern > 0] // pattern[pattern > 0]).min())
        residual[:] -= count * pattern
        return int(count)

    counts = np.array(
        [
            allocate(pattern, int(amount + EPSILON))
            for pattern, amount in zip(patterns, usage)
        ]
    )
    for row in np.argsort(counts - usage, kind="stable"):
        counts[row] += allocate(patterns[row], int(usage[row] - counts[row] > EPSILON))
    yield from (
        (pattern, count) for pattern, count in zip(patterns, counts.tolist()) if count
    )
    while residual.any():
        pattern = _build_greedy_pattern(lengths, residual, capacity)
        yield pattern, allocate(pattern, residual.max())


def plan_patterns(
    histogram: Mapping[int, int], capacity: int, max_gap: float = RELATIVE_GAP
) -> list[PatternUse]:
    """Return patterns and usage counts that exactly cover `histogram`, a mapping of piece length to count."""
    if not histogram:
        return []
    if not all(length is not None and 1 <= length <= capacity for length in histogram):
        raise ValueError(f"Pieces must be 1 to {capacity} tokens long")
    lengths, demand = np.array(sorted(histogram.items())).T
    return [
        (dict(zip(lengths[pattern > 0].tolist(), pattern[pattern > 0].tolist())), count)
        for pattern, count in _round_solution(
            *solve_relaxation(lengths, demand, capacity, max_gap),
            lengths,
            demand,
            capacity,
        )
    ]
