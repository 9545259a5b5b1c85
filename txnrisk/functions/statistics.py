"""Numeric helpers and formulas for the drift and quality metrics."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    exp,
    greatest,
    lit,
    ln,
    rint,
    sequence,
    sqrt,
    try_divide,
    when,
)

# Lower bound on bin shares, which keeps the logarithm finite when a bin is empty in either distribution.
MIN_SHARE = 1e-6

# Beta above 1 weights recall more heavily than precision. The epsilon prevents division by zero.
RECALL_BETA = 2.0
F_BETA_EPSILON = 1e-9

# The Kolmogorov series converges too slowly below this value, where its sum is 1 to twelve decimal places.
KOLMOGOROV_MIN_STATISTIC = 0.2
KOLMOGOROV_TERMS = 100


def to_sql_double(value: float) -> str:
    """Format `value` as a SQL double constant that round-trips exactly."""
    return f"double('{value!r}')"


def total(value: Column | str) -> Column:
    """Sum `value`, returning 0 instead of null when there are no non-null values."""
    return coalesce(F.sum(value), lit(0))


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the conditions that are true for each row. Return null if any condition is null."""
    return reduce(
        operator.add, (condition.cast("int") for condition in conditions), lit(0)
    )


def bin_index(value: Column, edges: Iterable[Column | float]) -> Column:
    """Return the number of bin edges at or below `value`. Bins are left-inclusive, and duplicate edges are allowed."""
    return count_true(value >= edge for edge in edges)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp `value` to [low, high]. Unlike `least` and `greatest`, this preserves nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def clamp_min(value: Column, low: float) -> Column:
    """Clamp `value` to a minimum of `low`. Unlike `greatest`, this preserves nulls."""
    return when(value < low, low).otherwise(value)


def round_half_even(value: Column, decimals: int) -> Column:
    """Round `value` half to even. Avoids Spark's `round`, whose per-row string conversion is much slower."""
    return rint(value * 10.0**decimals) / 10.0**decimals


def psi_term(baseline_share: Column, current_share: Column) -> Column:
    """Compute one bin's contribution to the population stability index. A null share is treated as an empty bin."""
    expected = greatest(baseline_share, lit(MIN_SHARE))
    observed = greatest(current_share, lit(MIN_SHARE))
    return (observed - expected) * ln(observed / expected)


def f_beta(precision: Column, recall: Column, beta: float = RECALL_BETA) -> Column:
    """Compute the F-beta score, which treats recall as `beta` times as important as precision."""
    beta_squared = beta * beta
    return (
        (1 + beta_squared)
        * precision
        * recall
        / (beta_squared * precision + recall + F_BETA_EPSILON)
    )


def ks_p_value(statistic: Column, n1: Column, n2: Column) -> Column:
    """Compute the asymptotic two-sided p-value of a Kolmogorov-Smirnov statistic for samples of size `n1` and `n2`."""
    scaled = statistic * sqrt(try_divide(n1.cast("double") * n2, n1 + n2))
    p_value = aggregate(
        sequence(lit(1), lit(KOLMOGOROV_TERMS)),
        lit(0.0),
        lambda acc, k: acc
        + F.pow(lit(-1.0), k - 1) * exp(-2.0 * k * k * scaled * scaled),
        lambda acc: clamp(2 * acc, 0.0, 1.0),
    )
    return when(scaled < KOLMOGOROV_MIN_STATISTIC, 1.0).otherwise(p_value)
