"""Trailing-window aggregates for amounts that are too large for exact running totals.

Adding a huge value to a floating-point total permanently loses its low-order digits, so these amounts are excluded
from all running totals. They are rare, so they are aggregated separately with a sliding window frame. The result is
a step function: each window's aggregates after every timestamp at which an outsized amount enters or leaves it.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    lit,
    rint,
    stddev_pop,
    struct,
    when,
)

# At or above this magnitude, a double no longer has reliable cent precision.
CENT_PRECISION_LIMIT = 1e13
# At or above this magnitude, a fractional cent's contribution to the sum of squares would swamp that of later amounts.
FRACTION_PRECISION_LIMIT = 1e6

OUTSIZED_FIELDS = ("n_outsized", "outsized_sum", "outsized_spread")


def is_outsized(amount: Column) -> Column:
    """Return whether an amount must be excluded from running totals. Parquet statistics let scans skip most files."""

    def reaches_magnitude(limit: float) -> Column:
        return (amount >= limit) | (amount <= -limit)

    return reaches_magnitude(FRACTION_PRECISION_LIMIT) & (
        reaches_magnitude(CENT_PRECISION_LIMIT) | (rint(amount * 100) / 100 != amount)
    )


def compute_window_steps(
    outsized_df: DataFrame,
    key_cols: Sequence[str],
    amount_col: str,
    window_lengths: Collection[int],
) -> DataFrame:
    """Compute the `_outsized` struct per key and timestamp `_at`, valid from the next microsecond until the next step.

    Each `over_<length>` field holds the count, sum and population standard deviation of the amounts in that window.
    """
    events_df = outsized_df.withColumn(
        "_age", explode(lit([0, *sorted(window_lengths)]))
    ).select(
        *key_cols,
        expr("_at + _age AS _at"),
        when(col("_age") == 0, col(amount_col)).alias("entering"),
    )

    def build_window_stats(length: int) -> Column:
        window = (
            Window.partitionBy(*key_cols).orderBy("_at").rangeBetween(1 - length, 0)
        )
        aggregates = (
            agg_func("entering").over(window) for agg_func in (count, F.sum, stddev_pop)
        )
        return struct(
            *(
                aggregate.alias(name)
                for aggregate, name in zip(aggregates, OUTSIZED_FIELDS)
            )
        ).alias(f"over_{length}")

    return events_df.select(
        *key_cols,
        "_at",
        struct(*map(build_window_stats, sorted(window_lengths))).alias("_outsized"),
    )
