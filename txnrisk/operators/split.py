"""Time-based train/holdout splits, so that a model is evaluated only on rows newer than its training data."""

from dataclasses import dataclass
from datetime import datetime, timedelta
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    lit,
    percentile_approx,
    when,
)

from txnrisk.functions.clock import DAY, EPOCH, timestamp_literal, to_micros
from txnrisk.operators.running import with_rank
from txnrisk.runtime import collect_small, materialize

TRAIN_FRACTION = Fraction(4, 5)

# The boundary search sorts at most MAX_SORTED_ROWS rows and splits anything larger into BUCKETS_PER_PASS buckets.
MAX_SORTED_ROWS = 100_000
BUCKETS_PER_PASS = 10_000

# The relative rank error of the approximate cutoff is at most 1 / CUTOFF_ACCURACY.
CUTOFF_ACCURACY = 5_000

_SORT_KEYS = ("micros", "id")


@dataclass(frozen=True)
class TimeSplit:
    """An exact split, defined by the timestamp and id of the latest training row, if there is one."""

    n_train: int
    n_holdout: int
    last_time: datetime | None = None
    last_id: int | None = None

    @property
    def is_train(self) -> Column:
        """Whether a row belongs to the training set."""
        if self.last_time is None:
            return lit(False)
        event_ts = col("event_ts")
        last_time = timestamp_literal(self.last_time)
        return (event_ts < last_time) | (
            (event_ts == last_time) & (col("transaction_id") <= self.last_id)
        )


def find_time_split(
    df: DataFrame,
    train_fraction: Fraction = TRAIN_FRACTION,
    max_sorted: int = MAX_SORTED_ROWS,
) -> TimeSplit:
    """Find the boundary after the oldest `floor(train_fraction * n)` rows, ordered by event time and transaction id.

    Avoids a global sort. Daily counts locate the day that contains the boundary, finer buckets narrow it down
    (by id once all remaining rows share a timestamp), and only the final bucket is sorted.
    """
    keys_df = df.select(
        "event_ts",
        to_micros("event_ts").alias("micros"),
        col("transaction_id").alias("id"),
    )
    buckets = _compute_bucket_stats(keys_df, "micros", DAY)
    n_rows = sum(bucket.size for bucket in buckets)
    n_train = target_rank = int(n_rows * train_fraction)
    if not n_train:
        return TimeSplit(0, n_rows)
    while True:
        for bucket in buckets:
            if target_rank <= bucket.size:
                break
            target_rank -= bucket.size
        key_bounds = {
            key: (bucket[f"first_{key}"], bucket[f"last_{key}"]) for key in _SORT_KEYS
        }
        # Filter on the source columns so that predicate pushdown lets the scan skip the other days.
        time_bounds = (
            timestamp_literal(EPOCH + timedelta(microseconds=micros))
            for micros in key_bounds["micros"]
        )
        keys_df = keys_df.where(
            col("event_ts").between(*time_bounds) & col("id").between(*key_bounds["id"])
        )
        splittable_keys = [
            (key, upper - lower)
            for key, (lower, upper) in key_bounds.items()
            if lower < upper
        ]
        if bucket.size <= max_sorted or not splittable_keys:
            boundary_row = keys_df.orderBy(*_SORT_KEYS).offset(target_rank - 1).first()
            return TimeSplit(
                n_train,
                n_rows - n_train,
                EPOCH + timedelta(microseconds=boundary_row.micros),
                boundary_row.id,
            )
        bucket_col, key_span = splittable_keys[0]
        buckets = _compute_bucket_stats(
            keys_df, bucket_col, key_span // BUCKETS_PER_PASS + 1
        )


def _compute_bucket_stats(
    keys_df: DataFrame, bucket_col: str, bucket_width: int
) -> list[Row]:
    """Return the row count and key ranges of each non-empty bucket of `bucket_col`, in ascending order."""
    stats_df = keys_df.groupBy(
        expr(f"{bucket_col} div {bucket_width}").alias("number")
    ).agg(
        count("*").alias("size"),
        *(F.min(key).alias(f"first_{key}") for key in _SORT_KEYS),
        *(F.max(key).alias(f"last_{key}") for key in _SORT_KEYS),
    )
    return sorted(collect_small(stats_df))


def with_split(df: DataFrame, train_fraction: Fraction = TRAIN_FRACTION) -> DataFrame:
    """Add each row's `time_rank` and its `split` ('train' or 'holdout'), consistent with `find_time_split`."""
    is_train = (
        col("rank") * train_fraction.denominator
        <= col("group_size") * train_fraction.numerator
    )
    return with_rank(df, ["event_ts", "transaction_id"]).select(
        *df.columns,
        col("rank").alias("time_rank"),
        when(is_train, "train").otherwise("holdout").alias("split"),
    )


def estimate_time_cutoff(
    df: DataFrame, train_fraction: Fraction = TRAIN_FRACTION
) -> DataFrame:
    """Return one row with a cutoff time that has about `train_fraction` of the rows at or before it, and exact counts."""
    timestamps_df = materialize(df.select("event_ts"))
    cutoff = timestamp_literal(
        timestamps_df.agg(
            percentile_approx("event_ts", float(train_fraction), CUTOFF_ACCURACY)
        ).first()[0]
    )
    return timestamps_df.agg(
        count("*").alias("n_rows"),
        cutoff.alias("cutoff_ts"),
        count_if(col("event_ts") <= cutoff).alias("n_train"),
        count_if(col("event_ts") > cutoff).alias("n_holdout"),
    )
