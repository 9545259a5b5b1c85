"""Feature definitions shared by training, batch scoring and streaming."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    greatest,
    lit,
    stddev_samp,
    when,
)

from txnrisk.functions.clock import (
    DAY,
    HOUR,
    WEEK,
    is_night,
    add_micros,
    truncate_timestamp,
    weekly_batch,
)
from txnrisk.functions.statistics import total
from txnrisk.operators import trailing
from txnrisk.operators.skew import HotKeys

# Fallback for an undefined standard deviation, and a floor that prevents huge z-scores for low-variance customers.
DEFAULT_STDDEV = 1.0


def with_features(
    transactions_df: DataFrame,
    within: Sequence[str] = (),
    has_copies: bool = True,
    source: DataFrame | None = None,
    busy: HotKeys | None = None,
    n_tasks: int | None = None,
) -> DataFrame:
    """Deduplicate transactions and add point-in-time features.

    Each row uses only the same customer's strictly earlier transactions, which prevents leakage of future data:

    - `txn_count_1h`, `txn_count_24h` and `amount_sum_24h` measure velocity, and are 0 without history.
    - `amount_zscore` standardizes the amount by the trailing 7-day mean and standard deviation, and is 0 if the
      amount or the history is missing.
    - `is_night` flags hours 0 to 5.

    The remaining arguments are passed to `with_trailing`.
    """
    aggregations = {
        "txn_count_1h": trailing.row_count(HOUR),
        "txn_count_24h": trailing.row_count(DAY),
        "amount_sum_24h": trailing.amount_sum(DAY),
        "usual_amount": trailing.amount_mean(WEEK),
        "usual_spread": trailing.amount_stddev(WEEK),
    }
    zscore = (col("amount") - col("usual_amount")) / greatest(
        "usual_spread", lit(DEFAULT_STDDEV)
    )
    return (
        trailing.with_trailing(
            transactions_df,
            aggregations,
            within=within,
            has_copies=has_copies,
            source=source,
            busy=busy,
            n_tasks=n_tasks,
        )
        .withColumns(
            {
                "amount_zscore": coalesce(zscore, lit(0.0)),
                "is_night": is_night("event_ts"),
            }
        )
        .drop("usual_amount", "usual_spread")
    )


def with_weekly_spending(transactions_df: DataFrame) -> DataFrame:
    """Deduplicate transactions and add each customer's trailing 7-day amount count, mean and standard deviation."""
    aggregations = {
        "n_amounts_7d": trailing.amount_count(WEEK),
        "amount_mean_7d": trailing.amount_mean(WEEK),
        "amount_std_7d": trailing.amount_stddev(WEEK),
    }
    spending_df = trailing.with_trailing(transactions_df, aggregations)
    return spending_df.withColumn(
        "amount_std_7d", coalesce("amount_std_7d", lit(DEFAULT_STDDEV))
    )


def with_weekly_batch(df: DataFrame, source: DataFrame | None = None) -> DataFrame:
    """Add `batch`, the index of each row's Monday-to-Sunday week, counted from the earliest row.

    If `df` is expensive to compute, pass a cheaper `source` with the same minimum `event_ts`.
    """
    min_event_ts = (df if source is None else source).select(F.min("event_ts")).scalar()
    return df.withColumn("batch", weekly_batch("event_ts", min_event_ts))


def compute_current_customer_features(transactions_df: DataFrame) -> DataFrame:
    """Return one row per customer with their features as of the midnight after the latest transaction in the input.

    The input may contain duplicates. Only the last week is deduplicated, as older rows only affect `last_event_ts`.
    """
    next_midnight = transactions_df.select(
        add_micros(truncate_timestamp(F.max("event_ts"), DAY), DAY)
    ).scalar()
    customer_txns_df = transactions_df.where(col("customer_id").isNotNull()).withColumn(
        "as_of", next_midnight
    )

    def in_window(window_micros: int) -> Column:
        return col("event_ts") >= add_micros("as_of", -window_micros)

    recent_df = customer_txns_df.where(in_window(WEEK)).select(
        "transaction_id", "customer_id", "as_of", "event_ts", "amount"
    )
    older_df = customer_txns_df.where(~in_window(WEEK)).select(
        "customer_id", "as_of", "event_ts"
    )
    return (
        recent_df.distinct()
        .unionByName(older_df, allowMissingColumns=True)
        .groupBy("customer_id", "as_of")
        .agg(
            F.max("event_ts").alias("last_event_ts"),
            count_if(in_window(HOUR)).alias("txn_count_1h"),
            count_if(in_window(DAY)).alias("txn_count_24h"),
            total(when(in_window(DAY), col("amount"))).alias("amount_sum_24h"),
            avg("amount").alias("amount_mean_7d"),
            coalesce(stddev_samp("amount"), lit(DEFAULT_STDDEV)).alias("amount_std_7d"),
        )
    )
