"""Build the transaction feature table and update it for late-arriving or corrected transactions."""

from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct

from txnrisk.columns import ARRIVAL_COLUMNS, FEATURE_COLUMNS, ID_COLUMNS, LABEL
from txnrisk.functions.clock import timestamp_literal, week_start, weeks_between
from txnrisk.operators.features import (
    compute_current_customer_features,
    with_features,
    with_weekly_spending,
)
from txnrisk.operators.refresh import refreshed_features
from txnrisk.operators.revisions import (
    with_merge_action,
    get_latest_deliveries,
    filter_by_keys,
    extract_stored_rows,
)
from txnrisk.plans.transactions import merged_transactions
from txnrisk.runtime import materialize, compute_task_count
from txnrisk.sources.feature_store import key_properties, newest_rows, publish
from txnrisk.sources.inputs import read_input
from txnrisk.sources.layout import CUSTOMER_FEATURES, FEATURES
from txnrisk.sources.tables import Namespace, can_write_without_shuffle

LOOKBACK = timedelta(days=7)

# Default time range (one week) rebuilt by `feature_backfill`.
BACKFILL_START = datetime(2025, 12, 29)
BACKFILL_END = datetime(2026, 1, 5)


@dataclass(frozen=True)
class Spread:
    """The task count for a transaction history, and whether its weekly partitions can be written without a shuffle."""

    n_tasks: int | None
    arranged: bool

    @classmethod
    def of(cls, transactions: DataFrame) -> "Spread":
        n_rows, n_weeks = transactions.agg(
            count("*"), count_distinct(week_start("event_ts"))
        ).first()
        spark = transactions.sparkSession
        return cls(
            compute_task_count(spark, n_rows),
            can_write_without_shuffle(spark, n_rows, n_weeks),
        )


def store_features(namespace: Namespace, transactions: DataFrame) -> None:
    """Overwrite the feature table. The label is excluded to prevent leakage through feature lookups."""
    partitioning = Spread.of(transactions)
    publish(
        namespace.table(FEATURES),
        with_features(transactions.drop(LABEL), n_tasks=partitioning.n_tasks).select(
            *FEATURE_COLUMNS
        ),
        time_key="event_ts",
        description="What each customer had done just before a transaction, and how unusual it is.",
        arranged=partitioning.arranged,
    )


def upsert_features(namespace: Namespace, deliveries: DataFrame) -> None:
    """Upsert deliveries into the feature table, recomputing only changed rows and rows whose lookback they affect."""
    table = namespace.table(FEATURES)
    columns = ["transaction_id", *ARRIVAL_COLUMNS]
    compared = with_merge_action(
        get_latest_deliveries(deliveries).select(*columns),
        table.read().select(*columns),
    )
    changes = materialize(compared.where(col("merge_action") != "unchanged"))
    replaced_rows = extract_stored_rows(changes)
    recomputed_rows = refreshed_features(
        partial(newest_rows, table), changes.select(*columns), replaced_rows
    )
    table.upsert(materialize(recomputed_rows), replaced_rows)


def backfill_features(
    namespace: Namespace, transactions: DataFrame, start: datetime, end: datetime
) -> None:
    """Rebuild the stored features with an event time in `[start, end)`, leaving all other rows unchanged.

    If a correction moves a transaction's event time into the range, its stale row outside the range remains. The
    table is then marked as unique only by id and event time together, and readers deduplicate by event time.
    """
    table = namespace.table(FEATURES)
    in_range = _in_time_range(start, end)
    with_lookback = transactions.where(_in_time_range(start - LOOKBACK, end)).select(
        "transaction_id", *ARRIVAL_COLUMNS
    )
    with_lookback = materialize(with_lookback)
    stale_rows = filter_by_keys(
        table.read().where(~in_range), with_lookback.where(in_range), FEATURES.key
    )
    properties = (
        {}
        if stale_rows.isEmpty()
        else {"unique_by": table.current().properties["primary_key"]}
    )
    features = with_features(with_lookback).where(in_range).select(*FEATURE_COLUMNS)
    table.replace_where(
        in_range,
        features,
        weeks_between(start, end - timedelta.resolution),
        **properties
    )


def _in_time_range(start: datetime, end: datetime) -> Column:
    return (col("event_ts") >= timestamp_literal(start)) & (
        col("event_ts") < timestamp_literal(end)
    )


def build_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated input history with labels and features."""
    return with_features(read_input(spark, data_dir, "card_transactions"))


def build_merged_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated `merged_transactions` with features computed over the full merged history."""
    history, deliveries = (
        read_input(spark, data_dir, name)
        for name in ("card_transactions", "txn_arrivals")
    )
    unmerged = history.unionByName(deliveries, allowMissingColumns=True)
    return with_features(merged_transactions(spark, data_dir), source=unmerged)


def create_feature_namespace(spark: SparkSession, data_dir: str) -> Namespace:
    """Create a scratch namespace with a feature table built from the input history."""
    namespace = Namespace.scratch(spark)
    store_features(namespace, read_input(spark, data_dir, "card_transactions"))
    return namespace


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time features for every transaction without storing them."""
    return with_features(
        read_input(spark, data_dir, "card_transactions").drop(LABEL)
    ).select(*FEATURE_COLUMNS)


def feature_table_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the features of every transaction as a keyed feature table, and return that table."""
    return create_feature_namespace(spark, data_dir).table(FEATURES).read()


def feature_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert pending deliveries and return the feature table. The result matches a full rebuild."""
    namespace = create_feature_namespace(spark, data_dir)
    upsert_features(namespace, read_input(spark, data_dir, "txn_arrivals"))
    return namespace.table(FEATURES).read()


def feature_backfill(
    spark: SparkSession,
    data_dir: str,
    start: datetime = BACKFILL_START,
    end: datetime = BACKFILL_END,
) -> DataFrame:
    """Backfill a time range of the feature table from the merged history and deliveries, and return that range."""
    namespace = create_feature_namespace(spark, data_dir)
    backfill_features(namespace, merged_transactions(spark, data_dir), start, end)
    return (
        namespace.table(FEATURES)
        .read(weeks_between(start, end))
        .where(_in_time_range(start, end))
    )


def trailing_amount_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean and standard deviation of a customer's amounts in the 7 days before each transaction."""
    transactions = read_input(spark, data_dir, "card_transactions")
    spending = with_weekly_spending(transactions.select(*ID_COLUMNS, "amount"))
    return spending.select(
        "transaction_id", "n_amounts_7d", "amount_mean_7d", "amount_std_7d"
    )


def latest_customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each customer's current velocity and spending features for serving lookups, and return the table."""
    table = Namespace.scratch(spark).table(CUSTOMER_FEATURES)
    current_features = compute_current_customer_features(
        read_input(spark, data_dir, "card_transactions")
    )
    table.replace(
        current_features, **key_properties(CUSTOMER_FEATURES, time_key="as_of")
    )
    return table.read()
