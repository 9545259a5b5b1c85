"""Streaming jobs for transaction ingestion, feature computation and scoring."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import collect_set, explode, inline, lit, struct
from pyspark.sql.streaming import StreamingQuery

from txnrisk.columns import ARRIVAL_COLUMNS, FEATURE_COLUMNS, ID_COLUMNS, SCORE
from txnrisk.functions.clock import week_start
from txnrisk.operators.features import with_features
from txnrisk.operators.refresh import refreshed_features, weekly_conditions
from txnrisk.operators.revisions import (
    DELIVERY_ORDER,
    get_latest_per_key,
    filter_by_keys,
)
from txnrisk.plans.transactions import loaded_namespace
from txnrisk.runtime import KEY_ROWS, broadcast_if_small, create_local_df, materialize
from txnrisk.sources.feature_store import key_properties
from txnrisk.sources.inputs import stream_input
from txnrisk.sources.layout import (
    DELIVERED,
    FEATURES,
    LIVE_PREDICTIONS,
    SUPERSEDED,
    TRANSACTIONS,
)
from txnrisk.sources.registry import Registry
from txnrisk.sources.tables import Namespace, Table
from txnrisk.streaming.runner import start_table_sink

KEY = ["transaction_id"]

FEATURE_SCHEMA = """transaction_id bigint, customer_id bigint, event_ts timestamp_ntz, amount double,
    amount_zscore double, txn_count_1h bigint, txn_count_24h bigint, amount_sum_24h double,
    merchant_category string, channel string, is_night int"""
LIVE_SCHEMA = f"{FEATURE_SCHEMA}, {SCORE} double, model_version bigint, arrived_at timestamp_ntz, arrival_id bigint"


def _latest_deliveries(deliveries_df: DataFrame, **aggregates: Column) -> DataFrame:
    """Return the latest delivery to date for each transaction in a micro-batch, with the `weeks` of all of them."""
    return get_latest_per_key(
        deliveries_df,
        KEY,
        DELIVERY_ORDER,
        weeks=collect_set(week_start("event_ts")),
        **aggregates,
    )


def _with_stored_locations(deliveries_df: DataFrame, table: Table) -> DataFrame:
    """Return `_latest_deliveries` with `stored_places`: each (`customer_id`, `week`) the ID has ever had in `table`.

    The table's rows are streamed into the same state once, as they are written. After that, locating a transaction
    takes a single state lookup and no table scan.
    """
    locations_df = table.written_rows().select(
        *KEY, struct("customer_id", _event_week()).alias("place")
    )
    combined_df = deliveries_df.unionByName(locations_df, allowMissingColumns=True)
    return (
        _latest_deliveries(combined_df, stored_places=collect_set("place"))
        .where("arrival_id IS NOT NULL")
        .drop("place")
    )


def _event_week() -> Column:
    return week_start("event_ts").alias("week")


def start_ingest(
    namespace: Namespace, deliveries_df: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Upsert the latest version of each transaction. Older deliveries that are read out of order are ignored."""
    table = namespace.table(DELIVERED)
    table.create(like=deliveries_df)

    def process_batch(batch_df: DataFrame) -> None:
        latest_df = materialize(batch_df)
        table.upsert(
            latest_df.drop("weeks"),
            replaced=latest_df.select(*KEY, explode("weeks").alias("event_ts")),
        )

    return start_table_sink(
        table, _latest_deliveries(deliveries_df), process_batch, trigger_interval
    )


def start_features(
    namespace: Namespace,
    transactions_df: DataFrame,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Compute features for new transactions and recompute the stored rows affected by late arrivals.

    The feature table holds every transaction's customer, timestamp and amount, so it also serves as the history.
    """
    transactions_df = transactions_df.select(*KEY, *ARRIVAL_COLUMNS)
    table = namespace.table(FEATURES)
    properties = key_properties(FEATURES, time_key="event_ts")
    table.create(create_local_df(namespace.spark, [], FEATURE_SCHEMA), **properties)

    def process_batch(batch_df: DataFrame) -> None:
        if not table.locations():
            # The first batch is often the entire backlog, and there are no stored rows to compare it with.
            table.replace(
                with_features(batch_df).select(*FEATURE_COLUMNS), **properties
            )
            return
        # Duplicates share a customer and timestamp, so only this batch's customers and weeks need to be checked.
        deduped_df = materialize(batch_df.distinct())
        existing_df = table.read(
            weekly_conditions(deduped_df.select("customer_id", _event_week()))
        )
        new_df = materialize(
            deduped_df.join(
                filter_by_keys(existing_df, deduped_df, KEY), KEY, "left_anti"
            )
        )
        table.upsert(
            materialize(refreshed_features(table.read, new_df)), replaced=new_df
        )

    return start_table_sink(table, transactions_df, process_batch, trigger_interval)


def start_scoring(
    namespace: Namespace, deliveries_df: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Score deliveries with the champion model and rescore earlier deliveries whose history they change.

    History is the transaction table, minus superseded rows, plus the deliveries so far. The first run loads the
    location of every stored ID into the state store. After that, a micro-batch reads only the weekly partitions
    around a change, and in weeks with few affected customers, only those customers' Parquet pages.
    """
    transactions_table, superseded_table, predictions_table = map(
        namespace.table, (TRANSACTIONS, SUPERSEDED, LIVE_PREDICTIONS)
    )
    input_cols = [*KEY, *ARRIVAL_COLUMNS, *DELIVERY_ORDER]

    def score_features(features_df: DataFrame) -> DataFrame:
        models = Registry(namespace).models()
        return features_df.select(
            *FEATURE_COLUMNS,
            models.champion().probability().alias(SCORE),
            lit(models.champion_version).cast("long").alias("model_version"),
            *DELIVERY_ORDER,
        )

    def read_history(week_filters: Mapping[date, str]) -> DataFrame:
        superseded_keys_df = broadcast_if_small(
            superseded_table.read(week_filters).select(*KEY), KEY_ROWS
        )
        active_df = transactions_table.read(week_filters).join(
            superseded_keys_df, KEY, "left_anti"
        )
        return active_df.unionByName(
            predictions_table.read(week_filters), allowMissingColumns=True
        ).select(*input_cols)

    def process_batch(batch_df: DataFrame) -> None:
        latest_df = materialize(batch_df)
        weeks = (
            latest_df.select(explode("weeks").alias("week"))
            .agg(collect_set("week"))
            .first()[0]
        )
        week_filters = weekly_conditions(latest_df.select(inline("stored_places")))
        stored_df = transactions_table.read(week_filters).selectExpr(
            *ID_COLUMNS, "true AS is_stored"
        )
        streamed_df = predictions_table.read(weeks).selectExpr(
            *ID_COLUMNS, "false AS is_stored"
        )
        replaced_df = materialize(
            filter_by_keys(stored_df.union(streamed_df), latest_df, KEY)
        )
        superseded_table.upsert(replaced_df.where("is_stored").drop("is_stored"))
        features_df = refreshed_features(
            read_history, latest_df.select(*input_cols), replaced_df
        )
        predictions_table.upsert(
            materialize(score_features(features_df.where("arrival_id IS NOT NULL"))),
            replaced_df.where("NOT is_stored"),
        )

    predictions_table.create(like=create_local_df(namespace.spark, [], LIVE_SCHEMA))
    superseded_table.create(like=transactions_table.read().select(*ID_COLUMNS))
    return start_table_sink(
        predictions_table,
        _with_stored_locations(deliveries_df.select(*input_cols), transactions_table),
        process_batch,
        trigger_interval,
    )


def stream_ingest_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the deliveries into an empty table and return the latest version of each transaction."""
    namespace = Namespace.scratch(spark)
    start_ingest(
        namespace, stream_input(spark, data_dir, "txn_arrivals")
    ).awaitTermination()
    return namespace.table(DELIVERED).read()


def stream_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the transaction history into an empty feature table and return it. It matches the batch job's output."""
    namespace = Namespace.scratch(spark)
    start_features(
        namespace, stream_input(spark, data_dir, "card_transactions")
    ).awaitTermination()
    return namespace.table(FEATURES).read()


def stream_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the delivery stream with the champion model, using the stored history, and return the predictions."""
    namespace = loaded_namespace(spark, data_dir)
    Registry(namespace).import_from(data_dir)
    start_scoring(
        namespace, stream_input(spark, data_dir, "txn_arrivals")
    ).awaitTermination()
    return namespace.table(LIVE_PREDICTIONS).read().drop(*DELIVERY_ORDER)
