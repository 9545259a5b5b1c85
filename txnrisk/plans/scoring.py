"""Score transaction history, new batches and individual requests with registered models, and export the champion."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    posexplode,
    size,
    when,
)

from txnrisk.columns import FEATURE_COLUMNS, LABEL, PREDICTION_COLUMNS, SCORE
from txnrisk.functions.clock import (
    WEEKLY_BATCH_PREFIX,
    timestamp_literal,
    week_start,
    weekly_batch,
)
from txnrisk.operators.ensemble import score_with_selected_model
from txnrisk.operators.features import with_features, with_weekly_batch
from txnrisk.operators.refresh import refreshed_features
from txnrisk.operators.revisions import get_latest_deliveries, filter_by_keys
from txnrisk.operators.skew import detect_hot_keys
from txnrisk.plans.features import (
    Spread,
    build_history_features,
    create_feature_namespace,
)
from txnrisk.plans.transactions import loaded_namespace, merge_deliveries
from txnrisk.runtime import KEY_ROWS, broadcast_if_small, collect_small, materialize
from txnrisk.sources.feature_store import lookup_features
from txnrisk.sources.inputs import read_input
from txnrisk.sources.layout import (
    CHAMPION_EXPORT,
    FEATURES,
    PREDICTIONS,
    TRANSACTIONS,
    UNSCORED_CHANGES,
)
from txnrisk.sources.registry import CHAMPION, TREES, VERSIONS, Models, Registry
from txnrisk.sources.tables import Namespace, Table

log = logging.getLogger(__name__)

# Scores within this absolute tolerance are treated as equal.
SCORE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class ScoringResult:
    """The model version used for scoring, and the row count and mean score of each batch."""

    model_version: int
    batches: list[dict]


def _champion_score_columns(models: Models) -> dict[str, Column]:
    return {
        SCORE: models.champion().probability(),
        "model_version": lit(models.champion_version).cast("long"),
    }


def _select_stored_columns(scored: DataFrame, table: Table) -> DataFrame:
    return scored.select(
        *PREDICTION_COLUMNS, *{"model_version"} & table.current().columns.keys()
    )


def store_predictions(
    namespace: Namespace,
    transactions: DataFrame,
    with_version: bool = False,
    published: bool = False,
) -> ScoringResult:
    """Score transactions with the champion and overwrite the predictions table, partitioned by weekly batch.

    `with_version` adds a `model_version` column, which later jobs also populate for the rows they append or rescore.
    Set `published` if the transactions are deduplicated and the feature table is up to date for them, so that
    features are looked up instead of recomputed.
    """
    models = Registry(namespace).models()
    partitioning = Spread.of(transactions)
    if published:
        labels = transactions.select("transaction_id", "event_ts", LABEL)
        labels = (
            labels.repartition(partitioning.n_tasks, "transaction_id")
            if partitioning.n_tasks
            else labels
        )
        features = lookup_features(namespace, labels, "event_ts", busy={})
    else:
        features = with_features(transactions, n_tasks=partitioning.n_tasks)
    scored = with_weekly_batch(features, transactions).withColumns(
        _champion_score_columns(models)
    )
    table = namespace.table(PREDICTIONS)
    columns = [*PREDICTION_COLUMNS, *["model_version"] * with_version]
    table.replace(
        scored.select(*columns),
        arranged=partitioning.arranged,
        model_version=models.champion_version,
    )

    batch_stats = (
        table.read()
        .groupBy("batch")
        .agg(count("*").alias("n_rows"), avg(SCORE).alias("mean_score"))
    )
    result = ScoringResult(
        models.champion_version,
        [row.asDict() for row in sorted(collect_small(batch_stats))],
    )
    log.info(
        "Version %d scored %d batches: %s",
        result.model_version,
        len(result.batches),
        result.batches,
    )
    return result


def append_batch(namespace: Namespace, transactions: DataFrame, batch: str) -> None:
    """Score unlabelled transactions and append them as one batch, computing features from that batch alone.

    An existing batch with the same name is overwritten, so retries are idempotent.
    """
    table = namespace.table(PREDICTIONS)
    score_cols = _champion_score_columns(Registry(namespace).models())
    scored = with_features(transactions).withColumns(
        {**score_cols, LABEL: lit(None).cast("long"), "batch": lit(batch)}
    )
    table.replace_where(
        col("batch") == batch, _select_stored_columns(scored, table), [batch]
    )


def refresh_predictions(namespace: Namespace, and_features: bool = False) -> DataFrame:
    """Incrementally update the weekly predictions after merges, and return the existing rows whose score changed.

    The table ends up matching a full rebuild, but only changed transactions and rows whose history they can affect
    are rescored. History is read from the transaction table and the change log is cleared last, so a rerun completes
    an interrupted run. With `and_features`, the same rows are also upserted into the feature table, which must have
    been up to date before the merges.
    """
    table, transactions, change_log = map(
        namespace.table, (PREDICTIONS, TRANSACTIONS, UNSCORED_CHANGES)
    )
    key_cols = ["transaction_id"]
    changes = change_log.read()
    batch = weekly_batch(
        "event_ts",
        lit(min(map(date.fromisoformat, transactions.locations()), default=None)),
    )
    _renumber_weeks(table, batch)

    changed_weeks = [
        week
        for (week,) in collect_small(changes.select(week_start("event_ts")).distinct())
    ]
    corrected = filter_by_keys(
        transactions.read(changed_weeks), changes, key_cols
    ).withColumn("cause", lit("corrected"))
    refreshed = refreshed_features(
        lambda partitions: transactions.read(partitions).withColumn(
            "cause", lit("history")
        ),
        materialize(corrected),
        changes,
    )
    refreshed = materialize(
        refreshed.withColumns(
            {**_champion_score_columns(Registry(namespace).models()), "batch": batch}
        )
    )

    affected_batches = [
        name
        for (name,) in collect_small(
            refreshed.select("batch").union(changes.select(batch)).distinct()
        )
    ]
    old_cols = col(SCORE).alias("old_probability"), col(LABEL).alias("old_label")
    stale = filter_by_keys(table.read(affected_batches), refreshed, key_cols).select(
        *key_cols, "batch", *old_cols
    )
    stale = materialize(
        stale.join(refreshed.select(*key_cols, SCORE, LABEL, "cause"), key_cols)
    )
    # Preserve stored labels. Few differ from the transaction's, so a broadcast usually avoids shuffling the wide rows.
    label_overrides = stale.where(
        f"old_label IS NOT NULL AND old_label IS DISTINCT FROM {LABEL}"
    ).select(*key_cols, "old_label")
    rescored = refreshed.join(
        broadcast_if_small(label_overrides, KEY_ROWS), key_cols, "left"
    )
    table.upsert(
        _select_stored_columns(
            rescored.withColumn(LABEL, coalesce("old_label", LABEL)), table
        ),
        stale,
    )
    if and_features:
        namespace.table(FEATURES).upsert(refreshed.select(*FEATURE_COLUMNS), changes)
    change_log.replace(changes.limit(0))
    changed_scores = stale.where(
        F.abs(col(SCORE) - col("old_probability")) > SCORE_TOLERANCE
    )
    return changed_scores.select(
        "transaction_id",
        "old_probability",
        col(SCORE).alias("new_probability"),
        "cause",
    )


def _renumber_weeks(predictions: Table, batch: Column) -> None:
    """Rename all weekly batches if the earliest transaction's week has changed, since weeks are numbered from it."""
    df = predictions.read()
    is_weekly = col("batch").rlike(rf"^{WEEKLY_BATCH_PREFIX}[\d-]+$")
    sample_row = (
        df.where(is_weekly).select((col("batch") == batch).alias("is_right")).first()
    )
    if sample_row and not sample_row.is_right:
        renamed = df.withColumn("batch", when(is_weekly, batch).otherwise(col("batch")))
        predictions.replace(renamed, **predictions.current().properties)


def rescore_stale(
    namespace: Namespace, deliveries: DataFrame, and_features: bool = False
) -> DataFrame:
    """Merge deliveries into the transaction table, then run `refresh_predictions`."""
    merge_deliveries(namespace, deliveries)
    return refresh_predictions(namespace, and_features)


def score_requests(namespace: Namespace, requests: DataFrame) -> DataFrame:
    """Score requests that provide only a `transaction_id` and a `lookup_ts`, using the champion's feature lookups."""
    models = Registry(namespace).models()
    version = models.champion_version
    hot_keys = detect_hot_keys(requests, "transaction_id")
    features = lookup_features(
        namespace, requests, "lookup_ts", models.lookups(version), hot_keys
    )
    is_found = col("event_ts").isNotNull()
    score = models.champion().probability(only=is_found)
    return features.select(
        *requests.columns, is_found.alias("found"), score.alias(SCORE)
    ).withColumn("flagged", col(SCORE) >= lit(models.threshold(version)).cast("double"))


def export_champion(namespace: Namespace) -> str:
    """Export the champion, overwriting any previous export, and return the output directory.

    The export is plain Parquet with one row per tree. Each row includes the version, threshold and feature order,
    so a service can score from it without Spark.
    """
    models = Registry(namespace).models()
    is_champion = col("model_version") == models.champion_version
    metadata = models.read(VERSIONS).select(
        "model_version", "decision_threshold", "feature_order"
    )
    table = namespace.table(CHAMPION_EXPORT)
    table.replace(models.read(TREES).join(metadata, "model_version").where(is_champion))
    return table.locations()[""]


def create_registry_namespace(spark: SparkSession, data_dir: str) -> Namespace:
    """Create a scratch namespace with a copy of the input model registry."""
    namespace = Namespace.scratch(spark)
    Registry(namespace).import_from(data_dir)
    return namespace


def create_scored_namespace(spark: SparkSession, data_dir: str) -> Namespace:
    """Create a scratch namespace with the input transaction history and the input champion's predictions for it."""
    namespace = loaded_namespace(spark, data_dir)
    Registry(namespace).import_from(data_dir)
    store_predictions(namespace, namespace.table(TRANSACTIONS).read())
    return namespace


def create_prediction_log_namespace(spark: SparkSession, data_dir: str) -> Namespace:
    """Create a scratch namespace whose predictions table is seeded from the input prediction log."""
    namespace = Namespace.scratch(spark)
    namespace.table(PREDICTIONS).replace(read_input(spark, data_dir, "prediction_log"))
    return namespace


def batch_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the full history with the champion, write it in weekly batches and return the predictions table."""
    namespace = create_registry_namespace(spark, data_dir)
    store_predictions(namespace, read_input(spark, data_dir, "card_transactions"))
    return namespace.table(PREDICTIONS).read()


def append_scored_batch(
    spark: SparkSession, data_dir: str, batch: str = "drifted"
) -> DataFrame:
    """Score the pending deliveries, append them to the prediction log as one batch and return the updated table."""
    namespace = create_prediction_log_namespace(spark, data_dir)
    Registry(namespace).import_from(data_dir)
    append_batch(
        namespace,
        materialize(get_latest_deliveries(read_input(spark, data_dir, "txn_arrivals"))),
        batch,
    )
    return namespace.table(PREDICTIONS).read()


def late_transaction_rescore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored scores changed by the pending deliveries, either directly or through customer history."""
    return rescore_stale(
        create_scored_namespace(spark, data_dir),
        read_input(spark, data_dir, "txn_arrivals"),
    )


def score_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score key-only requests using the published feature table."""
    namespace = create_feature_namespace(spark, data_dir)
    Registry(namespace).import_from(data_dir)
    return score_requests(
        namespace, read_input(spark, data_dir, "score_requests")
    ).drop("lookup_ts")


def score_with_past_champions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each transaction with the model version that was champion at its event time, for auditing."""
    models = Models.of_inputs(spark, data_dir)
    alias_history = models.moves_of(CHAMPION)
    versions_newest_first = [
        when(col("event_ts") >= timestamp_literal(row.set_at), row.model_version)
        for row in alias_history[::-1]
    ]
    ensembles = models.ensembles({row.model_version for row in alias_history})
    return (
        build_history_features(spark, data_dir)
        .withColumn(
            "model_version", coalesce(*versions_newest_first, lit(None)).cast("long")
        )
        .select(
            "transaction_id",
            "model_version",
            score_with_selected_model(col("model_version"), ensembles).alias(SCORE),
        )
    )


def batch_history_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the feature and score error from scoring each weekly batch without its preceding history."""
    transactions = read_input(spark, data_dir, "card_transactions").drop(LABEL)
    hot_keys = detect_hot_keys(transactions, "customer_id")
    score = Models.of_inputs(spark, data_dir).champion().probability()
    full_history = with_features(
        with_weekly_batch(transactions), source=transactions, busy=hot_keys
    ).withColumns({"whole_count": col("txn_count_24h"), "whole_score": score})
    batch_only = with_features(
        full_history,
        within=["batch"],
        has_copies=False,
        source=transactions,
        busy=hot_keys,
    )
    return (
        batch_only.withColumn("change", F.abs(score - col("whole_score")))
        .groupBy("batch")
        .agg(
            count("*").alias("n_rows"),
            count_if(col("txn_count_24h") != col("whole_count")).alias(
                "n_count_changed"
            ),
            count_if(col("change") > SCORE_TOLERANCE).alias("n_score_changed"),
            avg("change").alias("mean_abs_change"),
            F.max("change").alias("max_abs_change"),
        )
    )


def champion_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the champion and read back its feature order, version, threshold and leaf count."""
    namespace = create_registry_namespace(spark, data_dir)
    export_champion(namespace)
    leaf_count = size(F.filter("nodes", lambda node: node["feature"].isNull()))
    metadata_cols = ["model_version", "decision_threshold"]
    return (
        namespace.table(CHAMPION_EXPORT)
        .read()
        .groupBy(*metadata_cols, "feature_order")
        .agg(F.sum(leaf_count).alias("n_leaves"))
        .select(
            posexplode("feature_order").alias("index", "feature"),
            *metadata_cols,
            "n_leaves",
        )
        .select(
            (col("index") + 1).alias("feature_position"),
            "feature",
            *metadata_cols,
            "n_leaves",
        )
    )
