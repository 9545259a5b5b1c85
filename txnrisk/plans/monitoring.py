"""Model monitoring: feature and score drift, quality degradation, and the alerts that trigger retraining."""

import logging
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    percentile_approx,
    when,
)

from txnrisk.columns import (
    LABEL,
    MONITORED_INPUTS,
    MONITORED_NUMERIC_COLUMNS,
    SCORE,
    CATEGORICAL_INPUTS,
)
from txnrisk.functions.clock import timestamp_literal
from txnrisk.functions.rules import NO_ALERT, drift_alert, quality_alert
from txnrisk.functions.statistics import round_half_even
from txnrisk.operators.kolmogorov import ks_test
from txnrisk.operators.quantiles import SKETCH_ACCURACY
from txnrisk.operators.ranking import ranking_quality
from txnrisk.plans.drift import Batches
from txnrisk.runtime import run_concurrently, create_local_df, materialize
from txnrisk.sources.inputs import read_input
from txnrisk.sources.layout import METRIC_HISTORY, METRICS
from txnrisk.sources.tables import Namespace

log = logging.getLogger(__name__)

QUALITY_METRIC = "pr_auc"

# Decimal places to round to before comparison, so that mathematically equal values compare equal.
ROUNDING_DECIMALS = {"amount_sum_24h": 2, "amount_zscore": 6, SCORE: 6}

# Maximum number of alerts to log. `read_alerts` returns the full list.
MAX_LOGGED_ALERTS = 100

PROFILE_PERCENTILES = (50, 95, 99)

# 2^14 HyperLogLog registers give a distinct count with a standard error of 0.8%.
CUSTOMER_SKETCH_BITS = 14


@dataclass(frozen=True)
class MonitorResult:
    """Summary of a monitoring run: baseline name, row count and average precision, alert count and retrain flag."""

    baseline: str | None
    baseline_rows: int
    baseline_pr_auc: float | None
    n_alerts: int
    retrain_needed: bool


def round_for_comparison(df: DataFrame) -> DataFrame:
    """Round newly computed features and scores to remove floating-point noise before comparing them."""
    decimals_by_column = {
        name: decimals
        for name, decimals in ROUNDING_DECIMALS.items()
        if name in df.columns
    }
    return df.withColumns(
        {
            name: round_half_even(col(name), decimals)
            for name, decimals in decimals_by_column.items()
        }
    )


def quality_by_batch(predictions: DataFrame, weight: str | None = None) -> DataFrame:
    """Compute average precision per batch with both classes scored. `weight` names a frequency weight column."""
    quality = ranking_quality(
        predictions.dropna(subset=[SCORE, LABEL]), ["batch"], weight
    )
    return quality.where(col("pr_auc").isNotNull()).select(
        "batch", "n_labelled", "n_fraud", "pr_auc"
    )


def with_quality_alert(quality: DataFrame, baseline_name: str | None) -> DataFrame:
    """Add the baseline's average precision (null if unavailable) and each batch's `alert`."""
    quality = materialize(quality)
    baseline_pr_auc = (
        quality.where(col("batch") == lit(baseline_name)).select("pr_auc").scalar()
    )
    with_baseline = quality.withColumn("baseline_pr_auc", baseline_pr_auc)
    return with_baseline.withColumn(
        "alert", quality_alert(col("pr_auc"), col("baseline_pr_auc"))
    )


def compute_quality_with_alerts(batches: Batches) -> DataFrame:
    """Compute `quality_by_batch` and add alerts relative to the baseline."""
    return with_quality_alert(quality_by_batch(batches.rows), batches.baseline_name)


def _to_metric_rows(
    df: DataFrame, metric: Column, feature: Column, value_col: str, alert: Column
) -> DataFrame:
    return df.select(
        "batch",
        metric.alias("metric"),
        feature.alias("feature"),
        col(value_col).alias("value"),
        alert.alias("alert"),
    )


def build_psi_rows(batches: Batches) -> DataFrame:
    """Build PSI metric rows for each input and for the score."""
    feature = col("feature")
    metric = when(feature == SCORE, "prediction_psi").otherwise("feature_psi")
    psi_df = batches.psi(MONITORED_NUMERIC_COLUMNS, CATEGORICAL_INPUTS)
    return _to_metric_rows(psi_df, metric, feature, "psi", drift_alert(col("psi")))


def build_ks_rows(batches: Batches) -> DataFrame:
    """Build KS p-value metric rows. They never alert, as even negligible shifts are significant in a large batch."""
    ks_df = ks_test(batches.rows, MONITORED_INPUTS, "batch", batches.baseline_name)
    return _to_metric_rows(
        ks_df, lit("feature_ks_pvalue"), col("feature"), "p_value", lit(NO_ALERT)
    )


def build_quality_rows(quality: DataFrame, baseline_name: str | None) -> DataFrame:
    """Build metric rows for the non-baseline batches from the output of `compute_quality_with_alerts`."""
    non_baseline = quality.where(col("batch") != lit(baseline_name))
    return _to_metric_rows(
        non_baseline, lit(QUALITY_METRIC), lit("model"), "pr_auc", col("alert")
    )


def compute_metrics(
    drift_batches: Batches, quality_batches: Batches
) -> tuple[DataFrame, DataFrame]:
    """Return all drift and quality metric rows, along with the `compute_quality_with_alerts` result.

    Each metric uses a single query plan for all batches and features. PSI, KS and quality run concurrently.
    """
    steps = [
        lambda: build_psi_rows(drift_batches),
        lambda: build_ks_rows(drift_batches),
        lambda: compute_quality_with_alerts(quality_batches),
    ]
    psi, ks, quality = run_concurrently(drift_batches.rows.sparkSession, steps)
    return (
        psi.union(ks).union(build_quality_rows(quality, quality_batches.baseline_name)),
        quality,
    )


def store_metrics(
    namespace: Namespace,
    metrics: DataFrame,
    baseline_name: str | None,
    checked_at: datetime | None = None,
) -> None:
    """Overwrite the metrics table and record the baseline name as a table property."""
    namespace.table(METRICS).replace(
        _with_checked_at(metrics, checked_at), baseline=baseline_name
    )


def upsert_metric_history(
    namespace: Namespace, metrics: DataFrame, run_at: datetime
) -> None:
    """Write a run's metric rows to the history table, replacing any from an earlier attempt with the same `run_at`."""
    history = namespace.table(METRIC_HISTORY)
    run_metrics = metrics.select(timestamp_literal(run_at).alias("run_at"), "*")
    history.create(like=run_metrics)
    history.replace_where(col("run_at") == timestamp_literal(run_at), run_metrics)


def run_monitor(
    namespace: Namespace,
    predictions: DataFrame,
    baseline_name: str | None = None,
    checked_at: datetime | None = None,
    keep_baseline: bool = True,
) -> MonitorResult:
    """Compute metrics for every batch against the baseline and overwrite the metrics table.

    The baseline defaults to the previous run's, so a newly added batch cannot become the baseline. If the previous
    run's predictions have been replaced, pass `keep_baseline=False` to default to the first batch by name instead.
    """
    batches = Batches.of(
        predictions,
        (
            _resolve_baseline_name(namespace, baseline_name)
            if keep_baseline
            else baseline_name
        ),
    )
    metrics, quality = compute_metrics(batches, batches)
    store_metrics(namespace, metrics, batches.baseline_name, checked_at)
    return _build_monitor_result(namespace, batches, quality)


def refresh_quality(
    namespace: Namespace,
    predictions: DataFrame,
    baseline_name: str | None = None,
    checked_at: datetime | None = None,
) -> MonitorResult:
    """Replace the stored quality rows after new labels arrive. Drift rows and their `checked_at` are unchanged."""
    batches = Batches.of(predictions, _resolve_baseline_name(namespace, baseline_name))
    quality = compute_quality_with_alerts(batches)
    quality_rows = _with_checked_at(
        build_quality_rows(quality, batches.baseline_name), checked_at
    )
    namespace.table(METRICS).replace_where(
        col("metric") == QUALITY_METRIC, quality_rows
    )
    return _build_monitor_result(namespace, batches, quality)


def _resolve_baseline_name(
    namespace: Namespace, baseline_name: str | None
) -> str | None:
    return (
        namespace.table(METRICS).current().properties.get("baseline")
        if baseline_name is None
        else baseline_name
    )


def _with_checked_at(metrics: DataFrame, checked_at: datetime | None) -> DataFrame:
    return metrics.withColumn("checked_at", lit(checked_at or datetime.now(UTC))).hint(
        "rebalance"
    )


def read_metrics(namespace: Namespace) -> DataFrame:
    """Read the metrics table without the `checked_at` column."""
    return namespace.table(METRICS).read().drop("checked_at")


def read_alerts(namespace: Namespace) -> DataFrame:
    """Read the metric rows that fired an alert, ordered by metric, feature and batch."""
    return (
        read_metrics(namespace)
        .where(col("alert") != NO_ALERT)
        .orderBy("metric", "feature", "batch")
    )


def _build_monitor_result(
    namespace: Namespace, batches: Batches, quality: DataFrame
) -> MonitorResult:
    alerts = read_alerts(namespace)
    n_baseline_rows, pr_auc, n_alerts, alerts_to_log = run_concurrently(
        namespace.spark,
        [
            batches.baseline.count,
            lambda: quality.agg(F.max("baseline_pr_auc")).first()[0],
            alerts.count,
            lambda: alerts.take(MAX_LOGGED_ALERTS),
        ],
    )
    log.info(
        "Baseline %s has %d rows and an average precision of %s",
        batches.baseline_name,
        n_baseline_rows,
        pr_auc,
    )
    for alert in alerts_to_log:
        log.info(
            "%(alert)s in %(batch)s: %(metric)s of %(feature)s is %(value).4f",
            alert.asDict(),
        )
    return MonitorResult(
        batches.baseline_name,
        n_baseline_rows,
        pr_auc,
        n_alerts,
        retrain_needed=n_alerts > 0,
    )


def create_monitored_namespace(
    spark: SparkSession, data_dir: str
) -> tuple[Namespace, MonitorResult]:
    """Monitor the input prediction log in a scratch namespace, and return the namespace and the result."""
    namespace = Namespace.scratch(spark)
    return namespace, run_monitor(
        namespace, read_input(spark, data_dir, "prediction_log")
    )


def monitoring_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monitor over the prediction log and return the stored metrics with their alerts."""
    namespace, _ = create_monitored_namespace(spark, data_dir)
    return read_metrics(namespace)


def fired_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monitor and return only the fired alerts, ordered by metric, feature and batch."""
    namespace, _ = create_monitored_namespace(spark, data_dir)
    return read_alerts(namespace)


def retrain_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monitor and return a one-row summary that a scheduler can use to decide whether to retrain."""
    _, result = create_monitored_namespace(spark, data_dir)
    return create_local_df(
        spark,
        [vars(result)],
        "baseline string, baseline_rows bigint, baseline_pr_auc double, n_alerts bigint, retrain_needed boolean",
    )


def batch_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average precision per logged batch, with an alert where it has degraded from the baseline."""
    return compute_quality_with_alerts(Batches.logged(spark, data_dir))


def batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each logged batch: row count, mean score, label coverage and whether it contains both classes."""
    label = col(LABEL)
    summary = materialize(
        read_input(spark, data_dir, "prediction_log")
        .groupBy("batch")
        .agg(
            count("*").alias("n"),
            avg(SCORE).alias("avg_p"),
            count(label).alias("n_labelled"),
            count_if(label == 1).alias("n_fraud"),
            coalesce(F.min(label) < F.max(label), lit(False)).alias("two_class"),
        )
    )
    return summary.withColumns(
        {
            "is_baseline": col("batch") == summary.select(F.min("batch")).scalar(),
            "n_batches": summary.select(count("*")).scalar(),
        }
    )


def approx_batch_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each logged batch's distinct customer count and score percentiles in a single pass, using sketches."""
    quantiles = [percentile / 100 for percentile in PROFILE_PERCENTILES]
    return (
        read_input(spark, data_dir, "prediction_log")
        .groupBy("batch")
        .agg(
            count("*").alias("n_rows"),
            hll_sketch_estimate(
                hll_sketch_agg("customer_id", CUSTOMER_SKETCH_BITS)
            ).alias("n_customers"),
            percentile_approx(SCORE, quantiles, SKETCH_ACCURACY).alias("scores"),
        )
        .withColumns(
            {f"score_p{p}": col("scores")[i] for i, p in enumerate(PROFILE_PERCENTILES)}
        )
        .drop("scores")
    )
