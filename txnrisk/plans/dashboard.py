"""Publish predictions, metrics and batch trends as catalog tables for SQL dashboards."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    min_by,
    row_number,
    struct,
    when,
    zeroifnull,
)

from txnrisk.functions.rules import NO_ALERT
from txnrisk.operators.ranking import ranking_quality
from txnrisk.plans.monitoring import run_monitor, read_metrics
from txnrisk.sources.inputs import read_input
from txnrisk.sources.layout import BATCH_TREND, PREDICTIONS
from txnrisk.sources.tables import DEFAULT_NAMESPACE, Namespace

# PSI values that are equal to this many decimal places count as a tie when selecting the worst feature.
PSI_DECIMALS = 9


def batch_trend(predictions: DataFrame, metrics: DataFrame) -> DataFrame:
    """Return one row per batch with its row count, mean score, PR AUC, worst drift and alert count.

    `alert_streak` counts consecutive batches with alerts, up to and including this one. Batches are sorted by
    name in byte order.
    """
    metric = col("metric")
    value = col("value")
    feature = col("feature")
    drift_sort_key = when(
        (metric == "feature_psi") & value.isNotNull(),
        struct(-F.round(value, PSI_DECIMALS), feature),
    )
    summary_df = metrics.groupBy("batch").agg(
        F.max(when(metric == "prediction_psi", value)).alias("prediction_psi"),
        min_by(feature, drift_sort_key).alias("worst_feature"),
        min_by(value, drift_sort_key).alias("worst_psi"),
        count_if(col("alert") != NO_ALERT).alias("n_alerts"),
    )
    quality_df = ranking_quality(predictions, ["batch"]).select(
        "batch", col("avg_probability").alias("avg_p"), "pr_auc"
    )
    # An unpartitioned window is safe here because there is only one row per batch.
    batch_window = Window.orderBy("batch")
    last_alert_free_position = F.max(when(col("n_alerts") == 0, col("place"))).over(
        batch_window
    )
    return (
        predictions.groupBy("batch")
        .agg(count("*").alias("n"))
        .join(quality_df, "batch")
        .join(summary_df, "batch", "left")
        .fillna({"n_alerts": 0})
        .withColumn("place", row_number().over(batch_window).cast("long"))
        .withColumn("alert_streak", col("place") - zeroifnull(last_alert_free_position))
        .drop("place")
    )


def publish_trend(namespace: Namespace) -> None:
    """Recompute and overwrite the trend table from the stored predictions and metrics."""
    namespace.table(BATCH_TREND).replace(
        batch_trend(namespace.table(PREDICTIONS).read(), read_metrics(namespace))
    )


def monitoring_dashboard(
    spark: SparkSession, data_dir: str, namespace: str = DEFAULT_NAMESPACE
) -> DataFrame:
    """Publish the prediction log, metrics and trend to a catalog database, and return the trend table."""
    target_namespace = Namespace.named(spark, namespace)
    predictions_table = target_namespace.table(PREDICTIONS)
    predictions_table.replace(read_input(spark, data_dir, "prediction_log"))
    run_monitor(target_namespace, predictions_table.read(), keep_baseline=False)
    publish_trend(target_namespace)
    return spark.table(target_namespace.table(BATCH_TREND).sql_name)
