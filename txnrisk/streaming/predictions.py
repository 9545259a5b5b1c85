"""Streaming jobs over predictions: hourly dashboard metrics and daily drift against a fixed baseline."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, collect_set, count, count_if
from pyspark.sql.streaming import StreamingQuery

from txnrisk.columns import MONITORED_NUMERIC_COLUMNS, SCORE, CATEGORICAL_INPUTS
from txnrisk.functions.clock import HOUR, calendar_date, truncate_timestamp
from txnrisk.functions.rules import drift_alert
from txnrisk.operators.quantiles import compute_exact_edges
from txnrisk.operators.stability import (
    Bins,
    union_baseline_and_current,
    compute_bin_counts,
    compute_psi_from_counts,
)
from txnrisk.plans.drift import Batches
from txnrisk.runtime import (
    run_concurrently,
    create_local_df,
    materialize,
    materialize_with_stats,
)
from txnrisk.sources.inputs import stream_input
from txnrisk.sources.layout import DAILY_CELLS, DAILY_DRIFT, HOURLY_SCORES
from txnrisk.sources.tables import Namespace
from txnrisk.streaming.runner import start_table_sink

# Rows are aggregated map-side, so a few state partitions suffice unless categorical columns have very high cardinality.
STATE_PARTITIONS = 8

DRIFT_SCHEMA = (
    "event_date date, feature string, n_values bigint, psi double, alert string"
)


def start_hourly_scores(
    namespace: Namespace,
    predictions_df: DataFrame,
    trigger_interval: str | None = None,
    state_tasks: int = STATE_PARTITIONS,
) -> StreamingQuery:
    """Maintain the row count, null score count, and mean and maximum score for each hour."""
    hourly_df = predictions_df.groupBy(
        truncate_timestamp("event_ts", HOUR).alias("hour_start")
    ).agg(
        count("*").alias("n_rows"),
        count_if(col(SCORE).isNull()).alias("n_unscored"),
        avg(SCORE).alias("avg_probability"),
        F.max(SCORE).alias("max_probability"),
    )
    table = namespace.table(HOURLY_SCORES)
    table.create(like=hourly_df)
    return start_table_sink(
        table,
        hourly_df,
        lambda batch_df: table.upsert(materialize(batch_df)),
        trigger_interval,
        state_tasks,
    )


def start_drift_monitor(
    namespace: Namespace,
    baseline_df: DataFrame,
    predictions_df: DataFrame,
    trigger_interval: str | None = None,
    state_tasks: int = STATE_PARTITIONS,
) -> StreamingQuery:
    """Maintain the daily PSI and alert for each input and the score. The baseline must not change between runs.

    The stream counts rows per day and bin, and each micro-batch recomputes PSI only for the affected days. State
    grows with the number of days and distinct categories. `state_tasks` fixes its partition count on the first run.
    """
    bins = Bins.of(
        compute_exact_edges(baseline_df, MONITORED_NUMERIC_COLUMNS),
        MONITORED_NUMERIC_COLUMNS,
    )
    baseline_counts_df = materialize(
        compute_bin_counts(baseline_df, [], bins, CATEGORICAL_INPUTS)
    )
    dated_df = predictions_df.withColumn("event_date", calendar_date("event_ts"))
    counts_df = compute_bin_counts(dated_df, ["event_date"], bins, CATEGORICAL_INPUTS)
    counts_table = namespace.table(DAILY_CELLS)
    drift_table = namespace.table(DAILY_DRIFT)

    def compute_drift(daily_counts_df: DataFrame) -> DataFrame:
        return compute_psi_from_counts(
            union_baseline_and_current(baseline_counts_df, daily_counts_df),
            ["event_date"],
        ).select(
            *drift_table.spec.key,
            col("n_current").alias("n_values"),
            "psi",
            drift_alert(col("psi")).alias("alert")
        )

    def process_batch(batch_df: DataFrame) -> None:
        changed_df, stats = materialize_with_stats(
            batch_df, collect_set("event_date").alias("days")
        )
        stored_df = counts_table.read(
            {day - timedelta(days=day.weekday()) for day in stats.days}
        )
        # Counts only increase, so the larger of a bin's stored and incoming counts is the current one.
        combined_df = changed_df.unionByName(
            stored_df.where(col("event_date").isin(stats.days))
        )
        current_df = materialize(
            combined_df.groupBy(*counts_table.spec.key, "cell").agg(
                F.max("n").alias("n")
            )
        )
        run_concurrently(
            namespace.spark,
            [
                lambda: counts_table.upsert(current_df),
                lambda: drift_table.upsert(compute_drift(current_df)),
            ],
        )

    counts_table.create(like=counts_df)
    drift_table.create(like=create_local_df(namespace.spark, [], DRIFT_SCHEMA))
    return start_table_sink(
        drift_table, counts_df, process_batch, trigger_interval, state_tasks
    )


def stream_hourly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the prediction log into the hourly metrics table and return it."""
    namespace = Namespace.scratch(spark)
    start_hourly_scores(
        namespace, stream_input(spark, data_dir, "prediction_log")
    ).awaitTermination()
    return namespace.table(HOURLY_SCORES).read()


def stream_drift_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the logged batches, compare them with the baseline, and return the daily drift per feature."""
    namespace = Namespace.scratch(spark)
    logged_batches = Batches.logged(spark, data_dir)
    streamed_batches = Batches(
        stream_input(spark, data_dir, "prediction_log"), logged_batches.baseline_name
    )
    start_drift_monitor(
        namespace, logged_batches.baseline, streamed_batches.others
    ).awaitTermination()
    return namespace.table(DAILY_DRIFT).read()
