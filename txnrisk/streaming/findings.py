"""Streaming jobs that join fraud labels to predictions and evaluate each batch as its labels arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, inline, struct
from pyspark.sql.streaming import StreamingQuery

from txnrisk.columns import LABEL, SCORE
from txnrisk.operators.revisions import LABEL_ORDER, filter_conclusive_labels
from txnrisk.plans.monitoring import quality_by_batch, with_quality_alert
from txnrisk.runtime import create_local_df, materialize, materialize_with_stats
from txnrisk.sources.inputs import read_input, stream_input
from txnrisk.sources.layout import LABELLED_PREDICTIONS, LIVE_QUALITY, SCORE_COUNTS
from txnrisk.sources.tables import Namespace
from txnrisk.streaming.runner import start_table_sink, start_table_sink_with_batch_id
from txnrisk.streaming.score_counts import (
    COUNT_SCHEMA,
    ScoreChangeFeed,
    compute_count_deltas,
    netted,
)

KEY = ["transaction_id"]
QUALITY_SCHEMA = """batch string, n_labelled bigint, n_fraud bigint, pr_auc double, baseline_pr_auc double,
    alert string"""


def start_label_join(
    namespace: Namespace,
    predictions_df: DataFrame,
    labels_df: DataFrame,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain a table of predictions with their latest conclusive label, regardless of arrival order or delay.

    A stream-stream join cannot retract a revised label, so both sides are aggregated by transaction instead. The
    state holds the label and the prediction from each batch, and emits both whenever either changes. A first label
    only adds rows, and a revised label rewrites only the directory that contained the old one.
    """
    prediction_col = struct("batch", "event_ts", SCORE).alias("prediction")
    label_col = struct(*LABEL_ORDER, LABEL, "label_source").alias("finding")
    labelled_df = (
        predictions_df.select(*KEY, prediction_col)
        .unionByName(
            filter_conclusive_labels(labels_df).select(*KEY, label_col),
            allowMissingColumns=True,
        )
        .groupBy(*KEY)
        .agg(
            collect_set("prediction").alias("predictions"),
            F.max("finding").alias("verdict"),
        )
        .where(col("verdict").isNotNull())
        .select(
            *KEY,
            inline("predictions"),
            f"verdict.{LABEL}",
            "verdict.labeled_at",
            "verdict.label_source",
        )
    )
    table = namespace.table(LABELLED_PREDICTIONS)
    table.create(like=labelled_df)
    return start_table_sink(
        table,
        labelled_df,
        lambda batch_df: table.upsert(materialize(batch_df)),
        trigger_interval,
    )


def start_quality_monitor(
    namespace: Namespace,
    predictions_df: DataFrame,
    labels_df: DataFrame,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain each batch's average precision and alert, labelling stored predictions only from conclusive labels.

    Average precision needs only the fraud and non-fraud counts per score. Each micro-batch adds its signed deltas
    to those counts and recomputes the metric for the affected batches, without reading any predictions.
    """
    counts_table = namespace.table(SCORE_COUNTS)
    quality_table = namespace.table(LIVE_QUALITY)
    counts_table.create(
        like=create_local_df(namespace.spark, [], COUNT_SCHEMA), step=-1
    )
    quality_table.create(like=create_local_df(namespace.spark, [], QUALITY_SCHEMA))
    score_feed = ScoreChangeFeed(namespace.spark, f"{quality_table.folder.path}_scores")
    baseline_name = score_feed.catch_up(predictions_df)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        deltas_df, stats = materialize_with_stats(
            netted(batch_df), collect_set("batch").alias("batches")
        )
        if batch_id > counts_table.current().properties["step"]:
            counts_table.append(deltas_df, condense=netted, step=batch_id)
        metrics_df = quality_by_batch(counts_table.read(stats.batches), weight="copies")
        unchanged_df = (
            quality_table.read()
            .where(~col("batch").isin(stats.batches))
            .select(*metrics_df.columns)
        )
        quality_table.replace(
            with_quality_alert(metrics_df.union(unchanged_df), baseline_name)
        )

    return start_table_sink_with_batch_id(
        counts_table,
        compute_count_deltas(score_feed.stream(), labels_df),
        process_batch,
        trigger_interval,
    )


def stream_label_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the prediction log stream with the label stream and return the labelled predictions."""
    namespace = Namespace.scratch(spark)
    predictions_df = stream_input(spark, data_dir, "prediction_log")
    start_label_join(
        namespace, predictions_df, stream_input(spark, data_dir, "label_arrivals")
    ).awaitTermination()
    return namespace.table(LABELLED_PREDICTIONS).read()


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the stored prediction log against the label stream and return each batch's metrics and alert."""
    namespace = Namespace.scratch(spark)
    labels_df = stream_input(spark, data_dir, "label_arrivals")
    start_quality_monitor(
        namespace, read_input(spark, data_dir, "prediction_log"), labels_df
    ).awaitTermination()
    return namespace.table(LIVE_QUALITY).read()
