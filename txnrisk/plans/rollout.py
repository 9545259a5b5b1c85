"""Roll out a promoted challenger while the predictions and metrics tables stay readable by dashboards."""

from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    avg,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    lit,
    size,
    when,
)

from txnrisk.columns import SCORE
from txnrisk.functions.rules import NO_ALERT
from txnrisk.plans.comparison import build_holdout_features
from txnrisk.plans.monitoring import (
    QUALITY_METRIC,
    MonitorResult,
    run_monitor,
    round_for_comparison,
    read_alerts,
)
from txnrisk.plans.promotion import GateDecision, judge_registered_challenger, promote
from txnrisk.plans.scoring import ScoringResult, store_predictions
from txnrisk.sources.inputs import read_input
from txnrisk.sources.layout import PRE_ROLLOUT_SUMMARY, METRICS, PREDICTIONS
from txnrisk.sources.registry import Registry
from txnrisk.sources.tables import Namespace


@dataclass(frozen=True)
class RolloutResult(GateDecision):
    """The gate decision, the model version behind the previous predictions, and whether alerts fire after rollout."""

    version_before: int
    retrain_needed: bool


def summarize_batches(predictions: DataFrame, metrics: DataFrame) -> DataFrame:
    """Return `n_rows`, the mean score `avg_p`, `prediction_psi`, `pr_auc` and the firing `alerts` for each batch."""
    metric = col("metric")
    metric_summary = metrics.groupBy("batch").agg(
        *(
            F.max(when(metric == name, col("value"))).alias(name)
            for name in ("prediction_psi", QUALITY_METRIC)
        ),
        collect_set(
            when(col("alert") != NO_ALERT, concat_ws(" ", metric, "feature"))
        ).alias("alerts"),
    )
    batch_stats = predictions.groupBy("batch").agg(
        count("*").alias("n_rows"), avg(SCORE).alias("avg_p")
    )
    return batch_stats.join(metric_summary, "batch", "left").withColumn(
        "alerts", coalesce("alerts", array())
    )


def roll_out(
    namespace: Namespace, transactions: DataFrame, run_id: str
) -> RolloutResult:
    """Evaluate the registered challenger and, if it passes, promote it and overwrite the live predictions and metrics.

    The decision is checkpointed before any changes, so rerunning with the same `run_id` resumes an interrupted rollout,
    even after the champion alias has been updated. The tables are also overwritten if another job has updated the
    alias since they were scored. Otherwise, a rejection leaves them unchanged.
    """
    run_once = partial(namespace.once, run_id)
    predictions, metrics, summary_table = map(
        namespace.table, (PREDICTIONS, METRICS, PRE_ROLLOUT_SUMMARY)
    )
    decision = run_once(
        "gate",
        lambda: judge_registered_challenger(
            namespace, build_holdout_features(transactions)[0]
        ),
        GateDecision,
    )

    def save_pre_rollout_summary() -> None:
        live_version = predictions.current().properties.get(
            "model_version", decision.champion_version
        )
        summary_table.replace(
            summarize_batches(predictions.read(), metrics.read()),
            model_version=live_version,
        )

    run_once("figures-before", save_pre_rollout_summary)
    run_once("alias", lambda: promote(namespace, decision))
    version_before = summary_table.current().properties["model_version"]
    if decision.champion_after != version_before:
        _score_and_monitor(namespace, transactions, run_id, with_version=True)
    retrain_needed = not read_alerts(namespace).isEmpty()
    return RolloutResult(
        **asdict(decision), version_before=version_before, retrain_needed=retrain_needed
    )


def _score_and_monitor(
    namespace: Namespace, transactions: DataFrame, run_id: str, with_version: bool
) -> None:
    """Score the transactions and run the monitor. Rescore the baseline too: scores are not comparable across models."""
    namespace.once(
        run_id,
        "score",
        lambda: store_predictions(namespace, transactions, with_version),
        ScoringResult,
    )
    predictions = round_for_comparison(namespace.table(PREDICTIONS).read())
    namespace.once(
        run_id,
        "monitor",
        lambda: run_monitor(namespace, predictions, keep_baseline=False),
        MonitorResult,
    )


def champion_rollout(
    spark: SparkSession, data_dir: str, namespace: str | None = None
) -> DataFrame:
    """Publish the champion's predictions and metrics, roll out the challenger, and return the changes per batch.

    `namespace` names a catalog database in which an interrupted run is resumed. By default, a new one is created.
    """
    target = Namespace.named_or_fresh(spark, namespace)
    transactions = read_input(spark, data_dir, "card_transactions")
    Registry(target).import_from(data_dir)
    _score_and_monitor(target, transactions, "before-rollout", with_version=False)
    result = roll_out(target, transactions, "rollout")

    after = summarize_batches(
        *(spark.table(target.table(spec).sql_name) for spec in (PREDICTIONS, METRICS))
    )
    before = (
        target.table(PRE_ROLLOUT_SUMMARY)
        .read()
        .selectExpr("batch", "avg_p AS avg_p_before", "alerts AS old_alerts")
    )
    alert_changes = {
        "n_alerts_kept": array_intersect("old_alerts", "alerts"),
        "n_alerts_cleared": array_except("old_alerts", "alerts"),
        "n_alerts_raised": array_except("alerts", "old_alerts"),
    }
    return after.join(before, "batch").select(
        "batch",
        lit(result.version_before).cast("long").alias("version_before"),
        lit(result.champion_after).cast("long").alias("version_after"),
        "n_rows",
        "avg_p_before",
        col("avg_p").alias("avg_p_after"),
        "prediction_psi",
        QUALITY_METRIC,
        *(
            size(alerts).cast("long").alias(name)
            for name, alerts in alert_changes.items()
        ),
    )
