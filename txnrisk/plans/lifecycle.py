"""End-to-end pipelines, from raw transactions to the retraining decision.

Stages share state only through stored tables and the champion alias. Each completed stage is checkpointed under
the run id, so restarting with the same id resumes the run where it stopped.
"""

from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit, when, zeroifnull

from txnrisk.columns import LABEL, SCORE
from txnrisk.functions.rules import DRIFT
from txnrisk.operators.boosting import BoostingParams
from txnrisk.plans.datasets import SplitExamples, joined_examples, looked_up_examples
from txnrisk.plans.features import store_features
from txnrisk.plans.monitoring import (
    QUALITY_METRIC,
    MonitorResult,
    run_monitor,
    round_for_comparison,
    read_metrics,
)
from txnrisk.plans.promotion import DECISION_SCHEMA, GateDecision, gate_new_challenger
from txnrisk.plans.scoring import (
    ScoringResult,
    create_registry_namespace,
    store_predictions,
)
from txnrisk.plans.training import FULL_SIZE, TrainingResult, train_version
from txnrisk.plans.transactions import LoadResult, store_transactions
from txnrisk.runtime import create_local_df
from txnrisk.sources.inputs import read_input
from txnrisk.sources.layout import PREDICTIONS, TRANSACTIONS
from txnrisk.sources.registry import Registry
from txnrisk.sources.tables import Namespace


def run_scheduled_scoring(
    namespace: Namespace, transactions: DataFrame, run_id: str, published: bool = False
) -> MonitorResult:
    """Score transactions with the champion model via `store_predictions`, then monitor the stored predictions."""
    score = partial(store_predictions, namespace, transactions, published=published)
    namespace.once(run_id, "score", score, ScoringResult)
    predictions = round_for_comparison(namespace.table(PREDICTIONS).read())
    return namespace.once(
        run_id, "monitor", lambda: run_monitor(namespace, predictions), MonitorResult
    )


def deploy(
    namespace: Namespace,
    transactions: DataFrame,
    run_id: str,
    params: BoostingParams = FULL_SIZE,
) -> MonitorResult:
    """Deploy into an empty namespace: load, build features, train, register, score and monitor."""
    namespace.once(
        run_id, "load", lambda: store_transactions(namespace, transactions), LoadResult
    )
    stored_df = namespace.table(TRANSACTIONS).read()
    namespace.once(run_id, "features", lambda: store_features(namespace, stored_df))

    def train() -> TrainingResult:
        return train_version(
            namespace,
            SplitExamples.of(looked_up_examples(namespace, stored_df)),
            run_id,
            params,
        )

    namespace.once(run_id, "train", train, TrainingResult)
    return run_scheduled_scoring(namespace, stored_df, run_id, published=True)


def retrain_if_needed(
    namespace: Namespace,
    predictions: DataFrame,
    transactions: DataFrame,
    run_id: str,
    params: BoostingParams = FULL_SIZE,
) -> tuple[MonitorResult, GateDecision]:
    """Monitor predictions. If an alert fires, rebuild features, train a challenger and run the promotion gate."""
    report = namespace.once(
        run_id, "monitor", lambda: run_monitor(namespace, predictions), MonitorResult
    )
    if not report.retrain_needed:
        return report, GateDecision.unopposed(
            Registry(namespace).models().champion_version
        )
    namespace.once(run_id, "features", lambda: store_features(namespace, transactions))

    def run_promotion_gate() -> GateDecision:
        examples = SplitExamples.of(joined_examples(namespace, transactions))
        return gate_new_challenger(namespace, examples, f"{run_id}-challenger", params)

    return report, namespace.once(run_id, "gate", run_promotion_gate, GateDecision)


def score_and_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run scheduled champion scoring over the history in weekly batches, and return the monitoring metrics."""
    namespace = create_registry_namespace(spark, data_dir)
    run_scheduled_scoring(
        namespace, read_input(spark, data_dir, "card_transactions"), "scheduled"
    )
    return read_metrics(namespace)


def retrain_on_alert(
    spark: SparkSession, data_dir: str, params: BoostingParams = FULL_SIZE
) -> DataFrame:
    """Retrain if the prediction log triggers an alert, and return the alert count and gate decision as one row."""
    report, decision = retrain_if_needed(
        create_registry_namespace(spark, data_dir),
        read_input(spark, data_dir, "prediction_log"),
        read_input(spark, data_dir, "card_transactions"),
        "on-alert",
        params,
    )
    row = {
        "n_alerts": report.n_alerts,
        "retrain_needed": report.retrain_needed,
        **asdict(decision),
    }
    schema = f"n_alerts bigint, retrain_needed boolean, champion_version bigint, {DECISION_SCHEMA}"
    return create_local_df(spark, [row], schema)


def full_lifecycle_run(
    spark: SparkSession,
    data_dir: str,
    namespace: Namespace | None = None,
    params: BoostingParams = FULL_SIZE,
) -> DataFrame:
    """Deploy into a namespace (a scratch one by default) and return a weekly summary of the stored tables."""
    namespace = namespace or Namespace.scratch(spark)
    report = deploy(
        namespace,
        read_input(spark, data_dir, "card_transactions"),
        "first-deployment",
        params,
    )

    weekly_stats = (
        namespace.table(PREDICTIONS)
        .read()
        .groupBy("batch")
        .agg(
            lit(Registry(namespace).models().champion_version)
            .cast("long")
            .alias("model_version"),
            count("*").alias("n_rows"),
            count_if(col(LABEL) == 1).alias("n_fraud"),
            avg(SCORE).alias("avg_probability"),
        )
    )
    metric = col("metric")
    weekly_metrics = (
        read_metrics(namespace)
        .groupBy("batch")
        .agg(
            count_if((metric == "feature_psi") & (col("alert") == DRIFT)).alias(
                "n_feature_alerts"
            ),
            F.max(when(metric == "prediction_psi", col("value"))).alias(
                "prediction_psi"
            ),
            F.max(when(metric == QUALITY_METRIC, col("value"))).alias("pr_auc"),
        )
    )
    baseline_pr_auc = when(
        col("batch") == lit(report.baseline), lit(report.baseline_pr_auc)
    )
    return weekly_stats.join(weekly_metrics, "batch", "left").select(
        "batch",
        "model_version",
        "n_rows",
        "n_fraud",
        zeroifnull("n_feature_alerts").alias("n_feature_alerts"),
        "avg_probability",
        "prediction_psi",
        baseline_pr_auc.otherwise(col("pr_auc")).alias("pr_auc"),
    )
