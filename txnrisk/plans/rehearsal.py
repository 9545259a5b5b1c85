"""Validate drift monitoring against injected drift and newly delivered transactions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, when

from txnrisk.columns import LABEL, MONITORED_INPUTS, SCORE, CATEGORICAL_INPUTS
from txnrisk.functions.clock import DAY, WEEK, add_micros, timestamp_literal
from txnrisk.functions.rules import drift_alert
from txnrisk.functions.statistics import round_half_even
from txnrisk.operators.features import with_features
from txnrisk.operators.split import find_time_split
from txnrisk.operators.stability import stability_index
from txnrisk.plans.datasets import filter_labelled, read_labels
from txnrisk.plans.features import build_history_features, build_merged_features
from txnrisk.plans.monitoring import round_for_comparison
from txnrisk.runtime import run_concurrently, materialize
from txnrisk.sources.inputs import read_input
from txnrisk.sources.registry import Models

# Default injected drift: amounts increase by 60% for two weeks.
AMOUNT_SHIFT = 0.6
SHIFT_DAYS = 14


def drift_injection_check(
    spark: SparkSession,
    data_dir: str,
    shift: float = AMOUNT_SHIFT,
    days: int = SHIFT_DAYS,
) -> DataFrame:
    """Increase recent amounts in two scenarios (fraud only, all rows), rescore, and report PSI and drift alerts."""
    transactions = read_input(spark, data_dir, "card_transactions")
    max_event_ts = transactions.agg(F.max("event_ts")).first()[0]

    def is_within_last(duration_micros: int) -> Column:
        return col("event_ts") > add_micros(
            timestamp_literal(max_event_ts), -duration_micros
        )

    scenario = col("scenario")
    is_recent = is_within_last(days * DAY)
    should_shift = is_recent & (
        (scenario == "all_rows") | ((scenario == "fraud_only") & (col(LABEL) == 1))
    )
    scenario_transactions = (
        transactions.where(is_within_last(days * DAY + WEEK))
        .withColumn("scenario", explode(lit(["original", "fraud_only", "all_rows"])))
        .withColumn(
            "amount",
            when(
                should_shift, round_half_even(col("amount") * (1 + shift), 2)
            ).otherwise(col("amount")),
        )
    )
    features = with_features(scenario_transactions, within=["scenario"]).where(
        is_recent
    )
    scored = features.withColumn(
        SCORE, Models.of_inputs(spark, data_dir).champion().probability()
    )
    monitored_cols = ["amount", "amount_zscore", "amount_sum_24h", SCORE]
    samples = materialize(
        round_for_comparison(scored.select("scenario", *monitored_cols))
    )
    is_original = scenario == "original"
    psi = stability_index(
        samples.where(is_original),
        samples.where(~is_original),
        monitored_cols,
        by=["scenario"],
    )
    return psi.select(
        "scenario", "feature", "psi", drift_alert(col("psi")).alias("alert")
    )


def training_serving_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-feature drift (PSI) between the training set and the pending deliveries."""

    def prepare_sample(df: DataFrame) -> DataFrame:
        return materialize(
            round_for_comparison(df.select(*MONITORED_INPUTS, *CATEGORICAL_INPUTS))
        )

    def build_training_sample() -> DataFrame:
        is_train = find_time_split(read_labels(spark, data_dir)).is_train
        return prepare_sample(
            filter_labelled(build_history_features(spark, data_dir)).where(is_train)
        )

    training_sample, serving_sample = run_concurrently(
        spark,
        [
            build_training_sample,
            lambda: prepare_sample(
                build_merged_features(spark, data_dir).where("delivered")
            ),
        ],
    )
    psi = stability_index(
        training_sample, serving_sample, MONITORED_INPUTS, CATEGORICAL_INPUTS
    )
    return psi.withColumn("alert", drift_alert(col("psi")))
