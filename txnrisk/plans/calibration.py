"""Calibrate the champion model's scores, which are inflated by class weighting, into fraud probabilities."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from txnrisk.columns import SCORE
from txnrisk.operators.isotonic import fit_isotonic_knots, with_calibrated_probability
from txnrisk.plans.comparison import build_holdout_features
from txnrisk.plans.features import build_history_features
from txnrisk.plans.scoring import create_registry_namespace
from txnrisk.sources.inputs import read_input
from txnrisk.sources.layout import CALIBRATIONS
from txnrisk.sources.registry import Registry
from txnrisk.sources.tables import Namespace


def calibrate_champion(namespace: Namespace, transactions: DataFrame) -> int:
    """Fit the champion's calibration on the holdout set, overwrite its previous one and return the model version.

    Trees and aliases are not modified, so raw scores and their thresholds remain valid.
    """
    models = Registry(namespace).models()
    table = namespace.table(CALIBRATIONS)
    holdout_df, _ = build_holdout_features(transactions)
    knots_df = fit_isotonic_knots(
        holdout_df.withColumn(SCORE, models.champion().probability())
    )
    knots_df = knots_df.select(
        lit(models.champion_version).cast("long").alias("model_version"), "*"
    )
    table.create(like=knots_df)
    table.replace_where(col("model_version") == models.champion_version, knots_df)
    return models.champion_version


def with_stored_calibration(
    namespace: Namespace, scored_df: DataFrame, version: int
) -> DataFrame:
    """Add `calibrated_probability` to a model version's scores. It is null if the version has no stored calibration."""
    return with_calibrated_probability(
        scored_df,
        namespace.table(CALIBRATIONS).read().where(col("model_version") == version),
    )


def recalibrate_champion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's champion score and its probability from isotonic regression on the holdout set."""
    namespace = create_registry_namespace(spark, data_dir)
    version = calibrate_champion(
        namespace, read_input(spark, data_dir, "card_transactions")
    )
    scored_df = build_history_features(spark, data_dir).select(
        "transaction_id",
        lit(version).cast("long").alias("model_version"),
        Registry(namespace).models().ensemble(version).probability().alias(SCORE),
    )
    return with_stored_calibration(namespace, scored_df, version)
