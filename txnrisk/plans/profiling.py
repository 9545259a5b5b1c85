"""Data profiling reports that check the transaction table against the assumptions of the feature and training jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, try_divide

from txnrisk.columns import LABEL, CATEGORICAL_INPUTS
from txnrisk.functions.clock import calendar_date, timestamp_literal
from txnrisk.functions.statistics import count_true
from txnrisk.runtime import broadcast_if_small, materialize
from txnrisk.sources.inputs import read_input, read_transactions

PREVIEW_ROWS = 5
PREVIEW_GROUPS = 1_024
KNOWN_CHANNELS = ("in_person", "online")


def table_preview(
    spark: SparkSession, data_dir: str, n_rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the earliest `n_rows` transactions as a deterministic preview of a newly loaded table.

    Transaction ids are hashed into buckets. Each bucket's minimum timestamp belongs to a different transaction, so the
    n-th smallest is an upper bound on the preview's timestamps. Only rows up to that bound need to be deduplicated.
    """
    transactions = read_input(spark, data_dir, "card_transactions")
    buckets = transactions.groupBy(F.hash("transaction_id") % PREVIEW_GROUPS).agg(
        F.min("event_ts").alias("first")
    )
    earliest = buckets.orderBy("first").take(n_rows)
    if earliest and len(earliest) == n_rows:
        transactions = transactions.where(
            col("event_ts") <= timestamp_literal(earliest[-1].first)
        )
    return transactions.distinct().orderBy("event_ts", "transaction_id").limit(n_rows)


def label_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts and the fraud rate per merchant category and channel, including null groups."""
    return (
        read_transactions(spark, data_dir, *CATEGORICAL_INPUTS, LABEL)
        .groupBy(*CATEGORICAL_INPUTS)
        .agg(
            count("*").alias("n_rows"),
            count(LABEL).alias("n_labelled"),
            count_if(col(LABEL) == 1).alias("n_fraud"),
        )
        .withColumn("fraud_rate", try_divide("n_fraud", "n_labelled"))
    )


def transaction_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of transactions, duplicates, violations of each data quality check, and valid rows."""
    known_categories = read_input(spark, data_dir, "category_risk").selectExpr(
        "merchant_category", "true AS is_listed"
    )
    violations = {
        "n_null_customer": col("customer_id").isNull(),
        "n_null_amount": col("amount").isNull(),
        "n_unlabelled": col(LABEL).isNull(),
        "n_non_positive": coalesce(col("amount") <= 0, lit(False)),
        "n_unknown_category": col("is_listed").isNull(),
        "n_unknown_channel": coalesce(~col("channel").isin(*KNOWN_CHANNELS), lit(True)),
    }
    return (
        read_input(spark, data_dir, "card_transactions")
        .join(broadcast_if_small(known_categories), "merchant_category", "left")
        .withColumns({"event_date": calendar_date("event_ts"), **violations})
        .groupBy("transaction_id", "event_date", *violations)
        .agg((count("*") - 1).alias("extra_copies"))
        .groupBy("event_date")
        .agg(
            count("*").alias("n_rows"),
            F.sum("extra_copies").alias("n_repeats"),
            *(count_if(name).alias(name) for name in violations),
            count_if(count_true(map(col, violations)) == 0).alias("n_valid"),
        )
    )


def with_risk_shares(risks: DataFrame) -> DataFrame:
    """Add `risk_share` and `squared_share`: each category's `risk_weight` and its square, normalised to sum to 1."""
    weights = {
        "risk_share": col("risk_weight"),
        "squared_share": F.pow("risk_weight", 2),
    }
    return risks.withColumns(
        {
            name: weight / risks.select(F.sum(weight)).scalar()
            for name, weight in weights.items()
        }
    )


def category_risk_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each known category's normalised prior risk and its observed share of non-fraud and fraud rows."""
    label_counts = (
        read_transactions(spark, data_dir, "merchant_category", LABEL)
        .groupBy("merchant_category")
        .agg(
            count_if(col(LABEL) == 0).alias("n_clean"),
            count_if(col(LABEL) == 1).alias("n_fraud"),
        )
    )
    risks = with_risk_shares(read_input(spark, data_dir, "category_risk")).drop(
        "risk_weight"
    )
    category_stats = materialize(
        risks.join(label_counts, "merchant_category", "left").fillna(
            0, ["n_clean", "n_fraud"]
        )
    )
    return category_stats.withColumns(
        {
            f"{label}_share": try_divide(
                f"n_{label}", category_stats.select(F.sum(f"n_{label}")).scalar()
            )
            for label in ("clean", "fraud")
        }
    )
