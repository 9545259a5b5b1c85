"""Customer profile features: publish snapshot history and join profiles to transactions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from txnrisk.functions.clock import with_hour
from txnrisk.functions.statistics import clamp_min
from txnrisk.operators.asof import asof_join
from txnrisk.operators.revisions import get_latest_per_key
from txnrisk.operators.skew import detect_hot_keys, salted_lookup_join
from txnrisk.runtime import materialize
from txnrisk.sources.feature_store import publish
from txnrisk.sources.inputs import read_input, read_transactions
from txnrisk.sources.layout import PROFILE_FEATURES, PROFILE_QUARANTINE
from txnrisk.sources.tables import Namespace

SNAPSHOT_KEY = ("customer_id", "snapshot_ts")

# Lower bound on the denominator, so a near-zero declared average spend does not inflate the amount ratio.
MIN_AVG_AMOUNT = 1.0


def publish_snapshots(namespace: Namespace, snapshots: DataFrame) -> None:
    """Publish the snapshot with the highest `snapshot_id` per customer and timestamp, and quarantine the rest.

    Quarantined rows have a `status` of 'null_key' or 'superseded'. Exact duplicates are dropped first.
    """
    max_snapshot_ids = snapshots.groupBy(*SNAPSHOT_KEY).agg(
        F.max("snapshot_id").alias("winner")
    )
    status = (
        when(col("winner").isNull(), "null_key")
        .when(col("winner") == col("snapshot_id"), "published")
        .otherwise("superseded")
    )
    joined = salted_lookup_join(
        snapshots.distinct(),
        max_snapshot_ids,
        SNAPSHOT_KEY,
        busy=detect_hot_keys(snapshots, "customer_id"),
    )
    classified = materialize(joined.select(*snapshots.columns, status.alias("status")))
    is_published = col("status") == "published"
    namespace.table(PROFILE_QUARANTINE).replace(classified.where(~is_published))
    publish(
        namespace.table(PROFILE_FEATURES),
        classified.where(is_published).drop("status"),
        time_key="snapshot_ts",
        description="Each customer's usual spend and hour, valid from the snapshot time on.",
    )


def feature_table_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the profile snapshots as a time-keyed feature table and return each snapshot with its status."""
    namespace = Namespace.scratch(spark)
    publish_snapshots(namespace, read_input(spark, data_dir, "profile_snapshots"))
    published = (
        namespace.table(PROFILE_FEATURES).read().withColumn("status", lit("published"))
    )
    return published.unionByName(namespace.table(PROFILE_QUARANTINE).read())


def asof_feature_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each transaction to the profile snapshot valid at its event time, if any."""
    snapshots = read_input(spark, data_dir, "profile_snapshots")
    customer_ids = read_input(spark, data_dir, "card_transactions").select(
        "customer_id"
    )
    return asof_join(
        read_transactions(spark, data_dir, "customer_id", "event_ts"),
        get_latest_per_key(snapshots, SNAPSHOT_KEY, ["snapshot_id"]),
        key="customer_id",
        time="event_ts",
        valid_from="snapshot_ts",
        busy=detect_hot_keys(
            customer_ids.union(snapshots.select("customer_id")), "customer_id"
        ),
    )


def profile_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each transaction to its customer profile, adding the amount ratio and the usual active time on that day."""
    enriched = salted_lookup_join(
        read_transactions(spark, data_dir, "customer_id", "event_ts", "amount"),
        read_input(spark, data_dir, "customer_profiles"),
        ["customer_id"],
        busy=detect_hot_keys(
            read_input(spark, data_dir, "card_transactions"), "customer_id"
        ),
    )
    return enriched.select(
        "transaction_id",
        "customer_id",
        "avg_amount",
        "active_hour",
        (col("amount") / clamp_min(col("avg_amount"), MIN_AVG_AMOUNT)).alias(
            "amount_ratio"
        ),
        with_hour("event_ts", "active_hour").alias("usual_ts"),
    )
