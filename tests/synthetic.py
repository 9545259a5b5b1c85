"""Generate any volume of synthetic labelled transactions for tests, given a table of customers with small ids.

Every random value is a hash of a seed, the row key and a tag. Unlike `rand`, this is deterministic across
partitionings and task retries.
"""

import math
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    cos,
    exp,
    explode,
    floor,
    lit,
    ln,
    pmod,
    sequence,
    shiftrightunsigned,
    sqrt,
    when,
    xxhash64,
)

from txnrisk.functions.clock import (
    DAY,
    SECOND,
    add_micros,
    timestamp_literal,
    with_hour,
)
from txnrisk.functions.statistics import clamp_min, clamp, round_half_even
from txnrisk.plans.profiling import with_risk_shares
from txnrisk.runtime import collect_small, shuffle_partitions

# A customer's average spend is log-normal, and their active hour is uniform over this range.
SPEND_LOG_MEAN, SPEND_LOG_DEVIATION = 3.2, 0.6
USUAL_HOURS = (7, 21)

# Legitimate transactions are normally distributed around the customer's average spend and active hour.
LEGIT_AMOUNT_SPREAD = 0.4
LEGIT_MIN_AMOUNT = 1.0
LEGIT_HOUR_DEVIATION = 2.5
LEGIT_ONLINE_SHARE = 0.3

# Fraudulent transactions are online, occur at night, and are a multiple of the customer's average spend.
FRAUD_AMOUNT_FACTORS = (3.0, 12.0)
FRAUD_HOURS = (1, 4)

MAX_CATEGORIES = 1_000


@dataclass(frozen=True)
class TrafficConfig:
    """Generator settings. `drift` shifts the category distribution and scales fraud amounts by `1 + drift`."""

    start: datetime = datetime(2025, 1, 1)
    days: int = 60
    per_customer_and_day: int = 3
    fraud_rate: float = 0.002
    drift: float = 0.0
    seed: int = 42


@dataclass(frozen=True)
class KeyedRandom:
    """Deterministic random values for each value of a key column. Different tags give independent samples."""

    seed: int
    key: str

    def uniform(self, tag: str, low: float = 0.0, high: float = 1.0) -> Column:
        """Return a uniform random value strictly between `low` and `high`."""
        bits = shiftrightunsigned(xxhash64(lit(self.seed), self.key, lit(tag)), 12)
        return low + (high - low) * ((bits + 0.5) / 2.0**52)

    def whole(self, tag: str, low: int, high: int) -> Column:
        """Return a random integer from `low` to `high`, inclusive."""
        return low + pmod(
            xxhash64(lit(self.seed), self.key, lit(tag)), lit(high - low + 1)
        )

    def normal(self, tag: str) -> Column:
        """Return a standard normal sample using the Box-Muller transform."""
        radius = sqrt(-2 * ln(self.uniform(f"{tag} radius")))
        return radius * cos(self.uniform(f"{tag} angle", 0.0, 2 * math.pi))


def fill_profile_defaults(
    profiles_df: DataFrame, seed: int = TrafficConfig.seed
) -> DataFrame:
    """Fill null `avg_amount` and `active_hour` values with random samples for each customer."""
    rng = KeyedRandom(seed, "customer_id")
    spend = round_half_even(
        exp(SPEND_LOG_MEAN + SPEND_LOG_DEVIATION * rng.normal("spend")), 2
    )
    return profiles_df.withColumns(
        {
            "avg_amount": coalesce("avg_amount", spend),
            "active_hour": coalesce(
                "active_hour", rng.whole("usual hour", *USUAL_HOURS)
            ),
        }
    )


def generate_transactions(
    profiles_df: DataFrame, risks_df: DataFrame, config: TrafficConfig
) -> DataFrame:
    """Generate transactions for the customers in `profiles_df` across the categories in `risks_df`.

    Categories are sampled in proportion to their risk for legitimate transactions, and to squared risk for fraud.
    """
    rows_per_customer = config.days * config.per_customer_and_day
    # Repartition first, since each customer explodes into many rows.
    customers_df = profiles_df.repartition(
        shuffle_partitions(profiles_df.sparkSession), "customer_id"
    )
    df = (
        fill_profile_defaults(customers_df, config.seed)
        .withColumn("nth", explode(sequence(lit(0), lit(rows_per_customer - 1))))
        .withColumn(
            "transaction_id", col("customer_id") * rows_per_customer + col("nth")
        )
    )
    rng = KeyedRandom(config.seed, "transaction_id")
    is_fraud = col("is_fraud")
    avg_amount = col("avg_amount")
    df = df.withColumns(
        {
            "is_fraud": rng.uniform("fraud") < config.fraud_rate,
            "pick": rng.uniform("shop"),
        }
    )

    base_ts = add_micros(
        timestamp_literal(config.start),
        rng.whole("time", 0, config.days * DAY // SECOND - 1) * SECOND,
    )
    legit_hour = floor(
        clamp(col("active_hour") + LEGIT_HOUR_DEVIATION * rng.normal("hour"), 0.0, 23.0)
    )
    hour = when(is_fraud, rng.whole("fraud hour", *FRAUD_HOURS)).otherwise(legit_hour)
    legit_amount = clamp_min(
        avg_amount * (1 + LEGIT_AMOUNT_SPREAD * rng.normal("amount")), LEGIT_MIN_AMOUNT
    )
    fraud_amount = (
        avg_amount
        * rng.uniform("fraud amount", *FRAUD_AMOUNT_FACTORS)
        * (1 + config.drift)
    )
    is_online = is_fraud | (rng.uniform("channel") < LEGIT_ONLINE_SHARE)

    drift_factor = 1 + config.drift * KeyedRandom(
        config.seed, "merchant_category"
    ).uniform("tilt")
    drifted_risks_df = with_risk_shares(
        risks_df.withColumn("risk_weight", col("risk_weight") * drift_factor)
    )
    category_shares = sorted(collect_small(drifted_risks_df, MAX_CATEGORIES))
    legit_category = _weighted_choice(
        col("pick"), {row.merchant_category: row.risk_share for row in category_shares}
    )
    fraud_category = _weighted_choice(
        col("pick"),
        {row.merchant_category: row.squared_share for row in category_shares},
    )
    return df.select(
        "transaction_id",
        with_hour(base_ts, hour).alias("event_ts"),
        "customer_id",
        round_half_even(when(is_fraud, fraud_amount).otherwise(legit_amount), 2).alias(
            "amount"
        ),
        when(is_fraud, fraud_category)
        .otherwise(legit_category)
        .alias("merchant_category"),
        when(is_online, "online").otherwise("in_person").alias("channel"),
        is_fraud.cast("long"),
    )


def _weighted_choice(uniform_sample: Column, probabilities: dict[str, float]) -> Column:
    """Return the value whose cumulative probability interval in [0, 1] contains `uniform_sample`."""
    cumulative_probability, candidates = 0.0, []
    for value, probability in probabilities.items():
        cumulative_probability += probability
        candidates.append(when(uniform_sample < cumulative_probability, value))
    return coalesce(
        *candidates, lit(next(reversed(probabilities), None)).cast("string")
    )
