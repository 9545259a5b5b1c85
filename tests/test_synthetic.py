"""Tests that synthetic transactions follow the intended distributions and do not depend on partitioning."""

from dataclasses import replace
from datetime import timedelta

import numpy as np
import pytest

from tests.synthetic import TrafficConfig, generate_transactions, fill_profile_defaults
from txnrisk.runtime import create_local_df
from txnrisk.sources.inputs import SCHEMAS

TRAFFIC_CONFIG = TrafficConfig(fraud_rate=0.1)


@pytest.fixture(scope="module")
def invent(spark):
    weights = [
        {"merchant_category": "safe", "risk_weight": 1.0},
        {"merchant_category": "risky", "risk_weight": 3.0},
    ]
    category_risk_df = create_local_df(spark, weights, SCHEMAS["category_risk"])

    def generate(config, partitions=4):
        customers_df = spark.range(0, 300, 1, partitions)
        profiles_df = customers_df.selectExpr(
            "id AS customer_id", "50D AS avg_amount", "12L AS active_hour"
        )
        return (
            generate_transactions(profiles_df, category_risk_df, config)
            .toArrow()
            .sort_by("transaction_id")
            .to_pandas()
        )

    return generate


def test_legitimate_and_fraudulent_transaction_distributions(invent):
    txns = invent(TRAFFIC_CONFIG)
    assert len(txns) == txns.transaction_id.nunique() == 300 * 60 * 3
    assert (
        TRAFFIC_CONFIG.start <= txns.event_ts.min()
        and txns.event_ts.max() < TRAFFIC_CONFIG.start + timedelta(days=60)
    )
    assert txns.is_fraud.mean() == pytest.approx(0.1, rel=0.05)

    legit = txns[txns.is_fraud == 0]
    fraud = txns[txns.is_fraud == 1]
    assert (
        legit.amount.min(),
        legit.amount.mean(),
        legit.amount.std(),
    ) == pytest.approx((1, 50, 20), rel=0.02)
    assert (
        legit.event_ts.dt.hour.mean(),
        legit.event_ts.dt.hour.std(),
    ) == pytest.approx((11.5, 2.5), rel=0.02)
    assert (legit.channel == "online").mean() == pytest.approx(0.3, abs=0.01)
    assert (legit.merchant_category == "risky").mean() == pytest.approx(0.75, abs=0.01)
    assert (fraud.merchant_category == "risky").mean() == pytest.approx(0.9, abs=0.02)
    assert (fraud.amount.min(), fraud.amount.max()) == pytest.approx(
        (150, 600), rel=0.01
    )
    assert (set(fraud.event_ts.dt.hour), set(fraud.channel)) == (
        {1, 2, 3, 4},
        {"online"},
    )


def test_output_depends_on_seed_but_not_partitioning(invent):
    short_config = replace(TRAFFIC_CONFIG, days=3)
    assert invent(short_config, partitions=1).equals(invent(short_config, partitions=7))
    assert not invent(short_config).amount.equals(
        invent(replace(short_config, seed=1)).amount
    )


def test_drift_shifts_category_distribution_and_scales_only_fraud_amounts(invent):
    baseline = invent(TRAFFIC_CONFIG)
    drifted = invent(replace(TRAFFIC_CONFIG, drift=0.6))
    assert np.allclose(
        drifted.amount, baseline.amount * np.where(baseline.is_fraud, 1.6, 1), atol=0.02
    )
    assert 0 < (drifted.merchant_category != baseline.merchant_category).mean() < 0.2


def test_profile_defaults_follow_expected_distributions(spark):
    null_profiles_df = spark.range(20_000).selectExpr(
        "id AS customer_id", "double(NULL) avg_amount", "bigint(NULL) active_hour"
    )
    profiles = fill_profile_defaults(null_profiles_df).toArrow().to_pandas()
    assert (
        np.log(profiles.avg_amount).mean(),
        np.log(profiles.avg_amount).std(),
    ) == pytest.approx((3.2, 0.6), rel=0.02)
    assert set(profiles.active_hour) == set(range(7, 22))
