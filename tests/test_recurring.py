"""Tests that incremental runs produce the same tables as a full rebuild from all data received so far."""

from datetime import datetime

import pytest
from tests.compare import assert_matches_sql
from txnrisk.columns import FEATURE_COLUMNS
from txnrisk.plans import scoring
from txnrisk.plans.features import store_features
from txnrisk.plans.shared_sql import (
    MERGED,
    with_weekly_batch,
    with_features,
    with_alias_scores,
    round_for_comparison,
    verdicts,
)
from txnrisk.sources.inputs import read_input
from txnrisk.sources.layout import FEATURES, PREDICTIONS, TRANSACTIONS

RUN_TIMES = [datetime(2025, 12, 29), datetime(2026, 1, 19)]
RELABELLED_SQL = f"""(SELECT merged.* REPLACE (coalesce(verdict.is_fraud, merged.is_fraud) AS is_fraud)
    FROM {MERGED} merged LEFT JOIN {verdicts()} verdict USING (transaction_id))"""
REBUILT_SQL = with_alias_scores(
    "champion", with_weekly_batch(with_features(RELABELLED_SQL))
)


def test_rerun_recovers_from_failure_between_prediction_and_feature_writes(
    spark, awkward_dir, stopping_before
):
    namespace = scoring.create_scored_namespace(spark, awkward_dir)
    store_features(namespace, namespace.table(TRANSACTIONS).read())
    deliveries_df = read_input(spark, awkward_dir, "txn_arrivals")
    with stopping_before(FEATURES.name):
        scoring.rescore_stale(namespace, deliveries_df, and_features=True)
    scoring.rescore_stale(namespace, deliveries_df, and_features=True)
    expected_sql = f"SELECT {', '.join(FEATURE_COLUMNS)} FROM {with_features(MERGED)}"
    assert_matches_sql(namespace.table(FEATURES).read(), expected_sql, awkward_dir)
