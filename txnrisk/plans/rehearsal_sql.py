"""DuckDB SQL reference queries for the deterministic results of `rehearsal`."""

from txnrisk.columns import MONITORED_INPUTS, SCORE, CATEGORICAL_INPUTS
from txnrisk.plans.shared_sql import (
    DRIFT_ALERT,
    HISTORY,
    MERGED,
    with_features,
    psi,
    with_alias_scores,
    round_for_comparison,
    split,
)

_IS_RECENT = (
    "event_ts > (SELECT max(event_ts) FROM card_transactions) - INTERVAL 14 DAYS"
)

_SHIFTED_HISTORIES = f"""(
    SELECT * REPLACE (
        CASE WHEN {_IS_RECENT} AND (history = 'all_rows' OR history = 'fraud_only' AND is_fraud = 1)
             THEN round(amount * 1.6, 2) ELSE amount END AS amount)
    FROM (SELECT *, unnest(['original', 'fraud_only', 'all_rows']) AS history FROM {HISTORY}))"""

_RECENT_FEATURES = f"(SELECT * FROM {with_features(_SHIFTED_HISTORIES, 'customer_id, history')} WHERE {_IS_RECENT})"

_SCENARIOS = f"""(
    SELECT *, history = 'original' AS is_baseline,
        unnest(CASE history WHEN 'original' THEN ['fraud_only', 'all_rows'] ELSE [history] END) AS scenario
    FROM {round_for_comparison(with_alias_scores("champion", _RECENT_FEATURES))})"""

INJECTED_DRIFT = f"""
    SELECT scenario, feature, psi, {DRIFT_ALERT}
    FROM {psi(_SCENARIOS, "scenario", ["amount", "amount_zscore", "amount_sum_24h", SCORE])}"""

_TRAIN_SERVING_SAMPLES = f"""(
    SELECT *, true AS is_baseline, 1 AS pair FROM {split(with_features(HISTORY))} WHERE split = 'train'
    UNION ALL BY NAME
    SELECT *, false AS is_baseline, 1 AS pair
    FROM {with_features(MERGED)} SEMI JOIN txn_arrivals USING (transaction_id))"""

SERVING_DRIFT = f"""
    SELECT feature, n_baseline, n_current, psi, {DRIFT_ALERT}
    FROM {psi(round_for_comparison(_TRAIN_SERVING_SAMPLES, with_score=False), "pair", MONITORED_INPUTS, CATEGORICAL_INPUTS)}"""
