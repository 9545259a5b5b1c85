"""DuckDB SQL reference queries for `scoring`."""

from txnrisk.plans.shared_sql import (
    HISTORY,
    INPUT_LIST,
    LATEST_DELIVERIES,
    MERGED,
    WEEKLY_SCORES,
    alias_threshold,
    alias_version,
    with_weekly_batch,
    with_features,
    with_scores,
    with_alias_scores,
)

WEEKLY_PREDICTIONS = f"""
    SELECT transaction_id, customer_id, event_ts, fraud_probability, is_fraud, {INPUT_LIST}, batch
    FROM {WEEKLY_SCORES}"""

APPENDED_PREDICTIONS = f"""
    SELECT transaction_id, customer_id, event_ts, fraud_probability, is_fraud, {INPUT_LIST}, batch
    FROM prediction_log WHERE batch <> 'drifted'
    UNION ALL
    SELECT transaction_id, customer_id, event_ts, fraud_probability, NULL, {INPUT_LIST}, 'drifted'
    FROM {with_alias_scores("champion", with_features(LATEST_DELIVERIES))}"""

STALE_SCORES = f"""
    SELECT transaction_id, stored.fraud_probability AS old_probability, fresh.fraud_probability AS new_probability,
        CASE merge_action WHEN 'updated' THEN 'corrected' ELSE 'history' END AS cause
    FROM {WEEKLY_SCORES} stored JOIN {with_alias_scores("champion", with_features(MERGED))} fresh USING (transaction_id)
    WHERE abs(stored.fraud_probability - fresh.fraud_probability) > 1e-9"""

_REQUESTED_FEATURES = f"(SELECT * FROM {with_features(HISTORY)} SEMI JOIN score_requests USING (transaction_id))"

REQUEST_SCORES = f"""
    SELECT request_id, r.transaction_id, event_ts IS NOT NULL AS found, fraud_probability,
        fraud_probability >= {alias_threshold("champion")} AS flagged
    FROM score_requests r LEFT JOIN {with_alias_scores("champion", _REQUESTED_FEATURES)} s
        ON r.transaction_id = s.transaction_id AND event_ts <= lookup_ts"""

_WITH_ASOF_CHAMPION = f"""(
    SELECT *, (SELECT model_version FROM model_aliases WHERE alias_name = 'champion' AND set_at <= event_ts
        ORDER BY set_at DESC, change_id DESC LIMIT 1) AS model_version
    FROM {with_features(HISTORY)})"""

ASOF_CHAMPION_SCORES = f"""
    SELECT transaction_id, model_version, fraud_probability FROM {with_scores(_WITH_ASOF_CHAMPION)}"""

TRUNCATED_HISTORY_ERRORS = f"""
    SELECT batch, count(*) AS n_rows, count(*) FILTER (count_differs) AS n_count_changed,
        count(*) FILTER (change > 1e-9) AS n_score_changed,
        avg(change) AS mean_abs_change, max(change) AS max_abs_change
    FROM (
        SELECT batch, whole.txn_count_24h <> alone.txn_count_24h AS count_differs,
            abs(whole.fraud_probability - alone.fraud_probability) AS change
        FROM {WEEKLY_SCORES} whole
        JOIN {with_alias_scores("champion", with_features(with_weekly_batch(HISTORY), "customer_id, batch"))} alone
            USING (transaction_id, batch))
    GROUP BY batch"""

CHAMPION_DESCRIPTION = f"""
    SELECT generate_subscripts(feature_order, 1)::INT AS feature_position, unnest(feature_order) AS feature,
        model_version, decision_threshold, n_leaves
    FROM model_versions JOIN (
        SELECT model_version, count(*) FILTER (node.feature IS NULL) AS n_leaves
        FROM (SELECT model_version, unnest(nodes) AS node FROM model_trees) GROUP BY model_version)
        USING (model_version)
    WHERE model_version = {alias_version("champion")}"""
