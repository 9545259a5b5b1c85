"""DuckDB SQL reference queries for `late_labels`."""

from txnrisk.plans.shared_sql import metrics, quality_metrics, verdicts

_RELABELLED_PREDICTIONS = f"""(
    SELECT p.* REPLACE (coalesce(v.is_fraud, p.is_fraud) AS is_fraud),
        CASE WHEN v.is_fraud IS NULL OR v.is_fraud = p.is_fraud THEN 'unchanged'
             WHEN p.is_fraud IS NULL THEN 'filled' ELSE 'overturned' END AS label_change
    FROM prediction_log p LEFT JOIN {verdicts()} v USING (transaction_id))"""

MERGED_LABELS = f"""
    SELECT DISTINCT transaction_id, batch, fraud_probability, is_fraud, label_change FROM {_RELABELLED_PREDICTIONS}"""

REFRESHED_METRICS = f"SELECT * FROM {metrics(_RELABELLED_PREDICTIONS)}"

QUALITY_AT_CUTOFF = f"""
    WITH known AS (
        SELECT batch, fraud_probability, v.is_fraud FROM prediction_log
        LEFT JOIN {verdicts("labeled_at <= (SELECT max(event_ts) FROM prediction_log)")} v USING (transaction_id))
    SELECT batch, n_scored, coalesce(n_labelled, 0) AS n_labelled, coalesce(n_fraud, 0) AS n_fraud, pr_auc
    FROM (SELECT batch, count(fraud_probability) AS n_scored FROM known GROUP BY batch)
    LEFT JOIN {quality_metrics("known", "batch")} USING (batch)"""

QUALITY_BY_LABEL_DELAY = f"""
    WITH known AS MATERIALIZED (
        SELECT batch, wait_days, fraud_probability,
            (SELECT f.is_fraud FROM label_arrivals f
             WHERE f.transaction_id = p.transaction_id AND f.is_fraud IS NOT NULL
                 AND labeled_at <= event_ts + to_days(wait_days)
             ORDER BY labeled_at DESC, label_id DESC LIMIT 1) AS is_fraud
        FROM (SELECT *, unnest([1, 7, 14, 30, 60]) AS wait_days FROM prediction_log) p
        WHERE fraud_probability IS NOT NULL)
    SELECT batch, wait_days, coalesce(n_labelled, 0) AS n_labelled, coalesce(n_fraud, 0) AS n_fraud,
        coverage, pr_auc
    FROM (SELECT batch, wait_days, count(is_fraud) / count(*) AS coverage FROM known GROUP BY batch, wait_days)
    LEFT JOIN {quality_metrics("known", "batch, wait_days")} USING (batch, wait_days)"""
