"""DuckDB SQL reference queries for the exact (non-approximate) results of `monitoring`."""

from txnrisk.plans.shared_sql import quality_with_alerts, metrics

MONITORING_METRICS = f"SELECT * FROM {metrics('prediction_log')}"

FIRED_ALERTS = (
    f"{MONITORING_METRICS} WHERE alert <> 'ok' ORDER BY metric, feature, batch"
)

BATCH_QUALITY = f"SELECT * FROM {quality_with_alerts('prediction_log')}"

RETRAIN_SIGNAL = f"""
    SELECT *, n_alerts > 0 AS retrain_needed
    FROM (
        SELECT min(batch) AS baseline, count(*) AS baseline_rows,
            (SELECT max(baseline_pr_auc) FROM ({BATCH_QUALITY})) AS baseline_pr_auc,
            (SELECT count(*) FROM ({FIRED_ALERTS})) AS n_alerts
        FROM prediction_log WHERE batch = (SELECT min(batch) FROM prediction_log))"""

BATCH_SUMMARY = """
    SELECT batch, count(*) AS n, avg(fraud_probability) AS avg_p, count(is_fraud) AS n_labelled,
        count(*) FILTER (is_fraud = 1) AS n_fraud, count(DISTINCT is_fraud) = 2 AS two_class,
        batch = min(batch) OVER () AS is_baseline, count(*) OVER () AS n_batches
    FROM prediction_log GROUP BY batch"""
