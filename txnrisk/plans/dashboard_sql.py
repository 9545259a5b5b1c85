"""DuckDB SQL reference query for `dashboard`."""

from txnrisk.plans.monitoring_sql import (
    BATCH_QUALITY,
    BATCH_SUMMARY,
    MONITORING_METRICS,
)

BATCH_TREND = f"""
    WITH measured AS MATERIALIZED ({MONITORING_METRICS}),
    worst AS (
        SELECT batch, feature AS worst_feature, value AS worst_psi FROM measured
        WHERE metric = 'feature_psi' AND value IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY batch ORDER BY round(value, 9) DESC, feature) = 1),
    alerts AS (
        SELECT batch, max(value) FILTER (metric = 'prediction_psi') AS prediction_psi,
            count(*) FILTER (alert <> 'ok') AS fired
        FROM measured GROUP BY batch),
    trend AS (
        SELECT batch, n, avg_p, pr_auc, prediction_psi, worst_feature, worst_psi, coalesce(fired, 0) AS n_alerts,
            count(*) FILTER (coalesce(fired, 0) = 0) OVER (ORDER BY batch) AS calm_so_far
        FROM ({BATCH_SUMMARY}) LEFT JOIN (SELECT batch, pr_auc FROM ({BATCH_QUALITY})) USING (batch)
            LEFT JOIN alerts USING (batch) LEFT JOIN worst USING (batch))
    SELECT * EXCLUDE (calm_so_far),
        count(*) FILTER (n_alerts > 0) OVER (PARTITION BY calm_so_far ORDER BY batch) AS alert_streak
    FROM trend"""
