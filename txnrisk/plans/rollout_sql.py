"""DuckDB SQL reference query for `rollout`."""

from txnrisk.plans.promotion_sql import REGISTERED_CHALLENGER_DECISION
from txnrisk.plans.shared_sql import (
    HISTORY,
    WEEKLY_SCORES,
    with_weekly_batch,
    with_features,
    metrics,
    with_scores,
    round_for_comparison,
)

_FEATURES_WITH_NEW_CHAMPION = f"(SELECT *, (SELECT champion_after FROM decision) AS model_version FROM {with_weekly_batch(with_features(HISTORY))})"

ROLLOUT_EFFECTS = f"""
    WITH decision AS MATERIALIZED ({REGISTERED_CHALLENGER_DECISION}),
    old_scores AS MATERIALIZED {WEEKLY_SCORES},
    new_scores AS MATERIALIZED {with_scores(_FEATURES_WITH_NEW_CHAMPION)},
    old_metrics AS MATERIALIZED (FROM {metrics(round_for_comparison("old_scores"))}),
    new_metrics AS MATERIALIZED (FROM {metrics(round_for_comparison("new_scores"))}),
    compared AS (
        SELECT batch, metric, n.value, coalesce(o.alert != 'ok', false) AS was, coalesce(n.alert != 'ok', false) AS now
        FROM old_metrics o FULL JOIN new_metrics n USING (batch, metric, feature))
    SELECT sizes.*,
        max(value) FILTER (metric = 'prediction_psi') AS prediction_psi,
        max(value) FILTER (metric = 'pr_auc') AS pr_auc,
        count(*) FILTER (was AND now) AS n_alerts_kept,
        count(*) FILTER (was AND NOT now) AS n_alerts_cleared,
        count(*) FILTER (now AND NOT was) AS n_alerts_raised
    FROM (
        SELECT batch, o.model_version AS version_before, n.model_version AS version_after, count(*) AS n_rows,
            avg(o.fraud_probability) AS avg_p_before, avg(n.fraud_probability) AS avg_p_after
        FROM old_scores o JOIN new_scores n USING (transaction_id, batch) GROUP BY ALL) sizes
    LEFT JOIN compared USING (batch) GROUP BY ALL"""
