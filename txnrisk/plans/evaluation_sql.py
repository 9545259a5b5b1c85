"""DuckDB SQL reference queries for `evaluation`."""

from txnrisk.columns import CATEGORICAL_INPUTS
from txnrisk.plans.shared_sql import (
    LABELLED_SCORES,
    alias_threshold,
    unpivot_features,
    quality_metrics,
)

_POOLED_PREDICTIONS = f"(SELECT * REPLACE ('all' AS batch) FROM {LABELLED_SCORES})"


def _pr_curves(relation: str) -> str:
    return f"""(
        SELECT DISTINCT batch, fraud_probability AS threshold,
            (sum(is_fraud) OVER flagged)::BIGINT AS tp, (sum(1 - is_fraud) OVER flagged)::BIGINT AS fp,
            tp / (tp + fp) AS precision, tp / nullif(sum(is_fraud) OVER (PARTITION BY batch), 0) AS recall
        FROM {relation} WINDOW flagged AS (PARTITION BY batch ORDER BY fraud_probability DESC))"""


def _best_f_beta_points(relation: str) -> str:
    return f"""(
        SELECT *, 5 * precision * recall / (4 * precision + recall + 1e-9) AS f_beta FROM {_pr_curves(relation)}
        WHERE recall IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY batch ORDER BY f_beta DESC, threshold) = 1)"""


PRECISION_RECALL_CURVE = f"SELECT threshold, tp, fp, precision, recall FROM {_pr_curves(_POOLED_PREDICTIONS)}"

POOLED_QUALITY = f"""
    SELECT coalesce(max(n_labelled), 0) AS n_rows, coalesce(max(n_fraud), 0) AS n_fraud,
        max(pr_auc) AS pr_auc, max(roc_auc) AS roc_auc
    FROM {quality_metrics(_POOLED_PREDICTIONS, "batch")}"""

BEST_THRESHOLD = f"""
    SELECT threshold AS best_threshold, precision, recall, f_beta, tp + fp AS n_flagged
    FROM {_best_f_beta_points(_POOLED_PREDICTIONS)}"""

SEGMENT_QUALITY = f"""
    SELECT feature, value AS segment, n_labelled AS n_rows, n_fraud, pr_auc, roc_auc
    FROM {quality_metrics(unpivot_features(LABELLED_SCORES, CATEGORICAL_INPUTS, "VARCHAR"), "feature, value")} WHERE value IS NOT NULL"""

CALIBRATION_BANDS = f"""
    SELECT batch, len(list_filter(range(1, 10), lambda k: k / 10 <= fraud_probability))::INT AS score_band,
        count(*) AS n_rows, sum(is_fraud)::BIGINT AS n_fraud, avg(fraud_probability) AS avg_probability,
        avg(is_fraud) AS fraud_rate
    FROM {LABELLED_SCORES} GROUP BY batch, score_band"""

CONFUSION_MATRICES = f"""
    SELECT batch, count(*) FILTER (flagged AND is_fraud = 1) AS tp, count(*) FILTER (flagged AND is_fraud = 0) AS fp,
        count(*) FILTER (NOT flagged AND is_fraud = 1) AS fn, count(*) FILTER (NOT flagged AND is_fraud = 0) AS tn,
        tp / nullif(tp + fp, 0) AS precision, tp / nullif(tp + fn, 0) AS recall,
        coalesce(sum(amount) FILTER (flagged AND is_fraud = 1), 0) AS caught_amount,
        coalesce(sum(amount) FILTER (NOT flagged AND is_fraud = 1), 0) AS missed_amount
    FROM (SELECT *, coalesce(fraud_probability >= {alias_threshold("champion")}, false) AS flagged FROM {LABELLED_SCORES})
    GROUP BY batch"""

PREVIOUS_BATCH_THRESHOLDS = f"""
    WITH steps AS (SELECT batch, lag(batch) OVER (ORDER BY batch) AS tuned_on FROM {LABELLED_SCORES} GROUP BY batch)
    SELECT steps.batch, tuned_on, threshold, count(*) FILTER (fraud_probability >= threshold) AS n_flagged,
        count(*) FILTER (fraud_probability >= threshold AND is_fraud = 1) AS tp,
        tp / nullif(n_flagged, 0) AS precision, tp / nullif(sum(is_fraud), 0) AS recall
    FROM steps JOIN {LABELLED_SCORES} USING (batch)
    LEFT JOIN (SELECT batch AS tuned_on, threshold FROM {_best_f_beta_points(LABELLED_SCORES)}) USING (tuned_on)
    WHERE tuned_on IS NOT NULL GROUP BY steps.batch, tuned_on, threshold"""

DAILY_TOP_SCORES = """
    SELECT batch, event_ts::DATE AS event_date,
        (row_number() OVER (PARTITION BY batch, event_ts::DATE
            ORDER BY fraud_probability DESC, transaction_id))::INT AS queue_rank,
        transaction_id, customer_id, amount, fraud_probability
    FROM (SELECT DISTINCT * FROM prediction_log) WHERE fraud_probability IS NOT NULL QUALIFY queue_rank <= 20"""

MIN_COST_THRESHOLDS = f"""
    WITH losses AS (
        SELECT *, CASE WHEN is_fraud = 1 AND amount > 0 THEN round(amount * 100) ELSE 0 END AS cents FROM {LABELLED_SCORES})
    SELECT batch, threshold, n_flagged, missed / 100 AS missed_amount, (missed + 500 * n_flagged) / 100 AS total_cost
    FROM (
        SELECT batch, fraud_probability AS threshold, count(*) OVER from_top AS n_flagged,
            sum(cents) OVER (PARTITION BY batch) - sum(cents) OVER from_top AS missed
        FROM losses WINDOW from_top AS (PARTITION BY batch ORDER BY fraud_probability DESC)
        UNION ALL SELECT batch, NULL, 0, sum(cents) FROM losses GROUP BY batch)
    QUALIFY row_number() OVER (PARTITION BY batch ORDER BY total_cost, n_flagged) = 1"""
