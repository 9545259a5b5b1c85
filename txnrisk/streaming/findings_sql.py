"""DuckDB reference queries for the output tables of the `findings` streaming jobs."""

from txnrisk.plans.shared_sql import quality_with_alerts, verdicts

LABELLED_PREDICTIONS = f"""
    SELECT DISTINCT transaction_id, batch, event_ts, fraud_probability, v.is_fraud, labeled_at, label_source
    FROM prediction_log JOIN {verdicts()} v USING (transaction_id)"""

_PREDICTIONS_WITH_VERDICTS = f"""(
    SELECT batch, fraud_probability, v.is_fraud
    FROM prediction_log LEFT JOIN {verdicts()} v USING (transaction_id))"""

QUALITY_BY_VERDICT = f"SELECT * FROM {quality_with_alerts(_PREDICTIONS_WITH_VERDICTS)}"
