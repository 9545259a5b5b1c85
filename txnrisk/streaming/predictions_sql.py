"""DuckDB reference queries for the output tables of the `predictions` streaming jobs."""

from txnrisk.columns import MONITORED_NUMERIC_COLUMNS, CATEGORICAL_INPUTS
from txnrisk.plans.shared_sql import DRIFT_ALERT, pair_with_baseline, psi

HOURLY_SCORES = """
    SELECT date_trunc('hour', event_ts) AS hour_start, count(*) AS n_rows,
        count(*) - count(fraud_probability) AS n_unscored,
        avg(fraud_probability) AS avg_probability, max(fraud_probability) AS max_probability
    FROM prediction_log GROUP BY hour_start"""

# Treat each day as a batch, and name the baseline with the empty string so that it sorts first.
_DAILY_BATCHES = """(
    SELECT * REPLACE (CASE WHEN batch = min(batch) OVER () THEN '' ELSE event_ts::DATE::VARCHAR END AS batch)
    FROM prediction_log)"""

DAILY_DRIFT = f"""
    SELECT batch::DATE AS event_date, feature, n_current AS n_values, psi, {DRIFT_ALERT}
    FROM {psi(pair_with_baseline(_DAILY_BATCHES), "batch", MONITORED_NUMERIC_COLUMNS, CATEGORICAL_INPUTS)}"""
