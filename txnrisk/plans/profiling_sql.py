"""DuckDB SQL reference queries for `profiling`."""

from txnrisk.plans.shared_sql import HISTORY

EARLIEST_TRANSACTIONS = (
    f"SELECT * FROM {HISTORY} ORDER BY event_ts, transaction_id LIMIT 5"
)

FRAUD_RATES = f"""
    SELECT merchant_category, channel, count(*) AS n_rows, count(is_fraud) AS n_labelled,
        count(*) FILTER (is_fraud = 1) AS n_fraud, avg(is_fraud) AS fraud_rate
    FROM {HISTORY} GROUP BY merchant_category, channel"""

DAILY_DATA_QUALITY = """
    WITH counted AS (SELECT *, count(*) AS copies FROM card_transactions GROUP BY ALL),
    checked AS (
        SELECT counted.*, risk_weight IS NOT NULL AS known_category,
            coalesce(channel IN ('in_person', 'online'), false) AS known_channel
        FROM counted LEFT JOIN category_risk USING (merchant_category))
    SELECT event_ts::DATE AS event_date, count(*) AS n_rows, sum(copies - 1)::BIGINT AS n_repeats,
        count(*) - count(customer_id) AS n_null_customer,
        count(*) - count(amount) AS n_null_amount,
        count(*) - count(is_fraud) AS n_unlabelled,
        count(*) FILTER (amount <= 0) AS n_non_positive,
        count(*) FILTER (NOT known_category) AS n_unknown_category,
        count(*) FILTER (NOT known_channel) AS n_unknown_channel,
        count(*) FILTER (customer_id IS NOT NULL AND amount > 0 AND is_fraud IS NOT NULL
            AND known_category AND known_channel) AS n_valid
    FROM checked GROUP BY event_date"""

CATEGORY_RISK_SHARES = f"""
    SELECT merchant_category, risk_weight / sum(risk_weight) OVER () AS risk_share,
        pow(risk_weight, 2) / sum(pow(risk_weight, 2)) OVER () AS squared_share, n_clean, n_fraud,
        n_clean / nullif(sum(n_clean) OVER (), 0) AS clean_share,
        n_fraud / nullif(sum(n_fraud) OVER (), 0) AS fraud_share
    FROM (
        SELECT merchant_category, risk_weight, count(*) FILTER (is_fraud = 0) AS n_clean,
            count(*) FILTER (is_fraud = 1) AS n_fraud
        FROM category_risk LEFT JOIN {HISTORY} USING (merchant_category)
        GROUP BY merchant_category, risk_weight)"""
