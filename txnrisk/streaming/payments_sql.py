"""DuckDB reference queries for the output tables of the `payments` streaming jobs."""

from txnrisk.plans.shared_sql import (
    FEATURE_LIST,
    HISTORY,
    LATEST_DELIVERIES,
    MERGED,
    with_features,
    with_alias_scores,
)

INGESTED_TRANSACTIONS = f"""
    SELECT transaction_id, event_ts, customer_id, amount, merchant_category, channel, arrival_id, arrived_at
    FROM {LATEST_DELIVERIES}"""

STREAMED_FEATURES = f"SELECT {FEATURE_LIST} FROM {with_features(HISTORY)}"

_DELIVERED_FEATURES = f"(SELECT * FROM {with_features(MERGED)} SEMI JOIN txn_arrivals USING (transaction_id))"

DELIVERY_SCORES = f"""
    SELECT {FEATURE_LIST}, fraud_probability, model_version FROM {with_alias_scores("champion", _DELIVERED_FEATURES)}"""
