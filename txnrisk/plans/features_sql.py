"""DuckDB SQL reference queries for `features`."""

from txnrisk.plans.shared_sql import FEATURE_LIST, HISTORY, MERGED, with_features

HISTORY_FEATURES = f"SELECT {FEATURE_LIST} FROM {with_features(HISTORY)}"

MERGED_FEATURES = f"SELECT {FEATURE_LIST} FROM {with_features(MERGED)}"

BACKFILLED_FEATURES = (
    f"{MERGED_FEATURES} WHERE event_ts >= '2025-12-29' AND event_ts < '2026-01-05'"
)

WEEKLY_SPENDING = f"SELECT transaction_id, n_amounts_7d, amount_mean_7d, amount_std_7d FROM {with_features(HISTORY)}"

CUSTOMER_FEATURES = f"""
    SELECT customer_id, as_of, max(event_ts) AS last_event_ts,
        count(*) FILTER (event_ts >= as_of - INTERVAL 1 HOUR) AS txn_count_1h,
        count(*) FILTER (event_ts >= as_of - INTERVAL 1 DAY) AS txn_count_24h,
        coalesce(sum(amount) FILTER (event_ts >= as_of - INTERVAL 1 DAY), 0) AS amount_sum_24h,
        avg(amount) FILTER (event_ts >= as_of - INTERVAL 7 DAYS) AS amount_mean_7d,
        coalesce(stddev_samp(amount) FILTER (event_ts >= as_of - INTERVAL 7 DAYS), 1) AS amount_std_7d
    FROM (SELECT *, (max(event_ts::DATE) OVER () + 1)::TIMESTAMP AS as_of FROM {HISTORY})
    WHERE customer_id IS NOT NULL GROUP BY customer_id, as_of"""
