"""DuckDB SQL reference queries for `profiles`."""

from txnrisk.plans.shared_sql import HISTORY

SNAPSHOT_STATUSES = """
    SELECT *, CASE WHEN customer_id IS NULL OR snapshot_ts IS NULL THEN 'null_key'
        WHEN snapshot_id = max(snapshot_id) OVER (PARTITION BY customer_id, snapshot_ts) THEN 'published'
        ELSE 'superseded' END AS status
    FROM (SELECT DISTINCT * FROM profile_snapshots)"""

ASOF_SNAPSHOTS = f"""
    SELECT transaction_id, t.customer_id, event_ts, snapshot_id, snapshot_ts, avg_amount, active_hour
    FROM {HISTORY} t ASOF LEFT JOIN (SELECT * FROM ({SNAPSHOT_STATUSES}) WHERE status = 'published') s
        ON t.customer_id = s.customer_id AND event_ts >= snapshot_ts"""

PROFILE_COMPARISONS = f"""
    SELECT transaction_id, customer_id, avg_amount, active_hour,
        CASE WHEN avg_amount IS NOT NULL THEN amount / greatest(avg_amount, 1) END AS amount_ratio,
        event_ts + to_hours(active_hour - hour(event_ts)) AS usual_ts
    FROM {HISTORY} LEFT JOIN customer_profiles USING (customer_id)"""
