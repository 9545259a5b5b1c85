"""DuckDB reference queries for the `transactions` module."""

from txnrisk.plans.shared_sql import HISTORY, MERGED, with_weekly_batch

LOADED_TRANSACTIONS = f"SELECT * FROM {HISTORY}"

MERGED_TRANSACTIONS = f"SELECT * FROM {MERGED}"

WEEKLY_EXPORT_ORDER = f"""
    SELECT transaction_id, event_ts, epoch(date_trunc('second', event_ts))::BIGINT AS epoch_seconds, batch,
        row_number() OVER (PARTITION BY batch ORDER BY event_ts, transaction_id) AS batch_rank
    FROM {with_weekly_batch(HISTORY)}"""
