"""DuckDB SQL reference queries for `datasets`."""

from txnrisk.plans.shared_sql import (
    HISTORY,
    INPUT_LIST,
    MERGED,
    with_features,
    split,
    verdicts,
)

TRAINING_ROWS = f"SELECT {INPUT_LIST}, is_fraud FROM {with_features(HISTORY)} WHERE is_fraud IS NOT NULL"

LABELLED_FEATURES = f"""
    SELECT transaction_id, event_ts, {INPUT_LIST}, is_fraud FROM {with_features(HISTORY)} WHERE is_fraud IS NOT NULL"""

RELABELLED_TRAINING_ROWS = f"""
    SELECT transaction_id, event_ts, {INPUT_LIST}, coalesce(v.is_fraud, t.is_fraud) AS is_fraud,
        CASE WHEN v.is_fraud IS NULL THEN 'stored' ELSE 'verdict' END AS label_origin
    FROM {with_features(MERGED)} t LEFT JOIN {verdicts()} v USING (transaction_id)
    WHERE coalesce(v.is_fraud, t.is_fraud) IS NOT NULL"""

TIME_RANKS = f"SELECT transaction_id, event_ts, time_rank, split FROM {split(HISTORY)}"

CLASS_BALANCE = f"""
    SELECT count(*) AS n_train, count(*) FILTER (is_fraud = 0) AS n_negative,
        count(*) FILTER (is_fraud = 1) AS n_positive, n_negative / greatest(n_positive, 1) AS scale_pos_weight
    FROM {split(HISTORY)} WHERE split = 'train'"""

CATEGORY_CODES = f"""
    WITH seen AS (
        SELECT coalesce(list_sort(list_distinct(list(merchant_category))), []) AS categories,
            coalesce(list_sort(list_distinct(list(channel))), []) AS channels
        FROM {split(HISTORY)} WHERE split = 'train')
    SELECT transaction_id,
        coalesce(list_position(categories, merchant_category) - 1, len(categories))::INT AS category_code,
        coalesce(list_position(channels, channel) - 1, len(channels))::INT AS channel_code
    FROM (SELECT *, (SELECT categories FROM seen) AS categories, (SELECT channels FROM seen) AS channels
        FROM {HISTORY})"""
