"""Specifications of the tables that the jobs maintain in a namespace."""

from txnrisk.sources.tables import TableSpec

TRANSACTIONS = TableSpec(
    "transactions",
    key=("transaction_id",),
    weekly_by="event_ts",
    sorted_by="customer_id",
)
DELIVERED = TableSpec(
    "delivered_transactions", key=("transaction_id",), weekly_by="event_ts"
)
# Old and new positions in the history of transactions changed by merges since the last prediction refresh.
UNSCORED_CHANGES = TableSpec("unscored_changes")
# Positions in the history of stored transactions that were superseded by a streaming update.
SUPERSEDED = TableSpec(
    "superseded_transactions",
    key=("transaction_id", "event_ts"),
    weekly_by="event_ts",
    sorted_by="customer_id",
)

FEATURES = TableSpec(
    "txn_features",
    key=("transaction_id",),
    weekly_by="event_ts",
    sorted_by="customer_id",
)
CUSTOMER_FEATURES = TableSpec("customer_features", key=("customer_id",))
PROFILE_FEATURES = TableSpec("profile_features", key=("customer_id", "snapshot_ts"))
PROFILE_QUARANTINE = TableSpec("profile_quarantine")
CATEGORY_CODES = TableSpec("category_codes")
SEARCH_RESULTS = TableSpec("search_results")
REPLAY_INPUT = TableSpec("replay_input", weekly_by="event_ts")
# Replay scores denormalized with all labels for their transactions, so re-evaluation needs no join.
REPLAY_SCORES = TableSpec("replay_scores", partition_by="batch")

PREDICTIONS = TableSpec(
    "scored_predictions", key=("transaction_id", "batch"), partition_by="batch"
)
LIVE_PREDICTIONS = TableSpec(
    "live_predictions",
    key=("transaction_id",),
    weekly_by="event_ts",
    sorted_by="customer_id",
)
LABELLED_PREDICTIONS = TableSpec(
    "labelled_predictions",
    key=("transaction_id", "batch"),
    partition_by="batch",
    sorted_by="transaction_id",
)
# Signed deltas that sum to the prediction count per batch, score and label.
SCORE_COUNTS = TableSpec("judged_score_counts", partition_by="batch")

METRICS = TableSpec("monitoring_metrics", key=("batch", "metric", "feature"))
METRIC_HISTORY = TableSpec("metric_history")
WEEKLY_RUNS = TableSpec("weekly_runs")
PRE_ROLLOUT_SUMMARY = TableSpec("figures_before_rollout")
CALIBRATIONS = TableSpec("model_calibrations")
BATCH_TREND = TableSpec("batch_trend")
HOURLY_SCORES = TableSpec("hourly_scores", key=("hour_start",))
DAILY_CELLS = TableSpec(
    "daily_cell_counts", key=("event_date", "feature"), weekly_by="event_date"
)
DAILY_DRIFT = TableSpec("daily_drift", key=("event_date", "feature"))
LIVE_QUALITY = TableSpec("live_quality", key=("batch",))

WEEKLY_EXPORT = TableSpec("weekly_export", partition_by="batch")
CHAMPION_EXPORT = TableSpec("champion_export")
