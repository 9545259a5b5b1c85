"""Column names and column ordering shared across jobs."""

LABEL = "is_fraud"
SCORE = "fraud_probability"

# The classifier's input features, in the order stored with each model.
MODEL_INPUTS = (
    "amount",
    "amount_zscore",
    "txn_count_1h",
    "txn_count_24h",
    "amount_sum_24h",
    "merchant_category",
    "channel",
    "is_night",
)
CATEGORICAL_INPUTS = ("merchant_category", "channel")
NUMERIC_INPUTS = tuple(name for name in MODEL_INPUTS if name not in CATEGORICAL_INPUTS)

# is_night is excluded from drift monitoring because a binary flag has no useful deciles.
MONITORED_INPUTS = tuple(name for name in NUMERIC_INPUTS if name != "is_night")
MONITORED_NUMERIC_COLUMNS = (*MONITORED_INPUTS, SCORE)

# Transaction attributes included in each delivery. Later deliveries may correct them.
ARRIVAL_COLUMNS = ("event_ts", "customer_id", "amount", "merchant_category", "channel")

TRANSACTION_COLUMNS = ("transaction_id", *ARRIVAL_COLUMNS, LABEL)
ID_COLUMNS = ("transaction_id", "customer_id", "event_ts")
FEATURE_COLUMNS = (*ID_COLUMNS, *MODEL_INPUTS)
PREDICTION_COLUMNS = (*ID_COLUMNS, SCORE, LABEL, *MODEL_INPUTS, "batch")
