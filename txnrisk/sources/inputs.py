"""Input table readers. Each table is one Parquet file or directory, always read with an explicit schema."""

from pyspark.sql import DataFrame, SparkSession

from txnrisk.columns import TRANSACTION_COLUMNS
from txnrisk.sources.files import escape_glob

_TRANSACTION_SCHEMA = """
    transaction_id bigint, event_ts timestamp_ntz, customer_id bigint, amount double,
    merchant_category string, channel string"""

SCHEMAS = {
    "card_transactions": f"{_TRANSACTION_SCHEMA}, is_fraud bigint",
    "txn_arrivals": f"{_TRANSACTION_SCHEMA}, arrival_id bigint, arrived_at timestamp_ntz",
    "prediction_log": """
        transaction_id bigint, customer_id bigint, event_ts timestamp_ntz, fraud_probability double,
        is_fraud bigint, amount double, amount_zscore double, txn_count_1h bigint, txn_count_24h bigint,
        amount_sum_24h double, merchant_category string, channel string, is_night int, batch string""",
    "label_arrivals": """
        label_id bigint, transaction_id bigint, labeled_at timestamp_ntz, is_fraud bigint,
        label_source string, case_note string""",
    "stored_label_times": "transaction_id bigint, known_at timestamp_ntz",
    "customer_profiles": "customer_id bigint, avg_amount double, active_hour bigint",
    "profile_snapshots": """
        snapshot_id bigint, customer_id bigint, snapshot_ts timestamp_ntz, avg_amount double,
        active_hour bigint""",
    "score_requests": "request_id bigint, transaction_id bigint, lookup_ts timestamp_ntz",
    "category_risk": "merchant_category string, risk_weight double",
    "model_versions": """
        model_version bigint, run_name string, created_at timestamp_ntz, feature_order array<string>,
        decision_threshold double, params struct<n_estimators int, learning_rate double, num_leaves int>,
        remarks string""",
    "model_aliases": "change_id bigint, alias_name string, model_version bigint, set_at timestamp_ntz",
    "model_trees": """
        tree_id bigint, model_version bigint, tree_no int,
        nodes array<struct<feature string, threshold double, categories array<string>, null_left boolean,
                           left_node int, right_node int, leaf_value double>>""",
}


def input_path(data_dir: str, name: str) -> str:
    """Return the path of the input table `name` under `data_dir`."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table without deduplicating it."""
    return spark.read.schema(SCHEMAS[name]).parquet(input_path(data_dir, name))


def read_transactions(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read the deduplicated transaction history: `transaction_id` plus `columns`, or all seven columns by default.

    Rows sharing an ID are exact duplicates, so a hash-based `distinct` can start dropping them before the shuffle.
    It reads every selected column, so callers should request only the ones they need.
    """
    selected_cols = ("transaction_id", *columns) if columns else TRANSACTION_COLUMNS
    return (
        read_input(spark, data_dir, "card_transactions")
        .select(*selected_cols)
        .distinct()
    )


def stream_input(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a file stream, with at most `files_per_batch` files per micro-batch."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source requires a directory or a glob, and this glob also matches a single file.
    return reader.parquet(input_path(escape_glob(data_dir), f"{{{name}}}"))
