"""Deduplication of versioned records (deliveries, labels and snapshots), keeping the latest version."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lit, max_by, struct, when

from txnrisk.columns import ARRIVAL_COLUMNS, LABEL
from txnrisk.functions.clock import week_start
from txnrisk.operators.bloom import join_with_keys
from txnrisk.operators.skew import HotKeys, salted_lookup_join
from txnrisk.runtime import materialize_with_stats

DELIVERY_ORDER = ("arrived_at", "arrival_id")
LABEL_ORDER = ("labeled_at", "label_id")

# Maximum number of ids to push down to a scan as literals.
MAX_PUSHDOWN_IDS = 100
# Parquet skips pages by individual value only for IN lists up to this length; longer lists use their min/max range.
_IDS_PER_IN_CLAUSE = 10


def get_latest_per_key(
    df: DataFrame, key: Sequence[str], order_cols: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the latest row per key by `order_cols`, with any extra `aggregates` over the key's rows.

    Partial aggregation reduces hot keys before the shuffle. In streaming, the state store keeps this result per key.
    """
    value_cols = [name for name in df.columns if name not in key]
    latest = max_by(struct(*value_cols), struct(*order_cols)).alias("_latest")
    aggregated_df = df.groupBy(*key).agg(
        latest, *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )
    return aggregated_df.select(*key, "_latest.*", *aggregates).select(
        *df.columns, *aggregates
    )


def build_id_predicate(column: str, ids: Collection[int | None]) -> str:
    """Build a SQL predicate on `ids` for data skipping in sorted files. It is always true above `MAX_PUSHDOWN_IDS`."""
    if len(ids) > MAX_PUSHDOWN_IDS:
        return "true"
    literals = [f"{value}L" for value in sorted(set(ids) - {None})]
    in_lists = (
        ", ".join(literals[start : start + _IDS_PER_IN_CLAUSE])
        for start in range(0, len(literals), _IDS_PER_IN_CLAUSE)
    )
    predicates = [f"{column} IN ({in_list})" for in_list in in_lists] + [
        f"{column} IS NULL"
    ] * (None in ids)
    return " OR ".join(predicates) or "false"


def filter_by_keys(
    stored_df: DataFrame, lookup_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the stored rows whose key occurs in `lookup_df`. The first key column must be a number or a date.

    The key range is pushed down to the scan, as are the ids themselves if there are few enough. The keys or a
    Bloom filter of them are broadcast when their count allows, to avoid shuffling all of `stored_df`.
    """
    bounds = F.min(key[0]).alias("lowest"), F.max(key[0]).alias("highest")
    keys_df, stats = materialize_with_stats(lookup_df.select(*key), *bounds)
    pruned_df = stored_df.where(
        col(key[0]).between(lit(stats.lowest), lit(stats.highest))
    )
    if stats.n_rows <= MAX_PUSHDOWN_IDS and isinstance(stats.lowest, int):
        pruned_df = pruned_df.where(
            build_id_predicate(key[0], [row[0] for row in keys_df.collect()])
        )
    return join_with_keys(pruned_df, keys_df, stats.n_rows, "left_semi")


def get_latest_deliveries(deliveries_df: DataFrame) -> DataFrame:
    """Return the latest delivery of each transaction by arrival time, breaking ties by highest arrival id."""
    return get_latest_per_key(deliveries_df, ["transaction_id"], DELIVERY_ORDER)


def with_merge_action(incoming_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Add each incoming transaction's existing row, as the `stored` struct, and its `merge_action`.

    The action is 'inserted', 'updated' or 'unchanged', using null-safe comparison. Ids must be unique on both sides.
    """
    existing_df = filter_by_keys(stored_df, incoming_df, ["transaction_id"]).select(
        "transaction_id",
        struct(*stored_df.drop("transaction_id").columns).alias("stored"),
    )
    stored_fields = struct(
        *(col("stored")[name].alias(name) for name in ARRIVAL_COLUMNS)
    )
    action = (
        when(col("stored").isNull(), "inserted")
        .when(struct(*ARRIVAL_COLUMNS) == stored_fields, "unchanged")
        .otherwise("updated")
    )
    return incoming_df.join(existing_df, "transaction_id", "left").withColumn(
        "merge_action", action
    )


def extract_stored_rows(compared_df: DataFrame) -> DataFrame:
    """Return the stored rows matched by `with_merge_action`."""
    return compared_df.where(col("stored").isNotNull()).select(
        "transaction_id", "stored.*"
    )


def filter_conclusive_labels(labels_df: DataFrame) -> DataFrame:
    """Keep records with a non-null label (fraud or non-fraud) and drop their free-text notes."""
    return labels_df.where(col(LABEL).isNotNull()).drop("case_note")


def verdicts(labels_df: DataFrame, as_of: Column | None = None) -> DataFrame:
    """Return each transaction's latest conclusive label, among those recorded at or before `as_of` if given."""
    available_df = (
        labels_df if as_of is None else labels_df.where(col("labeled_at") <= as_of)
    )
    return get_latest_per_key(
        filter_conclusive_labels(available_df), ["transaction_id"], LABEL_ORDER
    )


def build_weekly_label_history(labels_df: DataFrame) -> DataFrame:
    """Build each transaction's `verdicts` array: its latest conclusive label for every week in which it received one."""
    weekly_labels_df = filter_conclusive_labels(labels_df).select(
        "transaction_id", LABEL, *LABEL_ORDER, week_start("labeled_at").alias("week")
    )
    latest_per_week_df = get_latest_per_key(
        weekly_labels_df, ["transaction_id", "week"], LABEL_ORDER
    )
    # The array has at most one entry per calendar week, however many labels a transaction has.
    return latest_per_week_df.groupBy("transaction_id").agg(
        collect_list(struct("week", LABEL)).alias("verdicts")
    )


def with_resolved_label(
    df: DataFrame,
    labels_df: DataFrame,
    as_of: Column | None = None,
    busy: HotKeys | None = None,
) -> DataFrame:
    """Add `verdict`, the latest conclusive label for each row's transaction, or null if there is none."""
    latest_labels_df = verdicts(
        labels_df.select("transaction_id", LABEL, *LABEL_ORDER), as_of
    )
    lookup_df = latest_labels_df.select("transaction_id", col(LABEL).alias("verdict"))
    return salted_lookup_join(df, lookup_df, ["transaction_id"], busy=busy)
