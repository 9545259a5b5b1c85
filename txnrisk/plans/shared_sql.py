"""Shared subqueries for the DuckDB reference queries.

These follow the definitions as literally as possible, using plain window functions and recursive tree traversal
with no regard for scale, so they stay independent of the Spark implementation they validate.
"""

from collections.abc import Sequence

from txnrisk.columns import (
    MODEL_INPUTS,
    MONITORED_INPUTS,
    MONITORED_NUMERIC_COLUMNS,
    NUMERIC_INPUTS,
    CATEGORICAL_INPUTS,
)

INPUT_LIST = ", ".join(MODEL_INPUTS)
FEATURE_LIST = f"transaction_id, customer_id, event_ts, {INPUT_LIST}"

HISTORY = "(SELECT DISTINCT * FROM card_transactions)"

LATEST_DELIVERIES = """(
    SELECT * FROM txn_arrivals
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY arrived_at DESC, arrival_id DESC) = 1)"""

MERGED = f"""(
    SELECT transaction_id, d.event_ts, d.customer_id, d.amount, d.merchant_category, d.channel, s.is_fraud,
        CASE WHEN s.event_ts IS NULL THEN 'inserted'
             WHEN d.event_ts <> s.event_ts OR d.customer_id IS DISTINCT FROM s.customer_id
                 OR d.amount IS DISTINCT FROM s.amount OR d.channel IS DISTINCT FROM s.channel
                 OR d.merchant_category IS DISTINCT FROM s.merchant_category THEN 'updated'
             ELSE 'unchanged' END AS merge_action
    FROM {LATEST_DELIVERIES} d LEFT JOIN {HISTORY} s USING (transaction_id)
    UNION ALL BY NAME
    SELECT *, 'unchanged' AS merge_action FROM {HISTORY} ANTI JOIN txn_arrivals USING (transaction_id))"""

LABELLED_SCORES = "(SELECT * FROM prediction_log WHERE fraud_probability IS NOT NULL AND is_fraud IS NOT NULL)"


def alias_version(alias: str) -> str:
    """Select the model version that an alias currently points to."""
    return f"""(SELECT model_version FROM model_aliases WHERE alias_name = '{alias}'
        ORDER BY set_at DESC, change_id DESC LIMIT 1)"""


def alias_threshold(alias: str) -> str:
    """Select the decision threshold of the aliased model version."""
    return f"(SELECT decision_threshold FROM model_versions WHERE model_version = {alias_version(alias)})"


def verdicts(condition: str = "true") -> str:
    """Select the latest non-null label per transaction among the labels matching `condition`."""
    return f"""(
        SELECT * FROM label_arrivals WHERE is_fraud IS NOT NULL AND {condition}
        QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY labeled_at DESC, label_id DESC) = 1)"""


def with_features(relation: str, history_key: str = "customer_id") -> str:
    """Add the feature columns and rolling seven-day statistics to `relation`."""

    def trailing_window(interval: str) -> str:
        return f"""(PARTITION BY {history_key}, CASE WHEN customer_id IS NULL THEN transaction_id END
            ORDER BY event_ts
            RANGE BETWEEN INTERVAL {interval} PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)"""

    return f"""(
        SELECT *, coalesce((amount - amount_mean_7d) / greatest(amount_std_7d, 1), 0) AS amount_zscore
        FROM (
            SELECT *, (hour(event_ts) < 6)::INT AS is_night,
                count(*) OVER last_hour AS txn_count_1h,
                count(*) OVER last_day AS txn_count_24h,
                coalesce(sum(amount) OVER last_day, 0) AS amount_sum_24h,
                count(amount) OVER last_week AS n_amounts_7d,
                avg(amount) OVER last_week AS amount_mean_7d,
                coalesce(stddev_samp(amount) OVER last_week, 1) AS amount_std_7d
            FROM {relation}
            WINDOW last_hour AS {trailing_window("1 HOUR")}, last_day AS {trailing_window("1 DAY")},
                last_week AS {trailing_window("7 DAYS")}))"""


def with_weekly_batch(relation: str) -> str:
    """Add the weekly `batch` column to `relation`."""
    week_index = "date_diff('day', date_trunc('week', min(event_ts) OVER ()), date_trunc('week', event_ts)) // 7"
    return f"(SELECT *, printf('week_%02d', {week_index}) AS batch FROM {relation})"


def split(relation: str) -> str:
    """Rank labelled rows by event time and assign each to the train or holdout split."""
    return f"""(
        SELECT *, row_number() OVER by_time AS time_rank,
            CASE WHEN row_number() OVER by_time <= count(*) OVER () * 4 // 5 THEN 'train'
                 ELSE 'holdout' END AS split
        FROM {relation} WHERE is_fraud IS NOT NULL WINDOW by_time AS (ORDER BY event_ts, transaction_id))"""


def round_for_comparison(relation: str, with_score: bool = True) -> str:
    """Round the computed columns of `relation` for comparison."""
    score_expr = (
        ", round(fraud_probability, 6) AS fraud_probability" if with_score else ""
    )
    return f"""(SELECT * REPLACE (round(amount_sum_24h, 2) AS amount_sum_24h,
        round(amount_zscore, 6) AS amount_zscore {score_expr}) FROM {relation})"""


def with_scores(relation: str, first_trees: str = "NULL") -> str:
    """Score each row with its `model_version`, using all trees unless `first_trees` sets a limit."""
    numeric_cases = " ".join(
        f"WHEN '{name}' THEN r.{name}::DOUBLE" for name in NUMERIC_INPUTS
    )
    categorical_cases = " ".join(
        f"WHEN '{name}' THEN r.{name}" for name in CATEGORICAL_INPUTS
    )
    return f"""(
        WITH RECURSIVE numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS row_no FROM {relation}),
        trees AS (
            SELECT tree_id, model_version,
                row_number() OVER (PARTITION BY model_version ORDER BY tree_no, tree_id) AS tree_rank
            FROM model_trees),
        tree_nodes AS MATERIALIZED (
            SELECT tree_id, generate_subscripts(nodes, 1) - 1 AS place, unnest(nodes, max_depth := 2)
            FROM model_trees),
        walk AS (
            SELECT row_no, tree_id, 0 AS place FROM numbered JOIN trees USING (model_version)
            WHERE coalesce(tree_rank <= {first_trees}, true)
            UNION ALL
            SELECT row_no, tree_id,
                CASE WHEN coalesce(CASE n.feature {numeric_cases} END <= n.threshold,
                                   list_contains(n.categories, CASE n.feature {categorical_cases} END), n.null_left)
                     THEN n.left_node ELSE n.right_node END
            FROM walk JOIN tree_nodes n USING (tree_id, place) JOIN numbered r USING (row_no)
            WHERE n.feature IS NOT NULL),
        sums AS (
            SELECT row_no, sum(leaf_value::DECIMAL(38, 24))::DOUBLE AS log_odds
            FROM walk JOIN tree_nodes USING (tree_id, place) WHERE feature IS NULL GROUP BY row_no)
        SELECT numbered.* EXCLUDE (row_no), 1 / (1 + exp(-log_odds)) AS fraud_probability
        FROM numbered LEFT JOIN sums USING (row_no))"""


def with_alias_scores(alias: str, relation: str) -> str:
    """Add the aliased model version and its score to `relation`."""
    return with_scores(
        f"(SELECT *, {alias_version(alias)} AS model_version FROM {relation})"
    )


def quality_metrics(relation: str, group_by: str) -> str:
    """Compute counts, average precision and ROC AUC per group of scored, labelled rows."""
    return f"""(
        SELECT {group_by}, count(*) AS n_labelled, sum(is_fraud)::BIGINT AS n_fraud,
            CASE WHEN count(DISTINCT is_fraud) = 2 THEN avg(share_above) FILTER (is_fraud = 1) END AS pr_auc,
            CASE WHEN count(DISTINCT is_fraud) = 2
                 THEN avg(clean_up_to - clean_tied / 2) FILTER (is_fraud = 1) / sum(1 - is_fraud) END AS roc_auc
        FROM (
            SELECT *, avg(is_fraud) OVER (PARTITION BY {group_by} ORDER BY fraud_probability DESC) AS share_above,
                sum(1 - is_fraud) OVER (PARTITION BY {group_by} ORDER BY fraud_probability) AS clean_up_to,
                sum(1 - is_fraud) OVER (PARTITION BY {group_by}, fraud_probability) AS clean_tied
            FROM {relation} WHERE fraud_probability IS NOT NULL AND is_fraud IS NOT NULL)
        GROUP BY {group_by})"""


def unpivot_features(
    relation: str, features: Sequence[str], sql_type: str = "DOUBLE"
) -> str:
    """Unpivot `features` into `feature` and `value` columns, with one row per input row and feature."""
    names = ", ".join(f"'{name}'" for name in features)
    values = ", ".join(f"{name}::{sql_type}" for name in features)
    return f"(SELECT *, unnest([{names}]) AS feature, unnest([{values}]) AS value FROM {relation})"


DECILE_EDGES = """list_transform(
    quantile_cont(value, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]), lambda edge: round(edge, 9))"""

BIN_NUMBER = "len(list_filter(edges, lambda edge: edge <= value))"


def pair_with_baseline(relation: str) -> str:
    """Pair each batch after the first with its own copy of the first (baseline) batch."""
    return f"""(
        WITH logged AS MATERIALIZED (SELECT *, batch = min(batch) OVER () AS is_baseline FROM {relation})
        SELECT * FROM logged WHERE NOT is_baseline
        UNION ALL BY NAME
        SELECT * EXCLUDE (batch), unnest((SELECT list(DISTINCT batch) FROM logged WHERE NOT is_baseline)) AS batch
        FROM logged WHERE is_baseline)"""


def psi(
    pairs: str, group_by: str, numeric: Sequence[str] = (), text: Sequence[str] = ()
) -> str:
    """Compute the PSI per group and feature between the baseline (`is_baseline`) and current rows of `pairs`."""
    bin_queries = []
    if numeric:
        unpivoted = unpivot_features("pairs", numeric)
        bin_queries.append(f"""
            SELECT {group_by}, feature, is_baseline,
                CASE WHEN value IS NOT NULL THEN coalesce({BIN_NUMBER}, 0)::VARCHAR END AS cell
            FROM {unpivoted} LEFT JOIN (
                SELECT {group_by}, feature, {DECILE_EDGES} AS edges FROM {unpivoted} WHERE is_baseline
                GROUP BY {group_by}, feature) USING ({group_by}, feature)""")
    if text:
        unpivoted = unpivot_features("pairs", text, "VARCHAR")
        bin_queries.append(
            f"SELECT {group_by}, feature, is_baseline, value AS cell FROM {unpivoted}"
        )
    return f"""(
        WITH pairs AS MATERIALIZED {pairs},
        counts AS (
            SELECT {group_by}, feature, count(cell) FILTER (is_baseline) AS n,
                count(cell) FILTER (NOT is_baseline) AS m
            FROM ({" UNION ALL ".join(bin_queries)}) GROUP BY {group_by}, feature, cell),
        shares AS (
            SELECT *, greatest(n / nullif(sum(n) OVER whole, 0), 1e-6) AS r,
                greatest(m / nullif(sum(m) OVER whole, 0), 1e-6) AS c
            FROM counts WINDOW whole AS (PARTITION BY {group_by}, feature))
        SELECT {group_by}, feature, sum(n)::BIGINT AS n_baseline, sum(m)::BIGINT AS n_current,
            CASE WHEN sum(n) > 0 AND sum(m) > 0 THEN sum((c - r) * ln(c / r)) END AS psi
        FROM shares GROUP BY {group_by}, feature)"""


DRIFT_ALERT = "CASE WHEN psi > 0.2 THEN 'DRIFT' ELSE 'ok' END AS alert"


def ks_tests(relation: str) -> str:
    """Compare each batch with the first using the two-sample Kolmogorov-Smirnov test."""
    return f"""(
        WITH steps AS (
            SELECT batch, feature, value,
                count(value) FILTER (is_baseline) OVER so_far AS n_below,
                count(value) FILTER (is_baseline) OVER whole AS n,
                count(value) FILTER (NOT is_baseline) OVER so_far AS m_below,
                count(value) FILTER (NOT is_baseline) OVER whole AS m
            FROM {unpivot_features(pair_with_baseline(relation), MONITORED_INPUTS)}
            WINDOW whole AS (PARTITION BY batch, feature), so_far AS (PARTITION BY batch, feature ORDER BY value)),
        distances AS (
            SELECT batch, feature, n, m, max(abs(n_below / nullif(n, 0) - m_below / nullif(m, 0))) AS distance,
                distance * sqrt(n * m / nullif(n + m, 0)) AS x
            FROM steps GROUP BY batch, feature, n, m)
        SELECT batch, feature, n AS n_baseline, m AS n_current, distance AS ks_statistic,
            CASE WHEN x < 0.2 THEN 1 WHEN x >= 0.2 THEN least(1, greatest(0, 2 * list_sum(
                list_transform(range(1, 101), lambda k: pow(-1, k - 1) * exp(-2 * k * k * x * x))))) END AS p_value
        FROM distances)"""


def quality_with_alerts(relation: str) -> str:
    """Compute average precision for each batch with both classes, flagging drops relative to the first batch."""
    return f"""(
        WITH logged AS MATERIALIZED (FROM {relation})
        SELECT *, CASE WHEN pr_auc < 0.8::DOUBLE * baseline_pr_auc THEN 'QUALITY_DROP' ELSE 'ok' END AS alert
        FROM (
            SELECT batch, n_labelled, n_fraud, pr_auc,
                max(CASE WHEN batch = (SELECT min(batch) FROM logged) THEN pr_auc END) OVER () AS baseline_pr_auc
            FROM {quality_metrics("logged", "batch")} WHERE pr_auc IS NOT NULL))"""


def metrics(relation: str) -> str:
    """Compute the monitoring metrics for the batches in `relation`."""
    return f"""(
        WITH monitored AS MATERIALIZED (FROM {relation})
        SELECT batch, CASE feature WHEN 'fraud_probability' THEN 'prediction_psi' ELSE 'feature_psi' END AS metric,
            feature, psi AS value, {DRIFT_ALERT}
        FROM {psi(pair_with_baseline("monitored"), "batch", MONITORED_NUMERIC_COLUMNS, CATEGORICAL_INPUTS)}
        UNION ALL
        SELECT batch, 'feature_ks_pvalue', feature, p_value, 'ok' FROM {ks_tests("monitored")}
        UNION ALL
        SELECT batch, 'pr_auc', 'model', pr_auc, alert FROM {quality_with_alerts("monitored")}
        WHERE batch > (SELECT min(batch) FROM monitored))"""


HOLDOUT = f"(SELECT * FROM {split(with_features(HISTORY))} WHERE split = 'holdout')"
WEEKLY_SCORES = with_alias_scores("champion", with_weekly_batch(with_features(HISTORY)))
