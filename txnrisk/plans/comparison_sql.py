"""DuckDB SQL reference queries for `comparison`."""

from txnrisk.columns import MODEL_INPUTS
from txnrisk.plans.shared_sql import (
    HISTORY,
    HOLDOUT,
    alias_threshold,
    alias_version,
    with_weekly_batch,
    with_features,
    quality_metrics,
    with_scores,
    with_alias_scores,
)


def _score_with_all_versions(relation: str) -> str:
    return with_scores(
        f"(SELECT *, unnest((SELECT list(model_version) FROM model_versions)) AS model_version FROM {relation})"
    )


SEQUENTIAL_GATE_DECISIONS = f"""
    WITH RECURSIVE entrants AS MATERIALIZED (
        SELECT model_version, pr_auc, row_number() OVER (ORDER BY created_at, model_version) AS turn
        FROM model_versions LEFT JOIN {quality_metrics(_score_with_all_versions(HOLDOUT), "model_version")}
            USING (model_version)),
    turns AS (
        SELECT turn, model_version, pr_auc, NULL::BIGINT AS incumbent_version, NULL::DOUBLE AS incumbent_pr_auc,
            true AS promoted, model_version AS champion_after
        FROM entrants WHERE turn = 1
        UNION ALL
        SELECT e.turn, e.model_version, e.pr_auc, holder.model_version, holder.pr_auc,
            coalesce(e.pr_auc > holder.pr_auc + 0.005, false),
            CASE WHEN e.pr_auc > holder.pr_auc + 0.005 THEN e.model_version ELSE holder.model_version END
        FROM turns JOIN entrants e ON e.turn = turns.turn + 1
        JOIN entrants holder ON holder.model_version = turns.champion_after)
    SELECT * EXCLUDE (turn) FROM turns"""

WEEKLY_VERSION_QUALITY = f"""
    WITH scores AS MATERIALIZED {_score_with_all_versions(with_weekly_batch(with_features(HISTORY)))}
    SELECT model_version, batch, n_rows, avg_probability, pr_auc, roc_auc
    FROM (SELECT model_version, batch, count(*) AS n_rows, avg(fraud_probability) AS avg_probability
        FROM scores GROUP BY model_version, batch)
    LEFT JOIN {quality_metrics("scores", "model_version, batch")} USING (model_version, batch)"""

DECISION_DISAGREEMENTS = f"""
    SELECT transaction_id, a.amount, a.is_fraud, a.fraud_probability AS champion_probability,
        b.fraud_probability AS challenger_probability,
        CASE WHEN b.fraud_probability >= {alias_threshold("challenger")} THEN 'newly_flagged'
             ELSE 'newly_cleared' END AS swap
    FROM {with_alias_scores("champion", with_features(HISTORY))} a
    JOIN {with_alias_scores("challenger", with_features(HISTORY))} b USING (transaction_id)
    WHERE a.model_version <> b.model_version
        AND coalesce(a.fraud_probability >= {alias_threshold("champion")}, false)
            <> coalesce(b.fraud_probability >= {alias_threshold("challenger")}, false)"""

_ABLATED_COLUMNS = ", ".join(
    f"CASE WHEN blanked <> '{name}' THEN {name} END AS {name}" for name in MODEL_INPUTS
)
_ABLATED_ROWS = f"""(SELECT * REPLACE ({_ABLATED_COLUMNS})
    FROM (SELECT *, unnest({["nothing", *MODEL_INPUTS]}) AS blanked FROM {HOLDOUT}))"""

ABLATION_EFFECTS = f"""
    WITH scores AS MATERIALIZED {with_alias_scores("champion", _ABLATED_ROWS)},
    measured AS {quality_metrics("scores", "blanked")},
    changes AS (
        SELECT a.blanked, avg(abs(a.fraud_probability - b.fraud_probability)) AS mean_abs_change
        FROM scores a JOIN scores b USING (transaction_id) WHERE b.blanked = 'nothing' GROUP BY a.blanked)
    SELECT blanked AS feature, (SELECT pr_auc FROM measured WHERE blanked = 'nothing') AS full_pr_auc,
        pr_auc, mean_abs_change
    FROM (SELECT unnest({list(MODEL_INPUTS)}) AS blanked)
    LEFT JOIN measured USING (blanked) LEFT JOIN changes USING (blanked)"""

_ROWS_BY_TREE_COUNT = f"""(SELECT *, {alias_version("champion")} AS model_version,
    unnest((SELECT list(n_trees) FROM sizes)) AS n_trees FROM {HOLDOUT})"""

QUALITY_BY_TREE_COUNT = f"""
    WITH sizes AS MATERIALIZED (
        SELECT unnest(list_append(range(20, count(*), 20), count(*)))::INT AS n_trees
        FROM model_trees WHERE model_version = {alias_version("champion")})
    SELECT n_trees, pr_auc, roc_auc, coalesce(pr_auc + 0.005 >= max(pr_auc) OVER (), false) AS near_best
    FROM sizes LEFT JOIN {quality_metrics(with_scores(_ROWS_BY_TREE_COUNT, first_trees="n_trees"), "n_trees")} USING (n_trees)"""
