"""DuckDB SQL reference queries for the `promotion` results that do not require training."""

from txnrisk.plans.shared_sql import (
    HOLDOUT,
    alias_version,
    quality_metrics,
    with_alias_scores,
)

REGISTERED_CHALLENGER_DECISION = f"""
    WITH holdout AS MATERIALIZED {HOLDOUT}
    SELECT *, coalesce(challenger_pr_auc > champion_pr_auc + 0.005, false) AS promoted,
        CASE WHEN promoted THEN challenger_version ELSE champion_version END AS champion_after
    FROM (
        SELECT {alias_version("champion")} AS champion_version, {alias_version("challenger")} AS challenger_version,
            (SELECT count(*) FROM holdout) AS n_holdout,
            (SELECT pr_auc FROM {quality_metrics(with_alias_scores("champion", "holdout"), "split")}) AS champion_pr_auc,
            (SELECT pr_auc FROM {quality_metrics(with_alias_scores("challenger", "holdout"), "split")}) AS challenger_pr_auc)"""
