"""DuckDB SQL reference queries for the exact (non-approximate) results of `drift`."""

from txnrisk.columns import MONITORED_NUMERIC_COLUMNS, SCORE, CATEGORICAL_INPUTS
from txnrisk.plans.shared_sql import (
    BIN_NUMBER,
    DECILE_EDGES,
    DRIFT_ALERT,
    pair_with_baseline,
    ks_tests,
    unpivot_features,
    psi,
)

_BASELINE_PAIRS = pair_with_baseline("prediction_log")
_FEATURE_VALUES = unpivot_features("prediction_log", MONITORED_NUMERIC_COLUMNS)
_BIN_EDGES = f"""(SELECT feature, {DECILE_EDGES} AS edges FROM {_FEATURE_VALUES}
    WHERE batch = (SELECT min(batch) FROM prediction_log) AND value IS NOT NULL GROUP BY feature)"""
_PSI_BAND = "CASE WHEN psi < 0.1 THEN 'stable' WHEN psi <= 0.2 THEN 'moderate' WHEN psi > 0.2 THEN 'significant' END"

NUMERIC_PSI = f"SELECT batch, feature, psi, {_PSI_BAND} AS band FROM {psi(_BASELINE_PAIRS, 'batch', MONITORED_NUMERIC_COLUMNS)}"

CATEGORICAL_PSI = f"SELECT batch, feature, psi, {_PSI_BAND} AS band FROM {psi(_BASELINE_PAIRS, 'batch', text=CATEGORICAL_INPUTS)}"

SCORE_PSI = f"SELECT batch, psi, {_PSI_BAND} AS band FROM {psi(_BASELINE_PAIRS, 'batch', [SCORE])}"

KS_TESTS = f"SELECT * FROM {ks_tests('prediction_log')}"

BASELINE_DECILES = f"""
    SELECT feature, edge_no::INT AS edge_no, edges[edge_no] AS edge
    FROM (SELECT feature, unnest(range(1, 10)) AS edge_no
        FROM (SELECT unnest({list(MONITORED_NUMERIC_COLUMNS)}) AS feature))
    LEFT JOIN {_BIN_EDGES} USING (feature)"""

BIN_SHARES = f"""
    SELECT batch, feature, bin_no::INT AS bin_no, count(value) FILTER (own_bin = bin_no) AS n_rows,
        n_rows / nullif(count(value), 0) AS share
    FROM (SELECT batch, feature, value, {BIN_NUMBER} AS own_bin, unnest(range(10)) AS bin_no
        FROM {_FEATURE_VALUES} JOIN {_BIN_EDGES} USING (feature))
    GROUP BY batch, feature, bin_no"""

CATEGORY_SHARES = f"""
    SELECT *, n_baseline / greatest(sum(n_baseline) OVER mix, 1) AS baseline_share,
        n_current / greatest(sum(n_current) OVER mix, 1) AS current_share
    FROM (
        SELECT batch, feature, value AS category, count(*) FILTER (is_baseline) AS n_baseline,
            count(*) FILTER (NOT is_baseline) AS n_current
        FROM {unpivot_features(_BASELINE_PAIRS, CATEGORICAL_INPUTS, "VARCHAR")} WHERE value IS NOT NULL GROUP BY batch, feature, value)
    WINDOW mix AS (PARTITION BY batch, feature)"""

_PREVIOUS_BATCHES = "(SELECT batch, lag(batch) OVER (ORDER BY batch) AS previous_batch FROM prediction_log GROUP BY batch)"
_CONSECUTIVE_PAIRS = f"""(
    SELECT p.* EXCLUDE (batch), s.*, p.batch = s.previous_batch AS is_baseline
    FROM prediction_log p JOIN {_PREVIOUS_BATCHES} s ON p.batch IN (s.batch, s.previous_batch)
    WHERE s.previous_batch IS NOT NULL)"""

CONSECUTIVE_PSI = f"""
    SELECT batch, feature, previous_batch, psi, {DRIFT_ALERT}
    FROM {psi(_CONSECUTIVE_PAIRS, "batch, previous_batch", MONITORED_NUMERIC_COLUMNS, CATEGORICAL_INPUTS)}"""

SEGMENT_PSI = f"""
    SELECT * FROM {psi(_BASELINE_PAIRS, "batch, merchant_category", ["amount", SCORE])}
    SEMI JOIN prediction_log USING (batch, merchant_category)"""
