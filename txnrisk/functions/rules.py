"""Threshold rules for alerts and model promotion. Metric comparisons are strict, and nulls never trigger a rule."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

# The population stability index (PSI) is stable below the first threshold and triggers an alert above the second.
PSI_STABLE_THRESHOLD = 0.1
PSI_ALERT_THRESHOLD = 0.2

# Minimum ratio of a batch's average precision to the baseline's.
QUALITY_FLOOR = 0.8

# A challenger must exceed the champion's average precision by more than this margin.
PROMOTION_MARGIN = 0.005

NO_ALERT = "ok"
DRIFT = "DRIFT"
QUALITY_DROP = "QUALITY_DROP"


def psi_band(psi: Column) -> Column:
    """Classify a PSI value as 'stable', 'moderate' or 'significant'. Return null if `psi` is null."""
    return (
        when(psi < PSI_STABLE_THRESHOLD, "stable")
        .when(psi > PSI_ALERT_THRESHOLD, "significant")
        .when(psi.isNotNull(), "moderate")
    )


def drift_alert(psi: Column, limit: float = PSI_ALERT_THRESHOLD) -> Column:
    """Return `DRIFT` if `psi` exceeds `limit`, otherwise `NO_ALERT`."""
    return when(psi > limit, DRIFT).otherwise(NO_ALERT)


def quality_alert(
    pr_auc: Column, baseline_pr_auc: Column, min_ratio: float = QUALITY_FLOOR
) -> Column:
    """Return `QUALITY_DROP` if average precision is below `min_ratio` times the baseline, otherwise `NO_ALERT`."""
    return when(pr_auc < min_ratio * baseline_pr_auc, QUALITY_DROP).otherwise(NO_ALERT)


def is_flagged(score: Column, threshold: Column | float | None) -> Column:
    """Return whether `score` is at or above the decision threshold, or false if either is null."""
    return coalesce(score >= lit(threshold).cast("double"), lit(False))


def should_promote(
    challenger_pr_auc: float | None,
    champion_pr_auc: float | None,
    margin: float = PROMOTION_MARGIN,
) -> bool:
    """Return whether the challenger's average precision exceeds the champion's by more than `margin`."""
    if challenger_pr_auc is None or champion_pr_auc is None:
        return False
    return challenger_pr_auc > champion_pr_auc + margin
