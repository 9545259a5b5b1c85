"""Ranking metrics for fraud scores: the precision-recall curve and the metrics derived from it.

Rows are aggregated to counts per distinct score before sorting, so tied scores share a threshold and add no
cost. Every metric accepts grouping columns, so all batches, segments or models share one query plan.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    desc,
    floor,
    greatest,
    inline,
    lit,
    ln,
    max_by,
    struct,
    try_divide,
    when,
)

from txnrisk.columns import LABEL, SCORE
from txnrisk.functions.statistics import clamp, f_beta, total
from txnrisk.operators.running import with_running_totals
from txnrisk.runtime import broadcast_if_small, materialize

# The approximate metrics use a histogram of log-odds with at most 80,000 bins.
BINS_PER_LOG_ODDS = 1_000
MAX_LOG_ODDS = 40.0
DEFAULT_TOLERANCE = 0.002


def compute_threshold_curve(
    scored: DataFrame, by: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Return one row per group and distinct score, treating that score as an inclusive flagging `threshold`.

    `frauds` and `cleans` count the rows at the threshold, `tp` and `fp` the flagged rows, and `frauds_total`
    and `cleans_total` the whole group. Rows with a null score or label are grouped under a null threshold, where
    they contribute only to `scores` and `score_sum`. `weight` names an optional frequency weight column.
    """
    score, label = col(SCORE), col(LABEL)
    row_weight = when(score.isNotNull(), col(weight) if weight else lit(1))
    counts_df = scored.groupBy(
        *by, when(label.isNotNull(), score).alias("threshold")
    ).agg(
        total(when(label == 1, row_weight)).alias("frauds"),
        total(when(label == 0, row_weight)).alias("cleans"),
        total(row_weight).alias("scores"),
        F.sum(score * row_weight).alias("score_sum"),
    )
    curve_df = with_running_totals(
        counts_df, "threshold", {"frauds": by, "cleans": by}, descending=True
    )
    return curve_df.withColumnsRenamed(
        {"frauds_running": "tp", "cleans_running": "fp"}
    ).withColumns(
        {
            "precision": try_divide("tp", col("tp") + col("fp")),
            "recall": try_divide("tp", "frauds_total"),
        }
    )


def ranking_quality(
    scored: DataFrame, by: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Compute exact ranking metrics, one row per group.

    - `n_scored` and `avg_probability` cover all scored rows; `n_labelled` and `n_fraud` only labelled ones.
    - `pr_auc` is the step-wise average precision. MLlib's trapezoidal area can differ from it by more than the
      promotion margin. `roc_auc` gives ties half credit. Both are null unless both classes are present.
    - `best` is the curve point with the highest F2, with ties going to the lowest threshold; null without fraud.
    """
    fraud_count = col("frauds")
    non_fraud_count = col("cleans")
    tp = col("tp")
    n_fraud = total(fraud_count)
    n_non_fraud = total(non_fraud_count)
    has_both_classes = (n_fraud > 0) & (n_non_fraud > 0)
    f_score = f_beta(col("precision"), col("recall"))
    operating_point = struct(
        "threshold",
        "precision",
        "recall",
        f_score.alias("f_beta"),
        (tp + col("fp")).alias("n_flagged"),
    )
    return (
        compute_threshold_curve(scored, by, weight)
        .groupBy(*by)
        .agg(
            total("scores").alias("n_scored"),
            try_divide(F.sum("score_sum"), F.sum("scores")).alias("avg_probability"),
            (n_fraud + n_non_fraud).alias("n_labelled"),
            n_fraud.alias("n_fraud"),
            when(
                has_both_classes, F.sum(fraud_count * col("precision")) / n_fraud
            ).alias("pr_auc"),
            when(
                has_both_classes,
                F.sum(non_fraud_count * (tp - fraud_count / 2)) / n_fraud / n_non_fraud,
            ).alias("roc_auc"),
            max_by(
                operating_point,
                when(f_score.isNotNull(), struct(f_score, -col("threshold"))),
            ).alias("best"),
        )
    )


def compare_scores(
    df: DataFrame,
    scores: Mapping[int | str, Column],
    variant_col: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute `ranking_quality` for several score expressions on the same rows, with their keys in `variant_col`."""
    variants = [
        struct(lit(key).alias(variant_col), score.alias(SCORE))
        for key, score in scores.items()
    ]
    return ranking_quality(
        df.select(*by, LABEL, inline(array(*variants))), [variant_col, *by]
    )


def approximate_quality(
    scored: DataFrame, by: Sequence[str], tolerance: float = DEFAULT_TOLERANCE
) -> DataFrame:
    """Compute `n_labelled`, `n_fraud`, and `pr_auc` and `roc_auc` within `tolerance`, per group with labelled scores.

    One pass builds a fixed-bin histogram of the scores, so shuffle size does not grow with the row count. The
    order within a bin is unknown, which gives each metric a known error bound. The rare group that exceeds
    `tolerance`, because its scores fall into few bins, is computed exactly. The `by` columns must not be null.
    """
    valid_df = scored.dropna(subset=[SCORE, LABEL])
    estimates_df = materialize(_estimate_binned_metrics(valid_df, by))
    output_cols = [*by, "n_labelled", "n_fraud", "pr_auc", "roc_auc"]
    exceeds_tolerance = coalesce(col("error") > tolerance, lit(False))
    accepted_df = estimates_df.where(~exceeds_tolerance).select(*output_cols)
    fallback_keys_df = estimates_df.where(exceeds_tolerance).select(*by)
    if fallback_keys_df.isEmpty():
        return accepted_df
    exact_df = ranking_quality(
        valid_df.join(broadcast_if_small(fallback_keys_df), list(by), "left_semi"), by
    )
    return accepted_df.unionByName(exact_df.select(*output_cols))


def _estimate_binned_metrics(valid_df: DataFrame, by: Sequence[str]) -> DataFrame:
    score = col(SCORE)
    log_odds = when(score <= 0, -MAX_LOG_ODDS).when(score >= 1, MAX_LOG_ODDS)
    log_odds = log_odds.otherwise(
        clamp(ln(score / (1 - score)), -MAX_LOG_ODDS, MAX_LOG_ODDS)
    )
    bins_df = valid_df.groupBy(
        *by, floor(log_odds * BINS_PER_LOG_ODDS).alias("cell")
    ).agg(
        count_if(col(LABEL) == 1).alias("frauds"),
        count_if(col(LABEL) == 0).alias("cleans"),
        (F.min(score) == F.max(score)).alias("tied"),
    )
    desc_window = Window.partitionBy(*by).orderBy(desc("cell"))
    bins_df = bins_df.withColumns(
        {
            "tp": F.sum("frauds").over(desc_window),
            "fp": F.sum("cleans").over(desc_window),
        }
    )

    fraud_count, non_fraud_count, tp, fp = (
        col(name) for name in ("frauds", "cleans", "tp", "fp")
    )
    # At worst a fraud ranks first among its bin's frauds but below all its non-fraud rows; at best the reverse.
    min_precision = when(col("tied"), tp / (tp + fp)).otherwise(
        (tp - fraud_count + 1) / (tp - fraud_count + 1 + fp)
    )
    max_precision = when(col("tied"), tp / (tp + fp)).otherwise(
        try_divide(tp, tp + fp - non_fraud_count)
    )
    unordered_pairs = when(~col("tied"), fraud_count.cast("double") * non_fraud_count)
    n_fraud = F.sum(fraud_count)
    n_non_fraud = F.sum(non_fraud_count)
    has_both_classes = (n_fraud > 0) & (n_non_fraud > 0)
    pr_error = F.sum(fraud_count * (max_precision - min_precision) / 2) / n_fraud
    roc_error = total(unordered_pairs) / 2 / n_fraud / n_non_fraud
    return bins_df.groupBy(*by).agg(
        (n_fraud + n_non_fraud).alias("n_labelled"),
        n_fraud.alias("n_fraud"),
        when(
            has_both_classes,
            F.sum(fraud_count * (max_precision + min_precision) / 2) / n_fraud,
        ).alias("pr_auc"),
        when(
            has_both_classes,
            F.sum(non_fraud_count * (tp - fraud_count / 2)) / n_fraud / n_non_fraud,
        ).alias("roc_auc"),
        when(has_both_classes, greatest(pr_error, roc_error)).alias("error"),
    )
