"""Compare registered models on the same transactions: promotion checks, backtests and ablations."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    explode,
    lit,
    posexplode,
    when,
)

from txnrisk.columns import LABEL, MODEL_INPUTS, SCORE
from txnrisk.functions.clock import timestamp_literal
from txnrisk.functions.rules import PROMOTION_MARGIN, should_promote, is_flagged
from txnrisk.operators.ensemble import TreeEnsemble
from txnrisk.operators.features import with_features, with_weekly_batch
from txnrisk.operators.ranking import compare_scores, ranking_quality
from txnrisk.operators.split import find_time_split
from txnrisk.plans.datasets import filter_labelled
from txnrisk.plans.features import LOOKBACK, build_history_features
from txnrisk.runtime import (
    collect_small,
    run_concurrently,
    create_local_df,
    materialize,
)
from txnrisk.sources.inputs import read_input
from txnrisk.sources.registry import CHALLENGER, CHAMPION, Models

TREES_PER_STEP = 20


def load_holdout_features(spark: SparkSession, data_dir: str) -> tuple[DataFrame, int]:
    """Read the transaction history and apply `build_holdout_features` to it."""
    return build_holdout_features(read_input(spark, data_dir, "card_transactions"))


def build_holdout_features(transactions: DataFrame) -> tuple[DataFrame, int]:
    """Return the latest 20% of labelled transactions with their features, and the row count.

    Features are computed starting one week before the holdout period, since older rows cannot affect them.
    """
    split = find_time_split(
        filter_labelled(transactions)
        .select("transaction_id", "event_ts", LABEL)
        .distinct()
    )
    if split.last_time is not None:
        transactions = transactions.where(
            col("event_ts") >= timestamp_literal(split.last_time - LOOKBACK)
        )
    return (
        filter_labelled(with_features(transactions)).where(~split.is_train),
        split.n_holdout,
    )


def compute_average_precisions(
    df: DataFrame, models: Mapping[int, TreeEnsemble]
) -> dict[int, float | None]:
    """Return each model's average precision on the labelled feature rows, or None unless both classes are present."""
    if not models:
        return {}
    scores = {version: model.probability() for version, model in models.items()}
    metric_rows = collect_small(
        compare_scores(df, scores, "model").select("model", "pr_auc")
    )
    return dict.fromkeys(models) | dict(metric_rows)


def gate_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the promotion gate for each model version in order, reporting which would have become champion."""
    models = Models.of_inputs(spark, data_dir)
    holdout_df, _ = load_holdout_features(spark, data_dir)
    pr_auc = compute_average_precisions(holdout_df, models.ensembles(models.versions))
    decisions, incumbent = [], None
    for version in models.versions:
        promoted = incumbent is None or should_promote(
            pr_auc[version], pr_auc[incumbent]
        )
        decision = {
            "model_version": version,
            "pr_auc": pr_auc[version],
            "incumbent_version": incumbent,
            "incumbent_pr_auc": pr_auc.get(incumbent),
            "promoted": promoted,
        }
        incumbent = version if promoted else incumbent
        decisions.append({**decision, "champion_after": incumbent})
    schema = """model_version bigint, pr_auc double, incumbent_version bigint, incumbent_pr_auc double,
        promoted boolean, champion_after bigint"""
    return create_local_df(spark, decisions, schema)


def version_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean score and ranking metrics of each registered version for each week of the history."""
    models = Models.of_inputs(spark, data_dir)
    scores = {
        version: model.probability()
        for version, model in models.ensembles(models.versions).items()
    }
    weekly_df = with_weekly_batch(
        build_history_features(spark, data_dir),
        read_input(spark, data_dir, "card_transactions"),
    )
    return compare_scores(weekly_df, scores, "model_version", ["batch"]).select(
        col("model_version").cast("long"),
        "batch",
        col("n_scored").alias("n_rows"),
        "avg_probability",
        "pr_auc",
        "roc_auc",
    )


def decision_swaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transactions whose decision would change if the challenger replaced the champion."""
    models = Models.of_inputs(spark, data_dir)
    versions = {alias: models.resolve(alias) for alias in (CHAMPION, CHALLENGER)}
    if len(set(versions.values()) - {None}) < 2:
        schema = """transaction_id bigint, amount double, is_fraud bigint, champion_probability double,
            challenger_probability double, swap string"""
        return create_local_df(spark, [], schema)
    ensembles = models.ensembles(versions.values())
    scores = [
        ensembles[version].probability().alias(f"{alias}_probability")
        for alias, version in versions.items()
    ]
    flags = {
        alias: is_flagged(col(f"{alias}_probability"), models.threshold(version))
        for alias, version in versions.items()
    }
    swap_type = when(flags[CHALLENGER], "newly_flagged").otherwise("newly_cleared")
    # Drop rows by exploding a null. Spark would push a filter below the projection and compute the scores twice.
    swap_if_changed = explode(
        when(flags[CHAMPION] != flags[CHALLENGER], array(swap_type))
    )
    scored_df = build_history_features(spark, data_dir).select(
        "transaction_id", "amount", LABEL, *scores
    )
    return scored_df.withColumn("swap", swap_if_changed)


def feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the champion's holdout PR AUC and score change with each input nulled, simulating a failed lookup."""
    champion = Models.of_inputs(spark, data_dir).champion()
    holdout_df, _ = load_holdout_features(spark, data_dir)
    ablated_scores = [
        champion.probability(without=name).alias(name) for name in MODEL_INPUTS
    ]
    scored_df = materialize(
        holdout_df.select(LABEL, champion.probability().alias("full"), *ablated_scores)
    )
    variants = {name: col(name) for name in ("full", *MODEL_INPUTS)}
    change_exprs = [
        avg(F.abs(col(name) - col("full"))).alias(name) for name in MODEL_INPUTS
    ]
    pr_auc, mean_abs_change = run_concurrently(
        spark,
        [
            lambda: dict(
                collect_small(
                    compare_scores(scored_df, variants, "variant").select(
                        "variant", "pr_auc"
                    )
                )
            ),
            scored_df.agg(*change_exprs).first,
        ],
    )
    full_pr_auc = pr_auc.get("full")
    rows = [
        {
            "feature": name,
            "full_pr_auc": full_pr_auc,
            "pr_auc": pr_auc.get(name),
            "mean_abs_change": mean_abs_change[name],
        }
        for name in MODEL_INPUTS
    ]
    return create_local_df(
        spark,
        rows,
        "feature string, full_pr_auc double, pr_auc double, mean_abs_change double",
    )


def boosting_curve(
    spark: SparkSession, data_dir: str, step: int = TREES_PER_STEP
) -> DataFrame:
    """Return the champion's holdout metrics by tree count.

    `near_best` marks tree counts whose PR AUC is within the promotion margin of the best.
    """
    champion = Models.of_inputs(spark, data_dir).champion()
    tree_counts = [*range(step, len(champion.trees), step), len(champion.trees)]
    holdout_df, _ = load_holdout_features(spark, data_dir)
    staged_df = holdout_df.select(
        LABEL,
        posexplode(champion.staged_probabilities(tree_counts)).alias("stage", SCORE),
    )
    metrics_df = (
        ranking_quality(staged_df, ["stage"])
        .select("stage", "pr_auc", "roc_auc")
        .dropna()
    )
    metrics_by_stage = {row.stage: row.asDict() for row in collect_small(metrics_df)}
    best_pr_auc = max(
        (point["pr_auc"] for point in metrics_by_stage.values()), default=None
    )
    points = [
        {"n_trees": n_trees, **metrics_by_stage.get(stage, {})}
        for stage, n_trees in enumerate(tree_counts)
    ]
    near_best = coalesce(
        col("pr_auc") + PROMOTION_MARGIN >= lit(best_pr_auc), lit(False)
    )
    return create_local_df(
        spark, points, "n_trees int, pr_auc double, roc_auc double"
    ).withColumn("near_best", near_best)
