"""Tests for quality and drift metrics against hand-computed values, and for alert and promotion thresholds."""

import pytest
from pyspark.sql.functions import lit

from txnrisk.columns import LABEL, SCORE
from txnrisk.functions.rules import drift_alert, should_promote, psi_band, quality_alert
from txnrisk.operators.boosting import compute_class_balance
from txnrisk.operators.ranking import approximate_quality, ranking_quality
from txnrisk.operators.stability import stability_index
from txnrisk.runtime import create_local_df


def approx_six_places(value):
    return pytest.approx(value, abs=1e-6)


def make_scored_df(spark, scores, labels):
    rows = [{SCORE: score, LABEL: label} for score, label in zip(scores, labels)]
    return create_local_df(spark, rows, f"{SCORE} double, {LABEL} long")


def make_two_sample_df(spark, baseline, current, data_type="double"):
    rows = [
        {"side": side, "x": x}
        for side, sample in (("old", baseline), ("new", current))
        for x in sample
    ]
    return create_local_df(spark, rows, f"side string, x {data_type}")


def compute_psi(df, **kwargs):
    return (
        stability_index(df.where("side = 'old'"), df.where("side = 'new'"), **kwargs)
        .first()
        .psi
    )


def test_average_precision_is_stepwise(spark):
    quality = ranking_quality(
        make_scored_df(spark, [0.1, 0.4, 0.35, 0.8, None, 0.9], [0, 0, 1, 1, 1, None])
    ).first()
    assert (quality.n_scored, quality.n_labelled, quality.n_fraud) == (5, 4, 2)
    assert (quality.pr_auc, quality.roc_auc) == approx_six_places((0.833333, 0.75))
    assert tuple(quality.best) == approx_six_places((0.35, 0.666667, 1.0, 0.909091, 3))


def test_tied_scores_share_one_threshold(spark):
    quality = ranking_quality(make_scored_df(spark, [0.3] * 4, [0, 0, 1, 1])).first()
    assert (quality.pr_auc, quality.roc_auc) == (0.5, 0.5)


@pytest.mark.parametrize("label, threshold", [(0, None), (1, 0.2)])
def test_auc_is_null_for_single_class(spark, label, threshold):
    quality_df = ranking_quality(make_scored_df(spark, [0.2, 0.7], [label, label]))
    assert tuple(quality_df.select("pr_auc", "roc_auc", "best.threshold").first()) == (
        None,
        None,
        threshold,
    )


def test_approximate_quality_is_exact_for_tightly_clustered_scores(spark):
    scored_df = spark.range(4000).selectExpr(
        "if(id % 2 = 0, 'crowded', 'spread') AS batch",
        f"if(id % 2 = 0, 0.6 + id * 1e-9, id / 4000) AS {SCORE}",
        f"bigint(id > 3000 AND id % 3 = 0) AS {LABEL}",
    )
    exact, approximate = (
        {
            row.batch: (row.pr_auc, row.roc_auc)
            for row in quality_fn(scored_df, ["batch"]).collect()
        }
        for quality_fn in (ranking_quality, approximate_quality)
    )
    assert approximate == {
        "crowded": approx_six_places(exact["crowded"]),
        "spread": pytest.approx(exact["spread"], abs=0.002),
    }


@pytest.mark.parametrize(
    "baseline, current, expected",
    [
        ("aabb", "abbb", 0.274653),
        ("ab", "ac", 13.122337),
        ("ac", "ab", 13.122337),
        ("abb", "babbab", 0.0),
    ],
)
def test_categorical_psi(spark, baseline, current, expected):
    assert compute_psi(
        make_two_sample_df(spark, baseline, current, "string"), text=["x"]
    ) == approx_six_places(expected)


def test_value_on_bin_edge_falls_in_upper_bin(spark):
    assert compute_psi(
        make_two_sample_df(spark, [1, 2, 3, 4], [1, 2.5, 3, 9]), numeric=["x"], bins=2
    ) == approx_six_places(0.274653)


def test_psi_is_zero_for_increase_over_constant_baseline(spark):
    assert (
        compute_psi(
            make_two_sample_df(spark, [0, 0, 0, 0], [5, 6, 7, 8]), numeric=["x"]
        )
        == 0.0
    )


def test_alert_thresholds_are_exclusive(spark):
    def evaluate_rule(rule, values):
        return list(
            spark.range(1)
            .select(*(rule(lit(value).cast("double")) for value in values))
            .first()
        )

    assert evaluate_rule(drift_alert, [0.2, 0.200001, None]) == ["ok", "DRIFT", "ok"]
    assert evaluate_rule(
        lambda value: quality_alert(value, lit(0.5)), [0.4, 0.39, None]
    ) == ["ok", "QUALITY_DROP", "ok"]
    assert evaluate_rule(psi_band, [0.09, 0.1, 0.2, 0.21, None]) == [
        "stable",
        "moderate",
        "moderate",
        "significant",
        None,
    ]


@pytest.mark.parametrize(
    "challenger, champion, promoted",
    [
        (0.5, 0.5, False),
        (0.505, 0.5, False),
        (0.506, 0.5, True),
        (None, 0.5, False),
        (0.9, None, False),
    ],
)
def test_promotion_requires_improvement_above_margin(challenger, champion, promoted):
    assert should_promote(challenger, champion) is promoted


@pytest.mark.parametrize("frauds, weight", [(2, 4.0), (0, 8.0)])
def test_class_weight(spark, frauds, weight):
    labels = [0] * 8 + [1] * frauds
    assert (
        compute_class_balance(make_scored_df(spark, labels, labels))
        .first()
        .scale_pos_weight
        == weight
    )
