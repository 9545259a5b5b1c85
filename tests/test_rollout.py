"""Tests for challenger rollout and champion score calibration."""

import random
import uuid

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.awkward import generate_edge_case_tables, write_tables
from tests.compare import assert_matches_sql, assert_same_rows, run_sql
from txnrisk.columns import LABEL, PREDICTION_COLUMNS, SCORE
from txnrisk.operators.isotonic import (
    CALIBRATED_COL,
    fit_isotonic_knots,
    with_calibrated_probability,
)
from txnrisk.operators.revisions import get_latest_deliveries
from txnrisk.plans import calibration, rollout, rollout_sql, scoring, shared_sql
from txnrisk.runtime import create_local_df
from txnrisk.sources.inputs import read_input
from txnrisk.sources.layout import CALIBRATIONS, METRICS, PREDICTIONS
from txnrisk.sources.registry import CHAMPION, Registry
from txnrisk.sources.tables import Namespace


def make_tables_labelled_by_model(alias, awkward_dir, output_dir):
    """Write the edge-case tables, labelling the aliased model's top-scoring transactions as fraud."""
    scores_sql = shared_sql.with_alias_scores(
        alias, shared_sql.with_features(shared_sql.HISTORY)
    )
    fraud_ids = {
        txn_id
        for (txn_id,) in run_sql(
            f"SELECT transaction_id FROM {scores_sql} ORDER BY -{SCORE} LIMIT 99",
            awkward_dir,
        )
    }
    tables = generate_edge_case_tables()
    transactions = [
        row | {LABEL: int(row["transaction_id"] in fraud_ids)}
        for row in tables["card_transactions"]
    ]
    return write_tables(output_dir, tables | {"card_transactions": transactions})


def test_rollout_keeps_catalog_tables_readable_and_resumes_after_alias_update(
    spark, awkward_dir, tmp_path, stopping_before, stopping_after
):
    data_dir = make_tables_labelled_by_model("challenger", awkward_dir, tmp_path)
    database = f"test_{uuid.uuid4().hex}"

    def read_catalog_tables():
        return [
            sorted(map(repr, spark.table(f"{database}.{spec.name}").collect()))
            for spec in (PREDICTIONS, METRICS)
        ]

    with stopping_after("model_aliases"):
        rollout.champion_rollout(spark, data_dir, database)
    with stopping_after("model_aliases"):
        rollout.champion_rollout(spark, data_dir, database)
    namespace, (old_predictions, old_metrics) = (
        Namespace.named(spark, database),
        read_catalog_tables(),
    )
    assert (
        Registry(namespace).models().champion_version == 5
        and "model_version" not in old_predictions[0]
    )
    with stopping_before(METRICS.name):
        rollout.champion_rollout(spark, data_dir, database)
    new_predictions, metrics = read_catalog_tables()
    assert metrics == old_metrics and all(
        row.endswith("model_version=5)") for row in new_predictions
    )

    assert_matches_sql(
        rollout.champion_rollout(spark, data_dir, database),
        rollout_sql.ROLLOUT_EFFECTS,
        data_dir,
    )
    result = rollout.roll_out(
        namespace, read_input(spark, data_dir, "card_transactions"), "rollout"
    )
    assert (
        result.promoted,
        result.version_before,
        result.champion_after,
        result.retrain_needed,
    ) == (True, 2, 5, True)
    assert read_catalog_tables()[0] == new_predictions and len(new_predictions) == len(
        old_predictions
    )

    scoring.append_batch(
        namespace,
        get_latest_deliveries(read_input(spark, data_dir, "txn_arrivals")),
        "extra",
    )
    assert (
        spark.table(f"{database}.{PREDICTIONS.name}")
        .where("batch = 'extra'")
        .first()
        .model_version
        == 5
    )


def test_rejected_challenger_leaves_tables_and_aliases_unchanged(
    spark, awkward_dir, tmp_path
):
    data_dir = make_tables_labelled_by_model(CHAMPION, awkward_dir, tmp_path)
    database = f"test_{uuid.uuid4().hex}"
    batches = rollout.champion_rollout(spark, data_dir, database).collect()
    assert {
        (row.version_after, row.n_alerts_cleared, row.n_alerts_raised)
        for row in batches
    } == {(2, 0, 0)}
    namespace = Namespace.named(spark, database)
    assert [
        namespace.table(spec).current().number for spec in (PREDICTIONS, METRICS)
    ] == [1, 1]
    assert namespace.table(PREDICTIONS).read().columns == list(PREDICTION_COLUMNS)
    assert len(Registry(namespace).models().alias_moves) == len(
        generate_edge_case_tables()["model_aliases"]
    )


def reference_isotonic_fit(pairs):
    """Fit isotonic regression with the max-min formula: max over i <= k of min over j >= k of mean(labels[i..j])."""
    scores, score_indices = np.unique(
        [score for score, _ in pairs], return_inverse=True
    )
    cum_frauds = np.append(
        0, np.bincount(score_indices, [label for _, label in pairs]).cumsum()
    )
    cum_counts = np.append(0, np.bincount(score_indices).cumsum())
    means = [
        (cum_frauds[n:] - cum_frauds[:n, None])
        / (cum_counts[n:] - cum_counts[:n, None])
        for n in range(1, len(cum_counts))
    ]
    return scores, [interval_means.min(axis=1).max() for interval_means in means]


@pytest.mark.parametrize(
    "broadcast_limit", [1_000, 0], ids=["knots broadcast", "knots joined"]
)
@pytest.mark.usefixtures("every_key_busy")
def test_distributed_isotonic_fit_matches_least_squares_reference(
    spark, broadcast_limit
):
    rng = random.Random(0)
    pairs = [
        (score := rng.randrange(10, 200) / 210, int(rng.random() < score**2))
        for _ in range(900)
    ]
    records = [
        {SCORE: score, LABEL: label}
        for score, label in [*pairs, (None, 1), (0.5, None)]
    ]
    knots = fit_isotonic_knots(
        create_local_df(spark, records, f"{SCORE} double, {LABEL} long")
    )
    test_scores = [
        0.0,
        1.0,
        *(score for score, _ in pairs),
        *(rng.random() for _ in range(200)),
    ]
    scores_df = create_local_df(
        spark, [{SCORE: score} for score in [*test_scores, None]], f"{SCORE} double"
    )
    expected = [
        *zip(
            test_scores, np.interp(test_scores, *reference_isotonic_fit(pairs)).tolist()
        ),
        (None, None),
    ]
    actual = with_calibrated_probability(scores_df, knots, broadcast_limit).collect()
    assert len(actual) == len(expected) and dict(actual) == pytest.approx(
        dict(expected), abs=1e-12
    )


def test_holdout_calibration_is_applied_to_all_transactions(spark, awkward_dir):
    holdout = run_sql(
        f"SELECT {SCORE}, {LABEL} FROM {shared_sql.with_alias_scores(CHAMPION, shared_sql.HOLDOUT)}",
        awkward_dir,
    )
    scored_rows = run_sql(
        f"SELECT transaction_id, model_version, {SCORE} FROM {shared_sql.WEEKLY_SCORES}",
        awkward_dir,
    )
    curve = reference_isotonic_fit(holdout)
    expected = [(*row, float(np.interp(row[-1], *curve))) for row in scored_rows]
    assert_same_rows(
        calibration.recalibrate_champion(spark, awkward_dir).collect(), expected
    )


def test_calibration_replaces_only_its_model_version_and_requires_holdout(
    spark, awkward_dir, empty_dir
):
    namespace = scoring.create_registry_namespace(spark, awkward_dir)
    history_df = read_input(spark, awkward_dir, "card_transactions")
    calibration.calibrate_champion(namespace, history_df)
    Registry(namespace).set_alias(CHAMPION, 7)
    for df in (history_df, history_df.withColumn(LABEL, lit(None).cast("long"))):
        calibration.calibrate_champion(namespace, df)
    assert {
        row.model_version for row in namespace.table(CALIBRATIONS).read().collect()
    } == {2}
    scores_df = spark.range(1).select(lit(0.5).alias(SCORE))
    assert (
        calibration.with_stored_calibration(namespace, scores_df, 7).first()[
            CALIBRATED_COL
        ]
        is None
    )
    assert calibration.recalibrate_champion(spark, empty_dir).collect() == []
