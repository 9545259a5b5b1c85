"""Tests for the table output of batch jobs, including failure recovery and idempotent reruns."""

import json
from datetime import datetime, timedelta

import pytest
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    average_precision,
    run_sql,
)
from tests.test_training import SMALL_PARAMS
from txnrisk import cli
from txnrisk.columns import LABEL, SCORE
from txnrisk.operators.revisions import get_latest_deliveries
from txnrisk.plans import (
    datasets_sql,
    features,
    features_sql,
    lifecycle,
    lifecycle_sql,
    monitoring,
    monitoring_sql,
    scoring,
    scoring_sql,
    shared_sql,
)
from txnrisk.plans.datasets import joined_examples, looked_up_examples
from txnrisk.runtime import create_local_df
from txnrisk.sources.inputs import SCHEMAS, read_input
from txnrisk.sources.layout import FEATURES, METRICS, PREDICTIONS, TRANSACTIONS
from txnrisk.sources.registry import Registry
from txnrisk.sources.tables import Table


@pytest.fixture
def inputs(spark, awkward_dir):
    return {name: read_input(spark, awkward_dir, name) for name in SCHEMAS}


def test_feature_table_records_keys_and_excludes_label(spark, awkward_dir):
    version = (
        features.create_feature_namespace(spark, awkward_dir).table(FEATURES).current()
    )
    assert version.properties["primary_key"] == ["transaction_id", "event_ts"]
    assert version.properties["time_key"] == "event_ts"
    assert LABEL not in version.columns


def test_feature_upsert_writes_only_affected_rows(
    spark, inputs, awkward_dir, monkeypatch
):
    namespace = features.create_feature_namespace(spark, awkward_dir)
    table = namespace.table(FEATURES)
    late_df = (
        inputs["txn_arrivals"]
        .where("customer_id = 1 AND transaction_id >= 2000")
        .orderBy("event_ts")
        .limit(1)
    )
    late_ts = f"TIMESTAMP_NTZ '{late_df.first().event_ts}'"
    affected_df = table.read().where(
        f"customer_id = 1 AND event_ts > {late_ts} AND event_ts <= {late_ts} + INTERVAL 7 DAYS"
    )
    upsert_counts, original_upsert = [], Table.upsert

    def spy_upsert(table, rows, replaced):
        upsert_counts.append(rows.count())
        original_upsert(table, rows, replaced)

    monkeypatch.setattr(Table, "upsert", spy_upsert)
    for _ in range(2):
        features.upsert_features(namespace, late_df)
    assert upsert_counts == [1 + affected_df.count(), 0]


def test_lookups_return_one_row_after_backfilling_corrected_timestamp(
    spark, namespace, awkward_dir
):
    original = {
        "transaction_id": 1,
        "customer_id": 1,
        "event_ts": datetime(2025, 1, 1),
        "amount": 5.0,
        LABEL: 1,
    }
    corrected = {**original, "event_ts": datetime(2025, 1, 8), "amount": 7.0}
    original_df, corrected_df = (
        create_local_df(spark, [row], SCHEMAS["card_transactions"])
        for row in (original, corrected)
    )
    features.store_features(namespace, original_df)
    features.backfill_features(
        namespace, corrected_df, datetime(2025, 1, 6), datetime(2025, 1, 13)
    )
    assert namespace.table(FEATURES).read().count() == 2

    for build_examples in (looked_up_examples, joined_examples):
        assert [
            row.amount for row in build_examples(namespace, corrected_df).collect()
        ] == [7.0]
    Registry(namespace).import_from(awkward_dir)
    request = {"request_id": 0, "transaction_id": 1, "lookup_ts": datetime(2025, 2, 1)}
    assert (
        scoring.score_requests(
            namespace, create_local_df(spark, [request], SCHEMAS["score_requests"])
        ).count()
        == 1
    )

    delivery = {**corrected, "arrival_id": 0, "arrived_at": datetime(2025, 2, 1)}
    features.upsert_features(
        namespace, create_local_df(spark, [delivery], SCHEMAS["txn_arrivals"])
    )
    assert [
        (row.amount, row.amount_zscore)
        for row in namespace.table(FEATURES).read().collect()
    ] == [(7.0, 0.0)]


def test_scoring_requires_champion(namespace, inputs):
    with pytest.raises(LookupError, match="champion"):
        scoring.store_predictions(namespace, inputs["card_transactions"])


def test_append_batch_overwrites_existing_batch(spark, inputs, awkward_dir):
    namespace = scoring.create_prediction_log_namespace(spark, awkward_dir)
    Registry(namespace).import_from(awkward_dir)
    deliveries_df = get_latest_deliveries(inputs["txn_arrivals"])
    special_char_batch = "it's \\ new"
    for batch in ("drifted", special_char_batch, "drifted"):
        scoring.append_batch(namespace, deliveries_df, batch)
    scoring.append_batch(namespace, deliveries_df.limit(0), special_char_batch)
    assert_matches_sql(
        namespace.table(PREDICTIONS).read(),
        scoring_sql.APPENDED_PREDICTIONS,
        awkward_dir,
    )


def test_rescoring_updates_stale_features_and_scores(spark, inputs, awkward_dir):
    namespace = scoring.create_scored_namespace(spark, awkward_dir)
    changed_counts = [
        scoring.rescore_stale(namespace, inputs["txn_arrivals"]).count()
        for _ in range(2)
    ]
    assert changed_counts[0] > changed_counts[1] == 0
    predictions_df = namespace.table(PREDICTIONS).read()
    rebuilt_sql = shared_sql.with_alias_scores(
        "champion",
        shared_sql.with_weekly_batch(shared_sql.with_features(shared_sql.MERGED)),
    )
    assert_matches_sql(
        predictions_df,
        f"SELECT {', '.join(predictions_df.columns)} FROM {rebuilt_sql}",
        awkward_dir,
    )


def test_reassigning_late_transaction_to_another_customer_restores_scores(
    spark, inputs, awkward_dir, stopping_before
):
    namespace = scoring.create_scored_namespace(spark, awkward_dir)
    original_predictions = namespace.table(PREDICTIONS).read().collect()
    latest_txn = (
        inputs["card_transactions"]
        .where("customer_id = 1")
        .orderBy("event_ts", ascending=False)
        .first()
    )
    late_txn = {
        **latest_txn.asDict(),
        "transaction_id": 9,
        "event_ts": latest_txn.event_ts - timedelta(days=1),
        "amount": 9e4,
    }
    late_txn |= {"arrival_id": 1, "arrived_at": datetime(2026, 2, 1)}
    late_df, late_and_correction_df = (
        create_local_df(spark, rows, SCHEMAS["txn_arrivals"])
        for rows in (
            [late_txn],
            [late_txn, {**late_txn, "customer_id": 777, "arrival_id": 2}],
        )
    )
    assert scoring.rescore_stale(namespace, late_df).count() > 0
    with stopping_before(PREDICTIONS.name):
        scoring.rescore_stale(namespace, late_and_correction_df)
    scoring.rescore_stale(namespace, late_and_correction_df)
    assert_same_rows(
        namespace.table(PREDICTIONS).read().where("transaction_id != 9").collect(),
        original_predictions,
    )


def test_monitor_reuses_baseline_and_rejects_missing_baseline(namespace, inputs):
    prediction_log_df = inputs["prediction_log"]
    assert (
        monitoring.run_monitor(
            namespace, prediction_log_df.where("batch <> 'Base'")
        ).baseline
        == "again"
    )
    assert monitoring.run_monitor(namespace, prediction_log_df).baseline == "again"
    with pytest.raises(LookupError, match="no rows"):
        monitoring.run_monitor(namespace, prediction_log_df, "misspelt")


def test_scheduled_run_resumes_after_failure_between_stages(
    spark, inputs, awkward_dir, stopping_before
):
    namespace = scoring.create_registry_namespace(spark, awkward_dir)
    with stopping_before(METRICS.name):
        lifecycle.run_scheduled_scoring(
            namespace, inputs["card_transactions"], "monday"
        )
    lifecycle.run_scheduled_scoring(namespace, inputs["card_transactions"], "monday")
    assert namespace.table(PREDICTIONS).current().number == 1
    assert_matches_sql(
        monitoring.read_metrics(namespace), lifecycle_sql.WEEKLY_METRICS, awkward_dir
    )


def test_deployment_resumes_without_rerunning_completed_stages(
    spark, namespace, awkward_dir, stopping_before
):
    for table_name in (FEATURES.name, "model_aliases", METRICS.name):
        with stopping_before(table_name):
            lifecycle.full_lifecycle_run(spark, awkward_dir, namespace, SMALL_PARAMS)
    weeks = lifecycle.full_lifecycle_run(
        spark, awkward_dir, namespace, SMALL_PARAMS
    ).collect()
    assert {
        namespace.table(spec).current().number
        for spec in (TRANSACTIONS, FEATURES, PREDICTIONS, METRICS)
    } == {1}

    expected_sql = f"""SELECT batch, 1, count(*), sum(is_fraud),
            (SELECT count(*) FROM ({lifecycle_sql.WEEKLY_METRICS}) m
             WHERE m.batch = t.batch AND metric = 'feature_psi' AND alert = 'DRIFT')
        FROM {shared_sql.with_weekly_batch(shared_sql.HISTORY)} t GROUP BY batch"""
    assert_same_rows([week[:5] for week in weeks], run_sql(expected_sql, awkward_dir))
    predictions = namespace.table(PREDICTIONS).read().collect()
    for week in weeks:
        score_label_pairs = [
            (row[SCORE], row[LABEL]) for row in predictions if row.batch == week.batch
        ]
        assert week.avg_probability == pytest.approx(
            sum(score for score, _ in score_label_pairs) / len(score_label_pairs)
        )
        assert week.pr_auc == pytest.approx(average_precision(score_label_pairs))
        assert (week.prediction_psi is None) == (week.batch == "week_00")


def test_alerts_trigger_retraining_and_promotion(spark, awkward_dir):
    (row,) = lifecycle.retrain_on_alert(spark, awkward_dir, SMALL_PARAMS).collect()
    assert row.n_alerts == len(run_sql(monitoring_sql.FIRED_ALERTS, awkward_dir))
    assert (
        row.retrain_needed,
        row.champion_version,
        row.promoted,
        row.champion_after,
    ) == (True, 2, True, 8)


def test_skips_retraining_without_alerts(spark, inputs, awkward_dir):
    namespace = scoring.create_registry_namespace(spark, awkward_dir)
    no_drift_df = inputs["prediction_log"].where("batch IN ('Base', 'again')")
    report, decision = lifecycle.retrain_if_needed(
        namespace, no_drift_df, inputs["card_transactions"], "calm"
    )
    assert not report.retrain_needed
    assert (decision.challenger_pr_auc, decision.promoted, decision.champion_after) == (
        None,
        False,
        2,
    )
    assert not namespace.table(FEATURES).exists()


def test_cli_commands_share_state_through_namespace(namespace, awkward_dir, capsys):
    def run_cli(*args):
        cli.main(["--namespace", namespace.folder.path, *args])
        return json.loads(capsys.readouterr().out)

    assert run_cli("load", "--data", awkward_dir)["n_rows"] == 500
    run_cli("build-features")
    assert (
        run_cli("train", "--run-id", "first", "--trees", "2", "--depth", "2")[
            "model_version"
        ]
        == 1
    )
    assert len(run_cli("score")["batches"]) == 4
    assert run_cli("monitor")["baseline"] == "week_00"
    assert (
        run_cli("merge-deliveries", "--data", awkward_dir)["changed_transactions"] > 0
    )
    run_cli("append-batch", "--data", awkward_dir, "--batch", "added")
    assert run_cli("merge-labels", "--data", awkward_dir)["baseline"] == "week_00"
    assert (
        run_cli("report", "profiling.table_preview", "--data", awkward_dir)["n_rows"]
        == 5
    )
    assert_matches_sql(
        namespace.table(FEATURES).read(), features_sql.MERGED_FEATURES, awkward_dir
    )
    labels_df = (
        namespace.table(TRANSACTIONS).read().select("transaction_id", LABEL).dropna()
    )
    relabelled_sql = f"SELECT transaction_id, is_fraud FROM ({datasets_sql.RELABELLED_TRAINING_ROWS})"
    assert_matches_sql(labels_df, relabelled_sql, awkward_dir)
    assert namespace.spark.read.parquet(run_cli("export")["folder"]).count() == 2
