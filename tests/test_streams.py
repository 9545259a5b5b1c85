"""Tests that streaming results match batch results regardless of row order, micro-batching, failures and replays."""

import random
from pathlib import Path

import pytest

from tests.awkward import generate_edge_case_tables, write_file
from tests.compare import assert_matches_sql
from tests.conftest import setting
from txnrisk.plans.drift import Batches
from txnrisk.sources import layout
from txnrisk.sources.inputs import input_path, stream_input
from txnrisk.streaming import (
    findings,
    findings_sql,
    payments,
    payments_sql,
    predictions,
    predictions_sql,
)

N_FILES = 4


@pytest.fixture
def feed(spark, tmp_path, stopping_before, stopping_after):
    """Stream shuffled input rows one file at a time, injecting failures just before and just after a table write."""

    def run_stream(start_query, output_table, *input_names):
        input_dir = str(tmp_path / "in[coming]")
        rng = random.Random(6)
        shuffled_tables = {
            name: rng.sample(rows, len(rows))
            for name, rows in generate_edge_case_tables().items()
            if name in input_names
        }

        def write_and_process(*file_indices):
            for file_index in file_indices:
                for name, rows in shuffled_tables.items():
                    write_file(
                        Path(input_path(input_dir, name)) / f"{file_index}.parquet",
                        name,
                        rows[file_index::N_FILES],
                    )
            start_query(
                *(
                    stream_input(spark, input_dir, name, files_per_batch=1)
                    for name in input_names
                )
            ).awaitTermination()

        write_and_process(0)
        with stopping_before(output_table.name):
            write_and_process(1)
        with stopping_after(output_table.name):
            write_and_process(2)
        write_and_process(3)
        write_and_process()

    return run_stream


def test_ingest(namespace, awkward_dir, feed):
    feed(
        lambda stream: payments.start_ingest(namespace, stream),
        layout.DELIVERED,
        "txn_arrivals",
    )
    assert_matches_sql(
        namespace.table(layout.DELIVERED).read(),
        payments_sql.INGESTED_TRANSACTIONS,
        awkward_dir,
    )


@pytest.mark.usefixtures("every_key_busy")
def test_features(namespace, awkward_dir, feed):
    feed(
        lambda stream: payments.start_features(namespace, stream),
        layout.FEATURES,
        "card_transactions",
    )
    assert_matches_sql(
        namespace.table(layout.FEATURES).read(),
        payments_sql.STREAMED_FEATURES,
        awkward_dir,
    )


def test_hourly_scores(namespace, awkward_dir, feed):
    feed(
        lambda stream: predictions.start_hourly_scores(namespace, stream),
        layout.HOURLY_SCORES,
        "prediction_log",
    )
    assert_matches_sql(
        namespace.table(layout.HOURLY_SCORES).read(),
        predictions_sql.HOURLY_SCORES,
        awkward_dir,
    )


def test_limits_state_partitions_and_restores_session_shuffle_partitions(
    spark, namespace, awkward_dir, tmp_path
):
    stream = stream_input(spark, awkward_dir, "prediction_log")
    with setting(spark, "spark.sql.shuffle.partitions", "500"):
        predictions.start_hourly_scores(
            namespace, stream, state_tasks=3
        ).awaitTermination()
        assert spark.conf.get("spark.sql.shuffle.partitions") == "500"
    state_store_dirs = tmp_path.glob("**/_progress/state/0/[0-9]*")
    assert len(list(state_store_dirs)) == 3


def test_drift_monitor(spark, namespace, awkward_dir, feed):
    logged_batches = Batches.logged(spark, awkward_dir)

    def start_query(stream):
        return predictions.start_drift_monitor(
            namespace,
            logged_batches.baseline,
            Batches(stream, logged_batches.baseline_name).others,
        )

    feed(start_query, layout.DAILY_DRIFT, "prediction_log")
    assert_matches_sql(
        namespace.table(layout.DAILY_DRIFT).read(),
        predictions_sql.DAILY_DRIFT,
        awkward_dir,
    )


def test_label_join(namespace, awkward_dir, feed):
    table = layout.LABELLED_PREDICTIONS
    feed(
        lambda *streams: findings.start_label_join(namespace, *streams),
        table,
        "prediction_log",
        "label_arrivals",
    )
    assert_matches_sql(
        namespace.table(table).read(), findings_sql.LABELLED_PREDICTIONS, awkward_dir
    )


def test_quality_monitor(spark, namespace, awkward_dir, feed):
    predictions_df = Batches.logged(spark, awkward_dir).rows
    table = layout.LIVE_QUALITY
    feed(
        lambda stream: findings.start_quality_monitor(
            namespace, predictions_df, stream
        ),
        table,
        "label_arrivals",
    )
    assert_matches_sql(
        namespace.table(table).read(), findings_sql.QUALITY_BY_VERDICT, awkward_dir
    )
