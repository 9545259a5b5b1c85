"""Check that micro-batch cost scales with batch size rather than history size. All payments here are synthetic."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import col, element_at, expr, lit

from tests.awkward import write_file
from tests.compare import average_precision
from txnrisk.columns import LABEL, SCORE
from txnrisk.sources.inputs import input_path, stream_input
from txnrisk.sources.layout import LABELLED_PREDICTIONS, LIVE_QUALITY, TRANSACTIONS
from txnrisk.sources.tables import Namespace
from txnrisk.streaming import findings, payments

END = datetime(2026, 1, 5)


def measure_row_io(spark, job):
    """Run `job` and return the number of rows its stages read from and wrote to files."""
    spark_context = spark.sparkContext._jsc.sc()
    empty_list = spark._jvm.java.util.ArrayList()

    def iter_stages_newest_first():
        spark_context.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        stages = (
            spark_context.statusStore()
            .stageList(empty_list, False, False, no_quantiles, empty_list)
            .iterator()
        )
        while stages.hasNext():
            yield stages.next()

    previous_stage_id = next(iter_stages_newest_first()).stageId()
    n_read = 0
    n_written = 0
    job()
    for stage in iter_stages_newest_first():
        if stage.stageId() <= previous_stage_id:
            return n_read, n_written
        n_read = n_read + stage.inputRecords()
        n_written = n_written + stage.outputRecords()


def append_input_file(data_dir, name, rows):
    path = Path(input_path(str(data_dir), name))
    write_file(path / f"{len(list(path.glob('*.parquet')))}.parquet", name, rows)


def history(spark, n_weeks, rows_per_week):
    """Generate a transaction history with unordered ids and about ten payments per customer per week."""
    return spark.range(n_weeks * rows_per_week).selectExpr(
        "xxhash64(id) AS transaction_id",
        f"TIMESTAMP_NTZ '{END}' - INTERVAL 1 SECOND * (1 + pmod(xxhash64(id, 1), {n_weeks} * 604800)) AS event_ts",
        f"pmod(xxhash64(id, 2), {rows_per_week // 10}) AS customer_id",
        "double(id % 97) AS amount",
        "'fuel' AS merchant_category",
        "'online' AS channel",
        "0L AS is_fraud",
    )


def logged(spark, path, n_rows, batches=("a", "b")):
    batch = element_at(
        lit(list(batches)), (col("id") % len(batches) + 1).cast("int")
    ).alias("batch")
    log_df = spark.range(n_rows).select(
        col("id").alias("transaction_id"), batch, expr(f"id % 7 / 7 AS {SCORE}")
    )
    log_df.write.parquet(str(path))
    return spark.read.parquet(str(path))


def verdicts(labels, day):
    labeled_at = END + timedelta(days=day)
    return [
        {"label_id": key, "transaction_id": key, "labeled_at": labeled_at, LABEL: label}
        for key, label in labels.items()
    ]


def assert_quality_metrics(namespace, log_df, labels):
    rows = log_df.where(col("transaction_id").isin(list(labels))).collect()
    expected = {
        batch: average_precision(
            (row[SCORE], labels[row.transaction_id])
            for row in rows
            if row.batch == batch
        )
        for batch in {row.batch for row in rows}
    }
    actual = namespace.table(LIVE_QUALITY).read().collect()
    assert {row.batch: row.pr_auc for row in actual} == pytest.approx(expected)
    assert actual[0].baseline_pr_auc == pytest.approx(expected[min(expected)])


def test_label_revisions_update_counts_without_scanning_log_or_rewriting_batch(
    spark, tmp_path
):
    def measure_revision_io(n_rows):
        data_dir = tmp_path / str(n_rows)
        rng = random.Random(0)
        namespace = Namespace.scratch(spark)
        labels = {key: rng.randrange(2) for key in rng.sample(range(n_rows), 900)}
        logged(spark, data_dir / "log", n_rows)

        def run_monitor(rows):
            append_input_file(data_dir, "label_arrivals", rows)
            log_df = spark.read.parquet(str(data_dir / "log"))
            label_stream = stream_input(spark, str(data_dir), "label_arrivals")
            findings.start_quality_monitor(
                namespace, log_df, label_stream
            ).awaitTermination()

        run_monitor(verdicts(labels, day=1))
        revised_labels = {
            key: 1 - labels[key] for key in rng.sample(sorted(labels), 10)
        }
        row_io = measure_row_io(
            spark, lambda: run_monitor(verdicts(revised_labels, day=2))
        )
        assert_quality_metrics(
            namespace,
            spark.read.parquet(str(data_dir / "log")),
            labels | revised_labels,
        )
        return row_io

    for n_read, n_written in map(measure_revision_io, (20_000, 200_000)):
        assert 0 < n_read < 500 and 0 < n_written < 30


def test_counts_reflect_replaced_log_and_ignore_superseded_labels(
    spark, namespace, tmp_path
):
    labels = {key: int(key % 5 == 0) for key in range(60)}
    superseded_rows = [
        row for day in range(-50, 0) for row in verdicts({5: day % 2, 6: 0}, day)
    ]
    first_log_df = logged(spark, tmp_path / "first", 40, "bc")
    second_log_df = logged(spark, tmp_path / "second", 60, "abc").union(
        first_log_df.where("batch = 'b'")
    )
    for log_df, rows in (
        (first_log_df, verdicts(labels, day=1)),
        (second_log_df, superseded_rows),
    ):
        append_input_file(tmp_path, "label_arrivals", rows)
        label_stream = stream_input(spark, str(tmp_path), "label_arrivals")
        findings.start_quality_monitor(
            namespace, log_df, label_stream
        ).awaitTermination()
        assert_quality_metrics(namespace, log_df, labels)


def test_new_labels_append_to_labelled_predictions_without_rewriting_rows(
    spark, namespace, tmp_path
):
    append_input_file(
        tmp_path,
        "prediction_log",
        [{"transaction_id": key, "batch": "a"} for key in range(2_000)],
    )

    def run_label_join(transaction_ids):
        append_input_file(
            tmp_path,
            "label_arrivals",
            verdicts(dict.fromkeys(transaction_ids, 1), day=1),
        )
        streams = (
            stream_input(spark, str(tmp_path), name)
            for name in ("prediction_log", "label_arrivals")
        )
        findings.start_label_join(namespace, *streams).awaitTermination()

    run_label_join(range(0, 2_000, 2))
    _, n_written = measure_row_io(spark, lambda: run_label_join(range(1, 2_000, 400)))
    assert (n_written, namespace.table(LABELLED_PREDICTIONS).read().count()) == (
        5,
        1_005,
    )
