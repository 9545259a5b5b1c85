"""Tests for shuffle volume, disk usage and rows per task. All payment data is synthetic."""

import random
from itertools import takewhile
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql.functions import input_file_name, regexp_extract
from tests.compare import assert_matches_sql, assert_same_rows
from tests.conftest import setting
from tests.test_incremental import history
from txnrisk import runtime
from txnrisk.operators import bloom, trailing
from txnrisk.operators.boosting import BoostingParams
from txnrisk.plans import (
    lifecycle,
    scoring,
)
from txnrisk.sources.inputs import read_input
from txnrisk.sources.layout import PREDICTIONS, TRANSACTIONS
from txnrisk.sources.tables import Namespace, Table

N_STORED_ROWS = 12_000
ROWS_PER_TASK = 700


def measure_shuffle_rows(spark, job):
    """Run `job` with automatic broadcast joins disabled and return each stage's shuffle write record count."""
    sc = spark.sparkContext._jsc.sc()
    empty_list = spark._jvm.java.util.ArrayList()

    def iter_stages_desc():
        sc.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        stages = (
            sc.statusStore()
            .stageList(empty_list, False, False, no_quantiles, empty_list)
            .iterator()
        )
        while stages.hasNext():
            yield stages.next()

    spark.range(1).collect()
    last_stage_id = next(iter_stages_desc()).stageId()
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        job()
    return [
        stage.shuffleWriteRecords()
        for stage in takewhile(
            lambda s: s.stageId() > last_stage_id, iter_stages_desc()
        )
    ]


def run_noop_write(df):
    df.write.format("noop").mode("overwrite").save()


@pytest.mark.parametrize("how", ["left_semi", "left_anti"])
def test_rows_excluded_by_bloom_filter_are_not_shuffled(spark, how):
    df = spark.range(50_000)
    keys_df = spark.range(0, 50_000, 50)
    assert (
        max(
            measure_shuffle_rows(
                spark,
                lambda: run_noop_write(
                    bloom.bloom_filter_join(df, keys_df, 1_000, ["id"], how)
                ),
            )
        )
        < 2_000
    )


def test_reclaim_deletes_only_superseded_revisions_from_current_run(spark, tmp_path):
    df = history(spark, 2, 50)
    Namespace(spark, str(tmp_path)).table(TRANSACTIONS).replace(df)
    namespace = Namespace(spark, str(tmp_path))
    table = namespace.table(TRANSACTIONS)
    previous_run_files = table.read().inputFiles()
    table.upsert(df)
    superseded_files = table.read().inputFiles()
    table.upsert(df)
    table.upsert(df.orderBy("event_ts").limit(1))
    namespace.reclaim()
    remaining_files = {path.name for path in tmp_path.rglob("*.parquet")}
    assert all(Path(file).name in remaining_files for file in previous_run_files)
    assert not any(Path(file).name in remaining_files for file in superseded_files)
    assert sorted(table.read().collect()) == sorted(df.collect())


def count_large_shuffles(spark, query, sql, data_dir):
    """Assert that `query` matches its reference SQL and count its shuffles of more than half the stored rows."""
    results = []
    shuffle_row_counts = measure_shuffle_rows(
        spark, lambda: results.append(runtime.materialize(query(spark, data_dir)))
    )
    assert_matches_sql(results[0], sql, data_dir)
    return sum(n_rows > N_STORED_ROWS / 2 for n_rows in shuffle_row_counts)


def max_rows_written_per_task(stored_df):
    """Return the maximum row count written by one task, identifying tasks by the part number in the file names."""
    task_id = regexp_extract(input_file_name(), r"part-(\d+)", 1)
    return max(
        n_rows
        for _, n_rows in stored_df.select(task_id.alias("task"))
        .groupBy("task")
        .count()
        .collect()
    )


def test_deploy_builds_features_once(spark, namespace, awkward_dir):
    transactions_df = read_input(spark, awkward_dir, "card_transactions")
    with patch.object(
        trailing, "with_trailing", wraps=trailing.with_trailing
    ) as trailing_spy:
        lifecycle.deploy(
            namespace, transactions_df, "first", BoostingParams(n_trees=2, max_depth=2)
        )
    assert trailing_spy.call_count == 1
    deployed_predictions = namespace.table(PREDICTIONS).read().collect()
    scoring.store_predictions(namespace, transactions_df)
    assert_same_rows(
        deployed_predictions, namespace.table(PREDICTIONS).read().collect()
    )
