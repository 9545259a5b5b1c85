"""Tests for cluster scalability: physical plan shape and data skew handling."""

import re
from pathlib import Path
from unittest.mock import MagicMock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id
from tests.conftest import setting
from txnrisk.operators.features import with_features
from txnrisk.operators.ranking import compute_threshold_curve
from txnrisk.operators.skew import HOT_KEY_ROWS_SETTING
from txnrisk.plans import comparison, features, profiling
from txnrisk.runtime import (
    broadcast_if_small,
    collect_small,
    materialize,
    scratch_path,
    ensure_checkpoint_dir,
)
from txnrisk.sources.layout import FEATURES

N_ROWS = 30_000
START_TS_SQL = "TIMESTAMP_NTZ '2025-01-06'"
RANDOM_TS_SQL = f"{START_TS_SQL} + INTERVAL 1 SECOND * pmod(xxhash64(id), 500000)"


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def many_tasks(spark):
    """Disable AQE partition coalescing and auto-broadcast so small test data is planned like cluster-scale data."""
    with (
        setting(spark, "spark.sql.adaptive.enabled", "false"),
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        setting(spark, "spark.sql.shuffle.partitions", "24"),
        setting(spark, HOT_KEY_ROWS_SETTING, "1000"),
    ):
        yield


def numbers(spark):
    return spark.range(0, N_ROWS, 1, 24)


def max_partition_rows(df):
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize(
    "transaction_id, customer_id, event_ts",
    [
        ("id", "-1", RANDOM_TS_SQL),
        ("id", "-1", START_TS_SQL),
        ("id", "NULL", START_TS_SQL),
        ("-1", "-1", START_TS_SQL),
    ],
    ids=["one customer", "one instant", "no customer", "copies of one row"],
)
@pytest.mark.usefixtures("many_tasks")
def test_features_distribute_hot_key_across_partitions(
    spark, transaction_id, customer_id, event_ts
):
    skewed_df = numbers(spark).selectExpr(
        f"if(id % 3 = 0, {transaction_id}, id) AS transaction_id",
        f"if(id % 3 = 0, {customer_id}, id % 2000) AS customer_id",
        f"if(id % 3 = 0, {event_ts}, {RANDOM_TS_SQL}) AS event_ts",
        "1D AS amount",
    )
    assert (
        max_partition_rows(with_features(skewed_df).where("txn_count_24h >= 0"))
        < N_ROWS / 8
    )


@pytest.mark.usefixtures("many_tasks")
def test_threshold_curve_distributes_global_sort_across_partitions(spark):
    scored_df = numbers(spark).selectExpr(
        "1 / (id + 1) AS fraud_probability", "id % 2 AS is_fraud"
    )
    assert (
        max_partition_rows(compute_threshold_curve(scored_df).where("tp >= 0"))
        < N_ROWS / 8
    )


def test_writes_one_file_per_weekly_partition(spark, namespace):
    df = numbers(spark).selectExpr(
        "id AS transaction_id",
        f"{START_TS_SQL} + INTERVAL 7 DAYS * (id % 9) AS event_ts",
    )
    table = namespace.table(FEATURES)
    table.replace(df)
    assert len(table.read().inputFiles()) == 9


def iter_shuffle_write_records(spark):
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    status_store = context.statusStore()
    empty_list = spark._jvm.java.util.ArrayList()
    stages = status_store.stageList(
        empty_list,
        False,
        False,
        spark.sparkContext._gateway.new_array(spark._jvm.double, 0),
        empty_list,
    )
    recent_stages = stages.take(300).iterator()
    while recent_stages.hasNext():
        stage = recent_stages.next()
        yield stage.stageId(), stage.shuffleWriteRecords()


def test_feature_plan_has_one_shuffle_one_sort_and_no_python_udfs(
    spark, sample_dir, plan_of
):
    plan = plan_of(features.build_features(spark, sample_dir))
    assert (plan.count("Exchange "), plan.count("Sort "), plan.count("Python")) == (
        1,
        1,
        0,
    )


def test_scoring_with_two_models_adds_one_arrow_step_and_no_shuffle(
    spark, sample_dir, plan_of
):
    plan = plan_of(comparison.decision_swaps(spark, sample_dir))
    assert (
        plan.count("Exchange "),
        plan.count("ArrowEvalPython"),
        plan.count("BatchEvalPython"),
    ) == (1, 1, 0)


def test_holdout_filter_is_pushed_down_to_scan(spark, sample_dir, plan_of):
    holdout_df, _ = comparison.load_holdout_features(spark, sample_dir)
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(event_ts",
        plan_of(holdout_df, "formatted"),
    )


@pytest.mark.parametrize(
    "query, columns",
    [
        (
            features.trailing_amount_stats,
            {"transaction_id", "customer_id", "event_ts", "amount"},
        ),
        (
            profiling.label_rate,
            {"transaction_id", "merchant_category", "channel", "is_fraud"},
        ),
    ],
)
def test_scan_prunes_unused_columns(spark, sample_dir, plan_of, query, columns):
    (schema,) = re.findall(
        r"ReadSchema: struct<(.*)>", plan_of(query(spark, sample_dir), "formatted")
    )
    assert set(re.findall(r"(\w+):", schema)) == columns


def test_collect_and_broadcast_enforce_row_limits(spark, plan_of):
    df = spark.range(10)
    assert len(collect_small(df, limit=10)) == 10
    with pytest.raises(ValueError, match="at most 9"):
        collect_small(df, limit=9)
    join_plans = [
        plan_of(spark.range(99).join(broadcast_if_small(df, limit), "id"))
        for limit in (10, 9)
    ]
    assert ["Broadcast" in plan for plan in join_plans] == [True, False]


def test_scratch_path_uses_configured_checkpoint_dir():
    mock_spark = MagicMock(conf={"spark.checkpoint.dir": "hdfs:///shared/"})
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    assert scratch_path(mock_spark, "stage").startswith("hdfs:///shared/txnrisk-stage-")
    mock_spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared/")


def test_cluster_requires_configured_checkpoint_dir():
    mock_spark = MagicMock(conf={})
    mock_spark.sparkContext.configure_mock(
        master="yarn", **{"getCheckpointDir.return_value": None}
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(mock_spark)
