from collections import Counter

import pytest
from pyspark.sql.functions import lit

from txnrisk.operators import bloom
from txnrisk.operators.bloom import bloom_filter_join, split_by_keys
from txnrisk.operators.revisions import filter_by_keys
from txnrisk.sources.tables import TableSpec


def assert_dataframes_equal(actual, expected):
    assert actual.dtypes == expected.dtypes
    assert Counter(actual.collect()) == Counter(expected.collect())


@pytest.mark.parametrize("how", ["left", "left_semi", "left_anti"])
@pytest.mark.parametrize("max_bytes", [0, 64, 1 << 20])
def test_matches_regular_join_with_nulls_duplicates_skew_and_column_name_conflicts(
    spark, how, max_bytes
):
    key_expr = (
        "CASE WHEN id % 3 = 0 THEN 14 WHEN id % 50 != 1 THEN id % 400 END AS word"
    )
    left_df = spark.range(900).selectExpr(
        "id % 5 AS page", key_expr, "string(id % 2) AS bits", "'x' AS words"
    )
    right_df = spark.range(100).selectExpr(
        "nullif(id % 80 * 7, 21) AS word", "string(id % 2) AS bits", "id AS found"
    )
    join_keys = ["word", "bits"]
    assert_dataframes_equal(
        bloom_filter_join(left_df, right_df, 100, join_keys, how, max_bytes),
        left_df.join(right_df, join_keys, how),
    )


@pytest.mark.parametrize("n_rows, n_side", [(0, 5), (5, 0)])
def test_handles_empty_input_on_either_side(spark, n_rows, n_side):
    left_df = spark.range(n_rows)
    right_df = spark.range(n_side).withColumn("found", lit(1))
    assert_dataframes_equal(
        bloom_filter_join(left_df, right_df, n_side, ["id"], "left"),
        left_df.join(right_df, "id", "left"),
    )


@pytest.mark.parametrize(
    "left, right",
    [
        ("int(id)", "id"),
        (
            "collate(concat('A', id), 'UTF8_LCASE')",
            "collate(concat('a', id), 'UTF8_LCASE')",
        ),
    ],
)
def test_equal_keys_with_different_binary_representations_match(spark, left, right):
    left_df = spark.range(50).selectExpr(f"{left} AS key")
    right_df = spark.range(20).selectExpr(f"{right} AS key")
    assert bloom_filter_join(left_df, right_df, 20, ["key"], "left_semi").count() == 20


@pytest.mark.parametrize("max_bytes, false_share", [(1 << 20, 0.01), (10_000, 0.2)])
def test_false_positive_rate_is_bounded(spark, max_bytes, false_share):
    df = spark.range(220_000)
    keys_df = spark.range(0, 220_000, 11)
    candidates_df, unmatched_df = split_by_keys(df, keys_df, 20_000, ["id"], max_bytes)
    assert unmatched_df.where("id % 11 = 0").isEmpty()
    assert candidates_df.count() + unmatched_df.count() == 220_000
    assert candidates_df.count() - 20_000 < false_share * 200_000


def test_filter_exceeding_max_bytes_is_not_broadcast(spark):
    assert (
        split_by_keys(spark.range(10), spark.range(20_001), 20_001, ["id"], 10_000)
        is None
    )


def test_upsert_with_key_count_above_broadcast_threshold(spark, namespace, monkeypatch):
    monkeypatch.setattr(bloom, "KEY_ROWS", 10)
    existing_df = spark.range(3_000).selectExpr(
        "id", "string(id % 3) AS batch", "'old' AS state"
    )
    updates_df = spark.range(0, 4_000, 20).selectExpr(
        "id", "string(id % 7) AS batch", "'new' AS state"
    )
    assert_dataframes_equal(
        filter_by_keys(existing_df, updates_df, ["id"]),
        existing_df.where("id % 20 = 0"),
    )
    table = namespace.table(TableSpec("states", key=("id",), partition_by="batch"))
    table.replace(existing_df)
    table.upsert(updates_df)
    assert_dataframes_equal(
        table.read(), existing_df.where("id % 20 != 0").union(updates_df)
    )
