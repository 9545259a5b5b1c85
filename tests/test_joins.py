"""Tests for hot key detection, salted lookup joins and category encoding joins."""

from datetime import datetime

import pytest
from pyspark.sql.functions import col, least, lit, spark_partition_id

from tests.compare import assert_same_rows
from tests.conftest import setting
from txnrisk.operators.encoding import category_codes, with_category_codes
from txnrisk.operators.skew import (
    HOT_KEY_ROWS_SETTING,
    detect_hot_keys,
    salted_lookup_join,
)
from txnrisk.runtime import MAX_SMALL_ROWS


def at(hour):
    return hour and datetime(2025, 1, 1, hour)


def test_detects_hot_keys_and_estimates_row_counts(spark):
    df = spark.range(90_000).selectExpr(
        "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id END AS k"
    )
    with setting(spark, HOT_KEY_ROWS_SETTING, "5000"):
        assert detect_hot_keys(df, "k") == pytest.approx(
            {-1: 30_000, None: 30_000}, rel=0.2
        )


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_distributes_duplicate_rows_and_matches_plain_join(spark, how):
    facts_df = spark.range(0, 3000, 1, 8).selectExpr(
        "CASE id % 3 WHEN 0 THEN 1 WHEN 1 THEN id END AS k"
    )
    lookup_df = spark.range(100).selectExpr("id AS k", "id * 2 AS v").hint("merge")
    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        salted_df = salted_lookup_join(
            facts_df, lookup_df, ["k"], how, busy={1: 1000, None: 1000}
        )
        assert (
            salted_df.withColumn("task", spark_partition_id())
            .where("k = 1")
            .select("task")
            .distinct()
            .count()
            > 3
        )
    assert_same_rows(salted_df.collect(), facts_df.join(lookup_df, "k", how).collect())


def test_category_encoding_handles_cardinality_above_broadcast_limit(spark):
    cardinality = MAX_SMALL_ROWS + 5
    df = spark.range(cardinality + 2).selectExpr(
        "id", f"if(id <= {cardinality}, format_string('%07d', id), NULL) AS shop"
    )
    codes = category_codes(df.where(col("id") < cardinality), ["shop"])
    encoded_df = with_category_codes(df, codes, {"shop": "code"})
    assert (
        encoded_df.where(col("code") == least("id", lit(cardinality))).count()
        == cardinality + 2
    )
