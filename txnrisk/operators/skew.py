"""Hot key detection and salted joins for skewed data."""

from collections.abc import Collection, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    lit,
    sequence,
    spark_partition_id,
    when,
)

from txnrisk.runtime import shuffle_partitions

# Maps each hot key value, which may be None, to its estimated row count.
HotKeys = Mapping[Any, int]

HOT_KEY_ROWS_SETTING = "spark.txnrisk.busyKeyRows"
DEFAULT_HOT_KEY_ROWS = 150_000

# Once this many hot keys are isolated, no remaining key can hold more than 1/10,000 of the rows.
MAX_HOT_KEYS = 10_000
MAX_SALTS = 4_096
_SAMPLE_ROWS_AT_THRESHOLD = 100


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count at which a key is considered hot and spread over several tasks."""
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


def detect_hot_keys(df: DataFrame, key: str) -> HotKeys:
    """Estimate which keys are too large for one task from a small sample of the key column.

    The estimate only affects how work is distributed. Operators return the same result for any set of hot keys.
    """
    threshold = get_hot_key_threshold(df.sparkSession)
    fraction = min(1.0, _SAMPLE_ROWS_AT_THRESHOLD / threshold)
    hot_keys_df = (
        df.select(key)
        .sample(fraction, seed=0)
        .groupBy(key)
        .agg((count("*") / fraction).alias("estimate"))
        .where(col("estimate") >= threshold)
        .orderBy(desc("estimate"))
        .limit(MAX_HOT_KEYS)
    )
    return {value: int(estimate) for value, estimate in hot_keys_df.collect()}


def null_safe_isin(key: str, values: Collection[Any]) -> Column:
    """Return whether the key is in `values`, where None matches a null key. The result is never null."""
    column = col(key)
    in_values = column.isin([value for value in values if value is not None])
    return (
        column.isNull() | in_values
        if None in values
        else column.isNotNull() & in_values
    )


def salted_lookup_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    busy: HotKeys | None = None,
) -> DataFrame:
    """Join to a lookup table (inner, left, semi or anti) when the first join key may be skewed.

    Fact rows with a hot key are salted, and the matching lookup rows are replicated once per salt. The salt is
    derived from the fact row's partition id: unlike a row hash, this also spreads exact duplicates, and a
    retried task assigns the same salts again.
    """
    key = on[0]
    busy = detect_hot_keys(fact_df, key) if busy is None else busy
    if not busy:
        return fact_df.join(lookup_df, list(on), how)
    n_salts = min(shuffle_partitions(fact_df.sparkSession), MAX_SALTS)
    is_hot_key = null_safe_isin(key, busy)
    salted_df = fact_df.withColumn(
        "_salt", when(is_hot_key, spark_partition_id() % n_salts).otherwise(0)
    )
    max_salt = when(is_hot_key, n_salts - 1).otherwise(0)
    replicated_df = lookup_df.withColumn("_salt", explode(sequence(lit(0), max_salt)))
    return salted_df.join(replicated_df, [*on, "_salt"], how).drop("_salt")
