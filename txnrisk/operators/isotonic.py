"""Exact isotonic regression of labels on scores, for monotonic probability calibration.

The pool adjacent violators algorithm (PAVA) merges adjacent scores whose fraud rate doesn't increase. Merge order does
not affect the result, so each task pools its own score range, and the few remaining pools are merged in fewer tasks.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    col,
    count,
    explode,
    lit,
    try_divide,
    zeroifnull,
)

from txnrisk.columns import LABEL, SCORE
from txnrisk.operators.running import with_running_totals
from txnrisk.operators.skew import get_hot_key_threshold, salted_lookup_join
from txnrisk.runtime import (
    KEY_ROWS,
    materialize,
    materialize_with_stats,
    shuffle_partitions,
)

CALIBRATED_COL = "calibrated_probability"
# Number of tasks whose pools are merged by a single task in the next pass.
FAN_IN = 32

_POOL_SCHEMA = "lowest double, highest double, n_rows bigint, n_fraud bigint"


def fit_isotonic_knots(scored_df: DataFrame) -> DataFrame:
    """Return the knots of the least-squares isotonic fit to the labels, each with its `CALIBRATED_COL` value.

    Tied scores share one value. Rows with a null score or label are ignored, and empty input yields no knots.
    """

    def pool_adjacent_violators(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pools, schema = [], None
        for batch in batches:
            schema = batch.schema
            for min_score, max_score, n_rows, n_fraud in zip(
                *(column.to_numpy().tolist() for column in batch.columns)
            ):
                while pools and pools[-1][3] * n_rows >= n_fraud * pools[-1][2]:
                    min_score, _, prev_n_rows, prev_n_fraud = pools.pop()
                    n_rows = n_rows + prev_n_rows
                    n_fraud = n_fraud + prev_n_fraud
                pools.append((min_score, max_score, n_rows, n_fraud))
        if pools:
            yield pa.record_batch(list(zip(*pools)), schema)

    spark = scored_df.sparkSession
    valid_df = scored_df.dropna(subset=[SCORE, LABEL])
    counts_df = valid_df.groupBy(col(SCORE).alias("lowest")).agg(
        F.max(SCORE), count("*"), F.sum(LABEL)
    )
    pools_df, stats = materialize_with_stats(
        counts_df.toDF("lowest", "highest", "n_rows", "n_fraud")
    )
    n_tasks = min(
        stats.n_rows // get_hot_key_threshold(spark) + 1, shuffle_partitions(spark)
    )
    while True:
        sorted_df = pools_df.repartitionByRange(n_tasks, "lowest").sortWithinPartitions(
            "lowest"
        )
        pools_df = materialize(
            sorted_df.mapInArrow(pool_adjacent_violators, _POOL_SCHEMA)
        )
        if n_tasks == 1:
            endpoints = explode(array_distinct(array("lowest", "highest")))
            return pools_df.select(
                endpoints.alias(SCORE),
                (col("n_fraud") / col("n_rows")).alias(CALIBRATED_COL),
            )
        n_tasks = math.ceil(n_tasks / FAN_IN)


def with_calibrated_probability(
    df: DataFrame, knots_df: DataFrame, broadcast_limit: int = KEY_ROWS
) -> DataFrame:
    """Add `CALIBRATED_COL` by interpolating linearly between knots, clamping scores outside their range.

    The result is null if the score is null or there are no knots. Up to `broadcast_limit` knots are broadcast to
    avoid shuffling `df`; larger sets are joined.
    """
    knots_df, stats = materialize_with_stats(knots_df.select(SCORE, CALIBRATED_COL))
    if not stats.n_rows:
        return df.withColumn(CALIBRATED_COL, lit(None).cast("double"))
    if stats.n_rows > broadcast_limit:
        df = materialize(df)
        return salted_lookup_join(
            df, _interpolate_scores(df.select(SCORE), knots_df), [SCORE]
        ).select(*df.columns, CALIBRATED_COL)
    broadcast_knots = df.sparkSession.sparkContext.broadcast(
        np.array(knots_df.toArrow().sort_by(SCORE)).T.copy()
    )

    @arrow_udf("double")
    def interpolate(scores: pa.Array) -> pa.Array:
        values = scores.to_numpy(zero_copy_only=False)
        return pa.array(
            np.interp(values, *broadcast_knots.value), mask=np.isnan(values)
        )

    return df.withColumn(CALIBRATED_COL, interpolate(SCORE))


def _interpolate_scores(scores_df: DataFrame, knots_df: DataFrame) -> DataFrame:
    """Interpolate each distinct score, using a running count of knots to find the two that surround it."""
    points_df = (
        scores_df.dropna()
        .unionByName(knots_df, allowMissingColumns=True)
        .groupBy(SCORE)
    )
    points_df = points_df.agg(
        F.max(CALIBRATED_COL).alias("value"), count(CALIBRATED_COL).alias("knots")
    )
    cumulative_df = materialize(with_running_totals(points_df, SCORE, {"knots": []}))
    indexed_knots_df = cumulative_df.where("knots = 1").select(
        "knots_running", SCORE, "value"
    )
    fraction = zeroifnull(
        try_divide(col(SCORE) - col("from_score"), col("to_score") - col("from_score"))
    )
    neighbour_exprs = (
        "greatest(knots_running, 1) AS below",
        "least(knots_running + 1, knots_total) AS above",
    )
    return (
        cumulative_df.selectExpr(SCORE, *neighbour_exprs)
        .join(indexed_knots_df.toDF("below", "from_score", "from_value"), "below")
        .join(indexed_knots_df.toDF("above", "to_score", "to_value"), "above")
        .select(
            SCORE,
            (
                col("from_value") + fraction * (col("to_value") - col("from_value"))
            ).alias(CALIBRATED_COL),
        )
    )
