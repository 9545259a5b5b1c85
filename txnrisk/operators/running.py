"""Exact running totals and ranks over groups that are too large for one task.

A window partitioned by group would send the whole group to one task. Instead, rows are range-partitioned into
roughly equal parts, each range is processed independently, and a small offset table accounts for the preceding
ranges. Range boundaries affect only load balancing, never the result. Range partitioning is skipped when a row
count shows that the table fits in one task.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from math import inf

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
)

from txnrisk.operators.skew import get_hot_key_threshold
from txnrisk.runtime import (
    broadcast_if_small,
    materialize,
    materialize_with_stats,
    shuffle_partitions,
)

MIN_TASK_ROWS = 2_000
RANGES_PER_TASK = 4
MAX_RANGES = 20_000
SAMPLES_PER_RANGE = 20


def with_running_totals(
    counts_df: DataFrame,
    order_col: str,
    weight_groupings: Mapping[str, Sequence[str]],
    descending: bool = False,
) -> DataFrame:
    """Add running totals of weight columns ordered by a double column, each within its own grouping columns.

    For a weight `w`, `w_before` sums the group's rows with an earlier value, `w_running` also includes rows with
    the current value, and `w_total` sums the whole group. Nulls sort first. Rows with the same value cannot be
    split across tasks, so `counts_df` should already be aggregated by `order_col`. It is evaluated only once.
    """
    weights_by_grouping = defaultdict(list)
    for weight_col, group_cols in weight_groupings.items():
        weights_by_grouping[tuple(group_cols)].append(weight_col)
    sort_order = "DESC NULLS FIRST" if descending else "ASC NULLS FIRST"

    materialized_df, stats = materialize_with_stats(counts_df)
    materialized_df = materialized_df.selectExpr("*", "true AS _is_data")
    fits_one_task = stats.n_rows <= get_hot_key_threshold(counts_df.sparkSession)
    if fits_one_task:
        df = materialized_df.coalesce(1).selectExpr(
            "*", "spark_partition_id() AS _range"
        )
    else:
        n_tasks = min(
            shuffle_partitions(counts_df.sparkSession),
            stats.n_rows // MIN_TASK_ROWS + 2,
        )
        df = bucketed_df = _with_range_id(
            materialized_df,
            order_col,
            stats.n_rows,
            min(RANGES_PER_TASK * n_tasks, MAX_RANGES),
        )
        for group_cols, weight_cols in weights_by_grouping.items():
            df = df.unionByName(
                _build_range_offset_rows(
                    bucketed_df, group_cols, weight_cols, sort_order
                ),
                allowMissingColumns=True,
            )
        # Assigning ranges round-robin balances better than hashing, and one shuffle serves every grouping.
        df = df.repartitionById(n_tasks, "_range")

    for group_cols, weight_cols in weights_by_grouping.items():
        running_window = f"PARTITION BY {', '.join(['_range', *group_cols])} ORDER BY {order_col} {sort_order}"
        peer_window = f"{running_window} RANGE BETWEEN CURRENT ROW AND CURRENT ROW"
        full_window = (
            f"{running_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
        )
        sum_exprs = {}
        for name in weight_cols:
            total_sql = f"sum({name})" if fits_one_task else f"max({name}_total)"
            sum_exprs[f"{name}_before"] = expr(
                f"sum({name}) OVER ({running_window}) - sum({name}) OVER ({peer_window})"
            )
            sum_exprs[f"{name}_running"] = expr(f"sum({name}) OVER ({running_window})")
            sum_exprs[f"{name}_total"] = expr(f"{total_sql} OVER ({full_window})")
        df = df.withColumns(sum_exprs)
    return df.where("_is_data").drop("_is_data", "_range")


def _build_range_offset_rows(
    bucketed_df: DataFrame,
    group_cols: Sequence[str],
    weight_cols: Sequence[str],
    sort_order: str,
) -> DataFrame:
    """Build a leading offset row per group and range, holding the sum of all preceding ranges and the group total.

    These rows reach their range in the same shuffle as the data, which avoids a join. The window here has
    at most `MAX_RANGES` rows per group.
    """
    partition_clause = f"PARTITION BY {', '.join(group_cols)}" if group_cols else ""
    window_prefix = f"{partition_clause} ORDER BY _range {sort_order} ROWS BETWEEN UNBOUNDED PRECEDING AND"
    range_totals_df = bucketed_df.groupBy(*group_cols, "_range").agg(
        *(expr(f"sum({name}) AS _{name}") for name in weight_cols)
    )
    return range_totals_df.selectExpr(
        *group_cols,
        "_range",
        *(
            f"sum(_{name}) OVER ({window_prefix} 1 PRECEDING) AS {name}"
            for name in weight_cols
        ),
        *(
            f"sum(_{name}) OVER ({window_prefix} UNBOUNDED FOLLOWING) AS {name}_total"
            for name in weight_cols
        ),
    )


def _with_range_id(
    df: DataFrame, order_col: str, n_rows: int, n_ranges: int
) -> DataFrame:
    """Add `_range`. Boundaries are sampled across all groups, which also bounds the range size within each group."""
    sample_size = n_ranges * SAMPLES_PER_RANGE
    # Collects about `sample_size` values to the driver, regardless of table size.
    sampled_rows = (
        df.select(order_col)
        .dropna()
        .sample(sample_size / max(n_rows, sample_size), seed=0)
        .collect()
    )
    boundaries = sorted(value for (value,) in sampled_rows)[::SAMPLES_PER_RANGE]
    splits = sorted({-inf, 0.0, *boundaries, inf})
    bucketizer = Bucketizer(
        splits=splits, inputCol=order_col, outputCol="_range", handleInvalid="keep"
    )
    return bucketizer.transform(df).withColumn("_range", expr("int(_range)"))


def with_rank(
    df: DataFrame, order_cols: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Add `rank`, the 1-based row number within each `by` group, and `group_size`.

    `order_cols` must uniquely identify rows within a group, and the `by` columns must not be null. Requires one
    distributed sort.
    """
    sorted_df = materialize(
        df.repartitionByRange(*by, *order_cols)
        .sortWithinPartitions(*by, *order_cols)
        .withColumns(
            {"_range": spark_partition_id(), "_place": monotonically_increasing_id()}
        )
    )
    range_stats_df = sorted_df.groupBy(*by, "_range").agg(
        count("*").alias("size"), F.min("_place").alias("first")
    )
    group_window = Window.partitionBy(*by)
    offsets_df = range_stats_df.select(
        *by,
        "_range",
        (
            F.sum("size").over(group_window.orderBy("_range"))
            - col("size")
            - col("first")
            + 1
        ).alias("_offset"),
        F.sum("size").over(group_window).alias("group_size"),
    )
    return sorted_df.join(broadcast_if_small(offsets_df), [*by, "_range"]).select(
        *df.columns, (col("_place") + col("_offset")).alias("rank"), "group_size"
    )
