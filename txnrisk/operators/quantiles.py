"""Exact and approximate quantiles for many columns and groups at once."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, percentile_approx, struct

from txnrisk.operators.running import with_running_totals

DECILES = 10

# Round off floating-point error, so that an edge that mathematically equals a data value also compares equal to it.
EDGE_DECIMALS = 9

# The relative rank error of an approximate quantile is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 2_000


def unpivot_features(
    df: DataFrame, features: Sequence[str], by: Sequence[str], data_type: str = "double"
) -> DataFrame:
    """Unpivot to one row per input row and feature, with the `by` columns, `feature` and `value`. Nulls are kept."""
    cast_df = df.select(*by, *(col(name).cast(data_type) for name in features))
    return cast_df.unpivot(list(by), list(features), "feature", "value")


def value_counts(
    df: DataFrame,
    features: Sequence[str],
    by: Sequence[str] = (),
    data_type: str = "double",
) -> DataFrame:
    """Return the row count `n` per group, feature and value.

    A null value gets a row with `n` = 0, so that all-null groups still appear in the result.
    """
    # Grouping by feature index and looking up the name afterwards takes a third less time than grouping by name.
    values_sql = ", ".join(f"CAST({name} AS {data_type})" for name in features)
    names_sql = ", ".join(f"'{name}'" for name in features)
    return (
        df.selectExpr(*by, f"posexplode(array({values_sql})) AS (place, value)")
        .groupBy(*by, "place", "value")
        .agg(count("value").alias("n"))
        .selectExpr(*by, f"array({names_sql})[place] AS feature", "value", "n")
    )


def compute_exact_edges(
    df: DataFrame,
    features: Sequence[str],
    by: Sequence[str] = (),
    n_bins: int = DECILES,
) -> DataFrame:
    """Compute the `edges` of `n_bins` equal-frequency bins over the non-null values of each group and feature.

    Edge k is at position k(n-1)/n_bins of the sorted values, interpolated between neighbours if needed. Spark's
    `percentile` holds all of a group's values in one task; this finds the neighbours with running totals instead.
    Groups without non-null values are omitted.
    """
    group_cols = [*by, "feature"]
    counts_df = value_counts(df, features, by).where(col("value").isNotNull())

    def build_edge_sql(k: int) -> str:
        scaled_position = f"{k} * (n_total - 1)"
        lower = f"min(if(n_running * {n_bins} > {scaled_position}, value, NULL))"
        upper = f"min(if((n_running - 1) * {n_bins} >= {scaled_position}, value, NULL))"
        fraction = f"({k} * (max(n_total) - 1) % {n_bins} / {n_bins})"
        return f"round({lower} + ({upper} - {lower}) * {fraction}, {EDGE_DECIMALS})"

    edges = expr(f"array({', '.join(map(build_edge_sql, range(1, n_bins)))})")
    return (
        with_running_totals(counts_df, "value", {"n": group_cols})
        .groupBy(*group_cols)
        .agg(edges.alias("edges"))
    )


def compute_approx_quantiles(
    df: DataFrame,
    features: Sequence[str],
    probabilities: Sequence[float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the exact count `n` and approximate `quantiles` at the given probabilities, per group and feature.

    Only bounded-size sketches are shuffled. `quantiles` is null for a group without non-null values.
    """
    probability_array = expr(
        f"array({', '.join(f'{probability}D' for probability in probabilities)})"
    )
    sketches = [
        struct(
            count(name).alias("n"),
            percentile_approx(
                col(name).cast("double"), probability_array, SKETCH_ACCURACY
            ).alias("quantiles"),
        ).alias(name)
        for name in features
    ]
    unpivoted_df = (
        df.groupBy(*by)
        .agg(*sketches)
        .unpivot(list(by), list(features), "feature", "sketch")
    )
    return unpivoted_df.select(*by, "feature", "sketch.*")


def compute_approx_edges(
    df: DataFrame,
    features: Sequence[str],
    by: Sequence[str] = (),
    n_bins: int = DECILES,
) -> DataFrame:
    """Approximate `compute_exact_edges` in a single pass, without sorting."""
    probabilities = [k / n_bins for k in range(1, n_bins)]
    quantiles_df = compute_approx_quantiles(df, features, probabilities, by).where(
        col("n") > 0
    )
    return quantiles_df.select(*by, "feature", col("quantiles").alias("edges"))
