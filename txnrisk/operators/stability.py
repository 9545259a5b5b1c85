"""Population stability index (PSI): the drift of a sample's distribution from a baseline distribution.

Numeric and categorical features share one bin count schema: the grouping columns, `feature`, `cell` and `n`.
`cell` identifies the bin, which is a baseline decile or an exact string value. Nulls are excluded per feature,
but keep a row with a null `cell` and `n` = 0, so that an all-null sample still produces a result row.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, try_divide, when, zeroifnull

from txnrisk.functions.statistics import to_sql_double, psi_term, total
from txnrisk.operators.quantiles import DECILES, compute_exact_edges, value_counts
from txnrisk.runtime import broadcast_if_small, collect_small


@dataclass(frozen=True)
class Bins:
    """Bin edges for numeric features, with one SQL expression per edge.

    Global edges are literals. Per-group edges are columns of the `by_group` table, which is joined on the
    `within` columns. Values that have no edges all fall into a single bin.
    """

    edges: Mapping[str, Sequence[str]] = field(default_factory=dict)
    within: Sequence[str] = ()
    by_group: DataFrame | None = None

    @classmethod
    def of(
        cls, edges: DataFrame, features: Sequence[str], bins: int = DECILES
    ) -> "Bins":
        """Build bins from a DataFrame with `feature`, `edges` and optional grouping columns."""
        within = edges.drop("feature", "edges").columns
        if not within:
            edges_by_feature = dict(
                collect_small(edges.select("feature", "edges"), len(features))
            )
            return cls(
                {
                    name: [
                        to_sql_double(edge) for edge in edges_by_feature.get(name, ())
                    ]
                    for name in features
                }
            )
        # Flatten the edges into scalar columns. With arrays, the generated code is too large for the JVM to compile.
        edge_cols = {
            name: [f"{name}_edge_{k}" for k in range(bins - 1)] for name in features
        }
        edge_exprs = (
            f"{name}[{k}] AS {column}"
            for name in features
            for k, column in enumerate(edge_cols[name])
        )
        by_group = (
            edges.groupBy(*within).pivot("feature", list(features)).agg(F.max("edges"))
        )
        return cls(
            edge_cols,
            within,
            broadcast_if_small(by_group.selectExpr(*within, *edge_exprs)),
        )

    def apply(self, df: DataFrame) -> DataFrame:
        """Replace each feature value with its bin index, the number of edges at or below it. Nulls are preserved."""
        bin_exprs = {}
        for name, edges in self.edges.items():
            when_clauses = " ".join(
                f"WHEN {name} < {edge} THEN '{index}'"
                for index, edge in enumerate(edges)
            )
            bin_exprs[name] = expr(
                f"CASE {when_clauses} WHEN {name} IS NOT NULL THEN '{len(edges)}' END"
            )
        return (
            df.join(self.by_group, list(self.within), "left") if self.within else df
        ).withColumns(bin_exprs)


NO_BINS = Bins()


def compute_bin_counts(
    df: DataFrame, by: Sequence[str], bins: Bins = NO_BINS, text: Sequence[str] = ()
) -> DataFrame:
    """Count rows per group, feature and bin for the features in `bins` and `text`. Supports streaming input."""
    return value_counts(
        bins.apply(df), [*bins.edges, *text], by, "string"
    ).withColumnRenamed("value", "cell")


def with_bin_share(counts_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add each group's total `size` and each bin's `share` of it. The share is null for an empty group."""
    sizes_df = counts_df.groupBy(*group_cols).agg(F.sum("n").alias("size"))
    return counts_df.join(sizes_df, list(group_cols)).withColumn(
        "share", try_divide("n", "size")
    )


def union_baseline_and_current(baseline: DataFrame, current: DataFrame) -> DataFrame:
    """Union the baseline and current rows, adding an `is_baseline` flag."""
    tagged_baseline = baseline.selectExpr("*", "true AS is_baseline")
    return current.selectExpr("*", "false AS is_baseline").unionByName(
        tagged_baseline, allowMissingColumns=True
    )


def compute_psi_from_counts(
    counts_df: DataFrame, by: Sequence[str] = (), within: Sequence[str] = ()
) -> DataFrame:
    """Compute `n_baseline`, `n_current` and `psi` for each current sample and feature.

    `counts_df` holds bin counts of the output of `union_baseline_and_current`. The `by` columns identify the
    current samples. Each is compared with the baseline that matches it on the `within` columns. `psi` is null
    if either side is empty.

    Bins with the same baseline and current counts contribute equally, so they are grouped before totals are
    computed. This reduces a categorical feature with millions of rare values to a few rows. The baseline is not
    replicated per sample: the contribution of baseline bins missing from a sample is the penalty for missing
    all of them, minus the penalty for those that are present.
    """
    baseline_keys = [*within, "feature"]
    sample_keys = [*baseline_keys, "is_baseline", *by]

    def baseline_sum(value: Column, *extra_keys: str) -> Column:
        return F.sum(when(col("is_baseline"), value).otherwise(0)).over(
            Window.partitionBy(*baseline_keys, *extra_keys)
        )

    n = col("n")
    n_bins = col("cells")
    is_baseline_bin = col("n_expected") > 0
    expected = try_divide("n_expected", "n_baseline")
    observed = try_divide(n, "n_current")
    totals_df = (
        counts_df.withColumn("n_expected", baseline_sum(n, "cell"))
        .groupBy(*sample_keys, "n", "n_expected")
        .agg(count("*").alias("cells"))
        .withColumn("n_baseline", baseline_sum(n * n_bins))
        .withColumn(
            "n_current", F.sum(n * n_bins).over(Window.partitionBy(*sample_keys))
        )
        .groupBy(*sample_keys, "n_baseline", "n_current")
        .agg(
            F.sum(n_bins * psi_term(expected, observed)).alias("found_psi"),
            total(when(is_baseline_bin, n_bins)).alias("found_cells"),
            total(when(is_baseline_bin, n_bins * psi_term(expected, lit(0.0)))).alias(
                "found_cost"
            ),
        )
    )
    matched_bins = col("found_cells")
    matched_penalty = col("found_cost")
    missing_penalty = when(
        matched_bins < baseline_sum(matched_bins),
        baseline_sum(matched_penalty) - matched_penalty,
    ).otherwise(0)
    psi = when(
        expr("n_baseline > 0 AND n_current > 0"), col("found_psi") + missing_penalty
    )
    return (
        totals_df.withColumn("psi", psi)
        .where("NOT is_baseline")
        .select(*by, *baseline_keys, "n_baseline", "n_current", "psi")
    )


def stability_index(
    baseline: DataFrame,
    current: DataFrame,
    numeric: Sequence[str] = (),
    text: Sequence[str] = (),
    by: Sequence[str] = (),
    within: Sequence[str] = (),
    bins: int = DECILES,
    edges: DataFrame | None = None,
) -> DataFrame:
    """Compute PSI from raw rows. See `compute_psi_from_counts` for the output.

    Numeric features are binned by `edges`, which default to the baseline's exact quantiles.
    The baseline is scanned twice, so materialize it first if it is expensive to compute.
    """
    bin_spec = NO_BINS
    if numeric:
        bin_spec = Bins.of(
            (
                compute_exact_edges(baseline, numeric, within, bins)
                if edges is None
                else edges
            ),
            numeric,
            bins,
        )
    input_cols = [*within, *numeric, *text]
    combined_df = union_baseline_and_current(
        baseline.select(*input_cols), current.select(*by, *input_cols)
    )
    counts_df = compute_bin_counts(
        combined_df, ["is_baseline", *by, *within], bin_spec, text
    )
    if not text:
        # Each sample has only a few bins, so all downstream steps can reuse a single shuffle.
        counts_df = counts_df.repartition(*within, "feature")
    return compute_psi_from_counts(counts_df, by, within)


def align_bin_shares(
    baseline: DataFrame, current: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Join each sample's bin counts to the baseline's. A bin missing from one side gets a count and share of 0."""
    samples_df = broadcast_if_small(current.select(*by, "feature").distinct())
    expected_df = with_bin_share(baseline.where("n > 0"), ["feature"]).select(
        "feature",
        "cell",
        col("n").alias("n_baseline"),
        col("share").alias("baseline_share"),
    )
    observed_df = with_bin_share(current.where("n > 0"), [*by, "feature"]).select(
        *by,
        "feature",
        "cell",
        col("n").alias("n_current"),
        col("share").alias("current_share"),
    )
    metric_cols = ["n_baseline", "n_current", "baseline_share", "current_share"]
    return (
        expected_df.join(samples_df, "feature")
        .join(observed_df, [*by, "feature", "cell"], "full")
        .select(
            *by,
            "feature",
            "cell",
            *(zeroifnull(name).alias(name) for name in metric_cols),
        )
    )
