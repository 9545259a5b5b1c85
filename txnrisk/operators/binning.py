"""Feature binning for histogram-based tree training."""

import sys
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from dataclasses import astuple, dataclass
from functools import cached_property, partial
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asinh,
    broadcast,
    ceil,
    col,
    count,
    expr,
    lit,
    octet_length,
    posexplode,
    shiftleft,
    when,
    zeroifnull,
)

from txnrisk.columns import LABEL, MODEL_INPUTS, NUMERIC_INPUTS, CATEGORICAL_INPUTS
from txnrisk.functions.statistics import to_sql_double, total
from txnrisk.operators.ensemble import TreeNode
from txnrisk.operators.quantiles import value_counts
from txnrisk.runtime import (
    collect_small,
    run_concurrently,
    create_local_df,
    materialize,
    materialize_with_stats,
)

# A bin index must fit in one byte, and bin 0 is reserved for nulls.
MAX_BINS = 255

# A model stores every category seen in training, so cardinality is checked before collecting them to the driver.
MAX_CATEGORIES_SETTING = "spark.txnrisk.maxModelTexts"
DEFAULT_MAX_CATEGORIES = 1_000_000
MAX_CATEGORY_BYTES = 128 << 20

# Quantiles are computed from counts on a logarithmic grid that covers the full double range in steps of about 1.6%.
GRID_STEPS = 64
GRID_POINTS = 2 * 711 * GRID_STEPS


@dataclass(frozen=True)
class BinningConfig:
    """Binning resolution for numeric and categorical features.

    Numeric bin edges are the union of the `clean_quantiles` of non-fraud rows and the `fraud_quantiles` of fraud rows.
    Fraud gets more quantiles because ranges without fraud have no classes to separate. A feature with up to
    `text_bins` categories gets one bin per category. Beyond that, categories are sorted by fraud rate and adjacent
    ones share a bin.
    """

    clean_quantiles: int = 4
    fraud_quantiles: int = 16
    text_bins: int = 48

    def __post_init__(self) -> None:
        if (
            min(astuple(self)) < 1
            or max(self.clean_quantiles + self.fraud_quantiles - 1, self.text_bins)
            > MAX_BINS
        ):
            raise ValueError(f"An input can have 1 to {MAX_BINS} bins: {self}")


@dataclass(frozen=True)
class InputCounts:
    """Row counts per feature and label, by grid point (numeric features) or category (categorical features)."""

    grid: DataFrame
    texts: DataFrame

    @classmethod
    def of(cls, df: DataFrame, group_cols: Sequence[str] = ()) -> "InputCounts":
        """Compute the counts. With `group_cols`, they are materialized per group so `where` does not rescan `df`."""
        numeric_values = posexplode(array(*NUMERIC_INPUTS)).alias("place", "value")
        grid = (
            df.select(*group_cols, LABEL, numeric_values)
            .dropna()
            .groupBy(
                *group_cols,
                "place",
                LABEL,
                ceil(asinh("value") * GRID_STEPS).alias("point"),
            )
            .agg(F.max("value").alias("highest"), count("*").alias("n"))
        )
        tables = [
            grid,
            value_counts(df, CATEGORICAL_INPUTS, [*group_cols, LABEL], "string"),
        ]
        if group_cols:
            tables = run_concurrently(
                df.sparkSession, [partial(materialize, table) for table in tables]
            )
        return cls(*tables)

    def where(self, condition: Column) -> "InputCounts":
        """Filter the counts to the groups that match `condition`."""
        return InputCounts(self.grid.where(condition), self.texts.where(condition))


@dataclass(frozen=True)
class Binning:
    """Ascending bin edges for each numeric feature and a category-to-bin mapping for each categorical feature.

    Bin 0 holds nulls and unseen categories. Upper edges are inclusive, matching tree split thresholds.
    """

    edges: Mapping[str, Sequence[float]]
    text_bins: Mapping[str, Mapping[str, int]]

    @classmethod
    def of(cls, counts: InputCounts, resolution: BinningConfig) -> "Binning":
        """Compute the bins from exact counts, so the result is deterministic."""
        jobs = [
            partial(_compute_numeric_edges, counts.grid, resolution),
            partial(_compute_categorical_bins, counts.texts, resolution),
        ]
        return cls(*run_concurrently(counts.grid.sparkSession, jobs))

    @property
    def codes(self) -> dict[str, list[str]]:
        """The known categories of each categorical feature, in byte order. A category's index is its code."""
        return {name: list(bins) for name, bins in self.text_bins.items()}

    @cached_property
    def n_bins(self) -> int:
        """The maximum bin count across all features."""
        categorical_bin_counts = [
            max(bins.values(), default=0) + 1 for bins in self.text_bins.values()
        ]
        return max(
            [len(edges) + 2 for edges in self.edges.values()] + categorical_bin_counts
        )

    def cells(self, df: DataFrame) -> DataFrame:
        """Return each row's label and `cell`: its bins packed one byte per feature, cheap to group by and send to Python."""
        for name, bins in self.text_bins.items():
            records = (
                {name: category, f"{name}_bin": bin_idx}
                for category, bin_idx in bins.items()
            )
            lookup_df = create_local_df(
                df.sparkSession, records, f"{name} string, {name}_bin int"
            )
            df = df.join(broadcast(lookup_df), name, "left")
        shifted_bins = (
            shiftleft(self._bin(name).cast("long"), 8 * i)
            for i, name in enumerate(MODEL_INPUTS)
        )
        return df.select(LABEL, sum(shifted_bins, lit(0)).alias("cell"))

    def _bin(self, feature: str) -> Column:
        if feature in self.text_bins:
            return zeroifnull(f"{feature}_bin")
        edges = self.edges[feature]
        when_clauses = " ".join(
            f"WHEN {feature} <= {to_sql_double(edge)} THEN {n}"
            for n, edge in enumerate(edges, start=1)
        )
        return expr(
            f"CASE WHEN {feature} IS NULL THEN 0 {when_clauses} ELSE {len(edges) + 1} END"
        )

    def node(
        self, feature: str, left_bins: Collection[int], left: int, right: int
    ) -> TreeNode:
        """Build a split on raw feature values that routes `left_bins` to `left` and all other bins to `right`."""
        if feature in self.edges:
            upper_bounds = [-sys.float_info.max, *self.edges[feature]]
            return TreeNode(
                feature, upper_bounds[max(left_bins)], None, True, left, right
            )
        # Unlisted categories always go right, so swap the children if bin 0 (null or unseen) is on the left.
        left_bins, swapped = set(left_bins), 0 in left_bins
        categories = [
            category
            for category, bin_idx in self.text_bins[feature].items()
            if (bin_idx in left_bins) != swapped
        ]
        return TreeNode(
            feature,
            None,
            categories,
            False,
            *((right, left) if swapped else (left, right)),
        )


def _compute_numeric_edges(
    grid: DataFrame, resolution: BinningConfig
) -> dict[str, list[float]]:
    histogram_df = grid.groupBy("place", LABEL, "point").agg(
        F.max("highest").alias("highest"), F.sum("n").alias("n")
    )
    histograms = defaultdict(list)
    for row in sorted(
        collect_small(histogram_df, len(NUMERIC_INPUTS) * 2 * GRID_POINTS)
    ):
        histograms[row[:2]].append(row[3:])
    edges = {name: set() for name in NUMERIC_INPUTS}
    for (feature_idx, label), histogram in histograms.items():
        max_values, counts = zip(*histogram)
        cum_counts, n_bins = list(accumulate(counts)), (
            resolution.fraud_quantiles if label else resolution.clean_quantiles
        )
        ranks = (cum_counts[-1] * k / n_bins for k in range(1, n_bins))
        edges[NUMERIC_INPUTS[feature_idx]].update(
            max_values[bisect_left(cum_counts, rank)] for rank in ranks
        )
    return {name: sorted(feature_edges) for name, feature_edges in edges.items()}


def _compute_categorical_bins(
    texts: DataFrame, resolution: BinningConfig
) -> dict[str, dict[str, int]]:
    label_totals = (total(when(col(LABEL) == label, col("n"))) for label in (0, 1))
    counts_df = (
        texts.where(col("value").isNotNull())
        .groupBy("feature", "value")
        .agg(*label_totals)
    )
    max_categories = int(
        texts.sparkSession.conf.get(MAX_CATEGORIES_SETTING, str(DEFAULT_MAX_CATEGORIES))
    )
    counts_df, stats = materialize_with_stats(
        counts_df, total(octet_length("value")).alias("n_bytes")
    )
    if stats.n_bytes > MAX_CATEGORY_BYTES:
        raise ValueError(
            f"Expected at most {MAX_CATEGORY_BYTES:,} bytes of different texts, not {stats.n_bytes:,}"
        )
    counts_by_feature = {name: {} for name in CATEGORICAL_INPUTS}
    for name, category, *counts in sorted(collect_small(counts_df, max_categories)):
        counts_by_feature[name][category] = counts
    return {
        name: dict(
            zip(
                category_counts,
                _bin_by_fraud_rate(
                    np.array(list(category_counts.values())), resolution.text_bins
                ),
            )
        )
        for name, category_counts in counts_by_feature.items()
    }


def _bin_by_fraud_rate(counts: np.ndarray, n_bins: int) -> Sequence[int]:
    """Assign a bin to each category, given one row of (non-fraud, fraud) counts per category.

    Bins have equal class-balanced weight, so a rare category that accounts for much of the fraud gets its own bin.
    """
    if len(counts) <= n_bins:
        return range(1, len(counts) + 1)
    # Smooth with one pseudo-observation at the overall fraud rate, so a single row cannot rank a category first or last.
    overall_fraud_rate = counts[:, 1].sum() / max(counts.sum(), 1)
    order = np.argsort(
        (counts[:, 1] + overall_fraud_rate) / (counts.sum(axis=1) + 1), kind="stable"
    )
    weights = (counts[order] / np.maximum(counts.sum(axis=0), 1)).mean(axis=1)
    bins = np.empty(len(counts), int)
    bins[order] = np.minimum((weights.cumsum() - weights / 2) * n_bins, n_bins - 1) + 1
    return bins.tolist()
