"""Feature and score drift metrics for the prediction log, measured against a baseline batch."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    get,
    lit,
    posexplode,
    try_divide,
    when,
)

from txnrisk.columns import (
    MONITORED_INPUTS,
    MONITORED_NUMERIC_COLUMNS,
    SCORE,
    CATEGORICAL_INPUTS,
)
from txnrisk.functions.rules import drift_alert, psi_band
from txnrisk.functions.statistics import total
from txnrisk.operators.kolmogorov import approximate_ks, ks_test
from txnrisk.operators.quantiles import (
    DECILES,
    compute_approx_edges,
    compute_exact_edges,
)
from txnrisk.operators.stability import (
    Bins,
    align_bin_shares,
    compute_bin_counts,
    stability_index,
)
from txnrisk.runtime import (
    broadcast_if_small,
    collect_small,
    create_local_df,
    materialize,
)
from txnrisk.sources.inputs import read_input


@dataclass(frozen=True)
class Batches:
    """Batched predictions and the name of their baseline batch, which is None if there are no rows."""

    rows: DataFrame
    baseline_name: str | None

    @classmethod
    def of(cls, predictions: DataFrame, baseline_name: str | None = None) -> "Batches":
        """Create batches from predictions. The baseline defaults to the first batch name in byte order."""
        if baseline_name is None:
            first_row = predictions.select("batch").orderBy("batch").first()
            return cls(predictions, first_row and first_row.batch)
        batches = cls(predictions, baseline_name)
        if batches.baseline.isEmpty():
            # Fail fast: every metric would be null, and nulls never trigger alerts, so the monitor would look healthy.
            raise LookupError(f"The baseline batch {baseline_name!r} has no rows")
        return batches

    @classmethod
    def logged(cls, spark: SparkSession, data_dir: str) -> "Batches":
        """Load batches from the input prediction log, without deduplicating rows."""
        return cls.of(read_input(spark, data_dir, "prediction_log"))

    @property
    def baseline(self) -> DataFrame:
        return self.rows.where(col("batch") == lit(self.baseline_name))

    @property
    def others(self) -> DataFrame:
        return self.rows.where(col("batch") != lit(self.baseline_name))

    def psi(self, numeric: Sequence[str] = (), text: Sequence[str] = ()) -> DataFrame:
        """Compute the population stability index (PSI) of each non-baseline batch against the baseline."""
        return stability_index(self.baseline, self.others, numeric, text, by=["batch"])


def _with_psi_band(psi_df: DataFrame) -> DataFrame:
    return psi_df.select("batch", "feature", "psi", psi_band(col("psi")).alias("band"))


def psi_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-batch PSI for the numeric inputs and the score, binned by the baseline's deciles."""
    return _with_psi_band(
        Batches.logged(spark, data_dir).psi(numeric=MONITORED_NUMERIC_COLUMNS)
    )


def psi_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-batch PSI for merchant category and channel, over values seen in the batch or the baseline."""
    return _with_psi_band(Batches.logged(spark, data_dir).psi(text=CATEGORICAL_INPUTS))


def prediction_psi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-batch PSI for the score only. This is the cheapest early drift check, as it reads two columns."""
    return _with_psi_band(Batches.logged(spark, data_dir).psi(numeric=[SCORE])).drop(
        "feature"
    )


def approx_psi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute `psi_numeric` with approximate decile edges, and return the edges too. Bin counts are still exact."""
    batches = Batches.logged(spark, data_dir)
    edges = broadcast_if_small(
        compute_approx_edges(batches.baseline, MONITORED_NUMERIC_COLUMNS)
    )
    psi_df = stability_index(
        batches.baseline,
        batches.others,
        MONITORED_NUMERIC_COLUMNS,
        by=["batch"],
        edges=edges,
    )
    return psi_df.join(edges, "feature", "left").select(
        "batch", "feature", "n_current", "edges", "psi"
    )


def ks_two_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a two-sided Kolmogorov-Smirnov test on each batch's numeric inputs against the baseline."""
    batches = Batches.logged(spark, data_dir)
    return ks_test(batches.rows, MONITORED_INPUTS, "batch", batches.baseline_name)


def approx_ks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each batch's Kolmogorov-Smirnov distances from the baseline to within 0.002, using sketches."""
    batches = Batches.logged(spark, data_dir)
    return approximate_ks(
        batches.rows, MONITORED_INPUTS, "batch", batches.baseline_name
    )


def quantile_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the baseline's exact deciles, used as drift bin edges. Edges are null for a feature with no values."""
    edges = compute_exact_edges(
        Batches.logged(spark, data_dir).baseline, MONITORED_NUMERIC_COLUMNS
    )
    edge_keys = (
        {"feature": name, "edge_no": k}
        for name in MONITORED_NUMERIC_COLUMNS
        for k in range(1, DECILES)
    )
    return (
        create_local_df(spark, edge_keys, "feature string, edge_no int")
        .join(edges, "feature", "left")
        .select("feature", "edge_no", get("edges", col("edge_no") - 1).alias("edge"))
    )


def bin_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each batch's distribution over the baseline's decile bins, including empty bins, to locate drift."""
    batches = Batches.logged(spark, data_dir)
    bins = Bins.of(
        compute_exact_edges(batches.baseline, MONITORED_NUMERIC_COLUMNS),
        MONITORED_NUMERIC_COLUMNS,
    )
    histogram = array(
        *(total(when(col("cell") == str(k), col("n"))) for k in range(DECILES))
    )
    return (
        compute_bin_counts(batches.rows, ["batch"], bins)
        .where(
            col("feature").isin([name for name, edges in bins.edges.items() if edges])
        )
        .groupBy("batch", "feature")
        .agg(histogram.alias("histogram"), F.sum("n").alias("size"))
        .select(
            "batch",
            "feature",
            "size",
            posexplode("histogram").alias("bin_no", "n_rows"),
        )
        .withColumn("share", try_divide("n_rows", "size"))
        .drop("size")
    )


def category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each batch's category and channel shares with the baseline's, including new and missing values."""
    counts = compute_bin_counts(
        read_input(spark, data_dir, "prediction_log"),
        ["batch"],
        text=CATEGORICAL_INPUTS,
    )
    batches = Batches.of(materialize(counts))
    return align_bin_shares(
        batches.baseline, batches.others, ["batch"]
    ).withColumnRenamed("cell", "category")


def previous_batch_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each batch's PSI against the previous batch, to distinguish sudden from gradual drift."""
    predictions = read_input(spark, data_dir, "prediction_log")
    batch_names = sorted(
        row.batch for row in collect_small(predictions.select("batch").distinct())
    )
    batch_pairs = [
        {"previous_batch": previous, "batch": current}
        for previous, current in pairwise(batch_names)
    ]
    batch_pairs_df = broadcast(
        create_local_df(spark, batch_pairs, "previous_batch string, batch string")
    )
    psi_df = stability_index(
        predictions.where(col("batch").isin(batch_names[:-1])).withColumnRenamed(
            "batch", "previous_batch"
        ),
        predictions.join(batch_pairs_df, "batch"),
        MONITORED_NUMERIC_COLUMNS,
        CATEGORICAL_INPUTS,
        by=["batch"],
        within=["previous_batch"],
    )
    return psi_df.select(
        "batch",
        "feature",
        "previous_batch",
        "psi",
        drift_alert(col("psi")).alias("alert"),
    )


def segment_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute amount and score PSI within each merchant category, which controls for changes in category mix."""
    batches = Batches.logged(spark, data_dir)
    has_category = col("merchant_category").isNotNull()
    return stability_index(
        batches.baseline.where(has_category),
        batches.others.where(has_category),
        ["amount", SCORE],
        by=["batch"],
        within=["merchant_category"],
    )
