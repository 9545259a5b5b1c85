"""Build training datasets: join labels to features, split by time, compute class weights and encode categories."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when

from txnrisk.columns import LABEL, MODEL_INPUTS, CATEGORICAL_INPUTS
from txnrisk.operators.boosting import compute_class_balance
from txnrisk.operators.encoding import category_codes, with_category_codes
from txnrisk.operators.revisions import with_resolved_label
from txnrisk.operators.split import estimate_time_cutoff, find_time_split, with_split
from txnrisk.plans.features import build_merged_features, create_feature_namespace
from txnrisk.runtime import staged
from txnrisk.sources.feature_store import newest_rows, lookup_features
from txnrisk.sources.inputs import read_input, read_transactions
from txnrisk.sources.layout import CATEGORY_CODES, FEATURES
from txnrisk.sources.tables import Namespace

EXAMPLE_COLUMNS = ("transaction_id", "event_ts", *MODEL_INPUTS, LABEL)


@dataclass(frozen=True)
class SplitExamples:
    """Materialized labelled examples, split by time into training (earliest 80%) and holdout (latest 20%) sets."""

    train: DataFrame
    holdout: DataFrame
    n_train: int
    n_holdout: int

    @classmethod
    def of(cls, examples_df: DataFrame) -> "SplitExamples":
        """Materialize the examples and split them."""
        return cls.of_stored(staged(examples_df.select(*EXAMPLE_COLUMNS)))

    @classmethod
    def of_stored(cls, df: DataFrame) -> "SplitExamples":
        """Split examples that are already materialized or otherwise cheap to read."""
        split = find_time_split(df)
        return cls(
            df.where(split.is_train),
            df.where(~split.is_train),
            split.n_train,
            split.n_holdout,
        )


def filter_labelled(df: DataFrame) -> DataFrame:
    """Return the rows with a non-null fraud label."""
    return df.where(col(LABEL).isNotNull())


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ID, event time and label of each labelled input transaction."""
    return filter_labelled(read_transactions(spark, data_dir, "event_ts", LABEL))


def looked_up_examples(namespace: Namespace, transactions: DataFrame) -> DataFrame:
    """Join labelled transactions to the published features as of their event time (a point-in-time join)."""
    labels_df = (
        filter_labelled(transactions)
        .select("transaction_id", "event_ts", LABEL)
        .dropDuplicates(["transaction_id"])
    )
    # Transaction IDs are unique here, so skip hot key detection.
    return lookup_features(namespace, labels_df, "event_ts", busy={}).select(
        *EXAMPLE_COLUMNS
    )


def joined_examples(namespace: Namespace, transactions: DataFrame) -> DataFrame:
    """Join each transaction's label to its latest row in the feature table."""
    labels_df = (
        filter_labelled(transactions)
        .select("transaction_id", LABEL)
        .dropDuplicates(["transaction_id"])
    )
    return (
        newest_rows(namespace.table(FEATURES))
        .join(labels_df, "transaction_id")
        .select(*EXAMPLE_COLUMNS)
    )


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model inputs and label of each labelled transaction, without identifier columns."""
    transactions = read_input(spark, data_dir, "card_transactions")
    return looked_up_examples(
        create_feature_namespace(spark, data_dir), transactions
    ).select(*MODEL_INPUTS, LABEL)


def feature_label_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the published features to their labels on transaction ID, as the promotion gate does."""
    return joined_examples(
        create_feature_namespace(spark, data_dir),
        read_input(spark, data_dir, "card_transactions"),
    )


def training_set_late_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build training rows from history and deliveries, using the latest verdict or falling back to the stored label."""
    label_arrivals_df = read_input(spark, data_dir, "label_arrivals")
    label_origin = when(col("verdict").isNotNull(), "verdict").otherwise("stored")
    relabelled_df = with_resolved_label(
        build_merged_features(spark, data_dir), label_arrivals_df, busy={}
    ).withColumns({LABEL: coalesce("verdict", LABEL), "label_origin": label_origin})
    return filter_labelled(relabelled_df).select(*EXAMPLE_COLUMNS, "label_origin")


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank labelled transactions by time and assign each to the training or holdout set."""
    return with_split(read_labels(spark, data_dir).drop(LABEL))


def approx_split_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cutoff time for an 80/20 split of the labelled transactions without ranking them."""
    return estimate_time_cutoff(read_labels(spark, data_dir)).withColumnRenamed(
        "n_rows", "n_labelled"
    )


def class_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class imbalance of the training set and the fraud class weight that corrects it."""
    labels_df = read_labels(spark, data_dir)
    return compute_class_balance(labels_df.where(find_time_split(labels_df).is_train))


def categorical_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit category and channel encodings on the training set, store them and apply them to all transactions."""
    is_train = find_time_split(read_labels(spark, data_dir)).is_train
    train_df = filter_labelled(read_input(spark, data_dir, "card_transactions")).where(
        is_train
    )
    codes_table = Namespace.scratch(spark).table(CATEGORY_CODES)
    codes_table.replace(category_codes(train_df, CATEGORICAL_INPUTS))
    output_cols = {"merchant_category": "category_code", "channel": "channel_code"}
    encoded_df = with_category_codes(
        read_transactions(spark, data_dir, *CATEGORICAL_INPUTS),
        codes_table.read(),
        output_cols,
    )
    return encoded_df.select("transaction_id", *output_cols.values())
