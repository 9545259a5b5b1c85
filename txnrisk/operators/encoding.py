"""Ordinal encoding of categorical features, fitted on the training data so that training and scoring agree."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, lit

from txnrisk.operators.quantiles import unpivot_features
from txnrisk.operators.running import with_rank
from txnrisk.operators.skew import salted_lookup_join
from txnrisk.runtime import MAX_SMALL_ROWS, collect_small


def category_codes(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Index each feature's distinct non-null values from 0 in byte order, returning `feature`, `value` and `code`.

    Unlike MLlib's `StringIndexer`, this keeps the mapping in a DataFrame, so there is no limit on cardinality.
    """
    categories_df = unpivot_features(df, features, [], "string").dropna().distinct()
    ranked_df = with_rank(categories_df, ["value"], by=["feature"])
    return ranked_df.select(
        "feature", "value", (col("rank") - 1).cast("int").alias("code")
    )


def with_category_codes(
    df: DataFrame, codes_df: DataFrame, output_cols: Mapping[str, str]
) -> DataFrame:
    """Add a code column per feature, named by `output_cols`. Nulls and unseen categories get the first unused code."""
    cardinalities = dict(collect_small(codes_df.groupBy("feature").count()))
    for feature, output_col in output_cols.items():
        cardinality = cardinalities.get(feature, 0)
        lookup_df = codes_df.where(col("feature") == feature).select(
            col("value").alias(feature), col("code").alias(output_col)
        )
        if cardinality <= MAX_SMALL_ROWS:
            df = df.join(broadcast(lookup_df), feature, "left")
        else:
            df = salted_lookup_join(df, lookup_df, [feature])
        df = df.withColumn(output_col, coalesce(output_col, lit(cardinality)))
    return df
