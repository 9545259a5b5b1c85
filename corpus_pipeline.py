"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the output of the previous stage, and the input data directory. Every stage except
the last preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from txnrisk.llm.decontamination import drop_contaminated
from txnrisk.llm.frames import unique_column_name
from txnrisk.llm.line_templates import drop_recurring_lines
from txnrisk.llm.packing import pack_pieces
from txnrisk.llm.queries import (
    tokenize_with_checksums,
    read_table,
    train_toxicity_model,
)
from txnrisk.llm.simhash import drop_near_duplicates, with_group_key
from txnrisk.llm.toxicity import drop_toxic
from txnrisk.runtime import staged


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.7 or more, based on their nearest labelled neighbours.

    Null and empty texts are scored at the base rate. Duplicate rows are kept or dropped together.
    """
    return drop_toxic(docs, train_toxicity_model(spark, docs, sf_dir))


def remove_recurring_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines with a recurring template. Modified documents get an updated `n_chars`, or are dropped if blank.

    Duplicate rows, exact duplicates and near-duplicates count as one text. Lines shared only within such a group are
    preserved so that the next stage can still detect the duplicates. A recurring line is retained in the document with
    the smallest id. Null and empty texts are kept.
    """
    count_col, group_col = (
        unique_column_name(docs, name) for name in ("n_lines_dropped", "family")
    )
    is_modified = col(count_col) > 0
    cleaned = drop_recurring_lines(
        with_group_key(docs, group_col), count_col=count_col, family_col=group_col
    )
    cleaned = cleaned.drop(group_col).where(~is_modified | col("text").rlike(r"\S"))
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn(
            "n_chars", when(is_modified, length("text")).otherwise(col("n_chars"))
        )
    return cleaned.drop(count_col)


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping the smallest id in each cluster.

    Documents are linked if their Hamming distance is at most four. Texts without words form a single cluster.
    """
    return drop_near_duplicates(docs)


def reject_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full.

    Null and empty texts have no words and are kept. Duplicate rows are kept or dropped together.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack them into 1,024-token sequences.

    Returns each piece's `ids` and its position in a sequence. Null text is treated as empty.
    """
    return pack_pieces(tokenize_with_checksums(docs))


STAGES = [
    ("toxicity", reject_toxic),
    ("line_dedup", remove_recurring_lines),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("benchmark_decontamination", reject_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir))
    return docs
