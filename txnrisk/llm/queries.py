"""Queries that run each corpus operator on a full table with production parameters.

Each query takes a SparkSession and a directory of Parquet tables, and returns a DataFrame.
"""

import logging
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    length,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    sort_array,
    when,
    zeroifnull,
)

from txnrisk.llm.alignment import TokenAlignment
from txnrisk.llm.archiving import read_archive_inventory, write_warc_archive
from txnrisk.llm.decontamination import with_benchmark_overlap
from txnrisk.llm.embeddings import cluster_near_duplicate_vectors
from txnrisk.llm.extraction import with_main_text
from txnrisk.llm.language import fit_language_model, identify_languages
from txnrisk.llm.line_templates import drop_recurring_lines
from txnrisk.llm.packing import pack_pieces
from txnrisk.llm.phrases import (
    select_top_collocations,
    score_collocations,
    find_frequent_phrases,
)
from txnrisk.llm.pii import replace_personal_data
from txnrisk.llm.simhash import find_simhash_groups
from txnrisk.llm.substrings import with_repeats_removed
from txnrisk.llm.tokenization import tokenize_documents
from txnrisk.llm.tokenizer_pair import TokenizerPair
from txnrisk.llm.toxicity import (
    TOXICITY_THRESHOLD,
    ToxicityModel,
    fit_toxicity,
    with_toxicity,
)
from txnrisk.runtime import scratch_path

logger = logging.getLogger(__name__)

TOKENIZER_FILE = "byte_bpe_50k.json"
SENTENCEPIECE_FILE = "piece_bpe_32k.model"
SURROGATE_KEY_SETTING = "spark.txnrisk.surrogate.secret"
DEMO_SURROGATE_KEY = "for trials only"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table by name: `documents`, `labels`, `benchmark`, `pages` or `embeddings`."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the one-third holdout set used for evaluation. Null IDs are never held out."""
    return (crc32(doc_id.cast("string")) % 3).eqNullSafe(1)


def train_toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> ToxicityModel:
    """Fit the toxicity model on `docs`, excluding held-out labels."""
    return fit_toxicity(
        docs, read_table(spark, data_dir, "labels").where(~is_held_out(col("doc_id")))
    )


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a tokenizer file. The directory defaults to `$TOKENIZER_DIR`."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def tokenize_with_checksums(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents into chunks and add a CRC-32 checksum of each chunk's token IDs."""
    pieces = tokenize_documents(docs, tokenizer_path(TOKENIZER_FILE, tokenizer_dir))
    return pieces.select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "ids",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files in the shared scratch directory, deduplicating payloads, and return the inventory."""
    path = scratch_path(spark, "warc")
    write_warc_archive(read_table(spark, data_dir, "pages"), path)
    return read_archive_inventory(spark, path)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, along with its length and the path of its container element."""
    extracted = with_main_text(read_table(spark, data_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars"), "path"
    )


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each page's language, with supporting evidence. The text model is trained on `documents.lang`."""
    model = fit_language_model(read_table(spark, data_dir, "documents"))
    return identify_languages(read_table(spark, data_dir, "pages"), model)


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the personal data in each document with surrogates, using `spark.txnrisk.surrogate.secret` as the key."""
    key = spark.conf.get(SURROGATE_KEY_SETTING, DEMO_SURROGATE_KEY)
    if key == DEMO_SURROGATE_KEY:
        logger.warning(
            "%s is not set: surrogates come from a public key and protect little",
            SURROGATE_KEY_SETTING,
        )
    return replace_personal_data(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), key.encode()
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, prediction at a 0.7 threshold, and contributing terms and examples."""
    docs = read_table(spark, data_dir, "documents")
    return with_toxicity(docs, train_toxicity_model(spark, docs, data_dir)).select(
        "doc_id",
        is_held_out(col("doc_id")).alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "terms",
        "neighbours",
    )


def documents_without_recurring_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove and count each document's lines whose template occurs in at least three texts (two, if long)."""
    return drop_recurring_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tokenized chunk's position in a 1,024-token sequence and a checksum of its token IDs."""
    return pack_pieces(
        tokenize_with_checksums(read_table(spark, data_dir, "documents")).drop("ids")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a 10-gram from a benchmark item, and summarise the matching items.

    `items_sha256` hashes the item IDs, sorted as strings and joined by commas, so that runs can be compared.
    """
    overlap = with_benchmark_overlap(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash (four-word shingles) and smallest connected ID (Hamming distance <= 4 per edge)."""
    groups = find_simhash_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links at cosine similarity >= 0.95, its cluster, and whether it is the cluster representative."""
    return cluster_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def aligned_tokenizations(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Summarise each document's byte-level to SentencePiece token alignment, with a hash of its groups, if any."""
    tokenizers = TokenizerPair(
        *(
            tokenizer_path(name, tokenizer_dir)
            for name in (TOKENIZER_FILE, SENTENCEPIECE_FILE)
        )
    )
    summary = TokenAlignment(
        read_table(spark, data_dir, "documents"), tokenizers
    ).summary()
    digest = when(col("n_groups") > 0, sha2("groups", 256)).otherwise("")
    return summary.withColumn("groups_sha256", digest).drop("groups")


def strongest_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 two- or three-word collocations per language among phrases that occur at least ten times.

    `a` is the phrase count, `l` and `r` are the counts of its parts at the lowest-scoring split, and `n` is the
    language's total word count.
    """
    top_collocations = select_top_collocations(
        score_collocations(
            find_frequent_phrases(read_table(spark, data_dir, "documents"))
        )
    )
    return top_collocations.selectExpr(
        "lang",
        "rank",
        "phrase",
        "count AS a",
        "left_count AS l",
        "right_count AS r",
        "n_words AS n",
        "score",
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes covered by 100-byte substrings that also start earlier, and hash the remaining text."""
    n_bytes = zeroifnull(octet_length("text")).cast("long")
    return with_repeats_removed(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - octet_length("kept")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )
