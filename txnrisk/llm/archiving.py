"""Store crawled pages as WARC archives with deduplicated payloads."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    conv,
    count,
    format_string,
    length,
    lit,
    lpad,
    md5,
    nullif,
    regexp_replace,
    sha1,
    struct,
    substring,
    to_json,
    translate,
    when,
)

from txnrisk.llm.frames import content_hash, join_lookup
from txnrisk.llm.warc import read_warc, write_warc
from txnrisk.runtime import materialize

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEADERS_TEMPLATE = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
# The base-32 alphabets of Spark's `conv` and of RFC 4648.
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def _hex_to_base32(sha1_hex: str) -> Column:
    """Convert a hex SHA-1 column to base32 in chunks of ten hex digits, each giving exactly eight base32 digits."""
    chunks = (
        lpad(conv(substring(sha1_hex, start, 10), 16, 32), 8, "0")
        for start in range(1, 40, 10)
    )
    return translate(concat(*chunks), _CONV_DIGITS, _BASE32_DIGITS)


def _record_id(*key_cols: str) -> Column:
    """Build a deterministic, name-based UUID, so that task retries and referring records get the same id."""
    digest = md5(to_json(struct(*key_cols)))
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def write_warc_archive(
    pages: DataFrame, path: str, *, min_revisit_bytes: int = 0
) -> None:
    """Write one WARC record per page (`page_id`, `url`, `html`) to the directory `path`. Other columns are ignored.

    The payload is the UTF-8 encoded HTML, with null treated as empty. Identical payloads of at least
    `min_revisit_bytes` are deduplicated: the page with the largest id becomes the `response` and the others become
    `revisit` records that refer to it. Null ids sort lowest, and ties on id are broken by a hash that includes the URL.
    Rows that match on all three columns produce identical records.
    """
    hashed_df = pages.select(
        "page_id",
        "url",
        coalesce("html", lit("")).cast("binary").alias("payload"),
        content_hash(col("html")).alias("key"),
    ).withColumns(
        {"sha1": sha1("payload"), "record_id": _record_id("page_id", "url", "key")}
    )
    canonical_df = (
        hashed_df.where(length("payload") >= min_revisit_bytes)
        .groupBy("key")
        .agg(
            F.max(struct("page_id", "record_id")).record_id.alias("record_id"),
            count("*").alias("n_pages"),
        )
        .where("n_pages > 1")
    )
    joined_df = join_lookup(
        hashed_df,
        col("key"),
        canonical_df,
        lambda canonical: {"refers_to": nullif(canonical.record_id, "record_id")},
        sparse=True,
    )
    is_revisit = col("refers_to").isNotNull()
    records_df = joined_df.select(
        when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        "record_id",
        "refers_to",
        col("url").alias("target_uri"),
        col("page_id").alias("warc_page_id"),
        when(is_revisit, REVISIT_PROFILE).alias("warc_profile"),
        concat(lit("sha1:"), _hex_to_base32("sha1")).alias("payload_digest"),
        lit("application/http; msgtype=response").alias("content_type"),
        format_string(HTTP_HEADERS_TEMPLATE, length("payload")).alias("http_headers"),
        when(~is_revisit, col("payload")).alias("payload"),
    )
    write_warc(records_df, path)


def read_archive_inventory(spark: SparkSession, path: str) -> DataFrame:
    """List an archive's pages with the size and base32 SHA-1 digest of their stored payload.

    A revisit takes its size and digest from the response it refers to, and `refers_to` holds that response's page id.
    These columns are null if the response is missing from the archive.
    """

    def read_records(record_type: str, extra_schema: str) -> DataFrame:
        return read_warc(
            spark,
            path,
            f"record_type string, warc_page_id long, {extra_schema}",
            col("record_type") == record_type,
        )

    payload_stats = {"size": length("payload"), "sha1": sha1("payload")}
    responses_df = read_records(
        "response", "record_id string, payload binary"
    ).withColumns(payload_stats)
    responses_df = materialize(responses_df.drop("payload"))
    revisits_df = materialize(
        read_records("revisit", "refers_to string").withColumnRenamed(
            "refers_to", "record_id"
        )
    )
    referenced_df = responses_df.join(
        revisits_df.select("record_id").distinct(), "record_id", "left_semi"
    ).distinct()
    resolved_df = join_lookup(
        revisits_df,
        col("record_id"),
        referenced_df.withColumnRenamed("record_id", "key"),
        lambda response: {
            "size": response.size,
            "sha1": response.sha1,
            "refers_to": response.warc_page_id,
        },
    )
    pages_df = resolved_df.unionByName(responses_df, allowMissingColumns=True)
    return pages_df.select(
        col("warc_page_id").alias("page_id"),
        col("size").cast("long").alias("payload_bytes"),
        _hex_to_base32("sha1").alias("payload_digest"),
        "record_type",
        "refers_to",
    )
