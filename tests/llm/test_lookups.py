"""Check that operators return the same rows when a lookup table too large to broadcast falls back to a Bloom filter."""

import pytest
from pyspark.sql.functions import lit

from tests.conftest import setting
from txnrisk.llm.archiving import read_archive_inventory, write_warc_archive
from txnrisk.llm.decontamination import with_benchmark_overlap
from txnrisk.llm.frames import BROADCAST_BYTES_CONF, NARROW_ROW_BYTES
from txnrisk.llm.line_templates import drop_recurring_lines
from txnrisk.llm.pii import replace_personal_data
from txnrisk.llm.simhash import with_group_key
from txnrisk.llm.substrings import with_repeats_removed
from txnrisk.operators import bloom
from txnrisk.runtime import scratch_path

PASSAGE = " ".join(
    f"{consonant}{letter}o" for consonant in "bdfgklmn" for letter in "aeiourst"
)
# The email address is synthetic.
TEXTS = [
    *(
        f"{first_line}\n{PASSAGE}"
        for first_line in ("a quiet morning", "rain", "the harbour at night, again")
    ),
    PASSAGE,
    PASSAGE.upper(),
    *["write to someone@example.org today"] * 2,
    "nothing special here",
    "",
    None,
]


def archived(docs):
    path = scratch_path(docs.sparkSession, "archive")
    write_warc_archive(
        docs.selectExpr(
            "doc_id AS page_id", "'https://example.org/' AS url", "text AS html"
        ),
        path,
    )
    return read_archive_inventory(docs.sparkSession, path)


def decontaminated(docs):
    benchmark_items = docs.sparkSession.range(1).select(
        lit("item").alias("item_id"), lit(PASSAGE).alias("text")
    )
    return with_benchmark_overlap(docs, benchmark_items)


def pseudonymised(docs):
    return replace_personal_data(docs, b"a key made up for the test")


def grouped(docs):
    return with_group_key(docs, "group")


@pytest.mark.parametrize(
    "operator",
    [
        archived,
        decontaminated,
        drop_recurring_lines,
        grouped,
        pseudonymised,
        with_repeats_removed,
    ],
)
def test_bloom_filter_lookup_matches_broadcast_lookup(spark, monkeypatch, operator):
    docs = spark.createDataFrame(
        list(enumerate(TEXTS)), "doc_id long, text string"
    ).coalesce(2)
    docs = docs.withColumns({"page": lit(1), "lookup_key": lit("mine")})
    splits = []
    original_split_by_keys = bloom.split_by_keys

    def spy_split_by_keys(*args):
        splits.append(original_split_by_keys(*args))
        return splits[-1]

    monkeypatch.setattr(bloom, "split_by_keys", spy_split_by_keys)
    expected = operator(docs).orderBy(1).collect()
    assert not splits
    with setting(spark, BROADCAST_BYTES_CONF, str(NARROW_ROW_BYTES - 1)):
        assert operator(docs).orderBy(1).collect() == expected
    assert any(splits)
