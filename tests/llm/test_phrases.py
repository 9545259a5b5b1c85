import random
import re
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import to_multiset, table, with_conflicting_columns
from txnrisk.llm import fingerprints, phrases, queries, queries_sql
from txnrisk.llm.phrases import (
    select_top_collocations,
    score_collocations,
    find_frequent_phrases,
)

DOCUMENTS_SCHEMA = "text string, lang string"
COUNTS_SCHEMA = "lang string, phrase string, count long"


def reference_phrase_counts(rows, max_words, min_count):
    counts = Counter()
    for text, lang in rows:
        for segment in re.split(
            r"[.,;:!?\n-\r]", (text or "").encode().lower().decode()
        ):
            words, language = re.findall(r"[^ \t]+", segment), (
                "und" if lang is None else lang
            )
            counts[language, ""] += len(words)
            for size in range(1, max_words + 1):
                counts.update(
                    (language, " ".join(words[n : n + size]))
                    for n in range(len(words) - size + 1)
                )
    return [(*key, count) for key, count in counts.items() if count >= min_count]


def make_edge_case_rows():
    rng = random.Random(0)
    words = ["New", "york", "CITY", "É", "é", "a\0", "x y", "世界"]
    separators = [" "] * 9 + ["\t ", ". ", ",", "\v", "\r\n"]
    texts = [
        "".join(
            rng.choice(words) + rng.choice(separators)
            for _ in range(rng.randrange(300))
        )
        for _ in range(120)
    ]
    rows = [(text, rng.choice(["en", "en", "", "und", None])) for text in texts]
    return [
        *rows,
        *rows[:9],
        (None, "en"),
        ("", "xx"),
        ("...", "yy"),
        ("la " * 40_000, "it"),
        ("z" * 200_000, "it"),
    ]


def test_sample_matches_duckdb_reference(spark, larger_sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{larger_sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.execute(queries_sql.STRONGEST_COLLOCATIONS_SQL).fetchall()
    assert len(expected) > 500
    assert to_multiset(
        queries.strongest_collocations(spark, larger_sample_dir).collect()
    ) == to_multiset(expected)


@pytest.mark.parametrize("fingerprint_bits", [64, 3])
def test_counts_are_exact_despite_fingerprint_collisions(spark, fingerprint_bits):
    docs = with_conflicting_columns(
        table(spark, make_edge_case_rows(), DOCUMENTS_SCHEMA),
        "block",
        "seed",
        "phrase",
        "count",
        "key",
    )
    actual = find_frequent_phrases(
        docs, 4, 3, block_bytes=40_000, fingerprint_bits=fingerprint_bits
    )
    assert to_multiset(actual.collect()) == to_multiset(
        reference_phrase_counts(make_edge_case_rows(), 4, 3)
    )


def test_phrase_pointers_are_independent_of_block_row_order():
    texts = ["new york city", "a b a b", "york"]
    counter = phrases._PhraseCounter(3, 1, 4, 64)
    block = pa.Table.from_pylist(
        [
            {"block": 0, "lang": b"en", "seed": 7, "text": text.encode()}
            for text in texts
        ]
    )
    verified_rows = counter.verified(
        counter.spell_out(block.take([2, 0, 1]), counter.tally(block))
    ).to_pylist()
    counts = [("en", row["phrase"].decode(), row["count"]) for row in verified_rows]
    assert to_multiset(counts) == to_multiset(
        reference_phrase_counts([(text, "en") for text in texts], 3, 1)
    )


def test_texts_are_shuffled_once(spark, sample_dir):
    frequent_phrases = find_frequent_phrases(
        queries.read_table(spark, sample_dir, "documents")
    )
    frequent_phrases.collect()
    final_plan = (
        frequent_phrases._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("Initial Plan")[0]
    )
    assert final_plan.count("FileScan") == 1


def test_scoring_handles_int64_overflow_ties_and_nested_phrases(spark):
    large_count = 3 * 10**13
    counts = {
        "": 9 * large_count,
        "p": large_count + 1,
        "q": large_count,
        "p q": large_count,
    }
    counts |= {
        "a": 40,
        "b": 40,
        "c": 42,
        "a b": 20,
        "b c": 21,
        "a b c": 10,
        "é": 42,
        "b é": 21,
    }
    actual = select_top_collocations(
        score_collocations(
            table(spark, [("en", *entry) for entry in counts.items()], COUNTS_SCHEMA)
        ),
        4,
    )
    assert sorted(
        map(
            tuple,
            actual.select(
                "rank", "phrase", "left_count", "right_count", "score"
            ).collect(),
        )
    ) == [
        (1, "p q", large_count + 1, large_count, 999_999),
        (2, "b c", 40, 42, 262_500),
        (3, "b é", 40, 42, 262_500),
        (4, "a b c", 40, 21, 119_047),
    ]


def test_fingerprint_depends_on_content_not_offset():
    data = np.random.default_rng(0).integers(
        0, 256, 3 * fingerprints.CHUNK_BYTES, np.uint8
    )
    starts = np.array([0, fingerprints.CHUNK_BYTES - 4, len(data) - 9])
    data[starts[:, None] + np.arange(9)] = list(b"new york ")
    prefixes = fingerprints.RabinKarp().prefixes(data, np.arange(len(data) + 1))
    hashes = fingerprints.window_fingerprints(prefixes, 9)
    expected_hash = (
        sum(
            byte * fingerprints.HASH_BASE**power
            for power, byte in enumerate(b"new york ", 1)
        )
        % 2**64
    )
    assert np.flatnonzero(hashes == expected_hash).tolist() == starts.tolist()


def test_handles_invalid_utf8_and_empty_input(spark):
    # Synthetic Latin-1 bytes that are not valid UTF-8.
    docs = table(spark, [(b"caf\xe9 noir",)] * 10, "raw binary").selectExpr(
        "string(raw) AS text", "'fr' AS lang"
    )
    assert score_collocations(find_frequent_phrases(docs)).select(
        "phrase"
    ).collect() == [("caf\ufffd noir",)]
    assert (
        select_top_collocations(
            score_collocations(
                find_frequent_phrases(table(spark, [], DOCUMENTS_SCHEMA))
            )
        ).collect()
        == []
    )
