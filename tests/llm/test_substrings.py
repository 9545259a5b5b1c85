import hashlib
import random
import re

import pytest

from tests.llm.corpus import to_multiset, prose, table, with_conflicting_columns
from txnrisk.llm import queries
from txnrisk.llm.substrings import ShardingConfig, with_repeats_removed

TINY_SHARDS = ShardingConfig(
    shard_bytes=8_000, memory_bytes=100_000, stretch_windows=50, copies_per_salt=8
)


def reference_substring_dedup(texts, min_length):
    """Yield the removed spans and remaining bytes for each text, in input order."""
    seen = set()
    for text in texts:
        data, removal_mask = (text or "").encode(), bytearray(
            len((text or "").encode())
        )
        for start in range(len(data) - min_length + 1):
            if (window := data[start : start + min_length]) in seen:
                removal_mask[start : start + min_length] = b"x" * min_length
            seen.add(window)
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        yield [match.span() for match in re.finditer(b"x+", removal_mask)], kept_bytes


def assert_matches_reference(spark, texts, min_length, sharding=ShardingConfig()):
    rows = random.Random(0).sample(list(enumerate(texts)), len(texts))
    actual = sorted(
        with_repeats_removed(table(spark, rows), min_length, sharding).collect()
    )
    assert [(list(map(tuple, doc.removed_spans)), doc.kept) for doc in actual] == [
        *reference_substring_dedup(texts, min_length)
    ]


def test_sample_matches_sliding_window_reference(spark, sample_dir):
    docs = sorted(
        queries.read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (
            doc_id,
            n_bytes := len(text.encode()),
            n_bytes - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for (doc_id, text), (spans, kept_bytes) in zip(
            docs, reference_substring_dedup([doc.text for doc in docs], 100)
        )
    ]
    assert to_multiset(
        queries.documents_without_repeats(spark, sample_dir).collect()
    ) == to_multiset(expected)
    assert 0 < sum(n_spans > 0 for _, _, _, n_spans, _ in expected) < len(docs)


def test_handles_boundary_lengths_overlaps_and_split_multibyte_characters(spark):
    rng = random.Random(1)
    below_min, at_min, above_min = (prose(rng, 40)[:size] for size in (99, 100, 101))
    texts = [
        None,
        "",
        f"<{below_min}>{at_min}|{above_min}",
        f"({below_min}){at_min}-{above_min}",
        at_min[:50],
        at_min[50:],
        at_min,
    ]
    texts += [
        "a" * 100,
        "b" * 101,
        "ab" * 40_000,
        "é" + below_min,
        "©" + below_min,
        prose(rng, 30_000) + at_min,
        "\0" * 300,
    ]
    assert_matches_reference(spark, texts, 100)


@pytest.mark.usefixtures("nothing_broadcast")
def test_salting_does_not_miss_duplicate_documents_or_passages(spark):
    rng = random.Random(2)
    original = prose(rng, 40).split()
    passage = prose(rng, 12)
    short_phrase = "ours since 1900"
    near_duplicates = [
        " ".join(prose(rng, 1) if rng.random() < 0.05 else word for word in original)
        for _ in range(60)
    ]
    embedded_repeats = [
        f"{prose(rng, rng.randrange(4))} {snippet} {prose(rng, 3)}"
        for snippet in [passage, short_phrase] * 70
    ]
    texts = (
        [" ".join(original)] * 40 + near_duplicates + embedded_repeats + ["xy" * 2_000]
    )
    assert_matches_reference(spark, rng.sample(texts, len(texts)), 20, TINY_SHARDS)


@pytest.mark.parametrize("min_length", [1, 7])
def test_short_windows_over_binary_alphabet_match_reference(spark, min_length):
    rng = random.Random(min_length)
    assert_matches_reference(
        spark,
        ["".join(rng.choices("ab", k=rng.randrange(14))) for _ in range(14)],
        min_length,
    )


def test_handles_duplicate_rows_null_ids_invalid_utf8_and_conflicting_columns(spark):
    text, other_text = (prose(random.Random(seed), 30).encode() for seed in (3, 4))
    rows = [
        (None, text),
        (5, text),
        (5, text),
        (7, other_text + b"\xff"),
        (7, other_text + b"\xfe"),
    ]
    docs = table(spark, rows, "doc_id long, text binary").selectExpr(
        "doc_id", "string(text) AS text"
    )
    result = with_repeats_removed(
        with_conflicting_columns(docs, "document", "start", "block", "key", "kept")
    )
    actual = result.select("doc_id", "kept", "document").collect()
    assert to_multiset(row for row in actual if row.doc_id != 7) == to_multiset(
        [(None, b"", "document"), *[(5, text, "document")] * 2]
    )
    assert sorted(len(row.kept) for row in actual if row.doc_id == 7) == [
        1,
        len(other_text) + 1,
    ]


def test_empty_input_returns_no_rows(spark):
    assert with_repeats_removed(table(spark, [])).collect() == []
