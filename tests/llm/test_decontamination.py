import random
import re

import duckdb
import pytest

from tests.llm.corpus import to_multiset, prose, table, with_conflicting_columns
from txnrisk.llm.decontamination import drop_contaminated, with_benchmark_overlap
from txnrisk.llm.queries import benchmark_contamination
from txnrisk.llm.queries_sql import BENCHMARK_OVERLAP_SQL

ITEMS_SCHEMA = "item_id long, text string"


def words(text: str | None) -> list[str]:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def reference_overlap(
    text: str | None, items: list[tuple], containment: float
) -> tuple:
    doc_words = words(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item in items:
        item = words(item)
        for window in (
            item[i : i + 10] for i in range(max(len(item) - 9, 1) if item else 0)
        ):
            offsets = range(max(len(window) - 2, 1))
            for start in range(len(doc_words) - len(window) + 1):
                span = doc_words[start : start + len(window)]
                if sum(
                    span[i : i + 3] == window[i : i + 3] for i in offsets
                ) >= containment * len(offsets):
                    matched_positions.update(range(start, start + len(window)))
                    matched_item_ids.add(item_id)
    return (
        len(doc_words),
        len(matched_positions),
        tuple(sorted(matched_item_ids - {None})),
    )


def test_sample_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(BENCHMARK_OVERLAP_SQL).fetchall()
    assert 0 < sum(row[-1] for row in expected) < len(expected)
    assert to_multiset(
        benchmark_contamination(spark, sample_dir).collect()
    ) == to_multiset(expected)


@pytest.mark.parametrize("containment", [1.0, 0.6])
def test_edge_cases_match_brute_force(spark, nothing_broadcast, containment):
    rng = random.Random(3)
    passage = prose(rng, 14).split()
    items = [
        (10, " ".join(passage)),
        (9, " ".join(passage[2:13])),
        (9, " ".join(passage[2:13])),
        (1, None),
        (2, "?!"),
    ]
    items += [
        (3, "Éclair"),
        (4, "two words"),
        (None, "an item without a name"),
        (5, "la " * 12),
    ]
    texts = [
        None,
        "",
        "...",
        "éclair",
        "An ÉCLAIR!",
        "Two_WORDS, two",
        "an item without a name",
        "la " * 9,
        "la " * 25,
    ]
    texts += [
        " ".join(passage[:9]),
        " ".join(passage[4:]).upper(),
        " ".join(reversed(passage)),
    ]
    texts += [
        f"{prose(rng, 5000)} {'; '.join(passage)}",
        " ".join([*passage[:6], "changed", *passage[7:]]),
    ]
    rows = [*enumerate(texts), (4, "An ÉCLAIR!"), (4, "clean"), (None, "two words")]
    docs = with_conflicting_columns(
        table(spark, rows), "key", "words", "n_hit", "lookup_match"
    )

    actual = with_benchmark_overlap(
        docs, table(spark, items, ITEMS_SCHEMA), min_containment=containment
    ).collect()
    assert to_multiset(
        (row.doc_id, row.n_words, row.n_hit, tuple(row.item_ids)) for row in actual
    ) == to_multiset(
        (doc_id, *reference_overlap(text, items, containment)) for doc_id, text in rows
    )
    assert {(row.key, row.words, row.lookup_match) for row in actual} == {
        ("key", "words", "lookup_match")
    }


def test_drops_only_contaminated_rows(spark):
    rows = [
        (1, "the secret answer is here"),
        (1, "a clean row with the same id"),
        (2, None),
        (None, "Secret answer"),
    ]
    docs = with_conflicting_columns(table(spark, rows), "key")
    clean_docs = drop_contaminated(
        docs, table(spark, [(0, "secret answer")], ITEMS_SCHEMA)
    )
    assert to_multiset(clean_docs.collect()) == to_multiset(
        [(*rows[1], "key"), (*rows[2], "key")]
    )


def test_empty_tables_have_no_overlap(spark):
    (row,) = with_benchmark_overlap(
        table(spark, [(1, "some words")]), table(spark, [], ITEMS_SCHEMA)
    ).collect()
    assert (row.n_words, row.n_hit, row.spans, row.item_ids) == (2, 0, [], [])
    assert (
        with_benchmark_overlap(
            table(spark, []), table(spark, [(1, "some words")], ITEMS_SCHEMA)
        ).count()
        == 0
    )
