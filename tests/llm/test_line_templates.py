import math
import random
import re
from collections import Counter, defaultdict

import pytest

from tests.llm.corpus import to_multiset, prose, table, with_conflicting_columns
from txnrisk.llm import line_templates
from txnrisk.llm.line_templates import drop_recurring_lines, find_recurring_templates
from txnrisk.llm.queries import documents_without_recurring_lines, read_table


def reference_clean_documents(docs: list[tuple[int, str]]) -> list[tuple]:
    """Drop recurring lines using an in-memory reference implementation of the template parse tree."""

    def mask_tokens(line: str) -> tuple[str, ...]:
        tokens = [
            "<*>" if re.search("[0-9@]|://", token) else token for token in line.split()
        ]
        return tuple(
            tokens if any(char.isalpha() for char in "".join(tokens)) else line.split()
        )

    def get_token_keys(tokens: tuple[str, ...]) -> list[tuple]:
        routing_tokens = (
            "<*>" if token[0].isupper() and token[1:2].islower() else token
            for token in tokens[1:3]
        )
        leaf_key = (len(tokens), *tokens[:1], *routing_tokens)
        return [(leaf_key, position, token) for position, token in enumerate(tokens)]

    texts = list(dict.fromkeys(text for _, text in sorted(docs)))
    support = Counter(
        key
        for text in texts
        for line in set(map(mask_tokens, text.split("\n")))
        for key in get_token_keys(line)
    )

    def extract_template(line: str) -> tuple[str, ...]:
        counts = [support[key] for key in get_token_keys(mask_tokens(line))]
        quantile_support = (
            sorted(counts, reverse=True)[math.ceil(round(0.7 * len(counts), 9)) - 1]
            if counts
            else 0
        )
        is_constant = [
            quantile_support < 3 or count >= 3 and 2 * count > quantile_support
            for count in counts
        ]
        return tuple(
            token if keep else "<*>"
            for token, keep in zip(mask_tokens(line), is_constant)
        )

    texts_by_template = defaultdict(list)
    for text in texts:
        for template in set(map(extract_template, text.split("\n"))) - {()}:
            texts_by_template[template].append(text)

    def get_min_support(line: str) -> int:
        return 2 if len(line.split()) > 50 else 3

    cleaned = []
    for doc_id, text in docs:
        lines = text.split("\n")
        kept_lines = [
            line
            for line in lines
            if len(matches := texts_by_template[extract_template(line)])
            < get_min_support(line)
            or matches[0] == text
        ]
        cleaned.append((doc_id, "\n".join(kept_lines), len(lines) - len(kept_lines)))
    return cleaned


@pytest.mark.parametrize(
    "leaf_bytes",
    [line_templates.TASK_LEAF_BYTES, 300],
    ids=["gathered", "mostly spread"],
)
def test_sample_matches_in_memory_reference(
    spark, larger_sample_dir, monkeypatch, leaf_bytes
):
    monkeypatch.setattr(line_templates, "TASK_LEAF_BYTES", leaf_bytes)
    expected = reference_clean_documents(
        read_table(spark, larger_sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert 0 < sum(n_dropped > 0 for *_, n_dropped in expected) < len(expected)
    assert to_multiset(
        documents_without_recurring_lines(spark, larger_sample_dir).collect()
    ) == to_multiset(expected)


def test_variable_fields_become_wildcards(spark):
    rng = random.Random(0)
    # Synthetic bylines.
    authors = [
        ("Ann", "sport"),
        ("Ann", "art"),
        ("Ann", "food"),
        ("Bo", "cars"),
        ("Cy", "film"),
        ("Di", "law"),
    ]
    texts = [
        f"Posted by {name} on 2024-0{n}-01 in the {topic} part of this site"
        for n, (name, topic) in enumerate(authors)
    ]
    docs = table(
        spark,
        [(n, f"{text}\n{prose(rng, 12)}\n{n} {n + 1}") for n, text in enumerate(texts)],
    )
    assert to_multiset(find_recurring_templates(docs).collect()) == to_multiset(
        [("Posted by <*> on <*> in the <*> part of this site", 6)]
    )
    assert {
        row.n_lines_dropped
        for row in drop_recurring_lines(docs, keep_first=False).collect()
    } == {1}


def test_long_line_in_two_distinct_texts_counts_as_recurring(spark):
    rng = random.Random(2)
    long_line = prose(rng, 51)
    short_line = prose(rng, 50)
    duplicated_text = prose(rng, 80)
    first = f"one\n{long_line}\n{short_line}"
    second = f"{short_line}\n{long_line}\ntwo"
    docs = table(
        spark,
        [
            (1, first),
            (2, second),
            (3, second),
            (4, duplicated_text),
            (5, duplicated_text),
        ],
    )
    second_cleaned = f"{short_line}\ntwo"
    expected = [
        (1, first, 0),
        (2, second_cleaned, 1),
        (3, second_cleaned, 1),
        (4, duplicated_text, 0),
        (5, duplicated_text, 0),
    ]
    cleaned = drop_recurring_lines(docs).collect()
    assert sum(row.n_lines_dropped for row in cleaned) == 2
    assert to_multiset(cleaned) == to_multiset(expected)
    assert to_multiset(find_recurring_templates(docs).collect()) == to_multiset(
        [(long_line, 2)]
    )


def test_preserves_non_recurring_lines_in_edge_case_rows(spark, nothing_broadcast):
    rng = random.Random(1)
    passage = prose(rng, 3000)
    many_lines = "\n".join(prose(rng, 9) for _ in range(5000))
    cases = [
        ((1, f"Page 1 of 9\n{passage}"), f"Page 1 of 9\n{passage}"),
        ((2, f"own\n\n  Page 2\tof  9\r\n{passage}\n"), "own\n\n"),
        ((None, f"{passage}\nPage 3 of 7"), ""),
        ((3, f"{many_lines}\nPage 4 of 4"), many_lines),
        ((4, None), None),
        ((5, ""), ""),
        ((6, "chorus\nchorus\nchorus"), "chorus\nchorus\nchorus"),
        *[
            ((doc_id, "a text with copies"), "a text with copies")
            for doc_id in (7, 7, 8, 9)
        ],
    ]
    docs = with_conflicting_columns(
        table(spark, [row for row, _ in cases]), "line", "key", "n_lines_dropped"
    )
    cleaned = (
        drop_recurring_lines(docs).select("doc_id", "text", "line", "key").collect()
    )
    assert to_multiset(cleaned) == to_multiset(
        (doc_id, text, "line", "key") for (doc_id, _), text in cases
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_recurring_lines(table(spark, [])).count() == 0
