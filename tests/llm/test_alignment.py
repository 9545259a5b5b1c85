import hashlib
import random
from collections import Counter
from itertools import accumulate, groupby

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.corpus import to_multiset, prose, table, with_conflicting_columns
from txnrisk.llm import queries
from txnrisk.llm.alignment import TokenAlignment
from txnrisk.llm.arrays import lengths_to_offsets
from txnrisk.llm.csr import Csr
from txnrisk.llm.tokenizer_pair import TokenizerPair


class ReferenceAligner:
    """Reference implementation that encodes whole texts with each tokenizer's library and aligns them byte by byte."""

    def __init__(self):
        a_path, b_path = map(
            queries.tokenizer_path, (queries.TOKENIZER_FILE, queries.SENTENCEPIECE_FILE)
        )
        self.pair = TokenizerPair(a_path, b_path)
        self.a = Tokenizer.from_file(a_path)
        self.b = SentencePieceProcessor(b_path)
        self.a.encode_special_tokens = True

    def align(self, text):
        """Return (group, A token index, B token index, A token id, B token id) for each byte."""
        a_ids = self.a.encode(f" {text}", add_special_tokens=False).ids
        b_ids = self.b.encode(text or "")
        a = [self.pair.a_tokens[token] for token in a_ids]
        b = [self.pair.b_tokens[token] for token in b_ids]
        if not text or not b"".join(a) == b"".join(b) == f" {text}".encode():
            return []
        shared_boundaries = set(accumulate(map(len, a))) & set(accumulate(map(len, b)))
        a_indices, b_indices = (
            [index for index, token in enumerate(side) for _ in token]
            for side in (a, b)
        )
        groups = accumulate(
            offset in shared_boundaries for offset in range(len(a_indices))
        )
        return [
            (group, i, j, a_ids[i], b_ids[j])
            for group, i, j in zip(groups, a_indices, b_indices)
        ]

    def groups(self, text):
        for _, entries in groupby(self.align(text), lambda entry: entry[0]):
            _, a_indices, b_indices, a_ids, b_ids = zip(*entries)
            yield dict(zip(a_indices, a_ids)), dict(zip(b_indices, b_ids))

    def summary(self, rows):
        links = [[entry[3:] for entry in set(self.align(text))] for _, text in rows]
        counts = Counter(pair for pairs in links for pair in pairs)
        max_counts = Counter()
        for (_, b_id), count in counts.items():
            max_counts[b_id] = max(max_counts[b_id], count)
        for (doc_id, text), pairs in zip(rows, links):
            groups = list(self.groups(text))
            serialized = ";".join(
                "|".join(",".join(map(str, side.values())) for side in group)
                for group in groups
            )
            token_counts = (
                sum(len(group[side]) for group in groups) for side in (0, 1)
            )
            link_stats = sum(
                counts[pair] == max_counts[pair[1]] for pair in pairs
            ), sum(counts[pair] for pair in pairs)
            yield doc_id, *token_counts, len(groups), len(
                pairs
            ), *link_stats, serialized


@pytest.fixture(scope="module")
def plain():
    return ReferenceAligner()


@pytest.fixture(scope="module")
def odd_rows():
    rng = random.Random(0)
    fragments = [*"  \n\t\r'sdé世😀1.\0\x85\xa0\u2003\u3000\u200b\ufffd"]
    fragments += [" the", "'ll", "  ", "<s>", "<0x41>", "<|endoftext|>"]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(1, 25))) for _ in range(400)
    ]
    texts += [
        None,
        "",
        " ",
        "a ▁ b",
        prose(rng, 20_000),
        "=" * 70_000,
        "привет мир",
        texts[0],
    ]
    return [*enumerate(texts), (0, texts[0]), (None, "no id")]


def test_token_ids_map_to_bytes(plain):
    a_tokens = plain.pair.a_tokens
    b_tokens = plain.pair.b_tokens
    assert [a_tokens[plain.a.token_to_id(entry)] for entry in ("Ġthe", "Ċ", "Ã©")] == [
        b" the",
        b"\n",
        "é".encode(),
    ]
    assert [b_tokens[plain.b.piece_to_id(piece)] for piece in ("▁the", "<0x0A>")] == [
        b" the",
        b"\n",
    ]


def test_sample_matches_reference_alignment(spark, sample_dir, plain):
    rows = (
        queries.read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (*row, groups and hashlib.sha256(groups.encode()).hexdigest())
        for *row, groups in plain.summary(rows)
    ]
    assert to_multiset(
        queries.aligned_tokenizations(spark, sample_dir).collect()
    ) == to_multiset(expected)


@pytest.mark.parametrize(
    "joined", [False, True], ids=["counts broadcast", "counts joined"]
)
def test_edge_cases_match_reference_alignment(spark, plain, odd_rows, joined, request):
    if joined:
        request.getfixturevalue("nothing_broadcast")
    docs = with_conflicting_columns(
        table(spark, odd_rows), "id", "row", "a_ids", "groups", "n_best"
    )
    assert to_multiset(
        TokenAlignment(docs, plain.pair).summary().collect()
    ) == to_multiset(plain.summary(odd_rows))


def test_overlap_and_shared_group_links_match_reference(spark, plain, odd_rows):
    rows = [
        (doc_id, text) for doc_id, text in odd_rows if "===" not in (text or "")
    ] + [(-1, "=" * 600)]
    alignment = TokenAlignment(table(spark, rows), plain.pair)
    overlap_links = [
        (doc_id, *entry[1:], n_bytes)
        for doc_id, text in rows
        for entry, n_bytes in Counter(plain.align(text)).items()
    ]
    group_links = [
        (doc_id, i, j, a[i], b[j])
        for doc_id, text in rows
        for a, b in plain.groups(text)
        for i in a
        for j in b
    ]
    assert to_multiset(alignment.overlap_links().collect()) == to_multiset(
        overlap_links
    )
    assert to_multiset(alignment.shared_group_links().collect()) == to_multiset(
        group_links
    )
    assert len(group_links) > len(overlap_links)


def test_empty_input_returns_empty_results(spark, plain):
    alignment = TokenAlignment(table(spark, []), plain.pair)
    assert alignment.summary().collect() == alignment.overlap_links().collect() == []


@pytest.mark.parametrize("density", [0, 0.1, 0.7])
def test_sparse_matmul_matches_dense(density):
    def to_csr(matrix):
        rows, columns = matrix.nonzero()
        return Csr(
            lengths_to_offsets(np.count_nonzero(matrix, axis=1)),
            columns,
            matrix[rows, columns],
            matrix.shape[1],
        )

    rng = np.random.default_rng(0)
    left, right = (
        rng.integers(1, 9, shape) * (rng.random(shape) < density)
        for shape in [(13, 20), (17, 20)]
    )
    product = to_csr(left).rows(2, 11) @ to_csr(right).transposed()
    expected = to_csr(left[2:11] @ right.T)
    assert all(
        np.array_equal(a, e)
        for a, e in zip(vars(product).values(), vars(expected).values())
    )
