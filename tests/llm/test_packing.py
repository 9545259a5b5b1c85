import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import to_multiset, prose, table, with_conflicting_columns
from txnrisk.llm.cutting_stock import plan_patterns, price_columns, solve_relaxation
from txnrisk.llm.packing import assemble_sequences, pack_pieces
from txnrisk.llm.queries import TOKENIZER_FILE, packed_documents, read_table
from txnrisk.llm.tokenization import tokenize_documents


def get_tokenizer_path(name: str = TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_chunks(
    docs: list[tuple], max_tokens: int, tokenizer_path: str
) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_path)
    chunks = []
    for doc_id, text in docs:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for start in range(0, len(ids), max_tokens):
            chunk = ids[start : start + max_tokens]
            chunks.append((doc_id, start, len(chunk), chunk.tobytes(), len(ids)))
    return chunks


def get_sequence_lengths(packed: list, max_tokens: int) -> list[int]:
    end_offsets = defaultdict(int)
    for chunk in sorted(packed, key=lambda chunk: chunk.offset):
        assert chunk.offset == end_offsets[chunk.sequence_id]
        end_offsets[chunk.sequence_id] += chunk.length
    assert (
        sorted(end_offsets) == list(range(len(end_offsets)))
        and max(end_offsets.values()) <= max_tokens
    )
    return [end_offsets[sequence_id] for sequence_id in sorted(end_offsets)]


def test_packs_all_sample_tokens_with_little_padding(spark, larger_sample_dir):
    docs = (
        read_table(spark, larger_sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    packed = packed_documents(spark, larger_sample_dir).collect()
    expected = reference_chunks(docs, 1024, get_tokenizer_path())
    assert to_multiset(chunk[:5] for chunk in packed) == to_multiset(
        (*chunk[:3], zlib.crc32(chunk[3]), chunk[4]) for chunk in expected
    )
    assert np.mean(get_sequence_lengths(packed, 1024)) > 0.99 * 1024


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "word_bpe_49k.json"])
def test_edge_case_texts_match_reference_token_ids(spark, name):
    rng = random.Random(0)
    fragments = [
        " ",
        " ",
        "  ",
        "\n",
        "\t",
        "\x1c",
        "\x85",
        "\xa0",
        "'s",
        "'",
        "it",
        "É",
        "漢字",
        "🙂",
        "12",
        "!?",
        "\0",
    ]
    texts = [
        None,
        "",
        " ",
        "a <|endoftext|> b",
        prose(rng, 20_000),
        "ab" * 100_000,
        "a" + " " * 50_000 + "b",
    ]
    texts += ["".join(rng.choices(fragments, k=40)) for _ in range(300)]
    rows = [*enumerate(texts), (None, "no id"), (3, "same id"), (3, "same id")]
    chunks = tokenize_documents(
        with_conflicting_columns(table(spark, rows), "id", "ids"),
        get_tokenizer_path(name),
        max_tokens=50,
    )
    assert to_multiset(chunks.collect()) == to_multiset(
        reference_chunks(rows, 50, get_tokenizer_path(name))
    )


def test_assembles_chunks_with_duplicate_keys_into_padded_sequences(spark):
    lengths = [12] * 40 + [7, 5, 9, 8]
    rows = [
        (None if n % 2 else 1, 0, length, np.full(length, n + 1, "<u4").tobytes())
        for n, length in enumerate(lengths)
    ]
    chunks = with_conflicting_columns(
        table(spark, rows, "doc_id long, start long, length long, ids binary"),
        "rank",
        "offset",
    )
    packed = pack_pieces(chunks, max_tokens=12)
    assert sorted(get_sequence_lengths(packed.collect(), 12)) == [8, 9] + [12] * 41
    assert {row.rank for row in packed.collect()} == {"rank"}

    sequences = [
        np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed, max_tokens=12, pad_id=99).collect()
    ]
    assert sorted(map(len, sequences)) == [8] + [12] * 42
    assert Counter(np.concatenate(sequences).tolist()) == {
        99: 3,
        **dict(enumerate(lengths, 1)),
    }


def test_empty_input_returns_no_sequences(spark):
    assert (
        pack_pieces(tokenize_documents(table(spark, []), get_tokenizer_path())).count()
        == 0
    )


@settings(deadline=None)
@given(st.dictionaries(st.integers(2, 12), st.floats(-1, 1), min_size=1, max_size=4))
def test_pricing_finds_highest_value_pattern(price_by_length):
    lengths = np.array(sorted(price_by_length))
    prices = np.array([price_by_length[length] for length in sorted(price_by_length)])
    patterns = [
        counts
        for counts in product(range(7), repeat=len(lengths))
        if 0 < lengths @ counts <= 12
    ]
    columns = price_columns(lengths, prices, 12, 3)
    assert (columns @ lengths <= 12).all()
    assert columns[0] @ prices == pytest.approx(
        max(prices @ counts for counts in patterns), abs=1e-6
    )


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 10**12), max_size=15))
def test_patterns_assign_every_chunk_exactly_once(histogram):
    assigned_counts = Counter()
    for pattern, n_sequences in plan_patterns(histogram, 30):
        assert sum(length * count for length, count in pattern.items()) <= 30
        assigned_counts.update(
            {length: count * n_sequences for length, count in pattern.items()}
        )
    assert assigned_counts == histogram


def test_column_generation_is_optimal_on_first_fit_decreasing_worst_case():
    plan = plan_patterns({51: 6000, 27: 6000, 26: 6000, 23: 12000}, 100)
    assert sum(n_sequences for _, n_sequences in plan) == 9000


def test_narrow_length_distribution_is_solved_within_gap_tolerance():
    lengths = (
        np.random.default_rng(0)
        .normal(350, 60, 2_000_000)
        .round()
        .astype(int)
        .clip(1, 1024)
    )
    n_sequences = sum(
        count for _, count in plan_patterns(Counter(lengths.tolist()), 1024)
    )
    assert 1 - lengths.sum() / (1024 * n_sequences) < 0.017


@settings(deadline=None, derandomize=True)
@given(st.lists(st.integers(1, 20), min_size=1, max_size=8))
def test_small_inputs_are_within_one_sequence_of_brute_force_optimum(lengths):
    packings = {()}
    for length in lengths:
        with_empty_bin = {(*packing, 0) for packing in packings}
        candidates = (
            [*loads[:i], loads[i] + length, *loads[i + 1 :]]
            for loads in with_empty_bin
            for i in range(len(loads))
        )
        packings = {
            tuple(sorted(filter(None, loads)))
            for loads in candidates
            if max(loads) <= 20
        }
    min_sequences = min(map(len, packings))
    _, usage = solve_relaxation(*np.unique(lengths, return_counts=True), 20)
    assert usage.sum() <= min_sequences + 1e-6
    assert (
        min_sequences
        <= sum(count for _, count in plan_patterns(Counter(lengths), 20))
        <= min_sequences + 1
    )
