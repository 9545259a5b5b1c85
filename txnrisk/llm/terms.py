"""Vectorized tokenization and term counting for batches of texts.

A word is a lowercased run of letters, Unicode marks, digits and underscores. Terms are words, prefix stems (`abc*`,
which work for any language), and repeat indicators for a word or stem that occurs repeatedly (`abc*+`).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from txnrisk.llm.arrays import (
    lengths_to_offsets,
    packed,
    run_offsets,
    iter_text_slices,
    unpack_binary_column,
)
from txnrisk.llm.csr import Csr

STEM_LENGTHS = (3, 5, 7)
MIN_REPEAT_COUNT = 3

_IS_WORD_BYTE = bytes(
    byte > 0x7F or chr(byte).isalnum() or chr(byte) == "_" for byte in range(256)
)
_NON_ASCII_SEPARATOR_PATTERN = r"[^\x00-\x7F\pL\pM\pN]"


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray]:
    """Split non-null texts into words, returning each word's row index and the dictionary-encoded words."""
    data, offsets = unpack_binary_column(
        pc.binary_join_element_wise(" ", texts, " ", ""), np.uint8
    )
    in_word = np.frombuffer(data.tobytes().translate(_IS_WORD_BYTE), bool)
    exclusive_starts, inclusive_ends = (
        np.flatnonzero(in_word[1:] != in_word[:-1]).reshape(-1, 2).T
    )
    tokens = (
        packed(data[in_word], lengths_to_offsets(inclusive_ends - exclusive_starts))
        .view(pa.string())
        .dictionary_encode()
    )
    rows = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(exclusive_starts, offsets))
    )

    # Only distinct ASCII-delimited tokens need lowercasing and checking for non-ASCII separators.
    lowercase_tokens = pc.utf8_lower(tokens.dictionary)
    non_ascii_tokens = lowercase_tokens.filter(
        pc.invert(pc.string_is_ascii(lowercase_tokens))
    )
    if pc.any(
        pc.match_substring_regex(non_ascii_tokens, _NON_ASCII_SEPARATOR_PATTERN)
    ).as_py():
        parts = pc.split_pattern_regex(
            lowercase_tokens, _NON_ASCII_SEPARATOR_PATTERN
        ).take(tokens.indices)
        is_word = pc.binary_length(parts.flatten()).to_numpy() > 0
        return (
            rows[pc.list_parent_indices(parts)][is_word],
            parts.flatten().filter(is_word).dictionary_encode(),
        )
    return rows, pa.DictionaryArray.from_arrays(
        tokens.indices, lowercase_tokens, safe=False
    )


def _stem_words(words: pa.Array, stem_length: int) -> pa.Array:
    return pc.utf8_slice_codeunits(words, 0, stem_length) if stem_length else words


def extract_terms(texts: pa.Array) -> pa.Array:
    """Return the distinct words and stems in `texts`, plus a repeat indicator for each, in sorted order."""
    term_chunks = [pa.array([], pa.string())]
    for _, batch in iter_text_slices(texts):
        term_chunks.append(words := _tokenize(batch)[1].dictionary)
        for stem_length in STEM_LENGTHS:
            stems = _stem_words(
                words.filter(pc.greater_equal(pc.utf8_length(words), stem_length)),
                stem_length,
            ).unique()
            term_chunks.append(pc.binary_join_element_wise(stems, "*", ""))
    base_terms = pa.chunked_array(term_chunks).unique()
    return pa.concat_arrays(
        [base_terms, pc.binary_join_element_wise(base_terms, "+", "")]
    ).sort()


class Vocabulary:
    """Maps `terms` to integer ids and counts their occurrences in texts."""

    def __init__(self, terms: pa.Array):
        self.terms = terms
        stripped_terms = pc.ascii_rtrim(terms, "*+")
        is_repeat, is_stem = (
            np.array(pc.match_substring(terms, suffix), bool) for suffix in "+*"
        )
        self.is_word = ~is_repeat & ~is_stem
        self._forms = []
        for stem_length in (0, *STEM_LENGTHS):
            term_ids = np.flatnonzero(
                pc.utf8_length(stripped_terms).to_numpy() * is_stem == stem_length
            )
            tokens = stripped_terms.take(term_ids).dictionary_encode()
            # For each token, the ids of its base term and its repeat indicator.
            id_table = np.full((2, len(tokens.dictionary)), -1, np.int32)
            id_table[is_repeat[term_ids].astype(int), tokens.indices.to_numpy()] = (
                term_ids
            )
            self._forms.append((stem_length, tokens.dictionary, id_table))

    def counts(self, texts: pa.Array) -> Iterator[tuple[int, Csr]]:
        """Yield (first row index, document-term matrix) per batch of valid UTF-8 texts. Nulls count as empty."""
        for first_row, batch in iter_text_slices(texts):
            rows, words = _tokenize(batch)
            cell_keys, counts = map(np.concatenate, zip(*self._cells(rows, words)))
            order = np.argsort(cell_keys, kind="stable")
            offsets = lengths_to_offsets(
                np.bincount(cell_keys >> 32, minlength=len(batch))
            )
            yield first_row, Csr(
                offsets, cell_keys[order] & 0xFFFFFFFF, counts[order], len(self.terms)
            )

    def _cells(
        self, rows: np.ndarray, words: pa.DictionaryArray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for stem_length, tokens, id_table in self._forms:
            token_indices = pc.index_in(
                _stem_words(words.dictionary, stem_length), tokens
            ).fill_null(-1)
            token_indices = token_indices.take(words.indices).to_numpy()
            in_vocabulary = np.flatnonzero(token_indices >= 0)
            row_token_keys = np.sort(
                rows[in_vocabulary] << 32 | token_indices[in_vocabulary]
            )
            run_bounds = run_offsets(row_token_keys)
            row_token_keys = row_token_keys[run_bounds[:-1]]
            counts = np.diff(run_bounds)
            for token_to_term_id, values in zip(
                id_table, (counts, counts >= MIN_REPEAT_COUNT)
            ):
                term_ids = token_to_term_id[row_token_keys & 0xFFFFFFFF]
                valid_indices = np.flatnonzero((term_ids >= 0) & (values > 0))
                yield row_token_keys[valid_indices] >> 32 << 32 | term_ids[
                    valid_indices
                ], values[valid_indices]
