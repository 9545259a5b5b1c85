"""Encode the same bytes with a byte-level tokenizer (A) and a SentencePiece model (B)."""

import re
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from txnrisk.llm.arrays import packed, segment_sums, unpack_binary_column
from txnrisk.llm.tokenization import Encoder, decode_vocab_entry

WORD_CACHE_BYTES = 24 << 20
WORDS_PER_CALL = 32

_WORD_CACHE_SCHEMA = pa.schema(
    [(name, pa.binary()) for name in ("word", "a_ids", "b_ids")]
)
_SPACE, _SPACE_MARK = ord(" "), "▁"
_INNER_SPACE_PATTERN = re.compile(b"[^ ] ")
# Lookup table of the bytes that can start a UTF-8 whitespace character.
_MAY_BE_WHITESPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])


class TokenizerPair:
    """Both tokenizers and their vocabularies as bytes, loaded from files on the driver.

    If no token in either vocabulary can span a word boundary, texts are encoded word by word, which produces the
    same ids, and the ids of recent words are cached.
    """

    def __init__(self, byte_level_path: str, sentencepiece_path: str):
        with open(byte_level_path, encoding="utf-8") as a_file, open(
            sentencepiece_path, "rb"
        ) as b_file:
            tokenizer_json = a_file.read()
            self._model = b_file.read()
        self._a = Encoder(tokenizer_json, specials_as_text=True)
        self.a_tokens = _get_byte_level_vocab(Tokenizer.from_str(tokenizer_json))
        self.b_tokens = _get_sentencepiece_vocab(
            SentencePieceProcessor(model_proto=self._model)
        )
        self.id_type = np.min_scalar_type(
            max(len(self.a_tokens), len(self.b_tokens)) - 1
        ).newbyteorder("<")
        self._is_word_by_word = self._a.is_word_by_word and not any(
            map(_INNER_SPACE_PATTERN.search, self.b_tokens)
        )
        self._a_bytes, self._b_bytes = pa.array(self.a_tokens), pa.array(self.b_tokens)
        self._remembered = pa.record_batch([[], [], []], _WORD_CACHE_SCHEMA)

    @cached_property
    def _b(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._model)

    def encode(self, prefixed_texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Return the packed A and B token ids of binary texts, each of which must be prefixed with a space.

        B adds that prefix itself. A text gets empty ids unless it round-trips losslessly through both tokenizers.
        """
        data, offsets = unpack_binary_column(prefixed_texts, np.uint8)
        is_word_start = self._word_borders(data)
        is_word_start[offsets] = True
        word_offsets = np.flatnonzero(is_word_start)
        words = packed(data, word_offsets).dictionary_encode()
        text_word_offsets = np.searchsorted(word_offsets, offsets)
        encoded_words = self._looked_up(words.dictionary)

        def concat_ids_per_text(column: str) -> pa.Array:
            ids, id_offsets = unpack_binary_column(
                encoded_words[column].take(words.indices), self.id_type
            )
            is_lossless = segment_sums(np.diff(id_offsets) == 0, text_word_offsets) == 0
            return pc.if_else(
                is_lossless, packed(ids, id_offsets[text_word_offsets]), b""
            )

        return concat_ids_per_text("a_ids"), concat_ids_per_text("b_ids")

    def _word_borders(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the byte offsets where splitting is guaranteed not to change either tokenizer's output."""
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._is_word_by_word:
            space_offsets = np.flatnonzero(data[1:-1] == _SPACE) + 1
            is_boundary[space_offsets] = (
                data[space_offsets - 1] != _SPACE
            ) & ~_MAY_BE_WHITESPACE[data[space_offsets + 1]]
        return is_boundary

    def _looked_up(self, words: pa.Array) -> pa.RecordBatch:
        """Look up the ids of distinct words, encoding cache misses. If the cache overflows, evict all other words."""
        word_indices = (
            pc.index_in(self._remembered["word"], words)
            .fill_null(len(words))
            .to_numpy()
        )
        cache_rows = np.full(len(words) + 1, -1)
        cache_rows[word_indices] = np.arange(len(word_indices))
        if len(misses := np.flatnonzero(cache_rows[:-1] < 0)):
            cache_rows[misses] = len(word_indices) + np.arange(len(misses))
            self._remembered = pa.concat_batches(
                [self._remembered, self._encoded(words.take(misses))]
            )
        entries = self._remembered.take(cache_rows[:-1])
        if self._remembered.nbytes > WORD_CACHE_BYTES:
            self._remembered = entries
        return entries

    def _encoded(self, words: pa.Array) -> pa.RecordBatch:
        """Encode words in batches. A word that fails to round-trip is isolated by bisection and gets empty ids."""
        data, offsets = unpack_binary_column(words, np.uint8)
        is_batch_boundary = ~self._word_borders(data)[offsets] | (
            np.arange(len(offsets)) % WORDS_PER_CALL == 0
        )
        texts = [
            text.decode(errors="replace")
            for text in packed(data, offsets[is_batch_boundary]).to_pylist()
        ]
        a_ids = np.concatenate([self._a.encode(text) for text in texts])
        b_ids = np.fromiter(
            chain.from_iterable(self._b.encode(text[1:]) for text in texts),
            self.id_type,
        )

        columns = [words]
        for ids, vocab in ((a_ids, self._a_bytes), (b_ids, self._b_bytes)):
            decoded, token_offsets = unpack_binary_column(vocab.take(ids), np.uint8)
            if np.array_equal(decoded, data):
                columns.append(
                    packed(
                        ids.astype(self.id_type),
                        np.searchsorted(token_offsets, offsets),
                    )
                )
            elif mid := len(words) // 2:
                return pa.concat_batches(
                    [self._encoded(words[:mid]), self._encoded(words[mid:])]
                )
            else:
                return pa.record_batch([words, [b""], [b""]], _WORD_CACHE_SCHEMA)
        return pa.record_batch(columns, _WORD_CACHE_SCHEMA)


def _get_byte_level_vocab(tokenizer: Tokenizer) -> list[bytes]:
    added_tokens = tokenizer.get_added_tokens_decoder()
    return [
        (
            added_tokens[token_id].content.encode()
            if token_id in added_tokens
            else decode_vocab_entry(tokenizer.id_to_token(token_id))
        )
        for token_id in range(tokenizer.get_vocab_size())
    ]


def _get_sentencepiece_vocab(model: SentencePieceProcessor) -> list[bytes]:
    pieces = enumerate(model.id_to_piece(list(range(len(model)))))
    return [
        (
            bytes.fromhex(piece[3:-1])
            if model.is_byte(token_id)
            else piece.replace(_SPACE_MARK, " ").encode()
        )
        for token_id, piece in pieces
    ]
