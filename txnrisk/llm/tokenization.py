"""Tokenize documents and split the token ids into chunks that fit a training sequence."""

import json
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from tokenizers import Tokenizer

from txnrisk.llm.arrays import iter_text_slices
from txnrisk.llm.frames import broadcast_task_function

SEQUENCE_TOKENS = 1024
ID_TYPE = np.dtype("<u4")
# tiktoken's merge is quadratic in word length, so texts with a whitespace-free run this long fall back to `tokenizers`.
MAX_UNBROKEN_CHARS = 2_000

# Pre-tokenization regex that a byte-level tokenizer applies before the BPE merges.
_BYTE_LEVEL_SPLIT_PATTERN = (
    r"'(?:[stmd]|re|ve|ll)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s+(?!\S)|\s+"
)
# Byte-level vocabularies map visible bytes to themselves and all other bytes to code points starting at 256.
_CODEPOINT_TO_BYTE = dict(
    enumerate(
        (
            byte
            for byte in range(256)
            if byte == ord(" ") or not chr(byte).isprintable()
        ),
        256,
    )
)


def decode_vocab_entry(entry: str) -> bytes:
    """Decode a byte-level vocabulary entry to its raw bytes."""
    return entry.translate(_CODEPOINT_TO_BYTE).encode("latin-1")


def _extract_merge_ranks(
    tokenizer_json: str,
) -> tuple[dict[bytes, int], dict[str, int]] | None:
    """Return the merge ranks and added tokens of a plain byte-level BPE, or None if tiktoken's ids could differ."""
    config = json.loads(Tokenizer.from_str(tokenizer_json).to_str())
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (
        model["type"] != "BPE"
        or [pre_tokenizer.get(key) for key in ("type", "use_regex", "add_prefix_space")]
        != ["ByteLevel", True, False]
        or config["normalizer"]
        or any(
            model[key]
            for key in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        or any(
            token[key]
            for token in config["added_tokens"]
            for key in ("lstrip", "rstrip", "single_word")
        )
    ):
        return None
    added_tokens = {token["content"]: token["id"] for token in config["added_tokens"]}
    vocabulary = {
        token: rank
        for token, rank in model["vocab"].items()
        if token not in added_tokens
    }
    if [vocabulary.get(left + right) for left, right in model["merges"]] != list(
        range(256, len(vocabulary))
    ):
        return None
    return {
        decode_vocab_entry(token): rank for token, rank in vocabulary.items()
    }, added_tokens


def _has_long_unbroken_run(text: str) -> bool:
    starts = range(0, len(text) - MAX_UNBROKEN_CHARS, MAX_UNBROKEN_CHARS)
    return any(
        len(text[start : start + MAX_UNBROKEN_CHARS].split(maxsplit=1)) < 2
        for start in starts
    )


class Encoder:
    """Encodes text with a `tokenizers` JSON definition, using the much faster `tiktoken` when the ids are identical.

    With `specials_as_text`, special tokens that appear in the input are encoded as ordinary text.
    """

    def __init__(self, tokenizer_json: str, specials_as_text: bool = False):
        self._definition = tokenizer_json
        self._ranks = _extract_merge_ranks(tokenizer_json)
        self._specials_as_text = specials_as_text
        added_tokens = json.loads(tokenizer_json).get("added_tokens", [])
        self._recognised = {
            token["content"]
            for token in added_tokens
            if not (specials_as_text and token["special"])
        }

    @property
    def is_word_by_word(self) -> bool:
        """Whether encoding each word separately, with its leading space, is guaranteed to match encoding the full text."""
        return self._ranks is not None and not self._recognised

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = self._specials_as_text
        return tokenizer

    @cached_property
    def _merger(self) -> tiktoken.Encoding:
        ranks, added_tokens = self._ranks
        return tiktoken.Encoding(
            "byte-level",
            pat_str=_BYTE_LEVEL_SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=added_tokens,
        )

    def encode(self, text: str) -> np.ndarray:
        """Return the token ids of `text`, without truncating or adding special tokens such as BOS and EOS."""
        if (
            self._ranks is None
            or len(text) > MAX_UNBROKEN_CHARS
            and _has_long_unbroken_run(text)
        ):
            return np.array(
                self._tokenizer.encode(text, add_special_tokens=False).ids, ID_TYPE
            )
        ids = self._merger.encode_to_numpy(
            text, allowed_special=self._recognised, disallowed_special=()
        )
        return ids.astype(ID_TYPE, copy=False)


def tokenize_documents(
    docs_df: DataFrame,
    tokenizer_path: str,
    *,
    max_tokens: int = SEQUENCE_TOKENS,
    end_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split the ids into chunks of at most `max_tokens`.

    `tokenizer_path` is a `tokenizers` JSON file on the driver; the tokenizer is broadcast to the executors.
    Returns one row per chunk with the document id, `start` (token offset in the document), `length`, `ids`
    (little-endian uint32) and `doc_tokens`. A null or empty text yields only `end_id`. Every row is treated as a
    document, even if its id is null or duplicated. Invalid UTF-8 is replaced with U+FFFD. Other columns are ignored.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        encoder = Encoder(file.read())
    id_size = ID_TYPE.itemsize
    eos_bytes = np.array([end_id], ID_TYPE).tobytes()
    column_names = ["id", "start", "length", "ids", "doc_tokens"]

    def iter_chunks(text: str) -> Iterator[tuple[int, int, bytes, int]]:
        id_bytes = encoder.encode(text).tobytes() + eos_bytes
        for start in range(0, len(id_bytes) // id_size, max_tokens):
            chunk = id_bytes[start * id_size : (start + max_tokens) * id_size]
            yield start, len(chunk) // id_size, chunk, len(id_bytes) // id_size

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first_row, texts in iter_text_slices(batch["text"]):
                indexed_texts = enumerate(texts.to_pylist(), first_row)
                chunks = [
                    (row, *chunk)
                    for row, text in indexed_texts
                    for chunk in iter_chunks(text)
                ]
                row_indices, *columns = map(pa.array, zip(*chunks))
                yield pa.record_batch(
                    [batch["id"].take(row_indices), *columns], column_names
                )

    texts_df = docs_df.select(
        col(id_col).alias("id"), make_valid_utf8(text_col).alias("text")
    )
    schema = f"id {texts_df.schema['id'].dataType.simpleString()}, start long, length long, ids binary, doc_tokens long"
    return texts_df.mapInArrow(
        broadcast_task_function(docs_df.sparkSession, tokenize_partition), schema
    ).withColumnRenamed("id", id_col)
