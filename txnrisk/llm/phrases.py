"""Find frequent phrases and score collocations without shuffling the text of rare phrases.

1. Each block of same-language texts fingerprints its n-grams from polynomial prefix hashes. N-grams with equal
   fingerprints are compared word by word, and each distinct one is emitted with its count and a pointer to an occurrence.
2. A shuffle sums the counts by fingerprint. Hash collisions only increase a sum, so there are no false negatives.
3. Pointers for frequent fingerprints are sent back to their blocks and resolved to phrase text.
4. Counts are aggregated again by phrase text, which separates colliding phrases and removes false positives.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    expr,
    flatten,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    row_number,
    sequence,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from txnrisk.llm import fingerprints as fp
from txnrisk.llm.arrays import (
    lengths_to_offsets,
    packed,
    concat_ranges,
    unpack_binary_column,
)
from txnrisk.llm.frames import broadcast_if_small, call_and_release_memory, join_lookup
from txnrisk.runtime import materialize_with_stats, shuffle_partitions, staged

UNKNOWN_LANGUAGE = "und"
BLOCK_BYTES = 12 << 20
SCORE_SCALE = 1_000_000

# Phrases never span a byte in _BREAKS. Bytes in _BLANKS only separate words.
_BREAKS, _BLANKS = b".,;:!?\n\v\f\r", b" \t"
_BREAK, _BLANK = b"\n "
_NORMALISATION_TABLE = (
    bytes(range(256))
    .lower()
    .translate(bytes.maketrans(_BREAKS + _BLANKS, b"\n" * len(_BREAKS) + b"  "))
)


class _TokenizedBlock:
    """A block's lower-cased words, each followed by one space, so that every phrase is a contiguous slice of `text`."""

    def __init__(self, texts: pa.ChunkedArray):
        # Row order after a shuffle is nondeterministic, so sort the texts to keep pointers stable across passes.
        normalised = np.frombuffer(
            b"\n".join([b"", *sorted(texts.to_pylist()), b""]).translate(
                _NORMALISATION_TABLE
            ),
            np.uint8,
        )
        in_word = (normalised != _BREAK) & (normalised != _BLANK)
        before_word, word_ends = (
            np.flatnonzero(in_word[1:] != in_word[:-1]).reshape(-1, 2).T
        )
        self.offsets = lengths_to_offsets(word_ends - before_word + 1)
        self.text = normalised[1:][in_word[1:] | in_word[:-1]]
        self.text[self.offsets[1:] - 1] = _BLANK
        self.follows_break = np.zeros(len(self.offsets), bool)
        self.follows_break[
            np.searchsorted(before_word, np.flatnonzero(normalised == _BREAK))
        ] = True

    def phrase_starts(self, n_words: int) -> np.ndarray:
        """Return the word indices at which a phrase of `n_words` words starts."""
        is_valid_start = np.ones(max(len(self.offsets) - n_words, 0), bool)
        for shift in range(1, n_words):
            is_valid_start &= ~self.follows_break[shift : shift + len(is_valid_start)]
        return np.flatnonzero(is_valid_start).astype(np.int32)

    def lines(self, starts: np.ndarray, n_words: int) -> bytes:
        """Return the phrases at the given word indices as newline-delimited bytes."""
        lengths = self.offsets[starts + n_words] - self.offsets[starts]
        phrase_bytes = self.text[concat_ranges(self.offsets[starts], lengths)]
        phrase_bytes[np.cumsum(lengths) - 1] = _BREAK
        return phrase_bytes[:-1].tobytes()


@dataclass(frozen=True)
class _PhraseCounter:
    """Executor-side phrase counting steps. Each block has the columns `block`, `lang`, `seed` and `text`."""

    max_words: int
    min_count: int
    n_buckets: int
    fingerprint_bits: int

    def tally(self, texts: pa.Table) -> pa.Table:
        """Count each distinct phrase in a block, recording the start word index of one occurrence in `marks`."""
        words = _TokenizedBlock(texts["text"])
        word_ids = (
            packed(words.text, words.offsets).dictionary_encode().indices.to_numpy()
        )
        prefixes = fp.RabinKarp().prefixes(words.text, words.offsets)
        block = texts["block"][0].as_py()
        seed = texts["seed"][0].as_py() % fp.HASH_MODULUS

        def count_ngrams(n_words: int) -> pa.Table:
            starts = words.phrase_starts(n_words)
            fingerprints = (
                fp.window_fingerprints(prefixes, n_words)[starts]
                >> 64 - self.fingerprint_bits
            )
            fingerprints = fp.mix_hashes(fingerprints + seed)
            order = fp.argsort_by_top_bits(fingerprints)
            starts = starts[order]
            is_boundary = np.zeros(len(order) + 1, bool)
            is_boundary[[0, -1]] = True
            for shift in range(n_words):
                ids = word_ids[shift:][starts]
                is_boundary[1:-1] |= ids[1:] != ids[:-1]
            boundaries = np.flatnonzero(is_boundary)
            addresses = fp.to_bucket_addresses(
                fingerprints[order[boundaries[:-1]]], self.n_buckets
            )
            counts = fp.tally(
                block, addresses, np.diff(boundaries), starts[boundaries[:-1]]
            )
            return counts.append_column(
                "n_words", pa.array(np.full(len(counts), n_words))
            )

        return pa.concat_tables(map(count_ngrams, range(1, self.max_words + 1)))

    def spell_out(self, texts: pa.Table, frequent: pa.Table) -> pa.Table:
        """Resolve the pointers in a block's frequent entries to phrase text."""
        words = _TokenizedBlock(texts["text"])
        pointers = zip(frequent["marks"].to_pylist(), frequent["n_words"].to_pylist())
        phrases = [
            words.lines(np.frombuffer(marks, np.uint32), n_words)
            for marks, n_words in pointers
        ]
        # The empty phrase is counted once per word, so it carries the block's total word count.
        bucket = texts["seed"][0].as_py() % self.n_buckets
        n_words = np.uint32(len(words.offsets) - 1)
        return pa.table(
            {
                "bucket": [*frequent["bucket"].to_pylist(), bucket],
                "lang": pa.repeat(texts["lang"][0], len(frequent) + 1),
                "phrases": [*phrases, b""],
                "counts": [*frequent["counts"].to_pylist(), n_words.tobytes()],
            }
        )

    def verified(self, candidates: pa.Table) -> pa.Table:
        """Sum a bucket's counts by language and phrase text, and keep the phrases that reach `min_count`."""
        lines = pc.split_pattern(candidates["phrases"].combine_chunks(), b"\n")
        languages, (counts, _) = candidates["lang"].take(
            pc.list_parent_indices(lines)
        ), unpack_binary_column(candidates["counts"], np.uint32)
        entries = pa.table(
            {"lang": languages, "phrase": lines.flatten(), "n": counts.astype(np.int64)}
        )
        totals = entries.group_by(["lang", "phrase"], use_threads=False).aggregate(
            [("n", "sum")]
        )
        frequent = totals.filter(pc.greater_equal(totals["n_sum"], self.min_count))
        return frequent.select(["lang", "phrase", "n_sum"]).rename_columns(
            ["lang", "phrase", "count"]
        )


def find_frequent_phrases(
    docs: DataFrame,
    max_words: int = 3,
    min_count: int = 10,
    *,
    text_col: str = "text",
    lang_col: str = "lang",
    block_bytes: int = BLOCK_BYTES,
    fingerprint_bits: int = 64,
) -> DataFrame:
    """Return `lang`, `phrase` and `count` for phrases of up to `max_words` words that occur at least `min_count` times.

    ASCII letters are lower-cased. Words are separated by spaces and tabs, and phrases do not span line breaks or any
    of `.,;:!?`. Overlapping occurrences are all counted. The empty phrase holds the language's total word count. Null
    text is treated as empty, a null language as `und`, and invalid UTF-8 as U+FFFD. Duplicate rows are each counted,
    other columns are ignored, and empty input gives empty output. `block_bytes` and `fingerprint_bits` affect only
    performance, never the result.
    """
    texts = docs.select(
        coalesce(col(lang_col).cast("string"), lit(UNKNOWN_LANGUAGE))
        .cast("binary")
        .alias("lang"),
        coalesce(make_valid_utf8(text_col), lit("")).cast("binary").alias("text"),
    )
    lang_sizes = texts.groupBy(col("lang").alias("key")).agg(
        F.sum(octet_length("text") + 1).alias("n_bytes")
    )
    lang_sizes, corpus_stats = materialize_with_stats(
        lang_sizes, F.sum("n_bytes").alias("n_bytes")
    )
    block_size = fp.block_size(
        docs.sparkSession, corpus_stats.n_bytes or 0, block_bytes
    )
    n_tasks = math.ceil((corpus_stats.n_bytes or 1) / block_size)
    counter = _PhraseCounter(max_words, min_count, n_tasks, fingerprint_bits)

    def build_block_columns(lang_stats: Column) -> dict[str, Column]:
        block_index = fp.assign_block("text", ceil(lang_stats.n_bytes / block_size))
        return {"block": xxhash64("lang", block_index), "seed": xxhash64("lang")}

    # Both passes over the blocks reuse the same shuffle.
    blocks = join_lookup(
        texts, col("lang"), lang_sizes, build_block_columns, octet_length("key")
    )
    blocks = blocks.repartition(n_tasks, "block").groupBy("block")
    block_counts = blocks.applyInArrow(
        lambda table: call_and_release_memory(counter.tally, table),
        f"{fp.BLOCK_COUNTS_SCHEMA}, n_words long",
    )
    pointers = fp.filter_frequent_entries(block_counts, min_count, n_tasks).select(
        "block", "bucket", "n_words", "counts", "marks"
    )
    candidates = blocks.cogroup(
        pointers.repartition(n_tasks, "block").groupBy("block")
    ).applyInArrow(
        lambda table, frequent: call_and_release_memory(
            counter.spell_out, table, frequent
        ),
        "bucket long, lang binary, phrases binary, counts binary",
    )
    phrase_counts = (
        candidates.repartition(n_tasks, "bucket")
        .groupBy("bucket")
        .applyInArrow(
            lambda table: call_and_release_memory(counter.verified, table),
            "lang binary, phrase binary, count long",
        )
    )
    return phrase_counts.select(
        col("lang").cast("string"), col("phrase").cast("string"), "count"
    )


def _collocation_score() -> Column:
    """Build the score expression. Decimal division is very slow, so it is used only where 64 bits would overflow."""
    count, left, right = (
        f"CAST({name} AS DECIMAL(15))"
        for name in ("count", "left_count", "right_count")
    )
    long_score = expr(f"{SCORE_SCALE} * count * count DIV left_count DIV right_count")
    decimal_score = expr(f"{SCORE_SCALE} * {count} * {count} DIV ({left} * {right})")
    return when(
        col("count") <= math.isqrt(2**63 // SCORE_SCALE), long_score
    ).otherwise(decimal_score)


def score_collocations(phrases: DataFrame, nested_percent: int = 50) -> DataFrame:
    """Score the multi-word phrases from `find_frequent_phrases` by the association strength of their parts.

    Splitting a phrase that occurs `count` times into parts that occur `left_count` and `right_count` times scores
    1,000,000 times the product of the two conditional probabilities, floored exactly. `score` is the minimum over all
    splits, with ties going to the first. A phrase is dropped if a single longer phrase containing it accounts for at
    least `nested_percent` percent of its occurrences. `n_words` is the language's total word count.
    """
    phrases = staged(phrases)
    words, count = col("words"), col("count")
    candidates = phrases.withColumn("words", split("phrase", " ")).where(
        F.size(words) > 1
    )

    def slice_phrase(start: Column | int, size: Column) -> Column:
        return array_join(F.slice(words, start, size), " ")

    def build_ngrams(size: Column) -> Column:
        return transform(
            sequence(lit(1), F.size(words) - size + 1),
            lambda start: slice_phrase(start, size),
        )

    subphrases = flatten(transform(sequence(lit(2), F.size(words) - 1), build_ngrams))
    enclosing_counts = (
        candidates.where(F.size(words) > 2)
        .select("lang", explode(subphrases).alias("phrase"), "count")
        .groupBy("lang", "phrase")
        .agg(F.max("count").alias("longer_count"))
    )
    splits = (
        candidates.join(enclosing_counts, ["lang", "phrase"], "left")
        .where(
            col("longer_count").isNull()
            | (100 * col("longer_count") < nested_percent * count)
        )
        .withColumn("cut", explode(sequence(lit(1), F.size(words) - 1)))
        .withColumns(
            {
                "left": slice_phrase(1, col("cut")),
                "right": slice_phrase(col("cut") + 1, F.size(words)),
            }
        )
    )
    # A subphrase is at least as frequent as its phrase, so these joins always match. AQE handles skew on common words.
    for side in ("left", "right"):
        splits = splits.join(
            phrases.toDF("lang", side, f"{side}_count"), ["lang", side]
        )
    weakest_split = F.min(
        struct(_collocation_score().alias("score"), "cut", "left_count", "right_count")
    ).alias("weakest")
    word_totals = phrases.where(col("phrase") == "").select(
        "lang", count.alias("n_words")
    )
    return (
        splits.groupBy("lang", "phrase", "count")
        .agg(weakest_split)
        .join(broadcast_if_small(word_totals, octet_length("lang")), "lang")
        .select(
            "lang",
            "phrase",
            "count",
            "weakest.left_count",
            "weakest.right_count",
            "n_words",
            "weakest.score",
        )
    )


def select_top_collocations(scored: DataFrame, n_best: int = 2_000) -> DataFrame:
    """Return the top `n_best` collocations per language, with a `rank` by descending score and count, then by phrase."""
    order = desc("score"), desc("count"), "phrase"

    def select_top_n(df: DataFrame, *partition_cols: str) -> DataFrame:
        ranked = df.withColumn(
            "rank",
            row_number()
            .over(Window.partitionBy(*partition_cols).orderBy(*order))
            .cast("long"),
        )
        return ranked.where(col("rank") <= n_best)

    # There are only a million possible scores, so a histogram gives the minimum score needed to reach the top N.
    scored = staged(scored)
    n_better = F.sum("n").over(Window.partitionBy("lang").orderBy(desc("score"))) - col(
        "n"
    )
    histogram = (
        scored.groupBy("lang", "score")
        .agg(F.count("*").alias("n"))
        .withColumn("n_better", n_better)
    )
    cutoffs = (
        histogram.where(col("n_better") < n_best)
        .groupBy("lang")
        .agg(F.min("score").alias("lowest"))
    )
    scored = (
        scored.join(broadcast_if_small(cutoffs, octet_length("lang")), "lang")
        .where("score >= lowest")
        .drop("lowest")
    )
    # Rank within salted partitions first so that a large number of tied phrases is not sorted in a single task.
    salted = scored.withColumn(
        "heat", pmod(xxhash64("phrase"), lit(shuffle_partitions(scored.sparkSession)))
    )
    return select_top_n(select_top_n(salted, "lang", "heat"), "lang").drop("heat")
