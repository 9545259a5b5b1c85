"""Detect benchmark contamination with a prefix-filtered set similarity join, using only DataFrame operations.

Each benchmark item is split into sliding windows, each represented as a set of positional word shingles. A document
span that contains `needed` of a window's `n` shingles must contain at least one of any `n - needed + 1` of them.
Only that many shingles, the rarest in the corpus, are therefore joined with the documents. Each match determines the
window's start position; length and position filters prune candidates that don't fit, and the rest are verified word
by word. Hashes are only used for candidate generation, so the result is exact.
"""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    octet_length,
    row_number,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from txnrisk.llm.frames import (
    content_hash,
    broadcast_if_small,
    unique_column_name,
    join_lookup,
)
from txnrisk.runtime import collect_small, materialize

WINDOW_WORDS = 10
SHINGLE_WORDS = 3
# Words consist of ASCII letters, digits and any non-ASCII characters.
SEPARATORS = "".join(char for char in map(chr, range(128)) if not char.isalnum())


def tokenize_words(text: Column) -> Column:
    """Split text into words, lowercasing only ASCII letters. Null text yields an empty array.

    Splitting on single spaces is several times faster than matching every word with a regular expression.
    """
    normalized = translate(
        text,
        string.ascii_uppercase + SEPARATORS,
        string.ascii_lowercase + " " * len(SEPARATORS),
    )
    return array_remove(split(coalesce(normalized, lit("")), " "), "")


def _build_item_windows(items: DataFrame, window_words: int) -> DataFrame:
    """Return one row per item and distinct window. An item shorter than `window_words` forms a single window."""
    tokenized = items.select(
        "item_id", tokenize_words(col("text")).alias("words")
    ).where(F.size("words") > 0)
    starts = sequence(lit(1), greatest(F.size("words") - window_words + 1, lit(1)))
    return (
        tokenized.select("item_id", "words", explode(starts).alias("start"))
        .select("item_id", F.slice("words", "start", window_words).alias("window"))
        .withColumn("window_key", content_hash(array_join("window", " ")))
        .distinct()
    )


def _hash_shingle(words_col: str, position_col: str, size: int) -> Column:
    return xxhash64(
        lit(size),
        *(get(words_col, col(position_col) + offset) for offset in range(size)),
    )


def _build_window_shingles(
    windows: DataFrame, shingle_sizes: Sequence[int]
) -> DataFrame:
    offsets = windows.withColumn(
        "offset", explode(sequence(lit(0), col("n_shingles") - 1))
    )
    hashes = (
        when(col("shingle_size") == size, _hash_shingle("window", "offset", size))
        for size in shingle_sizes
    )
    return offsets.withColumn("shingle", coalesce(*hashes)).drop("window")


def _build_text_shingles(texts: DataFrame, shingle_sizes: Sequence[int]) -> DataFrame:
    """Return one narrow row per text, word position and shingle size."""
    tokenized = texts.select("key", tokenize_words(col("text")).alias("words"))
    positions = sequence(lit(0), greatest(F.size("words") - min(shingle_sizes), lit(0)))
    hashes = [_hash_shingle("words", "position", size) for size in shingle_sizes]
    shingle = hashes[0] if len(hashes) == 1 else explode(array(*hashes))
    return tokenized.withColumn("position", explode(positions)).select(
        "key", "position", F.size("words").alias("n_words"), shingle.alias("shingle")
    )


def _select_prefix_shingles(
    window_shingles: DataFrame, text_shingles: DataFrame
) -> DataFrame:
    """Select each window's prefix: just enough of its shingles, rarest in the corpus first, that any match has one."""
    benchmark_shingles = broadcast_if_small(
        window_shingles.select("shingle").distinct()
    )
    frequencies = (
        text_shingles.join(benchmark_shingles, "shingle", "left_semi")
        .groupBy("shingle")
        .count()
    )
    by_rarity = Window.partitionBy("window_key").orderBy(
        col("count").asc_nulls_first(), "shingle", "offset"
    )
    return (
        window_shingles.join(broadcast_if_small(frequencies), "shingle", "left")
        .withColumn("rank", row_number().over(by_rarity))
        .where(col("rank") <= col("n_shingles") - col("needed") + 1)
        .select("shingle", "window_key", "offset", "length")
    )


def _find_candidates(text_shingles: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return each text's candidate spans (`places`), where a prefix shingle matches and the whole window fits."""
    matches = text_shingles.join(broadcast_if_small(prefixes), "shingle").withColumn(
        "start", col("position") - col("offset")
    )
    in_bounds = matches.where(col("start").between(0, col("n_words") - col("length")))
    return in_bounds.groupBy("key").agg(
        collect_set(struct("start", "length", "window_key")).alias("places")
    )


def _verify_candidates(
    texts: DataFrame, candidates: DataFrame, windows: DataFrame
) -> DataFrame:
    """Verify each candidate span against its window. Texts are deduplicated so that each is compared only once."""
    candidate_texts = texts.join(
        broadcast_if_small(candidates.select("key")), "key", "left_semi"
    ).dropDuplicates(["key"])
    spans = (
        candidate_texts.join(candidates, "key")
        .select("key", "places", tokenize_words(col("text")).alias("words"))
        .select("key", "words", inline("places"))
        .select(
            "key",
            "start",
            "window_key",
            F.slice("words", col("start") + 1, "length").alias("stretch"),
        )
    )
    matching_positions = F.filter(
        sequence(lit(1), "n_shingles"),
        lambda pos: F.slice("stretch", pos, "shingle_size")
        == F.slice("window", pos, "shingle_size"),
    )
    joined = spans.join(
        broadcast_if_small(windows, 3 * octet_length(array_join("window", " "))),
        "window_key",
    )
    verified = joined.where(
        (col("stretch") == col("window"))
        | (F.size(matching_positions) >= col("needed"))
    )
    return verified.select("key", "window_key", "start", "length")


def _find_overlaps(
    texts: DataFrame,
    items: DataFrame,
    window_words: int,
    shingle_words: int,
    min_containment: float,
) -> DataFrame:
    """Return the matching word `spans` and their `item_ids` for each text that contains a window, by text `key`."""
    if not 0 < min_containment <= 1:
        raise ValueError(
            f"min_containment must be above 0 and at most 1, not {min_containment}"
        )
    item_windows = materialize(_build_item_windows(items, window_words))
    windows = materialize(
        item_windows.select("window_key", "window")
        .distinct()
        .withColumn("length", F.size("window"))
        .withColumn("shingle_size", least("length", lit(shingle_words)))
        .withColumn("n_shingles", col("length") - col("shingle_size") + 1)
        .withColumn("needed", ceil(F.round(col("n_shingles") * min_containment, 9)))
    )
    distinct_sizes = collect_small(windows.agg(collect_set("shingle_size")))[0][0]
    shingle_sizes = sorted(distinct_sizes) or [shingle_words]

    keyed_texts = texts.withColumn("key", content_hash(col("text")))
    text_shingles = _build_text_shingles(keyed_texts, shingle_sizes)
    prefixes = _select_prefix_shingles(
        _build_window_shingles(windows, shingle_sizes), text_shingles
    )
    matches = _verify_candidates(
        keyed_texts, materialize(_find_candidates(text_shingles, prefixes)), windows
    )
    return (
        matches.join(
            broadcast_if_small(item_windows.select("window_key", "item_id")),
            "window_key",
        )
        .groupBy("key")
        .agg(
            sort_array(collect_set(struct("start", "length"))).alias("spans"),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
    )


def with_benchmark_overlap(
    docs: DataFrame,
    items: DataFrame,
    *,
    window_words: int = WINDOW_WORDS,
    shingle_words: int = SHINGLE_WORDS,
    min_containment: float = 1.0,
    text_col: str = "text",
) -> DataFrame:
    """Annotate each document with its overlap with the benchmark `items` (`item_id`, `text`).

    A window is `window_words` consecutive words of an item, or the whole item if it is shorter. It matches any
    document span of equal length that has at least a `min_containment` fraction of its shingles at the same
    positions; 1 requires an exact match.

    Adds `n_words`; `spans`, the zero-based start and length in words of every match; `n_hit`, the number of words
    covered by any span; and the sorted, distinct `item_ids`. Existing columns with these names are replaced. Null
    texts have no words, and items without words match nothing. An item with a null id counts towards `n_hit` but is
    omitted from `item_ids`. Duplicate items count once, and duplicate documents each get the same result.
    Empty input produces empty output, and an empty benchmark matches nothing.
    """

    def build_overlap_columns(overlap: Column) -> dict[str, Column]:
        spans = coalesce(overlap.spans, array())
        positions = transform(
            spans, lambda span: sequence(span.start, span.start + span.length - 1)
        )
        return {
            "n_words": F.size(tokenize_words(text)).cast("long"),
            "spans": spans,
            "n_hit": F.size(array_distinct(flatten(positions))).cast("long"),
            "item_ids": coalesce(overlap.item_ids, array()),
        }

    text = col(text_col)
    overlaps = _find_overlaps(
        docs.select(text.alias("text")),
        items,
        window_words,
        shingle_words,
        min_containment,
    )
    row_bytes = 32 * (F.size("spans") + F.size("item_ids"))
    return join_lookup(
        docs,
        content_hash(text),
        overlaps,
        build_overlap_columns,
        row_bytes,
        sparse=True,
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    *,
    window_words: int = WINDOW_WORDS,
    shingle_words: int = SHINGLE_WORDS,
    min_containment: float = 1.0,
    text_col: str = "text",
) -> DataFrame:
    """Drop the documents in which `with_benchmark_overlap` finds a match, leaving the rest unchanged."""
    text = col(text_col)
    key_col = unique_column_name(docs, "key")
    overlaps = _find_overlaps(
        docs.select(text.alias("text")),
        items,
        window_words,
        shingle_words,
        min_containment,
    )
    contaminated_keys = broadcast_if_small(overlaps.select(col("key").alias(key_col)))
    return (
        docs.withColumn(key_col, content_hash(text))
        .join(contaminated_keys, key_col, "left_anti")
        .drop(key_col)
    )
