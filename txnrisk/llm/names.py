"""Learn a dictionary of personal names from the corpus by mutual bootstrapping (based on Riloff and Jones, 1999).

Seed names are identified by titles, introductions and common given names. Grouped counts then find more names among
*pairs* of capitalised words. A pair is a name if either part is known, or if its *context* (the preceding or following
word) mostly occurs with known names. The parts of each name found become seeds for the next pass.

Each name part gets one kind across the corpus, so a surname has the same surrogate in every document, even on its own.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    lit,
    min_by,
    octet_length,
    struct,
)

from txnrisk.llm.frames import broadcast_if_small
from txnrisk.runtime import materialize, materialize_with_stats

MAX_PASSES = 6
# Minimum count and fraction of a context's distinct pairs that must be names for the context to be trusted.
MIN_CONTEXT_NAMES = 3
MIN_CONTEXT_SHARE = 0.5
# A name is also a common word if its ratio of sentence-initial to other capitalised uses exceeds this.
COMMON_WORD_MIN_SENTENCE_STARTS = 20
# Initially trusted contexts: verbs of speaking and meeting that occur before (`<`) or after (`>`) a pair.
SEED_CONTEXTS = (
    "<asked",
    "<dear",
    "<met",
    "<said",
    "<told",
    ">asked",
    ">met",
    ">replied",
    ">said",
    ">says",
    ">told",
    ">wrote",
    ">dijo",
    ">sagte",
    ">schrieb",
    ">сказал",
    ">сказала",
    ">είπε",
)
# Words that join two names.
CONJUNCTIONS = ("<and", "<et", "<und", "<y", "<и", "<και")


def _parts(names_df: DataFrame) -> DataFrame:
    return names_df.selectExpr(
        "stack(2, given, false, family, true) AS (value, is_family)"
    )


def build_name_dictionary(seeds_df: DataFrame, pairs_df: DataFrame) -> DataFrame:
    """Return each known name part (`value`) with its `kind`.

    `seeds_df` has the `kind` and `value` of the seed name parts. `pairs_df` has `given`, `family`, `context` and
    `partner`, the surname of the immediately preceding pair, if any. If a value has several kinds, generic
    `given_name` ranks below the others, such as gendered kinds. Ties are broken by frequency, then by byte order.
    """
    seeds_df = materialize(seeds_df.groupBy("value", "kind").count())
    pairs_df = materialize(pairs_df.distinct())
    names_df = pairs_df.select("given", "family").limit(0)
    n_names = 0
    for _ in range(MAX_PASSES):
        known_df = (
            seeds_df.select("value", col("kind") == "family_name")
            .union(_parts(names_df))
            .toDF("value", "is_family")
        )
        known_df = broadcast_if_small(known_df.distinct(), octet_length("value"))
        labelled_df = pairs_df
        for part, is_family in (("given", False), ("family", True), ("partner", True)):
            matches_df = known_df.where(col("is_family") == is_family).select(
                col("value").alias(part), lit(True)
            )
            labelled_df = labelled_df.join(
                matches_df.toDF(part, f"knows_{part}"), part, "left"
            )
        is_conjoined = col("knows_partner") & col("context").isin(*CONJUNCTIONS)
        is_name = (
            col("knows_given")
            | col("knows_family")
            | is_conjoined
            | col("context").isin(*SEED_CONTEXTS)
        )
        labelled_df = materialize(
            labelled_df.groupBy("given", "family", "context").agg(
                bool_or(is_name).alias("is_name")
            )
        )
        n_known = count_if("is_name")
        is_trusted = (n_known >= MIN_CONTEXT_NAMES) & (
            n_known >= MIN_CONTEXT_SHARE * count("*")
        )
        trusted_contexts_df = (
            labelled_df.groupBy("context")
            .agg(is_trusted.alias("is_trusted"))
            .where("is_trusted")
        )
        matches_df = (
            labelled_df.join(trusted_contexts_df, "context", "left")
            .where("is_name OR is_trusted")
            .select("given", "family")
        )
        prev_n_names, (names_df, (n_names,)) = n_names, materialize_with_stats(
            matches_df.distinct()
        )
        if n_names == prev_n_names:
            break

    learnt_df = _parts(names_df).selectExpr(
        "value", "if(is_family, 'family_name', 'given_name') AS kind", "1L AS count"
    )
    kind_counts_df = (
        seeds_df.union(learnt_df)
        .groupBy("value", "kind")
        .agg(F.sum("count").alias("count"))
    )
    sort_key = struct(col("kind") == "given_name", -col("count"), "kind")
    return kind_counts_df.groupBy("value").agg(min_by("kind", sort_key).alias("kind"))


def find_known_names(words_df: DataFrame, dictionary_df: DataFrame) -> DataFrame:
    """Match capitalised words against the name dictionary, returning the text's `key` and the `kind` and `value`.

    `words_df` has a text `key`, a `value` and its `use` in that text: 0 for sentence-initial only, 1 for mid-sentence,
    2 for part of a pair or a seed name. A name that is also a common word, such as Will, is not matched in texts where
    it only starts sentences.
    """
    matches_df = materialize(
        words_df.join(
            broadcast_if_small(dictionary_df, octet_length("value")), "value"
        ).distinct()
    )
    is_common_word = count_if(
        col("use") == 0
    ) > COMMON_WORD_MIN_SENTENCE_STARTS * count_if(col("use") > 0)
    common_word_flags_df = matches_df.groupBy("value").agg(
        is_common_word.alias("is_ordinary")
    )
    flagged_df = matches_df.join(
        broadcast_if_small(common_word_flags_df, octet_length("value")), "value"
    )
    return flagged_df.where("use > 0 OR NOT is_ordinary").select("key", "kind", "value")
