"""Pseudonymise personal data (PII) with consistent, realistic surrogates across a corpus.

Each distinct entity maps to one surrogate, so its mentions stay consistent across documents. No two entities share
a surrogate, and no surrogate equals another entity's real value. The only exception is common given names, which are
not identifying and are permuted among themselves.

Intermediate results under `spark.checkpoint.dir` contain the real values. Secure that directory like the input data.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    inline,
    lit,
    octet_length,
    row_number,
    struct,
    to_json,
    when,
)

from txnrisk.llm.entities import NAME_KINDS, PERSON_KINDS, find_mentions, survey
from txnrisk.llm.frames import (
    content_hash,
    broadcast_if_small,
    make_row_udf,
    join_lookup,
)
from txnrisk.llm.names import build_name_dictionary, find_known_names
from txnrisk.llm.surrogates import draw, match_formatting
from txnrisk.runtime import materialize, materialize_with_stats, staged

MAX_ATTEMPTS = 64

_DETECTION_SCHEMA = """entities array<struct<kind string, value string>>,
    pairs array<struct<given string, family string, context string, partner string>>,
    words array<struct<value string, use int>>"""
_REWRITE_SCHEMA = (
    "text string, replacements array<struct<start int, end int, kind string>>"
)


def assign_surrogates(entities: DataFrame, key: bytes) -> DataFrame:
    """Assign each distinct (`kind`, `value`) entity a `surrogate` that is not another entity's surrogate or value.

    Each attempt generates a candidate for every unassigned entity. Candidates already in use are rejected, and
    collisions go to the first entity in byte order. The result depends on the key and the set of entities, not on
    row order.
    """
    candidate_udf = make_row_udf(entities.sparkSession, partial(draw, key), "string")
    pending = materialize(entities.select("kind", "value").distinct())
    reserved = pending.where(~col("value").isin(*NAME_KINDS)).select(
        col("value").alias("surrogate")
    )
    surrogate_window = Window.partitionBy("surrogate").orderBy(
        col("kind").asc_nulls_first(), "value"
    )
    assigned = None
    for attempt in range(MAX_ATTEMPTS):
        candidates, stats = materialize_with_stats(
            pending.withColumn(
                "surrogate", candidate_udf("kind", "value", lit(attempt))
            )
            .unionByName(reserved, allowMissingColumns=True)
            .withColumn("won", row_number().over(surrogate_window) == 1)
            .where(col("kind").isNotNull()),
            count_if(~col("won")).alias("n_lost"),
        )
        accepted = candidates.where("won").drop("won")
        assigned = accepted if assigned is None else assigned.union(accepted)
        if not stats.n_lost:
            return assigned
        pending = candidates.where("NOT won").select("kind", "value")
        reserved = reserved.union(accepted.select("surrogate"))
    raise RuntimeError(
        f"{stats.n_lost} entities found no free surrogate in {MAX_ATTEMPTS} attempts"
    )


def _apply_edits(
    text: str | None, edits: list[dict] | None
) -> tuple[str | None, list[tuple]]:
    if edits is None:
        return None, []
    surrogates = {(edit["kind"], edit["value"]): edit["surrogate"] for edit in edits}
    names = {value: kind for kind, value in surrogates if kind in PERSON_KINDS}
    parts = []
    replacements = []
    position = 0
    offset_shift = 0
    for start, end, kind, value in find_mentions(text, names):
        formatted = match_formatting(text[start:end], kind, surrogates[kind, value])
        parts += text[position:start], formatted
        replacements.append(
            (start + offset_shift, start + offset_shift + len(formatted), kind)
        )
        position = end
        offset_shift = offset_shift + len(formatted) - (end - start)
    return "".join(parts) + text[position:], replacements


def replace_personal_data(
    docs: DataFrame, key: bytes, *, text_col: str = "text"
) -> DataFrame:
    """Replace names, streets, email and IP addresses, phone, card, account and ID numbers, and secrets with surrogates.

    Adds a `replacements` column with each surrogate's kind and its span in the new text, in code points. An existing
    column of that name is overwritten; all others are preserved. Null, empty and PII-free texts are returned unchanged
    with no replacements, identical texts give identical results, and empty input gives empty output. Names are learnt
    from the whole corpus. Anyone with `key` can verify guesses of the real values.
    """
    spark, text = docs.sparkSession, col(text_col)
    detections = docs.select(
        content_hash(text).alias("key"),
        make_row_udf(spark, survey, _DETECTION_SCHEMA)(text).alias("survey"),
    )
    detections = staged(detections.select("key", "survey.*"))
    entities = detections.select("key", inline("entities"))
    is_person = col("kind").isin(*PERSON_KINDS)
    name_dictionary = build_name_dictionary(
        entities.where(is_person), detections.select(inline("pairs"))
    )
    names = find_known_names(detections.select("key", inline("words")), name_dictionary)
    mentions = materialize(entities.where(~is_person).union(names).distinct())
    surrogates = broadcast_if_small(
        assign_surrogates(mentions, key), octet_length(concat("value", "surrogate"))
    )
    edits = (
        mentions.join(surrogates, ["kind", "value"])
        .groupBy("key")
        .agg(collect_list(struct("kind", "value", "surrogate")).alias("edits"))
    )
    rewrite_udf = make_row_udf(spark, _apply_edits, _REWRITE_SCHEMA)

    def build_output_columns(match: Column) -> dict[str, Column]:
        result = rewrite_udf(when(match.isNotNull(), text), match.edits)
        return {
            text_col: coalesce(result.text, text),
            "replacements": result.replacements,
        }

    return join_lookup(
        docs,
        content_hash(text),
        edits,
        build_output_columns,
        octet_length(to_json("edits")),
        sparse=True,
    )
