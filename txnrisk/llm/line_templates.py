"""Recurring line detection by template mining with a fixed-depth parse tree (based on Drain, He et al., 2017).

1. Tokens that contain a digit or look like a URL or email address are masked with the wildcard `<*>`.
2. Each line is routed to a leaf by its token count and then by its leading tokens. A capitalised word after the
   first is probably a name, so it takes the wildcard branch.
3. Within each leaf, tokens are counted by position. A line's template keeps the tokens that are about as frequent
   as most of the line's tokens, and replaces the variable fields with wildcards.
4. A template recurs if it appears in enough distinct texts. Long lines rarely match by chance, so they need fewer.

A log parser builds templates incrementally, so its result depends on line order and a leaf cannot be distributed.
Counting is deterministic under any ordering or partitioning, and handles arbitrarily skewed leaves.
"""

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_distinct,
    get,
    least,
    lit,
    ltrim,
    octet_length,
    posexplode,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    trim,
    when,
    xxhash64,
)

from txnrisk.llm.frames import content_hash, broadcast_if_small, join_lookup
from txnrisk.runtime import materialize, staged

WILDCARD = "<*>"
# Leaves with more bytes of text than this are too large for a single task.
TASK_LEAF_BYTES = 16 << 20

_VARIABLE_TOKEN_PATTERN = r"[0-9@]|://"
_CAPITALISED_WORD_PATTERN = r" \p{Lu}\p{Ll}\S*"


@dataclass(frozen=True)
class TemplateTreeConfig:
    """Parse tree settings and recurrence thresholds.

    `leading_tokens` is the tree depth below the token-count level. `min_similarity` is the fraction of a line's
    tokens that must recur at their positions for the rest to be treated as variable. `min_texts` is the minimum
    number of distinct texts for a template to recur; exact duplicates count once. Lines with more than
    `long_line_tokens` tokens need only `min_texts_of_long_line`. Variable and constant tokens are distinguished
    using `min_texts` regardless of line length, since two texts can easily share a name.
    """

    leading_tokens: int = 3
    min_similarity: float = 0.7
    min_texts: int = 3
    long_line_tokens: int = 50
    min_texts_of_long_line: int = 2


def _mask_variables(line: Column) -> Column:
    """Normalise whitespace, and mask numbers, URLs and email addresses unless that would leave no letters."""
    normalised = trim(regexp_replace(line, r"\s+", " "))
    masked = regexp_replace(
        normalised, rf"(?<!\S)(?=\S*?(?:{_VARIABLE_TOKEN_PATTERN}))\S+", WILDCARD
    )
    is_plain = ~(
        line.rlike(r"[\t-\r0-9@]") | line.contains("://") | line.contains("  ")
    )
    return (
        when(is_plain, trim(line))
        .when(masked.rlike(r"\p{L}"), masked)
        .otherwise(normalised)
    )


def _assign_lines_to_leaves(texts_df: DataFrame, tree: TemplateTreeConfig) -> DataFrame:
    """Explode texts into masked, non-blank lines, each with its `leaf` and its `min_texts` recurrence threshold."""
    line = col("line")
    n_spaces = octet_length(line) - octet_length(replace(line, lit(" ")))
    prefix = regexp_replace(
        substring_index(line, " ", tree.leading_tokens),
        _CAPITALISED_WORD_PATTERN,
        f" {WILDCARD}",
    )
    long_line_threshold = when(
        n_spaces + 1 > tree.long_line_tokens, tree.min_texts_of_long_line
    )
    return (
        texts_df.withColumn("key", content_hash(col("text")))
        .withColumn("family", col("family" if "family" in texts_df.columns else "key"))
        .select(
            "key",
            "family",
            "id",
            posexplode(split("text", "\n")).alias("line_no", "line"),
        )
        .where(ltrim(line, lit(string.whitespace)) != "")
        .withColumn("line", _mask_variables(line))
        .withColumn("leaf", xxhash64(n_spaces, prefix))
        .withColumn("min_texts", least(long_line_threshold, lit(tree.min_texts)))
    )


def _explode_tokens(distinct_lines_df: DataFrame) -> DataFrame:
    """Explode lines into one row per token. `slot` is a hash of the leaf, position and token."""
    tokens_df = distinct_lines_df.select(
        "leaf",
        "shape",
        "n_texts",
        posexplode(split("line", " ")).alias("position", "token"),
    )
    return tokens_df.withColumn("slot", xxhash64("leaf", "position", "token"))


def _build_templates(tokens_df: DataFrame, tree: TemplateTreeConfig) -> DataFrame:
    """Reassemble each line as a template, masking tokens whose `support` is low relative to the rest of the line."""
    fields = sort_array(collect_list(struct("position", "support", "token"))).alias(
        "fields"
    )
    n_required = ceil(F.round(size("fields") * tree.min_similarity, 9)).cast("int")

    def keep_constant_token(field: Column) -> Column:
        is_frequent = (field.support >= tree.min_texts) & (
            2 * field.support > col("bulk")
        )
        return when(is_frequent | (col("bulk") < tree.min_texts), field.token)

    return (
        tokens_df.groupBy("leaf", "shape")
        .agg(fields)
        .withColumn(
            "bulk", get(sort_array("fields.support", asc=False), n_required - 1)
        )
        .select(
            "shape",
            array_join(transform("fields", keep_constant_token), " ", WILDCARD).alias(
                "template"
            ),
        )
    )


def _assign_templates(
    distinct_lines_df: DataFrame, tree: TemplateTreeConfig
) -> DataFrame:
    """Compute the `template` of each distinct masked line (`shape`, `leaf`, `line`, `n_texts`).

    Lines of normal-sized leaves are repartitioned by leaf, so their tokens are counted without another shuffle. Lines
    of skewed leaves stay distributed and are joined with their aggregated counts. Both paths give the same result.
    """
    leaf_sizes_df = distinct_lines_df.groupBy("leaf").agg(
        F.sum(octet_length("line")).alias("n_bytes")
    )
    skewed_leaves_df = broadcast_if_small(
        leaf_sizes_df.where(col("n_bytes") > TASK_LEAF_BYTES).select("leaf")
    )
    colocated_df = _explode_tokens(
        distinct_lines_df.join(skewed_leaves_df, "leaf", "left_anti").repartition(
            "leaf"
        )
    )
    colocated_df = colocated_df.withColumn(
        "support", F.sum("n_texts").over(Window.partitionBy("leaf", "slot"))
    )

    skewed_df = _explode_tokens(
        distinct_lines_df.join(skewed_leaves_df, "leaf", "left_semi")
    )
    support_df = (
        skewed_df.groupBy("slot")
        .agg(F.sum("n_texts").alias("support"))
        .where(col("support") >= tree.min_texts)
    )
    skewed_df = skewed_df.join(broadcast_if_small(support_df), "slot", "left").fillna(
        {"support": 0}
    )
    return _build_templates(colocated_df, tree).union(_build_templates(skewed_df, tree))


def _parse_templates(
    texts_df: DataFrame, tree: TemplateTreeConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the candidate recurring lines with their `template_key`, and a lookup from that key to `template`."""
    lines_df = _assign_lines_to_leaves(texts_df, tree)
    leaf_counts_df = lines_df.groupBy("leaf", "min_texts").agg(
        count_distinct("family").alias("n_texts")
    )
    shared_leaves_df = leaf_counts_df.where("n_texts >= min_texts").select("leaf")
    candidates_df = staged(
        lines_df.join(
            broadcast_if_small(shared_leaves_df), "leaf", "left_semi"
        ).withColumn("shape", content_hash(col("line")))
    )
    distinct_lines_df = materialize(
        candidates_df.groupBy("shape", "leaf", "line").agg(
            count_distinct("family").alias("n_texts")
        )
    )
    templates_df = staged(
        _assign_templates(distinct_lines_df, tree).withColumn(
            "template_key", content_hash(col("template"))
        )
    )
    occurrences_df = candidates_df.drop("line", "leaf").join(
        broadcast_if_small(templates_df.drop("template")), "shape"
    )
    return materialize(occurrences_df.drop("shape")), templates_df.drop("shape")


def _filter_recurring(occurrences_df: DataFrame) -> DataFrame:
    first_family = F.min(struct(col("id").isNull(), "id", "family")).family
    counts_df = occurrences_df.groupBy("template_key", "min_texts").agg(
        count_distinct("family").alias("n_texts"), first_family.alias("first_family")
    )
    return counts_df.where("n_texts >= min_texts").drop("min_texts")


def find_recurring_templates(
    docs: DataFrame,
    tree: TemplateTreeConfig = TemplateTreeConfig(),
    *,
    text_col: str = "text",
) -> DataFrame:
    """Return each recurring `template` with `n_texts`, the number of distinct texts that contain it."""
    occurrences_df, templates_df = _parse_templates(
        docs.select(lit(0).alias("id"), col(text_col).alias("text")), tree
    )
    return (
        _filter_recurring(occurrences_df)
        .join(templates_df.distinct(), "template_key")
        .select("template", "n_texts")
    )


def drop_recurring_lines(
    docs: DataFrame,
    tree: TemplateTreeConfig = TemplateTreeConfig(),
    *,
    keep_first: bool = True,
    id_col: str = "doc_id",
    text_col: str = "text",
    count_col: str = "n_lines_dropped",
    family_col: str | None = None,
) -> DataFrame:
    """Remove lines with a recurring template from each text, and write the number removed to `count_col`.

    With `keep_first`, each template's lines are kept in the document with the smallest id, so no passage is lost from
    the corpus entirely. Null ids sort last and ties are broken by text hash. Identical texts get identical results, so
    duplicate documents and rows are left to document deduplication. Lines are split on line feeds. Blank lines and
    lines that only repeat within one text are kept. Null texts stay null, every row is returned, and other columns
    pass through.

    `family_col` optionally names a non-null grouping column, which must be equal for identical texts. Texts in the
    same group, such as near-duplicates, count as one text. Empty input gives empty output.
    """
    text = col(text_col)
    family_cols = [col(family_col).alias("family")] if family_col else []
    occurrences_df, _ = _parse_templates(
        docs.select(col(id_col).alias("id"), text.alias("text"), *family_cols), tree
    )
    dropped_df = occurrences_df.join(
        broadcast_if_small(_filter_recurring(occurrences_df)), "template_key"
    )
    if keep_first:
        dropped_df = dropped_df.where(col("family") != col("first_family"))
    edits_df = dropped_df.groupBy("key").agg(collect_set("line_no").alias("line_nos"))

    def apply_edit(edit: Column) -> dict[str, Column]:
        def remove_lines(lines: Column) -> Column:
            kept_line_nos = array_except(
                sequence(lit(0), size(lines) - 1), edit.line_nos
            )
            return array_join(
                transform(kept_line_nos, lambda line_no: get(lines, line_no)), "\n"
            )

        # Wrap the split in a single-element array so it is evaluated once rather than once per line.
        cleaned = transform(array(split(text, "\n")), remove_lines)[0]
        return {
            text_col: when(edit.isNull(), text).otherwise(cleaned),
            count_col: coalesce(array_size(edit.line_nos), lit(0)).cast("long"),
        }

    return join_lookup(
        docs,
        content_hash(text),
        edits_df,
        apply_edit,
        4 * size("line_nos"),
        sparse=True,
    )
