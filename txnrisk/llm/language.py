"""Page language identification by Bayesian fusion of the text, the declared language and the URL.

    P(language | page)  ∝  P(text | language) · P(declared | language) · P(language | host)

The text likelihood comes from a naive Bayes model over byte trigrams. The other factors are estimated from the input
pages, using each page's text-only prediction as a soft count. Declaration reliability is estimated over all pages.
The host prior is hierarchical: a host is smoothed towards its domain, a domain towards its TLD, and a country-code TLD
towards that country's language. Each level uses leave-one-out counts, so no evidence is counted twice.

A *background* class represents all languages without training data. It gives every trigram some probability, so it
wins on texts dominated by trigrams unseen in any known language. Such pages are labelled by declaration or country TLD.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_max,
    array_position,
    broadcast,
    coalesce,
    col,
    exists,
    exp,
    get,
    greatest,
    lit,
    ln,
    lower,
    make_valid_utf8,
    map_from_arrays,
    nullif,
    octet_length,
    regexp_extract,
    size,
    transform,
    try_element_at,
    when,
    zip_with,
)

from txnrisk.llm.extraction import main_text
from txnrisk.llm.frames import make_row_udf, join_lookup
from txnrisk.llm.urls import extract_domain, extract_host, extract_tld
from txnrisk.runtime import collect_small, create_local_df, materialize, staged

BUCKET_BITS = 16
MAX_LANGUAGES = 256
TRIGRAM_LENGTH = 3
# Uniform smoothing weight in each language's trigram distribution. Bounds the influence of any single trigram.
UNSEEN_SHARE = 0.02
# Pseudo-count: the number of observations at which a level of the hierarchy weighs as much as its parent.
PRIOR_STRENGTH = 4.0
# Prior probability that a declared language or a country-code TLD is correct, before any pages are counted.
PRIOR_DECLARATION_RELIABILITY = 0.8
UNDETERMINED_LANGUAGE = "und"
# Uniform weight of the background class (the remainder is the mean of the known languages), and its prior odds.
BACKGROUND_UNSEEN_SHARE = 0.7
BACKGROUND_PRIOR_ODDS = 0.05

# Country-code TLDs with one dominant language.
TLD_LANGUAGES = {
    "ar": "es",
    "at": "de",
    "au": "en",
    "br": "pt",
    "cl": "es",
    "cn": "zh",
    "cz": "cs",
    "de": "de",
    "dk": "da",
    "es": "es",
    "fi": "fi",
    "fr": "fr",
    "gr": "el",
    "hu": "hu",
    "ie": "en",
    "it": "it",
    "jp": "ja",
    "kr": "ko",
    "mx": "es",
    "nl": "nl",
    "no": "no",
    "nz": "en",
    "pl": "pl",
    "pt": "pt",
    "ro": "ro",
    "ru": "ru",
    "se": "sv",
    "tr": "tr",
    "ua": "uk",
    "uk": "en",
    "us": "en",
    "vn": "vi",
}

_LANGUAGE_DECLARATION_PATTERNS = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])""",
    r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])""",
)
_NON_LETTERS_TO_SPACE = re.sub(rb"[^a-z\x80-\xff]", b" ", bytes(range(256)))


def _hash_trigrams(text: str | None) -> np.ndarray:
    words = (text or "").lower().encode().translate(_NON_LETTERS_TO_SPACE).split()
    data = np.frombuffer(b" %b " % b" ".join(words), np.uint8).astype(np.uint32)
    return (data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * np.uint32(0x9E3779B1) >> (
        32 - BUCKET_BITS
    )


@dataclass(frozen=True)
class TrigramLanguageModel:
    """Log probabilities by trigram bucket (rows) and language (columns). The last column is the background class."""

    languages: list[str]
    log_probabilities: np.ndarray

    def log_likelihoods(self, text: str | None) -> np.ndarray:
        """Return the log-likelihood of `text` under each known language, relative to the most likely one."""
        return self.with_background(text)[:-1]

    def with_background(self, text: str | None) -> np.ndarray:
        """Return `log_likelihoods` with the background class appended.

        Each byte appears in three trigrams, so the totals are scaled to count it once.
        """
        buckets, counts = np.unique(_hash_trigrams(text), return_counts=True)
        totals = counts @ self.log_probabilities[buckets] / TRIGRAM_LENGTH
        return totals - totals[:-1].max()


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts_by_language = defaultdict(lambda: np.zeros(1 << BUCKET_BITS, np.int64))
        for text, language in zip(batch["text"], batch["language"].to_pylist()):
            np.add.at(counts_by_language[language], _hash_trigrams(text.as_py()), 1)
        for language, counts in counts_by_language.items():
            buckets = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "language": pa.repeat(language, len(buckets)),
                    "bucket": buckets,
                    "n": counts[buckets],
                }
            )


def fit_language_model(
    labelled_df: DataFrame, *, text_col: str = "text", language_col: str = "lang"
) -> TrigramLanguageModel:
    """Fit a trigram model on labelled texts. Rows with a null language or no letters are ignored.

    Model size depends only on the number of languages, which is limited to 256. With no training data, the model has
    the single language `und` (undetermined).
    """
    training_df = (
        labelled_df.select(*map(make_valid_utf8, (text_col, language_col)))
        .toDF("text", "language")
        .dropna()
    )
    partial_counts_df = training_df.mapInArrow(
        _count_trigrams, "language string, bucket long, n long"
    )
    counts_df = materialize(
        partial_counts_df.groupBy("language", "bucket").agg(F.sum("n").alias("n"))
    )
    language_rows = collect_small(
        counts_df.select("language").distinct(), MAX_LANGUAGES
    )
    languages = sorted(row.language for row in language_rows) or [UNDETERMINED_LANGUAGE]

    table = counts_df.toArrow()
    counts = np.zeros((1 << BUCKET_BITS, len(languages)))
    counts[
        table["bucket"].to_numpy(),
        pc.index_in(table["language"], pa.array(languages)).to_numpy(),
    ] = table["n"]
    language_probs = (1 - UNSEEN_SHARE) * counts / np.maximum(
        counts.sum(axis=0), 1
    ) + UNSEEN_SHARE / len(counts)
    background_probs = (1 - BACKGROUND_UNSEEN_SHARE) * language_probs.mean(
        axis=1
    ) + BACKGROUND_UNSEEN_SHARE / len(counts)
    probs = np.column_stack(
        [language_probs, background_probs if language_rows else language_probs]
    )
    return TrigramLanguageModel(languages, np.log(probs).astype(np.float32))


def extract_declared_language(html: Column) -> Column:
    """Return the primary language declared by the `html` element or a `Content-Language` meta element, or null."""
    matches = (
        nullif(regexp_extract(html, pattern, 1), lit(""))
        for pattern in _LANGUAGE_DECLARATION_PATTERNS
    )
    return lower(coalesce(*matches))


def _normalise_weights(weights_col: str) -> Column:
    return aggregate(
        weights_col,
        lit(0.0),
        lambda acc, x: acc + x,
        lambda total: transform(weights_col, lambda weight: weight / total),
    )


def _aggregate_votes(
    df: DataFrame, key: str, n_languages: int, *extra_keys: str
) -> DataFrame:
    """Sum the `vote` vectors per `key` into `counts`, and normalise them into a single `vote` for the group."""
    counts = array(*(F.sum(col("vote")[i]) for i in range(n_languages)))
    grouped_df = df.groupBy(key, *extra_keys).agg(counts.alias("counts"))
    return grouped_df.withColumn(
        "vote", when(col("counts")[0].isNotNull(), _normalise_weights("counts"))
    )


def _build_language_prior(language: Column, languages: Sequence[str]) -> Column:
    """Return a prior that favours `language`, or a uniform prior if it is not in `languages`."""
    boost = when(language.isin(*languages), PRIOR_DECLARATION_RELIABILITY).otherwise(
        0.0
    )
    uniform = (1 - boost) / len(languages)
    return transform(
        lit(list(languages)),
        lambda name: uniform + when(name == language, boost).otherwise(0.0),
    )


def _smooth_counts(counts_col: str, prior: Column) -> Column:
    return zip_with(
        counts_col,
        prior,
        lambda count, prob: coalesce(count, lit(0.0)) + PRIOR_STRENGTH * prob,
    )


def _with_leave_one_out_prior(
    members_df: DataFrame, groups_df: DataFrame, key: str
) -> DataFrame:
    """Add a `prior` to each member: its group's smoothed counts minus its own vote, normalised."""
    lookup_df = groups_df.select(
        col(key).alias("key"), _smooth_counts("counts", col("prior")).alias("weights")
    )

    def exclude_own_vote(group: Column) -> dict[str, Column]:
        leave_one_out = zip_with(
            group.weights,
            "vote",
            lambda weight, vote: greatest(weight - vote, lit(1e-12)),
        )
        return {"prior": coalesce(leave_one_out, group.weights)}

    row_bytes = octet_length("key") + 8 * size("weights")
    return join_lookup(
        members_df, col(key), lookup_df, exclude_own_vote, row_bytes
    ).withColumn("prior", _normalise_weights("prior"))


def _lookup_tld_language(tld: Column) -> Column:
    language_by_tld = map_from_arrays(
        lit(list(TLD_LANGUAGES)), lit(list(TLD_LANGUAGES.values()))
    )
    return try_element_at(language_by_tld, tld)


def _with_host_prior(pages_df: DataFrame, languages: Sequence[str]) -> DataFrame:
    """Add a hierarchical `prior` by aggregating votes from pages to hosts, domains and TLDs.

    Each member has one vote in its parent, so a large site cannot skew the priors of other sites.
    """
    hosts_df = _aggregate_votes(
        pages_df.where(col("host").isNotNull()), "host", len(languages)
    )
    hosts_df = materialize(
        hosts_df.withColumn("domain", coalesce(extract_domain(col("host")), "host"))
    )
    domains_df = _aggregate_votes(hosts_df, "domain", len(languages))
    domains_df = materialize(
        domains_df.withColumn("suffix", coalesce(extract_tld(col("domain")), lit("")))
    )
    tlds_df = _aggregate_votes(domains_df, "suffix", len(languages)).withColumn(
        "prior", _build_language_prior(_lookup_tld_language(col("suffix")), languages)
    )
    return _with_leave_one_out_prior(
        pages_df,
        _with_leave_one_out_prior(
            hosts_df, _with_leave_one_out_prior(domains_df, tlds_df, "suffix"), "domain"
        ),
        "host",
    )


def _estimate_declaration_likelihoods(
    pages_df: DataFrame, languages: Sequence[str]
) -> DataFrame:
    """Estimate log P(declared | language) for all known languages, with one row per `declared` language."""
    n = len(languages)
    confusion = PRIOR_STRENGTH * (
        PRIOR_DECLARATION_RELIABILITY * np.eye(n)
        + (1 - PRIOR_DECLARATION_RELIABILITY) / n
    )
    votes_df = pages_df.where(
        col("declared").isin(*languages) & col("vote").isNotNull()
    )
    for row in collect_small(_aggregate_votes(votes_df, "declared", n), n):
        confusion[languages.index(row.declared)] += row.counts
    log_likelihoods = np.log(confusion / confusion.sum(axis=0)).tolist()
    records = [
        {"declared": name, "declaration": row}
        for name, row in zip(languages, log_likelihoods)
    ]
    return create_local_df(
        pages_df.sparkSession, records, "declared string, declaration array<double>"
    )


def _background_log_odds(
    declared: Column, tld_language: Column, languages: Sequence[str]
) -> Column:
    """Return the prior log odds of the background class.

    Each hint at an unknown language raises the odds, and declaring a known language lowers them.
    """
    hint_log_odds = np.log(
        PRIOR_DECLARATION_RELIABILITY / (1 - PRIOR_DECLARATION_RELIABILITY)
    )
    hint_boost = sum(
        when(~hint.isin(*languages), float(hint_log_odds)).otherwise(0.0)
        for hint in (declared, tld_language)
    )
    misdeclared_prob = when(
        declared.isin(*languages), (1 - PRIOR_DECLARATION_RELIABILITY) / len(languages)
    ).otherwise(1.0)
    return hint_boost + ln(BACKGROUND_PRIOR_ODDS * misdeclared_prob)


def identify_languages(
    pages_df: DataFrame, model: TrigramLanguageModel, *, id_col: str = "page_id"
) -> DataFrame:
    """Return the most likely `language` of each page (`url`, `html`), with its `confidence` and supporting evidence.

    The evidence columns are `host`, the `declared` language, and `text_language`, predicted from the main text alone.
    `probabilities` holds the full posterior. Only pages with text can fall into the background class, which is
    labelled with the declared language if unknown to the model, else the TLD's language if unknown, else `und`.
    Null or empty evidence is ignored, and with no evidence the posterior is uniform. Ties go to the first language in
    byte order. Duplicate rows are preserved and each one is counted. Other columns are ignored, and empty input gives
    empty output.
    """
    languages = model.languages
    n_known = len(model.languages)
    likelihoods_udf = make_row_udf(
        pages_df.sparkSession,
        lambda html: model.with_background(main_text(html)[0]),
        "array<double>",
    )
    evidence_df = staged(
        pages_df.select(
            col(id_col).alias("id"),
            extract_host(col("url")).alias("host"),
            extract_declared_language(col("html")).alias("declared"),
            likelihoods_udf("html").alias("likelihoods"),
        )
    ).withColumns(
        {
            "text": F.slice("likelihoods", 1, n_known),
            "background": col("likelihoods")[n_known],
        }
    )
    has_text = exists("likelihoods", lambda value: value != 0)
    is_known = col("background") <= 0
    votes_df = evidence_df.withColumn(
        "vote", when(has_text & is_known, transform("text", lambda value: exp(value)))
    )
    votes_df = votes_df.withColumn("vote", _normalise_weights("vote"))

    def add_log_factor(total: Column, factor: Column) -> Column:
        return coalesce(zip_with(total, factor, lambda a, b: a + b), total)

    def argmax_language(scores_col: str) -> Column:
        return get(
            "names", (array_position(scores_col, array_max(scores_col)) - 1).cast("int")
        )

    log_prior = transform(
        coalesce("prior", lit([1 / n_known] * n_known)), lambda prob: ln(prob)
    )
    hints = col("declared"), _lookup_tld_language(extract_tld(col("host")))
    background_label = coalesce(
        *(when(~hint.isin(*languages), hint) for hint in hints),
        lit(UNDETERMINED_LANGUAGE)
    )
    include_background = has_text & ~background_label.isin(*languages)
    known_scores = add_log_factor(
        add_log_factor(col("text"), col("declaration")), log_prior
    )
    background_score = col("background") + _background_log_odds(*hints, languages)
    return (
        _with_host_prior(votes_df, languages)
        .join(
            broadcast(_estimate_declaration_likelihoods(votes_df, languages)),
            "declared",
            "left",
        )
        .withColumn(
            "names",
            array_compact(
                array_append(lit(languages), when(include_background, background_label))
            ),
        )
        .withColumn(
            "fused",
            array_compact(
                array_append(known_scores, when(include_background, background_score))
            ),
        )
        .withColumn(
            "posterior",
            transform(
                "fused", lambda value: exp(value - greatest("background", lit(0)))
            ),
        )
        .withColumn("posterior", _normalise_weights("posterior"))
        .select(
            col("id").alias(id_col),
            argmax_language("posterior").alias("language"),
            array_max("posterior").alias("confidence"),
            "host",
            "declared",
            when(
                has_text,
                when(is_known, argmax_language("text")).otherwise(
                    UNDETERMINED_LANGUAGE
                ),
            ).alias("text_language"),
            map_from_arrays("names", "posterior").alias("probabilities"),
        )
    )
