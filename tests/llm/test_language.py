import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import prose, table, with_conflicting_columns
from txnrisk.llm.language import fit_language_model, identify_languages
from txnrisk.llm.queries import is_held_out, page_languages, read_table

PAGES_SCHEMA = "page_id long, url string, html string"
# Syllables for two synthetic languages.
SYLLABLES = {"de": "sch ung keit ach ber".split(), "fr": "eau oi que ment è".split()}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [
        (prose(rng, 500, syllables), language)
        for language, syllables in SYLLABLES.items()
    ]
    return fit_language_model(
        table(
            spark,
            [*rows, (None, "de"), ("unlabelled", None), ("12", "xx")],
            "text string, lang string",
        )
    )


def test_classifies_held_out_documents_from_text_only(spark, larger_sample_dir):
    docs = read_table(spark, larger_sample_dir, "documents")
    held_out = is_held_out(col("doc_id"))
    model = fit_language_model(docs.where(~held_out))
    is_correct = [
        model.languages[model.log_likelihoods(doc.text).argmax()] == doc.lang
        for doc in docs.where(held_out).collect()
    ]
    assert sum(is_correct) > 0.97 * len(is_correct)


def test_sample_predictions_match_held_out_url_path_label(spark, larger_sample_dir):
    pages = (
        page_languages(spark, larger_sample_dir)
        .join(read_table(spark, larger_sample_dir, "pages"), "page_id")
        .collect()
    )
    assert sum(page.language == page.url.split("/")[3] for page in pages) > 0.97 * 250


def test_falls_back_to_weaker_signals_when_stronger_ones_are_missing(
    spark, model, nothing_broadcast
):
    rng = random.Random(1)
    german, french = (prose(rng, 20_000, syllables) for syllables in SYLLABLES.values())
    cases = [
        *[("https://a.shop.com/", f"<html lang=fr>{french}", "fr")] * 6,
        ("https://a.shop.com/", f"<html lang=fr>{german}", "de"),
        ("https://a.shop.com/", None, "fr"),
        ("https://b.shop.com/", "", "fr"),
        ("https://alone.fr/", "<html lang=tlh>123", "fr"),
        (None, "<HTML xml:lang='FR-ca'>", "fr"),
        ("no address", "<meta content=fr http-equiv=Content-Language>", "fr"),
    ]
    rows = [(n, url, html) for n, (url, html, _) in enumerate(cases)] + [
        (None, None, None)
    ]
    pages = with_conflicting_columns(
        table(spark, rows, PAGES_SCHEMA), "text", "host", "vote"
    )
    actual = {page.page_id: page for page in identify_languages(pages, model).collect()}

    assert [actual[n].language for n in range(len(cases))] == [
        language for *_, language in cases
    ]
    assert all(
        sum(page.probabilities.values()) == pytest.approx(1) for page in actual.values()
    )
    assert (
        actual[None].language,
        actual[None].confidence,
        actual[None].text_language,
    ) == ("de", 0.5, None)
    # Six French pages and one German page, smoothed by a uniform prior with a total pseudocount of four.
    assert actual[7].confidence == pytest.approx((6 + 2) / (7 + 4))
    # The sibling host contributes one vote to the domain, regardless of its page count.
    assert actual[8].confidence == pytest.approx((6 / 7 + 2) / (1 + 4))
    assert actual[9].confidence == pytest.approx(0.8 + 0.2 / 2)


def test_unseen_language_is_not_misclassified_as_known_language(
    spark, larger_sample_dir
):
    italian = "Oggi la giunta ha approvato il bilancio, che prevede più fondi per gli asili e qualche piazza nuova."
    rows = [
        (0, "http://a.it/", f"<html lang=it>{italian}"),
        (1, "//b.it/", italian),
        (2, "//c.com/", italian),
    ]
    model = fit_language_model(read_table(spark, larger_sample_dir, "documents"))
    actual = sorted(
        identify_languages(table(spark, rows, PAGES_SCHEMA), model).collect()
    )
    assert [(page.language, page.text_language) for page in actual] == [
        ("it", "und"),
        ("it", "und"),
        ("und", "und"),
    ]


def test_posteriors_match_in_memory_hierarchical_model(spark, model):
    rng = random.Random(2)
    hosts = [
        (rng.choice("ab"), rng.choice("xyz"), rng.choice(["fr", "com"]))
        for _ in range(60)
    ]
    texts = [
        prose(
            rng,
            rng.randint(1, 2),
            rng.choice([*SYLLABLES.values(), ["oi", "ach", "zz"]]),
        )
        for _ in hosts
    ]
    declared_indices = [rng.randrange(2) for _ in hosts]
    pages = [
        f"<html lang={model.languages[declared_index]}>{text}"
        for declared_index, text in zip(declared_indices, texts)
    ]
    rows = [
        (n, f"http://{'.'.join(host)}/", page)
        for n, (host, page) in enumerate(zip(hosts, pages))
    ]
    actual = sorted(
        identify_languages(table(spark, rows, PAGES_SCHEMA), model).collect()
    )

    def normalize(weights):
        return weights / (weights.sum() or 1)

    likelihoods = np.exp([model.with_background(text) for text in texts])
    votes = {
        (n, *host): normalize(row[:2]) * (row[2] <= 1)
        for n, (host, row) in enumerate(zip(hosts, likelihoods))
    }
    confusion = 4 * (0.8 * np.eye(2) + 0.1) + np.eye(2)[declared_indices].T @ list(
        votes.values()
    )
    counts = {}
    for depth in (4, 3, 2):
        for node in [node for node in votes if len(node) == depth]:
            counts[node[1:]] = counts.get(node[1:], 0) + votes[node]
            votes[node[1:]] = normalize(counts[node[1:]])

    def compute_prior(node):
        if len(node) == 1:
            return np.array([0.1, 0.9] if node == ("fr",) else [0.5, 0.5])
        return normalize(counts[node[1:]] - votes[node] + 4 * compute_prior(node[1:]))

    for page, host, row, declared_index in zip(
        actual, hosts, likelihoods, declared_indices
    ):
        weights = row * [
            *compute_prior((page.page_id, *host))
            * (confusion / confusion.sum(axis=0))[declared_index],
            0.05 * 0.1,
        ]
        assert page.probabilities == pytest.approx(
            dict(zip(["de", "fr", "und"], normalize(weights)))
        )
    assert {page.language for page in actual} == {"de", "fr", "und"}


def test_handles_empty_input_and_empty_training_set(spark, model):
    assert identify_languages(table(spark, [], PAGES_SCHEMA), model).count() == 0
    untrained_model = fit_language_model(table(spark, [], "text string, lang string"))
    assert (
        identify_languages(
            table(spark, [(1, "http://a.de", "text")], PAGES_SCHEMA), untrained_model
        )
        .first()
        .language
        == "und"
    )
