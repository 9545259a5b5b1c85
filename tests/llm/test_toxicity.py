import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import to_multiset, prose, table, with_conflicting_columns
from txnrisk.llm.block_max import SCORE_DECIMALS, BlockMaxIndex, stack_sparse_vectors
from txnrisk.llm.queries import read_table, train_toxicity_model, toxicity_scores
from txnrisk.llm.toxicity import (
    ToxicitySettings,
    drop_toxic,
    fit_toxicity,
    tf_idf,
    with_toxicity,
)

LABELS_SCHEMA = "doc_id long, toxic int"
# Synthetic toxic terms used only in these tests.
INSULTS = ["zyxxer", "quorb", "jalph"]
TERM_COUNTS_STRATEGY = st.dictionaries(
    st.integers(0, 7), st.integers(1, 3), min_size=1, max_size=4
)


@settings(deadline=None)
@given(
    st.lists(TERM_COUNTS_STRATEGY, max_size=80),
    TERM_COUNTS_STRATEGY,
    st.integers(1, 6),
    st.integers(1, 5),
)
def test_index_returns_exact_top_k_by_cosine_similarity(examples, query, k, block_size):
    idf = np.linspace(1, 3, 8)

    def to_sparse_vector(counts):
        row = tf_idf(
            stack_sparse_vectors([tuple(np.array(sorted(counts.items())).T)], 8), idf
        )
        return row.columns, row.values

    def to_dense_vector(counts):
        return np.bincount(*to_sparse_vector(counts), minlength=8)

    cosines = [
        (to_dense_vector(example) @ to_dense_vector(query)).round(SCORE_DECIMALS)
        for example in examples
    ]
    expected = sorted(
        (-cosine, row) for row, cosine in enumerate(cosines) if cosine > 0
    )[:k]
    index = BlockMaxIndex(
        [to_sparse_vector(example) for example in examples], 8, block_size
    )
    rows, scores = index.search(to_sparse_vector(query), k)
    assert rows.tolist() == [row for _, row in expected]
    assert scores == pytest.approx([-cosine for cosine, _ in expected])


def test_holdout_scores_are_accurate_and_calibrated(spark, largest_sample_dir):
    scores_df = toxicity_scores(spark, largest_sample_dir).where("held_out")
    labelled_df = scores_df.join(
        read_table(spark, largest_sample_dir, "labels"), "doc_id"
    ).select("score", "predicted", "toxic")
    score, predicted, toxic = np.array(labelled_df.collect()).T
    assert toxic[predicted == 1].mean() > 0.95
    assert predicted[toxic == 1].mean() > 0.8
    assert score.mean() == pytest.approx(toxic.mean(), abs=0.015)


def reference_term_counts(text):
    words = re.findall(r"\w+", text.lower())
    counts = Counter(
        words
        + [
            word[:size] + "*"
            for size in (3, 5, 7)
            for word in words
            if len(word) >= size
        ]
    )
    return counts + Counter(term + "+" for term, count in counts.items() if count >= 3)


def test_neighbours_match_dense_search_over_full_vocabulary(spark, larger_sample_dir):
    docs_df = read_table(spark, larger_sample_dir, "documents").select("doc_id", "text")
    docs_df = docs_df.union(table(spark, [(-1, "«The»—AND…of é_1")]))
    model = train_toxicity_model(spark, docs_df, larger_sample_dir)
    texts = dict(docs_df.collect())
    term_ids = {
        term: term_id for term_id, term in enumerate(model.vocabulary.terms.to_pylist())
    }
    counts = {doc_id: reference_term_counts(text) for doc_id, text in texts.items()}
    assert {
        term
        for doc_id in model.example_ids
        for term in counts[doc_id]
        if term[-1] not in "*+"
    } <= term_ids.keys()
    doc_frequencies = Counter(term for terms in counts.values() for term in terms)
    term_boosts = model.weights / [
        1 + np.log((1 + len(texts)) / (1 + doc_frequencies[term])) for term in term_ids
    ]
    assert np.isclose(term_boosts, 1).mean() > 0.99 and term_boosts.min() > 1 - 1e-9

    def to_unit_vector(doc_id):
        known_terms = counts[doc_id].keys() & term_ids.keys()
        vector = np.zeros(len(term_ids))
        vector[[term_ids[term] for term in known_terms]] = 1 + np.log(
            [counts[doc_id][term] for term in known_terms]
        )
        return vector * model.weights / (np.linalg.norm(vector * model.weights) or 1)

    example_matrix = np.array(
        [to_unit_vector(doc_id) for doc_id in model.example_ids]
    ).T.copy()
    for doc in with_toxicity(docs_df, model).select("doc_id", "neighbours").collect():
        query = to_unit_vector(doc.doc_id)
        cosines = dict(
            zip(model.example_ids, query[query > 0] @ example_matrix[query > 0])
        )
        top_cosines = sorted(
            (cosine for cosine in cosines.values() if cosine > 0), reverse=True
        )[:10]
        assert [neighbour.similarity for neighbour in doc.neighbours] == pytest.approx(
            top_cosines, abs=1e-9
        )
        assert [
            cosines[neighbour.doc_id] for neighbour in doc.neighbours
        ] == pytest.approx(top_cosines, abs=1e-9)


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(0)
    rows = [
        (
            n,
            f"{prose(rng, 30)} {' '.join(rng.sample(INSULTS, 2)) if n % 4 == 0 else ''}",
        )
        for n in range(120)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(120)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    return table(spark, [*rows, rows[0], (None, "zyxxer"), (2, None)]), table(
        spark, labels, LABELS_SCHEMA
    )


def test_edge_case_rows_are_scored_on_full_text_only(spark, corpus):
    model = fit_toxicity(*corpus)
    long_text = prose(random.Random(1), 60_000)
    rows = [
        (0, None),
        (1, ""),
        (2, long_text),
        (3, long_text + " Quorb!"),
        (None, "quorb"),
        (4, "quorb"),
        (4, "quorb"),
    ]
    docs_df = with_conflicting_columns(table(spark, rows), "score", "fields", "toxic")

    scored = with_toxicity(docs_df, model).collect()
    assert [row.score > 0.7 for row in scored] == [False] * 3 + [True] * 4
    assert (
        scored[0].score == scored[1].score
        and len({row.score for row in scored[4:]}) == 1
    )
    assert len(scored[2].neighbours) == 10
    assert {row.fields for row in scored} == {"fields"}
    assert scored[0].neighbours == [] and "quorb" in scored[3].terms
    similarities = [neighbour.similarity for neighbour in scored[3].neighbours]
    assert len(similarities) == 10 and similarities == sorted(
        similarities, reverse=True
    )
    assert all(
        neighbour.doc_id % 4 == 0 and neighbour.toxic
        for neighbour in scored[3].neighbours
    )
    assert to_multiset(drop_toxic(docs_df, model).collect()) == to_multiset(
        (*row, "score", "fields", "toxic") for row in rows[:3]
    )


def test_settings_limit_index_size(corpus):
    model = fit_toxicity(*corpus, ToxicitySettings(max_examples=80, max_postings=60))
    assert 0 < len(model.labels) < 15


def test_empty_training_set_scores_one_half(spark):
    model = fit_toxicity(table(spark, []), table(spark, [], LABELS_SCHEMA))
    assert with_toxicity(table(spark, [(1, "anything")]), model).first().score == 0.5
    assert with_toxicity(table(spark, []), model).count() == 0
