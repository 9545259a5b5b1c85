"""Toxicity scoring with a k-nearest-neighbours classifier over exact TF-IDF cosine similarity.

Every word in the indexed examples is a term. Plain TF-IDF weights retrieve neighbours by topic rather than tone, so
each term's corpus-wide inverse document frequency is multiplied by a boost (the *emphasis*) learnt from the labels.
Stems and repetition markers are added as terms only if they receive a boost.

The examples are stored in a block-max inverted index that is broadcast to every task, so scoring needs no shuffle.
Neighbour votes are weighted by similarity and calibrated to a probability by Platt scaling, which is fitted on the
examples' leave-one-out votes.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    first,
    lit,
    make_valid_utf8,
    octet_length,
    xxhash64,
    zeroifnull,
)

from txnrisk.llm.arrays import lengths_to_offsets
from txnrisk.llm.block_max import BlockMaxIndex, stack_sparse_vectors
from txnrisk.llm.csr import Csr
from txnrisk.llm.frames import (
    content_hash,
    make_batch_udf,
    broadcast_task_function,
    release_memory,
    with_struct_fields,
)
from txnrisk.llm.terms import Vocabulary, extract_terms
from txnrisk.runtime import staged

TOXICITY_THRESHOLD = 0.7
BYTES_PER_POSTING = 8
QUERY_BATCH_SIZE = 1_024
VOTE_DECIMALS = 3

_PREDICTION_SCHEMA = "score double, terms array<string>, neighbours array<struct<doc_id long, similarity double, toxic int>>"


@dataclass(frozen=True)
class ToxicitySettings:
    """Training limits and hyperparameters of the toxicity model.

    `max_examples` caps the labelled rows used to learn term boosts and calibration. `max_postings` caps the index size,
    estimated at one posting per 8 bytes of text and filled alternately from both classes. Above either limit, rows are
    sampled by hash. A term is boosted, by a factor of up to `max_emphasis`, if its likelihood-ratio statistic against
    the labels is at least `min_evidence` (15.1 corresponds to p = 0.0001).
    """

    n_neighbours: int = 10
    max_examples: int = 200_000
    max_postings: int = 1_000_000
    min_evidence: float = 15.1
    max_emphasis: float = 1_000.0


def tf_idf(counts: Csr, weights: np.ndarray) -> Csr:
    """Return L2-normalised rows of sublinear term frequencies multiplied by the term weights."""
    rows = counts.row_numbers()
    values = (1 + np.log(counts.values)) * weights[counts.columns]
    return replace(counts, values=values / np.sqrt(np.bincount(rows, values**2))[rows])


@dataclass(frozen=True)
class ToxicityModel:
    """The example index and its Platt scaling parameters. `is_telling` flags the terms that indicate toxicity."""

    vocabulary: Vocabulary
    weights: np.ndarray
    is_telling: np.ndarray
    index: BlockMaxIndex
    example_ids: np.ndarray
    labels: np.ndarray
    n_neighbours: int
    base_rate: float
    slope: float = 0.0
    intercept: float = 0.0

    def verdicts(self, texts: pa.Array) -> pa.Array:
        """Return each text's toxicity score, with the toxic terms and nearest neighbours that explain it."""
        predictions = []
        for _, counts, positions, cosines in self._searched(texts, self.n_neighbours):
            scores = 1 / (
                1
                + np.exp(-self.slope * self._votes(positions, cosines) - self.intercept)
            )
            toxic_counts = counts.only(self.is_telling[counts.columns])
            is_hit = positions >= 0
            terms = pa.ListArray.from_arrays(
                toxic_counts.offsets, self.vocabulary.terms.take(toxic_counts.columns)
            )
            fields = (
                self.example_ids[positions[is_hit]],
                cosines[is_hit],
                self.labels[positions[is_hit]],
            )
            hits = pa.StructArray.from_arrays(fields, ["doc_id", "similarity", "toxic"])
            neighbours = pa.ListArray.from_arrays(
                lengths_to_offsets(is_hit.sum(axis=1)), hits
            )
            predictions.append(
                pa.StructArray.from_arrays(
                    [scores, terms, neighbours], ["score", "terms", "neighbours"]
                )
            )
        return pa.concat_arrays(predictions)

    def votes_of_others(self, texts: pa.Array, query_ids: pa.Array) -> pa.Array:
        """Return each example's leave-one-out vote, which excludes the example from its own neighbours."""
        votes = []
        for first_row, _, positions, cosines in self._searched(
            texts, self.n_neighbours + 1
        ):
            is_other = (
                np.append(self.example_ids, 0)[positions]
                != query_ids.to_numpy()[first_row:][: len(cosines), None]
            )
            votes.append(
                self._votes(
                    positions,
                    cosines
                    * (is_other & (is_other.cumsum(axis=1) <= self.n_neighbours)),
                )
            )
        return pa.array(np.concatenate(votes))

    def _searched(
        self, texts: pa.Array, k: int
    ) -> Iterator[tuple[int, Csr, np.ndarray, np.ndarray]]:
        for first_row, counts in self.vocabulary.counts(texts):
            for start in range(0, counts.n_rows, QUERY_BATCH_SIZE):
                batch_counts = counts.rows(
                    start, min(start + QUERY_BATCH_SIZE, counts.n_rows)
                )
                yield first_row + start, batch_counts, *self.index.search_all(
                    tf_idf(batch_counts, self.weights), k
                )

    def _votes(self, positions: np.ndarray, cosines: np.ndarray) -> np.ndarray:
        """Return the toxic fraction of neighbours, weighted by squared cosine. The base rate is a prior of weight 1."""
        toxic_weight = (cosines**2 * np.append(self.labels, 0)[positions]).sum(axis=1)
        return (toxic_weight + self.base_rate) / ((cosines**2).sum(axis=1) + 1)


def _select_training_examples(
    texts_df: DataFrame, labels_df: DataFrame, limit: int
) -> DataFrame:
    """Sample at most `limit` labelled texts, deduplicated by content hash and label."""
    labels_by_id = labels_df.where(col("toxic").isin(0, 1)).groupBy(
        col("doc_id").alias("id")
    )
    sample_df = (
        labels_by_id.agg(F.max("toxic").cast("int").alias("toxic"))
        .orderBy(xxhash64("id"))
        .limit(limit)
    )
    labelled_df = texts_df.join(broadcast(sample_df), "id").withColumn(
        "key", content_hash(col("text"))
    )
    return staged(
        labelled_df.groupBy("key", "toxic").agg(
            F.min("id").alias("id"), first("text").alias("text")
        )
    )


def _select_index_examples(examples_df: DataFrame, max_postings: int) -> pa.Table:
    """Greedily select examples to index within the `max_postings` budget, in key order and alternating labels."""
    sizes = (
        examples_df.select("key", "toxic", zeroifnull(octet_length("text")).alias("n"))
        .toArrow()
        .sort_by("key")
    )
    is_toxic = sizes["toxic"].to_numpy() == 1
    n_postings = (sizes["n"].to_numpy() // BYTES_PER_POSTING + 1).tolist()
    selected_rows = []
    remaining_postings = max_postings
    for row in np.lexsort(
        (is_toxic, np.where(is_toxic, is_toxic.cumsum(), (~is_toxic).cumsum()))
    ).tolist():
        if n_postings[row] <= remaining_postings:
            selected_rows.append(row)
            remaining_postings -= n_postings[row]
    keys_df = examples_df.sparkSession.createDataFrame(
        sizes.take(np.array(selected_rows, int)).drop_columns("n")
    )
    sort_keys = [(name, "ascending") for name in keys_df.columns]
    return (
        examples_df.join(broadcast(keys_df), keys_df.columns)
        .toArrow()
        .sort_by(sort_keys)
    )


def _count_term_documents(
    vocabulary: Vocabulary, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    doc_freqs = np.zeros(2 * len(vocabulary.terms), np.int64)
    for batch in batches:
        for first_row, counts in vocabulary.counts(batch["text"]):
            np.add.at(
                doc_freqs,
                2 * counts.columns
                + batch["toxic"].to_numpy()[first_row + counts.row_numbers()],
                1,
            )
    yield pa.record_batch(
        {"cell": np.flatnonzero(doc_freqs), "n": doc_freqs[doc_freqs > 0]}
    )


def _document_frequencies(texts_df: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """Return each term's document frequency per class: row 0 for clean texts and row 1 for toxic texts."""
    count_partition = broadcast_task_function(
        texts_df.sparkSession, partial(_count_term_documents, vocabulary)
    )
    cell_counts = (
        texts_df.select("text", "toxic")
        .mapInArrow(count_partition, "cell long, n long")
        .groupBy("cell")
        .sum("n")
        .toArrow()
    )
    return (
        np.bincount(
            *(column.to_numpy() for column in cell_counts.columns),
            2 * len(vocabulary.terms),
        )
        .reshape(-1, 2)
        .T
    )


def _g_statistic(doc_freqs: np.ndarray, class_sizes: np.ndarray) -> np.ndarray:
    """Compute each term's G-test statistic from its per-class document frequencies and the class sizes."""

    def log_likelihood(counts: np.ndarray) -> np.ndarray:
        return (
            counts * np.log(np.maximum(counts, 1) / np.maximum(counts.sum(axis=0), 1))
        ).sum(axis=0)

    return 2 * (
        log_likelihood(doc_freqs)
        + log_likelihood(class_sizes[:, None] - doc_freqs)
        - log_likelihood(class_sizes)
    )


def _compute_term_polarities(
    counts: Csr, doc_freqs: np.ndarray, class_sizes: np.ndarray, min_evidence: float
) -> np.ndarray:
    """Compute each term's polarity, from -1 (clean) to 1 (toxic).

    Polarity is the signed square of the term's toxic rate minus the base rate, scaled by the term's mean squared
    strength relative to the strongest term of each example containing it. The scaling keeps a benign word from
    scoring highly just because it appears in a toxic text with many near-duplicates.
    """
    g_scores = _g_statistic(doc_freqs, class_sizes)
    rate_diff = doc_freqs[1] / np.maximum(doc_freqs.sum(axis=0), 1) - class_sizes[
        1
    ] / max(class_sizes.sum(), 1)
    strength = np.where(g_scores >= min_evidence, g_scores * rate_diff**2, 0)
    significant_counts = counts.only(strength[counts.columns] > 0)
    rows = significant_counts.row_numbers()
    max_strength = np.zeros(counts.n_rows)
    np.maximum.at(max_strength, rows, strength[significant_counts.columns])
    attribution = np.bincount(
        significant_counts.columns,
        (strength[significant_counts.columns] / max_strength[rows]) ** 2,
        len(rate_diff),
    )
    return (
        rate_diff
        * np.abs(rate_diff)
        * attribution
        / np.maximum(
            np.bincount(significant_counts.columns, minlength=len(rate_diff)), 1
        )
    )


def _build_count_matrix(vocabulary: Vocabulary, texts: pa.Array) -> Csr:
    return stack_sparse_vectors(
        [
            row
            for _, counts in vocabulary.counts(texts)
            for row in _split_csr_rows(counts)
        ],
        len(vocabulary.terms),
    )


def _split_csr_rows(matrix: Csr) -> list[tuple[np.ndarray, np.ndarray]]:
    return [
        (matrix.columns[start:end], matrix.values[start:end])
        for start, end in pairwise(matrix.offsets)
    ]


def _select_weighted_terms(
    examples_df: DataFrame,
    indexed_texts: pa.Array,
    class_sizes: np.ndarray,
    min_evidence: float,
) -> tuple[Vocabulary, np.ndarray]:
    """Return a vocabulary of all indexed words plus other terms with non-zero polarity, and each term's polarity."""
    candidates = Vocabulary(extract_terms(indexed_texts))
    doc_freqs = _document_frequencies(examples_df, candidates)
    polarities = _compute_term_polarities(
        _build_count_matrix(candidates, indexed_texts),
        doc_freqs,
        class_sizes,
        min_evidence,
    )
    is_selected = candidates.is_word | (polarities != 0)
    return Vocabulary(candidates.terms.filter(is_selected)), polarities[is_selected]


def _fit_platt_scaling(
    vote_counts: Sequence[Row], n_toxic: int, n_clean: int
) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept to (vote, label, count) rows. Label smoothing keeps them finite."""
    votes, labels, counts = np.array(vote_counts, float).reshape(-1, 3).T
    targets = np.where(labels == 1, (n_toxic + 1) / (n_toxic + 2), 1 / (n_clean + 2))
    features = np.stack([votes, np.ones_like(votes)], axis=1)
    coefficients = np.zeros(2)
    for _ in range(100):
        probabilities = 1 / (1 + np.exp(-features @ coefficients))
        hessian = features.T * (
            counts * probabilities * (1 - probabilities)
        ) @ features + 1e-6 * np.eye(2)
        step = np.linalg.solve(
            hessian, features.T @ (counts * (targets - probabilities))
        )
        coefficients += step / max(1, np.abs(step).max() / 2)
    return float(coefficients[0]), float(coefficients[1])


def fit_toxicity(
    docs_df: DataFrame,
    labels_df: DataFrame,
    settings: ToxicitySettings = ToxicitySettings(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ToxicityModel:
    """Index the documents labelled in `labels_df` (integer `doc_id`, `toxic` 0 or 1) and calibrate their votes.

    Null and unmatched labels are ignored, and a document with conflicting labels is treated as toxic. Unless both
    classes have examples, no term is boosted and every text scores the smoothed base rate, which is 0.5 if there are
    no examples. Duplicate rows form a single example, but each counts towards the corpus document frequencies.
    """
    spark = docs_df.sparkSession
    texts_df = docs_df.select(
        col(id_col).alias("id"), make_valid_utf8(text_col).alias("text")
    )
    examples_df = _select_training_examples(texts_df, labels_df, settings.max_examples)
    n_clean, n_toxic = class_sizes = examples_df.agg(
        *(count_if(col("toxic") == label) for label in (0, 1))
    ).first()
    indexed_examples = _select_index_examples(examples_df, settings.max_postings)
    indexed_texts = indexed_examples["text"].combine_chunks()
    vocabulary, polarities = _select_weighted_terms(
        examples_df, indexed_texts, np.array(class_sizes), settings.min_evidence
    )
    release_memory()

    doc_freqs, _ = _document_frequencies(
        texts_df.withColumn("toxic", lit(0)), vocabulary
    )
    boosts = 1 + settings.max_emphasis * np.abs(polarities)
    weights = boosts * (1 + np.log((1 + texts_df.count()) / (1 + doc_freqs)))
    vectors = _split_csr_rows(
        tf_idf(_build_count_matrix(vocabulary, indexed_texts), weights)
    )
    # Sort by polarity so that similar examples share blocks, which tightens the block-max bounds.
    order = np.argsort(
        [round(float(polarities[terms] @ values), 1) for terms, values in vectors],
        kind="stable",
    )
    model = ToxicityModel(
        vocabulary,
        weights,
        is_telling=(polarities > 0) & (boosts >= 2),
        index=BlockMaxIndex([vectors[row] for row in order], len(weights)),
        example_ids=indexed_examples["id"].to_numpy().astype(np.int64)[order],
        labels=indexed_examples["toxic"].to_numpy()[order],
        n_neighbours=settings.n_neighbours,
        base_rate=(n_toxic + 1) / (n_toxic + n_clean + 2),
    )

    leave_one_out_vote = make_batch_udf(spark, model.votes_of_others, "double")(
        "text", "id"
    )
    votes_df = examples_df.select(
        F.round(leave_one_out_vote, VOTE_DECIMALS).alias("vote"), "toxic"
    )
    slope, intercept = _fit_platt_scaling(
        sorted(votes_df.groupBy("vote", "toxic").count().collect()), n_toxic, n_clean
    )
    return replace(model, slope=slope, intercept=intercept)


def with_toxicity(
    docs_df: DataFrame, model: ToxicityModel, *, text_col: str = "text"
) -> DataFrame:
    """Add each text's `score`, with the toxic `terms` and nearest `neighbours` (id, cosine, label) that explain it.

    The score depends only on the full text, so duplicate rows score the same. Cosine similarity is computed over the
    model's vocabulary, and ties are broken by index order. A text that shares no word with any example, such as a null
    or empty one, has no neighbours and gets the calibrated base rate. The new columns overwrite existing columns of
    the same name; all others pass through. Empty input produces empty output.
    """
    return with_struct_fields(
        docs_df,
        make_batch_udf(docs_df.sparkSession, model.verdicts, _PREDICTION_SCHEMA)(
            make_valid_utf8(text_col)
        ),
    )


def drop_toxic(
    docs_df: DataFrame,
    model: ToxicityModel,
    *,
    threshold: float = TOXICITY_THRESHOLD,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows whose `with_toxicity` score is below `threshold`, with their columns unchanged."""
    score_udf = make_batch_udf(
        docs_df.sparkSession,
        lambda texts: model.verdicts(texts).field("score"),
        "double",
    )
    return docs_df.where(score_udf(make_valid_utf8(text_col)) < threshold)
