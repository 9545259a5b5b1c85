import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, array_position, lit, xxhash64

from tests.llm.corpus import to_multiset, table, with_conflicting_columns
from txnrisk.llm import nn_descent
from txnrisk.llm.embeddings import cluster_near_duplicate_vectors
from txnrisk.llm.nn_descent import NNDescentSettings
from txnrisk.llm.queries import near_duplicate_embeddings, read_table

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_clusters(vectors: np.ndarray) -> list[tuple]:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency, labels = unit_vectors @ unit_vectors.T >= 0.95, np.arange(
        len(unit_vectors)
    )
    while not np.array_equal(
        new_labels := np.where(adjacency, labels, len(unit_vectors)).min(axis=1), labels
    ):
        labels = new_labels
    return [
        (i, adjacency[i].sum() - 1, labels[i], labels[i] == i)
        for i in range(len(unit_vectors))
    ]


def test_sample_matches_brute_force(spark, sample_dir):
    vectors = read_table(spark, sample_dir, "embeddings").orderBy("vec_id").collect()
    actual = (
        near_duplicate_embeddings(spark, sample_dir).drop("audited_recall").collect()
    )
    assert to_multiset(actual) == to_multiset(
        brute_force_clusters(np.array([row.embedding for row in vectors]))
    )


def test_duplicates_dense_clusters_and_chains_match_brute_force(spark):
    rng = np.random.default_rng(0)

    def make_cluster(size: int, spread: float) -> np.ndarray:
        return rng.standard_normal(32) + spread * rng.standard_normal((size, 32))

    angles = np.arange(12) * 0.2
    chain = np.pad(
        np.stack([np.cos(angles), np.sin(angles)], axis=1), ((0, 0), (0, 30))
    )
    loose_cluster = make_cluster(150, 0.17)
    clusters = [
        make_cluster(100, 0),
        make_cluster(120, 0.03),
        loose_cluster,
        loose_cluster[:20],
        chain,
        *(make_cluster(n, 0.05) for n in range(2, 14)),
    ]
    vectors = rng.permutation(
        np.concatenate([rng.standard_normal((300, 32)), *clusters])
    )
    settings = NNDescentSettings(neighbours=4, max_neighbours=16, block_size=64)
    actual = cluster_near_duplicate_vectors(
        table(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA), settings
    ).collect()
    assert to_multiset(row[:4] for row in actual) == to_multiset(
        brute_force_clusters(vectors)
    )


def test_audited_recall_matches_true_recall_of_limited_search(spark, monkeypatch):
    monkeypatch.setattr(nn_descent, "SEEDING_MISS_RATE", 0.9)
    rng = np.random.default_rng(1)
    vectors = np.repeat(
        rng.standard_normal((300, 48)), 2, axis=0
    ) + 0.18 * rng.standard_normal((600, 48))
    n_true_links = sum(n_links for _, n_links, *_ in brute_force_clusters(vectors))
    recalls = []
    for search_limits in (
        {"max_rounds": 0, "max_seedings": 1},
        {"max_rounds": 1, "max_seedings": 3},
    ):
        settings = NNDescentSettings(block_size=16, **search_limits)
        actual = cluster_near_duplicate_vectors(
            table(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA), settings
        ).collect()
        assert (
            actual[0].audited_recall
            == sum(row.n_links for row in actual) / n_true_links
        )
        recalls.append(actual[0].audited_recall)
    assert recalls[0] < 0.8 and recalls[1] > 0.9


def test_finds_all_near_duplicates_in_dense_region(spark):
    rng = np.random.default_rng(2)
    region = np.eye(64)[0] + 0.045 * rng.standard_normal((1000, 64))
    vectors = np.concatenate(
        [region, region[:200] + 0.005 * rng.standard_normal((200, 64))]
    )
    settings = NNDescentSettings(block_size=32, min_recall=1.0)
    actual = cluster_near_duplicate_vectors(
        table(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA), settings
    ).collect()
    expected = brute_force_clusters(vectors)
    assert sum(row.n_links for row in actual) == sum(
        n_links for _, n_links, *_ in expected
    )
    assert to_multiset(row[:4] for row in actual) == to_multiset(expected)


def test_nn_descent_recovers_links_missed_by_single_seeding(spark, monkeypatch):
    monkeypatch.setattr(nn_descent, "TASK_VECTORS", 400)
    rng = np.random.default_rng(5)
    vectors = np.repeat(
        rng.standard_normal((40, 48)), 30, axis=0
    ) + 0.15 * rng.standard_normal((1200, 48))
    df = table(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    n_true_links = sum(row[1] for row in brute_force_clusters(vectors))
    seeding_only, with_descent = (
        cluster_near_duplicate_vectors(
            df, NNDescentSettings(block_size=64, max_rounds=rounds, max_seedings=1)
        ).agg(F.sum("n_links"))
        for rounds in (0, 8)
    )
    assert (
        seeding_only.first()[0] < 0.6 * n_true_links
        and with_descent.first()[0] > 0.99 * n_true_links
    )


@pytest.mark.parametrize(
    "spread", [0.65, 0], ids=["a mean cosine of 0.7", "parallel vectors"]
)
def test_anisotropic_vectors_do_not_skew_trees_or_add_rows(spark, monkeypatch, spread):
    monkeypatch.setattr(nn_descent, "TASK_VECTORS", 500)
    rng = np.random.default_rng(6)
    vectors = (1 + spread * rng.standard_normal((4_000, 16))) * rng.uniform(
        1, 2, (4_000, 1)
    )
    nodes = table(spark, enumerate(vectors.tolist()), "node long, vector array<double>")
    group_counts = (
        nn_descent._seed_groups(
            nodes, len(vectors), 0, NNDescentSettings(block_size=16)
        )
        .groupBy("group")
        .count()
    )
    sizes = [size for _, size in group_counts.collect()]
    assert sum(sizes) == nn_descent.MAX_TREES * len(vectors) and max(sizes) < 1.1 * 500


def test_cosine_threshold_is_inclusive(spark):
    rows = [
        (0, [1.0, 0, 0, 0, 0]),
        (1, [19.0, 6, 1, 1, 1]),
        (2, [19.0, -6, -1, -1, -1.000001]),
    ]
    assert [
        row.n_links
        for row in sorted(
            cluster_near_duplicate_vectors(table(spark, rows, VECTORS_SCHEMA)).collect()
        )
    ] == [1, 1, 0]


def test_large_cluster_does_not_inflate_audited_recall(spark, monkeypatch):
    monkeypatch.setattr(nn_descent, "SEEDING_MISS_RATE", 0.9)
    rng = np.random.default_rng(3)
    pairs = np.repeat(
        rng.standard_normal((100, 48)), 2, axis=0
    ) + 0.18 * rng.standard_normal((200, 48))
    vectors = np.concatenate(
        [pairs, rng.standard_normal(48) + 1e-4 * rng.standard_normal((800, 48))]
    )
    df = table(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    actual = cluster_near_duplicate_vectors(
        df, NNDescentSettings(block_size=100, max_rounds=0, max_seedings=1)
    ).collect()
    n_found_links = sum(row.n_links for row in actual if row.vec_id < len(pairs))
    assert (
        actual[0].audited_recall
        == n_found_links
        / sum(n_links for _, n_links, *_ in brute_force_clusters(pairs))
        < 0.9
    )

    monkeypatch.setattr(nn_descent, "HOPELESS_SEEDINGS", 1)
    with pytest.raises(RuntimeError, match="audited recall"):
        cluster_near_duplicate_vectors(
            df, NNDescentSettings(block_size=100, max_rounds=0)
        )


def test_single_link_merges_large_clusters_in_disjoint_buckets(spark, monkeypatch):
    rng = np.random.default_rng(4)
    # Each plane has two clusters 0.5 radians apart. One vector from each is rotated towards the other cluster, and
    # that pair is the only link between them.
    angles = np.array([*[0.0] * 40, 0.095, 0.405, *[0.5] * 40])
    arc = np.stack([np.cos(angles), np.sin(angles)], axis=1)
    vectors = np.kron(np.eye(8), arc) + 1e-6 * rng.standard_normal((8 * len(arc), 16))
    vectors = np.concatenate([vectors, vectors[40 :: len(arc)]])
    settings = NNDescentSettings(neighbours=4, max_neighbours=16, block_size=32)

    def seed_disjoint_groups(nodes, *_):
        side = array_max("vector") > math.cos(0.25)
        plane = array_position("vector", array_max("vector"))
        return nodes.withColumns(
            {
                "group": xxhash64(plane, side),
                "floor": lit(nn_descent.NO_SIMILARITY_FLOOR),
            }
        )

    monkeypatch.setattr(nn_descent, "_seed_groups", seed_disjoint_groups)
    actual = cluster_near_duplicate_vectors(
        table(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA), settings
    ).collect()
    assert sum(row.kept for row in actual) == 8
    assert to_multiset(row[:4] for row in actual) == to_multiset(
        brute_force_clusters(vectors)
    )


def test_handles_edge_case_vectors(spark, nothing_broadcast):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        (20, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
        (None, [2.0, 2.0]),
        (22, [1.0, 1.0, 0.0]),
    ]
    rows += [(23, [1.0, -1.0]), (23, [1.0, -1.0])]
    actual = cluster_near_duplicate_vectors(
        with_conflicting_columns(
            table(spark, rows, VECTORS_SCHEMA), "label", "node", "kept"
        )
    ).collect()
    expected = [
        (vec_id, 0, vec_id, True) for vec_id in [*range(len(invalid_vectors)), 22]
    ]
    expected += [
        (20, 2, 20, True),
        (21, 2, 20, False),
        (None, 2, 20, False),
        (23, 1, 23, True),
        (23, 1, 23, True),
    ]
    assert to_multiset(row[:4] for row in actual) == to_multiset(expected)


def test_empty_input_returns_empty_result(spark):
    assert cluster_near_duplicate_vectors(table(spark, [], VECTORS_SCHEMA)).count() == 0
