import random
import re

import pytest
import xxhash

from tests.llm.corpus import (
    to_multiset,
    prose,
    reference_connected_components,
    table,
    with_conflicting_columns,
)
from txnrisk.llm.components import connected_components
from txnrisk.llm.queries import near_duplicate_documents, read_table
from txnrisk.llm.simhash import (
    drop_near_duplicates,
    find_simhash_groups,
    with_component_min,
)


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[i : i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(
    fingerprints: dict[int, int], radius: int = 4
) -> dict[int, int]:
    return reference_connected_components(
        fingerprints,
        lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius,
    )


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def test_sample_matches_all_pairs_reference(spark, larger_sample_dir):
    docs = read_table(spark, larger_sample_dir, "documents").collect()
    fingerprints = {doc.doc_id: reference_simhash(doc.text) for doc in docs}
    components = reference_components(fingerprints)
    assert len(set(components.values())) < len(set(fingerprints.values())) < len(docs)
    expected = [
        (doc_id, f"{value:016x}", components[doc_id])
        for doc_id, value in fingerprints.items()
    ]
    assert to_multiset(
        near_duplicate_documents(spark, larger_sample_dir).collect()
    ) == to_multiset(expected)


@pytest.mark.parametrize("radius", [0, 3, 4])
def test_ball_hashing_links_exactly_the_fingerprints_within_hamming_radius(
    spark, nothing_broadcast, radius
):
    rng = random.Random(radius)

    def flip_random_bits(value: int, n_bits: int) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    values = [0, 2**64 - 1, 2**63]
    for _ in range(60):
        values.append(rng.getrandbits(64))
        for _ in range(8):
            values.append(flip_random_bits(values[-1], rng.randint(0, 6)))
    cluster_center = rng.getrandbits(64)
    values += [flip_random_bits(cluster_center, rng.randint(1, 4)) for _ in range(300)]
    rng.shuffle(values)

    fingerprints_df = table(
        spark,
        [(i, to_signed_int64(value)) for i, value in enumerate(values)],
        "value long, fingerprint long",
    )
    actual = {
        row.value: row.smallest
        for row in with_component_min(fingerprints_df, radius).collect()
    }
    assert actual == reference_components(dict(enumerate(values)), radius)


def test_assigns_fingerprints_and_groups_to_edge_case_rows(spark):
    long_text = prose(random.Random(1), 70_000)
    rows = [
        (5, None),
        (3, ""),
        (4, " \t\n"),
        (7, "One\x0bTWO"),
        (7, "One\x0bTWO"),
        (None, "one two"),
        (8, "É\xa0é"),
    ]
    rows += [
        (None, "nobody names this text"),
        (9, long_text),
        (10, long_text + " end"),
        (11, "a b c d e"),
    ]
    expected = [3, 3, 3, 7, 7, 7, 8, None, 9, 9, 11]
    docs = with_conflicting_columns(
        table(spark, rows), "fingerprint", "value", "component_id"
    )
    assert to_multiset(find_simhash_groups(docs).collect()) == to_multiset(
        (doc_id, to_signed_int64(reference_simhash(text)), component_id)
        for (doc_id, text), component_id in zip(rows, expected)
    )


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    rng = random.Random(2)
    first, second, third, fourth = (prose(rng, 3000) for _ in range(4))
    rows = [
        (2, first),
        (1, first + " end"),
        (None, first),
        (3, second),
        (3, second),
        (4, second),
        (2, third),
    ]
    rows += [(None, fourth), (None, fourth), (6, None), (5, "")]
    docs = with_conflicting_columns(table(spark, rows), "rank", "stays", "fingerprint")
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    expected = [(1, first + " end"), (3, second), (2, third), (None, fourth), (5, "")]
    assert to_multiset(deduplicated.collect()) == to_multiset(
        (*row, "rank", "stays", "fingerprint") for row in expected
    )


def test_empty_input_returns_no_groups(spark):
    assert find_simhash_groups(table(spark, [])).count() == 0


def test_graph_contraction_labels_chains_and_stars_exceeding_task_edge_limit(spark):
    edges = [(node, node + 1) for node in range(60)] + [
        (100, node) for node in range(101, 200)
    ]
    edges += [(300, 301), (301, 300), (302, 302)]
    node_labels = connected_components(
        table(spark, edges, "a long, b long"), task_edges=10
    ).collect()
    groups = {}
    for node, label in node_labels:
        groups.setdefault(label, []).append(node)
    assert sorted(map(sorted, groups.values())) == [
        list(range(61)),
        list(range(100, 200)),
        [300, 301],
    ]
