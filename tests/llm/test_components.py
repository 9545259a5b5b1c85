from tests.llm.corpus import table
from txnrisk.llm.components import connected_components


def test_small_graph_is_contracted_before_coalescing_to_one_partition(
    spark, monkeypatch
):
    pairs = [(node, node + 1) for node in range(100, 300, 2)]
    edges = table(
        spark, [(node, node + 1) for node in range(40)] + pairs, "a long, b long"
    ).repartition(4)
    original_coalesce = type(edges).coalesce
    coalesced_row_counts = []

    def counting_coalesce(df, n_partitions):
        coalesced_row_counts.append(df.count())
        return original_coalesce(df, n_partitions)

    monkeypatch.setattr(type(edges), "coalesce", counting_coalesce)
    components = {}
    for node, label in connected_components(edges).collect():
        components.setdefault(label, []).append(node)
    assert sorted(map(sorted, components.values())) == [
        list(range(41)),
        *map(list, pairs),
    ]
    assert sum(coalesced_row_counts) < 40
