"""Test helpers for building synthetic text and small document tables."""

import random
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from txnrisk.runtime import create_local_df

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu".split()


def prose(rng: random.Random, n_words: int, syllables: list[str] = SYLLABLES) -> str:
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    columns = StructType.fromDDL(schema).names
    return create_local_df(
        spark, [dict(zip(columns, row, strict=True)) for row in rows], schema
    ).coalesce(3)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's temporary columns. Each holds its name as a literal."""
    return df.selectExpr("*", *(f"'{name}' AS `{name}`" for name in names))


def to_multiset(rows: Iterable[Iterable]) -> Counter:
    return Counter(map(tuple, rows))


def reference_connected_components(nodes: Iterable, is_linked) -> dict:
    """Map each node to the smallest node in its connected component, using brute-force pairwise comparison."""
    unvisited, labels = sorted(set(nodes)), {}
    while unvisited:
        component = [unvisited.pop(0)]
        for node in component:
            neighbours = [other for other in unvisited if is_linked(node, other)]
            component += neighbours
            unvisited = [other for other in unvisited if other not in neighbours]
        labels |= dict.fromkeys(component, component[0])
    return labels
