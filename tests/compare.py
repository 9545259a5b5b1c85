"""Helpers for comparing results regardless of row order and within a floating-point tolerance."""

import math
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import numpy as np
from pyspark.sql import DataFrame

from txnrisk.columns import CATEGORICAL_INPUTS
from txnrisk.operators.ensemble import Tree
from txnrisk.sources.inputs import SCHEMAS, input_path

SPARK_TYPE_NAMES = {"INTEGER": "int", "VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = input_path(data_dir, name)
        files = f"{path}/*.parquet" if Path(path).is_dir() else path
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def run_sql(sql: str, data_dir: str) -> list[tuple]:
    with connect(data_dir) as connection:
        return connection.execute(sql).fetchall()


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    sql_schema = run_sql(f"DESCRIBE {sql}", data_dir)
    assert result.dtypes == [
        (name, SPARK_TYPE_NAMES.get(dtype, dtype.lower()))
        for name, dtype, *_ in sql_schema
    ]
    assert_same_rows(result.collect(), run_sql(sql, data_dir))


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    actual, expected = (
        sorted(map(tuple, rows), key=_row_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    mismatches = [
        (a, e)
        for a, e in zip(actual, expected)
        if len(a) != len(e) or not all(map(_is_close, a, e))
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ, such as\n{mismatches[0][0]} instead of\n{mismatches[0][1]}"


def average_precision(scores_and_labels: Iterable[tuple[float, int | None]]) -> float:
    """Compute average precision from its definition: the mean precision with each fraud's score as the threshold."""
    scores, labels = np.array(
        [pair for pair in scores_and_labels if pair[1] is not None]
    ).T
    return float(
        np.mean([labels[scores >= score].mean() for score in scores[labels == 1]])
    )


def reference_decision_path(tree: Tree, row: Mapping) -> list[int]:
    """Return the node indices on a row's root-to-leaf path, evaluating one split at a time."""
    path = [0]
    while (node := tree[path[-1]]).feature is not None:
        value = row[node.feature]
        if value is None:
            goes_left = node.null_left
        else:
            goes_left = (
                value in node.categories
                if node.feature in CATEGORICAL_INPUTS
                else value <= node.threshold
            )
        path.append(node.left_node if goes_left else node.right_node)
    return path


def reference_leaf_index(tree: Tree, row: Mapping) -> int:
    return reference_decision_path(tree, row)[-1]


def reference_score(trees: Iterable[Tree], row: Mapping) -> float:
    return 1 / (
        1
        + math.exp(
            -sum(tree[reference_leaf_index(tree, row)].leaf_value for tree in trees)
        )
    )


def _row_sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    # The arbitrary offset makes values on a rounding boundary, such as means of cent amounts, round consistently.
    return non_floats, [
        round(value + 1.234e-6, 4) for value in row if isinstance(value, float)
    ]


def _is_close(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, int | float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
