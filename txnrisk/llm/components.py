"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from txnrisk.llm.arrays import label_components
from txnrisk.llm.frames import broadcast_if_small
from txnrisk.runtime import materialize, materialize_with_stats

MAX_EDGES_PER_TASK = 500_000


def _label_components_in_memory(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if edge_batches := list(batches):
        edges = pa.concat_batches(edge_batches)
        nodes, roots = label_components(edges["a"].to_numpy(), edges["b"].to_numpy())
        yield pa.record_batch({"node": nodes, "label": roots})


def _reduce_to_star_forests(
    task_edges: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Reduce a partition's edges, about `task_edges` at a time, to star forests with the same connectivity."""
    pending, n_pending = [], 0
    for batch in batches:
        for start in range(0, len(batch), task_edges):
            pending.append(batch[start : start + task_edges])
            n_pending += len(pending[-1])
            if n_pending >= task_edges:
                yield from _label_components_in_memory(pending)
                pending, n_pending = [], 0
    yield from _label_components_in_memory(pending)


def connected_components(
    edges: DataFrame, task_edges: int = MAX_EDGES_PER_TASK, level: int = 0
) -> DataFrame:
    """Label each node of an edge list (`a`, `b`, both long) with its connected component.

    Each partition first reduces its edges to a forest. Then every node is merged into the node with the lowest hash in
    its neighbourhood. This shrinks the graph by a constant factor regardless of its shape and uses only aggregates that
    combine map-side, so a giant component or high-degree node never lands in a single partition. Every graph is
    contracted at least once, whatever its size, and a single task finishes once at most `task_edges` edges remain.

    Returns `node` and `label`, where the label is a node of the component. Nodes with only self-loops are omitted.
    """
    if level == 0:
        reduce_partition = partial(_reduce_to_star_forests, max(task_edges, 1))
        edges = (
            edges.select("a", "b")
            .where("a != b")
            .mapInArrow(reduce_partition, "node long, label long")
            .toDF("a", "b")
        )
    normalized_df = edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    edges, stats = materialize_with_stats(normalized_df.where("a != b").distinct())
    if stats.n_rows <= (task_edges if level else 0):
        return materialize(
            edges.coalesce(1).mapInArrow(
                _label_components_in_memory, "node long, label long"
            )
        )

    min_hash_node = when(
        xxhash64(lit(level), "a") < xxhash64(lit(level), "b"), col("a")
    ).otherwise(col("b"))
    parents_df = materialize(
        edges.select(
            explode(array("a", "b")).alias("node"), min_hash_node.alias("parent")
        )
        .groupBy("node")
        .agg(min_by("parent", xxhash64(lit(level), "parent")).alias("parent"))
    )
    contracted_df = (
        edges.join(parents_df.toDF("a", "parent_a"), "a")
        .join(parents_df.toDF("b", "parent_b"), "b")
        .select(col("parent_a").alias("a"), col("parent_b").alias("b"))
    )
    parent_labels_df = connected_components(contracted_df, task_edges, level + 1).toDF(
        "parent", "label"
    )
    labelled_df = parents_df.join(parent_labels_df, "parent", "left")
    return materialize(
        labelled_df.select("node", coalesce("label", "parent").alias("label"))
    )


def min_value_per_component(
    edges: DataFrame, values: DataFrame, task_edges: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Return each connected `node` with the minimum `value` in its component, including its own, as `smallest`."""
    members_df = materialize(
        values.join(broadcast_if_small(connected_components(edges, task_edges)), "node")
    )
    min_values_df = members_df.groupBy("label").agg(F.min("value").alias("smallest"))
    return members_df.join(broadcast_if_small(min_values_df), "label").select(
        "node", "smallest"
    )
