"""Cluster near-duplicate vectors and count their similarity edges using an NN-descent graph.

Identical vectors are deduplicated into one weighted node, so exact duplicates add no search cost. A node whose edges
overflow the maximum neighbour list size is *crowded*. Edges between the crowded nodes of a component are counted
exactly, without materializing pairs. Nodes within half the threshold angle of their centroid, the *core*, are all
adjacent by the triangle inequality, so only the rest are compared with every member, tile by tile.

A full neighbour list contains only nodes of its own cluster, so NN-descent never crosses between large clusters.
Components whose bounding balls (centroid and radius) allow an edge between their crowded nodes are therefore also
compared exactly, and merged if an edge is found.

The final counts are validated against brute force on a sample of nodes, and the search continues if recall is too low.
"""

import logging
import math
from functools import partial
from statistics import fmean

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    acos,
    aggregate,
    array,
    array_max,
    array_min,
    array_repeat,
    avg,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    exists,
    explode,
    first,
    forall,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    sha2,
    size,
    sort_array,
    sqrt,
    struct,
    to_json,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from txnrisk.llm.components import connected_components
from txnrisk.llm.frames import broadcast_if_small, join_lookup
from txnrisk.llm.nn_descent import (
    NNDescentSettings,
    NeighbourGraph,
    iter_neighbour_graphs,
)
from txnrisk.llm.vector_blocks import (
    count_tile_links,
    count_true_links,
    pair_close_balls,
)
from txnrisk.runtime import materialize, materialize_with_stats, shuffle_partitions

logger = logging.getLogger(__name__)

# In radians. The arc cosine amplifies the rounding error of a cosine near 1 to about 1e-8.
ROUNDING_MARGIN = 1e-6
TILE_COUNTS_SCHEMA = "node long, n_links long, other long"


def _is_valid_vector(vector: Column) -> Column:
    is_finite = forall(
        vector, lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    return is_finite & exists(vector, lambda value: value != 0)


def _dot(left_col: str, right_col: str) -> Column:
    return aggregate(
        zip_with(left_col, right_col, lambda a, b: a * b),
        lit(0.0),
        lambda acc, x: acc + x,
    )


def _angle_to_centroid() -> Column:
    cosine = _dot("scaled", "centre") / sqrt(
        _dot("scaled", "scaled") * _dot("centre", "centre")
    )
    return acos(greatest(least(cosine, lit(1.0)), lit(-1.0)))


def _with_scaled_vector(nodes: DataFrame) -> DataFrame:
    with_scale = nodes.withColumn(
        "scale", greatest(array_max("vector"), -array_min("vector"))
    )
    return with_scale.withColumn(
        "scaled", transform("vector", lambda value: value / col("scale"))
    )


def _compute_centroids(crowded_nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the nodes with their `angle` to their component's centroid, and the `centre` and `radius` per `label`."""
    scaled = _with_scaled_vector(crowded_nodes)
    # The bounds hold for any direction, so use an arbitrary one if the member vectors cancel out.
    has_direction = exists("centre", lambda value: F.abs(value) > ROUNDING_MARGIN)
    direction = when(has_direction, col("centre")).otherwise(
        array_repeat(lit(1.0), size("centre"))
    )
    centroids = broadcast_if_small(
        scaled.select("label", posexplode("scaled").alias("axis", "value"))
        .groupBy("label", "axis")
        .agg(avg("value").alias("value"))
        .groupBy("label")
        .agg(sort_array(collect_list(struct("axis", "value"))).value.alias("centre"))
        .withColumn("centre", direction),
        8 * size("centre"),
    )
    members = materialize(
        scaled.join(centroids, "label").select(
            "label", "node", "vector", "weight", _angle_to_centroid().alias("angle")
        )
    )
    return members, members.groupBy("label").agg(F.max("angle").alias("radius")).join(
        centroids, "label"
    )


def _assign_tiles(
    row_nodes: DataFrame,
    column_nodes: DataFrame,
    keys: list[str],
    *extra_cols: str | Column,
) -> DataFrame:
    """Partition nodes into an `n_row_blocks` by `n_column_blocks` grid, so pairs with equal `keys` share one tile."""

    def replicate_to_tiles(df: DataFrame, axis: str, other_axis: str) -> DataFrame:
        df = df.withColumn(axis, pmod(xxhash64("node"), col(f"n_{axis}_blocks")))
        df = df.withColumn(
            other_axis,
            explode(sequence(lit(0).cast("long"), col(f"n_{other_axis}_blocks") - 1)),
        )
        tile_id = xxhash64(*keys, "row", "column").alias("group")
        return df.select(
            tile_id, "node", "vector", *extra_cols, lit(axis == "row").alias("is_row")
        )

    has_tiles = "n_row_blocks > 0 AND n_column_blocks > 0"
    return (
        replicate_to_tiles(row_nodes.where(has_tiles), "row", "column")
        .union(replicate_to_tiles(column_nodes.where(has_tiles), "column", "row"))
        .repartition(shuffle_partitions(row_nodes.sparkSession), "group")
        .sortWithinPartitions("group")
    )


def _count_intra_component_edges(
    members: DataFrame, settings: NNDescentSettings
) -> DataFrame:
    """Return partial counts (`node`, `n_links`) of the edges between crowded nodes with the same `label`."""
    members = members.withColumn(
        "is_core", col("angle") <= math.acos(settings.threshold) / 2 - ROUNDING_MARGIN
    )
    sizes = members.groupBy("label").agg(
        F.sum(when(col("is_core"), col("weight"))).alias("core_weight"),
        ceil(count_if(~col("is_core")) / settings.block_size).alias("n_row_blocks"),
        ceil(count("*") / settings.block_size).alias("n_column_blocks"),
    )
    with_sizes = members.join(broadcast_if_small(sizes), "label")
    tiles = _assign_tiles(
        with_sizes.where("NOT is_core"),
        with_sizes,
        ["label"],
        "weight",
        col("is_core").alias("is_only_column"),
    )
    tile_counts = tiles.mapInArrow(
        partial(count_tile_links, settings.threshold), TILE_COUNTS_SCHEMA
    ).drop("other")
    return tile_counts.union(
        with_sizes.where("is_core").select("node", col("core_weight") - col("weight"))
    )


def _find_nearby_components(
    balls: DataFrame, max_angle: float, block_size: int
) -> DataFrame | None:
    """Pair each `label` with every other ball (`facing`, `centre`, `radius`) within `max_angle` of its own.

    Returns None if there are no such pairs.
    """
    balls, stats = materialize_with_stats(balls)
    if stats.n_rows < 2:
        return None
    n_blocks = lit(math.ceil(stats.n_rows / block_size))
    centroids = balls.select(
        col("label").alias("node"), col("centre").alias("vector"), "radius"
    ).withColumns(
        {
            "length": size("vector"),
            "n_row_blocks": n_blocks,
            "n_column_blocks": n_blocks,
        }
    )
    tiles = _assign_tiles(centroids, centroids, ["length"], "radius")
    pairs, stats = materialize_with_stats(
        tiles.mapInArrow(
            partial(pair_close_balls, max_angle), "label long, facing long"
        )
    )
    return (
        pairs.join(balls.withColumnRenamed("label", "facing"), "facing")
        if stats.n_rows
        else None
    )


def _count_inter_component_edges(
    members: DataFrame, balls: DataFrame, settings: NNDescentSettings
) -> DataFrame | None:
    """Return partial counts of the edges between crowded nodes with different labels, or None if there are none.

    Each count includes one `other` endpoint. For each pair of nearby components, only the nodes within the threshold
    angle of the other component's bounding ball are compared.
    """
    max_angle = math.acos(settings.threshold) + ROUNDING_MARGIN
    if (
        nearby := _find_nearby_components(balls, max_angle, settings.block_size)
    ) is None:
        return None
    boundary_nodes = materialize(
        _with_scaled_vector(members)
        .join(broadcast_if_small(nearby, 8 * size("centre")), "label")
        .where(_angle_to_centroid() <= col("radius") + max_angle)
        .withColumns(
            {"low": least("label", "facing"), "high": greatest("label", "facing")}
        )
        .select(
            "low",
            "high",
            "node",
            "vector",
            "weight",
            (col("label") < col("facing")).alias("is_low"),
        )
    )
    sizes = boundary_nodes.groupBy("low", "high").agg(
        ceil(count_if("is_low") / settings.block_size).alias("n_row_blocks"),
        ceil(count_if(~col("is_low")) / settings.block_size).alias("n_column_blocks"),
    )
    with_sizes = boundary_nodes.join(
        broadcast_if_small(sizes), ["low", "high"]
    ).withColumn("is_only_column", ~col("is_low"))
    tiles = _assign_tiles(
        with_sizes.where("is_low"),
        with_sizes.where("NOT is_low"),
        ["low", "high"],
        "weight",
        "is_only_column",
    )
    counts, stats = materialize_with_stats(
        tiles.mapInArrow(
            partial(count_tile_links, settings.threshold), TILE_COUNTS_SCHEMA
        )
    )
    return counts if stats.n_rows else None


def _with_edge_counts(
    nodes: DataFrame, graph: NeighbourGraph, settings: NNDescentSettings
) -> DataFrame:
    """Add `n_links` (edges to other nodes' vectors), `is_crowded` and a component `label` (null if isolated)."""
    components = connected_components(graph.connections)
    is_full = count("*").over(Window.partitionBy("node")) >= settings.max_neighbours
    edges, stats = materialize_with_stats(
        graph.links.withColumn("is_full", is_full), bool_or("is_full").alias("any_full")
    )
    crowded_flags = (
        edges.where("is_full")
        .select("node", col("is_full").alias("is_crowded"))
        .distinct()
    )
    symmetric_edges = array(
        struct("node", "other"),
        struct(col("other").alias("node"), col("node").alias("other")),
    )
    counts = (
        edges.where("NOT is_full")
        .select(inline(symmetric_edges))
        .distinct()
        .join(nodes.select(col("node").alias("other"), "weight"), "other")
        .select("node", col("weight").alias("n_links"))
    )
    if stats.any_full:
        crowded_nodes = materialize(
            nodes.join(crowded_flags, "node", "left_semi").join(components, "node")
        )
        members, balls = _compute_centroids(crowded_nodes)
        counts = counts.union(_count_intra_component_edges(members, settings))
        if (
            cross_edges := _count_inter_component_edges(members, balls, settings)
        ) is not None:
            counts = counts.union(cross_edges.drop("other"))
            components = connected_components(
                components.union(cross_edges.drop("n_links")).toDF("a", "b")
            )
    return materialize(
        nodes.join(components, "node", "left")
        .join(
            counts.groupBy("node").agg(F.sum("n_links").alias("n_links")),
            "node",
            "left",
        )
        .join(crowded_flags, "node", "left")
        .fillna({"n_links": 0, "is_crowded": False})
    )


def _estimate_recall(nodes: DataFrame, seed: int, settings: NNDescentSettings) -> float:
    """Return the mean per-node edge recall of sampled crowded or non-crowded nodes, whichever is lower.

    The sample is stratified and every node is weighted equally, so the many easy edges of a large cluster cannot mask
    missed edges elsewhere. Returns 1.0 if no sampled node has a true edge.
    """
    sample_order = xxhash64("node", lit(seed))
    population = nodes.select("node", "vector", "n_links", "is_crowded")
    crowded_sample, uncrowded_sample = (
        population.where(stratum).orderBy(sample_order).limit(settings.audit_size)
        for stratum in ("is_crowded", "NOT is_crowded")
    )
    queries = crowded_sample.union(uncrowded_sample).toArrow()
    if not len(queries):
        return 1.0
    true_counts = dict(
        nodes.select("node", "vector", "weight")
        .mapInArrow(
            partial(count_true_links, queries, settings.threshold),
            "node long, n_links long",
        )
        .groupBy("node")
        .agg(F.sum("n_links"))
        .collect()
    )
    recalls_by_stratum: dict[bool, list[float]] = {}
    for query in queries.drop_columns("vector").to_pylist():
        if n_true := true_counts.get(query["node"]):
            recalls_by_stratum.setdefault(query["is_crowded"], []).append(
                min(query["n_links"] / n_true, 1.0)
            )
    return min(map(fmean, recalls_by_stratum.values()), default=1.0)


def _search_neighbours(
    nodes: DataFrame, n_nodes: int, settings: NNDescentSettings
) -> tuple[DataFrame, float]:
    """Return the `_with_edge_counts` result and recall of the first graph that reaches `min_recall`."""
    for seed, graph in enumerate(iter_neighbour_graphs(nodes, n_nodes, settings)):
        nodes_with_counts = _with_edge_counts(nodes, graph, settings)
        recall = _estimate_recall(nodes_with_counts, seed, settings)
        if recall >= settings.min_recall:
            return nodes_with_counts, recall
    message = f"The audited recall is {recall:.3f} after {seed + 1} seedings, short of {settings.min_recall}"
    if settings.max_seedings is None:
        raise RuntimeError(message)
    logger.warning(message)
    return nodes_with_counts, recall


def cluster_near_duplicate_vectors(
    df: DataFrame,
    settings: NNDescentSettings = NNDescentSettings(),
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return each row's id, edge count `n_links`, `component_id` (the smallest reachable id) and `kept` flag.

    Two rows share an edge if their cosine similarity, in double precision, is at least the threshold. There are no
    false positives, and `audited_recall` is the mean edge recall of sampled crowded or non-crowded vectors, whichever
    is lower. See `NNDescentSettings` for when low recall raises an error. A vector that is null, empty, zero or has a
    null or non-finite element has no edges, and vectors of different lengths never match. Every row is counted, so
    duplicate rows share edges with each other. A null id never identifies a component, and its row is kept only if
    every id in its component is null. Other columns are ignored, and empty input produces empty output.
    """
    vector = col(vector_col)
    key = when(_is_valid_vector(vector), unhex(sha2(to_json(vector), 256)))
    keyed_df = materialize(
        df.select(col(id_col).alias("id"), key.alias("key"), vector.alias("vector"))
    )
    nodes, stats = materialize_with_stats(
        keyed_df.where(col("key").isNotNull())
        .groupBy("key")
        .agg(
            first("vector").alias("vector"),
            count("*").alias("weight"),
            F.min("id").alias("id"),
        )
        .sortWithinPartitions("key")
        .withColumn("node", monotonically_increasing_id())
    )
    nodes_with_counts, recall = _search_neighbours(nodes, stats.n_rows, settings)

    clustered = nodes_with_counts.where("label IS NOT NULL OR weight > 1").withColumn(
        "label", coalesce("label", "node")
    )
    component_ids = clustered.groupBy("label").agg(F.min("id").alias("component_id"))
    cluster_lookup = clustered.join(broadcast_if_small(component_ids), "label").select(
        "key", "component_id", (col("n_links") + col("weight") - 1).alias("n_links")
    )

    def build_cluster_columns(node: Column) -> dict[str, Column]:
        return {
            "n_links": coalesce(node.n_links, lit(0)),
            "component_id": coalesce(node.component_id, "id"),
        }

    return join_lookup(
        keyed_df.drop("vector"), col("key"), cluster_lookup, build_cluster_columns
    ).select(
        col("id").alias(id_col),
        "n_links",
        "component_id",
        col("id").eqNullSafe(col("component_id")).alias("kept"),
        lit(recall).alias("audited_recall"),
    )
