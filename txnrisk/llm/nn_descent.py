"""Approximate nearest-neighbour graph construction with NN-descent (Dong, Charikar and Li, 2011).

A few balanced random-projection trees seed each vector with a short neighbour list, at a cost linear in the number of
vectors regardless of their distribution. Each round then self-joins the graph: a node's forward and reverse neighbours
are grouped into one small block and compared, since a neighbour's neighbour is likely a neighbour. A list's capacity
doubles when it fills with links (pairs at or above the similarity threshold). When a round finds no new links, the
graph is yielded to the caller, who can request another seeding to improve recall.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    greatest,
    inline,
    lit,
    log2,
    percentile_approx,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from txnrisk.llm.frames import broadcast_if_small, make_batch_udf
from txnrisk.llm.vector_blocks import LocalJoin, random_projections
from txnrisk.runtime import materialize, materialize_with_stats, shuffle_partitions

# An isolated pair cannot be found through shared neighbours. Each seeding therefore uses enough trees, up to
# `MAX_TREES`, that a pair at the threshold shares no leaf with at most this probability, assuming uniform vectors.
SEEDING_MISS_RATE = 0.02
MAX_TREES = 6
# A subtree with this many vectors fits in one task, which splits it further locally.
TASK_VECTORS = 4_096
# Misses are independent across seedings, so a search still below its target recall after this many will not reach it.
HOPELESS_SEEDINGS = 8
NO_SIMILARITY_FLOOR = -2.0


@dataclass(frozen=True)
class NNDescentSettings:
    """The cosine similarity `threshold` for a link, and limits on the search effort.

    Neighbour lists start with `neighbours` entries and can grow to `max_neighbours`. At most two blocks of about
    `block_size` vectors are compared at once. Each seeding is followed by up to `max_rounds` rounds. Seeding repeats
    until mean recall reaches `min_recall` on two samples of `audit_size` nodes: one with full lists and one without.
    The search fails if it cannot reach that recall, unless `max_seedings` is set, in which case it warns and returns
    the links found by that many seedings.
    """

    threshold: float = 0.95
    neighbours: int = 6
    max_neighbours: int = 48
    block_size: int = 512
    max_rounds: int = 8
    max_seedings: int | None = None
    audit_size: int = 2_000
    min_recall: float = 0.97


@dataclass(frozen=True)
class NeighbourGraph:
    """The links in each node's neighbour list, and edges (`a`, `b`) preserving the connectivity of all links found.

    A list with `max_neighbours` links may be truncated. Every other list holds all the links found for its node.
    """

    links: DataFrame
    connections: DataFrame


def _run_local_join(
    members_df: DataFrame, settings: NNDescentSettings, is_seeding: bool
) -> DataFrame:
    leaf_size = settings.block_size if is_seeding else None
    local_join = LocalJoin(
        settings.threshold, settings.neighbours, settings.max_neighbours, leaf_size
    )
    return materialize(
        members_df.select("group", "node", "vector", "floor")
        .repartition(shuffle_partitions(members_df.sparkSession), "group")
        .sortWithinPartitions("group", "node")
        .mapInArrow(local_join, "node long, other long, cosine double")
    )


def _seed_groups(
    nodes: DataFrame, n_nodes: int, seed: int, settings: NNDescentSettings
) -> DataFrame:
    """Build the top levels of each tree, splitting groups at a random projection's median until each fits in a task.

    Median splits keep groups balanced even when all vectors point in a similar direction. Only the projections are
    shuffled while splitting; the vectors are joined back at the end.
    """
    spark = nodes.sparkSession

    def depth_for_leaf_size(size: int) -> int:
        return (max(n_nodes - 1, 0) // size).bit_length()

    collision_prob = (
        1 - math.acos(settings.threshold) / math.pi
    ) ** depth_for_leaf_size(settings.block_size)
    n_trees = (
        min(
            math.ceil(math.log(SEEDING_MISS_RATE) / math.log1p(-collision_prob)),
            MAX_TREES,
        )
        if collision_prob < 1
        else 1
    )
    n_levels = depth_for_leaf_size(max(TASK_VECTORS, settings.block_size))
    tree_ids = explode(sequence(lit(0), lit(n_trees - 1))).alias("tree")
    root_group = xxhash64(lit(seed), "tree", "length")
    if not n_levels:
        members_df = nodes.select(
            "node", "vector", F.size("vector").alias("length"), tree_ids
        )
        return members_df.withColumns(
            {"group": root_group, "floor": lit(NO_SIMILARITY_FLOOR)}
        )

    project_udf = make_batch_udf(
        spark, partial(random_projections, seed, n_trees * n_levels), "array<double>"
    )
    projected_df = nodes.select(
        "node",
        F.size("vector").alias("length"),
        project_udf("vector", "node").alias("along"),
    )
    tree_projections = F.slice("along", col("tree") * n_levels + 1, n_levels)
    groups_df = projected_df.select("*", tree_ids).select(
        "node", root_group.alias("group"), tree_projections.alias("along")
    )
    for level in range(n_levels):
        groups_df = materialize(groups_df)
        projection = col("along")[0]
        medians_df = broadcast_if_small(
            groups_df.groupBy("group").agg(
                percentile_approx(projection, 0.5, 200).alias("median")
            )
        )
        child_group = xxhash64("group", projection > col("median"))
        remaining = F.slice("along", 2, n_levels - level)
        groups_df = groups_df.join(medians_df, "group").select(
            "node", child_group.alias("group"), remaining.alias("along")
        )
    assigned_df = (
        groups_df.groupBy("node")
        .agg(collect_list("group").alias("groups"))
        .join(nodes, "node")
    )
    return assigned_df.select(
        "node",
        "vector",
        explode("groups").alias("group"),
        lit(NO_SIMILARITY_FLOOR).alias("floor"),
    )


def _build_neighbourhoods(
    nodes: DataFrame,
    neighbours_df: DataFrame,
    iteration: int,
    settings: NNDescentSettings,
) -> DataFrame:
    """Assign each node to its own group and its neighbours' groups, with the similarity `floor` a candidate must beat.

    The reverse neighbours of hub nodes are resampled each round, which bounds the size of every group.
    """
    sample_window = Window.partitionBy("other").orderBy(
        xxhash64("node", "other", lit(iteration))
    )
    edges_df = neighbours_df.withColumn("draw", row_number().over(sample_window)).where(
        col("draw") <= settings.max_neighbours
    )
    symmetric_edges = array(
        struct("node", col("other").alias("pivot"), "floor"),
        struct(
            col("other").alias("node"),
            col("node").alias("pivot"),
            lit(NO_SIMILARITY_FLOOR).alias("floor"),
        ),
    )
    return (
        edges_df.select(inline(symmetric_edges))
        .groupBy("node")
        .agg(collect_set("pivot").alias("pivots"), F.max("floor").alias("floor"))
        .join(nodes.select("node", "vector"), "node")
        .withColumn("group", explode(array_append("pivots", col("node"))))
    )


def _select_top_neighbours(
    candidates_df: DataFrame, settings: NNDescentSettings
) -> tuple[DataFrame, int]:
    """Return each node's nearest candidates, and the total number of links among them.

    A node's list capacity doubles until it exceeds the node's link count, up to `max_neighbours`.
    """
    node_window = Window.partitionBy("node")
    is_link = col("cosine") >= settings.threshold
    n_doublings = ceil(
        log2((count_if(is_link).over(node_window) + 1) / settings.neighbours)
    )
    is_full = count("*").over(node_window) >= settings.neighbours
    neighbours_df, stats = materialize_with_stats(
        candidates_df.where(col("cosine").isNotNull())
        .groupBy("node", "other")
        .agg(F.max("cosine").alias("cosine"))
        .withColumn(
            "rank", row_number().over(node_window.orderBy(desc("cosine"), "other"))
        )
        .where(col("rank") <= settings.max_neighbours)
        .withColumn(
            "capacity", settings.neighbours * F.pow(2, greatest(n_doublings, lit(0)))
        )
        .where("rank <= capacity")
        .withColumn(
            "floor",
            when(is_full, F.min("cosine").over(node_window)).otherwise(
                NO_SIMILARITY_FLOOR
            ),
        )
        .select("node", "other", "cosine", "floor"),
        count_if(is_link).alias("n_links"),
    )
    return neighbours_df, stats.n_links


def iter_neighbour_graphs(
    nodes: DataFrame, n_nodes: int, settings: NNDescentSettings = NNDescentSettings()
) -> Iterator[NeighbourGraph]:
    """Find the links among `n_nodes` materialized rows, each with a unique `node` and a finite, non-zero `vector`.

    Yields the graph after each seeding and its refinement rounds. Each graph builds on the previous one.
    """
    neighbours_df = None
    n_links = 0
    local_join_dfs = []
    for seed in range(settings.max_seedings or HOPELESS_SEEDINGS):
        members_df = _seed_groups(nodes, n_nodes, seed, settings)
        for round_no in range(settings.max_rounds + 1):
            local_join_dfs.append(
                _run_local_join(members_df, settings, is_seeding=not round_no)
            )
            candidates_df = (
                local_join_dfs[-1]
                if neighbours_df is None
                else local_join_dfs[-1].union(neighbours_df.drop("floor"))
            )
            prev_n_links, (neighbours_df, n_links) = n_links, _select_top_neighbours(
                candidates_df, settings
            )
            if round_no and n_links == prev_n_links:
                break
            members_df = _build_neighbourhoods(
                nodes, neighbours_df, len(local_join_dfs), settings
            )
        links_df = neighbours_df.where(col("cosine") >= settings.threshold).drop(
            "floor"
        )
        edges_df = reduce(DataFrame.union, local_join_dfs).where(
            col("cosine").isNull() | (col("cosine") >= settings.threshold)
        )
        yield NeighbourGraph(
            links_df, edges_df.select(col("node").alias("a"), col("other").alias("b"))
        )
