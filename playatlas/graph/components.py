"""Connected components and maximum spanning forest, both computed by graph contraction."""

import math
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode, min_by, struct

from playatlas.graph.local_forests import (
    EDGES_PER_CHUNK,
    local_roots,
    without_local_cycles,
)
from playatlas.graph.network import Graph
from playatlas.operators.joins import (
    bounded_lookup_join,
    repartition_for_grouping,
    aggregate_by_key,
)
from playatlas.sources.scratch import materialize


def _contract(links: DataFrame, chunk_size: int, depth: int = 0) -> DataFrame:
    """Map each ``node`` in the ``(left, right)`` edges to a ``root`` that represents its component.

    Each task computes the components of its own edges. When tasks assign a node different roots, those roots
    are connected in a smaller graph, which is contracted recursively. New random priorities at each level shrink
    the graph by a constant factor, regardless of its diameter.
    """
    find_roots = partial(local_roots, seed=depth, chunk_size=chunk_size)
    candidates = materialize(
        links.mapInArrow(find_roots, "node bigint, root bigint, priority bigint")
    )
    n_candidates = candidates.count()
    # A node has at most one candidate root per chunk, regardless of its degree.
    by_node = repartition_for_grouping(candidates, n_candidates, "node")
    parent = min_by("root", "priority")
    parents = materialize(by_node.groupBy("node").agg(parent.alias("parent")))
    root_pairs = by_node.select("root", parent.over(Window.partitionBy("node"))).toDF(
        "left", "right"
    )
    conflicts = root_pairs.filter(col("left") != col("right"))
    contracted = materialize(
        repartition_for_grouping(conflicts, n_candidates, "left", "right").distinct()
    )
    n_chunks = math.ceil(contracted.count() / chunk_size)
    if not n_chunks:
        return parents.toDF("node", "root")
    roots = _contract(contracted.coalesce(n_chunks), chunk_size, depth + 1).toDF(
        "parent", "root"
    )
    final_root = coalesce("root", "parent").alias("root")
    return materialize(
        bounded_lookup_join(parents, parents.count(), roots, "parent", "left").select(
            "node", final_root
        )
    )


def connected_components(
    links: DataFrame, chunk_size: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Return each ``node`` with its ``component`` (the smallest reachable node ID) and that component's ``size``."""
    roots = _contract(
        links.select("source", "target").toDF("left", "right"), chunk_size
    )
    stats = roots.groupBy("root").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    return materialize(
        bounded_lookup_join(roots, roots.count(), stats, "root").drop("root")
    )


def _max_weight_edge(link: Column) -> Column:
    return min_by(link, struct(-link["weight"], link["source"], link["target"]))


def _max_weight_outgoing_edges(links: DataFrame, n_edges: int) -> DataFrame:
    """Return the maximum-weight outgoing edge of each tree in ``left`` or ``right``, deduplicated."""
    ends = links.select(
        struct(*links.columns).alias("link"),
        explode(array("left", "right")).alias("tree"),
    )
    best_edges = aggregate_by_key(
        ends, 2 * n_edges, "tree", "link", _max_weight_edge
    ).select("link.*")
    return repartition_for_grouping(best_edges, n_edges, "source", "target").distinct()


def _contract_edges(links: DataFrame, n_edges: int, roots: DataFrame) -> DataFrame:
    """Replace the ``left`` and ``right`` endpoints with their roots and drop edges within a single tree."""
    for end in ("left", "right"):
        with_root = bounded_lookup_join(links, n_edges, roots.toDF(end, "root"), end)
        links = with_root.withColumn(end, col("root")).drop("root")
    return links.filter(col("left") != col("right"))


def maximum_spanning_forest(
    graph: Graph, chunk_size: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Return the edges of the maximum spanning forest, breaking weight ties by the smaller endpoint IDs.

    Two steps alternate: each task filters out edges that close a local cycle (Lattanzi et al., 2011), then each
    tree selects its maximum-weight outgoing edge, which at least halves the number of trees (Boruvka). The loop
    stops once the number of remaining edges equals the number the forest still needs.
    """
    n_needed = (
        connected_components(graph.links, chunk_size)
        .filter(col("node") != col("component"))
        .count()
    )
    forest = []
    edges = graph.links.withColumns({"left": col("source"), "right": col("target")})
    while True:
        pruned = edges.hint("rebalance").mapInArrow(
            partial(without_local_cycles, chunk_size=chunk_size), edges.schema
        )
        edges = materialize(pruned)
        n_edges = edges.count()
        if n_edges == n_needed:
            return reduce(DataFrame.unionByName, forest, edges).select(
                "source", "target", "weight"
            )
        selected = materialize(_max_weight_outgoing_edges(edges, n_edges))
        forest.append(selected)
        n_needed -= selected.count()
        edges = _contract_edges(
            edges, n_edges, _contract(selected.select("left", "right"), chunk_size)
        )
