"""Unweighted shortest paths from a set of origins, using breadth-first search (BFS)."""

import itertools
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    bitwise_not,
    col,
    collect_list,
    explode,
    expr,
    floor,
    lit,
    posexplode,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from playatlas.graph.network import STEPS_PER_CHECKPOINT, Graph, own
from playatlas.operators.joins import lookup_join
from playatlas.operators.ranking import top_per_group
from playatlas.sources.scratch import materialize

# Each search uses one bit of a bigint, excluding the sign bit.
SEARCHES_PER_WORD = 63


def sample_origins(components: DataFrame, n_per_component: int) -> DataFrame:
    """Return a deterministic uniform sample of each component's nodes as ``origin``, with their sample ``rank``."""
    sampled = top_per_group(
        components, ["component"], [xxhash64("node")], n_per_component
    )
    return materialize(sampled.withColumnRenamed("node", "origin"))


def _advance(graph: Graph, visited: DataFrame) -> DataFrame:
    """Expand the BFS frontier by one hop, preserving the results for nodes already visited."""
    is_new = F.min("hop") == 1
    return (
        graph.send(visited, senders=col("is_new"))
        .groupBy("origin", "node")
        .agg(
            F.min(col("hops") + col("hop")).alias("hops"),
            when(is_new, F.sum("n_paths")).otherwise(own("n_paths")).alias("n_paths"),
            when(is_new, F.min("sender")).otherwise(own("via")).alias("via"),
            is_new.alias("is_new"),
        )
    )


@dataclass(frozen=True)
class SearchResult:
    """BFS results for each ``origin`` and reachable ``node``.

    ``hops`` is the shortest-path distance, ``n_paths`` is the number of shortest paths, and ``via`` is the
    node's smallest predecessor on any of those paths.
    """

    depth: int
    snapshots: list[DataFrame]

    def rows(self) -> DataFrame:
        """Return the rows of all BFS levels."""
        return reduce(DataFrame.union, self.snapshots)

    def level(self, hops: int) -> DataFrame:
        """Return the rows at a distance of exactly ``hops``."""
        return self.snapshots[max(hops - 1, 0) // STEPS_PER_CHECKPOINT].filter(
            col("hops") == hops
        )


def shortest_paths(graph: Graph, origins: DataFrame) -> SearchResult:
    """Run BFS from all origins in parallel.

    Edges never skip a level, so retaining the last two levels after each checkpoint prevents revisiting nodes.
    """
    visited = origins.select("origin", col("origin").alias("node")).withColumns(
        {
            "hops": lit(0),
            "n_paths": lit(1.0),
            "via": lit(None).cast("bigint"),
            "is_new": lit(True),
        }
    )
    has_multiple_origins = len(origins.take(2)) == 2
    snapshots = []
    for start_depth in itertools.count(0, STEPS_PER_CHECKPOINT):
        if has_multiple_origins:
            visited = graph.by_origin(visited)
        for _ in range(STEPS_PER_CHECKPOINT):
            visited = _advance(graph, visited)
        visited = materialize(visited)
        new_levels = visited.filter(col("hops") > start_depth) if snapshots else visited
        snapshots.append(new_levels.drop("is_new"))
        depth = visited.agg(F.max("hops")).first()[0] or 0
        if depth < start_depth + STEPS_PER_CHECKPOINT:
            return SearchResult(depth, snapshots)
        visited = visited.filter(col("hops") >= depth - 1)


def _advance_bitset_frontier(graph: Graph, state: DataFrame) -> DataFrame:
    """Propagate each node's frontier bits (``new``) and record those not yet ``seen`` in the ``arrivals`` columns."""
    seen_bits = zeroifnull(own("seen"))
    new_bits = bit_or("new").bitwiseAND(bitwise_not(seen_bits))
    shifted = (
        own(f"arrivals{age}").alias(f"arrivals{age + 1}")
        for age in range(STEPS_PER_CHECKPOINT - 1)
    )
    return (
        graph.send(state.withColumn("new", col("arrivals0")), senders=col("new") != 0)
        .groupBy("node", "word")
        .agg(
            seen_bits.bitwiseOR(new_bits).alias("seen"),
            new_bits.alias("arrivals0"),
            *shifted,
        )
    )


def distances_from(
    graph: Graph, origins: DataFrame, components: DataFrame
) -> DataFrame:
    """Return the distance in ``hops`` from each ``origin`` of ``sample_origins`` to every ``node`` in its component.

    If the arcs aren't broadcast, every step requires a shuffle. In that case the searches are packed into a bitset,
    one bit per ``rank``, so that they share a single message per edge.
    """
    if graph.broadcasts_arcs:
        return shortest_paths(graph, origins).rows().select("origin", "node", "hops")
    word = floor(col("rank") / SEARCHES_PER_WORD)
    bit_index = col("rank") % SEARCHES_PER_WORD
    origins = origins.withColumns({"word": word, "place": bit_index}).withColumn(
        "bit", expr("shiftleft(1L, place)")
    )
    arrivals = [f"arrivals{age}" for age in range(STEPS_PER_CHECKPOINT)]
    state = origins.select(
        col("origin").alias("node"), "word", col("bit").alias("seen")
    )
    levels = [
        state.select("node", "word", lit(0).alias("hops"), col("seen").alias("bits"))
    ]
    state = state.withColumns(dict.fromkeys(arrivals, col("seen")))
    for depth in itertools.count(STEPS_PER_CHECKPOINT, STEPS_PER_CHECKPOINT):
        for _ in range(STEPS_PER_CHECKPOINT):
            state = _advance_bitset_frontier(graph, state)
        state = materialize(state)
        by_age = state.select(
            "node", "word", posexplode(array(*arrivals)).alias("age", "bits")
        ).filter("bits != 0")
        levels.append(by_age.select("node", "word", depth - col("age"), "bits"))
        if state.filter("arrivals0 != 0").isEmpty():
            break
    searches = origins.groupBy("component", "word").agg(
        collect_list(struct("origin", "bit")).alias("searches")
    )
    visited = lookup_join(
        reduce(DataFrame.union, levels).join(components, "node"),
        searches,
        ["component", "word"],
    )
    matching_searches = F.filter(
        "searches", lambda search: search["bit"].bitwiseAND(col("bits")) != 0
    )
    return materialize(
        visited.select(
            explode(matching_searches["origin"]).alias("origin"), "node", "hops"
        )
    )
