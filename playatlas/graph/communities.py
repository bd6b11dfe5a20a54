"""Community detection with a parallel Louvain method that alternates node moves and community merges."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    max_by,
    struct,
    when,
)

from playatlas.graph.components import connected_components
from playatlas.graph.network import Graph
from playatlas.operators.joins import lookup_join
from playatlas.operators.ranking import first_per_key
from playatlas.sources.scratch import materialize

# A gain or loss below this is floating-point noise.
GAIN_EPSILON = 1e-12


class Grouping:
    """An assignment of each ``node`` to a ``community``, with the aggregates used to compute and improve modularity."""

    def __init__(self, graph: Graph, labels: DataFrame):
        self._graph = graph
        self.labels = materialize(labels.select("node", "community", "strength"))
        # Edge weight from each node to each adjacent community. Self-loops include its own community, even at weight 0.
        self._ties = materialize(
            graph.send(self.labels.select("node", col("community").alias("other")))
            .groupBy("node", "other")
            .agg(F.sum("weight").alias("weight"))
            .join(self.labels, "node")
        )
        self._volumes = self.labels.groupBy("community").agg(
            F.sum("strength").alias("volume")
        )
        inner_weight = when(col("community") == col("other"), col("weight"))
        sums = self._ties.groupBy("community").agg(
            F.sum(inner_weight).alias("inner"), F.sum("weight").alias("volume")
        )
        inner_sum, sum_sq, self._total = sums.agg(
            F.sum("inner"), F.sum(F.pow("volume", 2)), F.sum("volume")
        ).first()
        self.modularity = (
            inner_sum / self._total - sum_sq / self._total**2 if self._total else 0.0
        )

    def _with_other_volume(self, df: DataFrame) -> DataFrame:
        return lookup_join(df, self._volumes.toDF("other", "other_volume"), "other")

    def after_moves(self, cautious: bool) -> "Grouping":
        """Return a new grouping with each node moved to the adjacent community with the highest modularity gain."""
        is_current = col("community") == col("other")
        volume_without_node = col("other_volume") - when(
            is_current, col("strength")
        ).otherwise(0)
        score = col("weight") - col("strength") * volume_without_node / self._total
        proposals = (
            self._with_other_volume(self._ties)
            .groupBy("node", "community")
            .agg(
                max_by("other", struct(score, "other")).alias("other"),
                (F.max(score) - F.max(when(is_current, score))).alias("gain"),
            )
        )
        moves = _select_improving_moves(proposals, cautious).select("node", "other")
        relabeled = self.labels.join(moves, "node", "left").withColumn(
            "community", coalesce("other", "community")
        )
        return Grouping(self._graph, relabeled)

    def after_mergers(self, cautious: bool) -> "Grouping":
        """Return a new grouping with each community merged with the neighbor that gives the highest modularity gain."""
        by_community_pair = self._ties.filter(col("community") != col("other")).groupBy(
            "community", "other"
        )
        weights = by_community_pair.agg(F.sum("weight").alias("weight"))
        with_volumes = self._with_other_volume(
            lookup_join(weights, self._volumes, "community")
        )
        gain = col("weight") - col("volume") * col("other_volume") / self._total
        scored = with_volumes.select(
            col("community").alias("node"), "community", "other", gain.alias("gain")
        )
        merges = _select_improving_moves(
            first_per_key(scored, "community", [desc("gain"), "other"]), cautious
        )
        merged = connected_components(
            merges.select("community", "other").toDF("source", "target")
        )
        relabeled = self.labels.join(
            merged.withColumnRenamed("node", "community"), "community", "left"
        )
        return Grouping(
            self._graph,
            relabeled.withColumn("community", coalesce("component", "community")),
        )

    def improved(
        self, update_fn: Callable[["Grouping", bool], "Grouping"]
    ) -> "Grouping":
        """Apply all proposed updates, falling back to non-conflicting ones if modularity would decrease."""
        candidate = update_fn(self, False)
        return (
            candidate
            if candidate.modularity >= self.modularity - GAIN_EPSILON
            else update_fn(self, True)
        )


def _select_improving_moves(proposals: DataFrame, cautious: bool) -> DataFrame:
    """Return proposals with positive gain. If ``cautious``, keep at most one per community so gains are additive."""
    improving = proposals.filter(col("gain") > GAIN_EPSILON)
    if not cautious:
        return improving
    exploded = improving.withColumn("touched", explode(array("community", "other")))
    best_per_community = first_per_key(exploded, "touched", [desc("gain"), "node"])
    return (
        best_per_community.groupBy("node", "community", "other")
        .count()
        .filter(col("count") == 2)
    )


def detect_communities(graph: Graph, min_gain: float = 0.02) -> DataFrame:
    """Return each ``node`` with its ``community`` (the smallest member ID) and that community's ``size``.

    Each node starts in the same community as its highest-weight neighbor. Node moves and community merges then
    alternate until a pass of both improves modularity by at most ``min_gain``. Modularity never decreases.
    """
    top_neighbors = first_per_key(
        graph.arcs.filter(col("hop") == 1), "node", [desc("weight"), "neighbor"]
    )
    initial_labels = connected_components(
        top_neighbors.select("node", "neighbor").toDF("source", "target")
    )
    grouping = Grouping(
        graph,
        initial_labels.withColumnRenamed("component", "community").join(
            graph.nodes, "node"
        ),
    )
    previous_modularity = float("-inf")
    while grouping.modularity - previous_modularity > min_gain:
        previous_modularity = grouping.modularity
        grouping = grouping.improved(Grouping.after_moves).improved(
            Grouping.after_mergers
        )
    stats = grouping.labels.groupBy("community").agg(
        F.min("node").alias("name"), count("*").alias("size")
    )
    return lookup_join(grouping.labels, stats, "community").select(
        "node", col("name").alias("community"), "size"
    )
