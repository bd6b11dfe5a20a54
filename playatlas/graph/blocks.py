"""Partition a graph into blocks of bounded size, keeping most edges within a block."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, floor, lit, mode

from playatlas.graph.network import STEPS_PER_CHECKPOINT, Graph
from playatlas.operators.joins import lookup_join, estimate_task_count
from playatlas.operators.ranking import with_running_total
from playatlas.sources.scratch import materialize

ARCS_PER_BLOCK = 100_000


class BlockPartitioning:
    """A graph partitioning that renumbers nodes so that each cluster and each ``block`` of clusters is contiguous.

    ``nodes`` maps each original ``id`` to its new ``node`` number. ``arcs`` contains the renumbered arcs, each with
    its source ``block`` and destination ``next_block``.
    """

    def __init__(self, graph: Graph, arcs_per_block: int = ARCS_PER_BLOCK):
        self.count = estimate_task_count(graph.links, graph.n_arcs, arcs_per_block)
        if self.count == 1:
            self.nodes = graph.nodes.select(
                col("node").alias("id"), "node", lit(0).alias("block")
            )
            self.arcs = graph.arcs.drop("weight").withColumns(
                {"block": lit(0), "next_block": lit(0)}
            )
            return
        labels = graph.nodes.withColumn("label", col("node"))
        for _ in range(STEPS_PER_CHECKPOINT):
            votes = graph.send(labels.select("node", "label")).groupBy("node")
            labels = votes.agg(
                mode("label", deterministic=True).alias("label"),
                count("*").alias("n_arcs"),
            )
        labels = materialize(labels.withColumnRenamed("node", "id"))
        block = floor((col("node") - 1) / math.ceil(graph.n_arcs / self.count)).cast(
            "int"
        )
        renumbered_nodes = with_running_total(
            labels, ["label", "id"], col("n_arcs"), "node"
        )
        self.nodes = materialize(
            renumbered_nodes.select("id", "node", block.alias("block"))
        )
        arcs = lookup_join(
            graph.arcs.select("node", "neighbor", "hop").toDF("id", "next_id", "hop"),
            self.nodes,
            "id",
        )
        arcs = lookup_join(
            arcs, self.nodes.toDF("next_id", "neighbor", "next_block"), "next_id"
        )
        self.arcs = materialize(arcs.drop("id", "next_id"))

    def deal(self, df: DataFrame) -> DataFrame:
        """Repartition to one partition per ``block``, so joins and aggregations keyed on it need no further shuffle."""
        return df.repartitionById(self.count, "block")
