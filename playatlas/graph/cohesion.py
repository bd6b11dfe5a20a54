"""Per-node cohesion metrics: triangle counts and k-core numbers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    col,
    collect_list,
    concat,
    desc,
    explode,
    greatest,
    least,
    posexplode,
    size,
    struct,
    when,
)

from playatlas.graph.network import Graph, iterate, own
from playatlas.operators.joins import lookup_join_by_load
from playatlas.sources.scratch import materialize

# Target number of adjacency list entries per task. Each list adds a fixed overhead, since short lists have a cost too.
NEIGHBORS_PER_TASK = 10_000_000
LIST_OVERHEAD = 10


def triangle_counts(graph: Graph) -> DataFrame:
    """Return the graph's nodes with the number of ``triangles`` each belongs to.

    Edges are oriented from the lower-degree to the higher-degree endpoint. With m edges, this bounds the
    out-degree by sqrt(2m), and each triangle is found exactly once by intersecting two adjacency lists.
    """
    degrees = graph.nodes.select("node", "degree")
    ends = [
        struct(col(f"{end}_degree").alias("degree"), col(end).alias("node"))
        for end in ("source", "target")
    ]
    adjacency = materialize(
        graph.links.join(degrees.toDF("source", "source_degree"), "source")
        .join(degrees.toDF("target", "target_degree"), "target")
        .groupBy(least(*ends)["node"].alias("low"))
        .agg(collect_list(greatest(*ends)["node"]).alias("above_low"))
    )
    # Each list is shuffled once per entry. The copies compress so well that shuffle size underestimates the work.
    exploded = adjacency.withColumn("middle", explode("above_low"))
    load = size("above_low") + LIST_OVERHEAD
    joined = lookup_join_by_load(
        exploded,
        adjacency.toDF("middle", "above_middle"),
        "middle",
        load,
        NEIGHBORS_PER_TASK,
    )
    triangles = joined.select(
        "low", "middle", array_intersect("above_low", "above_middle").alias("tops")
    )
    vertices = triangles.select(
        size("tops").alias("n_tops"),
        posexplode(concat(array("low", "middle"), "tops")).alias("corner", "node"),
    )
    # An edge's two endpoints belong to every triangle on that edge; each common neighbor belongs to one.
    n_triangles = when(col("corner") < 2, col("n_tops")).otherwise(1)
    counts = vertices.groupBy("node").agg(F.sum(n_triangles).alias("triangles"))
    return graph.nodes.join(counts, "node", "left").fillna({"triangles": 0})


def core_numbers(graph: Graph) -> DataFrame:
    """Return each ``node`` with its ``degree`` and ``core`` number.

    Each node's estimate starts at its degree and is lowered to the largest h such that h neighbors have an
    estimate of at least h. This converges to the core number (Montresor et al., 2013). Neighbors are
    pre-aggregated by estimate, which keeps window partitions small even for high-degree nodes.
    """
    core_desc_window = Window.partitionBy("node").orderBy(desc("core"))

    def update_estimates(state: DataFrame) -> DataFrame:
        return (
            graph.send(state.select("node", "core"))
            .groupBy("node", "core")
            .agg(F.sum("hop").alias("n_neighbors"), own("core").alias("before"))
            .withColumn(
                "supported", least("core", F.sum("n_neighbors").over(core_desc_window))
            )
            .groupBy("node")
            .agg(
                F.sum("n_neighbors").alias("degree"),
                F.max("supported").alias("core"),
                F.max("before").alias("before"),
            )
        )

    initial_state = graph.nodes.select("node", col("degree").alias("core"))
    return iterate(initial_state, update_estimates, col("core") != col("before")).drop(
        "before"
    )
