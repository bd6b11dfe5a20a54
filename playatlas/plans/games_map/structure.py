"""Graph analytics on the full games map, without the export's id limit.

Two apps are linked when the Jaccard similarity of their audiences exceeds ``threshold``, and that similarity
is the edge weight.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, desc, lit, try_divide, zeroifnull

from playatlas.functions.scales import node_size
from playatlas.graph.centrality import (
    BETWEENNESS_ERROR,
    betweenness,
    harmonic_closeness,
    pagerank,
)
from playatlas.graph.cohesion import core_numbers, triangle_counts
from playatlas.graph.communities import detect_communities
from playatlas.graph.components import connected_components, maximum_spanning_forest
from playatlas.graph.layout import grid_layout
from playatlas.graph.network import Graph
from playatlas.graph.paths import shortest_paths
from playatlas.operators.audience import LINK_THRESHOLD, PAIR_KEY
from playatlas.operators.ranking import top_per_group
from playatlas.plans.audience.pair_table import read_links
from playatlas.sources.datasets import read_table


def _graph(spark: SparkSession, data_dir: str, threshold: float) -> Graph:
    links = read_links(spark, data_dir, threshold)
    return Graph(links.select(*PAIR_KEY, "jaccard").toDF("source", "target", "weight"))


def map_components(
    spark: SparkSession, data_dir: str, threshold: float = LINK_THRESHOLD
) -> DataFrame:
    """Group reviewed apps into connected components, each labeled by its smallest id. Isolated apps are singletons."""
    components = connected_components(
        _graph(spark, data_dir, threshold).links
    ).withColumnRenamed("node", "appid")
    reviewed_apps = read_table(spark, data_dir, "reviews").select("appid").distinct()
    return reviewed_apps.join(components, "appid", "left").select(
        "appid",
        coalesce("component", "appid").alias("component"),
        coalesce("size", lit(1)).alias("component_size"),
    )


def map_backbone(
    spark: SparkSession, data_dir: str, threshold: float = LINK_THRESHOLD
) -> DataFrame:
    """Return the maximum spanning forest: the strongest links that keep each component connected."""
    return maximum_spanning_forest(_graph(spark, data_dir, threshold))


def map_triangles(
    spark: SparkSession, data_dir: str, threshold: float = LINK_THRESHOLD
) -> DataFrame:
    """Compute each linked app's triangle count and local clustering coefficient."""
    clustering = try_divide(2 * col("triangles"), col("degree") * (col("degree") - 1))
    counts = triangle_counts(_graph(spark, data_dir, threshold)).withColumnRenamed(
        "node", "appid"
    )
    return counts.withColumn("clustering", zeroifnull(clustering))


def map_core_numbers(
    spark: SparkSession, data_dir: str, threshold: float = LINK_THRESHOLD
) -> DataFrame:
    """Compute each linked app's core number: the largest k for which it belongs to a k-core."""
    cores = core_numbers(_graph(spark, data_dir, threshold))
    return cores.select(col("node").alias("appid"), "degree", col("core").cast("int"))


def map_communities(
    spark: SparkSession, data_dir: str, threshold: float = LINK_THRESHOLD
) -> DataFrame:
    """Group the linked apps into communities, for coloring the map."""
    return detect_communities(_graph(spark, data_dir, threshold)).toDF(
        "appid", "community", "community_size"
    )


def map_pagerank(
    spark: SparkSession, data_dir: str, threshold: float = LINK_THRESHOLD
) -> DataFrame:
    """Score the linked apps by their weighted PageRank."""
    return pagerank(_graph(spark, data_dir, threshold)).withColumnRenamed(
        "node", "appid"
    )


def map_hops_from_hub(
    spark: SparkSession, data_dir: str, threshold: float = LINK_THRESHOLD
) -> DataFrame:
    """Find the shortest path from the highest-degree app to every reachable app."""
    graph = _graph(spark, data_dir, threshold)
    hub = (
        graph.nodes.orderBy(desc("degree"), "node")
        .limit(1)
        .select(col("node").alias("origin"))
    )
    return (
        shortest_paths(graph, hub)
        .rows()
        .select("node", "hops", "via")
        .toDF("appid", "hops", "via_appid")
    )


def approx_map_closeness(
    spark: SparkSession, data_dir: str, threshold: float = LINK_THRESHOLD
) -> DataFrame:
    """Estimate each linked app's harmonic closeness centrality."""
    return harmonic_closeness(_graph(spark, data_dir, threshold)).withColumnRenamed(
        "node", "appid"
    )


def approx_bridge_apps(
    spark: SparkSession,
    data_dir: str,
    k: int = 20,
    threshold: float = LINK_THRESHOLD,
    error: float = BETWEENNESS_ERROR,
) -> DataFrame:
    """Find the top ``k`` apps that bridge different audiences, ranked by estimated betweenness centrality.

    Source nodes are added until the standard errors show that these apps have 80% of the betweenness of the true
    top ``k``. Halving ``error`` quadruples the initial sample size.
    """
    scores = betweenness(
        _graph(spark, data_dir, threshold), error, k
    ).withColumnRenamed("node", "appid")
    return top_per_group(scores, [], [desc("betweenness"), "appid"], k).select(
        "rank", "appid", "betweenness"
    )


def map_layout(
    spark: SparkSession,
    data_dir: str,
    threshold: float = LINK_THRESHOLD,
    passes: int = 2,
) -> DataFrame:
    """Assign unique 2D coordinates to every cataloged or linked app, placing apps with shared audiences close together.

    Each connected component fills a square, with the largest first and isolated apps last. ``label`` and
    ``size`` match the node export.
    """
    nodes = read_table(spark, data_dir, "apps").select(
        "appid", "name", node_size(col("reviews.total_reviews"))
    )
    nodes = nodes.toDF("node", "label", "size")
    positions = grid_layout(_graph(spark, data_dir, threshold), nodes, passes=passes)
    labeled = positions.join(nodes, "node", "left").withColumnRenamed("node", "appid")
    return labeled.select("appid", "x", "y", "component", "label", "size")
