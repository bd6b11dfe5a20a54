"""Node and edge lists for the games map, using the column names that graph viewers expect."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from playatlas.functions.scales import node_size
from playatlas.functions.similarity import get_measure
from playatlas.operators.audience import LINK_THRESHOLD, find_similar_app_pairs

# Export only older apps (IDs below this limit) to keep the graph small enough for a desktop viewer.
MAP_ID_LIMIT = 500_000


def graph_nodes(apps: DataFrame, max_id: int = MAP_ID_LIMIT) -> DataFrame:
    """``(id, label, size)`` of every app below the id limit, whether or not it has an edge."""
    nodes = apps.filter(col("appid") < max_id).select(
        "appid", "name", node_size(col("reviews.total_reviews"))
    )
    return nodes.toDF("id", "label", "size")


def graph_edges(
    pairs: DataFrame,
    metric: str = "jaccard",
    threshold: float = LINK_THRESHOLD,
    max_id: int = MAP_ID_LIMIT,
) -> DataFrame:
    """``(source, target, weight)`` of the pairs below the id limit whose similarity exceeds ``threshold``."""
    weight = get_measure(metric)(
        col("shared_reviewers"), col("reviews1"), col("reviews2")
    )
    is_edge = (col("appid1") < max_id) & (col("appid2") < max_id) & (weight > threshold)
    return (
        pairs.filter(is_edge)
        .select("appid1", "appid2", weight)
        .toDF("source", "target", "weight")
    )


def edges_from_reviews(
    reviews: DataFrame,
    metric: str = "jaccard",
    threshold: float = LINK_THRESHOLD,
    max_id: int = MAP_ID_LIMIT,
) -> DataFrame:
    """Compute ``graph_edges`` from reviews. Scores are pairwise, so the ID filter is pushed down to the scan."""
    pairs = find_similar_app_pairs(
        reviews.filter(col("appid") < max_id), metric, threshold
    )
    return graph_edges(pairs, metric, threshold, max_id)
