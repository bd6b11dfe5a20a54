"""Export the games map to files for a graph viewer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from playatlas.functions.scales import node_size, remap
from playatlas.operators.audience import LINK_THRESHOLD
from playatlas.operators.distributions import value_bounds
from playatlas.operators.games_map import MAP_ID_LIMIT, edges_from_reviews, graph_nodes
from playatlas.sources.csv_exports import export_edges, export_nodes
from playatlas.sources.datasets import read_table
from playatlas.sources.scratch import output_folder

# The overlap coefficient tends to be higher than Jaccard similarity, so it has a separate threshold.
OVERLAP_THRESHOLD = 0.2


def export_map_nodes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_id: int = MAP_ID_LIMIT,
) -> DataFrame:
    """Write the map's nodes, sized by review count, to the ``map_nodes`` CSV export and read them back."""
    return export_nodes(
        graph_nodes(read_table(spark, data_dir, "apps"), max_id),
        output_folder(spark, out_dir),
    )


def export_map_edges(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    metric: str = "jaccard",
    threshold: float = LINK_THRESHOLD,
    max_id: int = MAP_ID_LIMIT,
) -> DataFrame:
    """Write app pairs with high audience similarity to the ``map_edges`` CSV export and read them back."""
    edges = edges_from_reviews(
        read_table(spark, data_dir, "reviews"), metric, threshold, max_id
    )
    return export_edges(edges, output_folder(spark, out_dir))


def overlap_map_edges(
    spark: SparkSession,
    data_dir: str,
    threshold: float = OVERLAP_THRESHOLD,
    max_id: int = MAP_ID_LIMIT,
) -> DataFrame:
    """Build edges using the overlap coefficient, which links small apps to large ones that contain their audience."""
    return edges_from_reviews(
        read_table(spark, data_dir, "reviews"), "overlap", threshold, max_id
    )


def rescale_node_sizes(
    spark: SparkSession, data_dir: str, smallest: float = 1.0, largest: float = 100.0
) -> DataFrame:
    """Min-max scale the node sizes of all apps to the given display range."""
    sizes = read_table(spark, data_dir, "apps").select(
        "appid", node_size(col("reviews.total_reviews")).alias("size")
    )
    bounds = value_bounds(sizes, "size").select(struct("lo", "hi")).scalar()
    return sizes.withColumn(
        "display_size",
        remap(col("size"), (bounds["lo"], bounds["hi"]), (smallest, largest)),
    )
