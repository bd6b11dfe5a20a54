"""Spark SQL views over the catalog and the games map."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    call_function,
    col,
    collect_list,
    count,
    explode,
)

from playatlas.concurrency import run_concurrently
from playatlas.operators.catalog import apps_view, match_filters
from playatlas.operators.games_map import graph_edges, graph_nodes
from playatlas.operators.joins import lookup_join
from playatlas.operators.views import (
    APPS_VIEW,
    DEFINITIONS,
    EDGES_VIEW,
    NODES_VIEW,
    SIMILARITY_VIEW,
    register_temp_view,
    register_views,
)
from playatlas.plans.audience.pair_table import PairTable, read_published_pairs
from playatlas.session import create_isolated_session
from playatlas.sources.csv_exports import export_graph
from playatlas.sources.datasets import read_table
from playatlas.sources.scratch import materialize, output_folder
from playatlas.sources.tables import Table
from playatlas.sources.warehouse import open_warehouse, store_definitions

NODE_OVERVIEW_SQL = f"""
WITH degrees AS (
    SELECT id, count(*) AS n_edges, max(weight) AS max_weight
    FROM (SELECT explode(array(source, target)) AS id, weight FROM {EDGES_VIEW})
    GROUP BY id
)
SELECT id, label, revenue_estimate, get(tagnames, 0).tagname AS first_tag,
    coalesce(n_edges, 0) AS n_edges, max_weight
FROM {NODES_VIEW}
JOIN {APPS_VIEW} ON appid = id
LEFT JOIN degrees USING (id)
"""


def register_all(spark: SparkSession, data_dir: str) -> None:
    """Register the tables in ``data_dir``, their views and the tag filter for use in ``spark.sql``."""
    apps, tags, reviews = (
        read_table(spark, data_dir, name) for name in ("apps", "store_tags", "reviews")
    )
    register_views(apps, tags, reviews, read_published_pairs(spark, data_dir))


def publish_apps_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the catalog, enriched with revenue estimates and tag names, as the temp view ``apps_view``."""
    apps = read_table(spark, data_dir, "apps")
    tags = read_table(spark, data_dir, "store_tags")
    return register_temp_view(apps_view(apps, tags), APPS_VIEW)


def query_map_views(
    spark: SparkSession, data_dir: str, statement: str = NODE_OVERVIEW_SQL
) -> DataFrame:
    """Run a SQL statement on the tables and views. The default returns each node's revenue, first tag and edge stats."""
    register_all(spark, data_dir)
    return spark.sql(statement)


def _publish_warehouse(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    def copy_table(name: str) -> DataFrame:
        return Table(spark, out_dir, name).replace(read_table(spark, data_dir, name))

    apps, *_ = run_concurrently(
        spark,
        *(partial(copy_table, name) for name in ("apps", "store_tags", "reviews")),
    )
    pair_table = PairTable(spark, out_dir)
    pair_table.rebuild(Table(spark, out_dir, "reviews").paths())
    export_graph(graph_nodes(apps), graph_edges(pair_table.read()), out_dir)
    store_definitions(spark, out_dir, DEFINITIONS)


def _segment_sizes(warehouse: SparkSession, filters: DataFrame) -> DataFrame:
    """Compute metrics per segment. Filter ids are collected per app to avoid joining the pairs once per filter."""
    catalog = warehouse.table(APPS_VIEW).select("appid", "tagids", "revenue_estimate")
    matches = match_filters(catalog, filters, partial(call_function, "tags_filter"))
    matches = materialize(matches.select("filter_id", "appid", "revenue_estimate"))
    filters_by_app = matches.groupBy("appid").agg(collect_list("filter_id"))

    def count_segment_pairs(pairs: DataFrame, count_col: str) -> DataFrame:
        for side, join_key in enumerate(pairs.columns):
            pairs = lookup_join(
                pairs, filters_by_app.toDF(join_key, f"filters{side}"), join_key
            )
        shared_filters = pairs.select(
            explode(array_intersect("filters0", "filters1")).alias("filter_id")
        )
        return shared_filters.groupBy("filter_id").agg(count("*").alias(count_col))

    apps_by_filter = matches.join(
        warehouse.table(NODES_VIEW), col("appid") == col("id"), "left"
    ).groupBy("filter_id")
    total_revenue = F.sum("revenue_estimate").alias("total_revenue")
    metric_dfs = [
        apps_by_filter.agg(
            count("*").alias("n_apps"), count("id").alias("n_nodes"), total_revenue
        ),
        count_segment_pairs(
            warehouse.table(SIMILARITY_VIEW).select("appid1", "appid2"), "n_pairs"
        ),
        count_segment_pairs(
            warehouse.table(EDGES_VIEW).select("source", "target"), "n_edges"
        ),
    ]
    sizes = reduce(
        lambda acc, df: acc.join(df, "filter_id", "left"),
        metric_dfs,
        filters.select("filter_id"),
    )
    return sizes.fillna(0, ["n_apps", "n_nodes", "n_pairs", "n_edges"])


def publish_review_warehouse(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the tables, views, tag filter and map export, and return metrics for every saved segment.

    Any later process can call ``open_warehouse`` on the output folder and query it by name; the result is computed
    that way in a new session. For each saved tag filter it reports the matching app and map node counts, the apps'
    revenue, and the number of pairs and map edges among them. Republishing overwrites everything.
    """
    out_dir = output_folder(spark, out_dir)
    _publish_warehouse(spark, data_dir, out_dir)
    warehouse = create_isolated_session(spark)
    open_warehouse(warehouse, out_dir)
    return _segment_sizes(warehouse, read_table(warehouse, data_dir, "tag_filters"))
