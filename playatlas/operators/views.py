"""Temporary views for querying the data with Spark SQL. Registering a view again replaces it."""

from pyspark.sql import DataFrame

from playatlas.functions.revenue import SALES_PER_REVIEW_ESTIMATE
from playatlas.functions.scales import NODE_SIZE_BASE
from playatlas.functions.tags import TAGS_FILTER_DDL, register_tags_filter
from playatlas.operators.audience import (
    LINK_THRESHOLD,
    shared_reviewers,
    with_similarity,
)
from playatlas.operators.catalog import apps_view
from playatlas.operators.games_map import (
    MAP_ID_LIMIT,
    edges_from_reviews,
    graph_edges,
    graph_nodes,
)

APPS_VIEW = "apps_view"
SIMILARITY_VIEW = "app_shared_reviewers_view"
NODES_VIEW = "games_map_nodes_gephi_view"
EDGES_VIEW = "games_map_edges_gephi_view"

# SQL equivalents of the views created by ``register_views``, which can be stored alongside the tables.
VIEW_QUERIES = {
    APPS_VIEW: f"""
WITH named AS (
    SELECT appid, sort_array(collect_list(struct(place, struct(tagname, tag.weight) AS entry))).entry AS tagnames
    FROM (SELECT appid, posexplode(tagids) AS (place, tag) FROM apps) JOIN tags ON tags.tagid = tag.tagid
    GROUP BY appid
)
SELECT apps.*, price * reviews.total_reviews * {SALES_PER_REVIEW_ESTIMATE} AS revenue_estimate, tagnames
FROM apps LEFT JOIN named ON named.appid = apps.appid""",
    SIMILARITY_VIEW: """
SELECT *,
    try_divide(shared_reviewers, reviews1 + reviews2 - shared_reviewers) AS jaccard,
    try_divide(2 * shared_reviewers, reviews1 + reviews2) AS dice,
    try_divide(shared_reviewers, least(reviews1, reviews2)) AS overlap,
    try_divide(shared_reviewers, sqrt(double(reviews1) * reviews2)) AS cosine
FROM app_shared_reviewers""",
    NODES_VIEW: f"""
SELECT appid AS id, name AS label,
    CASE WHEN reviews.total_reviews >= 0 THEN log({NODE_SIZE_BASE}D, reviews.total_reviews + 1D) END AS size
FROM apps
WHERE appid < {MAP_ID_LIMIT}
ORDER BY id""",
    EDGES_VIEW: f"""
SELECT appid1 AS source, appid2 AS target, jaccard AS weight
FROM {SIMILARITY_VIEW}
WHERE jaccard > {LINK_THRESHOLD}D AND appid1 < {MAP_ID_LIMIT} AND appid2 < {MAP_ID_LIMIT}
ORDER BY source, target""",
}

DEFINITIONS = [
    TAGS_FILTER_DDL,
    *(
        f"CREATE OR REPLACE TEMPORARY VIEW {name} AS{query}"
        for name, query in VIEW_QUERIES.items()
    ),
]


def register_temp_view(df: DataFrame, name: str) -> DataFrame:
    """Register a session-scoped temporary view and return it as a DataFrame."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def register_views(
    apps: DataFrame, tags: DataFrame, reviews: DataFrame, pairs: DataFrame | None = None
) -> None:
    """Register the four base tables, the four derived views and the ``tags_filter`` function.

    If ``pairs`` is not given, pairs are computed at query time and edges are derived directly from the reviews.
    """
    edges = edges_from_reviews(reviews) if pairs is None else graph_edges(pairs)
    pairs = shared_reviewers(reviews) if pairs is None else pairs
    relations = {
        "apps": apps,
        "tags": tags,
        "store_tags": tags,
        "reviews": reviews,
        "app_shared_reviewers": pairs,
        APPS_VIEW: apps_view(apps, tags),
        SIMILARITY_VIEW: with_similarity(pairs),
        NODES_VIEW: graph_nodes(apps).orderBy("id"),
        EDGES_VIEW: edges.orderBy("source", "target"),
    }
    for name, df in relations.items():
        df.createOrReplaceTempView(name)
    register_tags_filter(apps.sparkSession)
