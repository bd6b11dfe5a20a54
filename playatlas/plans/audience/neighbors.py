"""Jobs based on audience overlap: similar apps, recommendations, bundles, competing publishers and tag suggestions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_intersect,
    array_size,
    bool_or,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    lit,
    map_from_arrays,
    map_keys,
    posexplode,
    size,
    zeroifnull,
)

from playatlas.functions.companies import company_names
from playatlas.functions.similarity import jaccard
from playatlas.functions.store_fields import ANONYMOUS_STEAMID
from playatlas.operators.audience import (
    LINK_THRESHOLD,
    PAIR_KEY,
    audience_members,
    audiences,
    symmetrize_pairs,
    non_anonymous_reviews,
)
from playatlas.operators.catalog import tag_sets, unit_tag_vectors
from playatlas.operators.itemsets import frequent_triples
from playatlas.operators.joins import salted_join, lookup_join
from playatlas.operators.overlap import all_overlaps, find_nearest_neighbors
from playatlas.operators.ranking import top_per_group
from playatlas.plans.audience.pair_table import read_links
from playatlas.sources.datasets import read_table
from playatlas.sources.scratch import materialize

# Link strength is Jaccard similarity as a fixed-point integer (millionths), so that scores sum exactly.
STRENGTH_SCALE = 1_000_000


def similar_apps_top_k(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return each app's ``k`` nearest neighbors by audience Jaccard similarity, with their names."""
    reviews = read_table(spark, data_dir, "reviews")
    names = read_table(spark, data_dir, "apps").select(
        col("appid").alias("partner"), "name"
    )
    return (
        find_nearest_neighbors(*audiences(reviews), k)
        .join(names, "partner", "left")
        .select("item", "rank", "partner", "name", "shared", "jaccard")
        .toDF(
            "appid",
            "rank",
            "similar_appid",
            "similar_name",
            "shared_reviewers",
            "jaccard",
        )
    )


def recommend_from_neighbors(
    spark: SparkSession, data_dir: str, k: int = 10, threshold: float = LINK_THRESHOLD
) -> DataFrame:
    """Recommend to each reviewer the ``k`` unreviewed apps that are most strongly linked to those they liked."""
    reviews = read_table(spark, data_dir, "reviews")
    strength = expr(
        f"{STRENGTH_SCALE} * shared_reviewers DIV (reviews1 + reviews2 - shared_reviewers)"
    )
    links = materialize(
        symmetrize_pairs(
            read_links(spark, data_dir, threshold), strength.alias("strength")
        )
    )
    history = (
        non_anonymous_reviews(reviews)
        .groupBy("steamid", "appid")
        .agg(bool_or("voted_up").alias("liked"))
    )
    candidates = (
        salted_join(history.filter("liked"), links, "appid")
        .groupBy("steamid", col("other").alias("appid"))
        .agg(F.sum("strength").alias("score"))
        .join(history, ["steamid", "appid"], "left_anti")
    )
    recommendations = top_per_group(
        candidates, ["steamid"], [desc("score"), "appid"], k
    )
    return recommendations.select("steamid", "rank", "appid", "score")


def frequent_app_triples(
    spark: SparkSession, data_dir: str, min_support: int = 5
) -> DataFrame:
    """Find bundle candidates: app triples with at least ``min_support`` reviewers in common.

    ``lift`` is the ratio of observed support to the support expected if the three apps were chosen independently.
    """
    triples = frequent_triples(
        audience_members(read_table(spark, data_dir, "reviews"), [ANONYMOUS_STEAMID]),
        min_support,
    )
    return triples.select(
        *(col("items")[index].alias(f"appid{index + 1}") for index in range(3)),
        "support",
        "lift",
    )


def publisher_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find publisher pairs with shared reviewers, scored by the Jaccard similarity of their audiences."""
    app_publishers = read_table(spark, data_dir, "apps").select(
        "appid", company_names("publishers").alias("publishers")
    )
    members = materialize(
        non_anonymous_reviews(read_table(spark, data_dir, "reviews"))
        .join(app_publishers, "appid")
        .select(col("steamid").alias("group"), explode("publishers").alias("item"))
        .distinct()
    )
    overlaps = all_overlaps(
        members, members.groupBy("item").agg(count("*").alias("size")), wide_items=True
    )
    scored = overlaps.withColumn(
        "jaccard", jaccard(col("shared"), col("size1"), col("size2"))
    )
    return scored.toDF(
        "publisher1",
        "publisher2",
        "audience1",
        "audience2",
        "shared_reviewers",
        "jaccard",
    )


def link_tag_agreement(
    spark: SparkSession, data_dir: str, threshold: float = LINK_THRESHOLD
) -> DataFrame:
    """Compare each link's audience similarity with its tag cosine similarity, to find cross-genre audiences."""
    apps = read_table(spark, data_dir, "apps")
    vectors = unit_tag_vectors(apps).select("appid", map_from_arrays("tags", "weights"))
    vector1 = col("vector1")
    vector2 = col("vector2")
    shared_tags = array_intersect(map_keys(vector1), map_keys(vector2))
    return (
        read_links(spark, data_dir, threshold)
        .join(vectors.toDF("appid1", "vector1"), "appid1", "left")
        .join(vectors.toDF("appid2", "vector2"), "appid2", "left")
        .select(
            *PAIR_KEY,
            "jaccard",
            zeroifnull(array_size(shared_tags)).alias("shared_tags"),
            aggregate(
                shared_tags,
                lit(0.0),
                lambda acc, tag: acc + vector1[tag] * vector2[tag],
            ).alias("tag_cosine"),
        )
    )


def suggest_missing_tags(
    spark: SparkSession, data_dir: str, threshold: float = LINK_THRESHOLD
) -> DataFrame:
    """Suggest tags missing from an app but present on at least two, and at least half, of its tagged neighbors."""
    catalog = tag_sets(read_table(spark, data_dir, "apps"))
    tagged_apps = catalog.filter(size("tags") > 0).withColumnRenamed("appid", "other")
    neighbors = symmetrize_pairs(read_links(spark, data_dir, threshold)).join(
        tagged_apps, "other"
    )
    # Each neighbor has exactly one tag at position 0, so counting those rows gives the neighbor count.
    tag_counts = materialize(
        neighbors.select("appid", posexplode("tags").alias("place", "tagid"))
        .groupBy("appid", "tagid")
        .agg(
            count("*").alias("n_with_tag"), count_if(col("place") == 0).alias("n_first")
        )
    )
    neighbor_counts = tag_counts.groupBy("appid").agg(
        F.sum("n_first").alias("n_neighbors")
    )
    return (
        lookup_join(tag_counts.filter(col("n_with_tag") >= 2), neighbor_counts, "appid")
        .filter(2 * col("n_with_tag") >= col("n_neighbors"))
        .join(catalog, "appid")
        .filter(~array_contains("tags", col("tagid")))
        .select("appid", "tagid", "n_with_tag", "n_neighbors")
    )
