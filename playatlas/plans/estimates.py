"""Approximate queries that use sketches and sampling where exact results are much more expensive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    lpad,
    map_from_arrays,
    percentile_approx,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    year,
)

from playatlas.functions.similarity import jaccard
from playatlas.operators.audience import (
    LINK_THRESHOLD,
    PAIR_KEY,
    audiences,
    non_anonymous_reviews,
)
from playatlas.operators.catalog import (
    apps_with_revenue,
    explode_by_app_tags,
    explode_tags,
    unit_tag_vectors,
)
from playatlas.operators.pairs import generate_item_pairs
from playatlas.operators.quantiles import DECILES
from playatlas.operators.sampled_overlap import sampled_jaccard_pairs
from playatlas.operators.vector_search import BLOCK_SIZE, N_LEADING, nearest_vectors
from playatlas.sources.datasets import read_table, repartition_small_scan
from playatlas.sources.scratch import materialize

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

# The quantile sketch stores doubles, which preserve three decimals below this limit. Larger revenues need a lookup.
DOUBLE_PRECISION_LIMIT = 1e12

# Sketches per block in the all-pairs tag comparison. Each sketch takes up to 64 KB.
SKETCHES_PER_BLOCK = 32


def approx_tag_audience(
    spark: SparkSession, data_dir: str, sketch_bits: int = 13
) -> DataFrame:
    """Estimate each tag's distinct reviewers per year and over 'all' time; the standard error is about 1.2%.

    One HyperLogLog sketch is built per app and year, so only the sketches are exploded by tag.
    """

    def merge_sketches(df: DataFrame, *keys: str) -> DataFrame:
        return df.groupBy(*keys).agg(
            F.sum("n_reviews").alias("n_reviews"),
            hll_union_agg("sketch").alias("sketch"),
        )

    app_sketches = (
        non_anonymous_reviews(read_table(spark, data_dir, "reviews"))
        .groupBy("appid", year("timestamp_created").alias("year"))
        .agg(
            count("*").alias("n_reviews"),
            hll_sketch_agg("steamid", sketch_bits).alias("sketch"),
        )
    )
    yearly_sketches = merge_sketches(
        explode_by_app_tags(app_sketches, read_table(spark, data_dir, "apps")),
        "tagid",
        "year",
    )
    periods = array_compact(array(lit("all"), lpad("year", 4, "0")))
    return merge_sketches(
        yearly_sketches.withColumn("period", explode(periods)), "tagid", "period"
    ).select(
        "tagid",
        "period",
        "n_reviews",
        least(hll_sketch_estimate("sketch"), "n_reviews").alias("n_reviewers"),
    )


def approx_tag_audience_overlap(
    spark: SparkSession, data_dir: str, sketch_bits: int = 12
) -> DataFrame:
    """Estimate the number of shared reviewers for every tag pair, giving a genre-level games map.

    Each tag's audience is summarized as a theta sketch, and the sketches are intersected. Tag pairs are never
    generated per reviewer, so after a single scan the cost depends only on the number of tags.
    """
    app_sketches = (
        non_anonymous_reviews(read_table(spark, data_dir, "reviews"))
        .groupBy("appid")
        .agg(theta_sketch_agg("steamid", sketch_bits).alias("sketch"))
    )
    tag_sketches = materialize(
        explode_by_app_tags(app_sketches, read_table(spark, data_dir, "apps"))
        .groupBy(col("tagid").alias("item"))
        .agg(theta_union_agg("sketch", sketch_bits).alias("sketch"))
        .withColumns({"size": theta_sketch_estimate("sketch"), "group": lit("tags")})
    )
    n_shared = least(
        theta_sketch_estimate(theta_intersection("sketch1", "sketch2")),
        "size1",
        "size2",
    )
    return (
        generate_item_pairs(tag_sketches, block_size=SKETCHES_PER_BLOCK)
        .withColumn("shared", n_shared)
        .select(
            "item1",
            "item2",
            "shared",
            jaccard(col("shared"), col("size1"), col("size2")),
        )
        .toDF("tagid1", "tagid2", "shared_reviewers", "jaccard")
    )


def approx_map_links(
    spark: SparkSession,
    data_dir: str,
    threshold: float = LINK_THRESHOLD,
    sample_size: int = 256,
) -> DataFrame:
    """Find nearly all map links by sampling about ``sample_size`` reviewers per app. Every link returned is exact."""
    reviews = read_table(spark, data_dir, "reviews")
    links = sampled_jaccard_pairs(*audiences(reviews), threshold, sample_size)
    return links.toDF(*PAIR_KEY, "shared_reviewers", "jaccard")


def approx_playtime_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of reviewer playtime per app, in minutes."""
    percentiles = (50, 90, 99)
    playtime_minutes = col("author.playtime_forever")
    quantiles = percentile_approx(
        playtime_minutes, [pct / 100 for pct in percentiles], QUANTILE_ACCURACY
    )
    return (
        read_table(spark, data_dir, "reviews")
        .filter(playtime_minutes >= 0)
        .groupBy("appid")
        .agg(count("*").alias("n_values"), quantiles.alias("quantiles"))
        .withColumns(
            {
                f"p{pct}": col("quantiles")[index]
                for index, pct in enumerate(percentiles)
            }
        )
        .drop("quantiles")
    )


def approx_tag_revenue_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the revenue deciles of every tag at once. Each estimate is the revenue of one of the tag's apps."""
    revenue = col("revenue_estimate")
    apps = apps_with_revenue(read_table(spark, data_dir, "apps"))
    revenues = explode_tags(apps, revenue, revenue.cast("double").alias("rough"))
    approx_deciles = percentile_approx(
        "rough", [pct / 100 for pct in DECILES], QUANTILE_ACCURACY
    )
    deciles = materialize(
        revenues.groupBy("tagid")
        .agg(
            count("*").alias("n_apps"),
            map_from_arrays(lit(list(DECILES)), approx_deciles).alias("deciles"),
        )
        .select("tagid", "n_apps", explode("deciles").alias("pct", "rough"))
    )
    if deciles.filter(F.abs("rough") >= DOUBLE_PRECISION_LIMIT).isEmpty():
        return deciles.select(
            "tagid",
            "pct",
            "n_apps",
            col("rough").cast("decimal(27,3)").alias("revenue_estimate"),
        )
    matched = deciles.join(revenues.distinct(), ["tagid", "rough"])
    return matched.groupBy("tagid", "pct", "n_apps").agg(
        F.min(revenue).alias("revenue_estimate")
    )


def approx_tag_neighbors(
    spark: SparkSession,
    data_dir: str,
    k: int = 10,
    n_leading: int = N_LEADING,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Find each app's ``k`` nearest neighbors by weighted tags, which also works for apps without reviews.

    Each app is first compared with ``block_size`` candidates per pair of its ``n_leading`` highest-weighted tags, then
    with every app that could still be closer. Results are therefore exact under any settings, up to tie-breaking.
    """
    apps = repartition_small_scan(
        read_table(spark, data_dir, "apps").select("appid", "tagids")
    )
    vectors = unit_tag_vectors(apps).toDF("id", "dimensions", "weights")
    neighbors = nearest_vectors(vectors, k, n_leading, block_size).select(
        "id", "rank", "partner", "cosine"
    )
    return neighbors.toDF("appid", "rank", "similar_appid", "cosine")
