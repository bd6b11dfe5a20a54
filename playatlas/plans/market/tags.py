"""Market reports by tag. An app is counted once, in full, for each of its distinct tags."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, explode, lag, lit, when

from playatlas.functions.dates import DEFAULT_AS_OF
from playatlas.functions.revenue import app_revenue
from playatlas.functions.similarity import all_measures
from playatlas.functions.tags import distinct_tags, register_tags_filter
from playatlas.operators.catalog import apps_with_revenue, match_filters, explode_tags
from playatlas.operators.joins import lookup_join
from playatlas.operators.quantiles import exact_median
from playatlas.operators.ranking import top_per_group
from playatlas.operators.releases import released_apps
from playatlas.sources.datasets import read_table


def tag_filter_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every saved tag filter to the catalog, and register ``tags_filter`` for ad hoc SQL queries."""
    register_tags_filter(spark)
    matches = match_filters(
        read_table(spark, data_dir, "apps"), read_table(spark, data_dir, "tag_filters")
    )
    return matches.select("filter_id", "appid")


def tag_market_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each tag's app count, total and median revenue of paid apps, and review-weighted rating."""
    apps = read_table(spark, data_dir, "apps")
    review_count = col("reviews.total_reviews").cast("bigint")
    percent_positive = col("reviews.percent_positive")
    rating_weight = when(
        percent_positive.isNotNull() & (review_count > 0), review_count
    )
    weighted_rating = rating_weight * percent_positive.cast("double")
    revenue = when(col("price") > 0, app_revenue())
    totals = (
        explode_tags(
            apps,
            revenue.alias("revenue"),
            rating_weight.alias("n_rated"),
            weighted_rating.alias("points"),
        )
        .groupBy("tagid")
        .agg(
            count("*").alias("n_apps"),
            count("revenue").alias("n_paid"),
            F.sum("revenue").alias("total_revenue"),
            (F.sum("points") / F.sum("n_rated")).alias("percent_positive"),
        )
    )
    revenues = explode_tags(apps_with_revenue(apps), "revenue_estimate")
    medians = exact_median(revenues, ["tagid"], "revenue_estimate", "median_revenue")
    return (
        totals.join(medians, "tagid", "left")
        .join(read_table(spark, data_dir, "store_tags"), "tagid", "left")
        .select(
            "tagid",
            "tagname",
            "n_apps",
            "n_paid",
            "total_revenue",
            "median_revenue",
            "percent_positive",
        )
    )


def top_apps_per_tag(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` paid apps by estimated revenue for each tag in ``store_tags``."""
    app_tags = explode_tags(
        apps_with_revenue(read_table(spark, data_dir, "apps")),
        "appid",
        "name",
        "revenue_estimate",
    )
    return (
        top_per_group(app_tags, ["tagid"], [desc("revenue_estimate"), "appid"], k)
        .join(read_table(spark, data_dir, "store_tags"), "tagid")
        .select("tagid", "rank", "tagname", "appid", "name", "revenue_estimate")
    )


def tag_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find co-occurring tag pairs and score them with the same similarity metrics as app pairs.

    An app's tags are stored in one row, so they are aggregated map-side and only partial counts are shuffled.
    """
    apps = read_table(spark, data_dir, "apps")
    tag_counts = explode_tags(apps).groupBy("tagid").count()
    pairs = (
        apps.select(distinct_tags(col("tagids")).alias("tags"))
        .withColumn("tagid1", explode("tags"))
        .withColumn("tagid2", explode("tags"))
        .filter(col("tagid1") < col("tagid2"))
        .groupBy("tagid1", "tagid2")
        .agg(count("*").alias("shared_apps"))
    )
    for side in (1, 2):
        pairs = lookup_join(
            pairs,
            tag_counts.toDF(f"tagid{side}", f"apps{side}"),
            f"tagid{side}",
            "left",
        )
    pair_counts = pairs.select("tagid1", "tagid2", "apps1", "apps2", "shared_apps")
    return pair_counts.withColumns(all_measures("shared_apps", "apps1", "apps2"))


def tag_release_trends(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute each tag's share of releases per year alongside its previous-year share, to identify trending tags.

    The previous share is 0 if the tag had no releases in the previous year, and null if that year had none at all.
    """
    released = released_apps(read_table(spark, data_dir, "apps"), as_of)
    yearly_totals = released.groupBy("year").agg(count("*").alias("all_releases"))
    previous_share_defaults = yearly_totals.select(
        (col("year") + 1).alias("year"), lit(0.0).alias("share_if_absent")
    )
    tag_window = Window.partitionBy("tagid").orderBy("year")
    previous_share = when(
        lag("year").over(tag_window) == col("year") - 1, lag("share").over(tag_window)
    )
    return (
        explode_tags(released, "year")
        .groupBy("tagid", "year")
        .agg(count("*").alias("releases"))
        .join(yearly_totals, "year")
        .join(previous_share_defaults, "year", "left")
        .withColumn("share", col("releases") / col("all_releases"))
        .select(
            "tagid",
            "year",
            "releases",
            "share",
            coalesce(previous_share, "share_if_absent").alias("previous_share"),
        )
    )
