"""Revenue report: the distribution of estimated revenue across paid apps."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_prepend,
    col,
    explode,
    lit,
    when,
)

from playatlas.functions.dates import DEFAULT_AS_OF, utc_day
from playatlas.functions.revenue import app_revenue
from playatlas.functions.tags import distinct_tags
from playatlas.operators import distributions
from playatlas.operators.catalog import apps_with_revenue, match_filters
from playatlas.plans.charts.output import write_chart
from playatlas.sources.datasets import read_table

# Tags reported as segments alongside the overall market: roguelike deckbuilders and programming games.
FEATURED_TAGS = (1091588, 5432)


def _explode_segments(apps: DataFrame, segment_tags: Sequence[int]) -> DataFrame:
    """Explode each app into one row per ``segment``: 'all', plus the id of each segment tag that it has."""
    matched_tags = array_intersect(
        distinct_tags(col("tagids")), lit(list(segment_tags)).cast("array<bigint>")
    )
    return apps.withColumn(
        "segment", explode(array_prepend(matched_tags.cast("array<string>"), "all"))
    )


def revenue_curve(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tag_whitelist: Sequence[int] | None = None,
    tag_blacklist: Sequence[int] | None = None,
    segment_tags: Sequence[int] = FEATURED_TAGS,
) -> DataFrame:
    """Rank the paid apps that pass a tag filter by estimated revenue, overall and within each segment tag."""
    paid_apps = apps_with_revenue(
        read_table(spark, data_dir, "apps"), tag_whitelist, tag_blacklist
    )
    curve = distributions.revenue_curve(
        _explode_segments(paid_apps, segment_tags), ["segment"]
    )
    return write_chart(curve, out_dir, "revenue_curve")


def revenue_deciles(
    spark: SparkSession,
    data_dir: str,
    tag_whitelist: Sequence[int] | None = None,
    tag_blacklist: Sequence[int] | None = None,
    segment_tags: Sequence[int] = FEATURED_TAGS,
) -> DataFrame:
    """Compute each segment's exact revenue deciles and their positions on the revenue curve."""
    paid_apps = apps_with_revenue(
        read_table(spark, data_dir, "apps"), tag_whitelist, tag_blacklist
    )
    deciles = distributions.revenue_deciles(
        _explode_segments(paid_apps, segment_tags), ["segment"]
    )
    return deciles.select("segment", "pct", "position", "revenue_estimate")


def revenue_deciles_by_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue deciles for all saved tag filters in one pass, to compare market segments."""
    filters = read_table(spark, data_dir, "tag_filters")
    matches = match_filters(
        apps_with_revenue(read_table(spark, data_dir, "apps")), filters
    )
    deciles = distributions.revenue_deciles(matches, ["filter_id"])
    return deciles.join(filters, "filter_id").select(
        "filter_id", "pct", "subtitle", "n_apps", "revenue_estimate"
    )


def catalog_value_bounds(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute chart axis bounds in one scan: the minimum and maximum review count, revenue and release year."""
    review_count = col("reviews.total_reviews")
    revenue = when(col("price") > 0, app_revenue())
    year = when(utc_day("release_date") <= as_of, F.year("release_date"))
    return read_table(spark, data_dir, "apps").agg(
        F.min(review_count).alias("min_reviews"),
        F.max(review_count).alias("max_reviews"),
        F.min(revenue).alias("min_revenue"),
        F.max(revenue).alias("max_revenue"),
        F.min(year).alias("first_year"),
        F.max(year).alias("last_year"),
    )
