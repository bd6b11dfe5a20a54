"""Release outcome reports by year, price and competition."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    date_add,
    date_sub,
    explode,
    greatest,
    least,
    lit,
    sequence,
    try_divide,
    when,
)

from playatlas.functions.dates import DEFAULT_AS_OF, utc_day
from playatlas.functions.revenue import app_revenue
from playatlas.functions.tags import main_tag
from playatlas.operators.catalog import apps_with_revenue, min_reviews
from playatlas.operators.joins import lookup_join
from playatlas.operators.quantiles import exact_quantiles, value_ranks
from playatlas.operators.releases import released_apps
from playatlas.sources.datasets import read_table
from playatlas.sources.scratch import materialize

# Inclusive upper bound of each paid price band, in dollars. Higher prices fall into 'over_40'.
PRICE_LIMITS = (5, 10, 20, 40)


def revenue_concentration(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute revenue concentration per release year: the top 1% and 10% shares and the Gini index.

    Apps tied on revenue occupy consecutive ranks, so their terms are summed in closed form.
    """
    apps = apps_with_revenue(
        min_reviews(released_apps(read_table(spark, data_dir, "apps"), as_of), 0)
    )
    revenue = col("revenue_estimate").cast("double")
    n_below = col("n_below")
    n_equal = col("n_equal")
    n_total = col("n_total")
    n_above = n_total - n_below - n_equal

    def weighted_revenue_share(weight: Column) -> Column:
        return try_divide(F.sum(weight * revenue), F.sum(n_equal * revenue))

    def count_in_top_quantile(n_quantiles: int) -> Column:
        return greatest(least(ceil(n_total / n_quantiles) - n_above, n_equal), lit(0))

    return (
        value_ranks(apps, ["year"], "revenue_estimate")
        .groupBy("year")
        .agg(
            F.sum(n_equal).alias("n_apps"),
            F.sum(col("revenue_estimate") * n_equal)
            .cast("decimal(37,3)")
            .alias("total_revenue"),
            weighted_revenue_share(count_in_top_quantile(100)).alias("top1_share"),
            weighted_revenue_share(count_in_top_quantile(10)).alias("top10_share"),
            weighted_revenue_share(n_equal * ((n_below - n_above) / n_total)).alias(
                "gini"
            ),
        )
    )


def _price_band(price: Column) -> Column:
    band = when(price == 0, "free")
    for limit in PRICE_LIMITS:
        band = band.when(price <= limit, f"to_{limit}")
    return band.otherwise(f"over_{PRICE_LIMITS[-1]}")


def price_band_outcomes(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compare the median review count and median revenue across price bands and release years."""
    review_count = col("reviews.total_reviews")
    outcomes = (
        released_apps(read_table(spark, data_dir, "apps"), as_of)
        .filter((col("price") >= 0) & review_count.isNotNull())
        .withColumns(
            {
                "band": _price_band(col("price")),
                "reviews": review_count,
                "revenue": app_revenue(),
            }
        )
        .unpivot(["year", "band"], ["reviews", "revenue"], "outcome", "value")
    )
    medians = exact_quantiles(outcomes, ["year", "band", "outcome"], "value", [50])
    return medians.groupBy("year", "band").agg(
        F.max("n_total").alias("n_apps"),
        *(
            F.max(when(col("outcome") == outcome, col("quantile"))).alias(
                f"median_{outcome}"
            )
            for outcome in ("reviews", "revenue")
        ),
    )


def release_competition(
    spark: SparkSession, data_dir: str, days_apart: int = 7
) -> DataFrame:
    """Count each app's rivals (same main tag, released within ``days_apart`` days) and how many have more reviews.

    To avoid a pairwise self-join, app counts are exploded across every day in their release window. The number
    of rivals with more reviews is derived from the app's review count rank for its main tag and release day.
    """
    null_count_sentinel = lit(-(2**31) - 1)
    apps = read_table(spark, data_dir, "apps").select(
        "appid",
        main_tag(col("tagids")).alias("main_tagid"),
        utc_day("release_date").alias("day"),
        coalesce("reviews.total_reviews", null_count_sentinel).alias("size"),
    )
    apps = materialize(apps).dropna()
    group_keys = ["main_tagid", "day"]
    window_dates = sequence(date_sub("day", days_apart), date_add("day", days_apart))
    competitor_counts = (
        apps.groupBy(*group_keys, "size")
        .count()
        .withColumn("day", explode(window_dates))
        .join(apps.select(group_keys).distinct(), group_keys, "left_semi")
    )
    ranks = value_ranks(competitor_counts, group_keys, "size", col("count"))
    n_above = col("n_total") - col("n_below") - col("n_equal")
    return lookup_join(apps, ranks, [*group_keys, "size"]).select(
        "appid",
        *group_keys,
        (col("n_total") - 1).alias("n_rivals"),
        when(col("size") == null_count_sentinel, 0)
        .otherwise(n_above)
        .alias("n_bigger_rivals"),
    )
