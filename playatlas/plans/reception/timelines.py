"""Review time series. Window functions run over daily, weekly or monthly aggregates, never over raw reviews."""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    datediff,
    floor,
    min_by,
    month,
    row_number,
    struct,
    trunc,
    try_divide,
    unix_date,
    year,
    zeroifnull,
)

from playatlas.functions.dates import utc_day
from playatlas.functions.votes import vote_counts
from playatlas.sources.datasets import read_table


def _read_dated_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    reviews = read_table(spark, data_dir, "reviews").filter(
        col("timestamp_created").isNotNull()
    )
    return reviews.withColumn("day", utc_day("timestamp_created"))


def monthly_review_trend(
    spark: SparkSession, data_dir: str, recent_months: int = 3
) -> DataFrame:
    """Compute each app's monthly review volume, cumulative rating and rolling rating over ``recent_months`` months."""
    app_window = Window.partitionBy("appid").orderBy(
        year("month") * 12 + month("month")
    )

    def upvote_ratio(window: WindowSpec) -> Column:
        return try_divide(F.sum("n_up").over(window), F.sum("n_votes").over(window))

    return (
        _read_dated_reviews(spark, data_dir)
        .groupBy("appid", trunc("day", "month").alias("month"))
        .agg(*vote_counts())
        .select(
            "appid",
            "month",
            "n_reviews",
            F.sum("n_reviews").over(app_window).alias("total_so_far"),
            upvote_ratio(app_window.rangeBetween(1 - recent_months, 0)).alias(
                "recent_rating"
            ),
            upvote_ratio(app_window).alias("lifetime_rating"),
        )
    )


def negative_review_bursts(
    spark: SparkSession,
    data_dir: str,
    min_reviews: int = 5,
    factor: int = 5,
    baseline_days: int = 28,
) -> DataFrame:
    """Detect episodes in which an app's negative review count spikes above its baseline.

    A burst day has at least ``min_reviews`` negative reviews, and more than ``factor`` times the daily mean
    over the preceding ``baseline_days`` days. An episode is a run of consecutive burst days.
    """
    app_window = Window.partitionBy("appid").orderBy("day_no")
    daily_count = col("count")
    return (
        _read_dated_reviews(spark, data_dir)
        .filter(~col("voted_up"))
        .groupBy("appid", "day")
        .count()
        .withColumn("day_no", unix_date("day"))
        .withColumn(
            "baseline",
            zeroifnull(
                F.sum(daily_count).over(app_window.rangeBetween(-baseline_days, -1))
            ),
        )
        .filter(
            (daily_count >= min_reviews)
            & (baseline_days * daily_count > factor * col("baseline"))
        )
        .withColumn("episode", col("day_no") - row_number().over(app_window))
        .groupBy("appid", "episode")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.sum(daily_count).alias("n_negative"),
            min_by("day", struct(-daily_count, "day")).alias("peak_day"),
        )
        .drop("episode")
    )


def launch_review_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute review counts and their cumulative share by week since release, for each release year.

    Reviews written before the release get negative week numbers.
    """
    apps = read_table(spark, data_dir, "apps").filter(col("release_date").isNotNull())
    release_dates = apps.select("appid", utc_day("release_date").alias("release_day"))
    weeks_since_release = floor(datediff("day", "release_day") / 7).cast("int")
    year_window = Window.partitionBy("release_year")
    cumulative_share = F.sum("n_reviews").over(year_window.orderBy("week")) / F.sum(
        "n_reviews"
    ).over(year_window)
    return (
        _read_dated_reviews(spark, data_dir)
        .groupBy("appid", "day")
        .count()
        .join(release_dates, "appid")
        .groupBy(
            year("release_day").alias("release_year"), weeks_since_release.alias("week")
        )
        .agg(F.sum("count").alias("n_reviews"), count_distinct("appid").alias("n_apps"))
        .withColumn("cumulative_share", cumulative_share)
    )
