"""Reviewer reports. Anonymous reviews and reviews without an account are excluded."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_set,
    count,
    explode,
    mode,
    try_divide,
    year,
)

from playatlas.functions.dates import utc_day
from playatlas.functions.votes import vote_counts
from playatlas.operators.audience import non_anonymous_reviews
from playatlas.operators.catalog import tag_sets
from playatlas.operators.joins import lookup_join
from playatlas.operators.ranking import consecutive_value_pairs
from playatlas.sources.datasets import read_table
from playatlas.sources.scratch import materialize


def _read_dated_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return non_anonymous_reviews(read_table(spark, data_dir, "reviews")).filter(
        col("timestamp_created").isNotNull()
    )


def reviewer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each reviewer: activity, upvote ratio, total list price of reviewed apps and most frequent tag."""
    apps = read_table(spark, data_dir, "apps")
    created_at = col("timestamp_created")
    reviewer_apps = materialize(
        non_anonymous_reviews(read_table(spark, data_dir, "reviews"))
        .groupBy("steamid", "appid")
        .agg(
            *vote_counts(),
            F.min(created_at).alias("first"),
            F.max(created_at).alias("last")
        )
        .join(tag_sets(apps, "price"), "appid", "left")
    )
    activity = reviewer_apps.groupBy("steamid").agg(
        F.sum("n_reviews").alias("n_reviews"),
        count("*").alias("n_apps"),
        try_divide(F.sum("n_up"), F.sum("n_votes")).alias("up_share"),
        F.min("first").alias("first_review"),
        F.max("last").alias("last_review"),
        F.sum("price").alias("list_value"),
    )
    # Partial aggregation keeps one counter per distinct tag, regardless of app count. Ties go to the smallest tag ID.
    tag_mode = mode("tagid", deterministic=True).alias("favorite_tagid")
    favorite_tags = (
        reviewer_apps.select("steamid", explode("tags").alias("tagid"))
        .groupBy("steamid")
        .agg(tag_mode)
    )
    return activity.join(favorite_tags, "steamid", "left")


def reviewer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly reviewer retention, with cohorts defined by the year of each reviewer's first review."""
    active_years = collect_set(year("timestamp_created")).alias("years")
    reviewer_years = (
        _read_dated_reviews(spark, data_dir).groupBy("steamid").agg(active_years)
    )
    return (
        reviewer_years.select(
            array_min("years").alias("cohort_year"), explode("years").alias("year")
        )
        .groupBy("cohort_year", (col("year") - col("cohort_year")).alias("years_since"))
        .agg(count("*").alias("n_active"))
        .withColumn(
            "cohort_size", F.max("n_active").over(Window.partitionBy("cohort_year"))
        )
        .withColumn("retention", col("n_active") / col("cohort_size"))
    )


def next_reviewed_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions from each app to the next one reviewed, using each reviewer's first review per app."""
    first_reviews = (
        _read_dated_reviews(spark, data_dir)
        .groupBy("steamid", "appid")
        .agg(F.min("timestamp_created").alias("time"))
    )
    transitions = (
        consecutive_value_pairs(
            first_reviews,
            "steamid",
            "appid",
            ["time", "appid"],
            stretch=utc_day("time"),
        )
        .groupBy(col("appid").alias("from_appid"), col("next").alias("to_appid"))
        .agg(count("*").alias("n_reviewers"))
    )
    outgoing_totals = transitions.groupBy("from_appid").agg(
        F.sum("n_reviewers").alias("n_moves")
    )
    share = col("n_reviewers") / col("n_moves")
    return lookup_join(transitions, outgoing_totals, "from_appid").select(
        *transitions.columns, share.alias("share")
    )
