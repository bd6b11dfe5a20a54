"""App rating reports, overall and by reviewer segment."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_distinct,
    desc_nulls_last,
    lit,
    try_divide,
    when,
)

from playatlas.functions.votes import vote_counts, wilson_lower_bound
from playatlas.operators.quantiles import exact_median
from playatlas.operators.ranking import top_per_group, with_position
from playatlas.sources.datasets import read_table

# Maximum number of top-ranked reviews to broadcast (about 70 MB without the review text).
MAX_BROADCAST_PICKS = 1_000_000

# Exclusive upper bound of each playtime band, in hours. The remaining playtimes fall into '50h_plus'.
PLAYTIME_LIMITS = (2, 10, 50)

# Maps each review flag to its output column name.
FLAG_NAMES = {
    "steam_purchase": "purchased",
    "received_for_free": "free_copy",
    "written_during_early_access": "early_access",
    "primarily_steam_deck": "handheld",
}


def _read_voted_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "reviews").filter(col("voted_up").isNotNull())


def app_rating_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank apps by the Wilson lower bound of their upvote ratio, which penalizes apps with few votes.

    Scores are compared at nine decimal places, with ties broken by ascending app ID.
    """
    counts = (
        _read_voted_reviews(spark, data_dir)
        .groupBy("appid")
        .agg(*vote_counts())
        .drop("n_reviews")
    )
    scored = counts.withColumn("score", wilson_lower_bound(col("n_up"), col("n_votes")))
    ranked = with_position(scored, [F.round("score", 9).desc(), "appid"])
    return ranked.select(*scored.columns, (col("position") + 1).alias("rank"))


def _playtime_band(minutes: Column) -> Column:
    band = when(minutes.isNull() | (minutes < 0), "unknown")
    for hours in PLAYTIME_LIMITS:
        band = band.when(minutes < hours * 60, f"under_{hours}h")
    return band.otherwise(f"{PLAYTIME_LIMITS[-1]}h_plus")


def playtime_vs_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each app's rating by reviewer playtime at the time of the review."""
    minutes = col("author.playtime_at_review")
    votes = _read_voted_reviews(spark, data_dir).withColumns(
        {"band": _playtime_band(minutes), "minutes": minutes}
    )
    medians = exact_median(
        votes.filter(col("minutes") >= 0),
        ["appid", "band"],
        "minutes",
        "median_minutes",
    )
    app_window = Window.partitionBy("appid")
    shares = (
        votes.groupBy("appid", "band")
        .agg(*vote_counts())
        .select(
            "appid",
            "band",
            "n_votes",
            (col("n_up") / col("n_votes")).alias("up_share"),
            (F.sum("n_up").over(app_window) / F.sum("n_votes").over(app_window)).alias(
                "app_up_share"
            ),
        )
    )
    return shares.join(medians, ["appid", "band"], "left")


def votes_by_review_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ratings over every combination of the four review flags, with 'all' marking a subtotal.

    Reviews are pre-aggregated by app and flag combination, so the cube expands aggregates instead of raw reviews.
    """
    flag_cols = [
        coalesce(col(flag).cast("string"), lit("unknown")).alias(name)
        for flag, name in FLAG_NAMES.items()
    ]
    dimensions = list(FLAG_NAMES.values())
    return (
        read_table(spark, data_dir, "reviews")
        .groupBy("appid", *FLAG_NAMES)
        .agg(*vote_counts())
        .select("*", *flag_cols)
        .cube(*dimensions)
        .agg(
            F.sum("n_reviews").alias("n_reviews"),
            count_distinct("appid").alias("n_apps"),
            try_divide(F.sum("n_up"), F.sum("n_votes")).alias("up_share"),
        )
        .fillna("all", dimensions)
    )


def most_helpful_reviews(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Return the ``k`` most helpful positive and ``k`` most helpful negative reviews for each app.

    Reviews are ranked without their text, which is then added back with a broadcast join. If the result is too
    large to broadcast, that join would shuffle all review text, so the text is carried through the ranking instead.
    """
    votes = _read_voted_reviews(spark, data_dir)
    order = [desc_nulls_last("weighted_vote_score"), "recommendationid"]
    columns = [
        "appid",
        "voted_up",
        "rank",
        "recommendationid",
        "weighted_vote_score",
        "review",
    ]
    ranked = top_per_group(votes, ["appid", "voted_up"], order, k).select(columns)
    if 2 * k * votes.select("appid").distinct().count() > MAX_BROADCAST_PICKS:
        return ranked
    top_reviews = broadcast(ranked.drop("review"))
    return (
        votes.select("recommendationid", "review")
        .join(top_reviews, "recommendationid")
        .select(columns)
    )
