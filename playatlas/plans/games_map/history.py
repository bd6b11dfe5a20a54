"""Yearly link history of the games map."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit, row_number, struct, year

from playatlas.functions.similarity import jaccard
from playatlas.operators.audience import LINK_THRESHOLD, PAIR_KEY
from playatlas.operators.joins import repartition_for_grouping
from playatlas.operators.overlap import (
    explode_cumulative_steps,
    find_overlaps_above_threshold,
)
from playatlas.sources.datasets import read_table
from playatlas.sources.scratch import materialize


def map_link_history(
    spark: SparkSession, data_dir: str, threshold: float = LINK_THRESHOLD
) -> DataFrame:
    """Compute yearly snapshots of the map to find when each link appeared and disappeared.

    Each snapshot covers all reviews created by the end of its year; undated reviews are excluded. Return one row per
    pair and interval of consecutive linked years, with its peak similarity and whether it reaches the latest snapshot.

    All snapshots are searched together as cumulative steps: a reviewer enters an app's audience once, at their first
    review of it. A year without reviews has the same snapshot as the previous year, so it isn't recomputed.
    """
    dated_reviews = read_table(spark, data_dir, "reviews").filter(
        col("timestamp_created").isNotNull()
    )
    review_counts = materialize(
        dated_reviews.groupBy(
            "author.steamid", "appid", year("timestamp_created").alias("year")
        ).count()
    )
    years = sorted(
        row.year for row in review_counts.select("year").distinct().collect()
    )
    snapshot_years = lit([*years, max(years, default=0) + 1]).cast("array<int>")
    step = (array_position(snapshot_years, col("year")).cast("int") - 1).alias("step")
    # A null appid counts as a separate app. Joining and sorting on it requires a struct, which costs more to shuffle.
    no_null_appids = review_counts.filter(col("appid").isNull()).isEmpty()
    item = (col("appid") if no_null_appids else struct("appid")).alias("item")

    identified_counts = review_counts.filter(col("steamid").isNotNull())
    by_member = repartition_for_grouping(
        identified_counts, review_counts.count(), "steamid", "appid"
    ).groupBy("steamid", "appid")
    first_review_years = by_member.agg(F.min("year").alias("year"))
    members = materialize(
        first_review_years.select(col("steamid").alias("group"), item, step)
    )
    yearly_counts = review_counts.groupBy("appid", "year").agg(
        F.sum("count").alias("count")
    )
    step_counts = explode_cumulative_steps(
        yearly_counts.select(item, step, "count"), len(years)
    )
    sizes = step_counts.groupBy("item", "step").agg(F.sum("count").alias("size"))
    links = find_overlaps_above_threshold(
        members, sizes, lambda *counts: jaccard(*counts) > threshold, n_steps=len(years)
    ).select(
        col("item1" if no_null_appids else "item1.appid").alias("appid1"),
        col("item2" if no_null_appids else "item2.appid").alias("appid2"),
        col("step").alias("map_no"),
        jaccard(col("shared"), col("size1"), col("size2")).alias("jaccard"),
    )
    interval_id = col("map_no") - row_number().over(
        Window.partitionBy(PAIR_KEY).orderBy("map_no")
    )
    intervals = links.withColumn("spell", interval_id).groupBy(*PAIR_KEY, "spell")
    return intervals.agg(
        snapshot_years[F.min("map_no")].alias("first_year"),
        (snapshot_years[F.max("map_no") + 1] - 1).alias("last_year"),
        F.max("jaccard").alias("peak_jaccard"),
        (F.max("map_no") == len(years) - 1).alias("is_current"),
    ).drop("spell")
