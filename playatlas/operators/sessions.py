"""Sessionization of each reviewer's reviews by inactivity gap."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    lit,
    make_dt_interval,
    month,
    sequence,
    when,
    year,
)

from playatlas.functions.votes import count_down_votes
from playatlas.operators.audience import non_anonymous_reviews

# A gap longer than this between consecutive reviews starts a new session.
SESSION_GAP_MINUTES = 30

COUNTS = ("n_reviews", "n_down")


def session_fragments(
    reviews: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """Pre-aggregate reviews per reviewer into tumbling windows of ``gap_minutes``, too short to span two sessions."""
    return (
        non_anonymous_reviews(reviews)
        .groupBy(
            "steamid",
            F.window("timestamp_created", f"{gap_minutes} minutes")["start"].alias(
                "slot"
            ),
        )
        .agg(
            F.min("timestamp_created").alias("session_start"),
            F.max("timestamp_created").alias("session_end"),
            count("*").alias("n_reviews"),
            count_down_votes().alias("n_down"),
        )
        .drop("slot")
    )


def _merge_adjacent_fragments(
    fragments: DataFrame, keys: list[str], gap: Column
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy("session_start")
    max_previous_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        fragments.withColumn(
            "after_pause", col("session_start") > max_previous_end + gap
        )
        .withColumn("session_no", count_if("after_pause").over(window))
        .groupBy(*keys, "session_no")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            *(F.sum(name).alias(name) for name in COUNTS),
        )
        .select("steamid", "session_start", "session_end", *COUNTS)
    )


def _month_index(timestamp: Column) -> Column:
    return year(timestamp) * 12 + month(timestamp)


def merge_sessions(
    fragments: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """Merge a reviewer's fragments or existing sessions that overlap or are at most ``gap_minutes`` apart.

    Fragments are first merged per reviewer and month. Only sessions near a month boundary are then merged in one task
    per reviewer. A fragment spanning several months is replicated to each, but its counts go only to the first.
    """
    start = col("session_start")
    end = col("session_end")
    gap = make_dt_interval(mins=lit(gap_minutes))
    first_month_counts = {
        name: when(col("month") == _month_index(start), col(name)).otherwise(0)
        for name in COUNTS
    }
    by_month = fragments.withColumn(
        "month", explode(sequence(_month_index(start), _month_index(end)))
    )
    monthly_sessions = _merge_adjacent_fragments(
        by_month.withColumns(first_month_counts), ["steamid", "month"], gap
    )
    is_within_month = _month_index(start - gap) == _month_index(end + gap)
    return monthly_sessions.filter(is_within_month).unionByName(
        _merge_adjacent_fragments(
            monthly_sessions.filter(~is_within_month), ["steamid"], gap
        )
    )
