"""Audience retention across a developer's releases."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_remove,
    asc_nulls_last,
    bool_or,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    size,
    sort_array,
    struct,
    try_divide,
    zeroifnull,
)

from playatlas.functions.companies import company_names
from playatlas.operators.audience import non_anonymous_reviews
from playatlas.operators.joins import lookup_join
from playatlas.operators.ranking import with_running_total
from playatlas.sources.datasets import read_table
from playatlas.sources.scratch import materialize


def _count_earlier_releases(app_timelines: DataFrame, releases: DataFrame) -> DataFrame:
    """For each ``appid``, count the releases strictly before its ``release_date`` across its ``timeline`` keys."""
    counts_by_date = releases.groupBy("timeline", "release_date").agg(
        count("*").alias("n")
    )
    events = app_timelines.unionByName(counts_by_date, allowMissingColumns=True)
    totals = with_running_total(
        events, ["timeline", "release_date", asc_nulls_last("appid")], col("n"), "total"
    )
    offsets = totals.groupBy("timeline").agg(
        F.min(col("total") - zeroifnull("n")).alias("start")
    )
    app_totals = lookup_join(
        totals.filter(col("appid").isNotNull()), offsets, "timeline"
    )
    return app_totals.groupBy("appid").agg(
        F.sum(col("total") - col("start")).alias("n_predecessors")
    )


def _predecessor_counts(apps: DataFrame) -> DataFrame:
    """Count each app's predecessors without enumerating them, which is quadratic in a developer's releases.

    Predecessors are the earlier releases of the *lead* (the team member who belongs to the most teams), plus those of
    every other team that shares a developer but excludes the lead. These sets are disjoint, and each is counted with
    a running total over a release timeline.
    """
    members = materialize(
        apps.select("team").distinct().withColumn("developer", explode("team"))
    )
    lead = F.max(struct("count", "developer"))["developer"].alias("lead")
    leads = materialize(
        lookup_join(members, members.groupBy("developer").count(), "developer")
        .groupBy("team")
        .agg(lead)
    )
    overlapping_teams = (
        leads.withColumn("developer", explode(array_remove("team", col("lead"))))
        .join(members.withColumnRenamed("team", "other"), "developer")
        .filter(~array_contains("other", col("lead")))
    )

    # A team's timeline key is its array of names. A developer's is ["", name], which can't collide with a team's.
    def developer_key(column: str) -> Column:
        return array(lit(""), column).alias("timeline")

    timelines = leads.select("team", developer_key("lead")).union(
        overlapping_teams.select("team", "other").distinct()
    )
    by_developer = apps.withColumn("developer", explode("team")).select(
        developer_key("developer"), "release_date"
    )
    releases = by_developer.union(apps.select("team", "release_date"))
    return _count_earlier_releases(
        lookup_join(apps, timelines, "team").drop("team"), releases
    )


def developer_returning_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each app's reviewers who returned from its developers' earlier releases.

    An app's predecessors share a developer with it and were released strictly before it; apps with none are omitted.
    A reviewer is returning if they reviewed a predecessor before they first reviewed the app. Anonymous reviews,
    reviews without a timestamp and apps without a release date are excluded.
    """
    catalog = read_table(spark, data_dir, "apps").filter(
        col("release_date").isNotNull()
    )
    teams = catalog.select(
        "appid", "release_date", sort_array(company_names("developers")).alias("team")
    )
    apps = teams.filter(size("team") > 0)

    reviews = non_anonymous_reviews(read_table(spark, data_dir, "reviews")).filter(
        col("timestamp_created").isNotNull()
    )
    first_reviews = reviews.groupBy("steamid", "appid").agg(
        F.min("timestamp_created").alias("time")
    )
    # Break release date ties by latest review first, so that tied apps never count as each other's predecessors.
    release_window = Window.partitionBy("steamid", "developer").orderBy(
        "release_date", desc("time")
    )
    audiences = (
        lookup_join(first_reviews, apps, "appid")
        .withColumn("developer", explode("team"))
        .withColumn("returns", F.min("time").over(release_window) < col("time"))
        .groupBy("appid", "steamid")
        .agg(bool_or("returns").alias("returns"))
        .groupBy("appid")
        .agg(count("*").alias("n_reviewers"), count_if("returns").alias("n_returning"))
    )
    successors = _predecessor_counts(apps).filter(col("n_predecessors") > 0)
    metrics = successors.join(audiences, "appid", "left").fillna(0)
    return metrics.withColumn(
        "returning_share", try_divide("n_returning", "n_reviewers")
    )
