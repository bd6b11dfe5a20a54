"""Reviewer overlap between apps: the pair table, its similarity scores and the links of the games map."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, stack, struct

from playatlas.functions.similarity import all_measures, get_measure
from playatlas.functions.store_fields import ANONYMOUS_STEAMID
from playatlas.operators.joins import repartition_for_grouping, lookup_join
from playatlas.operators.overlap import (
    all_overlaps,
    compute_overlap_deltas,
    find_overlaps_above_threshold,
)
from playatlas.operators.pairs import generate_item_pairs
from playatlas.sources.scratch import materialize

# Two apps are linked when their Jaccard similarity is strictly above this.
LINK_THRESHOLD = 0.1

PAIR_KEY = ["appid1", "appid2"]
PAIR_COLUMNS = [*PAIR_KEY, "reviews1", "reviews2", "shared_reviewers"]


def author_id() -> Column:
    """Prune the ``author`` struct to its id, for snapshots and streams, where Spark can't prune it automatically."""
    return struct("author.steamid").alias("author")


def non_anonymous_reviews(reviews: DataFrame) -> DataFrame:
    """Return the reviews by non-anonymous accounts, with the author's id in a ``steamid`` column."""
    return reviews.withColumn("steamid", col("author.steamid")).filter(
        col("steamid") != ANONYMOUS_STEAMID
    )


def audience_members(
    reviews: DataFrame, exclude_users: Collection[int] = ()
) -> DataFrame:
    """Map reviews to the overlap operators' input schema: the reviewer as ``group`` and the app as ``item``.

    All anonymous reviews are attributed to a single reviewer, unless ``ANONYMOUS_STEAMID`` is in ``exclude_users``.
    """
    members = reviews.select(
        col("author.steamid").alias("group"), col("appid").alias("item")
    )
    return members.filter(col("group").isNotNull() & ~col("group").isin(*exclude_users))


def audiences(
    reviews: DataFrame, exclude_users: Collection[int] = ()
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct ``audience_members`` and each app's review count as ``size``, scanning the columns once."""
    review_keys = repartition_for_grouping(
        reviews.select("author.steamid", "appid"), reviews.count(), "steamid", "appid"
    )
    counts = materialize(review_keys.groupBy("steamid", "appid").count())
    members = audience_members(
        counts.withColumn("author", struct("steamid")), exclude_users
    )
    return members, counts.groupBy(col("appid").alias("item")).agg(
        F.sum("count").alias("size")
    )


def memberships(reviews: DataFrame, exclude_users: Collection[int] = ()) -> DataFrame:
    """Return the distinct combinations of ``steamid`` and ``appid`` in the reviews."""
    return audience_members(reviews, exclude_users).toDF("steamid", "appid").distinct()


def review_counts(reviews: DataFrame) -> DataFrame:
    """Return each app's ``review_count``, including repeat reviews and those without a reviewer."""
    return reviews.groupBy("appid").agg(count("*").alias("review_count"))


def reviewer_pairs(members: DataFrame) -> DataFrame:
    """Expand ``memberships`` to one ``(steamid, appid1, appid2)`` row per reviewer and pair of apps they reviewed."""
    return generate_item_pairs(
        members.select("steamid", "appid").toDF("group", "item")
    ).toDF("steamid", *PAIR_KEY)


def with_pair_totals(pairs: DataFrame, counts: DataFrame) -> DataFrame:
    """Join ``review_counts`` to both apps in each pair, as ``reviews1`` and ``reviews2``."""
    with_first = lookup_join(pairs, counts.toDF("appid1", "reviews1"), "appid1")
    with_both = lookup_join(with_first, counts.toDF("appid2", "reviews2"), "appid2")
    return with_both.select(*pairs.columns, "reviews1", "reviews2")


def shared_reviewers(
    reviews: DataFrame, exclude_users: Collection[int] = (), in_runs: bool = False
) -> DataFrame:
    """Build the pair table: all app pairs with a common reviewer, with their review and shared reviewer counts."""
    return all_overlaps(*audiences(reviews, exclude_users), in_runs=in_runs).toDF(
        *PAIR_COLUMNS
    )


def shared_reviewer_deltas(reviews: DataFrame, new_reviews: DataFrame) -> DataFrame:
    """Return the shared reviewers ``gained`` by each affected pair when ``new_reviews`` are added to ``reviews``."""
    return compute_overlap_deltas(
        audience_members(reviews), audience_members(new_reviews)
    ).toDF(*PAIR_KEY, "gained")


def with_similarity(pairs: DataFrame) -> DataFrame:
    """Add a column for each similarity measure to the pair table."""
    return pairs.withColumns(all_measures("shared_reviewers", "reviews1", "reviews2"))


def filter_pairs_by_jaccard(
    pairs: DataFrame, threshold: float = LINK_THRESHOLD
) -> DataFrame:
    """Add a ``jaccard`` column and keep the pairs where it exceeds ``threshold``."""
    return (
        with_similarity(pairs)
        .filter(col("jaccard") > threshold)
        .select(*PAIR_COLUMNS, "jaccard")
    )


def find_similar_app_pairs(
    reviews: DataFrame, metric: str = "jaccard", threshold: float = LINK_THRESHOLD
) -> DataFrame:
    """Return the pairs whose similarity exceeds ``threshold``, without building the full pair table.

    The similarity is returned in an additional column named after the measure.
    """
    measure = get_measure(metric)
    pairs = find_overlaps_above_threshold(
        *audiences(reviews), lambda *counts: measure(*counts) > threshold
    )
    return with_similarity(pairs.toDF(*PAIR_COLUMNS)).select(*PAIR_COLUMNS, metric)


def symmetrize_pairs(pairs: DataFrame, *columns: Column | str) -> DataFrame:
    """Return each pair in both directions, as ``appid`` and ``other``, with the given columns."""
    both_directions = stack(lit(2), "appid1", "appid2", "appid2", "appid1")
    return pairs.select(both_directions.alias("appid", "other"), *columns)
