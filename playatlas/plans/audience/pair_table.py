"""Full builds, incremental updates and cost estimates for the shared-reviewer pair table."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    expr,
    lit,
    try_divide,
    zeroifnull,
)

from playatlas.functions.similarity import jaccard
from playatlas.functions.store_fields import ANONYMOUS_STEAMID
from playatlas.operators.audience import (
    LINK_THRESHOLD,
    PAIR_COLUMNS,
    PAIR_KEY,
    author_id,
    shared_reviewer_deltas,
    find_similar_app_pairs,
    filter_pairs_by_jaccard,
    memberships,
    review_counts,
    shared_reviewers,
    with_pair_totals,
    with_similarity,
)
from playatlas.operators.joins import lookup_join, estimate_task_count
from playatlas.operators.pairs import PAIRS_PER_TASK, group_by_salted_runs
from playatlas.operators.views import SIMILARITY_VIEW, register_temp_view
from playatlas.plans.loading.loaders import load_reviews
from playatlas.session import temporary_settings
from playatlas.sources import filesystem, schemas
from playatlas.sources.datasets import (
    open_or_bootstrap_table,
    parquet_paths,
    read_table,
)
from playatlas.sources.scratch import materialize, output_folder, temporary_scratch
from playatlas.sources.tables import Table, publish_with_count_check

# Broadcast review totals (two numbers per app) for up to this many apps. Above that, all pairs are shuffled twice.
MAX_BROADCAST_TOTALS = 4_000_000

# The pair table has by far the most rows, and the default codec compresses its ids poorly.
COMPRESSION_SETTINGS = {"spark.sql.parquet.compression.codec": "zstd"}


class PairTable:
    """The persisted ``app_shared_reviewers`` table.

    Each version records its source review paths and a fingerprint of their files. The fingerprint is taken before
    processing, so a file that arrives mid-run makes the table stale instead of being silently skipped.
    """

    def __init__(self, spark: SparkSession, out_dir: str):
        self._table = Table(spark, out_dir, "app_shared_reviewers")

    def _reviews(self, paths: Sequence[str]) -> DataFrame:
        return self._table.spark.read.schema(schemas.TABLES["reviews"]).parquet(*paths)

    def read(self) -> DataFrame:
        """Read the published pairs."""
        return self._table.read()

    def _provenance(self, review_paths: Sequence[str]) -> dict[str, Any]:
        fingerprint = filesystem.fingerprint(self._table.spark, review_paths)
        return {"review_paths": list(review_paths), "fingerprint": fingerprint}

    def _counted_paths(self) -> list[str] | None:
        return self._table.current().notes.get("review_paths")

    def can_extend_to(self, review_paths: Sequence[str]) -> bool:
        """Return whether the table was built from a subset of ``review_paths`` whose files are unchanged."""
        processed_paths = self._counted_paths()
        is_subset = processed_paths is not None and set(processed_paths) <= set(
            review_paths
        )
        return is_subset and self._table.current().notes == self._provenance(
            processed_paths
        )

    def is_current(self, review_paths: Sequence[str]) -> bool:
        """Return whether the table was built from exactly the files currently at ``review_paths``."""
        return self._counted_paths() == list(review_paths) and self.can_extend_to(
            review_paths
        )

    def rebuild(self, review_paths: Sequence[str]) -> None:
        """Recompute all pairs, then stage, validate and publish them."""
        provenance = self._provenance(review_paths)
        with temporary_scratch(), temporary_settings(
            self._table.spark, COMPRESSION_SETTINGS
        ):
            pairs = shared_reviewers(self._reviews(review_paths), in_runs=True)
            publish_with_count_check(pairs, self._table, PAIR_KEY, **provenance)

    def extend(self, review_paths: Sequence[str]) -> DataFrame:
        """Merge in the unprocessed files from ``review_paths`` and return the pairs that gained reviewers.

        Existing pairs are merged with the deltas in one shuffle and rewritten with updated totals, not recomputed.
        """
        processed_paths = self._counted_paths()
        provenance = self._provenance(review_paths)
        new_paths = [path for path in review_paths if path not in processed_paths]
        totals = materialize(review_counts(self._reviews(review_paths)))
        if totals.count() <= MAX_BROADCAST_TOTALS:
            totals = broadcast(totals)
        with temporary_settings(self._table.spark, COMPRESSION_SETTINGS):
            deltas = materialize(
                shared_reviewer_deltas(
                    self._reviews(processed_paths), self._reviews(new_paths)
                )
            )
            existing = (
                self.read()
                .select(*PAIR_KEY, "shared_reviewers")
                .filter(lit(bool(new_paths)))
            )
            combined = existing.unionByName(deltas, allowMissingColumns=True)
            old_count, increment = (
                zeroifnull(F.sum(name)) for name in ("shared_reviewers", "gained")
            )
            merged = materialize(
                group_by_salted_runs(
                    combined,
                    estimate_task_count(combined, combined.count(), PAIRS_PER_TASK),
                    *PAIR_KEY,
                )
                .agg(
                    old_count.alias("shared_before"),
                    (old_count + increment).alias("shared_after"),
                )
                .drop("strand")
                .sortWithinPartitions(PAIR_KEY)
            )
            if new_paths:
                updated = with_pair_totals(
                    merged.withColumnRenamed("shared_after", "shared_reviewers"), totals
                )
                self._table.replace(
                    updated.select(PAIR_COLUMNS).sortWithinPartitions(PAIR_KEY),
                    **provenance,
                )
        return with_pair_totals(
            merged.filter(col("shared_after") > col("shared_before")), totals
        )


def read_published_pairs(spark: SparkSession, data_dir: str) -> DataFrame | None:
    """Read the pair table in ``data_dir``, or return None if it is missing or out of date with the reviews."""
    pair_table = PairTable(spark, data_dir)
    return (
        pair_table.read()
        if pair_table.is_current(parquet_paths(spark, data_dir, "reviews") or [])
        else None
    )


def read_links(spark: SparkSession, data_dir: str, threshold: float) -> DataFrame:
    """Return pairs with ``jaccard`` above ``threshold``, from the pair table if current, otherwise from the reviews."""
    pairs = read_published_pairs(spark, data_dir)
    if pairs is None:
        return find_similar_app_pairs(
            read_table(spark, data_dir, "reviews"), threshold=threshold
        )
    return filter_pairs_by_jaccard(pairs, threshold)


def build_shared_reviewers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count the reviewers that each pair of apps shares, publish the pair table and return it."""
    review_paths = parquet_paths(spark, data_dir, "reviews")
    if review_paths is None:
        raise FileNotFoundError(f"{data_dir} holds no table reviews")
    pair_table = PairTable(spark, output_folder(spark, out_dir))
    pair_table.rebuild(review_paths)
    return pair_table.read()


def update_shared_reviewers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the landed reviews, merge them into the pair table, and return the pairs that gained reviewers.

    The resulting table matches a full rebuild. If a run stops between the load and the merge, the next completes it.
    """
    out_dir = output_folder(spark, out_dir)
    reviews = open_or_bootstrap_table(spark, data_dir, out_dir, "reviews")
    pair_table = PairTable(spark, out_dir)
    if not pair_table.can_extend_to(reviews.paths()):
        pair_table.rebuild(reviews.paths())
    load_reviews(spark, data_dir, out_dir)
    return pair_table.extend(reviews.paths())


def pair_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all four similarity metrics for app pairs with a shared reviewer, and register a temporary view."""
    pairs = read_published_pairs(spark, data_dir)
    if pairs is None:
        pairs = shared_reviewers(read_table(spark, data_dir, "reviews"))
    return register_temp_view(with_similarity(pairs), SIMILARITY_VIEW)


def audience_memberships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inputs to the pair table: reviewer-app memberships with each app's review count."""
    reviews = read_table(spark, data_dir, "reviews")
    return lookup_join(memberships(reviews), review_counts(reviews), "appid").select(
        "steamid", "appid", "review_count"
    )


def reviewer_pair_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the pair table's build cost: the pairs that reviewers generate, grouped by number of apps reviewed.

    ``share_from_here`` is the share generated by reviewers with at least that many apps. With m reviews there
    are fewer than sqrt(2m) distinct app counts, so the unpartitioned window stays small.
    """
    degrees = (
        memberships(read_table(spark, data_dir, "reviews"))
        .groupBy("steamid")
        .agg(count("*").alias("n_apps"))
    )
    cumulative_window = Window.orderBy(desc("n_apps"))
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    share = try_divide(
        F.sum("n_pairs").over(cumulative_window), F.sum("n_pairs").over(full_window)
    )
    return (
        degrees.groupBy("n_apps")
        .agg(count("*").alias("n_reviewers"))
        .withColumn("n_pairs", expr("n_reviewers * (n_apps * (n_apps - 1) DIV 2)"))
        .withColumn("share_from_here", share)
    )


def anonymous_reviewer_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Jaccard similarity with and without the anonymous placeholder reviewer, for pairs that share it."""
    reviews = read_table(spark, data_dir, "reviews")
    affected_apps = (
        reviews.filter(col("author.steamid") == ANONYMOUS_STEAMID)
        .select("appid")
        .distinct()
    )
    affected_reviews = materialize(
        lookup_join(
            reviews.select("appid", author_id()), affected_apps, "appid", "left_semi"
        )
    )
    shared = col("shared_reviewers")
    totals = (col("reviews1"), col("reviews2"))
    jaccard_with = jaccard(shared, *totals)
    jaccard_without = jaccard(shared - 1, *totals)
    return shared_reviewers(affected_reviews).select(
        *PAIR_KEY,
        (shared - 1).alias("shared_known"),
        jaccard_with.alias("jaccard_with"),
        jaccard_without.alias("jaccard_without"),
        ((jaccard_with > LINK_THRESHOLD) & (jaccard_without <= LINK_THRESHOLD)).alias(
            "loses_link"
        ),
    )
