"""Streaming review aggregations: daily votes, tag activity, reviewer sessions and map links.

Without a watermark, a stateful aggregation would keep the entire result in the state store indefinitely. These
jobs are stateless: they aggregate each micro-batch independently, and the sink tables merge the partial results.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, date_sub, explode, pmod

from playatlas.functions.dates import utc_day, week_start
from playatlas.functions.votes import count_down_votes, count_up_votes
from playatlas.operators.audience import (
    PAIR_KEY,
    audience_members,
    author_id,
    filter_pairs_by_jaccard,
    review_counts,
    with_pair_totals,
)
from playatlas.operators.catalog import explode_by_app_tags
from playatlas.operators.overlap import compute_overlap_deltas
from playatlas.operators.sessions import session_fragments
from playatlas.sources.datasets import read_table, stream_table
from playatlas.sources.scratch import materialize, output_folder
from playatlas.streaming.running_table import FILES_PER_BATCH, run_stream
from playatlas.streaming.tables import open_incremental_table, make_sum_merge

# Length of the sliding window for tag activity. A new window starts every Monday.
WINDOW_WEEKS = 4

# Number of reviewer hash buckets. Reviewer-app rows are sorted by bucket, and a batch reads only the buckets it needs.
REVIEWER_BUCKETS = 4096


def _dated_votes(reviews: DataFrame) -> DataFrame:
    dated_reviews = reviews.filter(col("timestamp_created").isNotNull())
    return dated_reviews.select(
        "appid", utc_day("timestamp_created").alias("day"), "voted_up"
    )


def stream_daily_votes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Maintain positive and negative review counts per app and day in the ``daily_votes`` table."""
    sink = open_incremental_table(spark, output_folder(spark, out_dir), "daily_votes")

    def process_batch(votes: DataFrame, batch_id: int) -> None:
        counts = (
            count("*").alias("n_reviews"),
            count_up_votes().alias("n_up"),
            count_down_votes().alias("n_down"),
        )
        sink.add(votes.groupBy("appid", "day").agg(*counts), batch_id)

    run_stream(
        _dated_votes(stream_table(spark, data_dir, "reviews", files_per_batch)),
        sink,
        process_batch,
        interval,
    )
    return sink.read()


def stream_tag_activity(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Maintain review counts per tag, over four-week windows that slide weekly, in the ``tag_activity`` table.

    Each batch is pre-aggregated by app and week before the tag join, then by tag and week before exploding windows.
    """
    sink = open_incremental_table(spark, output_folder(spark, out_dir), "tag_activity")
    apps = read_table(spark, data_dir, "apps")
    window_starts = array(
        *(date_sub("week", 7 * week_offset) for week_offset in range(WINDOW_WEEKS))
    )

    def process_batch(votes: DataFrame, batch_id: int) -> None:
        app_counts = votes.groupBy("appid", week_start(col("day")).alias("week")).agg(
            count("*").alias("n_reviews"), count_up_votes().alias("n_up")
        )
        tag_counts = make_sum_merge("tagid", "week")(
            explode_by_app_tags(app_counts, apps)
        )
        sink.add(
            tag_counts.withColumn("window_start", explode(window_starts)).drop("week"),
            batch_id,
        )

    run_stream(
        _dated_votes(stream_table(spark, data_dir, "reviews", files_per_batch)),
        sink,
        process_batch,
        interval,
    )
    return sink.read()


def stream_reviewer_sessions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Sessionize reviews by reviewer into the ``reviewer_sessions`` table, to help detect bulk posting.

    Sessions remain mergeable, so a review that arrives years late can still bridge two existing sessions.
    """
    sink = open_incremental_table(
        spark, output_folder(spark, out_dir), "reviewer_sessions"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        sink.add(session_fragments(batch_df), batch_id)

    reviews = stream_table(spark, data_dir, "reviews", files_per_batch)
    run_stream(
        reviews.select(author_id(), "timestamp_created", "voted_up"),
        sink,
        process_batch,
        interval,
    )
    return sink.read()


def _filter_matching_buckets(df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Filter to the incoming buckets. A literal IN list enables predicate pushdown, so Parquet skips other pages."""
    buckets = [
        str(row.bucket) for row in incoming_df.select("bucket").distinct().collect()
    ]
    return df.filter(f"bucket IN ({', '.join(buckets) or 'NULL'})")


def stream_map_links(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Maintain shared-reviewer counts in the ``link_pairs`` table and return the pairs that meet the Jaccard threshold.

    Pair counts and app totals are stored separately, so a new review doesn't rewrite every pair for its app.
    Pairs whose similarity has dropped below the threshold are filtered out at read time.
    """
    out_dir = output_folder(spark, out_dir)
    pairs = open_incremental_table(spark, out_dir, "link_pairs")
    totals = open_incremental_table(spark, out_dir, "link_totals")
    members = open_incremental_table(spark, out_dir, "link_members")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        incoming_df = audience_members(batch_df).withColumn(
            "bucket", pmod(F.hash("group"), REVIEWER_BUCKETS)
        )
        # Members are committed last, so a replayed batch is compared against the same members as its first attempt.
        if not pairs.has(batch_id):
            existing_df = (
                _filter_matching_buckets(members.unmerged(), incoming_df)
                if members.table.exists()
                else incoming_df.limit(0)
            )
            pairs.add(
                compute_overlap_deltas(existing_df, incoming_df).toDF(
                    *PAIR_KEY, "shared_reviewers"
                ),
                batch_id,
            )
        totals.add(review_counts(batch_df), batch_id)
        members.add(incoming_df, batch_id)

    reviews = stream_table(spark, data_dir, "reviews", files_per_batch)
    run_stream(reviews.select(author_id(), "appid"), members, process_batch, interval)
    pairs.settle()
    totals.settle()
    return filter_pairs_by_jaccard(with_pair_totals(pairs.read(), totals.read()))
