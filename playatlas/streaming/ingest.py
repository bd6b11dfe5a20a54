"""Streaming ingestion of crawler output: new reviews, catalog changes and crawl progress."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, max_by, min_by, when, zeroifnull

from playatlas.operators.crawl import deduplicate_pages, with_page_headers
from playatlas.operators.distributions import value_bounds
from playatlas.operators.keyed import LOAD_ORDER, first_per_new_key
from playatlas.operators.normalize import (
    filter_accepted,
    normalize_apps,
    normalize_reviews,
    select_rejected,
)
from playatlas.sources.datasets import (
    read_table,
    repartition_small_scan,
    stream_table,
    with_empty_files,
)
from playatlas.sources.landed import read_store_items, union_review_pages
from playatlas.sources.quarantine import quarantine
from playatlas.sources.scratch import materialize, output_folder
from playatlas.streaming.running_table import (
    INITIAL_BATCH_ID,
    FILES_PER_BATCH,
    run_aggregation,
    run_stream,
)
from playatlas.streaming.tables import FETCH_ORDER, open_incremental_table


def stream_load_reviews(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Load deduplicated reviews from incoming crawl pages into the ``new_reviews`` table, skipping stored reviews.

    The earliest fetched version of each review is kept, even if its page arrives last.
    """
    out_dir = output_folder(spark, out_dir)
    sink = open_incremental_table(spark, out_dir, "new_reviews")
    key = "recommendationid"
    content_columns = ("review", "voted_up", "timestamp_created")

    def process_batch(pages: DataFrame, batch_id: int) -> None:
        normalized_df = normalize_reviews(
            union_review_pages(repartition_small_scan(pages))
        )
        batch_df = materialize(
            normalized_df.select(
                key, "author.steamid", *content_columns, *FETCH_ORDER, "reason", "raw"
            )
        )
        quarantine(
            select_rejected(batch_df, "appid", "page_no").distinct(),
            out_dir,
            "streamed_review_pages",
        )
        # Ids increase over time, so filtering on the batch's id range lets Parquet skip most existing rows.
        existing_df = read_table(spark, data_dir, "reviews").filter(
            col(key).between(*value_bounds(batch_df, key).first())
        )
        sink.add(
            first_per_new_key(existing_df, filter_accepted(batch_df), key, FETCH_ORDER),
            batch_id,
        )

    run_stream(
        stream_table(spark, data_dir, "review_pages", files_per_batch),
        sink,
        process_batch,
        interval,
    )
    return sink.read().select(key, "appid", "steamid", *content_columns, "fetched_at")


def stream_upsert_apps(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Upsert names, review counts and prices from incoming store items into the ``current_apps`` table.

    The table is seeded from the stored catalog. The item with the greatest file name wins, regardless of arrival order.
    """
    out_dir = output_folder(spark, out_dir)
    sink = open_incremental_table(spark, out_dir, "current_apps")
    columns = ("appid", "name", "reviews.total_reviews", "price", *LOAD_ORDER)
    null_load_order = {
        "file_name": lit(None).cast("string"),
        "position": lit(None).cast("int"),
    }
    sink.add(
        read_table(spark, data_dir, "apps")
        .withColumns(null_load_order)
        .select(*columns),
        INITIAL_BATCH_ID,
    )

    def process_batch(files: DataFrame, batch_id: int) -> None:
        files = with_empty_files(
            repartition_small_scan(files),
            data_dir,
            "store_item_files",
            sink.checkpoint,
            batch_id,
        )
        batch_df = materialize(
            normalize_apps(read_store_items(files)).select(*columns, "reason", "raw")
        )
        quarantine(
            select_rejected(batch_df, "file_name"), out_dir, "streamed_store_item_files"
        )
        sink.add(filter_accepted(batch_df), batch_id)

    run_stream(
        stream_table(spark, data_dir, "store_item_files", files_per_batch),
        sink,
        process_batch,
        interval,
    )
    return sink.read().drop("position")


def stream_crawl_progress(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Track the progress and completion status of each app's review crawl in the ``crawl_progress`` table.

    Page payloads are dropped before the first shuffle, so the state store holds only headers and no review text.
    """
    sink = open_incremental_table(
        spark, output_folder(spark, out_dir), "crawl_progress"
    )
    pages = with_page_headers(
        stream_table(spark, data_dir, "review_pages", files_per_batch)
    ).drop("payload")
    is_valid = col("cursor").isNotNull()
    valid_page_no = when(is_valid, col("page_no"))
    page_no_with_total = when(col("expected_reviews").isNotNull(), col("page_no"))
    progress = (
        deduplicate_pages(pages)
        .groupBy("appid")
        .agg(
            count_if(is_valid).alias("n_pages"),
            count_if(~is_valid).alias("n_bad_pages"),
            zeroifnull(F.sum("n_reviews")).alias("n_reviews"),
            min_by("expected_reviews", page_no_with_total).alias("expected_reviews"),
            max_by("is_last", valid_page_no).eqNullSafe(True).alias("finished"),
            F.max("fetched_at").alias("last_fetched_at"),
        )
    )
    run_aggregation(progress, sink, interval)
    return sink.read().drop("batch_id")
