"""Jobs for the app list, which seeds both the catalog crawl and the review crawl."""

import logging
import posixpath
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    input_file_name,
    lit,
    monotonically_increasing_id,
    when,
)

from playatlas.operators.catalog import total_reviews
from playatlas.operators.crawl import (
    APPS_PER_REQUEST,
    request_batches,
    with_request_batches,
)
from playatlas.operators.joins import lookup_join
from playatlas.operators.normalize import filter_accepted, elements, normalize_app_list
from playatlas.operators.ranking import with_position, with_running_total
from playatlas.plans.loading.loaders import parse_landed_records
from playatlas.sources import filesystem
from playatlas.sources.csv_exports import read_app_list, write_app_list
from playatlas.sources.datasets import parquet_paths, read_documents, read_table
from playatlas.sources.landed import read_app_list_pages
from playatlas.sources.scratch import materialize, output_folder
from playatlas.sources.tables import Table

log = logging.getLogger(__name__)

APP_LIST_CSV = "app_list.csv"


def _parse_app_list_entries(pages: DataFrame) -> DataFrame:
    entries = elements(normalize_app_list(read_app_list_pages(pages)))
    return entries.select("appid", "name", "last_modified", "price_change_number")


def _with_line_numbers(df: DataFrame) -> DataFrame:
    """Add ``line_no`` in file order. Multiline CSV files are never split, so row ids increase in line order."""
    sort_columns = {"file": input_file_name(), "row": monotonically_increasing_id()}
    lines = materialize(df.withColumns(sort_columns))
    return (
        with_position(lines, list(sort_columns))
        .drop(*sort_columns)
        .withColumnRenamed("position", "line_no")
    )


def read_listed_apps(spark: SparkSession, folder: str) -> DataFrame:
    """The table ``app_list``, or where there is none, ``app_list.csv`` with its lines numbered in file order."""
    csv_path = posixpath.join(folder, APP_LIST_CSV)
    if parquet_paths(spark, folder, "app_list") is not None or not filesystem.exists(
        spark, csv_path
    ):
        return read_table(spark, folder, "app_list")
    return _with_line_numbers(read_app_list(spark, csv_path))


def with_expected_reviews(df: DataFrame, apps: DataFrame) -> DataFrame:
    """Add each app's store review count as ``expected_reviews``; null if the catalog lacks the app or its count."""
    expected_counts = apps.select(
        "appid", col("reviews.total_reviews").alias("expected_reviews")
    )
    return df.join(expected_counts, "appid", "left")


def export_app_list(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flatten the saved app-list pages, in order, into the export ``app_list.csv``, and return it as read back.

    Repeated entries are kept. CSV can't tell an empty name from a missing one; all others survive.
    """
    csv_path = posixpath.join(output_folder(spark, out_dir), APP_LIST_CSV)
    write_app_list(
        _parse_app_list_entries(
            read_table(spark, data_dir, "app_list_pages").orderBy("page_no")
        ),
        csv_path,
    )
    return read_app_list(spark, csv_path)


def prepare_crawls(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    appids: Collection[int] | None = None,
    batch_size: int = APPS_PER_REQUEST,
) -> DataFrame:
    """Export the saved listing as ``app_list.csv``, and plan both crawls from that file in ``crawl_work_list``.

    The work list has a row per entry with an id: its place ``entry_no`` in the listing, the batch and file of its store
    item, its ``expected_reviews``, and their running total, in which an app listed twice counts once.

    The review crawl's size is logged and written to ``review_crawl_size``: the store's review counts summed over the
    catalog, or over non-empty ``appids``.
    """
    out_dir = output_folder(spark, out_dir)
    apps = read_table(spark, data_dir, "apps")
    crawl_size = (
        Table(spark, out_dir, "review_crawl_size")
        .replace(total_reviews(apps, appids or None))
        .first()
    )
    log.info(
        "the review crawl covers %d apps with %d reviews",
        crawl_size.n_apps,
        crawl_size.total_reviews or 0,
    )

    lines = _with_line_numbers(
        export_app_list(spark, data_dir, out_dir).select("appid")
    )
    first_lines = lines.groupBy("appid").agg(F.min("line_no").alias("first_line"))
    work_list = with_expected_reviews(
        lookup_join(with_request_batches(lines, batch_size), first_lines, "appid"), apps
    )
    deduplicated_count = when(
        col("line_no") == col("first_line"), col("expected_reviews")
    )
    work_list = with_running_total(
        work_list, ["line_no"], deduplicated_count, "reviews_so_far"
    ).select(
        (col("line_no") + 1).alias("entry_no"),
        "appid",
        "batch_no",
        col("file_name").alias("item_file"),
        "expected_reviews",
        "reviews_so_far",
    )
    return Table(spark, out_dir, "crawl_work_list").replace(work_list)


def plan_store_item_batches(
    spark: SparkSession, data_dir: str, batch_size: int = APPS_PER_REQUEST
) -> DataFrame:
    """Split the app list into request batches for the catalog crawl."""
    return request_batches(read_listed_apps(spark, data_dir), batch_size)


def resume_catalog_crawl(
    spark: SparkSession, data_dir: str, batch_size: int = APPS_PER_REQUEST
) -> DataFrame:
    """Plan new request batches for listed apps with no valid landed store item, deduplicated by app.

    A failed crawler batch leaves no file, so these gaps are only detected here.
    """
    landed = (
        filter_accepted(parse_landed_records(spark, data_dir, "store_item_files"))
        .select("appid")
        .distinct()
    )
    listed = (
        read_listed_apps(spark, data_dir)
        .groupBy("appid")
        .agg(F.min("line_no").alias("line_no"))
    )
    return request_batches(listed.join(landed, "appid", "left_anti"), batch_size)


def app_list_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the apps that need recrawling because they were added, removed or modified since the stored listing.

    Apps with duplicate entries are compared by their latest modification time.
    """

    def get_last_modified(listing: DataFrame, side: str) -> DataFrame:
        per_app = listing.filter(col("appid").isNotNull()).groupBy("appid")
        return per_app.agg(
            F.max("last_modified").alias(f"{side}_modified"),
            lit(True).alias(f"in_{side}"),
        )

    old = get_last_modified(read_listed_apps(spark, data_dir), "old")
    new = get_last_modified(
        _parse_app_list_entries(read_documents(spark, data_dir, "app_list_pages")),
        "new",
    )
    status = (
        when(col("in_old").isNull(), "added")
        .when(col("in_new").isNull(), "removed")
        .when(~col("old_modified").eqNullSafe(col("new_modified")), "modified")
    )
    diff = old.join(new, "appid", "full").select(
        "appid", status.alias("status"), "old_modified", "new_modified"
    )
    return diff.filter(col("status").isNotNull())
