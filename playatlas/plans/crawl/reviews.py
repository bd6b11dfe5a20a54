"""Review crawl jobs: size estimates, page and file processing, and progress tracking."""

import posixpath
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    flatten,
    lit,
    sort_array,
    struct,
    when,
)

from playatlas.concurrency import run_concurrently
from playatlas.operators import crawl
from playatlas.operators.audience import review_counts
from playatlas.operators.catalog import total_reviews
from playatlas.operators.keyed import LOAD_ORDER, first_per_new_key
from playatlas.operators.normalize import filter_accepted, elements, normalize_reviews
from playatlas.plans.crawl.listing import read_listed_apps, with_expected_reviews
from playatlas.plans.loading.loaders import append_landed_reviews
from playatlas.sources.datasets import (
    open_or_bootstrap_table,
    parquet_paths,
    read_documents,
    read_table,
)
from playatlas.sources.folders import (
    SPLIT_THRESHOLD_BYTES,
    land_files,
    read_landed_folder,
)
from playatlas.sources.landed import read_review_files, union_review_pages
from playatlas.sources.quarantine import quarantine
from playatlas.sources.scratch import materialize, output_folder


def total_reviews_to_crawl(
    spark: SparkSession, data_dir: str, appids: Collection[int] | None = None
) -> DataFrame:
    """Estimate the crawl size by summing the store's review counts over the catalog and over the listed apps.

    If non-empty, ``appids`` overrides the app list.
    """
    apps = read_table(spark, data_dir, "apps")
    catalog_totals = total_reviews(apps).select(lit("all").alias("scope"), "*")
    listed_totals = total_reviews(
        apps, appids or read_listed_apps(spark, data_dir)
    ).select(lit("listed").alias("scope"), "*")
    return catalog_totals.unionByName(listed_totals)


def flatten_review_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten crawled pages to one row per review record, including duplicates, edits and records without an id."""
    records = union_review_pages(
        crawl.deduplicate_pages(read_table(spark, data_dir, "review_pages"))
    )
    with_raw_steamid = records.withColumn(
        "steamid", col("record.author.steamid").try_cast("bigint")
    )
    lineage_cols = ("appid", "page_no", "position", "fetched_at")
    return elements(normalize_reviews(with_raw_steamid)).select(
        *lineage_cols,
        "recommendationid",
        "steamid",
        "voted_up",
        "review",
        "timestamp_updated"
    )


def _land_pages(
    spark: SparkSession, data_dir: str, out_dir: str, landing_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Write the review files and quarantine unreadable pages. Return the parsed pages and the file metadata."""
    pages = crawl.with_page_contents(
        crawl.deduplicate_pages(read_table(spark, data_dir, "review_pages"))
    )
    is_unreadable = col("cursor").isNull()
    pages = materialize(
        pages.withColumn("raw", when(is_unreadable, col("payload"))).drop("payload")
    )
    unreadable_pages = pages.filter(is_unreadable).select(
        "appid", "page_no", lit("bad_page").alias("reason"), "raw"
    )
    file_metadata = crawl.review_file_metadata(pages)
    run_concurrently(
        spark,
        lambda: land_files(crawl.review_file_texts(pages, file_metadata), landing_dir),
        lambda: quarantine(unreadable_pages, out_dir, "review_pages"),
    )
    return pages, file_metadata


def assemble_review_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Concatenate each app's pages into a review file, or into a failed file that ends with the resume cursor.

    Files are written to the ``review_files`` folder for the audit and load jobs, and unreadable pages are
    quarantined. Return each file's metadata and its review ids in crawl order.
    """
    out_dir = output_folder(spark, out_dir)
    pages, file_metadata = _land_pages(
        spark, data_dir, out_dir, posixpath.join(out_dir, "review_files")
    )
    ids_by_page = sort_array(
        collect_list(when(col("n_reviews") > 0, struct("page_no", "recommendationids")))
    )
    review_ids = pages.groupBy("appid").agg(
        flatten(ids_by_page["recommendationids"]).alias("recommendationids")
    )
    manifest = file_metadata.join(review_ids, "appid")
    return manifest.select(
        "appid",
        "file_name",
        "n_pages",
        "n_reviews",
        "recommendationids",
        "resume_cursor",
    )


def land_and_load_reviews(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Land the crawled pages as review files, load them into the ``reviews`` table, and reconcile record counts.

    Files are written to ``landing_dir``, by default ``review_files`` in the output folder. Each of an app's
    ``n_landed`` records counts as rejected, inserted or duplicate, unless its crawl is incomplete and none is loaded.
    Inserts are counted against the existing reviews in ``data_dir``, if any, so reruns report the same counts.
    ``n_stored`` is the app's row count in the output table.
    """
    out_dir = output_folder(spark, out_dir)
    landing_dir = landing_dir or posixpath.join(out_dir, "review_files")
    _, file_metadata = _land_pages(spark, data_dir, out_dir, landing_dir)

    table = open_or_bootstrap_table(spark, data_dir, out_dir, "reviews")
    has_reviews = parquet_paths(spark, data_dir, "reviews") is not None
    existing_reviews = (
        read_table(spark, data_dir, "reviews") if has_reviews else table.read()
    )
    parsed = materialize(
        normalize_reviews(
            read_review_files(
                read_landed_folder(spark, landing_dir, SPLIT_THRESHOLD_BYTES)
            )
        )
    )
    append_landed_reviews(table, parsed, out_dir)

    incoming_keys = filter_accepted(parsed).select("recommendationid", *LOAD_ORDER)
    inserted = first_per_new_key(
        existing_reviews, incoming_keys, "recommendationid", LOAD_ORDER
    )
    read_counts = parsed.groupBy("file_name").agg(
        count("*").alias("n_read"), count("reason").alias("n_rejected")
    )
    n_duplicate = (col("n_read") - col("n_rejected") - col("n_inserted")).alias(
        "n_duplicate"
    )
    return (
        file_metadata.withColumnRenamed("n_reviews", "n_landed")
        .join(read_counts, "file_name", "left")
        .join(
            inserted.groupBy("file_name").agg(count("*").alias("n_inserted")),
            "file_name",
            "left",
        )
        .join(review_counts(table.read()).toDF("appid", "n_stored"), "appid", "left")
        .fillna(0)
        .select(
            "appid",
            "file_name",
            "n_landed",
            "n_rejected",
            "n_inserted",
            n_duplicate,
            "n_stored",
        )
    )


def audit_review_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every landed review file as ok, corrupt, failed or ignored."""
    return crawl.audit_review_files(read_documents(spark, data_dir, "review_files"))


def resume_review_crawl(
    spark: SparkSession, data_dir: str, appids: Collection[int] | None = None
) -> DataFrame:
    """List the apps still pending after an interrupted crawl, with their expected review counts.

    If non-empty, ``appids`` overrides the app list.
    """
    app_list = None if appids else read_listed_apps(spark, data_dir)
    pending = crawl.pending_apps(app_list, audit_review_files(spark, data_dir), appids)
    return with_expected_reviews(pending, read_table(spark, data_dir, "apps"))


def crawl_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each app's loaded review count with the store's reported count to find incomplete crawls."""
    store_count = col("store_reviews")
    loaded_count = coalesce("review_count", lit(0))
    catalog = read_table(spark, data_dir, "apps").select(
        "appid",
        col("reviews.total_reviews").alias("store_reviews"),
        lit(True).alias("in_catalog"),
    )
    status = (
        when(col("in_catalog").isNull(), "not_in_catalog")
        .when(store_count.isNull(), "unknown")
        .when(loaded_count >= store_count, "complete")
        .when(loaded_count == 0, "not_started")
        .otherwise("incomplete")
    )
    return catalog.join(
        review_counts(read_table(spark, data_dir, "reviews")), "appid", "full"
    ).select(
        "appid",
        "store_reviews",
        loaded_count.alias("loaded_reviews"),
        when(store_count > 0, loaded_count / store_count).alias("coverage"),
        status.alias("status"),
    )
