"""Crawler support: request batching, review file auditing, page parsing and pending app detection."""

import math
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    floor,
    left,
    length,
    lit,
    max_by,
    min_by,
    size,
    sort_array,
    stack,
    struct,
    substring,
    substring_index,
    to_json,
    transform,
    try_variant_get,
    when,
    zeroifnull,
)

from playatlas.functions.json_text import (
    json_array_elements,
    parse_document_strict,
    is_json,
    json_array_size,
    parse_object,
    quote_long_decimals,
)
from playatlas.operators.joins import lookup_join
from playatlas.operators.ranking import with_position
from playatlas.sources import schemas
from playatlas.sources.folders import has_split_files
from playatlas.sources.landed import (
    FAILED_FILE_NAME,
    REVIEW_FILE_NAME,
    extract_appid_from_file_name,
)
from playatlas.sources.scratch import materialize
from playatlas.sources.streamed_files import CURSOR_SEPARATOR, FAILED_ENDING

# Number of apps the store API returns per request.
APPS_PER_REQUEST = 100

# Pagination cursor that requests an app's first page.
FIRST_CURSOR = "*"


def with_request_batches(
    app_list: DataFrame, batch_size: int = APPS_PER_REQUEST
) -> DataFrame:
    """Batch rows with a non-null ``appid`` in list order, adding ``batch_no`` and the response ``file_name``."""
    if batch_size < 1:
        raise ValueError("a batch holds at least one app")
    indexed_apps = with_position(app_list.filter(col("appid").isNotNull()), ["line_no"])
    window = Window.partitionBy("batch_no")
    id_range = concat_ws(
        "-",
        min_by("appid", "position").over(window),
        max_by("appid", "position").over(window),
    )
    batched = indexed_apps.withColumn("batch_no", floor(col("position") / batch_size))
    return batched.withColumn("file_name", concat(id_range, lit(".json"))).drop(
        "position"
    )


def request_batches(
    app_list: DataFrame, batch_size: int = APPS_PER_REQUEST
) -> DataFrame:
    """Return one row per batch from ``with_request_batches``, with its ``appids`` in list order."""
    batches = with_request_batches(
        app_list.select("line_no", "appid"), batch_size
    ).groupBy("batch_no")
    appids = sort_array(collect_list(struct("line_no", "appid")))["appid"]
    return batches.agg(appids.alias("appids"), F.max("file_name").alias("file_name"))


def review_file_name(is_finished: Column) -> Column:
    """Build the review file name from ``appid``, using the failed-file suffix for unfinished crawls."""
    return concat(
        col("appid").cast("string"), when(is_finished, ".json").otherwise(FAILED_ENDING)
    )


def audit_review_files(files: DataFrame) -> DataFrame:
    """Return each file's ``status`` (ok, corrupt, failed or ignored), ``n_reviews`` and ``resume_cursor``."""
    file_name = col("file_name")
    body = col("body")
    is_finished = file_name.rlike(REVIEW_FILE_NAME)
    is_failed = file_name.rlike(FAILED_FILE_NAME)
    after_separator = substring_index(body, CURSOR_SEPARATOR, -1)
    before_separator = left(
        body, length(body) - length("resume_cursor") - len(CURSOR_SEPARATOR)
    )
    status = (
        when(is_failed, "failed")
        .when(~is_finished, "ignored")
        .when(col("n_reviews").isNull(), "corrupt")
        .otherwise("ok")
    )
    appid = coalesce(
        extract_appid_from_file_name(REVIEW_FILE_NAME),
        extract_appid_from_file_name(FAILED_FILE_NAME),
    )
    has_cursor = is_failed & body.contains(CURSOR_SEPARATOR)
    n_reviews = json_array_size(when(is_finished, body).otherwise(before_separator))
    audited = files.withColumn(
        "resume_cursor", when(has_cursor, after_separator)
    ).withColumn("n_reviews", n_reviews)
    if has_split_files(files):
        audited = audited.groupBy("file_name", "resume_cursor").agg(
            F.sum("n_reviews").alias("n_reviews")
        )
    return audited.select(
        "file_name",
        appid.alias("appid"),
        status.alias("status"),
        "n_reviews",
        "resume_cursor",
    )


def pending_apps(
    app_list: DataFrame | None, audit: DataFrame, appids: Collection[int] | None = None
) -> DataFrame:
    """Return the listed apps that have no valid review file, with ``reason`` and ``has_failed_file``.

    A non-empty ``appids`` overrides ``app_list``, which may then be None.
    """
    if appids:
        app_list = audit.sparkSession.createDataFrame(
            [(appid,) for appid in appids], "appid bigint"
        )
    # The crawler looks for the exact file name it would write, so 007.json doesn't match app 7.
    has_canonical_name = col("file_name") == review_file_name(
        col("file_name").rlike(REVIEW_FILE_NAME)
    )
    status_flags = (
        bool_or(col("status") == status).alias(status)
        for status in ("ok", "corrupt", "failed")
    )
    status_by_app = audit.filter(has_canonical_name).groupBy("appid").agg(*status_flags)
    listed_apps = app_list.select("appid").filter(col("appid").isNotNull()).distinct()
    return (
        listed_apps.join(status_by_app, "appid", "left")
        .fillna(False)
        .filter(~col("ok"))
        .select(
            "appid",
            when(col("corrupt"), "corrupt").otherwise("missing").alias("reason"),
            col("failed").alias("has_failed_file"),
        )
    )


def deduplicate_pages(pages: DataFrame) -> DataFrame:
    """Deduplicate crawled pages by ``appid`` and ``page_no``."""
    return pages.dropDuplicates(["appid", "page_no"])


def _parse_page(payload: Column, page: Column) -> Column:
    """Extract a payload's ``cursor``, ``total``, reviews ``array`` (as JSON text) and review ``ids``.

    Reuses the parsed ``page``. If that is null because the payload is irregular or has duplicate keys, reparses it.
    """

    def build_page_struct(header: Column, reviews_json: Column, ids: Column) -> Column:
        total = header["query_summary"]["total_reviews"].try_cast("bigint")
        return struct(
            header["cursor"].alias("cursor"),
            total.alias("total"),
            reviews_json.alias("array"),
            ids.alias("ids"),
        )

    reviews = page["reviews"].try_cast("array<variant>")
    ids = transform(
        reviews, lambda review: try_variant_get(review, "$.recommendationid", "string")
    )
    fallback_page = parse_object(
        quote_long_decimals(payload), schemas.RAW_PAGE.format(reviews="string")
    )
    fallback_ids = transform(
        json_array_elements(payload, ["reviews"]),
        lambda review: parse_object(review, "recommendationid string")[
            "recommendationid"
        ],
    )
    fast_path = when(
        page.isNotNull(), build_page_struct(page, to_json(page["reviews"]), ids)
    )
    return fast_path.when(
        is_json(payload),
        build_page_struct(fallback_page, fallback_page["reviews"], fallback_ids),
    )


def with_page_contents(pages: DataFrame) -> DataFrame:
    """Add each page's header columns, ``recommendationids`` and ``elements`` (the reviews JSON without brackets).

    The header columns are ``cursor``, ``is_last``, ``n_reviews`` and ``expected_reviews``. A page is valid if it is a
    JSON object with a cursor; otherwise all added columns are null. ``elements`` is also null if there are no reviews.
    """
    payload = col("payload")
    parsed = col("parsed")
    ids = coalesce(parsed["ids"], array())
    contents = {
        "cursor": parsed["cursor"],
        "is_last": parsed["cursor"] == col("sent_cursor"),
        "n_reviews": size(ids),
        "expected_reviews": parsed["total"],
        "recommendationids": transform(ids, lambda raw_id: raw_id.try_cast("bigint")),
        "elements": when(
            size(ids) > 0, substring(parsed["array"], 2, length(parsed["array"]) - 2)
        ),
    }
    content_columns = (
        when(parsed["cursor"].isNotNull(), value).alias(name)
        for name, value in contents.items()
    )
    return (
        pages.withColumn(
            "page",
            parse_document_strict(payload, schemas.RAW_PAGE.format(reviews="variant")),
        )
        .withColumn("parsed", _parse_page(payload, col("page")))
        .select(*pages.columns, *content_columns)
    )


def with_page_headers(pages: DataFrame) -> DataFrame:
    """Add only the header columns from ``with_page_contents``."""
    return with_page_contents(pages).drop("recommendationids", "elements")


def _last_readable_page() -> Column:
    """Build an aggregate for the header of an app's last valid page, which shows whether its crawl finished."""
    return F.max(
        when(col("cursor").isNotNull(), struct("page_no", "cursor", "is_last"))
    ).alias("last_page")


def pages_of_finished_crawls(pages: DataFrame) -> DataFrame:
    """Return the valid, deduplicated pages of finished crawls, with their target ``file_name``."""
    pages = materialize(with_page_headers(deduplicate_pages(pages)))
    finished_apps = (
        pages.groupBy("appid")
        .agg(_last_readable_page())
        .filter("last_page.is_last")
        .select("appid")
    )
    valid_pages = lookup_join(
        pages.filter(col("cursor").isNotNull()), finished_apps, "appid", "left_semi"
    )
    return valid_pages.select(
        "appid", review_file_name(lit(True)).alias("file_name"), "page_no", "payload"
    )


def review_file_metadata(pages: DataFrame) -> DataFrame:
    """Return one row of review file metadata per app. Expects deduplicated pages with header columns."""
    is_finished = col("last_page.is_last").eqNullSafe(True)
    app_stats = pages.groupBy("appid").agg(
        _last_readable_page(),
        count("cursor").alias("n_pages"),
        zeroifnull(F.sum("n_reviews")).alias("n_reviews"),
        F.min(when(col("n_reviews") > 0, col("page_no"))).alias("first_filled_page"),
    )
    resume_cursor = when(~is_finished, coalesce("last_page.cursor", lit(FIRST_CURSOR)))
    metadata = app_stats.withColumns(
        {"file_name": review_file_name(is_finished), "resume_cursor": resume_cursor}
    )
    return metadata.drop("last_page")


def review_file_texts(pages: DataFrame, metadata: DataFrame) -> DataFrame:
    """Build review files as ``(file_name, place, text)`` fragments: a prefix, one per non-empty page, and a suffix."""
    comma = when(col("page_no") > col("first_filled_page"), ",")
    non_empty_pages = lookup_join(
        pages.filter(col("elements").isNotNull()), metadata, "appid"
    )
    suffix = concat_ws(CURSOR_SEPARATOR, lit("]"), "resume_cursor")
    delimiters = stack(lit(2), lit(-math.inf), lit("["), lit(math.inf), suffix).alias(
        "place", "text"
    )
    page_fragments = non_empty_pages.select(
        "file_name", "page_no", concat_ws("", comma, "elements")
    )
    return metadata.select("file_name", delimiters).union(page_fragments)
