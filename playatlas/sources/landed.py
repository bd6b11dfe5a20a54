"""Parse landed JSON documents into one row per record, with a reason for every rejection.

All readers return the document's metadata columns plus four more: the array ``position``, the raw ``record``,
and, for rejected rows, the ``reason`` and ``raw`` text. A document rejected as a whole has position -1.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    forall,
    lit,
    posexplode_outer,
    regexp_extract,
    transform,
    when,
    zeroifnull,
)

from playatlas.functions.json_text import (
    nested_array_schema,
    get_nested_field,
    json_array_elements,
    parse_document_strict,
    is_json,
    is_json_array,
    parse_object,
)
from playatlas.sources import schemas
from playatlas.sources.folders import has_split_files

REVIEW_FILE_NAME = r"\A([0-9]+)\.json\z"
FAILED_FILE_NAME = r"\A([0-9]+)-failed\.json\z"

WHOLE_DOCUMENT_POSITION = -1


@dataclass(frozen=True)
class FeedSpec:
    """The record array path, record schema and required fields for a document type."""

    path: tuple[str, ...]
    shape: str
    id_field: str
    needs_name: bool = False

    def fault(self, record: Column) -> Column:
        """Return the record's rejection reason, or null if it is valid."""
        reason = when(record[self.id_field].try_cast("bigint").isNull(), "bad_id")
        return (
            reason.when(record["name"].isNull(), "no_name")
            if self.needs_name
            else reason
        )


APP_LIST_PAGE = FeedSpec(("response", "apps"), schemas.RAW_APP_LIST_ENTRY, "appid")
TAG_LIST = FeedSpec(("response", "tags"), schemas.RAW_TAG, "tagid", needs_name=True)
STORE_ITEMS = FeedSpec(
    ("response", "store_items"), schemas.RAW_STORE_ITEM, "appid", needs_name=True
)
REVIEW_FILE = FeedSpec((), schemas.RAW_REVIEW, "recommendationid")
REVIEW_PAGE = FeedSpec(("reviews",), schemas.RAW_REVIEW, "recommendationid")


def read_records(documents: DataFrame, text_column: str, feed: FeedSpec) -> DataFrame:
    """Explode documents into records. A valid document without the feed's array produces no rows.

    A document with no errors is parsed once. Any other is reparsed element by element, so a malformed element
    can't invalidate or alter the others. Only JSON objects are accepted as records.
    """
    text = col(text_column)
    bulk_parsed = col("at_once")
    metadata_columns = [name for name in documents.columns if name != text_column]
    all_records_valid = forall(
        bulk_parsed, lambda record: feed.fault(record).isNull()
    ).eqNullSafe(True)
    reparsed = transform(
        "raw",
        lambda element: when(
            element.startswith("{"), parse_object(element, feed.shape)
        ),
    )
    elements = arrays_zip(
        coalesce(bulk_parsed, reparsed).alias("record"),
        coalesce("raw", array()).alias("raw"),
    )
    exploded = (
        documents.withColumn(
            "at_once",
            get_nested_field(
                parse_document_strict(text, nested_array_schema(feed.path, feed.shape)),
                feed.path,
            ),
        )
        .withColumn(
            "valid",
            bulk_parsed.isNotNull()
            | (is_json(text) if feed.path else is_json_array(text)),
        )
        .withColumn(
            "raw",
            when(
                col("valid") & ~all_records_valid, json_array_elements(text, feed.path)
            ),
        )
        .withColumn("bad_text", when(~col("valid"), text))
        .select(
            *metadata_columns,
            "valid",
            "bad_text",
            posexplode_outer(elements).alias("position", "element"),
        )
    )
    has_no_records = col("position").isNull()
    reason = when(has_no_records, "bad_file").otherwise(
        feed.fault(col("element.record"))
    )
    raw = when(has_no_records, col("bad_text")).when(
        reason.isNotNull(), coalesce("element.raw", lit("null"))
    )
    return exploded.filter(~has_no_records | ~col("valid")).select(
        *metadata_columns,
        coalesce("position", lit(WHOLE_DOCUMENT_POSITION)).alias("position"),
        col("element.record").alias("record"),
        reason.alias("reason"),
        raw.alias("raw"),
    )


def extract_appid_from_file_name(pattern: str) -> Column:
    """Extract the app ID from ``file_name``, or return null if the name doesn't match ``pattern``."""
    return regexp_extract("file_name", pattern, 1).try_cast("bigint")


def read_app_list_pages(pages: DataFrame) -> DataFrame:
    """Parse entries from saved app-list pages, including duplicates."""
    return read_records(pages, "payload", APP_LIST_PAGE)


def read_tags(files: DataFrame) -> DataFrame:
    """Parse tags from downloaded tag lists."""
    return read_records(files, "body", TAG_LIST)


def read_store_items(files: DataFrame) -> DataFrame:
    """Parse store items from files whose names end in ``.json``."""
    return read_records(
        files.filter(col("file_name").endswith(".json")), "body", STORE_ITEMS
    )


def read_review_files(files: DataFrame) -> DataFrame:
    """Parse reviews from completed crawls (``<appid>.json``). The ``appid`` is only available from the file name."""
    files_with_appid = files.withColumn(
        "appid", extract_appid_from_file_name(REVIEW_FILE_NAME)
    )
    records = read_records(
        files_with_appid.filter(col("appid").isNotNull()), "body", REVIEW_FILE
    )
    if not has_split_files(files):
        return records
    return records.withColumn(
        "position", zeroifnull("element_no") + col("position")
    ).drop("element_no")


def union_review_pages(pages: DataFrame) -> DataFrame:
    """Parse reviews from all crawled pages, including duplicates and each crawl's final page."""
    return read_records(pages, "payload", REVIEW_PAGE)
