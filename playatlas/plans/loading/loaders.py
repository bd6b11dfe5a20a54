"""Load jobs for tags, apps and reviews.

Each job parses its input once, quarantines invalid records, and updates its table in a single commit. Files
are therefore applied atomically, and loads are idempotent: an interrupted or completed load is safe to rerun.
A table that doesn't exist in ``out_dir`` yet is bootstrapped from the one in ``data_dir``.
"""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from playatlas.concurrency import run_concurrently
from playatlas.operators.crawl import pages_of_finished_crawls
from playatlas.operators.keyed import (
    LOAD_ORDER,
    select_new_reviews,
    upsert_apps,
    upsert_tags,
)
from playatlas.operators.normalize import (
    filter_accepted,
    normalize_apps,
    normalize_reviews,
    normalize_tags,
    select_rejected,
)
from playatlas.operators.ranking import Order
from playatlas.sources.datasets import (
    open_or_bootstrap_table,
    read_documents,
    read_table,
)
from playatlas.sources.landed import (
    read_review_files,
    read_store_items,
    read_tags,
    union_review_pages,
)
from playatlas.sources.quarantine import quarantine, quarantine_table
from playatlas.sources.scratch import materialize, output_folder, temporary_scratch
from playatlas.sources.tables import Table

PARSERS = {
    "tag_list_files": (read_tags, normalize_tags),
    "store_item_files": (read_store_items, normalize_apps),
    "review_files": (read_review_files, normalize_reviews),
}

FILE_KEY = ("file_name",)

BatchWriter = Callable[[DataFrame], object]


def parse_landed_records(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    """Parse one landing folder into typed records, including both accepted and rejected rows."""
    read, normalize = PARSERS[source]
    return normalize(read(read_documents(spark, data_dir, source)))


def _write_and_quarantine(
    parsed: DataFrame,
    out_dir: str,
    source: str,
    write_batch: BatchWriter,
    document_key: Sequence[str] = FILE_KEY,
) -> None:
    """Write accepted rows, and quarantine rejected rows with the key columns of their source document."""
    run_concurrently(
        parsed.sparkSession,
        lambda: quarantine(select_rejected(parsed, *document_key), out_dir, source),
        lambda: write_batch(filter_accepted(parsed)),
    )


def _load(
    parsed: DataFrame,
    out_dir: str,
    source: str,
    write_batch: BatchWriter,
    document_key: Sequence[str] = FILE_KEY,
) -> None:
    with temporary_scratch():
        _write_and_quarantine(
            materialize(parsed), out_dir, source, write_batch, document_key
        )


def _append_new_reviews(
    table: Table, batch: DataFrame, order: Order = LOAD_ORDER
) -> None:
    table.append(
        select_new_reviews(table.read(), batch, order).sortWithinPartitions("appid")
    )


def append_landed_reviews(table: Table, parsed: DataFrame, out_dir: str) -> None:
    """Append new reviews from parsed review files to ``table``, and quarantine rejected rows."""
    _write_and_quarantine(
        parsed, out_dir, "review_files", lambda batch: _append_new_reviews(table, batch)
    )


def load_tags(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the downloaded tag lists into ``store_tags``, keeping each tag's latest name, and return the table."""
    out_dir = output_folder(spark, out_dir)
    table = open_or_bootstrap_table(spark, data_dir, out_dir, "store_tags")
    parsed = parse_landed_records(spark, data_dir, "tag_list_files")
    _load(
        parsed,
        out_dir,
        "tag_list_files",
        lambda batch: table.replace(upsert_tags(table.read(), batch)),
    )
    return table.read()


def load_apps(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the landed store items into ``apps`` and return the table. The latest version replaces the entire row."""
    out_dir = output_folder(spark, out_dir)
    table = open_or_bootstrap_table(spark, data_dir, out_dir, "apps")
    parsed = parse_landed_records(spark, data_dir, "store_item_files")
    _load(
        parsed,
        out_dir,
        "store_item_files",
        lambda batch: table.replace(upsert_apps(table.read(), batch)),
    )
    return table.read()


def load_reviews(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append the landed reviews that are not yet in ``reviews``, and return the table.

    Deduplication reads only the IDs of existing reviews, and no existing rows are rewritten.
    """
    out_dir = output_folder(spark, out_dir)
    table = open_or_bootstrap_table(spark, data_dir, out_dir, "reviews")
    with temporary_scratch():
        append_landed_reviews(
            table,
            materialize(parse_landed_records(spark, data_dir, "review_files")),
            out_dir,
        )
    return table.read()


def load_review_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append new reviews to ``reviews`` directly from the pages of finished crawls, and return the table.

    Equivalent to assembling the review files and loading them, but an app's reviews never need to fit in a
    single file or task.
    """
    out_dir = output_folder(spark, out_dir)
    table = open_or_bootstrap_table(spark, data_dir, out_dir, "reviews")
    pages = pages_of_finished_crawls(read_table(spark, data_dir, "review_pages"))
    page_key = ("file_name", "page_no")
    parsed = normalize_reviews(union_review_pages(pages))
    _load(
        parsed,
        out_dir,
        "review_page_elements",
        lambda batch: _append_new_reviews(table, batch, [*page_key, "position"]),
        page_key,
    )
    return table.read()


def load_rejects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List every file and record that the three file loads would reject, without loading anything.

    The same rows are written to the ``quarantine/all_files`` table along with their raw text.
    """
    rejects_by_source = (
        select_rejected(
            parse_landed_records(spark, data_dir, source).withColumn(
                "source", lit(source)
            ),
            "source",
            "file_name",
        )
        for source in PARSERS
    )
    table = quarantine_table(spark, output_folder(spark, out_dir), "all_files")
    return table.replace(reduce(DataFrame.unionByName, rejects_by_source)).drop("raw")
