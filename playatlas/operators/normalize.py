"""Normalize the records read by ``sources.landed`` into typed rows.

Each normalizer preserves the lineage and rejection columns, so a single pass over the JSON feeds both
the target table and the quarantine.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from playatlas.functions.dates import epoch_to_timestamp
from playatlas.functions.json_text import as_boolean, variant_as_string
from playatlas.functions.store_fields import (
    author_struct,
    item_arrays,
    price_from_cents,
    summary_struct,
)

REVIEW_FLAGS = (
    "steam_purchase",
    "received_for_free",
    "written_during_early_access",
    "primarily_steam_deck",
)


def _cast_numeric_field(name: str, data_type: str = "bigint") -> Column:
    return col("record")[name].try_cast(data_type).alias(name)


def _flatten_records(records: DataFrame, *columns: Column) -> DataFrame:
    return records.select("*", *columns).drop("record")


def filter_accepted(df: DataFrame) -> DataFrame:
    """Return the rows that passed validation."""
    return df.filter(col("reason").isNull()).drop("reason", "raw")


def select_rejected(df: DataFrame, *document_keys: str) -> DataFrame:
    """Return rejected rows with their ``document_keys`` columns, ``position``, ``reason`` and ``raw`` text."""
    return df.filter(col("reason").isNotNull()).select(
        *document_keys, "position", "reason", "raw"
    )


def elements(df: DataFrame) -> DataFrame:
    """Return every element of the valid documents, whether accepted or rejected."""
    return df.filter(col("position") >= 0)


def normalize_app_list(records: DataFrame) -> DataFrame:
    """Convert raw app list entries to the app list schema."""
    name = col("record.name").alias("name")
    return _flatten_records(
        records,
        _cast_numeric_field("appid"),
        name,
        _cast_numeric_field("last_modified"),
        _cast_numeric_field("price_change_number"),
    )


def normalize_tags(records: DataFrame) -> DataFrame:
    """Convert raw tags to the tag table schema."""
    return _flatten_records(
        records, _cast_numeric_field("tagid"), col("record.name").alias("tagname")
    )


def normalize_apps(records: DataFrame) -> DataFrame:
    """Convert raw store items to the app table schema. The store uses 0 for an unknown release date."""
    item = col("record")
    return _flatten_records(
        records,
        _cast_numeric_field("appid"),
        item["name"].alias("name"),
        summary_struct(item).alias("reviews"),
        epoch_to_timestamp(
            item["release"]["steam_release_date"], zero_is_null=True
        ).alias("release_date"),
        *item_arrays(item),
        price_from_cents(item["best_purchase_option"]["final_price_in_cents"]).alias(
            "price"
        ),
    )


def normalize_reviews(records: DataFrame) -> DataFrame:
    """Convert raw reviews to the review table schema. ``appid`` comes from the source file or page."""
    review = col("record")
    return _flatten_records(
        records,
        _cast_numeric_field("recommendationid"),
        author_struct(review).alias("author"),
        review["review"].alias("review"),
        *(
            epoch_to_timestamp(review[name]).alias(name)
            for name in ("timestamp_created", "timestamp_updated")
        ),
        _cast_numeric_field("votes_funny"),
        variant_as_string(review["weighted_vote_score"])
        .try_cast("decimal(38,20)")
        .alias("weighted_vote_score"),
        _cast_numeric_field("comment_count", "int"),
        *(as_boolean(review[name]).alias(name) for name in ("voted_up", *REVIEW_FLAGS)),
    )
