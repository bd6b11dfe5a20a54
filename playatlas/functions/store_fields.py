"""Column expressions that normalize raw store item and review fields to the table schemas."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, lit, struct, transform, when

from playatlas.functions.dates import epoch_to_timestamp
from playatlas.functions.json_text import variant_as_string

# Placeholder for reviews with no reviewer id.
ANONYMOUS_STEAMID = 0

AUTHOR_COUNT_FIELDS = (
    "num_games_owned",
    "num_reviews",
    "playtime_forever",
    "playtime_last_two_weeks",
    "playtime_at_review",
)


def _zero_if_absent(field: Column, numeric_type: str) -> Column:
    """Cast a variant to a number. A missing key means 0 in store data; JSON nulls and invalid values become null."""
    return (
        when(field.isNull(), "0")
        .otherwise(variant_as_string(field))
        .try_cast(numeric_type)
    )


def summary_struct(item: Column) -> Column:
    """Extract the store-provided review summary from a raw item. The struct itself is never null."""
    summary = item["reviews"]["summary_filtered"]
    return struct(
        _zero_if_absent(summary["review_count"], "int").alias("total_reviews"),
        _zero_if_absent(summary["percent_positive"], "int").alias("percent_positive"),
        _zero_if_absent(summary["review_score"], "int").alias("review_score"),
    )


def price_from_cents(cents: Column) -> Column:
    """Convert a raw price in cents to exact decimal dollars. A missing price means the item is free."""
    return (_zero_if_absent(cents, "decimal(20,4)") * lit(Decimal("0.01"))).try_cast(
        "decimal(12,2)"
    )


def item_arrays(item: Column) -> list[Column]:
    """Extract ``tagids``, ``publishers`` and ``developers`` from a raw item as non-null arrays, preserving order."""

    def parse_tag(tag: Column) -> Column:
        return struct(
            variant_as_string(tag, "$.tagid").try_cast("bigint").alias("tagid"),
            variant_as_string(tag, "$.weight").try_cast("int").alias("weight"),
        )

    arrays = {"tagids": transform(item["tags"], parse_tag)}
    for role in ("publishers", "developers"):
        arrays[role] = transform(
            item["basic_info"][role],
            lambda company: variant_as_string(company, "$.name"),
        )
    return [coalesce(values, array()).alias(name) for name, values in arrays.items()]


def author_struct(review: Column) -> Column:
    """Extract a raw review's author as a non-null struct. Missing or invalid ids become ``ANONYMOUS_STEAMID``."""
    author = review["author"]
    return struct(
        coalesce(author["steamid"].try_cast("bigint"), lit(ANONYMOUS_STEAMID)).alias(
            "steamid"
        ),
        *(author[name].try_cast("int").alias(name) for name in AUTHOR_COUNT_FIELDS),
        epoch_to_timestamp(author["last_played"]).alias("last_played"),
    )
