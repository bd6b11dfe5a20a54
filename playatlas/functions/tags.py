"""Column expressions for an app's array of weighted tags."""

from collections.abc import Sequence

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_except,
    array_intersect,
    array_min,
    arrays_overlap,
    coalesce,
    lit,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
)

TagList = Column | Sequence[int | None] | None

TAGS_FILTER_DDL = """
CREATE OR REPLACE TEMPORARY FUNCTION tags_filter(
    tagids ARRAY<STRUCT<tagid: BIGINT, weight: INT>>, whitelist ARRAY<BIGINT>, blacklist ARRAY<BIGINT>
) RETURNS BOOLEAN
RETURN coalesce(array_size(array_intersect(array_compact(tagids.tagid), whitelist)), 0)
           = coalesce(array_size(whitelist), 0)
       AND NOT coalesce(arrays_overlap(tagids.tagid, blacklist), false)
"""


def _id_array(ids: TagList) -> Column:
    return (
        ids if isinstance(ids, Column) else lit(list(ids or ())).cast("array<bigint>")
    )


def distinct_tags(tagids: Column) -> Column:
    """Return the distinct non-null tag ids, or an empty array for null input."""
    return array_except(coalesce(tagids["tagid"], array()), _id_array([None]))


def tag_vector(tagids: Column) -> Column:
    """Deduplicate tags by id, keeping the highest weight, and sort by weight descending.

    Tags with a null id or without a positive weight are dropped.
    """
    valid_tags = transform(
        F.filter(tagids, lambda tag: tag["tagid"].isNotNull() & (tag["weight"] > 0)),
        lambda tag: struct(tag["weight"].alias("weight"), tag["tagid"].alias("tagid")),
    )
    return aggregate(
        sort_array(coalesce(valid_tags, array()), asc=False),
        array().cast("array<struct<weight: int, tagid: bigint>>"),
        lambda acc, tag: when(
            array_contains(acc["tagid"], tag["tagid"]), acc
        ).otherwise(array_append(acc, tag)),
    )


def vector_norm(vector: Column) -> Column:
    """Compute the Euclidean (L2) norm of a tag vector."""
    return sqrt(
        aggregate(
            vector["weight"], lit(0.0), lambda acc, weight: acc + F.pow(weight, 2)
        )
    )


def main_tag(tagids: Column) -> Column:
    """Return the tag id with the highest weight. Null weights sort last, and ties go to the smallest id."""
    sort_keys = transform(
        F.filter(tagids, lambda tag: tag["tagid"].isNotNull()),
        lambda tag: struct(
            tag["weight"].isNull(),
            -tag["weight"].cast("bigint"),
            tag["tagid"].alias("tagid"),
        ),
    )
    return array_min(sort_keys)["tagid"]


def has_all_tags(tagids: Column, whitelist: TagList) -> Column:
    """Check whether every whitelist tag is present.

    A null or empty whitelist always matches. One that contains nulls or duplicates never does.
    """
    required = coalesce(_id_array(whitelist), array())
    return size(array_intersect(distinct_tags(tagids), required)) == size(required)


def has_no_tags(tagids: Column, blacklist: TagList) -> Column:
    """Check that no blacklist tag is present. Nulls in the blacklist are ignored."""
    return ~coalesce(arrays_overlap(tagids["tagid"], _id_array(blacklist)), lit(False))


def tags_filter(
    tagids: Column, whitelist: TagList = None, blacklist: TagList = None
) -> Column:
    """Check whether an app has every whitelist tag and no blacklist tag. The result is never null."""
    return has_all_tags(tagids, whitelist) & has_no_tags(tagids, blacklist)


def register_tags_filter(spark: SparkSession) -> None:
    """Register ``tags_filter`` as a SQL function. Spark inlines it, so it costs no more than the column expression."""
    spark.sql(TAGS_FILTER_DDL)
