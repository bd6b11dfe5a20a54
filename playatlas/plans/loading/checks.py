"""Load previews, detection of unapplied edits, and data quality checks on the stored tables."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_size,
    coalesce,
    col,
    count_distinct,
    count_if,
    desc_nulls_last,
    lit,
    nullif,
    sha2,
    size,
    sort_array,
    unhex,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from playatlas.functions.store_fields import ANONYMOUS_STEAMID
from playatlas.functions.tags import distinct_tags
from playatlas.operators.catalog import explode_tags
from playatlas.operators.joins import global_aggregate
from playatlas.operators.keyed import LOAD_ORDER, latest_per_key
from playatlas.operators.normalize import filter_accepted
from playatlas.operators.ranking import first_per_key
from playatlas.plans.loading.loaders import parse_landed_records
from playatlas.sources import schemas
from playatlas.sources.datasets import read_table
from playatlas.sources.scratch import materialize


def _field_changed(field: str) -> Column:
    return ~col(f"old_{field}").eqNullSafe(col(f"new_{field}"))


def preview_landed_apps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every valid store item as a typed row with its source position, including versions that a load drops."""
    return filter_accepted(parse_landed_records(spark, data_dir, "store_item_files"))


def preview_landed_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every valid review as a typed row with its source position, including duplicates that a load drops."""
    columns = StructType.fromDDL(schemas.TABLES["reviews"]).names
    return filter_accepted(
        parse_landed_records(spark, data_dir, "review_files")
    ).select(*LOAD_ORDER, *columns)


def catalog_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview a catalog load: the new apps, and those whose name, price, review count or tags would change."""

    def select_diff_columns(apps: DataFrame, prefix: str) -> DataFrame:
        return apps.select(
            "appid",
            col("name").alias(f"{prefix}_name"),
            col("price").alias(f"{prefix}_price"),
            col("reviews.total_reviews").alias(f"{prefix}_count"),
            sort_array(distinct_tags(col("tagids"))).alias(f"{prefix}_tags"),
        )

    landed = latest_per_key(
        filter_accepted(parse_landed_records(spark, data_dir, "store_item_files")),
        "appid",
    )
    old_tags = coalesce("old_tags", array())
    return (
        select_diff_columns(landed, "new")
        .join(
            select_diff_columns(read_table(spark, data_dir, "apps"), "old"),
            "appid",
            "left",
        )
        .filter(
            _field_changed("name")
            | _field_changed("price")
            | _field_changed("count")
            | _field_changed("tags")
        )
        .select(
            "appid",
            when(col("old_tags").isNull(), "new").otherwise("changed").alias("status"),
            *(
                f"{prefix}_{field}"
                for field in ("name", "price", "count")
                for prefix in ("old", "new")
            ),
            array_except("new_tags", old_tags).alias("tags_added"),
            array_except(old_tags, "new_tags").alias("tags_removed"),
        )
    )


def missed_review_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored reviews with a newer edit in the landed files, which the insert-only load never applies.

    Review text is compared by SHA-256 digest to avoid shuffling the full text.
    """

    def build_version_columns(prefix: str) -> list[Column]:
        return [
            col("timestamp_updated").alias(f"{prefix}_updated"),
            col("voted_up").alias(f"{prefix}_voted_up"),
            unhex(sha2("review", 256)).alias(f"{prefix}_text"),
        ]

    valid_reviews = filter_accepted(
        parse_landed_records(spark, data_dir, "review_files")
    )
    landed = valid_reviews.select(
        "recommendationid", *LOAD_ORDER, *build_version_columns("new")
    )
    latest = first_per_key(
        landed, "recommendationid", [desc_nulls_last("new_updated"), *LOAD_ORDER]
    )
    return (
        read_table(spark, data_dir, "reviews")
        .select("recommendationid", "appid", *build_version_columns("old"))
        .join(materialize(latest), "recommendationid")
        .filter(col("old_updated") < col("new_updated"))
        .select(
            "recommendationid",
            "appid",
            *(
                f"{prefix}_{field}"
                for field in ("updated", "voted_up")
                for prefix in ("old", "new")
            ),
            (col("old_voted_up") != col("new_voted_up"))
            .eqNullSafe(True)
            .alias("vote_flipped"),
            _field_changed("text").alias("text_changed"),
        )
    )


def _count_review_violations(reviews: DataFrame, apps: DataFrame) -> DataFrame:
    steamid = nullif(col("author.steamid"), lit(ANONYMOUS_STEAMID))
    per_app = reviews.groupBy("appid").agg(
        F.count("*").alias("n_rows"),
        F.count(steamid).alias("n_identified"),
        count_distinct(steamid).alias("n_reviewers"),
        count_if(col("timestamp_updated") < col("timestamp_created")).alias(
            "n_backdated"
        ),
    )
    counts = {
        "n_rows": col("n_rows"),
        "review_without_app": when(col("in_catalog").isNull(), col("n_rows")),
        "review_without_reviewer": col("n_rows") - col("n_identified"),
        "repeat_review": col("n_identified") - col("n_reviewers"),
        "updated_before_created": col("n_backdated"),
    }
    return per_app.join(
        apps.select("appid", lit(True).alias("in_catalog")), "appid", "left"
    ).agg(*(zeroifnull(F.sum(count)).alias(name) for name, count in counts.items()))


def _count_app_violations(apps: DataFrame, tags: DataFrame) -> DataFrame:
    unknown_tags = explode_tags(apps, "appid").join(tags, "tagid", "left_anti")
    has_duplicate_tags = array_size(array_compact("tagids.tagid")) > size(
        distinct_tags(col("tagids"))
    )
    counts = apps.agg(
        F.count("*").alias("n_rows"), count_if(has_duplicate_tags).alias("repeated_tag")
    )
    return counts.withColumn(
        "unknown_tag", global_aggregate(unknown_tags, count_distinct("appid"))
    )


def _count_tag_violations(tags: DataFrame, apps: DataFrame) -> DataFrame:
    used_tags = explode_tags(apps).distinct().withColumn("used", lit(True))
    return tags.join(used_tags, "tagid", "left").agg(
        F.count("*").alias("n_rows"), count_if(col("used").isNull()).alias("unused_tag")
    )


def table_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orphaned ids, duplicates and inconsistent timestamps that the tables' keys don't prevent."""
    reviews, apps, tags = (
        read_table(spark, data_dir, name) for name in ("reviews", "apps", "store_tags")
    )
    per_table = (
        _count_review_violations(reviews, apps),
        _count_app_violations(apps, tags),
        _count_tag_violations(tags, apps),
    )
    checks = (
        violations.unpivot("n_rows", None, "check_name", "n_bad")
        for violations in per_table
    )
    return reduce(DataFrame.unionByName, checks).select("check_name", "n_bad", "n_rows")
