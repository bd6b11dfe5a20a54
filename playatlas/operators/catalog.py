"""Selections and enrichments of the app table."""

import json
from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_repeat,
    col,
    collect_list,
    count,
    exists,
    explode,
    from_json,
    get,
    lit,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from playatlas.functions.revenue import app_revenue
from playatlas.functions.tags import (
    TagList,
    distinct_tags,
    tag_vector,
    tags_filter,
    vector_norm,
)
from playatlas.operators.joins import lookup_join

# Maximum number of tags to inline as a literal sent with every task. Larger tag tables are joined instead.
MAX_TAGS_IN_MAP = 2000


def review_summary(apps: DataFrame) -> DataFrame:
    """Flatten the store's review statistics into top-level columns."""
    return apps.select(
        "appid",
        "name",
        "reviews.total_reviews",
        "reviews.percent_positive",
        "release_date",
    )


def paid_apps(apps: DataFrame) -> DataFrame:
    """Return the apps with a price above 0."""
    return apps.filter(col("price") > 0)


def min_reviews(apps: DataFrame, review_min: int) -> DataFrame:
    """Return the apps with at least ``review_min`` store reviews."""
    return apps.filter(col("reviews.total_reviews") >= review_min)


def apps_with_revenue(
    apps: DataFrame, tag_whitelist: TagList = None, tag_blacklist: TagList = None
) -> DataFrame:
    """Return the input to the revenue reports: paid apps that match the tag filter and have a ``revenue_estimate``."""
    eligible_apps = paid_apps(apps).filter(col("reviews.total_reviews").isNotNull())
    if tag_whitelist is not None or tag_blacklist is not None:
        eligible_apps = eligible_apps.filter(
            tags_filter(col("tagids"), tag_whitelist, tag_blacklist)
        )
    return eligible_apps.withColumn("revenue_estimate", app_revenue())


def explode_tags(apps: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per app and distinct ``tagid``, with the given columns."""
    return apps.select(explode(distinct_tags(col("tagids"))).alias("tagid"), *columns)


def tag_sets(apps: DataFrame, *columns: str) -> DataFrame:
    """Return each ``appid`` with its distinct ``tags`` as an array, and the given columns."""
    return apps.select("appid", distinct_tags(col("tagids")).alias("tags"), *columns)


def explode_by_app_tags(df: DataFrame, apps: DataFrame) -> DataFrame:
    """Explode each row by its app's tags, replacing ``appid`` with ``tagid``. Rows fan out only after the join."""
    return (
        lookup_join(df, tag_sets(apps), "appid")
        .withColumn("tagid", explode("tags"))
        .drop("appid", "tags")
    )


def unit_tag_vectors(apps: DataFrame) -> DataFrame:
    """Return ``tags`` by descending weight and their L2-normalized ``weights`` for each app with a weighted tag."""
    tagged = apps.filter(
        exists("tagids", lambda tag: tag["tagid"].isNotNull() & (tag["weight"] > 0))
    )
    vector = col("vector")
    norms = array_repeat(vector_norm(vector), size(vector))
    return tagged.select("appid", tag_vector(col("tagids")).alias("vector")).select(
        "appid",
        vector["tagid"].alias("tags"),
        zip_with(vector["weight"], norms, lambda weight, norm: weight / norm).alias(
            "weights"
        ),
    )


def total_reviews(
    apps: DataFrame, appids: DataFrame | Collection[int] | None = None
) -> DataFrame:
    """Return one row with ``n_apps`` and their total store reviews, optionally restricted to ``appids``."""
    if isinstance(appids, DataFrame):
        apps = apps.join(appids.select("appid").distinct(), "appid", "left_semi")
    elif appids is not None:
        apps = apps.filter(col("appid").isin(*appids))
    return apps.agg(
        count("*").alias("n_apps"),
        F.sum("reviews.total_reviews").alias("total_reviews"),
    )


def _tag_names_via_map(apps: DataFrame, tags: list[Row]) -> DataFrame:
    # Spark map lookups are linear scans, so bucket the names into many small maps, passed as one JSON literal.
    buckets = [{} for _ in range(len(tags) // 4 + 1)]
    for tag in tags:
        buckets[tag.tagid % len(buckets)][tag.tagid] = {"tagname": tag.tagname}
    name_lookup = from_json(
        lit(json.dumps(buckets)), "array<map<string, struct<tagname: string>>>"
    )

    def resolve_tag(tag: Column) -> Column:
        entry = name_lookup[pmod(tag["tagid"], lit(len(buckets)))][
            tag["tagid"].cast("string")
        ]
        return entry.withField("weight", tag["weight"])

    enriched = apps.withColumn(
        "tagnames",
        F.filter(transform("tagids", resolve_tag), lambda tag: tag.isNotNull()),
    )
    return enriched.withColumn("tagnames", when(size("tagnames") > 0, col("tagnames")))


def _tag_names_via_join(apps: DataFrame, tags: DataFrame) -> DataFrame:
    app_tags = apps.select("appid", posexplode("tagids")).select(
        "appid", "pos", "col.tagid", "col.weight"
    )
    entry = struct("pos", struct("tagname", "weight").alias("tag"))
    tag_names = (
        app_tags.join(tags, "tagid")
        .groupBy("appid")
        .agg(sort_array(collect_list(entry))["tag"].alias("tagnames"))
    )
    return apps.join(tag_names, "appid", "left")


def with_tag_names(
    apps: DataFrame, tags: DataFrame, max_tags_in_map: int = MAX_TAGS_IN_MAP
) -> DataFrame:
    """Add ``tagnames``: name and weight of each known tag in the order of ``tagids``, or null if there is none.

    If the tag table has at most ``max_tags_in_map`` rows, a map lookup avoids shuffling the apps.
    """
    tag_rows = tags.take(max_tags_in_map + 1)
    return (
        _tag_names_via_map(apps, tag_rows)
        if len(tag_rows) <= max_tags_in_map
        else _tag_names_via_join(apps, tags)
    )


def apps_view(apps: DataFrame, tags: DataFrame) -> DataFrame:
    """Enrich the catalog with ``revenue_estimate`` and human-readable ``tagnames``."""
    return with_tag_names(apps.withColumn("revenue_estimate", app_revenue()), tags)


def match_filters(
    apps: DataFrame, filters: DataFrame, predicate: Callable[..., Column] = tags_filter
) -> DataFrame:
    """Return one row per app and matching saved tag filter, with the columns of both.

    A filter's join key is the first tag of its whitelist, so it is only evaluated against apps with that tag.
    A filter without a whitelist can match any app, so it joins on a null ``anchor`` key added to every app.
    """
    join_keys = array_append(distinct_tags(col("tagids")), lit(None).cast("bigint"))
    keys_match = col("anchor").eqNullSafe(get("whitelist", 0))
    passes_filter = predicate(col("tagids"), col("whitelist"), col("blacklist"))
    matches = apps.withColumn("anchor", explode(join_keys)).join(
        filters, keys_match & passes_filter
    )
    return matches.select(*filters.columns, *apps.columns)
