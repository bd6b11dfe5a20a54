"""The streaming jobs' sink tables and their merge functions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from playatlas.operators.keyed import latest_per_key
from playatlas.operators.ranking import first_per_key
from playatlas.operators.sessions import merge_sessions
from playatlas.sources.tables import Table
from playatlas.streaming.running_table import MergeFunction, RunningTable

# Sort order for deduplicating crawled reviews: the first version is kept.
FETCH_ORDER = ("fetched_at", "appid", "page_no", "position")


def make_sum_merge(*keys: str) -> MergeFunction:
    """Return a merge function for partial counts that groups by ``keys`` and sums all other columns."""

    def merge(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(
            *(
                F.sum(column).alias(column)
                for column in df.columns
                if column not in keys
            )
        )

    return merge


def _count_table_spec(*keys: str) -> tuple[Sequence[str], MergeFunction]:
    return keys, make_sum_merge(*keys)


# Maps each table name to its key columns and the function that merges rows with the same key.
TABLES: dict[str, tuple[Sequence[str], MergeFunction]] = {
    "new_reviews": (
        ["recommendationid"],
        lambda df: first_per_key(df, "recommendationid", FETCH_ORDER),
    ),
    "current_apps": (["appid"], lambda df: latest_per_key(df, "appid")),
    "crawl_progress": (
        ["appid"],
        lambda df: first_per_key(df, "appid", [desc("batch_id")]),
    ),
    "daily_votes": _count_table_spec("appid", "day"),
    "tag_activity": _count_table_spec("tagid", "window_start"),
    "reviewer_sessions": (["steamid"], merge_sessions),
    "link_pairs": _count_table_spec("appid1", "appid2"),
    "link_totals": _count_table_spec("appid"),
    "link_members": (["bucket", "group", "item"], lambda df: df.distinct()),
}


def open_incremental_table(
    spark: SparkSession, out_dir: str, name: str
) -> RunningTable:
    """Open a sink table by name. Any session can ``read()`` it, even while its stream is running."""
    return RunningTable(Table(spark, out_dir, name), *TABLES[name])
