"""Upserts and insert-only merges of a batch into a keyed table.

The target table is only joined against the batch's keys. As long as those are under Spark's broadcast
threshold, the target table isn't shuffled.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from playatlas.operators.ranking import Order, first_per_key

# Write order is defined by file name (in byte order), then by record position within the file.
LOAD_ORDER = ("file_name", "position")


def latest_per_key(batch: DataFrame, key: str) -> DataFrame:
    """Return the latest record for each key, by load order."""
    return first_per_key(batch, key, [desc(column) for column in LOAD_ORDER])


def upsert(target: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Upsert ``batch`` into ``target``. The latest record for each key replaces the whole row, including nulls."""
    unchanged = target.join(batch.select(key).distinct(), key, "left_anti")
    return unchanged.unionByName(latest_per_key(batch, key).select(target.columns))


def first_per_new_key(
    target: DataFrame, batch: DataFrame, key: str, order: Order
) -> DataFrame:
    """Return the first record in ``batch`` for each key not yet in ``target``."""
    existing_keys = target.select(key).join(
        batch.select(key).distinct(), key, "left_semi"
    )
    return first_per_key(batch, key, order).join(existing_keys, key, "left_anti")


def upsert_apps(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert a batch of landed apps into the app table."""
    return upsert(target, batch, "appid")


def upsert_tags(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert a batch of landed tags into the tag table."""
    return upsert(target, batch, "tagid")


def select_new_reviews(
    target: DataFrame, batch: DataFrame, order: Order = LOAD_ORDER
) -> DataFrame:
    """Return the reviews to append to the review table. The first write wins, so edits are never applied."""
    return first_per_new_key(target, batch, "recommendationid", order).select(
        target.columns
    )


def insert_new_reviews(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Return the review table with the new reviews from a landed batch appended."""
    return target.unionByName(select_new_reviews(target, batch))
