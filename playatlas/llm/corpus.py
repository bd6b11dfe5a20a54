"""Helpers for reading, batch processing and filtering a corpus."""

import posixpath
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col, lit
from pyspark.sql.types import StructType

from playatlas.sources.datasets import repartition_small_scan
from playatlas.sources.scratch import materialize

# Broadcast up to this many ids (about 50 MB in memory). Larger sets use a shuffle join.
MAX_BROADCAST_IDS = 1_000_000

# Arrow batches can reach 64 MB by default, and a task holds several copies outside Spark-managed memory.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4_000_000


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``, repartitioning small scans so that expensive work uses all cores."""
    return repartition_small_scan(
        spark.read.parquet(posixpath.join(data_dir, f"{name}.parquet"))
    )


def select_texts(documents: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id`` cast to long, ``text`` with nulls replaced by empty strings, and any ``extra_cols``."""
    return documents.select(
        col("doc_id").cast("long"), coalesce("text", lit("")).alias("text"), *extra_cols
    )


def map_batches(df: DataFrame, func: Callable, schema: StructType | str) -> DataFrame:
    """Run ``mapInArrow`` on small batches. Sets the session-wide batch size unless it is already configured."""
    if df.sparkSession.conf.get(BATCH_BYTES_SETTING, None) is None:
        df.sparkSession.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    return df.mapInArrow(func, schema)


def _id_set(df: DataFrame) -> DataFrame:
    ids = materialize(df.select("doc_id").distinct())
    return broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids


def filter_by_doc_ids(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """Keep the documents whose ``doc_id`` is in ``ids``. Small id sets are broadcast to avoid shuffling the text."""
    return documents.join(_id_set(ids), "doc_id", "left_semi").select(documents["*"])


def without(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """Drop the documents whose ``doc_id`` is in ``ids``. Small id sets are broadcast to avoid shuffling the text."""
    return documents.join(_id_set(ids), "doc_id", "left_anti").select(documents["*"])
