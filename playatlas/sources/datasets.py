"""Resolve a job's input tables in a data folder.

A table ``name`` resolves, in order of precedence, to a table written by the jobs at ``<name>/``, Parquet data at
``<name>.parquet``, or, for the three landed file types, a folder of raw files at ``<name>/``. This lets one
job's output folder serve as the next job's data folder.
"""

import posixpath
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from playatlas.sources import filesystem, schemas
from playatlas.sources.folders import (
    SPLIT_THRESHOLD_BYTES,
    as_landed_files,
    find_empty_files,
    read_landed_folder,
    split_large_rows,
)
from playatlas.sources.tables import Table

# A file up to this size likely has a single row group, which only one task can read.
SMALL_SCAN_BYTES_PER_CORE = 8 << 20

# Approximate compression ratio of indented JSON stored in Parquet.
JSON_COMPRESSION_RATIO = 10


def parquet_paths(spark: SparkSession, data_dir: str, name: str) -> list[str] | None:
    """Return the table's Parquet paths, or None if it isn't stored as Parquet."""
    table = Table(spark, data_dir, name)
    if table.exists():
        return table.paths()
    parquet_path = filesystem.qualify_path(
        spark, posixpath.join(data_dir, f"{name}.parquet")
    )
    return [parquet_path] if filesystem.exists(spark, parquet_path) else None


def _landed_folder(spark: SparkSession, data_dir: str, name: str) -> str:
    folder = posixpath.join(data_dir, name)
    if schemas.TABLES[name] != schemas.LANDED_FILE or not filesystem.exists(
        spark, folder
    ):
        raise FileNotFoundError(f"{data_dir} holds no table {name}")
    return folder


def _estimate_scan_bytes(df: DataFrame) -> int:
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` with its declared schema. Large review files are split into chunks for parallel parsing."""
    paths = parquet_paths(spark, data_dir, name)
    split_threshold = SPLIT_THRESHOLD_BYTES if name == "review_files" else None
    if paths is None:
        return read_landed_folder(
            spark, _landed_folder(spark, data_dir, name), split_threshold
        )
    df = spark.read.schema(schemas.TABLES[name]).parquet(*paths)
    may_have_large_rows = (
        split_threshold
        and _estimate_scan_bytes(df) * JSON_COMPRESSION_RATIO > split_threshold
    )
    return split_large_rows(df, split_threshold) if may_have_large_rows else df


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a small scan that has too few files to use all cores. Call before expensive per-row work."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    is_small = _estimate_scan_bytes(df) <= cores * SMALL_SCAN_BYTES_PER_CORE
    return (
        df.repartition(cores) if is_small and 2 * len(df.inputFiles()) <= cores else df
    )


def read_documents(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table of JSON documents, repartitioning if needed so parsing uses all cores."""
    return repartition_small_scan(read_table(spark, data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int
) -> DataFrame:
    """Read the Parquet table or landed folder ``name`` as a file stream."""
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    # By default the source ignores files a week older than the newest one, but late data must be processed.
    reader = reader.option("maxFileAge", "36500d")
    if filesystem.exists(spark, posixpath.join(data_dir, f"{name}.parquet")):
        # The streaming source rejects a path to a single file but accepts a glob that matches it.
        pattern = posixpath.join(
            re.sub(r"([][{}*?\\])", r"\\\1", data_dir), f"{{{name}.parquet}}"
        )
        return reader.schema(schemas.TABLES[name]).parquet(pattern)
    if Table(spark, data_dir, name).exists():
        raise ValueError(
            f"{name} in {data_dir} is a written table; a stream would see its uncommitted files"
        )
    binary_file_schema = (
        "path string, modificationTime timestamp, length bigint, content binary"
    )
    folder = _landed_folder(spark, data_dir, name)
    return as_landed_files(
        reader.format("binaryFile").schema(binary_file_schema).load(folder)
    )


def with_empty_files(
    batch_df: DataFrame, data_dir: str, name: str, checkpoint_dir: str, batch_id: int
) -> DataFrame:
    """Add rows for a micro-batch's empty landed files, which produce no rows but appear in the source log."""
    spark = batch_df.sparkSession
    if filesystem.exists(spark, posixpath.join(data_dir, f"{name}.parquet")):
        return batch_df
    log_paths = (
        posixpath.join(checkpoint_dir, "sources", "0", f"{batch_id}{suffix}")
        for suffix in ("", ".compact")
    )
    log = spark.read.schema("path string, batchId bigint").json(
        [p for p in log_paths if filesystem.exists(spark, p)]
    )
    return batch_df.unionByName(
        find_empty_files(
            log.filter(log.batchId == batch_id).select("path").toDF("address"), batch_df
        )
    )


def open_or_bootstrap_table(
    spark: SparkSession, data_dir: str, out_dir: str, name: str
) -> Table:
    """Open table ``name`` in ``out_dir``. If it is missing, bootstrap it from any Parquet there or in ``data_dir``."""
    table = Table(spark, out_dir, name)
    if not table.exists():
        existing_paths = (
            parquet_paths(spark, out_dir, name)
            or parquet_paths(spark, data_dir, name)
            or []
        )
        table.adopt(existing_paths, StructType.fromDDL(schemas.TABLES[name]))
    return table
