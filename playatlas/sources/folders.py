"""Read a crawler's output folder as a ``(file_name, body)`` table, and write rows back out as files."""

from collections.abc import Callable
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    octet_length,
    replace,
    substring_index,
    url_decode,
)
from pyspark.sql.pandas.types import from_arrow_schema

from playatlas.functions.json_text import json_array_size
from playatlas.operators.joins import lookup_join, shuffle_partitions
from playatlas.sources import filesystem, streamed_files
from playatlas.sources.scratch import materialize

# Review files above this size are streamed and split into chunks for parallel parsing.
SPLIT_THRESHOLD_BYTES = 32 << 20
MIN_CHUNKS = 16


def as_landed_files(binary_files: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert the ``path`` and ``content`` columns of Spark's ``binaryFile`` source to ``file_name`` and ``body``."""
    file_name = substring_index("path", "/", -1).alias("file_name")
    return binary_files.select(
        file_name, col("content").cast("string").alias("body"), *extra_columns
    )


def find_empty_files(file_uris: DataFrame, scanned_files: DataFrame) -> DataFrame:
    """Return rows for files that Spark listed, by URL-encoded ``address``, but that are missing from the scan.

    These are the empty files. A killed crawler leaves them behind, so they must be reported.
    """
    file_name = url_decode(
        replace(substring_index("address", "/", -1), lit("+"), lit("%2B"))
    )
    listed_files = file_uris.select(file_name.alias("file_name"), lit("").alias("body"))
    return listed_files.join(
        scanned_files.select("file_name"), "file_name", "left_anti"
    )


def _split_large_files(files: DataFrame, split_threshold: int) -> DataFrame:
    """Split files containing a valid JSON array into chunks, and return the other files unsplit.

    An array is valid if all its chunks are valid and no split produced an empty chunk.
    """

    def apply_reader(df: DataFrame, reader: Callable, schema: pa.Schema) -> DataFrame:
        return df.mapInArrow(
            partial(reader, block_bytes=split_threshold // MIN_CHUNKS),
            from_arrow_schema(schema),
        )

    chunks = materialize(
        apply_reader(files, streamed_files.read_pieces, streamed_files.PIECE).hint(
            "rebalance"
        )
    )
    size = col("size")
    file_window = Window.partitionBy("path")
    min_size = (F.max("piece_no").over(file_window) > 0).cast("int")
    chunk_metadata = materialize(
        chunks.select(
            "path",
            "piece_no",
            json_array_size(col("array").cast("string")).alias("size"),
        )
        .withColumn(
            "is_sound", F.min(coalesce(size, lit(-1))).over(file_window) >= min_size
        )
        .withColumn(
            "element_no",
            (F.sum(size).over(file_window.orderBy("piece_no")) - size).cast("int"),
        )
    )
    valid_chunks = lookup_join(
        chunks, chunk_metadata.where("is_sound"), ["path", "piece_no"]
    )
    corrupt_files = files.join(
        chunk_metadata.where(~col("is_sound") & (col("piece_no") == 0)),
        "path",
        "left_semi",
    )
    unsplit_files = apply_reader(
        corrupt_files, streamed_files.read_damaged, streamed_files.BODY
    )
    split_files = as_landed_files(
        valid_chunks.withColumn("content", concat("array", "ending")), "element_no"
    )
    return split_files.unionByName(
        as_landed_files(unsplit_files), allowMissingColumns=True
    )


def read_landed_folder(
    spark: SparkSession, folder: str, split_threshold: int | None = None
) -> DataFrame:
    """Read one row per file, splitting valid JSON arrays over ``split_threshold`` bytes regardless of formatting.

    Each chunk reads like a file containing a slice of the array. ``element_no`` is the slice's offset in the original
    array, and is null for unsplit files. A corrupt file too large for a Spark string has a null body.
    """
    binary_files = spark.read.format("binaryFile").load(folder)
    empty_files = find_empty_files(
        filesystem.list_input_files(binary_files), as_landed_files(binary_files)
    )
    is_large = col("length") > split_threshold if split_threshold else lit(False)
    files = as_landed_files(binary_files.where(~is_large)).unionByName(empty_files)
    large_files = binary_files.where(is_large).select("path")
    if not large_files.count():
        return files
    chunks = _split_large_files(
        large_files.repartition(shuffle_partitions(large_files)), split_threshold
    )
    return files.unionByName(chunks, allowMissingColumns=True)


def split_large_rows(files: DataFrame, split_threshold: int) -> DataFrame:
    """Split large files in a stored ``(file_name, body)`` table the same way as ``read_landed_folder``."""
    is_large = octet_length("body") > split_threshold
    large_files = (
        files.where(is_large)
        .select("file_name", col("body").cast("binary"))
        .toDF("path", "content")
    )
    if large_files.isEmpty():
        return files
    return files.where(~is_large).unionByName(
        _split_large_files(large_files, split_threshold), allowMissingColumns=True
    )


def has_split_files(files: DataFrame) -> bool:
    """Return whether a file may span multiple rows in a table of landed files."""
    return "element_no" in files.columns


def land_files(df: DataFrame, folder: str) -> None:
    """Write ``(file_name, place, text)`` rows as files, concatenating each file's ``text`` in ``place`` order.

    Each file is streamed through a single task, so it can be of any size. Files are written atomically and
    overwrite existing files of the same name.
    """
    folder = filesystem.make_folder(df.sparkSession, folder)
    sorted_df = df.repartition("file_name").sortWithinPartitions("file_name", "place")
    result_df = sorted_df.mapInArrow(
        partial(streamed_files.write_files, folder=folder), "file_name string"
    )
    result_df.write.format("noop").mode("append").save()
