"""CSV exports for the crawlers and for graph viewers.

An export is a folder at a fixed path containing ``part-00000.csv``, ``part-00001.csv`` and so on. Each file has a
header and the files are numbered in row order, so any CSV reader can load the export.
"""

import posixpath
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from playatlas.concurrency import run_concurrently
from playatlas.sources import filesystem, schemas
from playatlas.sources.filesystem import ManagedFolder

# Use RFC 4180 quoting and disable Spark's trimming and line-ending detection so any name round-trips unchanged.
CSV_OPTIONS = {
    "header": True,
    "enforceSchema": False,
    "escape": '"',
    "multiLine": True,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _part_file_path(export_dir: str, part_number: int) -> str:
    return posixpath.join(export_dir, f"part-{part_number:05d}.csv")


def export_csv(df: DataFrame, export_dir: str) -> DataFrame:
    """Overwrite the export at ``export_dir`` with ``df`` and return a DataFrame that reads it back.

    All files are staged first, so a failed query leaves the previous export intact. Each staged file then replaces the
    corresponding part file. Nothing is deleted: extra part files from the previous export become header-only files.
    """
    spark = df.sparkSession
    staging = ManagedFolder(spark, export_dir, "_stage")
    try:
        df.write.options(**CSV_OPTIONS).csv(staging.path)
        names = [
            name
            for name in filesystem.list_names(spark, staging.path)
            if name.startswith("part-")
        ]
        names.sort(key=lambda name: int(re.search("[0-9]+", name)[0]))
        while filesystem.exists(spark, _part_file_path(export_dir, len(names))):
            names.append(f"header-{len(names)}")
            filesystem.create_text(
                spark,
                posixpath.join(staging.path, names[-1]),
                ",".join(df.columns) + "\n",
            )
        for index, name in enumerate(names):
            filesystem.move_into_place(
                spark,
                posixpath.join(staging.path, name),
                _part_file_path(export_dir, index),
            )
    finally:
        staging.discard()
    return spark.read.options(**CSV_OPTIONS).schema(df.schema).csv(export_dir)


def write_app_list(entries: DataFrame, path: str) -> None:
    """Write the app list that seeds both crawls, overwriting any existing list."""
    export_csv(entries.select(StructType.fromDDL(schemas.APP_LIST_ENTRY).names), path)


def read_app_list(spark: SparkSession, path: str) -> DataFrame:
    """Read an app list from an export or another tool's CSV, matching columns by name. Missing columns are null."""
    if filesystem.exists(spark, _part_file_path(path, 0)):
        return (
            spark.read.options(**CSV_OPTIONS).schema(schemas.APP_LIST_ENTRY).csv(path)
        )
    options_without_line_sep = {
        key: value for key, value in CSV_OPTIONS.items() if key != "lineSep"
    }
    raw_df = spark.read.options(**options_without_line_sep).csv(path)
    schema = StructType.fromDDL(schemas.APP_LIST_ENTRY)
    raw_df = raw_df.withColumns(
        {field.name: lit(None) for field in schema if field.name not in raw_df.columns}
    )
    return raw_df.select(
        [col(field.name).try_cast(field.dataType).alias(field.name) for field in schema]
    )


def export_nodes(nodes: DataFrame, out_dir: str) -> DataFrame:
    """Export map nodes to ``map_nodes``, sorted by id, and return a DataFrame that reads them back."""
    return export_csv(nodes.orderBy("id"), posixpath.join(out_dir, "map_nodes"))


def export_edges(edges: DataFrame, out_dir: str) -> DataFrame:
    """Export map edges to ``map_edges``, sorted by source and target, and return a DataFrame that reads them back."""
    return export_csv(
        edges.orderBy("source", "target"), posixpath.join(out_dir, "map_edges")
    )


def export_graph(nodes: DataFrame, edges: DataFrame, out_dir: str) -> list[DataFrame]:
    """Export the nodes and edges of the games map concurrently."""
    return run_concurrently(
        nodes.sparkSession,
        lambda: export_nodes(nodes, out_dir),
        lambda: export_edges(edges, out_dir),
    )
