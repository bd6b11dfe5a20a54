"""A directory of tables stored with their view definitions, so that any later session can query them by name.

The views and the tag filter are stored next to the tables as plain Spark SQL. They reference the tables by name, so
they reflect the tables' contents at the time the warehouse is opened. No metastore is required.
"""

import posixpath

from pyspark.sql import SparkSession

from playatlas.sources import filesystem
from playatlas.sources.tables import Table

DEFINITIONS_FILE = "views.sql"

# Maps each SQL table name to its directory.
TABLES = {
    "apps": "apps",
    "tags": "store_tags",
    "store_tags": "store_tags",
    "reviews": "reviews",
    "app_shared_reviewers": "app_shared_reviewers",
}


def store_definitions(spark: SparkSession, folder: str, statements: list[str]) -> None:
    """Write the view and function DDL to ``folder``, replacing any existing definitions."""
    script = "".join(f"{statement.strip()};\n\n" for statement in statements)
    filesystem.replace_text(spark, posixpath.join(folder, DEFINITIONS_FILE), script)


def open_warehouse(spark: SparkSession, folder: str) -> None:
    """Register the warehouse's tables, views and functions for ``spark.sql``. Call again to pick up later loads."""
    for view_name, table_dir in TABLES.items():
        Table(spark, folder, table_dir).read().createOrReplaceTempView(view_name)
    for statement in filesystem.read_text(
        spark, posixpath.join(folder, DEFINITIONS_FILE)
    ).split(";\n"):
        if statement.strip():
            spark.sql(statement)
