"""Store rejected input for inspection, in one table per source under ``quarantine/``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2, struct, to_json, unhex

from playatlas.sources.tables import Table


def quarantine_table(spark: SparkSession, out_dir: str, source: str) -> Table:
    """Return the table of rejected records for ``source``."""
    return Table(spark, out_dir, "quarantine", source)


def quarantine(rejects: DataFrame, out_dir: str, source: str) -> None:
    """Append rejected records with their location, ``reason`` and ``raw`` text, skipping any already quarantined."""
    table = quarantine_table(rejects.sparkSession, out_dir, source)
    if table.exists():
        digest = unhex(sha2(to_json(struct(*rejects.columns)), 256)).alias("digest")
        rejects = (
            rejects.select("*", digest)
            .join(table.read().select(digest), "digest", "left_anti")
            .drop("digest")
        )
    table.append(rejects)
