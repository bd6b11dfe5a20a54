"""Writer for chart tables."""

from pyspark.sql import DataFrame

from playatlas.sources.scratch import output_folder
from playatlas.sources.tables import Table


def write_chart(df: DataFrame, out_dir: str | None, name: str) -> DataFrame:
    """Overwrite the table ``charts/<name>`` and return the written rows."""
    spark = df.sparkSession
    return Table(spark, output_folder(spark, out_dir), "charts", name).replace(df)
