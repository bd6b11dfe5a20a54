"""Charts of app review counts and ratings."""

from pyspark.sql import DataFrame, SparkSession

from playatlas.operators import distributions
from playatlas.plans.charts.output import write_chart
from playatlas.sources.datasets import read_table


def review_histogram(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_value: int = distributions.HISTOGRAM_MAX,
    bin_width: int = distributions.HISTOGRAM_BIN_WIDTH,
) -> DataFrame:
    """Count apps by store review count, in equal-width bins."""
    histogram = distributions.review_histogram(
        read_table(spark, data_dir, "apps"), max_value, bin_width
    )
    return write_chart(histogram, out_dir, "review_histogram")


def review_heatmap(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    review_min: int = 0,
    review_max: int = -1,
    scale: str = "linear",
) -> DataFrame:
    """Count apps on a grid of review count against percent positive. The scale is ``linear`` or ``log``."""
    cells = distributions.review_heatmap(
        read_table(spark, data_dir, "apps"), review_min, review_max, scale
    )
    return write_chart(cells, out_dir, f"review_heatmap_{scale}")


def review_heatmap_linear(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    review_min: int = 100,
    review_max: int = 10_000,
) -> DataFrame:
    """Chart rating against review count for mid-sized apps, on a linear axis."""
    return review_heatmap(spark, data_dir, out_dir, review_min, review_max, "linear")


def review_heatmap_log(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    review_min: int = 10,
    review_max: int = -1,
) -> DataFrame:
    """Chart rating against review count on a logarithmic axis, by default up to the largest count."""
    return review_heatmap(spark, data_dir, out_dir, review_min, review_max, "log")
