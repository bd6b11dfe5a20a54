"""Review count and revenue distributions for charts. Empty bins and cells are omitted."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, least, lit

from playatlas.functions.scales import (
    bin_index,
    geometric_bin_starts,
    linear_bin_starts,
)
from playatlas.operators.catalog import min_reviews, review_summary
from playatlas.operators.quantiles import DECILES, exact_quantiles
from playatlas.operators.ranking import with_position

# The histogram's default range and bin width, in reviews.
HISTOGRAM_MAX, HISTOGRAM_BIN_WIDTH = 100_000, 500

# Heatmap dimensions: review count bins by percent positive bins.
HEATMAP_COLUMNS, HEATMAP_ROWS = 99, 100


def value_bounds(df: DataFrame, column: Column | str) -> DataFrame:
    """Return one row with the column's minimum (``lo``) and maximum (``hi``)."""
    return df.agg(F.min(column).alias("lo"), F.max(column).alias("hi"))


def review_histogram(
    apps: DataFrame,
    max_value: int = HISTOGRAM_MAX,
    bin_width: int = HISTOGRAM_BIN_WIDTH,
) -> DataFrame:
    """Count apps per store review count bin. Bins cover 0 to at least ``max_value``; the last is right-inclusive."""
    if max_value <= 0 or bin_width <= 0:
        raise ValueError("the maximum and the bin width must be positive")
    n_bins = -(-max_value // bin_width)
    n_reviews = col("total_reviews")
    bin_start = col("bin").cast("bigint") * bin_width
    return (
        review_summary(apps)
        .filter(n_reviews.between(0, n_bins * bin_width))
        .groupBy(
            least(floor(n_reviews / bin_width), lit(n_bins - 1))
            .cast("int")
            .alias("bin")
        )
        .agg(count("*").alias("n_apps"))
        .select(
            "bin", bin_start.alias("lo"), (bin_start + bin_width).alias("hi"), "n_apps"
        )
    )


def review_heatmap(
    apps: DataFrame, review_min: int = 0, review_max: int = -1, scale: str = "linear"
) -> DataFrame:
    """Count apps with ``review_min`` to ``review_max`` store reviews, binned by review count and percent positive.

    A linear axis starts at 0, a log axis at ``max(review_min, 1)``. A negative ``review_max`` uses the
    catalog's maximum review count; if that doesn't exceed the axis start, the result is empty. The last
    bin of each axis is right-inclusive.
    """
    if scale not in ("linear", "log"):
        raise ValueError(f"unknown scale {scale!r}; choose linear or log")
    axis_start = max(review_min, 1) if scale == "log" else 0
    if 0 <= review_max <= axis_start:
        raise ValueError(f"the greatest review count must be above {axis_start}")
    if review_max < 0:
        review_max = value_bounds(apps, "reviews.total_reviews").first().hi or 0
    if review_max <= axis_start:
        apps, review_max = apps.limit(0), axis_start + 1

    if scale == "log":
        bin_starts = geometric_bin_starts(axis_start, review_max, HEATMAP_COLUMNS)
    else:
        bin_starts = linear_bin_starts(review_max, HEATMAP_COLUMNS)
    n_reviews = col("total_reviews")
    percent = col("percent_positive")
    return (
        review_summary(min_reviews(apps, max(review_min, axis_start)))
        .filter((n_reviews <= review_max) & percent.between(0, 100))
        .groupBy(
            bin_index(n_reviews, bin_starts).alias("x_bin"),
            least(percent, lit(HEATMAP_ROWS - 1)).alias("y_bin"),
        )
        .agg(count("*").alias("n_apps"))
    )


def revenue_curve(app_revenues: DataFrame, segments: Sequence[str] = ()) -> DataFrame:
    """Rank ``apps_with_revenue`` rows from 0 by ascending revenue, then ``appid``, partitioned by ``segments``."""
    revenues = app_revenues.select(*segments, "appid", "revenue_estimate")
    ranked = with_position(revenues, ["revenue_estimate", "appid"], segments)
    return ranked.select(*segments, "appid", "position", "revenue_estimate")


def revenue_deciles(app_revenues: DataFrame, segments: Sequence[str] = ()) -> DataFrame:
    """Return the ``position`` and ``revenue_estimate`` at each revenue decile, with the total ``n_apps``."""
    deciles = exact_quantiles(app_revenues, segments, "revenue_estimate", DECILES)
    return deciles.withColumnsRenamed(
        {"n_total": "n_apps", "quantile": "revenue_estimate"}
    )
