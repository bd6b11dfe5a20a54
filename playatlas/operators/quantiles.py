"""Exact order statistics for groups of any size.

Equal values are pre-aggregated before any shuffle. The distinct values are then assigned to narrow logarithmic
buckets: a group's few bucket counts are accumulated in one task, while values are sorted within each bucket.
Rows with a null key or value are dropped.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exists,
    explode,
    floor,
    greatest,
    lit,
    log2,
    signum,
    zeroifnull,
)

BUCKETS_PER_DOUBLING = 16

DECILES = tuple(range(0, 101, 10))


def _running_sum(column: str, keys: Sequence[str], order_col: str) -> Column:
    window = (
        Window.partitionBy(*keys)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum(column).over(window)


def _count_values(
    df: DataFrame, keys: Sequence[str], value_col: str, weight: Column
) -> DataFrame:
    numeric_value = col(value_col).cast("double")
    bucket = floor(
        signum(numeric_value) * log2(F.abs(numeric_value) + 1) * BUCKETS_PER_DOUBLING
    )
    # Drop nulls here so that the later join adds no filter to either side, and both sides reuse one scan and shuffle.
    for column in (*keys, value_col):
        df = df.filter(col(column).isNotNull())
    return (
        df.groupBy(*keys, value_col)
        .agg(F.sum(weight).alias("n_equal"))
        .withColumn("bucket", zeroifnull(bucket))
    )


def _count_buckets(value_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    buckets = value_counts.groupBy(*keys, "bucket").agg(
        F.sum("n_equal").alias("bucket_size")
    )
    return buckets.withColumns(
        {
            "bucket_start": _running_sum("bucket_size", keys, "bucket")
            - col("bucket_size"),
            "n_total": F.sum("bucket_size").over(Window.partitionBy(*keys)),
        }
    )


def _rank_values(
    value_counts: DataFrame, buckets: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    n_below = (
        col("bucket_start")
        + _running_sum("n_equal", [*keys, "bucket"], value_col)
        - col("n_equal")
    )
    return value_counts.join(buckets, [*keys, "bucket"]).select(
        *keys, value_col, n_below.alias("n_below"), "n_equal", "n_total"
    )


def value_ranks(
    df: DataFrame, keys: Sequence[str], value_col: str, weight: Column | None = None
) -> DataFrame:
    """Count the rows below (``n_below``) and equal to (``n_equal``) each distinct value, and in its group (``n_total``).

    If ``weight`` is given, each row counts that many times.
    """
    value_counts = _count_values(
        df, keys, value_col, lit(1) if weight is None else weight
    )
    return _rank_values(
        value_counts, _count_buckets(value_counts, keys), keys, value_col
    )


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Sequence[int]
) -> DataFrame:
    """Return the ``quantile``, its ``position`` and the group size ``n_total`` for each group and ``pct``.

    With a group's values sorted at positions 0 to n-1, the position is ``pct * (n-1) / 100``, with linear
    interpolation between adjacent values. Only buckets needed for a requested position are sorted.
    """
    percentile_array = lit(list(percentiles))

    def compute_weight(pct: Column, start_col: str, length_col: str) -> Column:
        """Return a position range's interpolation weight in percent: 100 if it holds the target, 0 at distance one."""
        target = pct * (col("n_total") - 1)
        first = col(start_col) * 100
        last = (col(start_col) + col(length_col) - 1) * 100
        return 100 - greatest(first - target, target - last, lit(0))

    value_counts = _count_values(df, keys, value_col, lit(1))
    buckets = _count_buckets(value_counts, keys).filter(
        exists(
            percentile_array,
            lambda pct: compute_weight(pct, "bucket_start", "bucket_size") > 0,
        )
    )
    return (
        _rank_values(value_counts, buckets, keys, value_col)
        .withColumn("pct", explode(percentile_array))
        .withColumn("share", compute_weight(col("pct"), "n_below", "n_equal"))
        .filter(col("share") > 0)
        .groupBy(*keys, "pct", "n_total")
        .agg(
            F.sum(col(value_col) * (col("share") / 100).cast("decimal(3,2)"))
            .cast("double")
            .alias("quantile")
        )
        .withColumn("position", col("pct") * (col("n_total") - 1) / 100)
    )


def exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Return each group's median as ``output_col``, averaging the two middle values for an even row count."""
    return exact_quantiles(df, keys, value_col, [50]).select(
        *keys, col("quantile").alias(output_col)
    )
