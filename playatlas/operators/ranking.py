"""Ranking and row numbering without moving an entire group or table into a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    first,
    floor,
    lead,
    monotonically_increasing_id,
    row_number,
    shiftright,
    zeroifnull,
)

from playatlas.operators.joins import lookup_join
from playatlas.sources.scratch import materialize

Order = Sequence[Column | str]

# monotonically_increasing_id() stores the row number within a partition in its lower 33 bits.
ROW_BITS = 33

# Running totals are computed within blocks of this many rows, then offset by the sums of the preceding blocks.
BLOCK_ROWS = 100_000


def top_per_group(
    rows: DataFrame, keys: Sequence[str], order: Order, k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based ``rank``.

    Spark also applies the limit before the shuffle (up to ``spark.sql.optimizer.windowGroupLimitThreshold``),
    so each task shuffles at most ``k`` rows per group, regardless of group size.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("rank", rank).filter(col("rank") <= k)


def first_per_key(rows: DataFrame, key: str | Sequence[str], order: Order) -> DataFrame:
    """Deduplicate by ``key``, keeping the first row in ``order``."""
    return top_per_group(rows, [key] if isinstance(key, str) else key, order, 1).drop(
        "rank"
    )


def with_position(rows: DataFrame, order: Order, keys: Sequence[str] = ()) -> DataFrame:
    """Add a 0-based row number ``position``, either globally or per non-null key.

    ``order`` must have no ties. Rows are range-partitioned, sorted and materialized, so that a task retry
    can't renumber them. A row's position is its index within its partition plus the sizes of the
    preceding partitions, and only those sizes are collected to the driver.
    """
    with_ids = materialize(
        rows.orderBy(*keys, *order).withColumn(
            "position", monotonically_increasing_id()
        )
    )
    partition_id = shiftright("position", ROW_BITS).cast("int")
    partition_sizes = dict(with_ids.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=0,
    )
    partition_offset = expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")[
        partition_id
    ]
    indexed = with_ids.withColumn(
        "position", partition_offset + col("position") % (1 << ROW_BITS)
    )
    if not keys:
        return indexed
    group_offsets = indexed.groupBy(*keys).agg(
        F.min("position").alias("first_position")
    )
    position_in_group = col("position") - col("first_position")
    return (
        lookup_join(indexed, group_offsets, keys)
        .withColumn("position", position_in_group)
        .drop("first_position")
    )


def with_running_total(
    rows: DataFrame, order: Order, value: Column, output_col: str
) -> DataFrame:
    """Add a global running total of ``value`` in ``order``, including the current row. Nulls count as zero."""
    indexed = with_position(rows.withColumn(output_col, zeroifnull(value)), order)
    indexed = indexed.withColumn("block", floor(col("position") / BLOCK_ROWS))
    block_sums = indexed.groupBy("block").agg(F.sum(output_col).alias("sum"))
    offsets = block_sums.select(
        "block",
        (F.sum("sum").over(Window.orderBy("block")) - col("sum")).alias("offset"),
    )
    running_total = col("offset") + F.sum(output_col).over(
        Window.partitionBy("block").orderBy("position")
    )
    return (
        indexed.join(offsets, "block")
        .withColumn(output_col, running_total)
        .drop("block", "position", "offset")
    )


def consecutive_value_pairs(
    rows: DataFrame, key: str, value_col: str, order: Order, stretch: Column
) -> DataFrame:
    """Return ``(key, value_col, next)`` for each pair of consecutive rows within a key. Values must not be null.

    ``stretch`` splits a key's rows into contiguous segments, such as days, that are sorted in separate
    tasks. Only the first and last values of each segment are shuffled to a single task per key.
    """
    segment_window = Window.partitionBy(key, "stretch").orderBy(*order)
    segment_pairs = rows.withColumn("stretch", stretch).select(
        key,
        "stretch",
        value_col,
        lead(value_col).over(segment_window).alias("next"),
        first(value_col).over(segment_window).alias("opening"),
    )
    next_segment_start = lead("opening").over(
        Window.partitionBy(key).orderBy("stretch")
    )
    boundary_pairs = segment_pairs.filter(col("next").isNull()).withColumn(
        "next", next_segment_start
    )
    return (
        segment_pairs.unionByName(boundary_pairs)
        .filter(col("next").isNotNull())
        .select(key, value_col, "next")
    )
