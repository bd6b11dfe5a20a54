"""Skew-aware joins and helpers for per-key and global aggregates."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from playatlas.sources.scratch import materialize

FORCED_SPLITS = "spark.sql.adaptive.forceOptimizeSkewedJoin"

ROWS_PER_SALT = 2_000_000

# Target rows per task. Spark's shuffle partition count is fixed, so group and sort tasks otherwise grow with the input.
ROWS_PER_TASK = 1_000_000


def _hide_partitioning(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Wrap the keys in a no-op expression that is opaque to the planner, so it can't reuse their partitioning."""
    return df.withColumns({key: greatest(key, key) for key in keys})


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table with few rows per key.

    Spark broadcasts ``lookup_df`` if it is under the broadcast threshold. Otherwise AQE splits skewed partitions,
    unless the join inherits an aggregation's partitioning, so the partitioning of ``lookup_df`` is hidden. A downstream
    aggregation also blocks unforced splits, so the output's is then hidden too, at the cost of filter pushdown.
    """
    keys = [on] if isinstance(on, str) else list(on)
    joined = df.join(_hide_partitioning(lookup_df, keys), keys, how)
    return (
        joined
        if df.sparkSession.conf.get(FORCED_SPLITS) == "true"
        else _hide_partitioning(joined, keys)
    )


def _salt_hot_keys(
    left: DataFrame, right: DataFrame, key: str, hot: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Salt the ``left`` rows of each ``hot`` key into ``n_salts`` buckets and replicate its ``right`` rows per salt."""
    salted, replicated = (
        lookup_join(side, hot, key, "left").fillna({"n_salts": 1})
        for side in (left, right)
    )
    salted = salted.withColumn("salt", pmod(xxhash64(*left.columns), "n_salts")).drop(
        "n_salts"
    )
    replicated = replicated.withColumn(
        "salt", explode(sequence(lit(0), col("n_salts") - 1))
    ).drop("n_salts")
    return salted, replicated


def salted_join(
    left: DataFrame, right: DataFrame, key: str, rows_per_salt: int = ROWS_PER_SALT
) -> DataFrame:
    """Perform a many-to-many inner join, salting hot keys.

    AQE detects skew only from a join's input size in bytes, so each key is salted by its output row count.
    """
    counts = (
        side.groupBy(key).agg(count("*").alias(name))
        for side, name in ((left, "n"), (right, "m"))
    )
    n_salts = least(ceil(col("n") * col("m") / rows_per_salt), "n").alias("n_salts")
    hot_keys = (
        DataFrame.join(*counts, key).select(key, n_salts).filter(col("n_salts") > 1)
    )
    salted, replicated = _salt_hot_keys(left, right, key, hot_keys)
    return (
        salted.repartition(shuffle_partitions(left), key, "salt")
        .join(replicated, [key, "salt"])
        .drop("salt")
    )


def lookup_join_by_load(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    load: Column,
    load_per_task: int,
    how: str = "inner",
) -> DataFrame:
    """Inner or left ``lookup_join`` for input larger than ``lookup_df`` and far wider in memory than in a shuffle.

    Allocates one task per ``load_per_task`` of total ``load`` and salts any key that exceeds that limit.
    Each task holds only its partition of ``lookup_df`` and streams ``df`` through a hash join without sorting.
    """
    key_loads = materialize(df.groupBy(key).agg(F.sum(load).alias("load")))
    n_tasks = max(
        estimate_task_count(
            df, key_loads.agg(F.sum("load")).first()[0] or 0, load_per_task
        ),
        2,
    )
    # Safe to broadcast: there are fewer hot keys than tasks.
    hot_keys = key_loads.filter(col("load") > load_per_task).select(
        key, ceil(col("load") / load_per_task).alias("n_salts")
    )
    salted, replicated = (
        side.repartition(n_tasks, key, "salt")
        for side in _salt_hot_keys(df, lookup_df, key, broadcast(hot_keys))
    )
    return salted.join(replicated.hint("shuffle_hash"), [key, "salt"], how).drop("salt")


def bounded_lookup_join(
    df: DataFrame, n_rows: int, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Run ``lookup_join`` on up to ``n_rows`` rows, switching to ``lookup_join_by_load`` above ``ROWS_PER_TASK``."""
    if n_rows <= ROWS_PER_TASK:
        return lookup_join(df, lookup_df, key, how)
    return lookup_join_by_load(df, lookup_df, key, lit(1), ROWS_PER_TASK, how)


def repartition_for_grouping(df: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    """Repartition by ``keys`` to limit groups per task if the upper bound ``n_rows`` exceeds ``ROWS_PER_TASK``."""
    return (
        df
        if n_rows <= ROWS_PER_TASK
        else df.repartition(estimate_task_count(df, n_rows, ROWS_PER_TASK), *keys)
    )


def aggregate_by_key(
    df: DataFrame,
    n_rows: int,
    key: str,
    value: str,
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    """Aggregate ``value`` by ``key`` with ``agg_func``, which must be able to merge its own partial results.

    If ``n_rows`` exceeds ``ROWS_PER_TASK``, each key is salted by the hash of its values and pre-aggregated.
    """
    agg_expr = agg_func(col(value)).alias(value)
    if n_rows > ROWS_PER_TASK:
        salted = df.select(
            key,
            value,
            pmod(xxhash64(value), math.ceil(n_rows / ROWS_PER_TASK)).alias("salt"),
        )
        df = (
            repartition_for_grouping(salted, n_rows, key, "salt")
            .groupBy(key, "salt")
            .agg(agg_expr)
        )
    return repartition_for_grouping(df, n_rows, key).groupBy(key).agg(agg_expr)


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's shuffle partition count. Passing it explicitly stops AQE from coalescing by size."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(df: DataFrame, total_load: float, load_per_task: int) -> int:
    """Estimate the tasks needed to stay within ``load_per_task``, going down to a tenth of it to use idle cores."""
    min_tasks = min(
        df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(10 * total_load / load_per_task),
    )
    return max(math.ceil(total_load / load_per_task), min_tasks, 1)


def global_aggregate(df: DataFrame, agg_expr: Column) -> Column:
    """Return an aggregate over all of ``df`` as a scalar subquery usable in any expression."""
    return df.agg(agg_expr).scalar()
