"""Pair generation for co-occurrence counts: a sparse matrix product split into tiles of bounded size.

The input is a table of *members*: a non-null ``group`` (e.g. a reviewer), a non-null ``item`` (e.g. an app) and
any attribute columns that depend only on the item. Duplicate rows count once. Pairs are generated within a
task and pipelined into the caller's aggregation; they are never materialized.

Use this only when the result itself has one row per pair. ``overlap`` runs threshold and nearest-neighbor
searches without enumerating the pairs of the largest groups.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    element_at,
    explode,
    greatest,
    inline_outer,
    least,
    lit,
    pmod,
    posexplode_outer,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from playatlas.operators.joins import (
    repartition_for_grouping,
    lookup_join,
    shuffle_partitions,
    estimate_task_count,
)
from playatlas.sources.scratch import materialize

# Approximate limit on items per array. Its square is the approximate limit on pairs per tile.
BLOCK_SIZE = 1024

# Spark sizes tasks by input bytes, which are a poor estimate of how many pairs a task generates and holds.
PAIRS_PER_TASK = 1_000_000

# Default minimum number of salt buckets per item when pairs are grouped in runs.
N_STRANDS = 4


def group_size_histogram(members: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Return the ``count`` of groups per ``n_rows``. Groups that may exceed a block are listed individually by ``group``."""
    # Each task keeps one counter per group, so the rows of a large group are streamed rather than buffered.
    by_group = repartition_for_grouping(
        members.select("group"), members.count(), "group"
    )
    counts = by_group.groupBy("group").agg(count("*").alias("n_rows"))
    large_group_key = when(col("n_rows") > block_size, col("group")).alias("group")
    return materialize(counts.groupBy(large_group_key, "n_rows").count())


def select_large_groups(counts: DataFrame) -> DataFrame:
    """Select the groups listed individually by ``group_size_histogram``, with their ``n_rows``."""
    return counts.filter(col("group").isNotNull()).select("group", "n_rows")


def estimate_pair_partitions(counts: DataFrame) -> int:
    """Estimate the number of partitions needed for the members and pairs in a ``group_size_histogram``."""
    total_rows = F.sum((col("n_rows") + 1) / 2 * col("n_rows") * col("count"))
    # Use at least two: Spark plans no further shuffle after a single partition, leaving all downstream work in one task.
    return max(
        estimate_task_count(
            counts, counts.agg(total_rows).first()[0] or 0, PAIRS_PER_TASK
        ),
        2,
    )


def find_large_groups(members: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Return the groups that may exceed one block, with their ``n_rows``.

    Duplicates are included in the count, to avoid shuffling the items just to find these few groups.
    """
    return select_large_groups(group_size_histogram(members, block_size))


def _build_whole_group_tiles(
    members: DataFrame, items_agg: Column, n_tasks: int
) -> DataFrame:
    """Build one tile per group. A null ``right`` side means that ``left`` is paired with itself."""
    tiles = (
        members.repartition(n_tasks, "group")
        .groupBy("group")
        .agg(items_agg.alias("left"))
        .filter(F.size("left") > 1)
    )
    return tiles.withColumn("right", when(lit(False), col("left")))


def _build_block_tiles(
    members: DataFrame,
    items_agg: Column,
    n_tasks: int,
    block_size: int,
    both_ways: bool,
) -> DataFrame:
    """Hash each group's distinct items into blocks and build one tile per pair of blocks.

    Tiles cover the upper triangle of the block matrix, or the full matrix if ``both_ways`` is set.
    """
    block_counts = members.groupBy("group").agg(
        ceil(count("*") / block_size).alias("n_blocks")
    )
    blocks = (
        lookup_join(members, block_counts, "group")
        .groupBy("group", "n_blocks", pmod(xxhash64("item"), "n_blocks").alias("block"))
        .agg(items_agg.alias("items"))
        .withColumn("other", explode(sequence(lit(0), col("n_blocks") - 1)))
    )
    tile_keys = ["group", "row", "column"]

    def build_side(name: str, *index_cols: str) -> DataFrame:
        indexed = blocks.select("group", *index_cols, "items").toDF(*tile_keys, name)
        selected = indexed if both_ways else indexed.filter(col("row") <= col("column"))
        # A tile is small in bytes but expands to many pairs, so use a fixed partition count.
        return selected.repartition(
            max(n_tasks, shuffle_partitions(members)), *tile_keys
        )

    tiles = build_side("left", "block", "other").join(
        build_side("right", "other", "block").hint("merge"), tile_keys
    )
    return tiles.select(
        "group", "left", when(col("row") != col("column"), col("right")).alias("right")
    )


def _build_tiles(
    members: DataFrame,
    item_cols: Sequence[str],
    large: DataFrame,
    n_tasks: int,
    block_size: int,
    both_ways: bool,
) -> DataFrame:
    """Build the tiles for all groups. Each side is a sorted array of ``item_cols`` structs."""
    # Sorted items produce pairs in runs, which compress well in a shuffle.
    items_agg = sort_array(collect_set(struct(*item_cols)))
    if large.isEmpty():
        return _build_whole_group_tiles(members, items_agg, n_tasks)
    small_group_members = lookup_join(members, large, "group", "left_anti")
    large_group_members = materialize(
        lookup_join(members, large, "group", "left_semi").distinct()
    )
    block_tiles = _build_block_tiles(
        large_group_members, items_agg, n_tasks, block_size, both_ways
    )
    return _build_whole_group_tiles(
        small_group_members, items_agg, n_tasks
    ).unionByName(block_tiles)


def generate_item_pairs(
    members: DataFrame,
    pair_filter: Column | None = None,
    large: DataFrame | None = None,
    block_size: int = BLOCK_SIZE,
    n_tasks: int | None = None,
    ranked_by: Sequence[str] = (),
) -> DataFrame:
    """Generate one row per item pair within each group, with the items' columns suffixed ``1`` and ``2``.

    By default each pair appears once, with ``item1 < item2``. If given, ``pair_filter`` selects from both orderings.
    ``large`` and ``n_tasks`` accept precomputed results of ``find_large_groups`` and ``estimate_pair_partitions``.
    ``ranked_by`` adds ``place``: a lower bound on how many of the group's items sort before ``item1`` by those columns.
    """
    if large is None or n_tasks is None:
        counts = group_size_histogram(members, block_size)
        large = select_large_groups(counts) if large is None else large
        n_tasks = n_tasks or estimate_pair_partitions(counts)
    item_cols = [
        *ranked_by,
        *(name for name in members.columns if name not in ("group", *ranked_by)),
    ]
    tiles = _build_tiles(
        members,
        item_cols,
        large,
        n_tasks,
        block_size,
        both_ways=pair_filter is not None,
    )

    self_join_items = (
        F.slice("left", col("place") + 2, F.size("left"))
        if pair_filter is None
        else col("left")
    )
    left_exploded = tiles.select("*", posexplode_outer("left").alias("place", "first"))
    pairs = left_exploded.select(
        "group",
        "place",
        "first",
        explode(coalesce("right", self_join_items)).alias("second"),
    )
    first, second = col("first"), col("second")
    is_ordered = first["item"] < second["item"] if pair_filter is None else lit(True)
    pair_cols = [
        when(is_ordered, original[name]).otherwise(swapped[name]).alias(f"{name}{side}")
        for side, original, swapped in ((1, first, second), (2, second, first))
        for name in item_cols
    ]
    rank_cols = ["place"] if ranked_by else []
    return pairs.select("group", *pair_cols, *rank_cols).filter(
        lit(True) if pair_filter is None else pair_filter
    )


def is_hot_item(size: Column) -> Column:
    """Check whether an item in ``size`` groups has too many pairs for one task, assuming each group fills a block."""
    return size > PAIRS_PER_TASK / BLOCK_SIZE


def partition_pairs_by_owner(
    members: DataFrame, large: DataFrame, block_size: int, n_tasks: int
) -> DataFrame:
    """Generate item pairs with their partition ID (``task``), excluding pairs of two hot items.

    ``members`` must have a ``size`` column. A pair is owned by its smaller item, and all its rows are generated in
    that item's partition, so counting them needs no shuffle. The tiles are shuffled instead: once per target
    partition, regardless of how many of their items hash to it.
    """

    def get_partition_id(member: Column) -> Column:
        return pmod(xxhash64(member["item"]), lit(n_tasks)).cast("int")

    tiles = _build_tiles(
        members, ["size", "item"], large, n_tasks, block_size, both_ways=True
    )
    partitioned_tiles = (
        tiles.select("left", coalesce("right", "left").alias("right"))
        .withColumn(
            "left",
            F.filter(
                "left",
                lambda member: ~is_hot_item(member["size"])
                & (member < element_at("right", -1)),
            ),
        )
        .withColumn(
            "task", explode(array_distinct(transform("left", get_partition_id)))
        )
        .withColumn(
            "left",
            F.filter("left", lambda member: get_partition_id(member) == col("task")),
        )
        .withColumn("right", F.filter("right", lambda member: member > col("left")[0]))
        .repartitionById(n_tasks, "task")
    )
    # Neither array is empty. A plain inline would add a non-empty check that re-evaluates both array filters.
    left_exploded = partitioned_tiles.select(
        "task", inline_outer("left").alias("size1", "item1"), "right"
    )
    pairs = left_exploded.select(
        "task", "size1", "item1", inline_outer("right").alias("size2", "item2")
    )
    is_owned = struct("size1", "item1") < struct("size2", "item2")
    return order_pair_sides(pairs.filter(is_owned), "item", "size", along=["task"])


def salt_bucket_count(size: str) -> Column:
    """Return the number of salt buckets for the pairs of an item in ``size`` groups, assuming each group fills a block."""
    return greatest(ceil(col(size) * (BLOCK_SIZE / PAIRS_PER_TASK)), lit(1))


def group_by_salted_runs(
    pairs: DataFrame,
    n_tasks: int,
    first: str,
    second: str,
    *extra_keys: str,
    first_size: str | None = None,
    min_strands: int = N_STRANDS,
) -> GroupedData:
    """Group by the given columns and a salt (``strand``), preserving runs of the same ``first`` item for compression.

    ``first_size`` names the column holding that item's group count. If set, hot items get more salt buckets.
    """
    n_buckets = (
        greatest(salt_bucket_count(first_size), lit(min_strands))
        if first_size
        else lit(min_strands)
    )
    salted = pairs.withColumn("strand", pmod(xxhash64(second), n_buckets))
    return salted.repartition(n_tasks, first, "strand").groupBy(
        first, second, *extra_keys, "strand"
    )


def order_pair_sides(
    pairs: DataFrame, *item_cols: str, along: Sequence[str] = ()
) -> DataFrame:
    """Select ``item_cols`` for both sides, oriented so that side 1 sorts first by them. ``along`` columns pass through."""
    side_structs = [
        struct(*(col(f"{name}{side}").alias(name) for name in item_cols))
        for side in (1, 2)
    ]
    ordered_sides = {1: least(*side_structs), 2: greatest(*side_structs)}
    return pairs.select(
        *(
            attrs[name].alias(f"{name}{side}")
            for side, attrs in ordered_sides.items()
            for name in item_cols
        ),
        *along,
    )
