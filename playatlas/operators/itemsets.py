"""Frequent itemset mining for item triples."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    ceil,
    col,
    count,
    count_distinct,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    sort_array,
    stack,
    struct,
    xxhash64,
)

from playatlas.operators.joins import lookup_join, global_aggregate, estimate_task_count
from playatlas.operators.overlap import (
    join_shared_groups,
    has_smaller_first,
    orient_smaller_first,
    find_overlaps_above_threshold,
)
from playatlas.operators.pairs import (
    BLOCK_SIZE,
    PAIRS_PER_TASK,
    group_size_histogram,
    generate_item_pairs,
    select_large_groups,
    estimate_pair_partitions,
)
from playatlas.sources.scratch import materialize


def _item_bitmask(item_col: str) -> Column:
    """Return a 64-bit mask with a single bit set, chosen by the item's hash."""
    return expr(f"shiftleft(1L, int(pmod(xxhash64({item_col}), 64)))")


def _semi_join_pairs(
    candidates: DataFrame, pairs: DataFrame, n_tasks: int
) -> DataFrame:
    """Semi-join ``candidates`` to ``pairs`` using a salted shuffle hash join, with ``pairs`` as the build side."""
    n_tasks = max(n_tasks, estimate_task_count(pairs, pairs.count(), PAIRS_PER_TASK))
    # A pair occurs at most once per group containing its first item, so size1 bounds its row count.
    n_salts = ceil(col("size1") / PAIRS_PER_TASK)
    join_keys = ["item1", "item2", "salt"]
    salted = candidates.withColumn(
        "salt", pmod(xxhash64("group"), n_salts)
    ).repartition(n_tasks, *join_keys)
    replicated = pairs.withColumn(
        "salt", explode(sequence(lit(0), n_salts - 1))
    ).repartition(n_tasks, *join_keys)
    return salted.join(replicated.hint("shuffle_hash"), join_keys, "left_semi").drop(
        "salt"
    )


def _pair_occurrences(
    pairs: DataFrame, members: DataFrame, block_size: int
) -> DataFrame:
    """Find the groups containing each pair, by enumerating pairs in small groups and joining against large ones.

    Each item has a bitmask of its paired items, which prunes most non-matching candidates before the shuffle.
    """
    unpivoted = stack(
        lit(2),
        "item1",
        "size1",
        _item_bitmask("item2"),
        "item2",
        "size2",
        lit(0).cast("bigint"),
    )
    item_masks = (
        pairs.select(unpivoted.alias("item", "size", "bit"))
        .groupBy("item", "size")
        .agg(bit_or("bit").alias("bits"))
    )
    pair_members = materialize(lookup_join(members, item_masks, "item"))
    histogram = group_size_histogram(pair_members, block_size)
    large_groups = select_large_groups(histogram)
    n_tasks = estimate_pair_partitions(histogram.filter(col("group").isNull()))
    is_candidate = has_smaller_first() & (
        col("bits1").bitwiseAND(_item_bitmask("item2")) != 0
    )
    candidates = generate_item_pairs(
        pair_members.join(large_groups, "group", "left_anti"),
        is_candidate,
        large_groups.limit(0),
        n_tasks=n_tasks,
    )
    large_group_pairs = join_shared_groups(
        pairs, pair_members.join(large_groups, "group", "left_semi")
    )
    return _semi_join_pairs(
        candidates.drop("bits1", "bits2"), pairs, n_tasks
    ).unionByName(large_group_pairs)


def frequent_triples(
    members: DataFrame, min_support: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return triples found in at least ``min_support`` groups, as ``items`` (ascending), ``support`` and ``lift``.

    Every pair in a frequent triple is itself frequent, so each triple is counted under its rarest item, using
    that item's frequent pairs within a group. This avoids expanding very common items (e.g. those in a third
    of all groups) and limits the expansion of very large groups to their frequent pairs.
    """
    members = materialize(members.distinct())
    frequent_items = (
        members.groupBy("item")
        .agg(count("*").alias("size"))
        .filter(col("size") >= min_support)
    )
    frequent_pairs = find_overlaps_above_threshold(
        members,
        frequent_items,
        lambda support, size1, size2: support >= min_support,
        block_size,
    )
    pairs = materialize(orient_smaller_first(frequent_pairs))
    conditional_members = _pair_occurrences(pairs, members, block_size).select(
        struct("group", "item1").alias("group"),
        col("item2").alias("item"),
        col("size2").alias("size"),
        col("size1").alias("rarest_size"),
    )
    conditional_members = materialize(conditional_members)
    histogram = group_size_histogram(conditional_members, block_size)
    n_tasks = estimate_pair_partitions(histogram)
    triple_counts = (
        generate_item_pairs(
            conditional_members,
            large=select_large_groups(histogram),
            block_size=block_size,
            n_tasks=n_tasks,
        )
        .withColumn("rarest", col("group.item1"))
        .repartition(n_tasks, "rarest", "item1", "item2")
        .groupBy("rarest", "item1", "item2", "rarest_size1", "size1", "size2")
        .agg(count("*").alias("support"))
        .filter(col("support") >= min_support)
    )
    n_groups = global_aggregate(members, count_distinct("group"))
    expected_support = (
        col("rarest_size1") * (col("size1") / n_groups) * (col("size2") / n_groups)
    )
    items = sort_array(array("rarest", "item1", "item2"))
    return triple_counts.select(
        items.alias("items"),
        "support",
        (col("support") / expected_support).alias("lift"),
    )
