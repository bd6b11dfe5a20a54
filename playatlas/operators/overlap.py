"""Exact co-occurrence counts: the number of groups that two items share.

``members`` has the columns ``group`` and ``item``; ``sizes`` gives each ``item`` a ``size`` of at least its
number of groups. Results have the columns ``item1``, ``item2``, ``size1``, ``size2`` and ``shared``.

A group of d items has d(d-1)/2 pairs, so a few skewed groups can cost more than all the others combined.
Threshold and nearest-neighbor searches therefore treat the largest groups as *hubs*. Each item carries a
bitmask of its hubs, and shared hubs are counted from the bitmasks instead of being expanded into pairs.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bit_count,
    bit_or,
    bool_and,
    bool_or,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    greatest,
    inline,
    lead,
    least,
    lit,
    map_from_entries,
    pmod,
    row_number,
    sequence,
    stack,
    struct,
    xxhash64,
)

from playatlas.functions.similarity import jaccard
from playatlas.operators.joins import (
    lookup_join,
    lookup_join_by_load,
    shuffle_partitions,
    estimate_task_count,
)
from playatlas.operators.pairs import (
    BLOCK_SIZE,
    N_STRANDS,
    group_size_histogram,
    group_by_salted_runs,
    is_hot_item,
    generate_item_pairs,
    select_large_groups,
    order_pair_sides,
    partition_pairs_by_owner,
    estimate_pair_partitions,
    salt_bucket_count,
)
from playatlas.operators.ranking import first_per_key, top_per_group
from playatlas.sources.scratch import materialize

# One bit per hub in a bigint, avoiding the sign bit. Any remaining large groups are expanded into pairs by tile.
MAX_HUBS = 62

MEMBERS_PER_TASK = 1_000_000

PAIR = ("item1", "item2", "size1", "size2")
HUB_TRAITS = ("item", "size", "hubs")

OverlapPredicate = Callable[[Column, Column, Column], Column]


def _join_item_attributes(
    members: DataFrame, item_attrs: DataFrame, counts: DataFrame
) -> DataFrame:
    """Join ``item_attrs`` onto the members without sorting all rows of a hot item in a single task."""
    n_members = counts.agg(F.sum(col("n_rows") * col("count"))).first()[0] or 0
    if n_members <= MEMBERS_PER_TASK:
        return lookup_join(members, item_attrs, "item")
    return lookup_join_by_load(members, item_attrs, "item", lit(1), MEMBERS_PER_TASK)


def all_overlaps(
    members: DataFrame,
    sizes: DataFrame,
    block_size: int = BLOCK_SIZE,
    in_runs: bool = False,
    wide_items: bool = False,
) -> DataFrame:
    """Return every pair ``item1 < item2`` that shares at least one group.

    Sizes are joined onto the members rather than the far more numerous pairs, so pairs are shuffled only once.
    Use ``in_runs`` when writing the result: it compresses better, but skips partial aggregation before the shuffle.

    Use ``wide_items`` for items such as names, which are expensive to repeat in every pair. Only pairs of two hot
    items, which may recur in many groups, are then shuffled. All others are generated in the task that counts them.
    """
    counts = group_size_histogram(members, block_size)
    large_groups = select_large_groups(counts)
    n_tasks = estimate_pair_partitions(counts)
    sized_members = _join_item_attributes(members, sizes, counts)
    shared_count = count("*").alias("shared")

    def count_overlaps(df: DataFrame) -> DataFrame:
        pairs = generate_item_pairs(
            df, large=large_groups, block_size=block_size, n_tasks=n_tasks
        )
        grouped = (
            group_by_salted_runs(pairs, n_tasks, *PAIR, first_size="size1")
            if in_runs
            else pairs.groupBy(*PAIR)
        )
        return grouped.agg(shared_count).select(*PAIR, "shared")

    if not wide_items:
        return count_overlaps(sized_members)
    sized_members = materialize(sized_members)
    # Double the partition count, since each task holds both the partial and the final aggregates of its pairs.
    local_overlaps = (
        partition_pairs_by_owner(sized_members, large_groups, block_size, 2 * n_tasks)
        .groupBy("task", *PAIR)
        .agg(shared_count)
        .drop("task")
    )
    return local_overlaps.unionByName(
        count_overlaps(sized_members.filter(is_hot_item(col("size"))))
    )


@dataclass(frozen=True)
class _HubSplit:
    """Pairs from non-hub groups, hub members (if any), item attributes and the partition count to use."""

    ordinary_pairs: DataFrame
    hub_members: DataFrame | None
    traits: DataFrame
    n_tasks: int


def explode_cumulative_steps(df: DataFrame, n_steps: int) -> DataFrame:
    """Replicate each row for every step from its own ``step`` through ``n_steps - 1``."""
    return df.withColumn("step", explode(sequence("step", lit(n_steps - 1))))


def _step_key_columns(df: DataFrame) -> list[str]:
    """Return ``["step"]`` as an extra key for a multi-step search, or an empty list otherwise."""
    return ["step"] if "step" in df.columns else []


def _filter_last_step(item_attrs: DataFrame, n_steps: int | None) -> DataFrame:
    """Return one row per item, taken from the last step in a multi-step search."""
    return (
        item_attrs
        if n_steps is None
        else item_attrs.filter(col("step") == n_steps - 1).drop("step")
    )


def _with_hub_bitmask(
    sizes: DataFrame, members: DataFrame, hubs: list, hub_bits: Column
) -> DataFrame:
    """Add a ``hubs`` column to ``sizes``: a bitmask of the hubs that contain each item."""
    hub_bit = hub_bits[array_position(lit(hubs), col("group")) - 1]
    join_keys = ["item", *_step_key_columns(sizes)]
    bitmasks = (
        members.filter(col("group").isin(hubs))
        .groupBy(join_keys)
        .agg(bit_or(hub_bit).alias("hubs"))
    )
    return materialize(sizes.join(bitmasks, join_keys, "left").fillna({"hubs": 0}))


def _split_off_hubs(
    members: DataFrame,
    sizes: DataFrame,
    block_size: int,
    larger_first: bool = False,
    n_steps: int | None = None,
) -> _HubSplit:
    """Separate the hubs and generate pairs for the remaining groups.

    Pairs have ``item1 < item2``, unless ``larger_first`` orients and ranks them by size.
    """
    pair_filter = (
        ~has_smaller_first() & (col("item1") != col("item2")) if larger_first else None
    )
    ranked_by = ("size", "item") if larger_first else ()
    # Hubs only pay off if some group exceeds the block size. Spare bits then go to somewhat smaller groups too.
    counts = group_size_histogram(members, block_size // 8)
    hub_candidates = select_large_groups(counts)
    large_groups = hub_candidates.filter(col("n_rows") > block_size)
    top_groups = hub_candidates.orderBy(desc("n_rows"), "group").take(MAX_HUBS)
    if not top_groups or top_groups[0].n_rows <= block_size:
        n_tasks = estimate_pair_partitions(counts)
        item_attrs = (
            sizes if n_steps is None else materialize(sizes.withColumn("hubs", lit(0)))
        )
        non_hub_members = _join_item_attributes(
            members, _filter_last_step(item_attrs, n_steps), counts
        )
        pairs = generate_item_pairs(
            non_hub_members,
            pair_filter,
            large_groups.limit(0),
            block_size,
            n_tasks,
            ranked_by,
        )
        return _HubSplit(pairs, None, item_attrs, n_tasks)

    hubs = [row.group for row in top_groups]
    hub_bits = lit([1 << i for i in range(len(hubs))]).cast("array<bigint>")
    item_attrs = _with_hub_bitmask(
        sizes,
        members if n_steps is None else explode_cumulative_steps(members, n_steps),
        hubs,
        hub_bits,
    )
    is_non_hub = ~col("group").isin(hubs)
    non_hub_members = _join_item_attributes(
        members.filter(is_non_hub), _filter_last_step(item_attrs, n_steps), counts
    )
    # From here on, a hub is identified by its bit. Larger hubs have lower bits.
    hub_members = item_attrs.withColumn("group", explode(hub_bits)).filter(
        col("hubs").bitwiseAND(col("group")) != 0
    )
    n_tasks = estimate_pair_partitions(
        counts.filter(col("group").isNull() | is_non_hub)
    )
    pairs = generate_item_pairs(
        non_hub_members,
        pair_filter,
        large_groups.filter(is_non_hub),
        block_size,
        n_tasks,
        ranked_by,
    )
    return _HubSplit(pairs, hub_members, item_attrs, n_tasks)


def _count_hubs(bitmask: Column) -> Column:
    return bit_count(bitmask).cast("bigint")


def _count_shared_hubs() -> Column:
    return _count_hubs(col("hubs1").bitwiseAND(col("hubs2")))


def _prefix_filter_hub_pairs(
    hub_members: DataFrame, passes: OverlapPredicate, block_size: int
) -> DataFrame:
    """Find pairs whose shared hubs alone satisfy ``passes``, using a prefix filter (Bayardo et al., 2007).

    A pair only needs to be found in its smallest shared hub. An item is therefore pruned from a hub if that
    hub plus the item's larger hubs are too few to pass even with the best possible match. Only items that could
    pass with an identical item are used as probes, since the probe is the smaller item of each pair.
    """
    size1, size2 = col("size1"), col("size2")
    max_shared = _count_hubs(col("hubs").bitwiseAND(col("group") * 2 - 1))
    candidates = hub_members.filter(passes(max_shared, col("size"), max_shared))
    is_probe = passes(_count_hubs(col("hubs1")), size1, size1)
    pair_filter = (
        is_probe & has_smaller_first() & passes(_count_shared_hubs(), size1, size2)
    )
    step_cols = _step_key_columns(hub_members)
    keyed_candidates = (
        candidates.withColumn("group", struct("group", *step_cols))
        if step_cols
        else candidates
    )
    return order_pair_sides(
        generate_item_pairs(keyed_candidates, pair_filter, block_size=block_size),
        *HUB_TRAITS,
        *step_cols,
    )


def _count_shared_groups(
    non_hub_pairs: DataFrame,
    hub_pairs: DataFrame | None,
    n_tasks: int,
    key: Sequence[str] = PAIR,
    min_strands: int = N_STRANDS,
    flags: Sequence[str] = (),
) -> DataFrame:
    """Count the shared groups of each pair. Rows in ``hub_pairs`` only mark candidates and are not counted themselves.

    Each column in ``flags`` is aggregated per pair with a boolean OR.
    """
    flag_aggs = [bool_or(name).alias(name) for name in flags]
    if hub_pairs is None:
        by_pair = group_by_salted_runs(
            non_hub_pairs, n_tasks, *key, first_size="size1", min_strands=min_strands
        )
        return by_pair.agg(count("*").alias("shared"), *flag_aggs)
    non_hub_rows, candidate_rows = (
        pairs.select(
            *key,
            *flags,
            _count_shared_hubs().alias("in_hubs"),
            lit(candidate_only).alias("only_named"),
        )
        for pairs, candidate_only in ((non_hub_pairs, False), (hub_pairs, True))
    )
    by_pair = group_by_salted_runs(
        non_hub_rows.unionByName(candidate_rows),
        n_tasks,
        *key,
        first_size="size1",
        min_strands=min_strands,
    )
    return by_pair.agg(
        (count_if(~col("only_named")) + F.max("in_hubs")).alias("shared"), *flag_aggs
    )


def _running_counts(non_hub_pairs: DataFrame, n_steps: int, n_tasks: int) -> DataFrame:
    """Return each pair's running count of ``shared`` non-hub groups, valid from ``step`` to ``until`` (exclusive).

    A pair is shuffled once per group, regardless of the number of steps. ``in_hubs`` is its final shared hub count.
    """
    cooccurrences = non_hub_pairs.withColumns(
        {"step": greatest("step1", "step2"), "in_hubs": _count_shared_hubs()}
    )
    deltas = _count_shared_groups(
        cooccurrences,
        None,
        n_tasks,
        ("item1", "item2", "step", "in_hubs"),
        min_strands=1,
    )
    pair_window = Window.partitionBy("item2", "item1", "strand").orderBy("step")
    valid_until = lead("step", default=n_steps).over(pair_window)
    return deltas.withColumns(
        {"shared": F.sum("shared").over(pair_window), "until": valid_until}
    )


def _join_item1_attributes(
    running_counts: DataFrame, item_attrs: DataFrame, n_tasks: int
) -> DataFrame:
    """Expand ``running_counts`` to every step and add ``item1``'s attributes at that step, without reshuffling the counts."""
    attrs_by_step = map_from_entries(
        collect_list(struct("step", struct("size1", "hubs1")))
    )
    timelines = (
        _select_pair_side(item_attrs, 1, "step")
        .repartition(n_tasks, "item1")
        .groupBy("item1")
        .agg(attrs_by_step.alias("timeline"), F.max("size1").alias("last_size"))
        .withColumn(
            "strand", explode(sequence(lit(0), salt_bucket_count("last_size") - 1))
        )
        .repartition(n_tasks, "item1", "strand")
    )
    return (
        running_counts.join(timelines.hint("shuffle_hash"), ["item1", "strand"])
        .withColumn("step", explode(sequence("step", col("until") - 1)))
        .withColumn("then", col("timeline")[col("step")])
        .select("item1", "item2", "step", "shared", "in_hubs", "then.*")
    )


def _count_shared_by_step(
    split: _HubSplit,
    hub_pairs: DataFrame | None,
    passes: OverlapPredicate,
    n_steps: int,
) -> DataFrame:
    """Count each pair's shared groups at every ``step`` where it satisfies ``passes``.

    Non-hub pairs have their larger item first. Most can be pruned on that item's size alone,
    so only the rest are shuffled for the join with ``item2``'s attributes.
    """
    shared = col("shared")
    size1 = col("size1")
    size2 = col("size2")
    # Each task sorts its aggregated pairs and also holds its partition of the item attributes.
    n_tasks = max(
        2 * split.n_tasks,
        estimate_task_count(split.traits, split.traits.count(), MEMBERS_PER_TASK),
    )
    with_item1_attrs = _join_item1_attributes(
        _running_counts(split.ordinary_pairs, n_steps, n_tasks), split.traits, n_tasks
    )
    max_shared = least(shared + col("in_hubs"), size1)
    candidates = with_item1_attrs.filter(passes(max_shared, size1, shared)).repartition(
        n_tasks, "item2", "step"
    )
    item2_attrs = _select_pair_side(split.traits, 2, "step").repartition(
        n_tasks, "item2", "step"
    )
    exact_counts = candidates.join(
        item2_attrs.hint("shuffle_hash"), ["item2", "step"]
    ).withColumn("shared", shared + _count_shared_hubs())
    matches = order_pair_sides(
        exact_counts.filter(passes(shared, size1, size2)),
        "item",
        "size",
        along=["step", "shared"],
    )
    if hub_pairs is not None:
        hub_matches = hub_pairs.select(
            *PAIR, col("step1").alias("step"), _count_shared_hubs().alias("shared")
        )
        combined = matches.unionByName(hub_matches).repartition(
            max(n_tasks, shuffle_partitions(matches)), "item1", "item2"
        )
        # Deduplicate pairs found by both paths, keeping the higher count, which is the complete one.
        matches = first_per_key(combined, ["item1", "item2", "step"], [shared.desc()])
    return matches.select(*PAIR, "step", "shared")


def find_overlaps_above_threshold(
    members: DataFrame,
    sizes: DataFrame,
    passes: OverlapPredicate,
    block_size: int = BLOCK_SIZE,
    n_steps: int | None = None,
) -> DataFrame:
    """Return exactly the pairs ``item1 < item2`` that share a group and satisfy ``passes(shared, size1, size2)``.

    ``passes`` must be symmetric in the sizes and monotonic: it must stay true when ``shared`` increases or a size
    decreases. Any lower bound on a similarity measure or on ``shared`` itself qualifies.

    For groups that grow over time, the search runs at each of ``n_steps`` steps, numbered from 0, and the result has a
    ``step`` column. Each member is then listed once, with the ``step`` at which it is added, and is never removed.
    ``sizes`` must have a row for every ``step`` from the item's first through the final one, and sizes must not decrease.
    """
    size1, size2 = col("size1"), col("size2")
    split = _split_off_hubs(
        members, sizes, block_size, larger_first=n_steps is not None, n_steps=n_steps
    )
    hub_pairs = (
        None
        if split.hub_members is None
        else _prefix_filter_hub_pairs(split.hub_members, passes, block_size)
    )
    if n_steps is not None:
        return _count_shared_by_step(split, hub_pairs, passes, n_steps)
    size_filtered = split.ordinary_pairs.filter(
        passes(least(size1, size2), size1, size2)
    )
    overlaps = _count_shared_groups(size_filtered, hub_pairs, split.n_tasks).drop(
        "strand"
    )
    return overlaps.filter(passes(col("shared"), size1, size2))


def _select_pair_side(df: DataFrame, side: int, *columns: str) -> DataFrame:
    return df.select(
        *columns, *(col(name).alias(f"{name}{side}") for name in HUB_TRAITS)
    )


def _is_lowest_set_bit(bitmask: Column) -> Column:
    """Check whether the row's hub is the lowest set bit of ``bitmask``."""
    return bitmask.bitwiseAND(-bitmask) == col("group")


def _find_multi_hub_neighbors(
    hub_members: DataFrame, k: int, block_size: int
) -> DataFrame:
    """For each item and each n >= 2, find the ``k + 1`` smallest items that share exactly n hubs with it.

    Items with the same hub bitmask have the same result. Only one item per bitmask is therefore used as a probe and
    only the ``k + 1`` smallest are candidates, so the cost scales with the number of distinct bitmasks, not of items.
    """
    multi_hub_members = hub_members.filter(_count_hubs(col("hubs")) >= 2)
    smallest_per_bitmask = materialize(
        top_per_group(multi_hub_members, ["group", "hubs"], ["size", "item"], k + 1)
    )
    is_first_multi_hub_match = (_count_shared_hubs() >= 2) & _is_lowest_set_bit(
        col("hubs1").bitwiseAND(col("hubs2"))
    )
    pairs = generate_item_pairs(
        smallest_per_bitmask,
        (col("rank1") == 1) & is_first_multi_hub_match,
        block_size=block_size,
    )
    top_pairs = top_per_group(
        pairs.withColumn("n_shared", _count_shared_hubs()),
        ["hubs1", "n_shared"],
        ["size2", "item2"],
        k + 1,
    )
    candidates_by_bitmask = top_pairs.groupBy("hubs1").agg(
        collect_list(struct("item2", "size2", "hubs2")).alias("offers")
    )
    query_items = _select_pair_side(
        multi_hub_members.filter(_is_lowest_set_bit(col("hubs"))), 1
    )
    return lookup_join(query_items, candidates_by_bitmask, "hubs1").select(
        *query_items.columns, inline("offers")
    )


def _nearest_candidates_in_hubs(
    hub_members: DataFrame, k: int, block_size: int
) -> DataFrame:
    """Return pairs that could be among an item's ``k`` nearest neighbors on shared hubs alone, larger item first.

    For equal overlap, the smaller neighbor is the nearer one. A neighbor that shares a single hub must therefore be
    one of that hub's ``k + 1`` smallest items, since each of those is at least as near.
    """
    smallest_per_hub = top_per_group(hub_members, ["group"], ["size", "item"], k + 1)
    # Safe to broadcast: at most k + 1 rows for each of MAX_HUBS hubs.
    single_hub_pairs = (
        _select_pair_side(hub_members, 1, "group")
        .join(broadcast(_select_pair_side(smallest_per_hub, 2, "group")), "group")
        .drop("group")
    )
    candidates = single_hub_pairs.unionByName(
        _find_multi_hub_neighbors(hub_members, k, block_size)
    )
    by_size = order_pair_sides(
        candidates.filter(col("item1") != col("item2")), "size", "item", "hubs"
    )
    return by_size.toDF("size2", "item2", "hubs2", "size1", "item1", "hubs1")


def find_nearest_neighbors(
    members: DataFrame, sizes: DataFrame, k: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return each ``item``'s top ``k`` neighbors by ``jaccard``, with ``rank``. Ties go to the lowest ``partner``.

    Pairs are partitioned by their larger item, whose smaller neighbors are pruned to the top ``k`` locally. The smaller
    item needs the pair only if they share several groups, or if the larger item is among the ``k + 1`` smallest of
    their single shared group (the ``leads`` flag). Otherwise that group alone has ``k`` neighbors that rank higher.
    """
    split = _split_off_hubs(members, sizes, block_size, larger_first=True)
    non_hub_pairs = split.ordinary_pairs.withColumn("leads", col("place") <= k)
    hub_pairs = None
    if split.hub_members is not None:
        hub_pairs = _nearest_candidates_in_hubs(
            split.hub_members, k, block_size
        ).withColumn("leads", lit(True))
    # Double the partition count, since each task also sorts its aggregated pairs.
    overlaps = _count_shared_groups(
        non_hub_pairs, hub_pairs, 2 * split.n_tasks, min_strands=1, flags=["leads"]
    )
    scored = overlaps.withColumn(
        "jaccard", jaccard(col("shared"), col("size1"), col("size2"))
    )
    rank = row_number().over(
        Window.partitionBy("item1", "strand").orderBy(desc("jaccard"), "item2")
    )
    flagged = scored.withColumns(
        {"needed1": rank <= k, "needed2": (col("shared") > 1) | col("leads")}
    )
    stacked_sides = stack(
        lit(2),
        "item1",
        "size1",
        "item2",
        "needed1",
        "item2",
        "size2",
        "item1",
        "needed2",
    )
    directed_pairs = flagged.select(
        stacked_sides.alias("item", "size", "partner", "needed"), "shared", "jaccard"
    )
    candidates = directed_pairs.filter("needed").drop("needed")
    # An item's larger neighbors are spread across all partitions, so a local top-k would prune almost nothing.
    # Repartition them into bounded salt buckets first, so that only k per bucket reach the final ranking.
    salted = candidates.withColumn(
        "strand", pmod(xxhash64("partner"), salt_bucket_count("size"))
    ).drop("size")
    repartitioned = salted.repartition(2 * split.n_tasks, "item", "strand").drop(
        "strand"
    )
    return top_per_group(repartitioned, ["item"], [desc("jaccard"), "partner"], k)


def compute_overlap_deltas(
    members: DataFrame, new_members: DataFrame, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return each pair's increase in shared groups (``gained``) when ``new_members`` are added to ``members``.

    Only affected groups are shuffled, and of their pairs only those that include a new member.
    """
    affected_members = lookup_join(
        members, new_members.select("group").distinct(), "group", "left_semi"
    )
    flagged = materialize(
        affected_members.withColumn("is_new", lit(False))
        .unionByName(new_members.withColumn("is_new", lit(True)))
        .groupBy("group", "item")
        .agg(bool_and("is_new").alias("is_new"))
    )
    is_unique_new_pair = col("is_new1") & (
        ~col("is_new2") | (col("item1") < col("item2"))
    )
    counts = group_size_histogram(flagged, block_size)
    n_tasks = estimate_pair_partitions(counts)
    return (
        generate_item_pairs(
            flagged,
            is_unique_new_pair,
            select_large_groups(counts),
            block_size,
            n_tasks,
        )
        .select(
            least("item1", "item2").alias("item1"),
            greatest("item1", "item2").alias("item2"),
        )
        .repartition(n_tasks, "item1", "item2")
        .groupBy("item1", "item2")
        .agg(count("*").alias("gained"))
    )


def has_smaller_first() -> Column:
    """Check whether a pair is already in the order produced by ``orient_smaller_first``."""
    size1, size2 = col("size1"), col("size2")
    return (size1 < size2) | ((size1 == size2) & (col("item1") < col("item2")))


def orient_smaller_first(pairs: DataFrame) -> DataFrame:
    """Return the pairs and their sizes, oriented so that ``item1`` has the smaller size."""
    return order_pair_sides(pairs, "size", "item").select(*PAIR)


def join_shared_groups(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Return one row per pair and ``group`` that contains both items. ``members`` must be deduplicated.

    The cost scales with the total size of the ``item1`` side, so put the smaller item first.
    """
    with_item1_groups = lookup_join(
        pairs, members.select("group", col("item").alias("item1")), "item1"
    )
    return with_item1_groups.join(
        members.select("group", col("item").alias("item2")),
        ["group", "item2"],
        "left_semi",
    )
