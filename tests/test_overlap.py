"""Tests for co-occurrence counts against brute force. Small block sizes exercise the tiled and hub code paths."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql.functions import array, col, count, explode, floor, lit

from playatlas.functions import similarity
from playatlas.operators import overlap
from playatlas.operators.itemsets import frequent_triples
from playatlas.operators.pairs import BLOCK_SIZE, generate_item_pairs
from playatlas.operators.sampled_overlap import sampled_jaccard_pairs
from playatlas.sources.scratch import materialize
from tests.support import collect_sorted_tuples

# At block size 10, only the five largest groups are hubs. At block size 2, large groups outnumber the hubs.
BLOCK_SIZES = [BLOCK_SIZE, 10, 2]

MEASURES = {
    "jaccard": lambda shared, size1, size2: shared / (size1 + size2 - shared),
    "dice": lambda shared, size1, size2: 2 * shared / (size1 + size2),
    "overlap": lambda shared, size1, size2: shared / min(size1, size2),
    "cosine": lambda shared, size1, size2: shared / (size1 * size2) ** 0.5,
}


class ReferenceMemberships:
    def __init__(self, spark, rows):
        self.rows = rows
        self.table = materialize(
            spark.createDataFrame(rows, "group bigint, item bigint").repartition(2)
        )
        self.size_table = self.table.groupBy("item").agg(count("*").alias("size"))
        self.sizes = Counter(item for _, item in rows)
        self.groups = defaultdict(set)
        for group, item in rows:
            self.groups[group].add(item)

    def counts(self, n_items=2):
        return Counter(
            itemset
            for items in self.groups.values()
            for itemset in combinations(sorted(items), n_items)
        )

    def overlaps(self):
        return sorted(
            (a, b, self.sizes[a], self.sizes[b], shared)
            for (a, b), shared in self.counts().items()
        )


@pytest.fixture(scope="module")
def members(spark):
    """Build five large groups (some with exclusive items) and many small ones, with a hot item and duplicate rows."""
    rng = random.Random(3)
    large_group_rows = [
        (group, item)
        for group in range(-2, 3)
        for item in rng.sample(range(70), 40 + 10 * group)
    ]
    small_group_ids = sorted([*range(3, 150)] * 4)
    small_group_rows = [
        (group, rng.choice([0, rng.randrange(8), rng.randrange(40)]))
        for group in small_group_ids
    ]
    return ReferenceMemberships(
        spark, large_group_rows + small_group_rows + large_group_rows[:9]
    )


@pytest.mark.parametrize("block_size", BLOCK_SIZES)
def test_tiling_generates_each_pair_once_per_group(members, block_size):
    expected = [
        (group, *pair)
        for group, items in members.groups.items()
        for pair in combinations(sorted(items), 2)
    ]
    assert collect_sorted_tuples(
        generate_item_pairs(members.table, block_size=block_size)
    ) == sorted(expected)
    assert (
        collect_sorted_tuples(
            overlap.all_overlaps(members.table, members.size_table, block_size)
        )
        == members.overlaps()
    )


@pytest.mark.parametrize(
    ("block_size", "popular_above"),
    [(BLOCK_SIZE, 1000), (10, 8), (2, 8), (BLOCK_SIZE, 0.9)],
)
def test_pairs_are_counted_once_at_any_popularity_threshold(
    members, monkeypatch, block_size, popular_above
):
    monkeypatch.setattr(
        "playatlas.operators.pairs.PAIRS_PER_TASK", popular_above * BLOCK_SIZE
    )
    actual_df = overlap.all_overlaps(
        members.table, members.size_table, block_size, wide_items=True
    )
    assert collect_sorted_tuples(actual_df) == members.overlaps()


@pytest.mark.parametrize(
    ("name", "threshold", "block_size"),
    [
        *(("jaccard", 0.1, size) for size in BLOCK_SIZES),
        ("jaccard", 0.5, 10),
        ("dice", 0.4, 2),
        ("overlap", 0.5, 10),
        ("cosine", 0.3, 2),
    ],
)
def test_threshold_search_matches_brute_force(members, name, threshold, block_size):
    measure = similarity.MEASURES[name]
    actual_df = overlap.find_overlaps_above_threshold(
        members.table,
        members.size_table,
        lambda *counts: measure(*counts) > threshold,
        block_size,
    )
    expected = [
        row
        for row in members.overlaps()
        if MEASURES[name](row[4], row[2], row[3]) > threshold
    ]
    assert 0 < len(expected) < len(members.overlaps())
    assert collect_sorted_tuples(actual_df) == expected


@pytest.mark.parametrize(
    ("name", "threshold", "block_size"),
    [*(("jaccard", 0.1, size) for size in BLOCK_SIZES), ("overlap", 0.5, 10)],
)
def test_threshold_search_matches_brute_force_at_each_time_step(
    spark, members, name, threshold, block_size
):
    rng, n_steps = random.Random(7), 4
    memberships = [
        (group, item, rng.randrange(n_steps))
        for group, item in sorted(set(members.rows))
    ]
    size_rows, expected = [], []
    for step in range(n_steps):
        groups_by_item = defaultdict(set)
        for group, item, start_step in memberships:
            if start_step <= step:
                groups_by_item[item].add(group)
        size_by_item = {
            item: len(groups) + step * (item % 2)
            for item, groups in groups_by_item.items()
        }
        size_rows += [(item, step, size_by_item[item]) for item in size_by_item]
        for a, b in combinations(sorted(size_by_item), 2):
            shared = len(groups_by_item[a] & groups_by_item[b])
            if MEASURES[name](shared, size_by_item[a], size_by_item[b]) > threshold:
                expected.append((a, b, size_by_item[a], size_by_item[b], step, shared))
    actual_df = overlap.find_overlaps_above_threshold(
        materialize(
            spark.createDataFrame(memberships, "group bigint, item bigint, step int")
        ),
        spark.createDataFrame(size_rows, "item bigint, step int, size bigint"),
        lambda *counts: similarity.MEASURES[name](*counts) > threshold,
        block_size,
        n_steps,
    )
    assert expected and collect_sorted_tuples(actual_df) == sorted(expected)


@pytest.mark.parametrize("block_size", BLOCK_SIZES)
def test_nearest_neighbors_match_brute_force(members, block_size):
    neighbors_by_item = defaultdict(list)
    for a, b, size_a, size_b, shared in members.overlaps():
        for item, neighbor in ((a, b), (b, a)):
            neighbors_by_item[item].append(
                (-MEASURES["jaccard"](shared, size_a, size_b), neighbor, shared)
            )
    expected = [
        (item, neighbor, shared, -score, rank)
        for item, candidates in neighbors_by_item.items()
        for rank, (score, neighbor, shared) in enumerate(sorted(candidates)[:4], 1)
    ]
    assert collect_sorted_tuples(
        overlap.find_nearest_neighbors(members.table, members.size_table, 4, block_size)
    ) == sorted(expected)


@pytest.mark.parametrize(
    "size", [6, 10], ids=["too large for each other", "too large for any partner"]
)
def test_group_with_billions_of_pairs_is_not_expanded(spark, size):
    """One group contains all 60,000 items, and each item shares a second group with exactly one other item."""
    items_df = spark.range(60_000).select(col("id").alias("item"))
    members_df = items_df.select(
        explode(array(lit(-1), floor(col("item") / 2))).alias("group"), "item"
    )
    sizes_df = items_df.withColumn("size", lit(size).cast("bigint"))
    similar_pairs_df = overlap.find_overlaps_above_threshold(
        members_df, sizes_df, lambda *counts: similarity.jaccard(*counts) > 0.1
    )
    assert collect_sorted_tuples(
        similar_pairs_df.groupBy(col("item2") - col("item1"), "shared").count()
    ) == [(1, 2, 30_000)]
    neighbors_df = overlap.find_nearest_neighbors(members_df, sizes_df, 2)
    assert collect_sorted_tuples(neighbors_df.groupBy("rank", "shared").count()) == [
        (1, 2, 60_000),
        (2, 1, 60_000),
    ]


@pytest.mark.parametrize("n_hubs", [2, 3])
def test_candidate_count_is_bounded_for_items_in_multiple_hubs(spark, n_hubs):
    """Group h contains the multiples of h among 60,000 items. Item size is non-decreasing in item ID."""
    items_df = spark.range(60_000).select(col("id").alias("item"))
    members_df = items_df.withColumn("group", explode(lit([1, 2, 3][:n_hubs]))).filter(
        "item % group = 0"
    )
    sizes_df = items_df.withColumn("size", floor(col("item") / 1000) + 5)
    hub_members_df = overlap._split_off_hubs(
        members_df, sizes_df, BLOCK_SIZE
    ).hub_members
    assert (
        overlap._nearest_candidates_in_hubs(hub_members_df, 3, BLOCK_SIZE).count()
        < 12 * 60_000
    )

    def get_expected_neighbors(item):
        shared_counts = {
            other: sum(item % hub == other % hub == 0 for hub in range(1, n_hubs + 1))
            for other in range(30)
        }
        return sorted(
            shared_counts.keys() - {item},
            key=lambda other: (-shared_counts[other], other),
        )[:3]

    expected_neighbors = {
        representative: get_expected_neighbors(representative)
        for representative in range(36)
    }
    actual = (
        overlap.find_nearest_neighbors(members_df, sizes_df, 3)
        .orderBy("item", "rank")
        .toArrow()["partner"]
        .to_pylist()
    )
    assert actual == [
        neighbor
        for item in range(60_000)
        for neighbor in expected_neighbors[min(item, 30 + item % 6)]
    ]


@pytest.mark.parametrize("block_size", [BLOCK_SIZE, 10])
def test_overlap_deltas_equal_change_in_pair_counts(spark, members, block_size):
    existing = ReferenceMemberships(spark, members.rows[::2])
    incoming = ReferenceMemberships(spark, members.rows[1::2])
    expected = sorted(
        (*pair, delta) for pair, delta in (members.counts() - existing.counts()).items()
    )
    assert (
        collect_sorted_tuples(
            overlap.compute_overlap_deltas(existing.table, incoming.table, block_size)
        )
        == expected
    )


@pytest.mark.parametrize("block_size", [BLOCK_SIZE, 3])
def test_frequent_triples(members, block_size):
    item_support = members.counts(1)
    n_groups = len(members.groups)
    expected = [
        (
            [a, b, c],
            support,
            pytest.approx(
                support
                * n_groups**2
                / (item_support[(a,)] * item_support[(b,)] * item_support[(c,)])
            ),
        )
        for (a, b, c), support in sorted(members.counts(3).items())
        if support >= 4
    ]
    assert expected
    assert (
        collect_sorted_tuples(frequent_triples(members.table, 4, block_size))
        == expected
    )


def test_sampled_jaccard_has_high_recall_and_exact_counts(spark):
    rng = random.Random(5)
    groups_by_item = {
        item: rng.sample(range(1500), rng.choice([40, 300, 400, 800]))
        for item in range(40)
    }
    members = ReferenceMemberships(
        spark,
        [(group, item) for item, groups in groups_by_item.items() for group in groups],
    )
    scored_pairs = [
        (a, b, shared, MEASURES["jaccard"](shared, *sizes))
        for a, b, *sizes, shared in members.overlaps()
    ]
    expected = {row for row in scored_pairs if row[3] > 0.1}
    actual = collect_sorted_tuples(
        sampled_jaccard_pairs(members.table, members.size_table, 0.1, sample_size=128)
    )
    assert len(actual) == len(set(actual)) >= 0.98 * len(expected) > 100
    assert set(actual) <= expected
