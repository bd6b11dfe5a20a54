"""The number of pairs each task generates and counts stays bounded, even when a small input has a large fan-out."""

import re
from itertools import combinations
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import input_file_name, least, lit, spark_partition_id

from playatlas.graph import cohesion, components
from playatlas.graph.network import Graph
from playatlas.operators import audience, itemsets, joins, overlap, pairs
from playatlas.sources.scratch import materialize
from tests.support import physical_plan, collect_sorted_tuples

TARGET_ROWS_PER_TASK = 4000


@pytest.fixture
def members(spark, monkeypatch):
    """Return 400 groups of 20 items each, which produce 76,000 pairs in total."""
    monkeypatch.setattr(pairs, "PAIRS_PER_TASK", TARGET_ROWS_PER_TASK, raising=False)
    return spark.range(8000).selectExpr("id DIV 20 AS group", "id AS item")


@pytest.fixture
def small_tasks(monkeypatch, configure):
    """Target ``TARGET_ROWS_PER_TASK`` pairs per task, disable auto-broadcast and default to two shuffle partitions."""
    for module in (pairs, itemsets):
        monkeypatch.setattr(
            module, "PAIRS_PER_TASK", TARGET_ROWS_PER_TASK, raising=False
        )
    configure(
        {
            "spark.sql.shuffle.partitions": "2",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture
def written_per_task(small_tasks, monkeypatch):
    """Record how many rows each task writes when ``audience`` or ``components`` materializes a DataFrame."""
    row_counts = []

    def materialize_and_record(df):
        materialized = materialize(df)
        row_counts.extend(
            n_rows
            for _, n_rows in materialized.groupBy(input_file_name()).count().collect()
        )
        return materialized

    monkeypatch.setattr(joins, "ROWS_PER_TASK", TARGET_ROWS_PER_TASK, raising=False)
    for module in (audience, components):
        monkeypatch.setattr(module, "materialize", materialize_and_record)
    return row_counts


def count_rows_per_partition(df):
    return [n_rows for _, n_rows in df.groupBy(spark_partition_id()).count().collect()]


def count_rows_per_item(members):
    return members.groupBy("item").agg(F.count("*").alias("size"))


def assert_balanced_partitions(df):
    rows_per_task = [
        n_rows for _, n_rows in df.groupBy(spark_partition_id()).count().collect()
    ]
    assert (
        sum(rows_per_task) == 76_000 and max(rows_per_task) < 2 * TARGET_ROWS_PER_TASK
    )


def test_pair_generation_balances_partitions(members):
    assert_balanced_partitions(pairs.generate_item_pairs(members))


def test_overlaps_above_threshold_have_balanced_partitions(members):
    assert_balanced_partitions(
        overlap.find_overlaps_above_threshold(
            members, count_rows_per_item(members), lambda shared, *_: shared > 0
        )
    )


def test_overlap_deltas_have_balanced_partitions(members):
    assert_balanced_partitions(
        overlap.compute_overlap_deltas(members.limit(0), members)
    )


@pytest.mark.parametrize(
    "count",
    [
        lambda *dfs: overlap.find_overlaps_above_threshold(
            *dfs, lambda shared, *_: shared > 0
        ),
        lambda *dfs: overlap.all_overlaps(*dfs, in_runs=True),
    ],
    ids=["strong", "all"],
)
def test_pair_counting_balances_partitions_with_hot_item(spark, small_tasks, count):
    members = spark.range(1, 76_001).selectExpr(
        "id AS group", "explode(array(0L, id)) AS item"
    )
    rows_per_task = count_rows_per_partition(
        count(members, count_rows_per_item(members))
    )
    assert (
        sum(rows_per_task) == 76_000 and max(rows_per_task) < 2 * TARGET_ROWS_PER_TASK
    )


def test_triple_counting_balances_partitions(spark, small_tasks):
    """40 groups of 20 items each produce 45,600 triples in total."""
    members = spark.range(800).selectExpr("id DIV 20 AS group", "id AS item")
    rows_per_task = count_rows_per_partition(itemsets.frequent_triples(members, 1))
    assert (
        sum(rows_per_task) == 45_600 and max(rows_per_task) < 2 * TARGET_ROWS_PER_TASK
    )


def test_hot_pair_occurrences_have_balanced_partitions(spark, small_tasks):
    members = spark.range(40_000).selectExpr(
        "id AS group", "explode(array(1L, 2L)) AS item"
    )
    pair = spark.range(1).selectExpr(
        "1L AS item1", "2L AS item2", "40000L AS size1", "40000L AS size2"
    )
    rows_per_task = count_rows_per_partition(
        itemsets._pair_occurrences(materialize(pair), members, pairs.BLOCK_SIZE)
    )
    assert (
        sum(rows_per_task) == 40_000 and max(rows_per_task) < 4 * TARGET_ROWS_PER_TASK
    )


def test_triangle_counting_scales_partitions_with_adjacency_list_size(
    spark, small_tasks, monkeypatch
):
    """In a complete graph of 100 nodes, the shuffled adjacency lists contain 328,350 entries."""
    monkeypatch.setattr(cohesion, "NEIGHBORS_PER_TASK", 10_000, raising=False)
    edges = spark.createDataFrame(
        list(combinations(range(100), 2)), "source bigint, target bigint"
    )
    counts = cohesion.triangle_counts(Graph(edges.withColumn("weight", lit(1.0))))
    assert [row.triangles for row in counts.collect()] == [99 * 98 // 2] * 100
    plan = physical_plan(counts)
    assert (
        min(map(int, re.findall(r"hashpartitioning\(middle#.*, (\d+)\)", plan)))
        > 328_350 / 10_000
    )
    assert "Sort [middle" not in plan


def test_lookup_join_by_load_splits_hot_key(spark, small_tasks):
    skewed_df = spark.range(2000).selectExpr("if(id < 1500, 0, id) AS key", "id")
    lookup_df = spark.range(1900).selectExpr("id AS key", "-id AS value")
    joined_df = joins.lookup_join_by_load(skewed_df, lookup_df, "key", lit(100), 5000)
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        skewed_df.join(lookup_df, "key")
    )
    assert max(count_rows_per_partition(joined_df)) < 300


@pytest.mark.parametrize(
    "item",
    ["id", "if(id % 20 = 0, -1, id)"],
    ids=["separate groups", "an item in every group"],
)
def test_nearest_neighbor_candidates_are_pruned_before_final_ranking(
    spark, small_tasks, item
):
    members = spark.range(8000).selectExpr("id DIV 20 AS group", f"{item} AS item")
    with patch.object(
        overlap, "top_per_group", wraps=overlap.top_per_group
    ) as ranking_spy:
        n_neighbors = overlap.find_nearest_neighbors(
            members, count_rows_per_item(members), 2
        ).count()
    candidates = ranking_spy.call_args.args[0]
    candidate_counts = candidates.groupBy(spark_partition_id(), "item").count()
    assert n_neighbors == 2 * count_rows_per_item(members).count()
    assert (
        candidate_counts.agg(F.sum(least("count", lit(2)))).first()[0]
        < 1.01 * n_neighbors
    )
    assert max(count_rows_per_partition(candidates)) < 2 * TARGET_ROWS_PER_TASK


@pytest.mark.parametrize(
    "block_size", [pairs.BLOCK_SIZE, 10], ids=["without hubs", "with hubs"]
)
def test_item_sizes_are_joined_to_members_without_sorting(
    spark, small_tasks, monkeypatch, block_size
):
    monkeypatch.setattr(overlap, "MEMBERS_PER_TASK", 300, raising=False)
    members = spark.range(8000).selectExpr(
        "id DIV 20 AS group", "if(id % 20 = 0, -1, id) AS item"
    )
    overlaps = overlap.find_overlaps_above_threshold(
        members, count_rows_per_item(members), lambda shared, *_: shared > 0, block_size
    )
    assert collect_sorted_tuples(
        overlaps.groupBy("size1", "size2", "shared").count()
    ) == [(1, 1, 1, 68_400), (400, 1, 1, 7600)]
    assert "Sort [item#" not in physical_plan(overlaps)


def test_review_aggregation_bounds_rows_per_task(spark, written_per_task):
    reviews = spark.range(40_000).selectExpr(
        "named_struct('steamid', id DIV 2) AS author", "id DIV 400 AS appid"
    )
    members, sizes = audience.audiences(reviews)
    assert members.count() == 20_000 and sorted(collect_sorted_tuples(sizes)) == [
        (appid, 400) for appid in range(100)
    ]
    assert max(written_per_task) < 2 * TARGET_ROWS_PER_TASK


def test_group_size_histogram_scales_partitions_with_row_count(
    spark, small_tasks, monkeypatch
):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", TARGET_ROWS_PER_TASK, raising=False)
    members = spark.range(40_000).selectExpr(
        "if(id < 10000, -1, id DIV 2) AS group", "id AS item"
    )
    with patch.object(pairs, "materialize", wraps=materialize) as materialize_spy:
        assert set(collect_sorted_tuples(pairs.group_size_histogram(members))) == {
            (-1, 10_000, 1),
            (None, 2, 15_000),
        }
    n_partitions = re.findall(
        r"hashpartitioning\(group#.*, (\d+)\)",
        physical_plan(materialize_spy.call_args.args[0]),
    )
    assert min(map(int, n_partitions)) >= 40_000 / TARGET_ROWS_PER_TASK


def test_spanning_forest_bounds_rows_per_task_with_hub_node(
    spark, small_tasks, monkeypatch
):
    """The input is a wheel-shaped graph whose 20,000 spoke edges have higher weights than its rim edges."""
    monkeypatch.setattr(joins, "ROWS_PER_TASK", TARGET_ROWS_PER_TASK, raising=False)
    spokes = spark.range(1, 20_001).selectExpr(
        "0L AS source", "id AS target", "0.9D AS weight"
    )
    rim = spark.range(1, 20_000).selectExpr(
        "id AS source", "id + 1 AS target", "0.5D AS weight"
    )
    with patch.object(
        components, "_contract", wraps=components._contract
    ) as contract_spy:
        forest = components.maximum_spanning_forest(Graph(spokes.union(rim)), 30_000)
    assert collect_sorted_tuples(forest) == collect_sorted_tuples(spokes)
    selected_edges = [
        call.args[0] for call in contract_spy.call_args_list if len(call.args) == 2
    ][-1]
    rows_per_task = [
        n_rows
        for _, n_rows in selected_edges.groupBy(input_file_name()).count().collect()
    ]
    assert (
        sum(rows_per_task) == 20_000 and max(rows_per_task) < 2 * TARGET_ROWS_PER_TASK
    )


def test_labeling_giant_component_bounds_rows_per_task(spark, written_per_task):
    star_edges = spark.range(1, 40_000, numPartitions=10).selectExpr(
        "0L AS source", "id AS target"
    )
    labels = components.connected_components(
        star_edges.union(spark.range(1).selectExpr("-2L", "-1L")), TARGET_ROWS_PER_TASK
    )
    assert set(collect_sorted_tuples(labels.groupBy("component", "size").count())) == {
        (-2, 2, 2),
        (0, 40_000, 40_000),
    }
    assert max(written_per_task) < 4 * TARGET_ROWS_PER_TASK
