"""Tests for the physical plan properties that the jobs rely on to scale."""

import re
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, spark_partition_id

from playatlas.operators.joins import salted_join, lookup_join
from playatlas.operators.pairs import generate_item_pairs
from playatlas.plans.audience.pair_table import audience_memberships, pair_similarity
from playatlas.plans.charts.calendars import daily_releases
from playatlas.plans.games_map.exports import overlap_map_edges
from playatlas.plans.games_map.views import publish_apps_view
from playatlas.plans.loading.checks import preview_landed_reviews
from playatlas.plans.market.tags import top_apps_per_tag
from playatlas.plans.reception import ratings
from playatlas.sources import scratch
from tests.support import physical_plan, collect_sorted_tuples


@pytest.fixture(autouse=True)
def unabridged_plans(configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})


def collect_table_scans(job, spark, data_dir):
    """Return the FileScan lines that read `data_dir` in the plans of the job's result and intermediate snapshots."""
    with patch.object(scratch, "snapshot", wraps=scratch.snapshot) as snapshot_spy:
        result_df = job(spark, data_dir)
    plans = "\n".join(
        physical_plan(df)
        for df in [result_df, *(call.args[0] for call in snapshot_spy.call_args_list)]
    )
    return [
        line for line in plans.splitlines() if "FileScan" in line and data_dir in line
    ]


def test_pair_similarity_scans_once_and_prunes_to_id_columns(spark, sample_dir):
    (scan,) = collect_table_scans(pair_similarity, spark, sample_dir)
    assert scan.endswith(
        "ReadSchema: struct<appid:bigint,author:struct<steamid:bigint>>"
    )


@pytest.mark.parametrize("block_size", [1024, 10])
def test_pair_generation_has_no_filter_after_explode(spark, block_size):
    pairs_df = generate_item_pairs(
        spark.range(50).selectExpr("1 AS group", "id AS item"), block_size=block_size
    )
    assert "Filter" not in physical_plan(pairs_df).split("Generate")[0]
    assert pairs_df.count() == 50 * 49 // 2


def test_key_filter_is_pushed_down_through_lookup_join(spark, sample_dir):
    assert "EqualTo(appid,10)" in physical_plan(
        audience_memberships(spark, sample_dir).filter("appid = 10")
    )


def test_salted_join_spreads_hot_key_across_partitions(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    left_df = spark.range(1000).selectExpr("if(id < 900, 0, id) AS key", "id")
    right_df = spark.range(900, 1000).selectExpr(
        "if(id < 950, 0, id) AS key", "id AS partner"
    )
    joined_df = salted_join(left_df, right_df, "key", rows_per_salt=1000)
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        left_df.join(right_df, "key")
    )
    assert (
        max(
            n_rows
            for _, n_rows in joined_df.groupBy(spark_partition_id()).count().collect()
        )
        < 900 * 50 / 3
    )


def test_pairs_are_shuffled_once_with_auto_broadcast_disabled(
    spark, sample_dir, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan_after_explode = physical_plan(pair_similarity(spark, sample_dir)).split(
        "Generate"
    )[0]
    assert (
        plan_after_explode.count("Exchange") == 1
        and "partial_count" in plan_after_explode
    )


@pytest.mark.parametrize(
    ("job", "pushed"),
    [
        (overlap_map_edges, "LessThan(appid,500000)"),
        (daily_releases, "LessThanOrEqual(release_date"),
    ],
)
def test_filters_are_pushed_down_to_every_scan(spark, sample_dir, job, pushed):
    scans = collect_table_scans(job, spark, sample_dir)
    assert scans and all(pushed in scan for scan in scans)


@pytest.mark.parametrize("job", [ratings.most_helpful_reviews, top_apps_per_tag])
def test_top_k_applies_window_group_limit_before_shuffle(
    spark, sample_dir, monkeypatch, job
):
    monkeypatch.setattr(ratings, "MAX_BROADCAST_PICKS", 0)
    assert re.search(
        r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial",
        physical_plan(job(spark, sample_dir)),
    )


def test_most_helpful_reviews_does_not_shuffle_review_text(
    spark, awkward_dir, monkeypatch
):
    broadcast_result_df = ratings.most_helpful_reviews(spark, awkward_dir)
    text_scan_plan, _, ranking_plan = physical_plan(broadcast_result_df).partition(
        "BroadcastExchange"
    )
    assert "Exchange" not in text_scan_plan and "review#" not in ranking_plan
    monkeypatch.setattr(ratings, "MAX_BROADCAST_PICKS", 0)
    assert collect_sorted_tuples(
        ratings.most_helpful_reviews(spark, awkward_dir)
    ) == collect_sorted_tuples(broadcast_result_df)


def test_apps_view_has_no_shuffle(spark, sample_dir):
    assert "Exchange" not in physical_plan(publish_apps_view(spark, sample_dir))


def test_filters_do_not_reparse_json(spark, sample_dir):
    plan = physical_plan(preview_landed_reviews(spark, sample_dir))
    assert "from_json" in plan and not re.search(r"Filter .*from_json", plan)


def test_lookup_join_uses_skew_join_when_too_large_to_broadcast(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    skewed_df = spark.range(0, 40_000, numPartitions=8).select(
        greatest(col("id") % 1000, lit(900)).alias("key"), "id"
    )
    joined_df = (
        lookup_join(skewed_df, skewed_df.groupBy("key").count(), "key")
        .groupBy("key")
        .agg(F.sum(col("id") * col("count")))
    )
    assert len(joined_df.collect()) == 100
    assert "skew=true" in physical_plan(joined_df)
