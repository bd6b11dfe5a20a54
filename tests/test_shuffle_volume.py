"""Shuffle volume of the audience overlap jobs, relative to the number of pairs they count."""

from datetime import datetime
from itertools import combinations

import pytest

from playatlas.plans.audience.neighbors import (
    publisher_audience_overlap,
    similar_apps_top_k,
)
from playatlas.plans.games_map.history import map_link_history
from tests.support import make_reviews, write_tables


@pytest.fixture(autouse=True)
def no_broadcasts(configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


def shuffled(df, metric="shuffleRecordsWritten"):
    """Sum a metric over the shuffle exchanges in the executed plan. ``df`` must already have been collected."""

    def sum_metric(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_metric(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_metric(node.plan())
        node_value = (
            node.metrics().apply(metric).value() if node.nodeName() == "Exchange" else 0
        )
        return node_value + sum(
            sum_metric(node.children().apply(i)) for i in range(node.children().size())
        )

    return sum_metric(df._jdf.queryExecution().executedPlan())


def test_link_history_shuffles_each_pair_once_regardless_of_year_count(spark, tmp_path):
    """200 apps share one reviewer but have 11 reviews each, too many to be linked. Ten more years of data follow."""
    first_year = [
        (steamid, appid) for appid in range(200) for steamid in (1, *[None] * 10)
    ] + [(2, 500), (2, 501)]
    years = [2010] * len(first_year) + list(range(2011, 2021))
    reviews = make_reviews(first_year + [(3, 600)] * 10)
    dated_reviews = [
        review | {"timestamp_created": datetime(year, 6, 1)}
        for review, year in zip(reviews, years)
    ]
    history = map_link_history(spark, write_tables(tmp_path, reviews=dated_reviews))
    assert history.collect() == [(500, 501, 2010, 2020, 1.0, True)]
    assert 0 < shuffled(history) < 1.5 * (200 * 199 / 2)


def test_similar_apps_reshuffles_only_top_k_candidates(spark, tmp_path):
    """200 apps share one reviewer, and odd app IDs have fewer reviews. Apps 196 and 198 share a second reviewer."""
    members = [(1, appid) for appid in range(200)] + [
        (None, appid) for appid in range(0, 196, 2)
    ]
    reviews = make_reviews([*members, (2, 196), (2, 198)])
    similar_apps = similar_apps_top_k(
        spark, write_tables(tmp_path, reviews=reviews, apps=[]), k=3
    )
    top_k = {
        appid: [neighbor for neighbor in (1, 3, 5, 7) if neighbor != appid][:3]
        for appid in range(200)
    }
    top_k |= {196: [198, 1, 3], 198: [196, 1, 3]}
    expected = [
        (appid, rank, neighbor)
        for appid in top_k
        for rank, neighbor in enumerate(top_k[appid], 1)
    ]
    assert sorted(row[:3] for row in similar_apps.collect()) == expected
    assert 0 < shuffled(similar_apps) < 1.5 * (200 * 199 / 2)


def test_publisher_names_are_not_shuffled_per_pair(spark, tmp_path):
    names = [f"Publisher {number:03d}" for number in range(300)]
    apps = [{"appid": appid, "publishers": [name]} for appid, name in enumerate(names)]
    reviews = make_reviews((1, appid) for appid in range(300))
    overlaps = publisher_audience_overlap(
        spark, write_tables(tmp_path, reviews=reviews, apps=apps)
    )
    assert sorted(overlaps.collect()) == [
        (*pair, 1, 1, 1, 1.0) for pair in combinations(names, 2)
    ]
    assert 0 < shuffled(overlaps, "dataSize") < len(names[0]) * (300 * 299 / 2)


def test_hot_publisher_pair_is_partially_aggregated_before_shuffle(spark, tmp_path):
    """The 10,000 memberships are shuffled once per counting strategy; the pair's 5,000 rows are not shuffled."""
    reviews = make_reviews((steamid, 1) for steamid in range(1, 5001))
    apps = [{"appid": 1, "publishers": ["B", "A"]}]
    overlaps = publisher_audience_overlap(
        spark, write_tables(tmp_path, reviews=reviews, apps=apps)
    )
    assert overlaps.collect() == [("A", "B", 5000, 5000, 5000, 1.0)]
    assert shuffled(overlaps) < 2 * 10_000 + 100
