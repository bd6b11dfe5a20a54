"""Check the core operators against hand-calculated results for a six-app dataset."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import count

from playatlas.functions.store_fields import ANONYMOUS_STEAMID
from playatlas.operators import (
    audience,
    catalog,
    distributions,
    games_map,
    releases,
    views,
)
from tests.support import make_table_df, make_reviews, collect_sorted_tuples

AS_OF = date(2025, 12, 31)


@pytest.fixture(scope="module")
def apps(spark):
    rows = [
        (10, (100, 90, 8), datetime(2020, 2, 29), [(1, 9), (2, 5)], Decimal("9.99")),
        (20, (500, 100, 9), datetime(2020, 3, 1), [(2, 7), (99, 1)], Decimal("20.00")),
        (30, (0, 0, 0), None, [], Decimal("0.00")),
        (40, (100_000, 99, 9), datetime(2020, 3, 1), [(99, 4)], None),
        (50, (499, 50, 5), datetime(2021, 3, 1), [(3, 2), (1, 3)], Decimal("1.00")),
        (500_000, (100_001, 75, 7), datetime(2099, 1, 1), [(3, 1)], Decimal("5.00")),
    ]
    return make_table_df(
        spark,
        "apps",
        [(appid, f"App {appid}", *rest, [], [], price) for appid, *rest, price in rows],
    )


@pytest.fixture(scope="module")
def tags(spark):
    return make_table_df(
        spark, "store_tags", [(1, "Action"), (2, "Puzzle"), (3, "Indie")]
    )


@pytest.fixture(scope="module")
def reviews(spark):
    reviewer_apps = [
        (1, 10),
        (2, 10),
        (3, 10),
        (1, 10),
        (1, 20),
        (2, 20),
        (0, 30),
        (0, 40),
        (3, 500_000),
        (4, 50),
    ]
    return make_table_df(spark, "reviews", make_reviews(reviewer_apps))


def test_repeat_reviews_count_toward_totals_but_not_overlap(reviews):
    assert collect_sorted_tuples(audience.shared_reviewers(reviews)) == [
        (10, 20, 4, 2, 2),
        (10, 500_000, 4, 1, 1),
        (30, 40, 1, 1, 1),
    ]


def test_anonymous_reviewer_can_be_excluded(reviews):
    assert [
        row[:2]
        for row in collect_sorted_tuples(
            audience.shared_reviewers(reviews, [ANONYMOUS_STEAMID])
        )
    ] == [(10, 20), (10, 500_000)]


def test_composed_operators_match_shared_reviewers(reviews):
    pairs = audience.reviewer_pairs(audience.memberships(reviews))
    assert collect_sorted_tuples(pairs) == [
        (0, 30, 40),
        (1, 10, 20),
        (2, 10, 20),
        (3, 10, 500_000),
    ]
    pair_counts = pairs.groupBy("appid1", "appid2").agg(
        count("*").alias("shared_reviewers")
    )
    composed = audience.with_pair_totals(
        pair_counts, audience.review_counts(reviews)
    ).select(audience.PAIR_COLUMNS)
    assert collect_sorted_tuples(composed) == collect_sorted_tuples(
        audience.shared_reviewers(reviews)
    )


def test_similarity_measures(reviews):
    scores = [
        row[5:]
        for row in collect_sorted_tuples(
            audience.with_similarity(audience.shared_reviewers(reviews))
        )
    ]
    assert scores == [
        pytest.approx(row)
        for row in [(0.5, 2 / 3, 1, 0.5**0.5), (0.25, 0.4, 1, 0.5), (1, 1, 1, 1)]
    ]


def test_map_id_limit_and_threshold_are_exclusive(apps, reviews):
    pairs = audience.shared_reviewers(reviews)
    assert collect_sorted_tuples(games_map.graph_edges(pairs)) == [
        (10, 20, 0.5),
        (30, 40, 1.0),
    ]
    assert collect_sorted_tuples(games_map.graph_edges(pairs, threshold=0.5)) == [
        (30, 40, 1.0)
    ]
    assert (10, 500_000, 0.4) in collect_sorted_tuples(
        games_map.edges_from_reviews(reviews, "dice", 0.3, max_id=500_001)
    )
    sizes = {node.id: node.size for node in games_map.graph_nodes(apps).collect()}
    assert sizes == pytest.approx(
        {10: 48.422115, 20: 65.224996, 30: 0, 40: 120.794395, 50: 65.204033}
    )


def test_rejects_unknown_similarity_measure(reviews):
    with pytest.raises(ValueError, match="unknown measure"):
        games_map.edges_from_reviews(reviews, "hamming")


@pytest.mark.parametrize("max_tags_in_map", [3, 2], ids=["as a constant", "by a join"])
def test_tag_names_preserve_order_and_are_null_when_no_tags_match(
    apps, tags, max_tags_in_map
):
    enriched_apps = catalog.with_tag_names(apps, tags, max_tags_in_map)
    assert enriched_apps.columns == [*apps.columns, "tagnames"]
    assert dict(enriched_apps.select("appid", "tagnames").collect()) == {
        10: [("Action", 9), ("Puzzle", 5)],
        20: [("Puzzle", 7)],
        30: None,
        40: None,
        50: [("Indie", 2), ("Action", 3)],
        500_000: [("Indie", 1)],
    }


@pytest.mark.parametrize(
    ("appids", "expected"),
    [(None, (6, 201_100)), ([10, 20, 7], (2, 600)), ([], (0, None))],
)
def test_total_reviews(apps, appids, expected):
    assert collect_sorted_tuples(catalog.total_reviews(apps, appids)) == [expected]


def test_revenue_curve_and_deciles(apps):
    app_revenue = catalog.apps_with_revenue(apps)
    assert collect_sorted_tuples(distributions.revenue_curve(app_revenue)) == [
        (10, 1, Decimal("24475.5")),
        (20, 2, Decimal("245000")),
        (50, 0, Decimal("12225.5")),
        (500_000, 3, Decimal("12250122.5")),
    ]
    deciles = dict(
        distributions.revenue_deciles(app_revenue)
        .select("pct", "revenue_estimate")
        .collect()
    )
    assert [deciles[pct] for pct in (0, 10, 50, 90, 100)] == [
        12225.5,
        15900.5,
        134737.75,
        8648585.75,
        12250122.5,
    ]


def test_revenue_report_applies_tag_filter(apps):
    assert collect_sorted_tuples(
        catalog.apps_with_revenue(apps, [1], [3]).select("appid")
    ) == [(10,)]
    assert distributions.revenue_deciles(
        catalog.apps_with_revenue(apps, [404])
    ).isEmpty()


def test_last_histogram_bin_includes_upper_bound(apps):
    default_bins = distributions.review_histogram(apps)
    assert collect_sorted_tuples(default_bins) == [
        (0, 0, 500, 3),
        (1, 500, 1000, 1),
        (199, 99_500, 100_000, 1),
    ]
    custom_bins = distributions.review_histogram(apps, max_value=301, bin_width=250)
    assert collect_sorted_tuples(custom_bins) == [(0, 0, 250, 2), (1, 250, 500, 2)]


def test_heatmap_cells(apps):
    assert collect_sorted_tuples(distributions.review_heatmap(apps, 100, 10_000)) == [
        (0, 90, 1),
        (4, 50, 1),
        (4, 99, 1),
    ]
    cells = collect_sorted_tuples(distributions.review_heatmap(apps, 10, scale="log"))
    assert cells == [(24, 90, 1), (42, 50, 1), (42, 99, 1), (98, 75, 1), (98, 99, 1)]


@pytest.mark.parametrize(
    "options", [{"scale": "sqrt"}, {"scale": "log", "review_min": 10, "review_max": 10}]
)
def test_heatmap_rejects_invalid_axis_options(apps, options):
    with pytest.raises(ValueError):
        distributions.review_heatmap(apps, **options)


def test_release_calendars(apps):
    assert collect_sorted_tuples(releases.release_calendar(apps, AS_OF)) == [
        (date(2020, 2, 29), 2020, 8, 5, 1, 0.5),
        (date(2020, 3, 1), 2020, 8, 6, 2, 1.0),
        (date(2021, 3, 1), 2021, 9, 0, 1, 1.0),
    ]
    unnormalized = releases.release_calendar(
        apps, AS_OF, years=[2020], normalize_years=False
    )
    assert collect_sorted_tuples(unnormalized.select("day", "value")) == [
        (date(2020, 2, 29), 1.0),
        (date(2020, 3, 1), 2.0),
    ]
    merged = releases.release_calendar(apps, AS_OF, merge_years=True)
    assert collect_sorted_tuples(merged.select("day", "value")) == [
        (date(2000, 2, 29), 1.0),
        (date(2000, 3, 1), 3.0),
    ]
    assert collect_sorted_tuples(releases.daily_releases(apps, date(2020, 2, 29))) == [
        (date(2020, 2, 29), 1)
    ]


def test_views_are_queryable_and_can_be_reregistered(spark, apps, tags, reviews):
    views.register_views(apps.limit(0), tags, reviews.limit(0))
    views.register_views(apps, tags, reviews, audience.shared_reviewers(reviews))
    revenue_sql = "SELECT revenue_estimate FROM apps_view WHERE price > 0 AND tags_filter(tagids, array(1), array())"
    assert collect_sorted_tuples(spark.sql(revenue_sql)) == [
        (Decimal("12225.5"),),
        (Decimal("24475.5"),),
    ]
    table_names = ("apps", "tags", "reviews", "app_shared_reviewers")
    view_names = (
        *table_names,
        views.SIMILARITY_VIEW,
        views.NODES_VIEW,
        views.EDGES_VIEW,
    )
    assert [spark.table(name).count() for name in view_names] == [6, 3, 10, 3, 3, 5, 2]
