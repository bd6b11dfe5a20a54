"""Tests for the report jobs on small synthetic boundary cases, with hand-computed expected results."""

from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import count

import pytest
from pytest import approx

from playatlas.jobs import all_jobs
from tests.support import collect_sorted_tuples, write_tables

JOBS = all_jobs()
REVIEW_IDS = count(1)


@pytest.fixture
def run(spark, tmp_path):
    return lambda job_name, **tables: collect_sorted_tuples(
        JOBS[job_name](spark, write_tables(tmp_path, **tables))
    )


def at(iso_timestamp):
    return iso_timestamp and datetime.fromisoformat(iso_timestamp)


def app(
    appid, n_reviews=None, price=2, tags=(), released=None, percent=None, **columns
):
    """Build an app row. At the default price, estimated revenue is $49 per review."""
    weights = tags.items() if isinstance(tags, dict) else [(tagid, 1) for tagid in tags]
    return columns | {
        "appid": appid,
        "reviews": {"total_reviews": n_reviews, "percent_positive": percent},
        "price": None if price is None else Decimal(str(price)),
        "tagids": [{"tagid": tagid, "weight": weight} for tagid, weight in weights],
        "release_date": at(released),
    }


def review(appid, voted_up=None, created=None, steamid=None, minutes=None, **columns):
    author = {"steamid": steamid, "playtime_at_review": minutes}
    base_row = {"recommendationid": next(REVIEW_IDS), "appid": appid, "author": author}
    return base_row | {"voted_up": voted_up, "timestamp_created": at(created)} | columns


def test_tag_filter_matches(run):
    tag_lists = [
        (None, None),
        ([1, 2], []),
        ([1], [2, None]),
        ([1, 1], None),
        ([1, None], None),
        ([1], [1]),
    ]
    filters = [
        {"filter_id": n, "whitelist": whitelist, "blacklist": blacklist}
        for n, (whitelist, blacklist) in enumerate(tag_lists)
    ]
    apps = [app(10, tags=[1, 1]), app(20, tags=[2, 1]), {"appid": 30}]
    assert run("tag_filter_matches", apps=apps, tag_filters=filters) == [
        (0, 10),
        (0, 20),
        (0, 30),
        (1, 20),
        (2, 10),
    ]


def test_tag_market_summary(run):
    apps = [
        app(1, 1, tags=[5, 5], percent=100),
        app(2, 2, tags=[5]),
        app(3, 3, price=0, tags=[5], percent=20),
    ]
    tags = [{"tagid": 5, "tagname": "Cozy"}, {"tagid": 9, "tagname": "Unused"}]
    assert run(
        "tag_market_summary",
        apps=[*apps, app(4, None, tags=[6, None], percent=9)],
        store_tags=tags,
    ) == [
        (5, "Cozy", 3, 2, 147, 73.5, 40),
        (6, None, 1, 0, None, None, None),
    ]


def test_top_apps_per_tag(run):
    apps = [app(n, n // 11, tags=[5, 6]) for n in range(1, 12)] + [
        app(12, 9, price=0, tags=[5]),
        app(0, tags=[5]),
    ]
    assert run("top_apps_per_tag", apps=apps, store_tags=[{"tagid": 5}]) == [
        (5, 1, None, 11, None, 49),
        *((5, n + 1, None, n, None, 0) for n in range(1, 10)),
    ]


def test_tag_cooccurrence(run):
    apps = [
        app(1, tags=[6, 5, 6]),
        app(2, tags=[5]),
        app(3, tags=[5, None]),
        app(4, tags=[5]),
        app(5, tags=[7]),
    ]
    assert run("tag_cooccurrence", apps=apps) == [(5, 6, 4, 1, 1, 0.25, 0.4, 1, 0.5)]


def test_tag_release_trends(run):
    apps = [
        app(1, tags=[5], released="2024-01-01"),
        app(2, released="2024-12-31 23:59:59"),
    ]
    apps += [
        app(3, tags=[5, 6], released="2025-12-31 23:59:59"),
        app(4, tags=[5], released="2026-01-01"),
    ]
    assert run("tag_release_trends", apps=apps) == [
        (5, 2024, 1, 0.5, None),
        (5, 2025, 1, 1, 0.5),
        (6, 2025, 1, 1, 0),
    ]


def test_publisher_portfolios(run):
    apps = [
        app(2, 1, publishers=["Acme", "Acme"], developers=["Acme", ""]),
        app(1, 1, publishers=["Acme", None], developers=["acme"]),
        app(3, 0, publishers=["Acme ", ""]),
        app(4, None, publishers=["Zed"]),
    ]
    assert run("publisher_portfolios", apps=apps) == [
        ("Acme", 2, 1, 2, 98, 1, 0.5),
        ("Acme ", 1, 0, 0, 0, 3, None),
        ("Zed", 1, 0, 0, None, None, None),
    ]


def test_revenue_concentration(run):
    """With 11 apps, the top 1% is one app and the top 10% is two. The Gini numerator is 6 + 8 * 3 + 10 * 6."""
    apps = [
        app(n, n_reviews, released="2020-06-01")
        for n, n_reviews in enumerate([6, 3, 1] + [0] * 8)
    ]
    apps += [
        app(20, 0, released="2021-01-01"),
        app(21, -1, released="2021-01-01"),
        app(22, 5, 0, [], "2021-01-01"),
    ]
    expected = [
        approx((2020, 11, 490, 0.6, 0.9, 90 / 110)),
        (2021, 1, 0, None, None, None),
    ]
    assert run("revenue_concentration", apps=apps) == expected


def test_price_band_outcomes(run):
    cases = [
        (0, 7),
        (5, 2),
        (1, 4),
        (5.01, 0),
        (40, 1),
        (40.01, 0),
        (-1, 1),
        (None, 1),
        (20, None),
    ]
    apps = [
        app(n, n_reviews, price, released="2020-01-01")
        for n, (price, n_reviews) in enumerate(cases)
    ]
    assert run("price_band_outcomes", apps=apps) == [
        (2020, "free", 1, 7, 0),
        (2020, "over_40", 1, 0, 0),
        (2020, "to_10", 1, 0, 0),
        (2020, "to_40", 1, 1, 980),
        (2020, "to_5", 2, 3, (245 + 98) / 2),
    ]


def test_release_competition(run):
    apps = [
        app(1, 5, tags={6: 9, 5: 9}, released="2030-01-01 00:00"),
        app(2, 6, tags={4: None, 5: -1}, released="2030-01-08 23:59"),
        app(3, 6, tags=[5], released="2030-01-09"),
        app(4, None, tags=[5], released="2030-01-16"),
        app(5, 9, tags=[6], released="2030-01-08"),
        app(6, 9, released="2030-01-08"),
    ]
    expected_values = [
        (1, 5, 1, 1, 1),
        (2, 5, 8, 2, 0),
        (3, 5, 9, 2, 0),
        (4, 5, 16, 1, 0),
        (5, 6, 8, 0, 0),
    ]
    expected = [
        (appid, tagid, date(2030, 1, day), *competitor_counts)
        for appid, tagid, day, *competitor_counts in expected_values
    ]
    assert run("release_competition", apps=apps) == expected


def test_app_rating_rank(run):
    """With n positive votes and no negative votes, the Wilson lower bound is n / (n + z^2)."""
    reviews = [
        review(1, False),
        review(3, True),
        review(2, True),
        review(2),
        review(4, True),
        review(4, True),
    ]
    one_vote_bound = approx(1 / 4.8416)
    two_vote_bound = approx(2 / 5.8416)
    expected = [
        (1, 1, 0, 0, 4),
        (2, 1, 1, one_vote_bound, 2),
        (3, 1, 1, one_vote_bound, 3),
        (4, 2, 2, two_vote_bound, 1),
    ]
    assert run("app_rating_rank", reviews=[*reviews, review(5)]) == expected


def test_playtime_vs_vote(run):
    votes = {
        None: True,
        -1: False,
        0: True,
        119: True,
        120: False,
        600: False,
        2999: False,
        3000: False,
        599: None,
    }
    assert run(
        "playtime_vs_vote",
        reviews=[
            review(1, voted_up, minutes=minutes) for minutes, voted_up in votes.items()
        ],
    ) == [
        (1, "50h_plus", 1, 0, 3 / 8, 3000),
        (1, "under_10h", 1, 0, 3 / 8, 120),
        (1, "under_2h", 2, 1, 3 / 8, 59.5),
        (1, "under_50h", 2, 0, 3 / 8, 1799.5),
        (1, "unknown", 2, 0.5, 3 / 8, None),
    ]


def test_votes_by_review_flags(run):
    reviews = [
        review(1, True, steam_purchase=True),
        review(1, None, steam_purchase=False),
    ]
    metrics_by_flags = {
        row[:4]: row[4:] for row in run("votes_by_review_flags", reviews=reviews)
    }
    assert len(metrics_by_flags) == 3 * 2 * 2 * 2
    assert (
        metrics_by_flags["all", "all", "all", "all"]
        == metrics_by_flags["all", "unknown", "unknown", "unknown"]
        == (2, 1, 1)
    )
    assert metrics_by_flags["false", "all", "unknown", "all"] == (1, 1, None)


def test_most_helpful_reviews(run):
    base_score = Decimal("0.5")
    higher_score = Decimal("0.50000000000000000001")
    scored_votes = [
        (True, None),
        (True, base_score),
        (True, base_score),
        (True, higher_score),
        (False, None),
        (None, base_score),
    ]
    reviews = [
        review(1, voted_up, recommendationid=n, weighted_vote_score=score)
        for n, (voted_up, score) in enumerate(scored_votes)
    ]
    assert run("most_helpful_reviews", reviews=reviews) == [
        (1, False, 1, 4, None, None),
        (1, True, 1, 3, higher_score, None),
        (1, True, 2, 1, base_score, None),
        (1, True, 3, 2, base_score, None),
    ]


def test_monthly_review_trend(run):
    votes = {
        "2023-11-30 23:59:59": True,
        "2024-01-01": False,
        "2024-02-29": False,
        "2024-05-01": None,
        None: True,
    }
    assert run(
        "monthly_review_trend",
        reviews=[review(1, voted_up, created) for created, voted_up in votes.items()],
    ) == [
        (1, date(2023, 11, 1), 1, 1, 1, 1),
        (1, date(2024, 1, 1), 1, 2, 0.5, 0.5),
        (1, date(2024, 2, 1), 1, 3, 0, 1 / 3),
        (1, date(2024, 5, 1), 1, 4, None, 1 / 3),
    ]


def test_negative_review_bursts(run):
    """After 28 negative reviews, five more count as a burst on day 29 but not on day 28, where 28 * 5 = 5 * 28."""
    days = [date(2024, 1, 1) + timedelta(n) for n in range(30)]
    counts = {
        (1, 0): 28,
        (1, 28): 5,
        (2, 0): 28,
        (2, 29): 5,
        (3, 0): 4,
        (3, 1): 6,
        (3, 2): 6,
    }
    reviews = [
        review(appid, False, str(days[n]))
        for (appid, n), n_reviews in counts.items()
        for _ in range(n_reviews)
    ]
    assert run(
        "negative_review_bursts", reviews=[*reviews, review(3, True, str(days[0]))]
    ) == [
        (1, days[0], days[0], 28, days[0]),
        (2, days[0], days[0], 28, days[0]),
        (2, days[29], days[29], 5, days[29]),
        (3, days[1], days[2], 12, days[1]),
    ]


def test_launch_review_curve(run):
    timestamps = [
        "2020-12-30 23:59",
        "2020-12-31 00:00",
        "2021-01-06 23:59",
        "2021-01-07 00:00",
        None,
    ]
    reviews = [
        review(appid, created=created) for appid in (1, 2, 3) for created in timestamps
    ]
    assert run(
        "launch_review_curve",
        reviews=reviews,
        apps=[app(1, released="2020-12-31 12:00"), app(2)],
    ) == [
        (2020, -1, 1, 1, 0.25),
        (2020, 0, 2, 1, 0.75),
        (2020, 1, 1, 1, 1),
    ]


def test_reviewer_profiles(run):
    reviews = [
        review(1, True, "2020-01-01", 7),
        review(1, False, "2022-01-01", 7),
        review(2, None, None, 7),
    ]
    reviews += [review(404, steamid=8), review(1, True, steamid=0), review(1, True)]
    assert run(
        "reviewer_profiles",
        reviews=reviews,
        apps=[app(1, tags=[6]), app(2, price=None, tags=[5])],
    ) == [
        (7, 3, 2, 0.5, at("2020-01-01"), at("2022-01-01"), 2, 5),
        (8, 1, 1, None, None, None, None, None),
    ]


def test_reviewer_cohorts(run):
    events = [
        (7, "2020-12-31 23:59"),
        (7, "2022-01-01"),
        (7, "2022-02-01"),
        (8, "2020-01-01"),
        (0, "2019-01-01"),
    ]
    reviews = [
        review(1, None, created, steamid) for steamid, created in [*events, (9, None)]
    ]
    assert run("reviewer_cohorts", reviews=reviews) == [
        (2020, 0, 2, 2, 1),
        (2020, 2, 1, 2, 0.5),
    ]


def test_next_reviewed_app(run):
    events = [
        (7, 2, 2020),
        (7, 1, 2020),
        (7, 1, 2023),
        (8, 3, 2022),
        (8, 1, 2021),
        (0, 3, 2020),
        (0, 2, 2021),
    ]
    reviews = [
        review(appid, None, f"{year}-01-01", steamid) for steamid, appid, year in events
    ]
    assert run("next_reviewed_app", reviews=[*reviews, review(4, steamid=8)]) == [
        (1, 2, 1, 0.5),
        (1, 3, 1, 0.5),
    ]


def test_developer_returning_audience(run):
    releases = {
        1: ("AB", 2020),
        2: ("B", 2020),
        3: ("AC", 2021),
        4: ("ABC", 2022),
        5: ("a", 2023),
        6: ("C", 2099),
    }
    apps = [
        app(n, released=f"{year}-01-01", developers=[*developers, ""])
        for n, (developers, year) in releases.items()
    ]
    review_days = {
        7: {1: 1, 2: 1, 4: 2},
        8: {1: 2, 4: 2},
        9: {4: 1, 3: 2, 2: 1},
        0: {1: 1, 4: 2},
    }
    reviews = [
        review(n, None, f"2024-01-0{day}", steamid)
        for steamid, day_by_app in review_days.items()
        for n, day in day_by_app.items()
    ]
    assert run(
        "developer_returning_audience",
        apps=[*apps, app(7, developers=["A"])],
        reviews=reviews,
    ) == [
        (3, 1, 1, 0, 0),
        (4, 3, 3, 1, 1 / 3),
        (6, 2, 0, 0, None),
    ]


def test_map_link_history(run):
    """The similarity is 1 from 2018 on, exactly 1/10 from 2021, and 2/10 from 2023."""
    rows = [
        (1, 0, 2017),
        (2, 0, 2018),
        *((1, steamid, 2021) for steamid in range(1, 10)),
        (2, 1, 2023),
        (3, 77, 2025),
    ]
    reviews = [
        review(appid, None, f"{year}-12-31 23:59", steamid)
        for appid, steamid, year in rows
    ]
    assert run("map_link_history", reviews=[*reviews, review(3, steamid=0)]) == [
        (1, 2, 2018, 2020, 1, False),
        (1, 2, 2023, 2025, 0.2, True),
    ]


def test_map_link_history_with_duplicates_and_nulls(run):
    """Repeat and null-author reviews only increase an app's review count. A null appid is treated as a regular app."""
    rows = [
        (1, 7, 2020),
        (2, 7, 2020),
        (1, 7, 2021),
        (3, 8, 2021),
        (3, 8, 2022),
        (3, None, 2022),
        (None, 8, 2022),
    ]
    reviews = [
        review(appid, None, f"{year}-06-01", steamid) for appid, steamid, year in rows
    ]
    assert run("map_link_history", reviews=[*reviews, reviews[0]]) == [
        (None, 3, 2022, 2022, 1 / 3, True),
        (1, 2, 2020, 2022, 0.5, True),
    ]


def test_similar_apps_with_duplicates_and_nulls(run):
    """Repeat and null-author reviews only increase review counts. Reviewer 0 is included; null appids are excluded."""
    rows = [
        (1, 7),
        (1, 7),
        (2, 7),
        (None, 7),
        (2, None),
        (2, 0),
        (3, 0),
        (4, None),
        (5, 9),
    ]
    reviews = [review(appid, steamid=steamid) for appid, steamid in rows]
    assert run(
        "similar_apps_top_k",
        reviews=reviews,
        apps=[{"appid": 1}, {"appid": 2, "name": "Two"}],
    ) == [
        (1, 1, 2, "Two", 1, 1 / 4),
        (2, 1, 3, None, 1, 1 / 3),
        (2, 2, 1, None, 1, 1 / 4),
        (3, 1, 2, "Two", 1, 1 / 3),
    ]


def test_publisher_overlap_with_duplicates_and_nulls(run):
    """App 2 is listed twice. Null or empty publishers, null or unknown apps, and null or 0 steamids are ignored."""
    app_publishers = [
        (1, ["b", "b", "", None]),
        (2, ["Ä"]),
        (2, ["Z", "b"]),
        (3, None),
        (4, []),
        (None, ["c"]),
    ]
    rows = [
        (1, 7),
        (1, 7),
        (2, 7),
        (3, 7),
        (4, 7),
        (5, 7),
        (None, 7),
        (1, 8),
        (1, 0),
        (2, 0),
        (1, None),
        (2, None),
    ]
    apps = [{"appid": appid, "publishers": names} for appid, names in app_publishers]
    reviews = [review(appid, steamid=steamid) for appid, steamid in rows]
    assert run("publisher_audience_overlap", reviews=reviews, apps=apps) == [
        ("Z", "b", 1, 2, 1, 0.5),
        ("Z", "Ä", 1, 1, 1, 1.0),
        ("b", "Ä", 2, 1, 1, 0.5),
    ]
