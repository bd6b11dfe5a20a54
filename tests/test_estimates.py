"""Tests that approximate results stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from decimal import Decimal

import numpy as np
import pytest

from playatlas.plans import estimates
from playatlas.plans.shared_sql import (
    APP_TAGS,
    APPS_WITH_REVENUE,
    IDENTIFIED_REVIEWS,
    LINKS,
)
from tests.support import (
    make_reviews,
    sql_tuples,
    tag_matrix,
    collect_sorted_tuples,
    write_tables,
)


def is_approx_quantile(estimate, sorted_values, quantile):
    left = bisect_left(sorted_values, estimate)
    right = bisect_right(sorted_values, estimate)
    return (
        left < right
        and left <= (quantile + 0.01) * len(sorted_values)
        and right >= (quantile - 0.01) * len(sorted_values)
    )


def tag_reviews(data_dir):
    query = "SELECT tagid, year(timestamp_created), steamid FROM identified JOIN app_tags USING (appid)"
    return sql_tuples(data_dir, f"WITH {IDENTIFIED_REVIEWS}, {APP_TAGS} {query}")


def test_tag_audiences(spark, any_dir):
    exact = defaultdict(list)
    for tagid, year, steamid in tag_reviews(any_dir):
        for period in {"all", str(year or "all")}:
            exact[tagid, period].append(steamid)
    actual = collect_sorted_tuples(estimates.approx_tag_audience(spark, any_dir))
    assert [row[:3] for row in actual] == sorted(
        (*key, len(steamids)) for key, steamids in exact.items()
    )
    for tagid, period, _, n_reviewers in actual:
        assert n_reviewers == pytest.approx(len(set(exact[tagid, period])), rel=0.05)


def test_tag_audience_overlaps(spark, any_dir):
    audiences = defaultdict(set)
    for tagid, _, steamid in tag_reviews(any_dir):
        audiences[tagid].add(steamid)
    actual = estimates.approx_tag_audience_overlap(spark, any_dir).collect()
    assert (
        len(actual)
        == len({row[:2] for row in actual})
        == len(audiences) * (len(audiences) - 1) // 2
    )
    for tag_a, tag_b, n_shared, jaccard in actual:
        intersection = len(audiences[tag_a] & audiences[tag_b])
        union = len(audiences[tag_a]) + len(audiences[tag_b]) - intersection
        assert (
            tag_a < tag_b
            and abs(n_shared - intersection) <= 0.03 * union
            and abs(jaccard - intersection / union) <= 0.03
        )


def test_sketches_stay_within_error_bounds_at_high_cardinality(spark, tmp_path):
    audiences = {
        1: range(0, 60_000),
        2: range(40_000, 90_000),
        3: range(89_000, 91_000),
    }
    data_dir = write_tables(
        tmp_path,
        apps=[{"appid": appid, "tagids": [{"tagid": appid}]} for appid in audiences],
        reviews=make_reviews(
            (steamid + 1, appid)
            for appid, audience in audiences.items()
            for steamid in audience
        ),
    )
    sizes = [
        row[3]
        for row in collect_sorted_tuples(estimates.approx_tag_audience(spark, data_dir))
    ]
    assert sizes == pytest.approx([60_000, 50_000, 2000], rel=0.05)
    overlaps = collect_sorted_tuples(
        estimates.approx_tag_audience_overlap(spark, data_dir)
    )
    assert [row[2] for row in overlaps] == pytest.approx([20_000, 0, 1000], abs=1500)
    assert [row[3] for row in overlaps] == pytest.approx([2 / 9, 0, 1 / 51], abs=0.03)


def test_map_links(spark, any_dir):
    exact = set(
        sql_tuples(
            any_dir,
            f"WITH {LINKS} SELECT appid1, appid2, shared_reviewers, jaccard FROM links",
        )
    )
    actual = collect_sorted_tuples(estimates.approx_map_links(spark, any_dir))
    assert set(actual) <= exact and len(actual) == len(set(actual)) >= 0.98 * len(exact)


def test_playtime_quantiles(spark, any_dir):
    playtime_query = "SELECT appid, list_sort(list(author.playtime_forever)) FROM reviews WHERE author.playtime_forever >= 0"
    exact = dict(sql_tuples(any_dir, f"{playtime_query} GROUP BY appid"))
    actual = estimates.approx_playtime_quantiles(spark, any_dir).collect()
    assert sorted(row[:2] for row in actual) == sorted(
        (appid, len(values)) for appid, values in exact.items()
    )
    assert all(
        is_approx_quantile(row[f"p{pct}"], exact[row.appid], pct / 100)
        for row in actual
        for pct in (50, 90, 99)
    )


def test_tag_revenue_deciles(spark, any_dir):
    revenue_query = "SELECT tagid, list_sort(list(revenue)) FROM earning JOIN app_tags USING (appid) GROUP BY tagid"
    exact = dict(
        sql_tuples(any_dir, f"WITH {APPS_WITH_REVENUE}, {APP_TAGS} {revenue_query}")
    )
    actual = collect_sorted_tuples(estimates.approx_tag_revenue_deciles(spark, any_dir))
    expected = [
        (tagid, pct, len(exact[tagid]))
        for tagid in sorted(exact)
        for pct in range(0, 101, 10)
    ]
    assert [row[:3] for row in actual] == expected
    assert all(
        is_approx_quantile(revenue, exact[tagid], pct / 100)
        for tagid, pct, _, revenue in actual
    )


def test_revenue_deciles_stay_exact_beyond_double_precision(spark, tmp_path):
    price = Decimal("9999999999.99")
    n_reviews = 2**31 - 1
    app = {
        "appid": 1,
        "price": price,
        "reviews": {"total_reviews": n_reviews},
        "tagids": [{"tagid": 7}],
    }
    actual = collect_sorted_tuples(
        estimates.approx_tag_revenue_deciles(spark, write_tables(tmp_path, apps=[app]))
    )
    assert actual == [
        (7, pct, 1, price * n_reviews * Decimal("24.5")) for pct in range(0, 101, 10)
    ]


def test_tag_neighbors(spark, any_dir):
    row_by_appid, vectors = tag_matrix(any_dir)
    cosines = vectors @ vectors.T - np.eye(len(vectors))
    actual = defaultdict(list)
    for appid, rank, neighbor, cosine in collect_sorted_tuples(
        estimates.approx_tag_neighbors(spark, any_dir)
    ):
        assert (
            cosine > 0
            and abs(cosine - cosines[row_by_appid[appid], row_by_appid[neighbor]])
            < 1e-9
        )
        assert rank == len(actual[appid]) + 1 <= 10 and all(
            cosine <= previous for previous in actual[appid]
        )
        actual[appid].append(cosine)
    top_cosines = {
        appid: [cosine for cosine in np.sort(cosines[row])[-10:] if cosine > 1e-9]
        for appid, row in row_by_appid.items()
    }
    hits = sum(
        cosine >= top_cosines[appid][0] - 1e-9
        for appid in actual
        for cosine in actual[appid]
    )
    assert hits >= 0.9 * sum(map(len, top_cosines.values()))


@pytest.mark.parametrize(("n_leading", "block_size"), [(5, 16), (1, 4)])
def test_tag_neighbors_are_exact_when_tag_spans_many_blocks(
    spark, tmp_path, n_leading, block_size
):
    rng = np.random.default_rng(4)
    tag_lists = [
        [1, 2, *rng.choice(np.arange(3, 30), 6, replace=False).tolist()]
        for _ in range(300)
    ]
    weighted_tags = [
        {tagid: int(rng.integers(1, 100)) + 40 * (tagid < 3) for tagid in tags}
        for tags in tag_lists
    ]
    duplicates = [{1: 5}] * 20
    low_weight_overlap = [
        {99: 1} | dict.fromkeys(range(start, start + 6), 900) for start in (100, 200)
    ]
    apps = [
        {
            "appid": appid,
            "tagids": [
                {"tagid": tagid, "weight": weight} for tagid, weight in tags.items()
            ],
        }
        for appid, tags in enumerate([*weighted_tags, *duplicates, *low_weight_overlap])
    ]
    data_dir = write_tables(tmp_path, apps=apps)
    _, vectors = tag_matrix(data_dir)
    cosines = vectors @ vectors.T
    np.fill_diagonal(cosines, 0)
    actual = defaultdict(dict)
    for appid, _, neighbor, cosine in collect_sorted_tuples(
        estimates.approx_tag_neighbors(spark, data_dir, 10, n_leading, block_size)
    ):
        assert cosine == pytest.approx(cosines[appid, neighbor])
        actual[appid][neighbor] = cosine
    for appid, top_cosines in enumerate(-np.sort(-cosines)[:, :10]):
        assert list(actual[appid].values()) == pytest.approx(
            top_cosines[top_cosines > 0].tolist()
        )
