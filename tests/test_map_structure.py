"""End-to-end tests of the games map structure jobs on a small graph and on empty input."""

import pytest

from playatlas.plans.games_map import structure
from tests.support import make_reviews, collect_sorted_tuples, write_tables


def approx(value):
    return pytest.approx(value, rel=0.01)


# The graph consists of the path 1 - 2 - 3 and the edge 7 - 8. App 9 has no shared reviewers.
EXPECTED = {
    structure.map_backbone: [(1, 2, 0.5), (2, 3, 0.5), (7, 8, 1.0)],
    structure.map_core_numbers: [(1, 1, 1), (2, 2, 1), (3, 1, 1), (7, 1, 1), (8, 1, 1)],
    structure.map_communities: [(1, 1, 3), (2, 1, 3), (3, 1, 3), (7, 7, 2), (8, 7, 2)],
    structure.map_pagerank: [
        (1, approx(0.154)),
        (2, approx(0.292)),
        (3, approx(0.154)),
        (7, approx(0.2)),
        (8, approx(0.2)),
    ],
    structure.approx_map_closeness: [
        (1, 1, 1.5),
        (2, 2, 2.0),
        (3, 1, 1.5),
        (7, 1, 1.0),
        (8, 1, 1.0),
    ],
    structure.approx_bridge_apps: [
        (1, 2, 1.0),
        (2, 1, 0.0),
        (3, 3, 0.0),
        (4, 7, 0.0),
        (5, 8, 0.0),
    ],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    reviews = make_reviews(
        [(10, 1), (10, 2), (11, 2), (11, 3), (0, 7), (0, 8), (None, 9)]
    )
    apps = [{"appid": 2, "name": "Middle"}, {"appid": 5}]
    return write_tables(tmp_path_factory.mktemp("map"), reviews=reviews, apps=apps)


@pytest.mark.parametrize("job", EXPECTED)
def test_small_graph_matches_expected_results(spark, data_dir, job):
    assert collect_sorted_tuples(job(spark, data_dir)) == EXPECTED[job]


def test_layout_includes_cataloged_and_linked_apps(spark, data_dir):
    layout_rows = collect_sorted_tuples(
        structure.map_layout(spark, data_dir, passes=1).select(
            "appid", "component", "label"
        )
    )
    assert layout_rows == [
        (1, 1, None),
        (2, 1, "Middle"),
        (3, 1, None),
        (5, 5, None),
        (7, 7, None),
        (8, 7, None),
    ]


@pytest.mark.parametrize("job", [*EXPECTED, structure.map_layout])
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []
