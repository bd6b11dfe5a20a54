"""Tables and views in a published warehouse can be queried by name from a fresh Spark session."""

import json

import pytest

from playatlas.operators.views import VIEW_QUERIES
from playatlas.plans.games_map.views import publish_review_warehouse, register_all
from playatlas.plans.loading.loaders import load_apps
from playatlas.sources.warehouse import open_warehouse
from tests.support import landed, make_reviews, collect_sorted_tuples, write_tables


def open_warehouse_session(spark, folder):
    session = spark.newSession()
    open_warehouse(session, folder)
    return session


@pytest.fixture(scope="module")
def published(spark, awkward_dir, tmp_path_factory):
    warehouse_dir = str(tmp_path_factory.mktemp("warehouse"))
    publish_review_warehouse(spark, awkward_dir, warehouse_dir)
    return warehouse_dir


def test_published_views_match_directly_registered_views(spark, awkward_dir, published):
    warehouse_session = open_warehouse_session(spark, published)
    direct_session = spark.newSession()
    register_all(direct_session, awkward_dir)
    for name in VIEW_QUERIES:
        assert warehouse_session.table(name).dtypes == direct_session.table(name).dtypes
        assert collect_sorted_tuples(
            warehouse_session.table(name)
        ) == collect_sorted_tuples(direct_session.table(name))


def test_views_reflect_later_loads_and_republishing_overwrites_warehouse(
    spark, tmp_path
):
    item = {"appid": 2, "name": "Landed", "tags": [{"tagid": 5, "weight": 1}]}
    data_dir = write_tables(
        tmp_path,
        apps=[{"appid": 1, "name": "Stored", "tagids": [{"tagid": 5}]}],
        store_tags=[],
        tag_filters=[],
        reviews=make_reviews([(7, 1), (7, 2)]),
        store_item_files=landed(
            {"2-2.json": json.dumps({"response": {"store_items": [item]}})}
        ),
    )
    warehouse_dir = str(tmp_path / "warehouse")

    def query_tagged_app_names():
        return collect_sorted_tuples(
            open_warehouse_session(spark, warehouse_dir).sql(
                "SELECT name FROM apps_view WHERE tags_filter(tagids, array(5), NULL)"
            )
        )

    publish_review_warehouse(spark, data_dir, warehouse_dir)
    load_apps(spark, data_dir, warehouse_dir)
    assert query_tagged_app_names() == [("Landed",), ("Stored",)]
    publish_review_warehouse(spark, data_dir, warehouse_dir)
    assert query_tagged_app_names() == [("Stored",)]
    (edges_csv,) = (tmp_path / "warehouse" / "map_edges").glob("*.csv")
    assert edges_csv.read_text() == "source,target,weight\n1,2,1.0\n"
