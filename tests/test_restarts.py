"""Jobs that write tables are idempotent: rerunning after a success or a partial failure gives the same tables."""

import json
import time
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime
from unittest.mock import patch

import pytest

from playatlas.operators.audience import find_similar_app_pairs, shared_reviewers
from playatlas.operators.keyed import insert_new_reviews
from playatlas.plans.audience import sql as audience_sql
from playatlas.plans.audience.pair_table import (
    PairTable,
    pair_similarity,
    read_published_pairs,
    read_links,
    update_shared_reviewers,
)
from playatlas.plans.crawl.reviews import land_and_load_reviews
from playatlas.plans.crawl.sql import LAND_AND_LOAD_REVIEWS
from playatlas.plans.games_map.views import query_map_views
from playatlas.plans.loading import sql as loading_sql
from playatlas.plans.loading.checks import preview_landed_reviews
from playatlas.plans.loading.loaders import PARSERS, load_apps, load_reviews
from playatlas.plans.loading.refresh import refresh_all_tables
from playatlas.sources import filesystem
from playatlas.sources.datasets import read_table
from playatlas.sources.quarantine import quarantine_table
from playatlas.sources.tables import Table
from playatlas.streaming import activity, ingest
from playatlas.streaming import sql as streaming_sql
from playatlas.streaming.running_table import RunningTable
from playatlas.streaming.tables import open_incremental_table, make_sum_merge
from tests.support import (
    assert_matches_sql,
    landed,
    make_reviews,
    read_stored_rows,
    collect_sorted_tuples,
    write_tables,
)


@contextmanager
def stopping_at_commit(table_name, committed=False):
    """Inject a failure just before the next commit to ``table_name``, or just after it if ``committed`` is true."""
    original_commit = Table.commit

    def failing_commit(table, *args, **kwargs):
        is_target = table.location.endswith(f"/{table_name}")
        if committed or not is_target:
            original_commit(table, *args, **kwargs)
        if is_target:
            raise RuntimeError("stopped on purpose")

    with patch.object(Table, "commit", failing_commit), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        yield


def test_refresh_recovers_after_two_failures(spark, awkward_dir, tmp_path):
    out_dir = str(tmp_path)
    with stopping_at_commit("app_shared_reviewers"):
        refresh_all_tables(spark, awkward_dir, out_dir)
    with patch.object(
        filesystem, "move_into_place", side_effect=InterruptedError
    ), pytest.raises(InterruptedError):
        refresh_all_tables(spark, awkward_dir, out_dir)
    counts = refresh_all_tables(spark, awkward_dir, out_dir)

    assert_matches_sql(counts, awkward_dir, loading_sql.REFRESH_ALL_TABLES)
    assert_matches_sql(
        read_table(spark, out_dir, "store_tags"), awkward_dir, loading_sql.LOAD_TAGS
    )
    assert_matches_sql(
        read_table(spark, out_dir, "apps"), awkward_dir, loading_sql.LOAD_APPS
    )
    assert_matches_sql(
        read_table(spark, out_dir, "reviews"), awkward_dir, loading_sql.LOAD_REVIEWS
    )
    for source in PARSERS:
        rejects_sql = f"SELECT file_name, position, reason FROM ({loading_sql.LOAD_REJECTS}) WHERE source = '{source}'"
        assert_matches_sql(
            quarantine_table(spark, out_dir, source).read().drop("raw"),
            awkward_dir,
            rejects_sql,
        )
    assert Table(spark, out_dir, "app_shared_reviewers").current().number == 1
    assert read_published_pairs(spark, out_dir) is not None
    links = read_links(spark, out_dir, 0.1)
    assert all("/app_shared_reviewers/" in file for file in links.inputFiles())
    assert collect_sorted_tuples(links) == collect_sorted_tuples(
        find_similar_app_pairs(read_table(spark, out_dir, "reviews"))
    )
    edges = query_map_views(spark, out_dir, "SELECT * FROM games_map_edges_gephi_view")
    assert edges.count() == dict(counts.collect())["map_edges"]


@pytest.mark.parametrize("job", [refresh_all_tables, update_shared_reviewers])
def test_new_input_review_file_invalidates_pair_table(spark, tmp_path, job):
    empty_sources = dict.fromkeys(PARSERS, [])
    data_dir = write_tables(
        tmp_path, reviews=make_reviews([(1, 10), (1, 20)]), **empty_sources
    )
    out_dir = str(tmp_path / "tables")
    job(spark, data_dir, out_dir)
    write_tables(
        data_dir,
        reviews=[{"recommendationid": 3, "appid": 30, "author": {"steamid": 1}}],
    )
    assert read_published_pairs(spark, out_dir) is None
    assert pair_similarity(spark, out_dir).count() == 3
    job(spark, data_dir, out_dir)
    assert collect_sorted_tuples(read_published_pairs(spark, out_dir)) == [
        (10, 20, 1, 1, 1),
        (10, 30, 1, 1, 1),
        (20, 30, 1, 1, 1),
    ]


def test_pair_table_initializes_without_stored_reviews(spark, tmp_path):
    files = {
        f"{appid}.json": json.dumps([{"recommendationid": appid}]) for appid in (1, 2)
    }
    assert collect_sorted_tuples(
        update_shared_reviewers(
            spark, write_tables(tmp_path, review_files=landed(files))
        )
    ) == [(1, 2, 0, 1, 1, 1)]


def test_land_and_load_reviews_is_idempotent(spark, awkward_dir, tmp_path):
    output_dirs = str(tmp_path / "tables"), str(tmp_path / "landing")
    with stopping_at_commit("review_files", committed=True):
        land_and_load_reviews(spark, awkward_dir, *output_dirs)
    initial_files = {
        path: path.read_bytes() for path in (tmp_path / "landing").iterdir()
    }
    assert_matches_sql(
        land_and_load_reviews(spark, awkward_dir, *output_dirs),
        awkward_dir,
        LAND_AND_LOAD_REVIEWS,
    )
    assert {
        path: path.read_bytes() for path in (tmp_path / "landing").iterdir()
    } == initial_files
    assert_matches_sql(
        read_table(spark, output_dirs[0], "reviews"),
        awkward_dir,
        loading_sql.LOAD_REVIEW_PAGES,
    )


def test_later_crawls_upsert_apps_but_keep_existing_reviews(spark, tmp_path):
    def load_crawl(crawl_name, **fields):
        data_dir = write_tables(
            tmp_path / crawl_name,
            store_item_files=landed(
                {
                    "1-1.json": json.dumps(
                        {"response": {"store_items": [{"appid": 1, **fields}]}}
                    )
                }
            ),
            review_files=landed(
                {"1.json": json.dumps([{"recommendationid": 5, "review": crawl_name}])}
            ),
        )
        apps, reviews = (
            job(spark, data_dir, str(tmp_path / "tables"))
            for job in (load_apps, load_reviews)
        )
        return collect_sorted_tuples(
            apps.select("name", "price")
        ), collect_sorted_tuples(reviews.select("review"))

    assert load_crawl("first", name="Old") == ([("Old", 0)], [("first",)])
    null_price = {"final_price_in_cents": None}
    assert load_crawl("second", name="New", best_purchase_option=null_price) == (
        [("New", None)],
        [("first",)],
    )


def test_load_extends_plain_parquet_in_output_dir(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "landed",
        review_files=landed({"1.json": '[{"recommendationid": 2}]'}),
    )
    out_dir = write_tables(
        tmp_path / "tables", reviews=[{"recommendationid": 1, "appid": 1}]
    )
    load_reviews(spark, data_dir, out_dir)
    assert collect_sorted_tuples(
        read_table(spark, out_dir, "reviews").select("recommendationid")
    ) == [(1,), (2,)]
    assert len(read_stored_rows(out_dir, "reviews")) == 1


def test_reviews_can_be_merged_without_writing(spark, awkward_dir):
    merged = insert_new_reviews(
        read_table(spark, awkward_dir, "reviews"),
        preview_landed_reviews(spark, awkward_dir),
    )
    assert_matches_sql(merged, awkward_dir, loading_sql.LOAD_REVIEWS)


def test_pair_table_update_matches_full_rebuild_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    out_dir = str(tmp_path)
    with stopping_at_commit("review_files"):
        update_shared_reviewers(spark, awkward_dir, out_dir)
    assert read_published_pairs(spark, out_dir) is None

    deltas = update_shared_reviewers(spark, awkward_dir, out_dir)
    assert_matches_sql(deltas, awkward_dir, audience_sql.UPDATE_SHARED_REVIEWERS)
    assert update_shared_reviewers(spark, awkward_dir, out_dir).isEmpty()
    assert collect_sorted_tuples(
        PairTable(spark, out_dir).read()
    ) == collect_sorted_tuples(shared_reviewers(read_table(spark, out_dir, "reviews")))


@pytest.mark.parametrize(
    ("job", "source", "table_name"),
    [
        (ingest.stream_load_reviews, "review_pages", "new_reviews"),
        (ingest.stream_upsert_apps, "store_item_files", "current_apps"),
        (ingest.stream_crawl_progress, "review_pages", "crawl_progress"),
        (activity.stream_daily_votes, "reviews", "daily_votes"),
        (activity.stream_tag_activity, "reviews", "tag_activity"),
        (activity.stream_reviewer_sessions, "reviews", "reviewer_sessions"),
        (activity.stream_map_links, "reviews", "link_totals"),
    ],
)
def test_stream_applies_replayed_batch_exactly_once(
    spark, awkward_dir, tmp_path, job, source, table_name
):
    rows = read_stored_rows(awkward_dir, source)
    static_tables = {
        name: read_stored_rows(awkward_dir, name)
        for name in {"apps", "reviews"} - {source}
    }
    data_dir = write_tables(tmp_path / "data", **static_tables, **{source: rows[2::3]})
    out_dir = str(tmp_path / "tables")
    job(spark, data_dir, out_dir)
    write_tables(data_dir, **{source: rows[1::3]})
    write_tables(data_dir, **{source: rows[0::3]})
    with stopping_at_commit(table_name, committed=True):
        job(spark, data_dir, out_dir, files_per_batch=1)
    result = job(spark, data_dir, out_dir, files_per_batch=1)
    assert_matches_sql(
        result, awkward_dir, getattr(streaming_sql, job.__name__.upper())
    )
    assert collect_sorted_tuples(
        Table(spark, out_dir, table_name).read()
    ) == collect_sorted_tuples(
        open_incremental_table(spark, out_dir, table_name).read()
    )


def test_stream_starts_on_empty_dir_and_ingests_new_files(spark, tmp_path):
    data_dir = write_tables(tmp_path, apps=[{"appid": 1, "name": "Stored"}])
    out_dir = str(tmp_path / "tables")
    (tmp_path / "store_item_files").mkdir()
    (tmp_path / "reviews.parquet").mkdir()
    assert activity.stream_daily_votes(spark, data_dir, out_dir).isEmpty()
    assert collect_sorted_tuples(
        ingest.stream_upsert_apps(spark, data_dir, out_dir)
    ) == [(1, "Stored", None, None, None)]
    items = [{"appid": 1, "name": "Landed"}, {"appid": 2}]
    (tmp_path / "store_item_files" / "1-2.json").write_text(
        json.dumps({"response": {"store_items": items}})
    )
    (tmp_path / "store_item_files" / "3 +4.json").touch()
    upserted = ingest.stream_upsert_apps(spark, data_dir, out_dir, files_per_batch=1)
    assert collect_sorted_tuples(upserted) == [(1, "Landed", 0, 0, "1-2.json")]
    assert collect_sorted_tuples(
        spark.read.parquet(*Table(spark, out_dir, "current_apps").paths()).select(
            "name"
        )
    ) == [("Landed",)]
    quarantined = quarantine_table(spark, out_dir, "streamed_store_item_files").read()
    assert collect_sorted_tuples(quarantined) == [
        ("1-2.json", 1, "no_name", '{"appid":2}'),
        ("3 +4.json", -1, "bad_file", ""),
    ]


def test_table_is_readable_while_stream_runs_with_trigger_interval(spark, tmp_path):
    review = {
        "recommendationid": 1,
        "appid": 7,
        "timestamp_created": datetime(2025, 1, 1),
        "voted_up": True,
    }
    data_dir = write_tables(tmp_path, reviews=[review])
    out_dir = str(tmp_path / "tables")
    votes = open_incremental_table(spark, out_dir, "daily_votes")

    def collect_after_batch(batch_id):
        deadline = time.monotonic() + 120
        while not votes.has(batch_id) and time.monotonic() < deadline:
            time.sleep(0.2)
        return collect_sorted_tuples(votes.read().drop("day"))

    with ThreadPoolExecutor(1) as pool:
        pool.submit(
            activity.stream_daily_votes, spark, data_dir, out_dir, interval="1 second"
        )
        try:
            assert collect_after_batch(0) == [(7, 1, 1, 0)]
            write_tables(
                data_dir, reviews=[{**review, "recommendationid": 2, "voted_up": False}]
            )
            assert collect_after_batch(1) == [(7, 2, 1, 1)]
        finally:
            for query in spark.streams.active:
                query.stop()


def test_incremental_table_compacts_parts(spark, tmp_path):
    sink = RunningTable(Table(spark, str(tmp_path)), ["key"], make_sum_merge("key"))
    for batch_id in (0, 1, 1, 2, 3):
        sink.add(spark.range(3).selectExpr("id % 2 AS key", "1L AS n"), batch_id)
        assert len(sink.table.paths()) <= 2
    assert collect_sorted_tuples(sink.read()) == [(0, 8), (1, 4)]


def test_uncompacted_first_batch_is_merged_with_next_batch(spark, tmp_path):
    sink = RunningTable(
        Table(spark, str(tmp_path), "counts"), ["key"], make_sum_merge("key")
    )
    with stopping_at_commit("counts", committed=True):
        sink.add(spark.sql("SELECT 1 AS key, 1L AS n"), 0)
    sink.add(spark.sql("SELECT 1 AS key, 1L AS n"), 1)
    assert collect_sorted_tuples(sink.table.read()) == [(1, 2)]


def test_small_batches_do_not_rewrite_large_incremental_table(
    spark, tmp_path, configure
):
    sink = RunningTable(
        Table(spark, str(tmp_path), "with space"), ["key"], make_sum_merge("key")
    )
    configure({"spark.sql.files.maxRecordsPerFile": "1000"})
    sink.add(spark.range(10_000).selectExpr("id AS key", "1L AS n"), 0)
    initial_files = set(sink.table.read().inputFiles())
    for batch_id in range(1, 41):
        sink.add(spark.sql(f"SELECT {batch_id % 20}L AS key, 1L AS n"), batch_id)
        assert len(sink.table.current().notes["pending"]) <= 7
    assert set(sink.table.read().inputFiles()) == initial_files
    assert len(sink.table.unused_paths()) <= 8
    expected = [(key, 3 if key < 20 else 1) for key in range(10_000)]
    assert collect_sorted_tuples(sink.read()) == expected

    sink.settle()
    assert collect_sorted_tuples(sink.table.read()) == expected
    assert len(initial_files - set(sink.table.read().inputFiles())) == 1
    assert not any(
        path.startswith(unused)
        for path in sink.table.paths()
        for unused in sink.table.unused_paths()
    )
