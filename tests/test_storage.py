"""Tests for versioned tables, CSV exports and scratch storage."""

import csv
import json
import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, raise_error, when

from playatlas.plans.crawl.listing import (
    export_app_list,
    plan_store_item_batches,
    prepare_crawls,
)
from playatlas.sources import csv_exports, schemas, scratch
from playatlas.sources.datasets import read_table
from playatlas.sources.tables import RowCountMismatch, Table, publish_with_count_check
from tests.support import collect_sorted_tuples, write_tables

SPECIAL_CHARACTER_NAMES = [
    "a,b",
    '"q"',
    '""',
    "back\\",
    '\\"',
    "l\nf",
    "c\rr",
    "dos\r\n",
    " pad ",
    " ",
    "\t",
    "#x",
    "null",
    "丁 🎲",
]


def local(uri):
    return Path(uri.removeprefix("file:"))


def ids(table):
    return [row_id for (row_id,) in collect_sorted_tuples(table.read())]


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path), "numbers")


def test_replacing_table_from_itself_preserves_earlier_snapshot(spark, table):
    old_snapshot = table.replace(spark.range(2))
    table.replace(table.read().select((col("id") + 10).alias("id")))
    table.append(spark.range(1))
    assert ids(table) == [0, 10, 11]
    assert collect_sorted_tuples(old_snapshot) == [(0,), (1,)]
    assert len(table.unused_paths()) == 1


def test_failed_write_leaves_table_unchanged(spark, table):
    table.replace(spark.range(2))
    with pytest.raises(Exception, match="stopped"):
        table.replace(
            spark.range(9).select(
                when(col("id") < 8, col("id")).otherwise(raise_error("stopped"))
            )
        )
    assert ids(table) == [0, 1]


def test_empty_append_creates_no_version(spark, table):
    table.append(spark.range(2))
    table.append(spark.range(0))
    assert (table.current().number, table.unused_paths()) == (1, [])


def test_finds_latest_version_for_any_history_length(spark, table):
    for version in range(1, 19):
        table.commit(table.current(), [], spark.range(0).schema, written_as=version)
        assert (table.current().number, table.current().notes) == (
            version,
            {"written_as": version},
        )


def test_commit_from_stale_version_fails(spark, table):
    stale_version = table.current()
    table.replace(spark.range(2))
    with pytest.raises(FileExistsError):
        table.commit(stale_version, [], spark.range(0).schema)
    assert ids(table) == [0, 1]


def test_missing_table_error_includes_table_name(spark, table, tmp_path):
    with pytest.raises(FileNotFoundError, match="numbers"):
        table.read()
    with pytest.raises(FileNotFoundError, match="apps"):
        read_table(spark, str(tmp_path), "apps")


def test_publish_with_count_check_removes_staging_data(spark, table):
    assert publish_with_count_check(spark.range(5), table, ["id"]) == (5, 5)
    assert (ids(table), table.unused_paths()) == ([0, 1, 2, 3, 4], [])


def test_row_count_mismatch_preserves_staging_data_and_existing_table(
    spark, table, monkeypatch
):
    table.replace(spark.range(1))
    write_part = table.write_part
    monkeypatch.setattr(
        table,
        "write_part",
        lambda df, label="rows": write_part(df.limit(len(label)), label),
    )
    with pytest.raises(RowCountMismatch, match="has 5 rows.*has 4"):
        publish_with_count_check(spark.range(5), table, ["id"])
    assert ids(table) == [0]
    assert [
        spark.read.parquet(path).count()
        for path in table.unused_paths()
        if "/stage-" in path
    ] == [5]


def test_app_list_csv_round_trips_and_overwrites_previous_export(spark, tmp_path):
    entries = [
        (None, None, None, None),
        *(
            (appid, name, 2**40, None)
            for appid, name in enumerate(SPECIAL_CHARACTER_NAMES)
        ),
    ]
    csv_exports.write_app_list(
        spark.createDataFrame([(99, "old", 1, 1)], schemas.APP_LIST_ENTRY),
        str(tmp_path),
    )
    csv_exports.write_app_list(
        spark.createDataFrame(entries, schemas.APP_LIST_ENTRY), str(tmp_path)
    )
    assert (
        collect_sorted_tuples(csv_exports.read_app_list(spark, str(tmp_path)))
        == entries
    )


def test_external_app_list_is_read_by_column_name(spark, tmp_path):
    with open(tmp_path / "app_list.csv", "w", newline="") as file:
        csv.writer(file).writerows(
            [("name", "unknown", "appid"), ('Say "hi",\nagain', "x", 7)]
        )
    entries = csv_exports.read_app_list(spark, str(tmp_path / "app_list.csv"))
    assert collect_sorted_tuples(entries) == [(7, 'Say "hi",\nagain', None, None)]
    assert collect_sorted_tuples(plan_store_item_batches(spark, str(tmp_path))) == [
        (0, [7], "7-7.json")
    ]


def test_crawl_plan_from_exported_app_list_preserves_page_order(
    spark, tmp_path, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    appids = random.Random(0).sample(range(1000), 60)
    entries = [{"appid": appid, "name": "x" * appid} for appid in appids]
    pages = [
        {
            "page_no": start,
            "payload": json.dumps({"response": {"apps": entries[start : start + 3]}}),
        }
        for start in range(57, -1, -3)
    ]
    data_dir = write_tables(tmp_path, app_list_pages=pages)
    export_app_list(spark, data_dir, data_dir)
    batches = collect_sorted_tuples(
        plan_store_item_batches(spark, data_dir, batch_size=25)
    )
    assert [batch for _, batch, _ in batches] == [
        appids[:25],
        appids[25:50],
        appids[50:],
    ]


def test_graph_export_overwrites_previous_files_at_fixed_paths(
    spark, tmp_path, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    nodes = [
        (appid, name, appid / 3) for appid, name in enumerate(SPECIAL_CHARACTER_NAMES)
    ]
    edges = [
        (source, target, 1 / target)
        for source in range(12)
        for target in range(source + 1, 12)
    ]
    for name in ("map_nodes", "map_edges"):
        csv_exports.export_csv(spark.range(100, numPartitions=11), str(tmp_path / name))
    csv_exports.export_graph(
        spark.createDataFrame(nodes[::-1], "id bigint, label string, size double"),
        spark.createDataFrame(
            edges[::-1], "source bigint, target bigint, weight double"
        ),
        str(tmp_path),
    )
    for name, header, rows in (
        ("map_nodes", "id,label,size", nodes),
        ("map_edges", "source,target,weight", edges),
    ):
        exported_rows = []
        for path in sorted((tmp_path / name).rglob("*.csv")):
            with open(path, newline="", encoding="utf-8") as file:
                assert file.readline() == f"{header}\n"
                exported_rows += csv.reader(file)
        assert exported_rows == [[str(value) for value in row] for row in rows]


def test_failed_export_preserves_previous_export(spark, tmp_path):
    csv_exports.export_csv(spark.range(2).coalesce(1), str(tmp_path))
    with pytest.raises(Exception, match="stopped"):
        csv_exports.export_csv(
            spark.range(9).selectExpr("if(id < 8, id, raise_error('stopped'))"),
            str(tmp_path),
        )
    assert [path.read_text() for path in tmp_path.glob("[!.]*")] == ["id\n0\n1\n"]


def test_prepare_crawls_reports_crawl_size(spark, tmp_path):
    apps = [{"appid": n, "reviews": {"total_reviews": 10**n}} for n in (1, 2, 3)]
    listing = [{"appid": 2}, {"appid": "x"}, {"appid": "1"}, {"appid": 2}, {"appid": 9}]
    page = {"page_no": 1, "payload": json.dumps({"response": {"apps": listing}})}
    data_dir = write_tables(tmp_path, apps=apps, app_list_pages=[page])
    for appids, expected_size in (([], (3, 1110)), ([1, 3], (2, 1010))):
        assert collect_sorted_tuples(
            prepare_crawls(spark, data_dir, data_dir, appids, batch_size=3)
        ) == [
            (1, 2, 0, "2-2.json", 100, 100),
            (3, 1, 0, "2-2.json", 10, 110),
            (4, 2, 0, "2-2.json", 100, 110),
            (5, 9, 1, "9-9.json", None, 110),
        ]
        assert collect_sorted_tuples(
            Table(spark, data_dir, "review_crawl_size").read()
        ) == [expected_size]


def test_snapshots_use_configured_dir_and_cleanup_preserves_unrelated_paths(spark):
    shared_dir = local(spark.conf.get(scratch.SHARED_FOLDER_SETTING))
    (shared_dir / "someone else's").mkdir()
    files = [local(file) for file in scratch.materialize(spark.range(3)).inputFiles()]
    assert files and all(file.is_relative_to(shared_dir) for file in files)
    scratch.clear_scratch(spark)
    assert (shared_dir / "someone else's").exists() and not any(
        file.exists() for file in files
    )


def test_temporary_scratch_removes_only_snapshots_created_in_scope(spark):
    before = scratch.snapshot(spark.range(1))
    with scratch.temporary_scratch():
        inside = scratch.snapshot(spark.range(1))
    after = scratch.snapshot(spark.range(1))
    assert [
        local(snapshot.folder.path).exists() for snapshot in (before, inside, after)
    ] == [True, False, True]


def test_cluster_requires_shared_folder_setting():
    def make_fake_session(master):
        return SimpleNamespace(
            conf={},
            sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
        )

    assert local(scratch.shared_folder(make_fake_session("local[2]"))).is_dir()
    with pytest.raises(RuntimeError, match=scratch.SHARED_FOLDER_SETTING):
        scratch.shared_folder(make_fake_session("yarn"))
