"""Tests for reading landed JSON files. The malformed inputs are synthetic."""

import json
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from playatlas.functions.json_text import parse_document_strict, is_json
from playatlas.operators import crawl
from playatlas.operators.normalize import (
    filter_accepted,
    normalize_apps,
    normalize_reviews,
    select_rejected,
)
from playatlas.plans.crawl.reviews import (
    assemble_review_files,
    audit_review_files,
    resume_review_crawl,
    total_reviews_to_crawl,
)
from playatlas.plans.crawl.sql import ASSEMBLE_REVIEW_FILES
from playatlas.plans.loading.loaders import (
    load_rejects,
    load_review_pages,
    load_reviews,
)
from playatlas.sources import streamed_files
from playatlas.sources.folders import read_landed_folder, split_large_rows
from playatlas.sources.landed import read_review_files, read_store_items
from playatlas.sources.quarantine import quarantine_table
from tests.support import (
    assert_matches_sql,
    make_table_df,
    landed,
    read_stored_rows,
    collect_sorted_tuples,
    write_tables,
)

HIGH_PRECISION_SCORE = "0.52380955219268798828"
HIGH_PRECISION_REVIEW = f'{{"recommendationid": 1, "review": "a\\": {HIGH_PRECISION_SCORE}, {{", "weighted_vote_score": {HIGH_PRECISION_SCORE}}}'
DUPLICATE_KEY_JSON = '{"a": 1, "a": 2}'


def store_items(spark, *items):
    files_df = make_table_df(
        spark,
        "store_item_files",
        landed({"1-9.json": json.dumps({"response": {"store_items": items}})}),
    )
    return normalize_apps(read_store_items(files_df))


def review_files(spark, files):
    return normalize_reviews(
        read_review_files(make_table_df(spark, "review_files", landed(files)))
    )


def test_json_validation_requires_single_complete_value(spark):
    valid = ["[]", ' {"a": 1, "a": 2}\n', "null", '"text"']
    invalid = [
        "",
        "[",
        "[1]]",
        "[1]}",
        "[] []",
        "[]\n\n*",
        "[1,]",
        "[NaN]",
        "{'a': 1}",
        '["a\nb"]',
        '[1], "x": 2',
    ]
    invalid += ['[], "document": []', '[], "x": null', "[]}}"]
    texts_df = spark.createDataFrame(valid + invalid, "string")
    assert [
        row.value for row in texts_df.filter(is_json(col("value"))).collect()
    ] == valid
    assert collect_sorted_tuples(
        texts_df.filter(parse_document_strict(col("value"), "array<int>").isNotNull())
    ) == [("[]",)]


def test_missing_item_fields_use_store_defaults(spark):
    (app,) = (
        filter_accepted(store_items(spark, {"appid": "7", "name": ""}))
        .drop("file_name", "position")
        .collect()
    )
    assert app == (7, "", (0, 0, 0), None, [], [], [], Decimal(0))


def test_missing_price_is_zero_and_null_price_stays_null(spark):
    options = [
        {"final_price_in_cents": cents} for cents in ("999", 999, None, "free", 10**15)
    ] + [{}, None]
    items = [
        {"appid": appid, "name": "x", "best_purchase_option": option}
        for appid, option in enumerate(options)
    ]
    prices = [
        price
        for _, price in collect_sorted_tuples(
            store_items(spark, *items).select("appid", "price")
        )
    ]
    assert prices == [Decimal("9.99"), Decimal("9.99"), None, None, None, 0, 0]


def test_invalid_elements_are_rejected_individually_with_raw_text(spark):
    invalid_items = (5, None, {"appid": 2}, {"appid": 1.5})
    apps_df = store_items(
        spark, {"appid": 1, "name": "a"}, *invalid_items, {"appid": 3, "name": "b"}
    )
    assert collect_sorted_tuples(
        filter_accepted(apps_df).select("position", "appid")
    ) == [(0, 1), (5, 3)]
    assert collect_sorted_tuples(
        select_rejected(apps_df).select("position", "reason", "raw")
    ) == [
        (1, "bad_id", "5"),
        (2, "bad_id", "null"),
        (3, "no_name", '{"appid":2}'),
        (4, "bad_id", '{"appid":1.5}'),
    ]


def test_review_preserves_numeric_precision_and_last_played(spark):
    body = """[{"recommendationid": 4294967296, "weighted_vote_score": 0.43580737709999084512, "timestamp_created": 0,
                "author": {"steamid": 83000000000000001, "last_played": 86400}}, {"recommendationid": "2"}]"""
    reviews_df = review_files(spark, {"10.json": body})
    minimal, full = reviews_df.orderBy("recommendationid").collect()
    assert (minimal.recommendationid, minimal.appid, minimal.author) == (
        2,
        10,
        (0, *[None] * 6),
    )
    assert (minimal.timestamp_created, minimal.weighted_vote_score) == (None, None)
    assert (full.recommendationid, full.appid, full.author.steamid) == (
        2**32,
        10,
        83_000_000_000_000_001,
    )
    assert (full.timestamp_created, full.author.last_played) == (
        datetime(1970, 1, 1),
        datetime(1970, 1, 2),
    )
    assert full.weighted_vote_score == Decimal("0.43580737709999084512")


@pytest.mark.parametrize(
    "odd", ["5", '{"recommendationid": 2, "author": "x"}', f"5, {DUPLICATE_KEY_JSON}"]
)
def test_malformed_element_does_not_reduce_precision_of_other_records(spark, odd):
    review = (
        review_files(spark, {"10.json": f"[{odd}, {HIGH_PRECISION_REVIEW}]"})
        .filter("recommendationid = 1")
        .first()
    )
    assert (review.weighted_vote_score, review.review) == (
        Decimal(HIGH_PRECISION_SCORE),
        f'a": {HIGH_PRECISION_SCORE}, {{',
    )


@pytest.mark.parametrize("neighbor", ["{}", DUPLICATE_KEY_JSON])
def test_double_encoded_json_is_not_parsed_as_record(spark, tmp_path, neighbor):
    double_encoded = json.dumps(
        '{"recommendationid":77,"appid":77,"tagid":77,"name":"x"}'
    )
    array = f"[{double_encoded}, {double_encoded.replace('{', r'\u007b')}, {neighbor}]"
    files = landed(
        {"7.json": f'{{"response": {{"tags": {array}, "store_items": {array}}}}}'}
    )
    page = {
        "appid": 7,
        "page_no": 1,
        "sent_cursor": "*",
        "payload": f'{{"cursor": "*", "reviews": {array}}}',
    }
    feeds = {
        "tag_list_files": files,
        "store_item_files": files,
        "review_files": landed({"7.json": array}),
    }
    data_dir = write_tables(tmp_path, review_pages=[page], **feeds)
    expected = [
        (source, "7.json", position, "bad_id")
        for source in sorted(feeds)
        for position in range(3)
    ]
    assert collect_sorted_tuples(load_rejects(spark, data_dir)) == expected
    assert (
        assemble_review_files(spark, data_dir).first().recommendationids == [None] * 3
    )


def test_partial_review_files_are_never_loaded(spark):
    array = '[{"recommendationid": 1}]'
    with_cursor = f"{array}\n\nAb="
    files = {
        "1-failed.json": with_cursor,
        "2.json": with_cursor,
        "3.json": array[:-1],
        "4.json": array[1:-1],
    }
    assert collect_sorted_tuples(
        review_files(spark, files).select("file_name", "position", "reason", "raw")
    ) == [
        (name, -1, "bad_file", files[name]) for name in ("2.json", "3.json", "4.json")
    ]


def test_crawler_folder_audit_includes_empty_files(spark, tmp_path):
    files = {
        "1.json": "[{}, {}]",
        "2.json": "",
        "3-failed.json": "[{}]\n\nAb+c=",
        "4.json": "[]",
        "copy of 1+%.json": "[]",
    }
    (tmp_path / "review_files").mkdir()
    for name, body in files.items():
        (tmp_path / "review_files" / name).write_text(body)
    assert collect_sorted_tuples(audit_review_files(spark, str(tmp_path))) == [
        ("1.json", 1, "ok", 2, None),
        ("2.json", 2, "corrupt", None, None),
        ("3-failed.json", 3, "failed", 1, "Ab+c="),
        ("4.json", 4, "ok", 0, None),
        ("copy of 1+%.json", None, "ignored", None, None),
    ]


def test_chunked_read_matches_whole_file_read_for_any_formatting(
    spark, tmp_path, monkeypatch
):
    texts = ("a,\n  {", "\\", '\\"],[{', "丁" * 9)
    reviews = [
        {"recommendationid": n or None, "author": {}, "review": texts[n % 4] * (n % 7)}
        for n in range(80)
    ]
    indented = json.dumps(reviews, indent=2)
    compact = json.dumps(reviews, separators=",:", ensure_ascii=False)
    splittable_files = {
        "1.json": indented,
        "2.json": f" {compact}\n\n",
        "5.json": json.dumps([*reviews, 7, [8, 9], *reviews], indent=3),
        "6-failed.json": f"{indented}\n\n\nA,]b=",
        "copy of 1.json": indented,
    }
    edge_case_files = {
        "3.json": indented[:-1],
        "4.json": indented.replace("},\n  {", "}]\n  {", 1),
        "7.json": "[]",
        "8.json": "",
        "9.json": f"{compact[:-1]},{' ' * 200}]",
        "10-failed.json": f"{compact[:-1]}\n\nAb=",
        "11-failed.json": compact,
        "12.json": f"{compact}\n\nAb=",
        "13.json": compact.replace('"', "", 1),
    }
    for name, body in (splittable_files | edge_case_files).items():
        (tmp_path / name).write_text(body, encoding="utf-8")
    whole_files_df = read_landed_folder(spark, str(tmp_path))
    expected_audit = collect_sorted_tuples(crawl.audit_review_files(whole_files_df))
    expected_df = normalize_reviews(read_review_files(whole_files_df))
    for chunks_df in (
        read_landed_folder(spark, str(tmp_path), 1000),
        split_large_rows(whole_files_df, 1000),
    ):
        split_files_df = chunks_df.groupBy("file_name").count().filter("count > 40")
        assert {row.file_name for row in split_files_df.collect()} == {
            *splittable_files,
            "11-failed.json",
        }
        assert (
            collect_sorted_tuples(crawl.audit_review_files(chunks_df)) == expected_audit
        )
        assert collect_sorted_tuples(
            normalize_reviews(read_review_files(chunks_df))
        ) == collect_sorted_tuples(expected_df)

    monkeypatch.setattr(streamed_files, "LARGEST_BODY", 1000)
    oversized_df = read_landed_folder(spark, str(tmp_path), 1000)
    assert (
        collect_sorted_tuples(crawl.audit_review_files(oversized_df)) == expected_audit
    )
    assert collect_sorted_tuples(
        normalize_reviews(read_review_files(oversized_df)).drop("raw")
    ) == collect_sorted_tuples(expected_df.drop("raw"))


def test_id_list_overrides_app_list_unless_empty(spark, awkward_dir):
    assert collect_sorted_tuples(
        resume_review_crawl(spark, awkward_dir, [404, 404])
    ) == [(404, "missing", False, None)]
    assert collect_sorted_tuples(
        resume_review_crawl(spark, awkward_dir, [])
    ) == collect_sorted_tuples(resume_review_crawl(spark, awkward_dir))


def test_total_reviews_to_crawl_accepts_id_list(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        apps=[{"appid": n, "reviews": {"total_reviews": 10**n}} for n in (1, 2, 3)],
    )
    assert collect_sorted_tuples(
        total_reviews_to_crawl(spark, data_dir, [1, 3, 3, 404])
    ) == [("all", 3, 1110), ("listed", 2, 1010)]


def try_parse_page(payload):
    try:
        page = json.loads(payload)
    except ValueError:
        return None
    return page if isinstance(page, dict) and page.get("cursor") is not None else None


def test_assembled_files_match_source_page_reviews(spark, awkward_dir, tmp_path):
    summary_df = assemble_review_files(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(summary_df, awkward_dir, ASSEMBLE_REVIEW_FILES)
    raw_pages = read_stored_rows(awkward_dir, "review_pages")
    pages = {
        (page["appid"], page["page_no"]): try_parse_page(page["payload"])
        for page in raw_pages
    }
    for file in summary_df.collect():
        arrays = [
            page.get("reviews")
            for (appid, _), page in sorted(pages.items())
            if appid == file.appid and page
        ]
        array, _, cursor = (
            (tmp_path / "review_files" / file.file_name)
            .read_text(encoding="utf-8")
            .partition("\n\n")
        )
        assert json.loads(array) == [
            review
            for page_reviews in arrays
            if isinstance(page_reviews, list)
            for review in page_reviews
        ]
        assert cursor == (file.resume_cursor or "")
    quarantined_df = (
        quarantine_table(spark, str(tmp_path), "review_pages")
        .read()
        .select("appid", "page_no")
    )
    assert collect_sorted_tuples(quarantined_df) == sorted(
        page_key for page_key, page in pages.items() if page is None
    )


def test_loading_pages_matches_loading_assembled_files(spark, awkward_dir, tmp_path):
    assemble_review_files(spark, awkward_dir, str(tmp_path))
    existing_reviews = read_stored_rows(awkward_dir, "reviews")
    data_dir = write_tables(tmp_path, reviews=existing_reviews)
    reviews_from_pages = collect_sorted_tuples(load_review_pages(spark, awkward_dir))
    assert len(reviews_from_pages) > len(existing_reviews)
    assert reviews_from_pages == collect_sorted_tuples(load_reviews(spark, data_dir))


def test_many_pages_assemble_into_one_loadable_file(spark, tmp_path, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    reviews = [
        f"{HIGH_PRECISION_REVIEW}, {DUPLICATE_KEY_JSON}",
        *(f'{{"recommendationid": {n}}}' for n in range(2, 452)),
    ]
    pages = [
        {
            "appid": 7,
            "page_no": page_no,
            "sent_cursor": "*",
            "payload": f'{{"cursor": "*", "reviews": [{review}]}}',
        }
        for page_no, review in enumerate(reviews, 1)
    ]
    data_dir = write_tables(tmp_path / "with space", review_pages=pages[::-1])
    assemble_review_files(spark, data_dir, data_dir)
    assert collect_sorted_tuples(audit_review_files(spark, data_dir)) == [
        ("7.json", 7, "ok", 452, None)
    ]
    loaded = collect_sorted_tuples(
        load_reviews(spark, data_dir).select("recommendationid", "weighted_vote_score")
    )
    assert loaded == [
        (1, Decimal(HIGH_PRECISION_SCORE)),
        *((n, None) for n in range(2, 452)),
    ]
