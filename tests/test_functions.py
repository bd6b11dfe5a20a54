"""Edge case tests for column expressions."""

from bisect import bisect_right
from datetime import date, datetime, timedelta
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr

from playatlas.functions import dates, scales, similarity, tags, text, votes
from playatlas.sources.schemas import WEIGHTED_TAGS

FILTER_CASES = [
    ([1, 2], None, None, True),
    ([1, 2], [], [], True),
    ([1, 2], [1, 2], None, True),
    ([1, 2], [1, 3], None, False),
    ([1, 1], [1, 1], None, False),
    ([1, None], [1, None], None, False),
    ([1, 2], None, [2], False),
    ([1, None], None, [3, None], True),
    ([1, 2], [1], [1], False),
    (None, [1], None, False),
    (None, [], [1], True),
    ([], [1], None, False),
    ([], [], [1], True),
]


def evaluate(spark, expression, schema, *rows):
    return [
        row[0]
        for row in spark.createDataFrame(list(rows), schema)
        .select(expression)
        .collect()
    ]


@pytest.mark.parametrize("in_sql", [False, True], ids=["column", "sql"])
def test_tag_filter_truth_table(spark, in_sql):
    tags.register_tags_filter(spark)
    predicate = (
        expr("tags_filter(t, w, b)")
        if in_sql
        else tags.tags_filter(col("t"), col("w"), col("b"))
    )
    rows = [
        (tagids and [(tagid, 1) for tagid in tagids], *filter_lists)
        for tagids, *filter_lists, _ in FILTER_CASES
    ]
    schema = f"t {WEIGHTED_TAGS}, w array<bigint>, b array<bigint>"
    assert evaluate(spark, predicate, schema, *rows) == [
        expected for *_, expected in FILTER_CASES
    ]


def test_main_tag_and_tag_vector(spark):
    tag_lists = [
        None,
        [],
        [None, (None, 9)],
        [(5, None), (4, None)],
        [(7, 3), (2, 3), (1, None)],
        [(1, 2), (2, 0), (1, 8)],
    ]
    assert evaluate(spark, tags.main_tag(col("value")), WEIGHTED_TAGS, *tag_lists) == [
        None,
        None,
        None,
        4,
        2,
        1,
    ]
    vectors = evaluate(spark, tags.tag_vector(col("value")), WEIGHTED_TAGS, *tag_lists)
    assert vectors == [[], [], [], [], [(3, 7), (3, 2)], [(8, 1)]]


def test_epoch_seconds_convert_to_utc_during_session_timezone_dst_gap(spark):
    seconds = ["1583634600", "0", "-1", "n/a", None, str(2**62)]
    expected = [
        datetime(2020, 3, 8, 2, 30),
        datetime(1970, 1, 1),
        datetime(1969, 12, 31, 23, 59, 59),
        None,
        None,
        None,
    ]
    assert (
        evaluate(spark, dates.epoch_to_timestamp(col("value")), "string", *seconds)
        == expected
    )
    assert evaluate(
        spark, dates.epoch_to_timestamp(col("value"), zero_is_null=True), "string", "0"
    ) == [None]


def test_calendar_week_counts_mondays_since_new_year(spark):
    days = [date(2011, 12, 25) + timedelta(days=offset) for offset in range(400)]
    expected = [
        sum(ytd_day.weekday() == 0 for ytd_day in year_to_date_days(day))
        for day in days
    ]
    assert evaluate(spark, dates.calendar_week(col("value")), "date", *days) == expected


def year_to_date_days(day):
    return [
        day - timedelta(days=offset) for offset in range(day.timetuple().tm_yday - 1)
    ]


@pytest.mark.parametrize("measure", similarity.MEASURES.values())
def test_similarity_measures_avoid_division_by_zero_and_overflow(spark, measure):
    max_int = 2**31 - 1
    score = measure(col("s"), col("a"), col("b"))
    assert evaluate(
        spark, score, "s int, a int, b int", (0, 0, 0), (max_int, max_int, max_int)
    ) == [None, 1.0]


def test_remap_is_unclamped_and_returns_null_for_zero_width_domain(spark):
    reversed_scale = scales.remap(col("value"), (0, 10), (100, 0))
    assert evaluate(spark, reversed_scale, "int", 0, 5, 20, None) == [
        100,
        50,
        -100,
        None,
    ]
    assert evaluate(spark, scales.remap(col("value"), (3, 3), (0, 1)), "int", 3) == [
        None
    ]


@settings(deadline=None, database=None)
@given(st.integers(1, 2**31), st.data())
def test_linear_bins_are_exact(max_value, data):
    value = data.draw(st.integers(0, max_value))
    assert bisect_right(scales.linear_bin_starts(max_value, 99), value) - 1 == min(
        value * 99 // max_value, 98
    )


@settings(deadline=None, database=None)
@given(st.integers(1, 1000), st.integers(1, 2**31))
def test_geometric_bins_start_at_ceiling_of_bin_edge(min_value, span):
    ratio = Fraction(min_value + span, min_value)
    for index, start in enumerate(
        scales.geometric_bin_starts(min_value, min_value + span, 9)
    ):
        assert (
            Fraction(start - 1, min_value) ** 9
            < ratio**index
            <= Fraction(start, min_value) ** 9
        )


def test_wilson_lower_bound(spark):
    bound = votes.wilson_lower_bound(col("up"), col("n"))
    bounds = evaluate(
        spark, bound, "up bigint, n bigint", (0, 7), (1, 1), (90, 100), (2**39, 2**40)
    )
    assert bounds[0] == 0 and bounds[1:] == pytest.approx(
        [0.206543, 0.825633, 0.5], abs=1e-6
    )


def test_terms_tokenizes_multilingual_text(spark):
    texts = [None, " \n", "Great, GREAT fun!", "очень 好玩极了ok 好", "🙂🙂 café"]
    assert [
        sorted(tokens)
        for tokens in evaluate(spark, text.terms(col("value")), "string", *texts)
    ] == [
        [],
        [],
        ["fun", "great", "great"],
        sorted(["очень", "ok", "好", "好玩", "玩极", "极了"]),
        ["café", "🙂", "🙂"],
    ]
