"""Tests for row positions, consecutive pairs and exact quantiles against an in-memory sort."""

import random
from collections import defaultdict
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, floor

from playatlas.operators.quantiles import exact_quantiles, value_ranks
from playatlas.operators.ranking import consecutive_value_pairs, with_position
from tests.support import collect_sorted_tuples


@pytest.fixture(scope="module")
def values():
    """Return rows with a hot key, one- and two-row keys, negative and very large values, and about a third zeros."""
    rng = random.Random(11)
    numbers = [
        rng.choice([0, rng.randint(-50, 50), int(rng.lognormvariate(8, 4))])
        for _ in range(900)
    ]
    keys = ["one", "two", "two"] + [
        rng.choice(["hot"] * 8 + ["a", "z"]) for _ in numbers
    ]
    return [
        (key, number, row_id) for row_id, (key, number) in enumerate(zip(keys, numbers))
    ]


@pytest.fixture
def rows(spark, values, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    return spark.createDataFrame(values, "key string, number bigint, row_id bigint")


@pytest.fixture
def groups(values):
    rows_by_key = defaultdict(list)
    for row in sorted(values):
        rows_by_key[row[0]].append(row)
    return rows_by_key


def test_global_positions_match_sort_order(rows, values):
    sorted_rows = sorted(values, key=lambda row: (-row[1], row[2]))
    expected = sorted((*row, position) for position, row in enumerate(sorted_rows))
    assert (
        collect_sorted_tuples(with_position(rows, [desc("number"), "row_id"]))
        == expected
    )


def test_positions_within_groups_that_span_partitions(rows, groups):
    expected = [
        (*row, position)
        for group in groups.values()
        for position, row in enumerate(group)
    ]
    assert (
        collect_sorted_tuples(with_position(rows, ["number", "row_id"], ["key"]))
        == expected
    )


def test_consecutive_pairs_span_bucket_boundaries(rows, groups):
    expected = sorted(
        (key, first[2], second[2])
        for key, group in groups.items()
        for first, second in pairwise(group)
    )
    assert (
        collect_sorted_tuples(
            consecutive_value_pairs(
                rows, "key", "row_id", ["number", "row_id"], floor(col("number") / 20)
            )
        )
        == expected
    )


def test_exact_quantiles_match_numpy(rows, groups):
    percentiles = [0, 1, 10, 33, 50, 99, 100]
    expected = [
        (
            key,
            pct,
            len(group),
            pytest.approx(np.percentile([row[1] for row in group], pct)),
        )
        for key, group in groups.items()
        for pct in percentiles
    ]
    assert (
        collect_sorted_tuples(
            exact_quantiles(rows, ["key"], "number", percentiles).drop("position")
        )
        == expected
    )


def test_value_ranks_use_weights(rows, values):
    def sum_weights(predicate):
        return sum(row_id for _, number, row_id in values if predicate(number))

    expected = [
        (
            number,
            sum_weights(number.__gt__),
            sum_weights(number.__eq__),
            sum_weights(lambda _: True),
        )
        for number in sorted({number for _, number, _ in values})
    ]
    assert (
        collect_sorted_tuples(value_ranks(rows, [], "number", col("row_id")))
        == expected
    )
