"""Tests that embeddings do not depend on how groups are partitioned across tasks."""

import numpy as np

from playatlas.learning import embeddings
from tests.support import physical_plan, collect_sorted_tuples


def test_embeddings_are_independent_of_block_size_with_skewed_groups(
    spark, monkeypatch
):
    members_df = spark.range(600).selectExpr(
        "if(id < 200, 0, id DIV 4) AS group", "id * 7 % 150 AS item"
    )
    single_block_rows = collect_sorted_tuples(embeddings.item_embeddings(members_df, 4))
    monkeypatch.setattr(embeddings, "MEMBERS_PER_BLOCK", 100)
    items, vectors = zip(
        *collect_sorted_tuples(embeddings.item_embeddings(members_df, 4))
    )
    assert items == tuple(range(150)) and np.allclose(
        vectors, [vector for _, vector in single_block_rows]
    )


def test_group_means_are_not_shuffled(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    members_df = spark.range(600).selectExpr("id DIV 4 AS group", "id % 150 AS item")
    means_df = embeddings._with_group_means(
        members_df, spark.range(150).selectExpr("id AS item", "id / 2 AS x"), ["x"], 3
    )
    assert (
        "Exchange"
        not in physical_plan(means_df)
        .partition("functions=[sum(x")[2]
        .partition("partial_sum(x")[0]
    )
    assert "partial_sum(x" in physical_plan(means_df) and means_df.count() == 600
