import random
import re
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql.functions import col, explode, length, lit, xxhash64

from playatlas.llm.mixing import MixtureConfig, Weights, leaf_budgets, mix_sources
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    to_multiset,
    make_corpus_df,
    numbered,
    get_physical_plan,
    split_words,
)

LEAVES = [
    ("web", "en", "crawl", 10_000),
    ("web", "en", "blogs", 100),
    ("web", "de", "forum", 5_000),
    ("books", "en", "novels", 300),
    ("books", "de", "poems", 50),
]
RECIPE = MixtureConfig(
    domain=Weights({"web": 1, "books": 1}), lang=Weights({"en": 3, "de": 1})
)


@pytest.mark.parametrize(
    "changes, budgets",
    [
        pytest.param({"total_tokens": 320}, [60, 60, 40, 120, 40], id="no shortage"),
        pytest.param(
            {"total_tokens": 640}, [140, 100, 80, 270, 50], id="siblings step in"
        ),
        pytest.param(
            {"total_tokens": 1950},
            [1100, 100, 400, 300, 50],
            id="another domain steps in",
        ),
        pytest.param(
            {"total_tokens": 1280, "max_epochs": 2},
            [280, 200, 160, 540, 100],
            id="two epochs",
        ),
        pytest.param(
            {"size": 5.0}, [10_000, 100, 5_000, 300, 50], id="the corpus runs out"
        ),
        pytest.param(
            {"total_tokens": 400, "lang": Weights({"de": 1}, 0)},
            [0, 0, 350, 0, 50],
            id="weight zero",
        ),
    ],
)
def test_budgets_follow_weights_and_redistribute_shortfall_to_siblings_first(
    spark, changes, budgets
):
    leaves = spark.createDataFrame(
        LEAVES, "domain string, lang string, source string, leaf_tokens long"
    ).coalesce(1)
    budget_by_source = dict(
        leaf_budgets(leaves, replace(RECIPE, **changes))
        .select("source", "budget")
        .collect()
    )
    assert [budget_by_source.get(leaf[2], 0) for leaf in LEAVES] == budgets


def test_each_leaf_is_sampled_in_seeded_epoch_order_until_budget_is_met(spark):
    rng = random.Random(7)
    sources = ["hot"] * 900 + ["rare"] * 40
    documents = make_corpus_df(
        spark,
        [
            (n, "word " * rng.randrange(1, 30), "en", source)
            for n, source in enumerate(sources)
        ],
    )
    config = MixtureConfig(
        source=Weights({"hot": 2}), total_tokens=4500, max_epochs=4, seed=11
    )
    sort_key = xxhash64(lit(11), col("turn").cast("long"), xxhash64("doc_id", "text"))
    epochs = documents.withColumn("turn", explode(lit([0, 1, 2, 3]))).orderBy(
        "turn", sort_key
    )
    remaining_budget = {"hot": 3000, "rare": 1500}
    expected = []
    for row in epochs.collect():
        if remaining_budget[row.source] > 0:
            remaining_budget[row.source] -= len(split_words(row.text))
            expected.append((row.doc_id, row.turn))
    mixture = mix_sources(documents.repartition(5), config)
    assert to_multiset(mixture.select("document.doc_id", "epoch")) == to_multiset(
        expected
    )
    assert max(epoch for _, epoch in expected) == 2
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(mixture))


def test_mix_sources_handles_edge_case_rows(spark):
    rows = [
        *numbered(EDGE_CASE_TEXTS),
        (1, "no names", None, None),
        (None, "no id"),
        (2, "twice"),
        (2, "twice"),
    ]
    documents = make_corpus_df(spark, [*rows, (3, None, "en", "hollow")])
    mixture = mix_sources(
        documents, MixtureConfig(size=2, max_epochs=2), n_tokens=length("text")
    ).select("document.*")
    assert mixture.columns == documents.columns
    assert to_multiset(mixture) == Counter(
        {row: 2 * n for row, n in to_multiset(documents).items() if row[3] != "hollow"}
    )
