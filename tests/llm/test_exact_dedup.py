import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from playatlas.llm import exact_dedup
from playatlas.llm.exact_dedup import (
    exact_duplicate_groups,
    drop_exact_duplicates,
    find_representatives,
)
from tests.llm.support import EDGE_CASE_TEXTS, to_multiset, make_corpus_df, numbered

ROWS = [
    *numbered(
        [
            *EDGE_CASE_TEXTS,
            *EDGE_CASE_TEXTS[2:],
            "one ",
            "ONE",
            *["hot"] * 150,
            *(f"text {n % 90}" for n in range(200)),
        ]
    ),
    (1, "twice under one id"),
    (1, "twice under one id"),
    (1, "another text under that id"),
    (None, "hot"),
    (None, "only without an id"),
]


def expected_dedup_rows(rows):
    ids_by_text = {}
    for doc_id, text in rows:
        ids_by_text.setdefault(text or "", []).append(doc_id)
    for text, ids in ids_by_text.items():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id), reverse=True)
        digest = hashlib.sha256(text.encode()).hexdigest()
        yield from (
            (doc_id, ids[0], len(ids), rank == 0, digest)
            for rank, doc_id in enumerate(ids)
        )


@settings(deadline=None)
@given(st.lists(st.text("ab", max_size=3)), st.integers(1, 4))
def test_find_representatives_handles_hash_collisions(texts, n_hashes):
    representatives = find_representatives(
        pa.array(texts, pa.string()),
        np.array([-(len(text) % n_hashes) for text in texts], np.int64),
    )
    assert [texts[index] for index in representatives] == texts
    assert len(set(representatives)) == len(set(texts))


@pytest.mark.parametrize("bucket_bytes", [exact_dedup.BUCKET_BYTES, 1000])
def test_each_row_maps_to_max_id_in_duplicate_group(spark, bucket_bytes):
    shuffled = random.Random(1).sample(ROWS, len(ROWS))
    assert to_multiset(
        exact_duplicate_groups(make_corpus_df(spark, shuffled, 8), bucket_bytes)
    ) == to_multiset(expected_dedup_rows(ROWS))


def test_hot_key_is_reduced_recursively_until_bucket_fits(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "2"})
    levels = list(
        exact_dedup._partition_recursively(
            make_corpus_df(spark, [(n, "hot") for n in range(120)]), 2000
        )
    )
    bucket_sizes = [
        row.load
        for _, buckets in levels
        for row in buckets.agg(F.sum("weight").alias("load")).collect()
    ]
    assert len(levels) > 1
    assert bucket_sizes and max(bucket_sizes) <= 2000


def test_drop_exact_duplicates_preserves_all_columns(spark):
    documents = make_corpus_df(spark, ROWS, 8).withColumn(
        "nested", expr("map(1, struct(timestamp'2020-01-01', array(2.5)))")
    )
    deduplicated = drop_exact_duplicates(documents, bucket_bytes=1000)
    assert deduplicated.columns == documents.columns
    actual = deduplicated.collect()
    assert to_multiset([row.doc_id] for row in actual) == to_multiset(
        [row[0]] for row in expected_dedup_rows(ROWS) if row[3]
    )
    assert set(map(str, actual)) <= set(map(str, documents.collect()))
