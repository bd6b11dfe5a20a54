import random

import duckdb
import pyarrow as pa
import pytest

import corpus_pipeline
from playatlas.llm import corpus as selection
from playatlas.llm import queries, sql
from playatlas.llm.batches import align_batches_to_groups
from playatlas.llm.corpus import read_corpus
from playatlas.sources.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    to_multiset,
    make_corpus_df,
    apply_random_edits,
    get_physical_plan,
    generate_prose,
    split_words,
)

DOCUMENT_QUERIES = [
    queries.exact_duplicates,
    queries.near_duplicates,
    queries.repeated_passages,
    queries.source_mixture,
    queries.training_shards,
    queries.token_round_trip,
    queries.language_model_scores,
    queries.predicted_languages,
    queries.quality_verdicts,
    corpus_pipeline.run,
]


def run_reference_sql(statement, data_dir, table):
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{data_dir}/{table}.parquet')"
    )
    return to_multiset(connection.sql(statement).fetchall())


def test_exact_duplicates_match_reference_sql(spark, sample_dir):
    assert to_multiset(
        queries.exact_duplicates(spark, sample_dir)
    ) == run_reference_sql(sql.EXACT_DUPLICATES_SQL, sample_dir, "documents")


def test_formatted_chats_match_reference_sql(spark, sample_dir):
    conversations = read_corpus(spark, sample_dir, "conversations")
    assert to_multiset(queries.formatted_chats(conversations)) == run_reference_sql(
        sql.FORMATTED_CHATS_SQL, sample_dir, "conversations"
    )
    assert queries.formatted_chats(conversations.limit(0)).collect() == []


@pytest.mark.parametrize("query", DOCUMENT_QUERIES)
def test_empty_corpus_returns_no_rows(spark, tmp_path, query):
    make_corpus_df(spark, [], 1).write.parquet(str(tmp_path / "documents.parquet"))
    assert query(spark, str(tmp_path)).collect() == []


def test_each_pipeline_stage_produces_expected_output(spark):
    rng = random.Random(18)
    base_docs = [generate_prose(rng, 200) for _ in range(40)]
    rows = [
        (n, " ".join(base_doc), (None, "en")[n % 2], (None, "src1", "src9")[n % 3])
        for n, base_doc in enumerate(base_docs)
    ]
    rows += [
        (100, *rows[0][1:]),
        rows[1],
        (101, apply_random_edits(rng, base_docs[2], 1)),
        (102, apply_random_edits(rng, base_docs[3], 30)),
    ]
    rows += [(200 + n, text) for n, text in enumerate(EDGE_CASE_TEXTS)]
    results = [make_corpus_df(spark, rows)]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], "unused")))
    assert all(result.columns == results[0].columns for result in results[:-1])
    _, filtered, exact_deduped, near_deduped, mixed, encoded = (
        result.collect() for result in results
    )

    def get_sorted_ids(stage_rows):
        return sorted(row.doc_id for row in stage_rows)

    assert get_sorted_ids(filtered) == sorted([*range(40), 1, 100, 101, 102])
    assert get_sorted_ids(exact_deduped) == [*range(1, 40), 100, 101, 102]
    assert get_sorted_ids(near_deduped) == [*range(1, 40), 100, 102]
    assert to_multiset(mixed) < to_multiset(near_deduped)
    assert sum(len(split_words(row.text)) for row in mixed) >= 0.8 * 200 * len(
        near_deduped
    )
    assert get_sorted_ids(encoded) == get_sorted_ids(mixed)
    assert all(
        row.lossless and row.n_tokens == len(row.token_ids) > 0 for row in encoded
    )


@pytest.mark.parametrize("limit", [1, 2])
def test_ids_are_broadcast_only_within_limit(spark, monkeypatch, configure, limit):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(selection, "MAX_BROADCAST_IDS", limit)
    documents = make_corpus_df(
        spark, [(1, "a"), (2, "b"), (3, "c"), (None, "d")]
    ).select("text", "doc_id")
    remaining = selection.without(documents, documents.filter("doc_id < 3"))
    assert to_multiset(remaining) == to_multiset([("c", 3), ("d", None)])
    assert ("Broadcast" in get_physical_plan(remaining)) == (limit == 2)


def test_batches_split_only_at_group_boundaries():
    keys = [[1, 1], [1], [], [1, 2, 3], [3], [4], [4, 5]]
    batches = align_batches_to_groups(
        (
            pa.record_batch({"key": pa.array(batch_keys, pa.int64())})
            for batch_keys in keys
        ),
        "key",
    )
    assert [batch["key"].to_pylist() for batch in batches] == [
        [1, 1, 1, 1, 2],
        [3, 3],
        [4, 4],
        [5],
    ]
