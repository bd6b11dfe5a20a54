import math
import pickle
import random
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from playatlas.llm import lm_scoring, queries
from playatlas.llm.lm_scoring import score_documents, train_language_model
from playatlas.llm.maxent import END, MaxentModel
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    ascii_lower,
    numbered,
    read_sample_rows,
    split_words,
)

SMALL_MODEL_PARAMS = {
    "width": 8,
    "table_bits": 12,
    "n_steps": 2,
    "n_epochs": 2,
    "head_size": 1,
}


def tokens(text):
    return [*split_words(ascii_lower(text)), ""]


def counting_text(rng):
    """Generate sequentially numbered words, replacing about 10% with random rare words."""
    start = rng.randrange(20)
    return " ".join(
        f"W{(start + n) % 20}" if rng.random() < 0.9 else f"r{rng.randrange(500)}"
        for n in range(60)
    )


TRAINING_ROWS = [
    *numbered([*EDGE_CASE_TEXTS, *map(counting_text, [random.Random(10)] * 200)]),
    (None, "no id"),
    (None, "no id"),
]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        make_corpus_df(spark, TRAINING_ROWS), **SMALL_MODEL_PARAMS
    )


def assert_base_metrics(scored, texts_by_id, training_texts):
    counts = Counter(token for text in training_texts for token in tokens(text))
    smoothed_total = counts.total() + len(counts) + 1
    for row in scored:
        doc_tokens = tokens(texts_by_id[row.doc_id])
        assert (row.n_tokens, row.n_known) == (
            len(doc_tokens),
            sum(token in counts for token in doc_tokens),
        )
        assert row.base_score == pytest.approx(
            sum(
                math.log10((counts[token] + 1) / smoothed_total) for token in doc_tokens
            )
        )
        assert -math.inf < row.score < 0
    return counts


def random_model(seed):
    rng = np.random.default_rng(seed)
    return MaxentModel(
        rng.integers(1, 50, (4, 4)),
        np.exp(rng.normal(0, 0.5, (64, 4))).astype(np.float32),
    )


@pytest.mark.parametrize("context", [[], [5], [3, 9, 14], [7, END]])
def test_next_symbol_probabilities_sum_to_one(context):
    log_probs = [
        random_model(1).log10_probabilities(np.array([*context, symbol], np.uint16))[-1]
        for symbol in range(16)
    ]
    assert np.power(10, log_probs).sum() == pytest.approx(1, abs=1e-5)


def test_score_is_independent_of_preceding_document():
    score = random_model(2).log10_probabilities
    two_texts = np.array([9, 8, END, 4, 2, END], np.uint16)
    assert score(two_texts)[3:] == pytest.approx(score(two_texts[3:]))


def test_pickle_round_trip_preserves_memory_alignment_and_scores():
    original = random_model(4)
    symbols = np.random.default_rng(4).integers(0, 16, 5000).astype(np.uint16)
    deserialized = pickle.loads(pickle.dumps(original))
    assert deserialized.factors.ctypes.data % 4096 == 0
    assert np.array_equal(
        deserialized.log10_probabilities(symbols), original.log10_probabilities(symbols)
    )


def test_feature_counts_estimate_log_likelihood_gradient():
    model = random_model(3)
    symbols = np.tile(np.array([5, 9, 5, 14, END], np.uint16), 20_000)
    observed, expected = np.zeros((2, model.factors.size), np.int64)
    model.tally(symbols, np.arange(len(symbols), dtype=np.uint64), observed, expected)
    base_log_prob = model.log10_probabilities(symbols[:5]).sum()
    for weight_index in range(model.factors.size):
        perturbed = random_model(3)
        perturbed.factors.ravel()[weight_index] *= math.exp(0.01)
        numerical_gradient = (
            (perturbed.log10_probabilities(symbols[:5]).sum() - base_log_prob)
            * math.log(10)
            / 0.01
        )
        assert (observed - expected)[weight_index] / 20_000 == pytest.approx(
            numerical_gradient, abs=0.04
        )


def test_edge_case_rows_are_scored_with_exact_training_counts(spark, model):
    rows = [*TRAINING_ROWS, (1, "never seen W3"), (1, "never seen W3")]
    scored = score_documents(make_corpus_df(spark, rows), model).collect()
    assert Counter(row.doc_id for row in scored) == Counter(
        doc_id for doc_id, _ in rows
    )
    counts = assert_base_metrics(
        scored, dict(rows), [text for _, text in TRAINING_ROWS]
    )
    symbols = model.alphabet.symbols(pa.array([token.encode() for token in counts]))
    expected_prior = np.bincount(symbols, [n + 1 for n in counts.values()], 64) + (
        np.arange(64) >= 32
    )
    assert expected_prior.tolist() == model.maxent.prior.ravel().tolist()


@pytest.mark.parametrize("head_size", [0, 30, 10_000])
def test_head_size_is_bounded_and_does_not_affect_scores(spark, model, head_size):
    top_tokens = lm_scoring._most_frequent_tokens(model.counts, head_size)
    documents = make_corpus_df(spark, TRAINING_ROWS[:20])
    assert min(head_size, model.n_distinct) / 2 <= len(top_tokens) <= head_size
    expected = [
        pytest.approx(tuple(row))
        for row in sorted(score_documents(documents, model).collect())
    ]
    assert (
        sorted(
            map(
                tuple,
                score_documents(documents, replace(model, head=top_tokens)).collect(),
            )
        )
        == expected
    )


def test_model_learns_word_order(spark, model):
    rng = random.Random(11)
    unseen_text = counting_text(rng)
    rows = [(1, unseen_text), (2, " ".join(rng.sample(unseen_text.split(), 60)))]
    ordered, shuffled = sorted(
        score_documents(make_corpus_df(spark, rows), model).collect()
    )
    assert ordered.base_score == pytest.approx(shuffled.base_score)
    assert (
        ordered.score > 0.6 * ordered.base_score > ordered.base_score > shuffled.score
    )


def test_distinguishes_rare_words_with_same_suffix_as_context_and_target(spark):
    # Synthetic texts. Only the seven single-letter words are frequent enough to get dedicated symbols.
    texts = ["a b c d e f g " * 3, "a walking b", "c talking d"] * 50
    trained_model = train_language_model(
        make_corpus_df(spark, numbered(texts)), width=4, table_bits=14, n_steps=2
    )
    eval_rows = [
        (1, "a walking"),
        (2, "a talking"),
        (3, "e walking b"),
        (4, "e talking b"),
    ]
    scores = [
        row.score
        for row in sorted(
            score_documents(make_corpus_df(spark, eval_rows), trained_model).collect()
        )
    ]
    assert scores[0] > scores[1] + 0.05 and scores[2] > scores[3] + 0.05


def test_training_words_have_unique_outcomes_and_probabilities_sum_to_one(model):
    leaves = model.vocabulary.leaves_of(
        model.counts.toArrow()["token"].combine_chunks(), model.alphabet
    )
    assert len(set(leaves)) == model.n_distinct
    outcomes = {*leaves, *model.vocabulary.leaves}
    log_probs = [
        model.maxent.log10_probabilities(np.array([leaves.max(), outcome]))[-1]
        for outcome in outcomes
    ]
    assert np.power(10, log_probs).sum() == pytest.approx(1, abs=1e-5)


def test_weights_are_independent_of_partitioning(spark, model, monkeypatch):
    monkeypatch.setattr(lm_scoring, "MIN_TOKENS_PER_TASK", 1)
    repartitioned_model = train_language_model(
        make_corpus_df(spark, TRAINING_ROWS[::-1], 5), **SMALL_MODEL_PARAMS
    )
    assert np.allclose(repartitioned_model.maxent.factors, model.maxent.factors)


def test_model_trained_on_empty_corpus_returns_finite_score(spark):
    (row,) = score_documents(
        make_corpus_df(spark, [(1, "a b")]),
        train_language_model(make_corpus_df(spark, []), n_steps=1),
    ).collect()
    assert (row.n_tokens, row.n_known, row.base_score) == (3, 0, 0)
    assert -math.inf < row.score < 0


def test_model_outperforms_unigram_baseline_on_held_out_sample(spark, sample_dir):
    texts = dict(read_sample_rows(sample_dir))
    scored = queries.language_model_scores(spark, sample_dir).collect()
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    assert sorted((row.doc_id, row.held_out) for row in scored) == [
        (doc_id, doc_id in held_out_ids) for doc_id in sorted(texts)
    ]
    counts = assert_base_metrics(
        scored, texts, [texts[doc_id] for doc_id in texts.keys() - held_out_ids]
    )
    assert {row.train_tokens for row in scored} == {counts.total()}
    held_out_rows = [row for row in scored if row.held_out]
    assert sum(row.score - row.base_score for row in held_out_rows) > 0.1 * sum(
        row.n_tokens for row in held_out_rows
    )
