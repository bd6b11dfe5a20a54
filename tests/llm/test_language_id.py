import random
import zlib
from collections import Counter

import numpy as np
import pytest

from playatlas.llm import language_id, queries
from playatlas.llm.gru import N_SYMBOLS, PADDING, ByteTagger
from playatlas.llm.language_id import (
    identify_languages,
    language_spans,
    train_language_identifier,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    numbered,
    get_physical_plan,
    read_sample_rows,
)

# Two synthetic languages with identical letter frequencies, so only letter order distinguishes them.
SYLLABLES = {"up": ["abc", "def", "ghi"], "down": ["cba", "fed", "ihg"]}


def generate_text(language, n_words, seed=0):
    return " ".join(random.Random(seed).choices(SYLLABLES[language], k=n_words))


@pytest.fixture(scope="module")
def identifier(spark):
    rows = [
        (n, generate_text(language, 40, n), language, None)
        for n, language in enumerate(["up"] * 50 + ["down"] * 5)
    ]
    invalid_rows = [
        (None, None, "void", None),
        (1, "123", "digits", None),
        (2, "abc", None, None),
    ]
    return train_language_identifier(
        make_corpus_df(spark, rows + invalid_rows), n_steps=60
    )


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(12)
    tagger = ByteTagger(3, 4, rng, np.float64)
    segments = rng.integers(0, 3, (6, 5))
    labels = rng.integers(0, 3, 5)
    segments[4:, 0] = PADDING

    def compute_loss():
        return -np.log(
            tagger.probabilities(segments)[:, labels, np.arange(5)][segments != PADDING]
        ).mean()

    for weights, gradient in zip(tagger.parameters, tagger.gradients(segments, labels)):
        perturbation = rng.normal(0, 1e-7, weights.shape)
        if weights is tagger.inputs:
            perturbation[:, PADDING::N_SYMBOLS] = 0
        base_loss = compute_loss()
        weights += perturbation
        assert compute_loss() - base_loss == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-4, abs=0
        )
        weights -= perturbation


def test_padding_does_not_affect_probabilities():
    tagger = ByteTagger(2, 4, np.random.default_rng(13))
    segment = np.array([[97], [98], [99]])
    padded_probs = tagger.probabilities(np.vstack([segment, [[PADDING]] * 5]))
    assert padded_probs[:3] == pytest.approx(tagger.probabilities(segment))
    assert not padded_probs[3:].any()


def test_prediction_uses_byte_sequence_of_entire_text(spark, identifier):
    texts = [
        generate_text("up", 4),
        generate_text("down", 4).upper(),
        f"{generate_text('up', 10_000)} {generate_text('down', 30_000)}",
    ]
    predictions = identify_languages(
        make_corpus_df(spark, list(enumerate(texts))), identifier
    )
    rows = sorted(predictions.collect())
    assert identifier.languages == ("down", "up")
    assert [row.lang_pred for row in rows] == ["up", "down", "down"]
    assert rows[2].score == pytest.approx(0.75, abs=0.03)
    assert "Exchange" not in get_physical_plan(predictions)


def test_spans_label_every_byte(spark, identifier):
    rows = [
        (1, f"{generate_text('up', 64)} {generate_text('down', 32)}"),
        (2, None),
        (3, generate_text("up", 3)),
    ]
    labeled = language_spans(make_corpus_df(spark, rows), identifier).collect()
    spans_by_id = {doc_id: list(map(tuple, spans)) for doc_id, spans in labeled}
    assert spans_by_id == {
        1: [(0, 256, "up"), (256, 383, "down")],
        2: [],
        3: [(0, 11, "up")],
    }


def test_only_texts_without_letters_are_undetermined(spark, identifier):
    rows = [*numbered([*EDGE_CASE_TEXTS, "漢字", "🙂²"]), (None, "abc"), (None, "abc")]
    predictions = identify_languages(make_corpus_df(spark, rows), identifier).collect()
    expected = Counter(
        (doc_id, not any(map(str.isalpha, text or ""))) for doc_id, text in rows
    )
    assert (
        Counter((row.doc_id, row.lang_pred == "und") for row in predictions) == expected
    )
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0.5 <= row.score <= 1
        for row in predictions
    )


def test_model_trained_without_labels_predicts_undetermined(spark):
    documents = make_corpus_df(spark, [(1, "abc", None, None)])
    assert (
        identify_languages(documents, train_language_identifier(documents))
        .first()
        .lang_pred
        == "und"
    )


def test_training_sample_is_bounded_deduplicated_and_keeps_rare_languages(spark):
    rows = [
        (n, f"text {n}", "rare" if n < 2 else f"big{n % 2}", None) for n in range(2000)
    ]
    documents = make_corpus_df(spark, rows + [rows[0]] * 1000)
    assert Counter(
        language_id._sample_excerpts(documents, 9, 100, 0)["lang"].to_pylist()
    ) == {"big0": 9, "big1": 9, "rare": 2}
    assert Counter(
        language_id._sample_excerpts(documents, 9, 10, 0)["lang"].to_pylist()
    ) == {"big0": 4, "big1": 4, "rare": 2}


def test_held_out_sample_accuracy_meets_threshold(spark, sample_dir):
    labels = dict(read_sample_rows(sample_dir, "doc_id", "lang"))
    predictions = queries.predicted_languages(spark, sample_dir).collect()
    expected_split = [
        (doc_id, zlib.crc32(str(doc_id).encode()) % 4 == 2) for doc_id in sorted(labels)
    ]
    assert sorted((row.doc_id, row.held_out) for row in predictions) == expected_split
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        >= 0.98
    )
