import hashlib
import random

import pytest

from playatlas.llm import queries
from playatlas.llm.passages import DIFFERENCE_COVERS, remove_repeated_passages
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    to_multiset,
    make_corpus_df,
    numbered,
    get_physical_plan,
    generate_prose,
    read_sample_rows,
    split_words,
)


def brute_force_passage_dedup(rows, width):
    """Yield (doc_id, word count, removed word positions, remaining text) for each row."""

    def sliding_windows(words):
        return [
            tuple(words[start : start + width])
            for start in range(len(words) - width + 1)
        ]

    min_id_by_window = {}
    for doc_id, text in rows:
        for window in sliding_windows(split_words(text)) if doc_id is not None else []:
            min_id_by_window[window] = min(doc_id, min_id_by_window.get(window, doc_id))
    for doc_id, text in rows:
        words = split_words(text)
        starts = [
            pos
            for pos, window in enumerate(sliding_windows(words))
            if doc_id is not None and min_id_by_window[window] < doc_id
        ]
        removed_positions = {
            start + offset for start in starts for offset in range(width)
        }
        yield doc_id, len(words), frozenset(removed_positions), " ".join(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )


def collect_cleaned_rows(cleaned):
    for row in cleaned.collect():
        removed_positions = frozenset(pos for span in row.spans for pos in range(*span))
        assert row.n_removed == len(removed_positions)
        yield row.doc_id, row.n_words, removed_positions, " ".join(
            split_words(row.text)
        )


@pytest.mark.parametrize("period", DIFFERENCE_COVERS)
def test_difference_cover_generates_all_residues(period):
    assert {
        (a - b) % period
        for a in DIFFERENCE_COVERS[period]
        for b in DIFFERENCE_COVERS[period]
    } == set(range(period))


def test_detects_passages_at_any_offset_only_when_min_length_is_met(spark):
    rng, texts = random.Random(5), []
    for offset in range(62):
        for length in (49, 50, 51):
            passage = [f"{offset}.{length}.{n}" for n in range(length)]
            for copy_index, prefix_length in enumerate((rng.randrange(31), offset)):
                texts.append(
                    " ".join(
                        [f"before{copy_index}"] * prefix_length
                        + passage
                        + [f"after{copy_index}"] * rng.randrange(3)
                    )
                )
    rows = numbered([*texts, *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS])
    rows += [rows[2], (rows[8][0], texts[3]), (None, texts[2]), (None, None)]
    cleaned = remove_repeated_passages(
        make_corpus_df(spark, random.Random(6).sample(rows, len(rows)), 5)
    )
    assert to_multiset(collect_cleaned_rows(cleaned)) == to_multiset(
        brute_force_passage_dedup(rows, 50)
    )
    assert "ReusedExchange" in get_physical_plan(cleaned)


@pytest.mark.parametrize("window", [1, 6, 12])
def test_overlapping_passages_across_documents_match_brute_force(spark, window):
    rng = random.Random(window)
    rows = numbered(
        [
            " ".join(generate_prose(rng, rng.randrange(60), vocabulary=2))
            for _ in range(80)
        ]
    )
    assert to_multiset(
        collect_cleaned_rows(
            remove_repeated_passages(make_corpus_df(spark, rows), window)
        )
    ) == to_multiset(brute_force_passage_dedup(rows, window))


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [(1, "a b c a b c"), (2, " Title\n\na  b\tc rest,\n  indented a b c")]
    cleaned = remove_repeated_passages(make_corpus_df(spark, rows), window=3)
    assert dict(cleaned.select("doc_id", "text").collect()) == {
        1: "a b c a b c",
        2: " Title\n\nrest,\n  indented ",
    }


def test_sample_passage_dedup_matches_brute_force(spark, sample_dir):
    expected = [
        (
            doc_id,
            n_words,
            len(removed_positions),
            hashlib.sha256(remaining_text.encode()).hexdigest(),
        )
        for doc_id, n_words, removed_positions, remaining_text in brute_force_passage_dedup(
            read_sample_rows(sample_dir), 50
        )
    ]
    assert to_multiset(queries.repeated_passages(spark, sample_dir)) == to_multiset(
        expected
    )
