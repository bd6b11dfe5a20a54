import math
import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from playatlas.llm import near_dedup, queries
from playatlas.llm.minhash import (
    BOTH,
    HASHES_PER_BAND,
    MinHashMatcher,
    ShingleSets,
    posterior_above,
)
from playatlas.llm.near_dedup import drop_near_duplicates, near_duplicate_groups
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    to_multiset,
    brute_force_components,
    make_corpus_df,
    apply_random_edits,
    numbered,
    generate_prose,
    read_sample_rows,
    shingles,
)


def brute_force_near_dedup(rows, width, threshold):
    components = brute_force_components(rows, width, threshold)
    return to_multiset(
        (
            doc_id,
            len(shingles(text, width)),
            components[doc_id],
            components[doc_id] == doc_id,
        )
        for doc_id, text in rows
    )


@pytest.mark.parametrize("exact", [False, True])
@pytest.mark.parametrize("width", [1, 3, 5])
def test_shingle_set_overlap_matches_word_ngram_overlap(width, exact):
    texts = [
        text or ""
        for text in [*EDGE_CASE_TEXTS, "a b a b a b c", "b a b c", "A B", "b a"]
    ]
    shingle_sets = ShingleSets(pa.array(texts), width, exact)
    for i, left_text in enumerate(texts):
        for j, right_text in enumerate(texts):
            common = shingles(left_text, width) & shingles(right_text, width)
            assert len(np.intersect1d(shingle_sets.of(i), shingle_sets.of(j))) == len(
                common
            )


def test_posterior_matches_beta_distribution_tail():
    grid = (np.arange(100_000) + 0.5) / 100_000
    for matches in (10, 24, 32):
        density = grid**matches * (1 - grid) ** (32 - matches)
        assert posterior_above(0.8, 32)[matches] == pytest.approx(
            density[grid > 0.8].sum() / density.sum(), rel=1e-4
        )


@pytest.mark.parametrize("threshold", [0.7, 0.8, 0.85])
@pytest.mark.parametrize("miss", [1e-2, 1e-6])
def test_false_negative_rate_at_threshold_is_within_bound(threshold, miss):
    matcher = MinHashMatcher(5, threshold, miss)
    prune_probability = sum(
        math.comb(n_hashes, matches)
        * threshold**matches
        * (1 - threshold) ** (n_hashes - matches)
        for n_hashes, min_matches in matcher.matches_needed.items()
        for matches in range(min_matches)
    )
    assert (
        prune_probability + (1 - threshold**HASHES_PER_BAND) ** matcher.n_bands <= miss
    )
    assert min(matcher.matches_needed.values()) > 0


def test_signature_agreement_follows_binomial_distribution():
    texts = [
        " ".join(f"{pair}-{n}" for n in range(shift, shift + 45))
        for pair in range(400)
        for shift in (0, 5)
    ]
    (signature_batch,) = MinHashMatcher(1, 0.8, 1e-6).sign(
        [pa.record_batch({"doc_id": np.arange(800), "text": texts})]
    )
    signatures = np.array(
        [list(signature) for signature in signature_batch["signature"].to_pylist()]
    )
    agreement = (signatures[::2] == signatures[1::2]).mean(axis=1)
    assert agreement.mean() == pytest.approx(0.8, abs=0.01)
    assert agreement.std() == pytest.approx(
        math.sqrt(0.8 * 0.2 / signatures.shape[1]), rel=0.15
    )


@pytest.mark.parametrize("block_documents", [near_dedup.BLOCK_DOCUMENTS, 16, 4])
def test_components_match_brute_force_near_threshold(
    spark, monkeypatch, block_documents
):
    monkeypatch.setattr(near_dedup, "BLOCK_DOCUMENTS", block_documents)
    rng = random.Random(3)
    base_docs = [generate_prose(rng, 100) for _ in range(3)]
    chain_words = generate_prose(rng, 400)
    boundary_words = [f"w{n}" for n in range(22)]
    texts = [
        apply_random_edits(rng, base_doc, rng.randrange(1, 5))
        for base_doc in base_docs
        for _ in range(70)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 7)]
    # These have 20, 17 and 16 shingles. Jaccard similarity to the first is exactly the threshold for the second, just below for the third.
    texts += [
        " ".join(boundary_words),
        " ".join(boundary_words[:19]),
        " ".join(boundary_words[4:]),
    ]
    rows = numbered(
        [*texts, *texts[:5], texts[5].upper(), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    )
    rows += [rows[0], (None, texts[0]), (None, None)]
    assert to_multiset(
        near_duplicate_groups(make_corpus_df(spark, rows), 3, 0.85)
    ) == brute_force_near_dedup(rows, 3, 0.85)


def test_tiles_cover_cross_component_pairs_once_and_skip_main_component_pairs(spark):
    columns = (
        "id AS doc_id",
        "7L AS bucket",
        "0 AS band",
        "40 AS n_members",
        f"{near_dedup.BLOCK_BYTES // 4} AS load",
    )
    members = spark.range(40).selectExpr(*columns)
    main_component = spark.range(25).selectExpr("id AS doc_id", "0L AS component")
    assignments = near_dedup._assign_cross_component_tiles(
        near_dedup._multi_component_buckets(members, main_component)
    ).collect()
    pairs = [
        sorted([left.doc_id, right.doc_id])
        for left, right in combinations(assignments, 2)
        if left.tile == right.tile and (left.side != right.side or left.side == BOTH)
    ]
    assert to_multiset(pairs) == to_multiset(
        pair for pair in combinations(range(40), 2) if pair[1] >= 25
    )


def test_tiles_find_edges_missed_by_pivot_comparison(spark, monkeypatch):
    """Force all texts into a single bucket whose pivot is not similar to any of them."""
    bucket_columns = (
        "doc_id",
        "7L AS bucket",
        "0 AS band",
        "91 AS n_members",
        "1 AS n_blocks",
        "1L AS pivot",
        "200000 AS load",
    )
    monkeypatch.setattr(
        near_dedup,
        "_bucket_members",
        lambda df, _: df.filter("doc_id <> 1").selectExpr(*bucket_columns),
    )
    rng = random.Random(19)
    base_docs = [generate_prose(rng, 100) for _ in range(3)]
    rows = [
        (1, "unlike any other"),
        *numbered(
            [
                apply_random_edits(rng, base_doc, rng.randrange(1, 4))
                for base_doc in base_docs * 30
            ]
        ),
    ]
    assert to_multiset(
        near_duplicate_groups(make_corpus_df(spark, rows), 3, 0.85)
    ) == brute_force_near_dedup(rows, 3, 0.85)


def test_candidate_pair_is_screened_only_in_first_matching_band():
    matcher = MinHashMatcher(3, 0.85, 1e-6)
    zero_signature = bytes(matcher.n_bands * HASHES_PER_BAND)
    two_band_mismatch = (b"\1" + bytes(HASHES_PER_BAND - 1)) * 2 + zero_signature[
        2 * HASHES_PER_BAND :
    ]
    assignments = {
        "tile": [2, 2, 3, 3],
        "band": [2, 2, 3, 3],
        "side": [BOTH] * 4,
        "component": [1, 2] * 2,
    }
    screened = matcher.screen(
        [
            pa.record_batch(
                assignments | {"signature": [zero_signature, two_band_mismatch] * 2}
            )
        ]
    )
    assert pa.Table.from_batches(screened)["band"].to_pylist() == [2, 2]


def test_large_near_duplicate_group_needs_few_tile_assignments_per_document(
    spark, monkeypatch
):
    rng = random.Random(4)
    assignment_counts = []
    original_connect = near_dedup._connect

    def connect_spy(components, assignments, *args):
        assignment_counts.append(assignments.count())
        return original_connect(components, assignments, *args)

    monkeypatch.setattr(near_dedup, "_connect", connect_spy)
    base_doc = generate_prose(rng, 150)
    documents = make_corpus_df(
        spark,
        [
            *((n, apply_random_edits(rng, base_doc, 1)) for n in range(3000)),
            (3000, " ".join(generate_prose(rng, 150))),
        ],
    )
    deduplicated = drop_near_duplicates(documents)
    assert deduplicated.columns == documents.columns
    assert to_multiset(deduplicated) == to_multiset(
        documents.filter("doc_id IN (0, 3000)")
    )
    assert sum(assignment_counts) < 10 * 3000


def test_sample_components_match_brute_force(spark, sample_dir):
    assert to_multiset(
        queries.near_duplicates(spark, sample_dir)
    ) == brute_force_near_dedup(read_sample_rows(sample_dir), 3, 0.85)
