import hashlib
import json
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from playatlas.llm import merges, queries
from playatlas.llm.bpe import (
    DEFAULT_TOKENIZER_FILE,
    Encoder,
    Vocabulary,
    decode_texts,
    encode_texts,
    load_vocabulary,
)
from playatlas.llm.merges import MergeList, sufficient_lookahead
from playatlas.llm.tokenization import decode_documents, encode_documents, round_trip
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    to_multiset,
    make_corpus_df,
    numbered,
    get_physical_plan,
    read_sample_rows,
)

EDGE_CASE_FRAGMENTS = [
    *"'stmd re1.\n\t  \x85\x1cé漢🙂²",
    "'ll",
    "'ve",
    "'re",
    "  ",
    "<|endoftext|>",
    "<|",
    "|>",
    " the",
]
TEXT_STRATEGY = st.lists(
    st.one_of(st.sampled_from(EDGE_CASE_FRAGMENTS), st.text(max_size=2)), max_size=40
).map("".join)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
    )


def reference_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def encode_to_lists(texts, block_bytes):
    tokens, offsets = encode_texts(
        load_vocabulary(), pa.array(texts, pa.string()), block_bytes
    )
    return [tokens[start:end].tolist() for start, end in zip(offsets[:-1], offsets[1:])]


@settings(deadline=None, max_examples=150)
@given(st.lists(TEXT_STRATEGY, max_size=8), st.sampled_from([7, 64, 10_000]))
def test_encode_matches_reference_across_block_sizes(library, texts, block_bytes):
    assert encode_to_lists(texts, block_bytes) == [
        reference_token_ids(library, text) for text in texts
    ]


@pytest.mark.parametrize(
    "alphabet",
    [
        EDGE_CASE_FRAGMENTS,
        "a",
        "ab",
        "etaoinsh",
        "0123456789",
        " ",
        " \n",
        "=-",
        "!'s",
        "漢字の",
    ],
)
def test_encode_matches_reference_for_long_texts_and_pieces(library, alphabet):
    text = "".join(random.Random(8).choices(alphabet, k=12_000))
    assert (
        encode_to_lists([text], 997)
        == encode_to_lists([text], 1 << 20)
        == [reference_token_ids(library, text)]
    )


def test_encode_matches_reference_across_unicode_range(library):
    code_points = [
        code_point
        for code_point in range(1, 0x32400, 7)
        if not 0xD800 <= code_point < 0xE000
    ]
    text = "".join(f"a{chr(code_point)}'s " for code_point in code_points)
    assert encode_to_lists([text], 1 << 20) == [reference_token_ids(library, text)]


def test_encoder_buffer_stays_bounded_for_long_word():
    vocabulary = load_vocabulary()
    rng = random.Random(9)
    encoder = Encoder(vocabulary)
    max_buffer_bytes = (
        vocabulary.merges.lookahead + vocabulary.merges.lengths.max() + 50
    )
    for _ in range(40):
        tokens, _ = encoder.feed(
            bytes(rng.choices(b"etaoinsh", k=1000)), np.zeros(0, np.int64)
        )
        assert len(tokens) and len(encoder.held) <= max_buffer_bytes < 1000


def test_lookahead_covers_right_to_left_merge_chain():
    chain = [(3, 4, 5), (2, 3, 6), (1, 2, 7), (0, 1, 8)]
    assert sufficient_lookahead(chain, [1] * 5 + [2] * 4) == 4
    assert sufficient_lookahead(chain[::-1], [1] * 5 + [2] * 4) == 1


@pytest.mark.parametrize("seed", range(20))
def test_lookahead_is_sufficient_for_random_merge_lists(monkeypatch, seed):
    rng = random.Random(seed)
    vocab = ["a", "b", "c"]
    rules = []
    while len(rules) < 25:
        left, right = (int(len(vocab) * rng.random() ** 2) for _ in range(2))
        if vocab[left] + vocab[right] not in vocab:
            rules.append((left, right, len(vocab)))
            vocab.append(vocab[left] + vocab[right])
    merge_list = MergeList(rules, list(map(len, vocab)))
    piece = np.array(rng.choices(range(3), k=250))
    unwindowed_tokens, _ = merge_list.apply(piece, np.array([0, 250]))
    monkeypatch.setattr(merges, "SHORT_PIECE", 0)
    monkeypatch.setattr(merges, "WINDOW_BYTES", 1)
    assert (
        merge_list.apply(piece, np.array([0, 250]))[0].tolist()
        == unwindowed_tokens.tolist()
    )


@settings(deadline=None)
@given(
    st.lists(st.one_of(st.integers(90, 255), st.integers(0, 50_300), st.just(50_256))),
    st.integers(1, 5),
)
def test_decode_matches_reference_for_arbitrary_ids(library, ids, block_tokens):
    texts = decode_texts(
        load_vocabulary(),
        np.array(ids * 2, np.int32),
        np.arange(3) * len(ids),
        block_tokens,
    )
    assert texts.to_pylist() == [library.decode(ids, skip_special_tokens=False)] * 2


def test_rejects_unsupported_tokenizer_config(library):
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary(json.loads(library.to_str()) | {"normalizer": {"type": "Lowercase"}})


def test_round_trip_is_lossless_for_edge_case_rows(spark, library):
    rows = [
        *numbered([*EDGE_CASE_TEXTS, "a<|endoftext|>b"]),
        (None, "no id"),
        (1, "twice"),
        (1, "twice"),
    ]
    documents = make_corpus_df(spark, rows)
    vocabulary = load_vocabulary()
    decoded = decode_documents(encode_documents(documents, vocabulary), vocabulary)
    assert to_multiset(decoded) == to_multiset(
        (doc_id, text or "") for doc_id, text in rows
    )
    assert "Exchange" not in get_physical_plan(decoded)
    actual = [
        (row.doc_id, tuple(row.token_ids), row.lossless)
        for row in round_trip(documents, vocabulary).collect()
    ]
    assert to_multiset(actual) == to_multiset(
        (doc_id, tuple(reference_token_ids(library, text)), True)
        for doc_id, text in rows
    )


def test_decode_skips_null_and_unknown_ids(spark):
    encoded = spark.createDataFrame(
        [(1, None), (2, [64, None, -5, 99_999, 65])],
        "doc_id long, token_ids array<int>",
    )
    assert dict(decode_documents(encoded, load_vocabulary()).collect()) == {
        1: "",
        2: "ab",
    }


def test_sample_digests_match_reference(spark, sample_dir, library):
    def build_expected_row(doc_id, text):
        ids = reference_token_ids(library, text)
        payloads = (
            np.array(ids, "<u4").tobytes(),
            library.decode(ids, skip_special_tokens=False).encode(),
        )
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(payload).hexdigest() for payload in payloads),
        )

    assert to_multiset(queries.token_round_trip(spark, sample_dir)) == to_multiset(
        build_expected_row(*row) for row in read_sample_rows(sample_dir)
    )
