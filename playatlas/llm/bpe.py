"""A streaming byte-level BPE encoder and decoder whose state size is independent of the text length."""

import codecs
import functools
import json
import os
from collections.abc import Mapping
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from playatlas.llm.batches import to_binary_array, to_byte_buffer, to_list_array
from playatlas.llm.merges import MergeList
from playatlas.llm.pieces import PreTokenizer

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"

# Input bytes per streaming step. Merges run once per distinct pre-token in a block, so larger blocks save work,
# but the intermediate arrays take over 20x the block size.
BLOCK_BYTES = 1 << 20

# Bytes that a byte-level vocabulary represents as themselves. The rest map to code points starting at U+0100.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


def _require_plain_byte_level(description: Mapping[str, Any]) -> None:
    model = description["model"]
    pre_config = description["pre_tokenizer"] or {}
    unsupported = [
        description["normalizer"],
        pre_config.get("add_prefix_space"),
        not pre_config.get("use_regex", True),
    ]
    unsupported += map(
        model.get,
        ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"),
    )
    unsupported += [
        token[flag]
        for token in description["added_tokens"]
        for flag in ("single_word", "lstrip", "rstrip")
    ]
    if (model["type"], pre_config.get("type")) != ("BPE", "ByteLevel") or any(
        unsupported
    ):
        raise ValueError(
            "only plain byte-level BPE is supported, without normalization, affixes or dropout"
        )


class Vocabulary:
    """A tokenizer's tokens and merge rules, parsed from the Hugging Face ``tokenizers`` JSON format."""

    def __init__(self, description: Mapping[str, Any]):
        _require_plain_byte_level(description)
        ids = description["model"]["vocab"]
        self.special_ids = {
            token["content"]: token["id"] for token in description["added_tokens"]
        }
        unprintable = sorted(set(range(256)) - set(PRINTABLE_BYTES))
        char_to_byte = {0x100 + index: byte for index, byte in enumerate(unprintable)}
        id_to_bytes = {
            token_id: token.translate(char_to_byte).encode("latin-1")
            for token, token_id in ids.items()
        }
        byte_to_id = {
            content[0]: token_id
            for token_id, content in id_to_bytes.items()
            if len(content) == 1
        }
        self._byte_tokens = np.array([byte_to_id[byte] for byte in range(256)])
        id_to_bytes |= {
            token_id: content.encode() for content, token_id in self.special_ids.items()
        }
        contents = [
            id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)
        ]
        self.contents = pa.array(contents, pa.binary())
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in description["model"]["merges"]
        ]
        merges = [(ids[left], ids[right], ids[left + right]) for left, right in pairs]
        self.merges = MergeList(merges, list(map(len, contents)))
        self.splitter = PreTokenizer(self.special_ids)

    def __len__(self) -> int:
        return len(self.contents)

    def tokens_of(self, pre_tokens: pa.Array) -> np.ndarray:
        """Encode pre-tokens as a flat array of token ids. A pre-token matching a special token maps to its id."""
        encoded = pre_tokens.dictionary_encode()
        data, offsets = to_byte_buffer(encoded.dictionary)
        merged = to_list_array(*self.merges.apply(self._byte_tokens[data], offsets))
        special_tokens = pa.array(
            [[token_id] for token_id in self.special_ids.values()], merged.type
        )
        special_indices = pc.index_in(
            encoded.dictionary, pa.array(map(str.encode, self.special_ids), pa.binary())
        )
        rows = pc.coalesce(pc.add(special_indices, len(merged)), np.arange(len(merged)))
        return (
            pa.concat_arrays([merged, special_tokens])
            .take(rows.take(encoded.indices))
            .flatten()
            .to_numpy()
        )


@functools.cache
def _read_vocabulary(path: Path) -> Vocabulary:
    return Vocabulary(json.loads(path.read_bytes()))


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load a tokenizer file on the driver. Defaults to ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"name a tokenizer file, or set TOKENIZER_DIR to the folder that holds {DEFAULT_TOKENIZER_FILE}"
        )
    return _read_vocabulary(
        Path(path)
        if path
        else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
    )


class Encoder:
    """Streaming encoder for UTF-8 texts that emits each token once no further input can change it.

    Between calls it buffers the lookahead and some left context, a few hundred bytes. The input may be split at any
    byte, even inside a character or a special token.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._n_context = 0
        self.held = b""

    def feed(
        self, block: bytes, text_ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode a block. Return the stable tokens and ``text_ends`` converted from byte offsets to token offsets."""
        pre_tokenizer = self._vocabulary.splitter
        merges = self._vocabulary.merges
        buffer = self.held + block
        text_ends = text_ends + len(self.held)
        boundaries = pre_tokenizer.cuts(buffer, text_ends)
        boundaries = np.append(
            self._n_context,
            boundaries[np.searchsorted(boundaries, self._n_context, "right") :],
        )
        tokens = self._vocabulary.tokens_of(
            to_binary_array(np.frombuffer(buffer, np.uint8), boundaries)
        )
        token_ends = self._n_context + np.cumsum(merges.lengths.take(tokens))

        last_text_end = text_ends.max(initial=0)
        stable_end = max(
            last_text_end, len(buffer) - pre_tokenizer.reach - merges.lookahead
        )
        n_stable = np.searchsorted(token_ends, stable_end, "right")
        emitted_end = token_ends[n_stable - 1] if n_stable else self._n_context
        self._n_context = min(pre_tokenizer.reach, emitted_end - last_text_end)
        self.held = buffer[emitted_end - self._n_context :]
        return tokens[:n_stable], np.searchsorted(token_ends, text_ends, "right")


class Decoder:
    """Streaming decoder from tokens to text. Between calls it buffers only an incomplete UTF-8 sequence.

    Invalid bytes are replaced with U+FFFD, and out-of-vocabulary ids are skipped.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._contents = vocabulary.contents
        self._characters = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, tokens: np.ndarray) -> str:
        """Decode tokens and return the characters they complete."""
        valid_tokens = tokens[(tokens >= 0) & (tokens < len(self._contents))]
        return self._characters.decode(
            to_byte_buffer(self._contents.take(valid_tokens))[0].tobytes()
        )

    def finish(self) -> str:
        """Flush any buffered bytes and reset the decoder for the next text."""
        return self._characters.decode(b"", final=True)


def encode_texts(
    vocabulary: Vocabulary, texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> tuple[np.ndarray, ...]:
    """Encode texts, returning a flat token array and the offsets of the texts within it."""
    data, offsets = to_byte_buffer(texts)
    encoder = Encoder(vocabulary)
    emitted = []
    token_offsets = [[0]]
    n_emitted = 0
    for start in range(0, len(data) + 1, block_bytes):
        text_ends = offsets[1:][
            slice(*np.searchsorted(offsets[1:], [start, start + block_bytes]))
        ]
        tokens, token_ends = encoder.feed(
            data[start : start + block_bytes].tobytes(), text_ends - start
        )
        emitted.append(tokens)
        token_offsets.append(n_emitted + token_ends)
        n_emitted += len(tokens)
    return np.concatenate(emitted), np.concatenate(token_offsets)


def decode_texts(
    vocabulary: Vocabulary,
    tokens: np.ndarray,
    offsets: np.ndarray,
    block_tokens: int = BLOCK_BYTES // 4,
) -> pa.Array:
    """Decode the tokens between each pair of consecutive offsets into a text."""
    decoder, texts = Decoder(vocabulary), []
    for start, end in zip(offsets[:-1], offsets[1:]):
        chunks = [
            decoder.feed(tokens[pos : min(pos + block_tokens, end)])
            for pos in range(start, end, block_tokens)
        ]
        texts.append("".join([*chunks, decoder.finish()]))
    return pa.array(texts, pa.string())
