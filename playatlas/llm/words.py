"""Whitespace tokenization, as Spark expressions and as vectorized array operations within a task."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import array_remove, coalesce, lit, split

from playatlas.llm.batches import (
    to_binary_array,
    to_byte_buffer,
    concat_ranges,
    splitmix64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"


def split_words(text: Column | str) -> Column:
    """Split a text into words on ASCII whitespace. Null produces an empty array."""
    return array_remove(split(coalesce(text, lit("")), WHITESPACE_PATTERN), "")


class WordBatch:
    """The words of a batch of texts, stored as offsets into one contiguous byte buffer.

    Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` has ``counts[t]`` words starting at word ``offsets[t]``.
    """

    def __init__(self, texts: pa.Array):
        self.data, self.text_offsets = to_byte_buffer(texts)
        in_word = np.zeros(len(self.data) + 2, dtype=bool)
        in_word[1:-1] = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        is_boundary = in_word[1:] != in_word[:-1]
        is_boundary[self.text_offsets] = True
        self.starts = np.flatnonzero(is_boundary & in_word[1:])
        self.ends = np.flatnonzero(is_boundary & in_word[:-1])
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """The dictionary encoding of the words: an index per word, and the distinct words as a binary array."""
        words_and_gaps = to_binary_array(
            self.data, np.append(0, np.column_stack([self.starts, self.ends]))
        )
        encoded = words_and_gaps.take(
            np.arange(1, 2 * len(self), 2)
        ).dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, stable across batches."""
        indices, dictionary = self.numbered
        word_bytes = dictionary.to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(dictionary)
        ).take(indices)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of each window of ``width`` words that fits within a single text."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.counts - width + 1, 0))


def window_hashes(hashes: np.ndarray, width: int, seed: int = 0) -> np.ndarray:
    """Hash the sliding window of ``width`` hashes starting at each position. Windows are built by repeated doubling."""
    hashes = np.append(hashes, np.zeros(width - 1, np.uint64)) ^ np.uint64(seed)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = splitmix64(hashes[:-step]) + hashes[step:]
        current_width += step
    return hashes
