"""Passage-level deduplication: remove passages that occur in an earlier document, using difference-cover anchors.

A difference cover modulo a period is a set of residues whose pairwise differences include every residue. For any two
positions, there is therefore a common shift smaller than the period that moves both onto cover positions. Two equal
windows thus contain the same shorter n-gram, or *anchor*, at cover positions of their documents, whatever their offsets.

Only these anchors are hashed across the whole corpus, about one per five words. Each anchor shared by two documents is
extended in both directions to the full windows containing it. A window is a duplicate if its 96-bit fingerprint also
occurs in a document with a smaller id. Documents are never compared pairwise, so cost is linear in the number of copies.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, when

from playatlas.llm.batches import (
    to_binary_array,
    rebatch_by_bytes,
    to_list_array,
    lengths_to_offsets,
    run_start_mask,
    splitmix64,
)
from playatlas.llm.corpus import map_batches, select_texts
from playatlas.llm.words import WordBatch, window_hashes

# Perfect difference sets (Singer, 1938), keyed by period. These are the sparsest possible covers.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
    73: (0, 1, 3, 7, 15, 31, 36, 54, 63),
    91: (0, 1, 3, 9, 27, 49, 56, 61, 77, 81),
}

# A longer period gives fewer but shorter anchors. Below this fraction of a window, too many would match by chance.
MIN_ANCHOR_SHARE = 0.4

OCCURRENCE_SCHEMA = "doc_id long, settled boolean"
CLEANED_SCHEMA = "doc_id long, text string, n_words long, n_removed long, spans array<struct<start: long, end: long>>"


def _is_in(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return pc.is_in(pa.array(values), pa.array(value_set)).to_numpy(
        zero_copy_only=False
    )


def _coverage_mask(starts: np.ndarray, width: int, size: int) -> np.ndarray:
    """Return a mask of length ``size`` that is true within any interval ``[start, start + width)``."""
    n_starts, n_ends = (
        np.bincount(np.clip(bound, 0, size), minlength=size + 1)
        for bound in (starts, starts + width)
    )
    return np.cumsum(n_starts - n_ends)[:-1] > 0


def _hash_occurrences(
    doc_ids: np.ndarray, hashes: dict[str, np.ndarray], settles_first: bool
) -> pa.RecordBatch:
    """Deduplicate hashes per document and flag duplicates found within the batch as ``settled``.

    Only a hash's first document in the batch needs to be compared with other batches. With ``settles_first``, that
    document also gets a ``settled`` row if another document in the batch has the same hash.
    """
    order = np.lexsort([doc_ids, hashes["hash"]])
    order = order[
        run_start_mask(doc_ids[order], *(part[order] for part in hashes.values()))
    ]
    is_first = run_start_mask(*(part[order] for part in hashes.values()))
    is_local_duplicate = ~is_first | (settles_first & np.roll(~is_first, -1))
    rows = np.concatenate([order[is_first], np.sort(order[is_local_duplicate])])
    columns = {
        name: column[rows] for name, column in (hashes | {"doc_id": doc_ids}).items()
    }
    return pa.record_batch(
        columns | {"settled": np.arange(len(rows)) >= is_first.sum()}
    )


def _remove_words(
    words: WordBatch, is_removed: np.ndarray
) -> dict[str, pa.Array | np.ndarray]:
    """Remove the flagged words and their trailing separators. Return the texts, word counts and removed spans."""
    boundaries = np.append(
        np.flatnonzero(run_start_mask(is_removed, words.owners)), len(words)
    )
    is_removed_run = is_removed[boundaries[:-1]]
    starts = boundaries[:-1][is_removed_run]
    ends = boundaries[1:][is_removed_run]
    text_idx = words.owners[starts]
    byte_starts = words.starts[starts]
    byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[ends], words.text_offsets[text_idx + 1]
    )
    retained_ranges = zip(
        np.append(0, byte_ends), np.append(byte_starts, len(words.data))
    )
    data = np.concatenate([words.data[start:end] for start, end in retained_ranges])
    span_offsets = np.searchsorted(text_idx, np.arange(len(words.offsets)))
    spans = pa.StructArray.from_arrays(
        [bound - words.offsets[text_idx] for bound in (starts, ends)], ["start", "end"]
    )
    return {
        "text": to_binary_array(
            data,
            words.text_offsets
            - lengths_to_offsets(byte_ends - byte_starts)[span_offsets],
        ).view(pa.string()),
        "n_words": words.counts,
        "n_removed": np.diff(lengths_to_offsets(ends - starts)[span_offsets]),
        "spans": to_list_array(spans, span_offsets),
    }


@dataclass(frozen=True)
class _RepeatedPassageFinder:
    """The three passes of passage deduplication. The last two read each text's duplicate hashes from ``marks``."""

    window: int
    period: int

    def _anchors(self, words: WordBatch) -> tuple[np.ndarray, np.ndarray]:
        width = self.window - self.period + 1
        starts = words.window_starts(width)
        in_cover = np.isin(np.arange(self.period), DIFFERENCE_COVERS[self.period])
        starts = starts[
            in_cover[(starts - words.offsets[words.owners[starts]]) % self.period]
        ]
        return starts, window_hashes(words.hashes, width)[starts].view(np.int64)

    def anchor(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Emit the hash occurrences of all anchors."""
        for chunk in rebatch_by_bytes(batch.drop_null() for batch in batches):
            words = WordBatch(chunk["text"])
            starts, hashes = self._anchors(words)
            yield _hash_occurrences(
                chunk["doc_id"].to_numpy()[words.owners[starts]],
                {"hash": hashes},
                settles_first=True,
            )

    def extend(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Emit the fingerprint occurrences of the windows that contain a shared anchor."""
        for chunk in rebatch_by_bytes(batches):
            words = WordBatch(chunk["text"])
            anchors, hashes = self._anchors(words)
            shared_anchors = anchors[
                _is_in(hashes, chunk["marks"].flatten().to_numpy())
            ]
            starts = words.window_starts(self.window)
            starts = starts[
                _coverage_mask(
                    shared_anchors - self.period + 1, self.period, len(words)
                )[starts]
            ]
            primary_hashes, check_hashes = (
                window_hashes(words.hashes, self.window, seed)[starts]
                for seed in (0, 1)
            )
            fingerprints = {
                "hash": primary_hashes.view(np.int64),
                "check": check_hashes.astype(np.int32),
            }
            yield _hash_occurrences(
                chunk["doc_id"].to_numpy()[words.owners[starts]],
                fingerprints,
                settles_first=False,
            )

    def remove(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Remove the windows whose hashes are listed in each text's ``marks``."""
        for chunk in rebatch_by_bytes(batches):
            words = WordBatch(chunk["text"])
            hash_lists = chunk["marks"].drop_null()
            has_duplicates = chunk["marks"].is_valid().to_numpy(zero_copy_only=False)
            candidate_words = WordBatch(chunk["text"].filter(has_duplicates))
            starts = candidate_words.window_starts(self.window)
            # Salt the hashes per text so that one text's duplicate hashes cannot match another text's windows.
            salts = splitmix64(np.arange(len(hash_lists), dtype=np.uint64))
            keys = (
                window_hashes(candidate_words.hashes, self.window)[starts]
                ^ salts[candidate_words.owners[starts]]
            )
            duplicate_keys = hash_lists.flatten().to_numpy().view(
                np.uint64
            ) ^ np.repeat(salts, hash_lists.value_lengths())
            is_removed = np.zeros(len(words), dtype=bool)
            duplicate_starts = starts[_is_in(keys, duplicate_keys)]
            is_removed[has_duplicates[words.owners]] = _coverage_mask(
                duplicate_starts, self.window, len(candidate_words)
            )
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"]} | _remove_words(words, is_removed)
            )


def _fingerprint_window(*fingerprint_cols: str) -> Window:
    """Partition by fingerprint, and ``settled`` rows also by id, so a hot key sends one row per batch to its task."""
    return Window.partitionBy(*fingerprint_cols, when(col("settled"), col("doc_id")))


def _with_repeated_hashes(
    texts: DataFrame, occurrences: DataFrame, is_duplicate: Column, how: str
) -> DataFrame:
    duplicates = occurrences.withColumn(
        "is_repeat", col("settled") | is_duplicate
    ).filter("is_repeat")
    hashes_by_doc = duplicates.groupBy(col("doc_id").alias("marked_id")).agg(
        collect_list("hash").alias("marks")
    )
    # Null-safe equality adds no not-null filter on texts, so the inner and outer joins can reuse the same shuffle.
    return texts.join(
        hashes_by_doc, col("doc_id").eqNullSafe(col("marked_id")), how
    ).drop("marked_id")


def remove_repeated_passages(documents: DataFrame, window: int = 50) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also occurs in a document with a smaller id.

    Windows are matched against the original input, and repeats within a document are ignored. For every row, return
    ``doc_id``, the remaining ``text`` with its formatting preserved, ``n_words``, ``n_removed`` and the removed
    ``spans`` as zero-based, end-exclusive word indices. Rows that share an id are not deduplicated against each other.
    Rows with a null id are excluded from matching and keep their full text.
    """
    period = max(
        period
        for period in DIFFERENCE_COVERS
        if window - period + 1 >= MIN_ANCHOR_SHARE * window
    )
    finder = _RepeatedPassageFinder(window, period)
    texts = select_texts(documents)

    # Which occurrences a batch flags as settled depends on row order, so sort to keep task retries deterministic.
    anchors = map_batches(
        texts.sortWithinPartitions("doc_id"),
        finder.anchor,
        f"hash long, {OCCURRENCE_SCHEMA}",
    )
    is_shared = F.min("doc_id").over(_fingerprint_window("hash")) < F.max(
        "doc_id"
    ).over(_fingerprint_window("hash"))
    candidates = _with_repeated_hashes(texts, anchors, is_shared, "inner")

    windows = map_batches(
        candidates, finder.extend, f"hash long, check int, {OCCURRENCE_SCHEMA}"
    )
    is_duplicate = col("doc_id") > F.min("doc_id").over(
        _fingerprint_window("hash", "check")
    )
    return map_batches(
        _with_repeated_hashes(texts, windows, is_duplicate, "left"),
        finder.remove,
        CLEANED_SCHEMA,
    )
