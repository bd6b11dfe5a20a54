"""Executor-side near-duplicate detection: compute MinHash signatures, prune candidate pairs and verify matches.

Candidates are grouped into *tiles* of bounded size. Each tile row holds a document with its ``signature``, current
``component`` and ``side``. Candidate pairs combine a left row with a right row of the same tile. They are generated
only inside the task, which emits just the edges needed to connect the matching documents.
"""

import math
from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from playatlas.llm.batches import (
    to_binary_array,
    to_byte_buffer,
    rebatch_by_bytes,
    lengths_to_offsets,
    slices_by_size,
    concat_ranges,
    run_start_mask,
    splitmix64,
    align_batches_to_groups,
)
from playatlas.llm.words import WordBatch, window_hashes

LEFT, BOTH, RIGHT = 0, 1, 2

HASHES_PER_BAND = 6
HASHES_PER_ROUND = 32
PAIRS_PER_BATCH = 1 << 15


def posterior_above(threshold: float, n_compared: int) -> np.ndarray:
    """Return P(similarity >= ``threshold``) under a uniform prior, indexed by the number of matching hashes.

    After m matches the posterior is Beta(m + 1, n - m + 1). Its upper tail equals P(Binomial(n + 1, threshold) <= m).
    """
    binomial = np.ones(1)
    for _ in range(n_compared + 1):
        binomial = np.convolve(binomial, [1 - threshold, threshold])
    return np.cumsum(binomial)[:-1]


def _dense_window_ids(numbers: np.ndarray, width: int) -> np.ndarray:
    """Assign a dense, collision-free id to each distinct window of ``width`` word ids."""
    ids = numbers
    for step in range(1, width):
        ids = (
            pa.array(ids[:-1].astype(np.int64) << 32 | numbers[step:])
            .dictionary_encode()
            .indices.to_numpy()
        )
    return ids


class ShingleSets:
    """The sorted, distinct shingles of each text, concatenated in ``values``.

    Shingles are 64-bit hashes that are stable across batches or, with ``exact``, collision-free batch-local ids.
    """

    def __init__(self, texts: pa.Array, width: int, exact: bool = False):
        words = WordBatch(pc.ascii_lower(texts))
        symbols = words.numbered[0] + 1 if exact else words.hashes
        # Zero-pad each text so that one with fewer than `width` words still yields a single shingle.
        padded = np.insert(symbols, np.repeat(words.offsets[1:], width - 1), 0)
        counts = np.maximum(words.counts - width + 1, words.counts > 0)
        starts = concat_ranges(
            words.offsets[:-1] + (width - 1) * np.arange(len(texts)), counts
        )
        shingles = (_dense_window_ids if exact else window_hashes)(padded, width)[
            starts
        ]
        offsets = lengths_to_offsets(counts)
        for text_shingles in np.split(shingles, offsets[1:-1]):
            text_shingles.sort()
        distinct = np.flatnonzero(
            run_start_mask(shingles, np.repeat(np.arange(len(texts)), counts))
        )
        self.values = shingles[distinct]
        self.offsets = np.searchsorted(distinct, offsets)
        self.sizes = np.diff(self.offsets)

    def of(self, text_idx: int) -> np.ndarray:
        """Return the shingles of the text at ``text_idx``."""
        return self.values[self.offsets[text_idx] : self.offsets[text_idx + 1]]


class _Signatures:
    """MinHash signatures of a batch of tile rows, split by pruning round and packed into one key per LSH band."""

    def __init__(self, batch: pa.RecordBatch):
        hashes = to_byte_buffer(batch["signature"])[0].reshape(len(batch), -1)
        starts = range(0, hashes.shape[1], HASHES_PER_ROUND)
        self.by_look = [
            hashes[:, start : start + HASHES_PER_ROUND].copy() for start in starts
        ]
        self._by_band = (
            hashes.reshape(len(batch), -1, HASHES_PER_BAND)
            @ 256 ** np.arange(HASHES_PER_BAND)
        ).T.copy()
        self._tile_bands = batch["band"].to_numpy()

    def meeting_first(self, pairs: np.ndarray) -> np.ndarray:
        """Return the indices of pairs that collide in no band before their tile's. Other tiles handle the rest."""
        indices = np.arange(pairs.shape[1])
        tile_bands = self._tile_bands[pairs[0]]
        for band, keys in enumerate(self._by_band[: tile_bands.max(initial=0)]):
            indices = indices[
                np.not_equal(*keys.take(pairs.take(indices, axis=1)))
                | (tile_bands[indices] <= band)
            ]
        return indices


class MinHashMatcher:
    """Banded MinHash with sequential Bayesian pruning (Satuluri and Parthasarathy, 2012).

    ``miss_probability`` bounds the false negative rate for a pair exactly at the threshold, and is split evenly between
    banding and pruning. The rate is far lower for more similar pairs. Only one byte of each MinHash value is stored:
    collisions between these bytes can only overestimate similarity.
    """

    def __init__(self, shingle_words: int, threshold: float, miss_probability: float):
        if not (shingle_words >= 1 and 0 < threshold < 1 and 0 < miss_probability < 1):
            raise ValueError(
                "shingles need a word, and the threshold and miss probability must lie between 0 and 1"
            )
        self._width = shingle_words
        self._threshold = Fraction(threshold).limit_denominator()
        self.n_bands = math.ceil(
            math.log(miss_probability / 2) / math.log1p(-(threshold**HASHES_PER_BAND))
        )
        self._n_hashes = self.n_bands * HASHES_PER_BAND
        sample_sizes = [
            *range(HASHES_PER_ROUND, self._n_hashes, HASHES_PER_ROUND),
            self._n_hashes,
        ]
        # For a pair at the threshold, the posterior falls below p with probability at most p / (1 - threshold).
        min_posterior = miss_probability / 2 / len(sample_sizes) * (1 - threshold)
        self.matches_needed = {
            n: int((posterior_above(threshold, n) < min_posterior).sum())
            for n in sample_sizes
        }

    def sign(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compute each text's ``n_shingles``, ``n_bytes``, 128-bit shingle set ``digest`` and MinHash ``signature``."""
        *multipliers, mixer = (
            splitmix64(np.arange(self._n_hashes + 1, dtype=np.uint64)).astype(np.uint32)
            | 1
        )
        for batch in rebatch_by_bytes(batches, 1 << 19):
            sets = ShingleSets(batch["text"], self._width)
            shingles, nonempty = (
                splitmix64(sets.values).astype(np.uint32),
                sets.sizes > 0,
            )
            minima = np.zeros((len(batch), self._n_hashes), np.uint32)
            starts = sets.offsets[:-1][nonempty]
            minima[nonempty] = np.transpose(
                [
                    np.minimum.reduceat(shingles * factor, starts)
                    for factor in multipliers
                ]
            )
            signatures = (minima * mixer >> 24).astype(np.uint8)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": sets.sizes,
                    "n_bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
                    "digest": [
                        xxhash.xxh3_128_digest(sets.of(text_idx))
                        for text_idx in range(len(batch))
                    ],
                    "signature": to_binary_array(
                        signatures.ravel(), self._n_hashes * np.arange(len(batch) + 1)
                    ),
                }
            )

    def _pruned(self, signatures: _Signatures, pairs: np.ndarray) -> np.ndarray:
        """Compare signatures in rounds, dropping each pair as soon as its posterior falls below the cutoff."""
        matches = np.zeros(pairs.shape[1], dtype=np.int32)
        for round_idx, (hashes, min_matches) in enumerate(
            zip(signatures.by_look, self.matches_needed.values())
        ):
            matches += np.equal(*hashes.take(pairs, axis=0)).sum(axis=1, dtype=np.uint8)
            keep_idx = np.flatnonzero(matches >= min_matches)
            if round_idx == 0:
                # Deduplicating across tiles is cheap now: dissimilar pairs are gone and similar ones collide early.
                keep_idx = keep_idx[
                    signatures.meeting_first(pairs.take(keep_idx, axis=1))
                ]
            pairs = pairs.take(keep_idx, axis=1)
            matches = matches[keep_idx]
        return pairs

    def _survivors(
        self, batch: pa.RecordBatch, predicate: Callable[[np.ndarray], np.ndarray]
    ) -> Iterator[np.ndarray]:
        """Yield the pairs that pass pruning as 2 x n arrays of row indices, ordered by the left index.

        ``batch`` must be sorted by tile and side. ``predicate`` filters each slice of pairs just before it is compared.
        """
        sides = batch["side"].to_numpy()
        signatures = _Signatures(batch)
        rows = np.arange(len(batch))
        tiles = 3 * np.cumsum(run_start_mask(batch["tile"].to_numpy()))
        starts = np.maximum(rows + 1, np.searchsorted(tiles + sides, tiles + BOTH))
        counts = np.where(
            sides == RIGHT, 0, np.searchsorted(tiles, tiles, "right") - starts
        )
        for chunk in slices_by_size(lengths_to_offsets(counts), PAIRS_PER_BATCH):
            pairs = np.stack(
                [
                    np.repeat(rows[chunk], counts[chunk]),
                    concat_ranges(starts[chunk], counts[chunk]),
                ]
            )
            yield self._pruned(signatures, pairs.compress(predicate(pairs), axis=1))

    def screen(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Keep the rows with at least one pair that passes pruning. Texts are fetched only for these rows."""
        for batch in align_batches_to_groups(batches, "tile"):
            components, is_candidate = batch["component"].to_numpy(), np.zeros(
                len(batch), dtype=bool
            )

            def needs_comparison(pairs: np.ndarray) -> np.ndarray:
                return np.not_equal(*components.take(pairs)) & ~np.logical_and(
                    *is_candidate.take(pairs)
                )

            for pairs in self._survivors(batch, needs_comparison):
                is_candidate[pairs] = True
            yield batch.filter(is_candidate)

    def _is_similar(
        self, sets: ShingleSets, row: int, candidates: np.ndarray, scratch: np.ndarray
    ) -> np.ndarray:
        """Test the exact Jaccard similarity of ``row`` to each candidate. ``scratch`` has one slot per shingle id."""
        scratch[sets.of(row)] = row
        sizes = sets.sizes[candidates]
        is_shared = (
            scratch[sets.values[concat_ranges(sets.offsets[candidates], sizes)]] == row
        )
        overlap = np.add.reduceat(
            is_shared, lengths_to_offsets(sizes)[:-1], dtype=np.int64
        )
        return (
            overlap * self._threshold.denominator
            >= (sets.sizes[row] + sizes - overlap) * self._threshold.numerator
        )

    def confirm(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Verify candidate pairs by exact Jaccard similarity and emit ``(source, target)`` edges between components."""
        for batch in align_batches_to_groups(rebatch_by_bytes(batches), "tile"):
            sets = ShingleSets(batch["text"], self._width, exact=True)
            scratch = np.full(sets.values.max(initial=0) + 1, -1, dtype=np.int32)
            components, edges = batch["component"].to_numpy().copy(), []
            for pairs in self._survivors(
                batch, lambda pairs: np.not_equal(*components.take(pairs))
            ):
                left_rows, right_rows = pairs[:, sets.sizes[pairs].all(axis=0)]
                starts = np.flatnonzero(run_start_mask(left_rows))
                for row, candidates in zip(
                    left_rows[starts], np.split(right_rows, starts[1:])
                ):
                    candidates = candidates[components[candidates] != components[row]]
                    matched = np.unique(
                        components[
                            candidates[self._is_similar(sets, row, candidates, scratch)]
                        ]
                    )
                    edges += [(components[row], target) for target in matched]
                    components[np.isin(components, matched)] = components[row]
            sources, targets = np.array(edges, dtype=np.int64).reshape(-1, 2).T
            yield pa.record_batch({"source": sources, "target": targets})
