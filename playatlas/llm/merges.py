"""Merge stage of byte-level BPE: apply ranked merge rules within each pre-tokenized piece."""

import heapq
from collections.abc import Iterator, Sequence
from functools import cached_property

import numpy as np
import pandas as pd

from playatlas.llm.batches import lengths_to_offsets, concat_ranges

NO_TOKEN = -1

# Maximum piece length in bytes for the vectorized path, whose cost is quadratic in the piece length.
SHORT_PIECE = 256

# Sliding window size in bytes for longer pieces, excluding the lookahead.
WINDOW_BYTES = 4096


def sufficient_lookahead(
    merges: Sequence[tuple[int, int, int]], lengths: Sequence[int]
) -> int:
    """Return the number of bytes that must follow a token to guarantee that further input cannot change it.

    Further input directly affects only the last token, through a merge with that token on the left. The change
    propagates to the previous token only through a later merge whose right operand starts with the affected token.
    The lookahead is the maximum number of bytes covered by such a chain of merges of increasing rank.
    """
    affected_bytes: dict[int, int] = {}
    left_child: dict[int, int] = {}
    for left, right, merged in merges:
        if merged in left_child or any(
            lengths[token] > 1 and token not in left_child for token in (left, right)
        ):
            raise ValueError(
                "every token must be made by a single merge, and before any merge that uses it"
            )
        trailing_bytes, prefix = 0, right
        while prefix is not None:
            trailing_bytes = max(trailing_bytes, affected_bytes.get(prefix, 0))
            prefix = left_child.get(prefix)
        affected_bytes[left] = max(
            affected_bytes.get(left, 0), trailing_bytes + lengths[left]
        )
        left_child[merged] = left
    return max(affected_bytes.values(), default=0)


class MergeList:
    """BPE merge rules as ``(left, right, merged)`` token ids, highest priority first. ``lengths`` are in bytes."""

    def __init__(self, merges: Sequence[tuple[int, int, int]], lengths: Sequence[int]):
        self.lookahead = sufficient_lookahead(merges, lengths)
        self.lengths = np.array(lengths)
        left_ids, right_ids, self._merged = (
            np.array(merges, dtype=np.int64).reshape(-1, 3).T
        )
        self._pairs = pd.Index(left_ids << 32 | right_ids)

    def _ranks(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair, or the number of merges if the pair has no merge rule."""
        ranks = self._pairs.get_indexer(left_ids << 32 | right_ids)
        return np.where(ranks < 0, len(self._pairs), ranks)

    def _merge_short(
        self, tokens: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Merge short pieces in place. Each step applies every active piece's best merge, leftmost on ties."""
        lengths = lengths + 1
        positions = concat_ranges(starts, lengths)
        ranks = self._ranks(tokens[positions], np.roll(tokens[positions], -1))
        while lengths.size:
            best = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ranks)), lengths_to_offsets(lengths)[:-1]
            )
            has_merge = best >> 32 < len(self._pairs)
            merge_idx = best[has_merge] & 0xFFFFFFFF
            merged = self._merged[ranks[merge_idx]]
            tokens[positions[merge_idx]], tokens[positions[merge_idx + 1]] = (
                merged,
                NO_TOKEN,
            )
            ranks[merge_idx - 1] = self._ranks(tokens[positions[merge_idx - 1]], merged)
            ranks[merge_idx] = self._ranks(merged, tokens[positions[merge_idx + 2]])
            keep_mask = np.repeat(has_merge, lengths)
            keep_mask[merge_idx + 1] = False
            positions = positions[keep_mask]
            ranks = ranks[keep_mask]
            lengths = lengths[has_merge] - 1

    @cached_property
    def _by_pair(self) -> dict[int, tuple[int, int]]:
        return dict(zip(self._pairs.tolist(), enumerate(self._merged.tolist())))

    def _merge_window(self, tokens: list[int]) -> list[int]:
        """Merge one window using a heap of candidate merges and a doubly linked list of tokens."""
        tokens = [*tokens, NO_TOKEN]
        prev_pos = list(range(-1, len(tokens) - 1))
        next_pos = list(range(1, len(tokens) + 1))

        def iter_candidates(*positions: int) -> Iterator[tuple[tuple[int, int], int]]:
            for pos in positions:
                if pos >= 0 and (
                    merge := self._by_pair.get(
                        tokens[pos] << 32 | tokens[next_pos[pos]]
                    )
                ):
                    yield merge, pos

        heap = sorted(iter_candidates(*range(len(tokens) - 1)))
        while heap:
            (_, merged), pos = candidate = heapq.heappop(heap)
            if candidate in iter_candidates(pos):
                tokens[pos], tokens[next_pos[pos]] = merged, NO_TOKEN
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                for candidate in iter_candidates(prev_pos[pos], pos):
                    heapq.heappush(heap, candidate)
        return tokens[:-1]

    def _merge_long(self, piece: np.ndarray) -> None:
        """Merge a long piece in place with a sliding window, committing only tokens that have enough lookahead."""
        while piece.size:
            window = np.array(
                self._merge_window(
                    piece[: WINDOW_BYTES + self.lookahead + self.lengths.max()].tolist()
                )
            )
            if len(window) < len(piece):
                window = window[
                    : np.flatnonzero(
                        window[: len(window) - self.lookahead] != NO_TOKEN
                    )[-1]
                ]
            piece[: len(window)] = window
            piece = piece[len(window) :]

    def apply(
        self, byte_tokens: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge pieces given as one token per byte. Return the merged tokens and the piece offsets into them."""
        # A merged token is stored at its first byte's position. A sentinel after each piece prevents cross-piece merges.
        tokens = np.insert(byte_tokens.astype(np.int64), offsets[1:], NO_TOKEN)
        starts = offsets + np.arange(len(offsets))
        lengths = np.diff(offsets)
        is_short = lengths <= SHORT_PIECE
        self._merge_short(tokens, starts[:-1][is_short], lengths[is_short])
        for start, length in zip(starts[:-1][~is_short], lengths[~is_short]):
            self._merge_long(tokens[start : start + length])
        token_positions = np.flatnonzero(tokens != NO_TOKEN)
        return tokens[token_positions].astype(np.int32), np.searchsorted(
            token_positions, starts
        )
