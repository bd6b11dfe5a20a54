r"""Pre-tokenization stage of byte-level BPE: split text into pieces whose boundaries merges never cross.

The boundaries match those of the standard GPT-2 regex,

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

applied between special tokens. Each boundary depends only on a few surrounding bytes, so the search is vectorized.
"""

import re
import sys
from collections.abc import Collection

import numpy as np
from tokenizers import Regex, normalizers

from playatlas.llm.batches import concat_ranges, run_start_mask
from playatlas.llm.markers import require_unambiguous

OTHER, LETTER, NUMBER, SPACE = range(4)
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

# Maximum length of a UTF-8 character in bytes.
CHARACTER_BYTES = 4


def _character_classes() -> np.ndarray:
    """Classify every code point using the tokenizers library, whose Unicode version differs from Python's."""
    all_chars = "".join(map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode + 1)]))
    classes = np.full(sys.maxunicode + 1, OTHER, dtype=np.uint8)
    for char_class, pattern in ((LETTER, r"\p{L}"), (NUMBER, r"\p{N}"), (SPACE, r"\s")):
        matching_chars = normalizers.Replace(Regex(f"[^{pattern}]+"), "").normalize_str(
            all_chars
        )
        classes[np.frombuffer(matching_chars.encode("utf-32-le"), "<u4")] = char_class
    return classes


class PreTokenizer:
    """Finds piece boundaries in UTF-8 bytes. Each boundary depends on ``reach`` bytes of context on either side."""

    def __init__(self, special_tokens: Collection[str]):
        require_unambiguous(special_tokens)
        self._specials = [token.encode() for token in special_tokens]
        self.reach = max(map(len, self._specials), default=0) + 2 * CHARACTER_BYTES
        classes = _character_classes()
        self._byte_kinds = classes[:256].tobytes()
        self._range_starts = np.flatnonzero(run_start_mask(classes))
        self._range_kinds = classes[self._range_starts]

    def _kinds(self, padded: bytes) -> np.ndarray:
        """Return, for each byte, the class of the character it belongs to."""
        data = np.frombuffer(padded, np.uint8)
        classes = np.frombuffer(padded.translate(self._byte_kinds), np.uint8).copy()
        lead_idx = np.flatnonzero(data >= 0xC0)
        lengths = 2 + (data[lead_idx] >= 0xE0) + (data[lead_idx] >= 0xF0)
        code_points = data[lead_idx] & (0x7F >> lengths)
        for offset in range(1, CHARACTER_BYTES):
            code_points = np.where(
                offset < lengths,
                code_points << 6 | data[lead_idx + offset] & 0x3F,
                code_points,
            )
        multibyte_classes = self._range_kinds[
            np.searchsorted(self._range_starts, code_points, "right") - 1
        ]
        classes[concat_ranges(lead_idx, lengths)] = np.repeat(
            multibyte_classes, lengths
        )
        return classes

    def _special_spans(self, stream: bytes, text_ends: np.ndarray) -> np.ndarray:
        """Return the start and end offsets of the special tokens that do not cross a text boundary."""
        matches = [
            match.span()
            for token in self._specials
            for match in re.finditer(re.escape(token), stream)
        ]
        spans = np.array(matches, dtype=np.int64).reshape(-1, 2).T
        return spans[
            :,
            np.searchsorted(text_ends, spans[0], "right")
            == np.searchsorted(text_ends, spans[1]),
        ]

    def cuts(self, stream: bytes, text_ends: np.ndarray) -> np.ndarray:
        """Return the end offset of each piece in ascending order, including the end of the stream."""
        padded = stream + bytes(CHARACTER_BYTES)
        data = np.frombuffer(padded, np.uint8)
        classes = self._kinds(padded)
        special_starts, special_ends = self._special_spans(stream, text_ends)
        is_hard_boundary = np.zeros(len(data), dtype=bool)
        is_hard_boundary[
            np.concatenate([[0, len(stream)], text_ends, special_starts, special_ends])
        ] = True
        is_boundary = run_start_mask(classes) | is_hard_boundary

        # Split off the last whitespace character before non-whitespace. An ASCII space is attached to the next piece.
        after_space = (
            np.flatnonzero(
                is_boundary[1:] & ~is_hard_boundary[1:] & (classes[:-1] == SPACE)
            )
            + 1
        )
        last_space = after_space - 1
        is_boundary[after_space] = data[last_space] != ord(" ")
        multibyte_idx = np.flatnonzero(data[last_space] >= 0x80)
        for _ in range(1, CHARACTER_BYTES):
            last_space[multibyte_idx] -= data[last_space[multibyte_idx]] < 0xC0
        is_boundary[last_space] = True

        apostrophes = np.flatnonzero(is_boundary & (data == ord("'")))
        for suffix in CONTRACTIONS:
            positions = apostrophes[:, None] + np.arange(1, len(suffix) + 1)
            positions = positions[
                ((data[positions] == list(suffix)) & ~is_hard_boundary[positions]).all(
                    axis=1
                )
            ]
            is_boundary[positions] = False
            is_boundary[positions[:, -1] + 1] = True

        is_boundary[
            concat_ranges(special_starts + 1, special_ends - special_starts - 1)
        ] = False
        return np.flatnonzero(is_boundary[: len(stream) + 1])[1:]
