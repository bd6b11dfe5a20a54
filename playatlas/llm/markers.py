"""Validation of control strings, such as special tokens and chat turn delimiters."""

from collections.abc import Collection
from itertools import product


def require_unambiguous(markers: Collection[str]) -> None:
    """Raise ``ValueError`` if markers can overlap, since a match would then depend on how adjacent text was parsed."""
    for first, second in product(markers, repeat=2):
        suffix_overlaps = any(
            second.startswith(first[start:]) for start in range(1, len(first))
        )
        if suffix_overlaps or not first or (first != second and second in first):
            raise ValueError(
                f"the control strings {first!r} and {second!r} can overlap"
            )
