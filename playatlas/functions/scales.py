"""Scaling and binning helpers for maps and charts."""

from bisect import bisect_left
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, log, size, try_divide, when

# Node size grows by one unit for every 10% increase in review count.
NODE_SIZE_BASE = 1.1

Range = tuple[Column | float, Column | float]


def node_size(total_reviews: Column, base: float = NODE_SIZE_BASE) -> Column:
    """Return an app's log-scaled node size: 0 for no reviews, null if the count is null or negative."""
    return when(total_reviews >= 0, log(float(base), total_reviews + 1.0))


def remap(value: Column, in_range: Range, out_range: Range) -> Column:
    """Linearly rescale a value between ranges without clamping. Return null if the input range has zero width."""
    in_min, in_max, out_min, out_max = (
        lit(bound).cast("double") for bound in (*in_range, *out_range)
    )
    return out_min + try_divide(value - in_min, in_max - in_min) * (out_max - out_min)


def linear_bin_starts(upper: int, n_bins: int) -> list[int]:
    """Return the lower edges of ``n_bins`` equal-width bins from 0 to ``upper``, rounded up to integers."""
    return [-(-upper * index // n_bins) for index in range(n_bins)]


def geometric_bin_starts(lower: int, upper: int, n_bins: int) -> list[int]:
    """Return the lower edges of ``n_bins`` log-spaced bins from ``lower`` to ``upper``, rounded up to integers.

    Edges are compared as integer powers, because floating-point roots could put a value in the wrong bin.
    """
    return [
        bisect_left(
            range(upper + 1),
            lower ** (n_bins - index) * upper**index,
            key=lambda value: value**n_bins,
        )
        for index in range(n_bins)
    ]


def bin_index(value: Column, starts: Sequence[int]) -> Column:
    """Return the index of the last bin that starts at or below the value."""
    edges = expr(f"array({', '.join(str(int(start)) for start in starts)})")
    return size(F.filter(edges, lambda start: start <= value)) - 1
