"""Set similarity measures computed from set and intersection sizes. Division by zero returns null."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import col, least, sqrt, try_divide

Measure = Callable[[Column, Column, Column], Column]


def jaccard(shared: Column, size1: Column, size2: Column) -> Column:
    """Compute the Jaccard index: intersection size divided by union size."""
    return try_divide(shared, size1.cast("bigint") + size2 - shared)


def dice(shared: Column, size1: Column, size2: Column) -> Column:
    """Compute the Dice coefficient: intersection size divided by the mean set size."""
    return try_divide(shared * 2.0, size1.cast("bigint") + size2)


def overlap(shared: Column, size1: Column, size2: Column) -> Column:
    """Compute the overlap coefficient: intersection size divided by the size of the smaller set."""
    return try_divide(shared, least(size1, size2))


def cosine(shared: Column, size1: Column, size2: Column) -> Column:
    """Compute cosine similarity: intersection size divided by the geometric mean of the set sizes."""
    return try_divide(shared, sqrt(size1.cast("double") * size2))


MEASURES: dict[str, Measure] = {
    "jaccard": jaccard,
    "dice": dice,
    "overlap": overlap,
    "cosine": cosine,
}


def get_measure(name: str) -> Measure:
    """Look up a similarity measure by name."""
    if name not in MEASURES:
        raise ValueError(f"unknown measure {name!r}; choose from {', '.join(MEASURES)}")
    return MEASURES[name]


def all_measures(shared: str, size1: str, size2: str) -> dict[str, Column]:
    """Return all similarity measures over the named columns as a mapping for ``withColumns``."""
    return {
        name: measure(col(shared), col(size1), col(size2))
        for name, measure in MEASURES.items()
    }
