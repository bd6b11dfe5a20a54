"""High-recall approximate similarity search whose cost scales with the number of items rather than members."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, greatest, least, lit, pmod, xxhash64

from playatlas.functions.similarity import jaccard
from playatlas.operators.joins import lookup_join
from playatlas.operators.overlap import (
    PAIR,
    join_shared_groups,
    orient_smaller_first,
    find_overlaps_above_threshold,
)
from playatlas.sources.scratch import materialize

# A pair remains a candidate if its sampled overlap is at most this many standard deviations below the threshold.
MARGIN = 2.5


def sampled_jaccard_pairs(
    members: DataFrame, sizes: DataFrame, threshold: float, sample_size: int
) -> DataFrame:
    """Return ``(item1, item2, shared, jaccard)`` above a Jaccard threshold, missing under 1% of pairs at the boundary.

    Each group is hashed to a number between 0 and 1, and an item keeps the groups below the sampling rate that yields
    about ``sample_size``. Since all items use the same hashes, two samples overlap in a known fraction of the
    true overlap. Candidate pairs are then verified, so there are no false positives and all counts are exact.
    """
    # On average, a true match shares more than this many groups of the larger item's sample.
    expected_overlap = threshold * sample_size

    def is_candidate(shared: Column, size1: Column, size2: Column) -> Column:
        return (jaccard(shared, size1, size2) > threshold) | (
            shared >= expected_overlap - MARGIN * expected_overlap**0.5
        )

    group_hash = pmod(xxhash64("group"), lit(2**53)) / 2**53
    sample = (
        lookup_join(members, sizes, "item")
        .filter(group_hash < sample_size / col("size"))
        .select("group", "item")
    )
    candidates = materialize(
        find_overlaps_above_threshold(materialize(sample), sizes, is_candidate)
    )
    is_fully_sampled = greatest("size1", "size2") <= sample_size
    unverified = orient_smaller_first(candidates.filter(~is_fully_sampled))
    verified = (
        join_shared_groups(unverified, members.distinct())
        .groupBy(*PAIR)
        .agg(count("*").alias("shared"))
    )
    exact_counts = candidates.filter(is_fully_sampled).unionByName(verified)
    similarity = jaccard(col("shared"), col("size1"), col("size2"))
    return exact_counts.filter(similarity > threshold).select(
        least("item1", "item2").alias("item1"),
        greatest("item1", "item2").alias("item2"),
        "shared",
        similarity.alias("jaccard"),
    )
