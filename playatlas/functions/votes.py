"""Vote aggregations and rating scores for reviews."""

from pyspark.sql import Column
from pyspark.sql.functions import col, count, count_if, sqrt, when

# Z-score for a two-sided 95% confidence interval.
Z_95 = 1.96


def count_up_votes() -> Column:
    """Return an aggregate expression that counts positive reviews."""
    return count_if("voted_up")


def count_down_votes() -> Column:
    """Return an aggregate expression that counts negative reviews."""
    return count_if(~col("voted_up"))


def vote_counts() -> list[Column]:
    """Return the additive aggregates ``n_reviews``, ``n_votes`` (non-null votes) and ``n_up``."""
    return [
        count("*").alias("n_reviews"),
        count("voted_up").alias("n_votes"),
        count_up_votes().alias("n_up"),
    ]


def wilson_lower_bound(n_up: Column, n_votes: Column, z: float = Z_95) -> Column:
    """Compute the lower bound of the Wilson score interval for the proportion of upvotes (Wilson, 1927)."""
    up_ratio = n_up / n_votes
    prior = z * z / n_votes
    margin = z * sqrt((up_ratio * (1 - up_ratio) + prior / 4) / n_votes)
    return when(n_up == 0, 0.0).otherwise((up_ratio + prior / 2 - margin) / (1 + prior))
