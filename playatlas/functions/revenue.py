"""Revenue estimation shared by all market reports."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import col, lit

# Assumed number of copies sold per store review.
SALES_PER_REVIEW_ESTIMATE = Decimal("24.5")


def revenue_estimate(
    price: Column,
    total_reviews: Column,
    multiplier: Decimal | float = SALES_PER_REVIEW_ESTIMATE,
) -> Column:
    """Return estimated revenue as an exact decimal, or null if the price or review count is null."""
    return price * total_reviews * lit(Decimal(str(multiplier)))


def app_revenue() -> Column:
    """Estimate revenue from the app table's price and review count columns."""
    return revenue_estimate(col("price"), col("reviews.total_reviews"))
