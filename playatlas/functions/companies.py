"""Column expressions for an app's publisher and developer arrays."""

from pyspark.sql import Column
from pyspark.sql.functions import array, array_except, coalesce, lit


def company_names(names: Column | str) -> Column:
    """Return the distinct non-null, non-empty names, or an empty array for null input.

    Deduplication is case- and whitespace-sensitive.
    """
    return array_except(coalesce(names, array()), array(lit(""), lit(None)))
