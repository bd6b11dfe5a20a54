"""Release counts over time and their calendar layout."""

from collections.abc import Collection
from datetime import date, datetime, time

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    dayofmonth,
    lit,
    make_date,
    month,
    weekday,
    year,
)

from playatlas.functions.dates import calendar_week, utc_day

# Dates are mapped to this year when aggregating across years. It is a leap year so that 29 February is valid.
REFERENCE_YEAR = 2000


def released_apps(
    apps: DataFrame, as_of: date, years: Collection[int] | None = None
) -> DataFrame:
    """Return apps released on or before ``as_of``, with their release ``year``, optionally filtered to ``years``."""
    # Compare the raw timestamp rather than its date to allow predicate pushdown to the Parquet scan.
    end_of_day = lit(datetime.combine(as_of, time.max).isoformat()).cast(
        "timestamp_ntz"
    )
    released = apps.filter(col("release_date") <= end_of_day).withColumn(
        "year", year("release_date")
    )
    return released if years is None else released.filter(col("year").isin(*years))


def daily_releases(
    apps: DataFrame, as_of: date, years: Collection[int] | None = None
) -> DataFrame:
    """Count ``releases`` per ``day``. Days with no releases are omitted."""
    days = released_apps(apps, as_of, years).select(
        utc_day("release_date").alias("day")
    )
    return days.groupBy("day").agg(count("*").alias("releases"))


def sum_releases_across_years(daily_counts: DataFrame) -> DataFrame:
    """Sum releases per calendar day across all years, with dates mapped to ``REFERENCE_YEAR``."""
    day = make_date(lit(REFERENCE_YEAR), month("day"), dayofmonth("day"))
    return daily_counts.groupBy(day.alias("day")).agg(
        F.sum("releases").alias("releases")
    )


def normalize_by_year(daily_counts: DataFrame) -> DataFrame:
    """Add ``value``: each day's release count divided by the maximum daily count of its year."""
    yearly_max = F.max("releases").over(Window.partitionBy(year("day")))
    return daily_counts.withColumn("value", col("releases") / yearly_max)


def release_calendar(
    apps: DataFrame,
    as_of: date,
    years: Collection[int] | None = None,
    merge_years: bool = False,
    normalize_years: bool = True,
) -> DataFrame:
    """Return a calendar heatmap cell for each day with a release: its week, weekday (Monday is 0) and color ``value``.

    Merged years are never normalized. Without normalization, the value is the raw count.
    """
    daily_counts = daily_releases(apps, as_of, years)
    if merge_years:
        daily_counts = sum_releases_across_years(daily_counts)
    if normalize_years and not merge_years:
        daily_counts = normalize_by_year(daily_counts)
    else:
        daily_counts = daily_counts.withColumn("value", col("releases").cast("double"))
    return daily_counts.select(
        "day",
        year("day").alias("year"),
        calendar_week(col("day")).alias("week"),
        weekday("day").alias("weekday"),
        "releases",
        "value",
    )
