"""Release calendars: game release counts by day."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from playatlas.functions.dates import DEFAULT_AS_OF
from playatlas.operators import releases
from playatlas.plans.charts.output import write_chart
from playatlas.sources.datasets import read_table

CALENDAR_YEARS = range(2010, 2026)


def daily_releases(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    years: Collection[int] | None = None,
) -> DataFrame:
    """Count releases per day up to ``as_of``, ordered by day."""
    return releases.daily_releases(
        read_table(spark, data_dir, "apps"), as_of, years
    ).orderBy("day")


def release_calendar(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    years: Collection[int] | None = CALENDAR_YEARS,
    normalize_years: bool = True,
) -> DataFrame:
    """Build a week-by-weekday calendar of daily releases, by default normalized to each year's daily maximum."""
    apps = read_table(spark, data_dir, "apps")
    calendar = releases.release_calendar(
        apps, as_of, years, normalize_years=normalize_years
    )
    return write_chart(calendar, out_dir, "release_calendar")


def release_calendar_merged(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    years: Collection[int] | None = None,
) -> DataFrame:
    """Aggregate releases across years into one calendar, to show which days of the year have the most."""
    calendar = releases.release_calendar(
        read_table(spark, data_dir, "apps"), as_of, years, merge_years=True
    )
    return write_chart(
        calendar.select("day", "week", "weekday", "releases"),
        out_dir,
        "release_calendar_merged",
    )
