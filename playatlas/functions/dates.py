"""Date and time expressions. Timestamps are stored in UTC as TIMESTAMP_NTZ, so the session time zone has no effect."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_sub,
    dayofyear,
    expr,
    floor,
    timestamp_add,
    to_date,
    trunc,
    weekday,
    when,
)

# Default as-of date for reports. A fixed date keeps results reproducible.
DEFAULT_AS_OF = date(2025, 12, 31)

# 0001-01-01 00:00:00 and 9999-12-31 23:59:59 in epoch seconds.
FIRST_SECOND = -62_135_596_800
LAST_SECOND = 253_402_300_799


def epoch_to_timestamp(seconds: Column, zero_is_null: bool = False) -> Column:
    """Convert numeric or string epoch seconds to a UTC timestamp, or null if invalid or outside years 1 to 9999."""
    seconds = seconds.try_cast("bigint")
    is_valid = seconds.between(FIRST_SECOND, LAST_SECOND)
    if zero_is_null:
        is_valid &= seconds != 0
    return when(
        is_valid,
        timestamp_add("SECOND", seconds, expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")),
    )


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a stored timestamp."""
    return to_date(timestamp)


def calendar_week(day: Column) -> Column:
    """Return the week of the year. Weeks start on Monday, and week 0 contains 1 January."""
    return floor((dayofyear(day) - 1 + weekday(trunc(day, "year"))) / 7).cast("int")


def week_start(day: Column) -> Column:
    """Return the Monday on or before the given date."""
    return date_sub(day, weekday(day))
