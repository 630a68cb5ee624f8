"""Calendar features derived from epoch seconds. All use UTC, regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    ceil,
    concat_ws,
    date_from_unix_date,
    dayofyear,
    expr,
    lit,
    lpad,
    month,
    pmod,
    timestamp_add,
    year,
)

from starfit.functions.numeric import floor_divide

SECONDS_PER_DAY = 86_400
EPOCH_WEEKDAY = 4  # 1 January 1970 was a Thursday.


def _epoch_day(seconds: Column) -> Column:
    return floor_divide(seconds, SECONDS_PER_DAY).cast("int")


def utc_date(seconds: Column) -> Column:
    """Return the UTC date."""
    return date_from_unix_date(_epoch_day(seconds))


def utc_time(seconds: Column) -> Column:
    """Return the UTC wall-clock time as a ``TIMESTAMP_NTZ``."""
    return timestamp_add("SECOND", seconds, expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"))


def utc_year(seconds: Column) -> Column:
    """Return the calendar year."""
    return year(utc_date(seconds))


def utc_month(seconds: Column) -> Column:
    """Return the year and month as a string, such as ``2024-03``."""
    date = utc_date(seconds)
    return concat_ws("-", year(date), lpad(month(date).cast("string"), 2, "0"))


def day_of_year(seconds: Column) -> Column:
    """Return the day of the year, from 1 to 366."""
    return dayofyear(utc_date(seconds))


def week_of_year(seconds: Column) -> Column:
    """Return the week of the year, from 1 to 53. Unlike ISO weeks, week 1 is always 1-7 January."""
    return ceil(day_of_year(seconds) / 7).cast("int")


def day_of_week(seconds: Column) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return pmod(_epoch_day(seconds) + EPOCH_WEEKDAY, lit(7))


# Features that can be derived from ``rated_at``, keyed by column name.
CALENDAR_FEATURES = {
    "rated_time": utc_time,
    "rating_year": utc_year,
    "rating_month": utc_month,
    "week": week_of_year,
    "day_of_year": day_of_year,
    "day_of_week": day_of_week,
}
