"""Strict date parsing and timestamp arithmetic, independent of the session time zone.

Timestamps are timezone-naive UTC. ``timestamp_diff``, ``date_format`` and ``lit(datetime)`` are avoided
because they apply a time zone conversion that shifts values around daylight saving transitions.
"""

from __future__ import annotations

from datetime import datetime
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import dayofmonth, expr, floor, lit, trunc, when

from rosterlake.functions.columns import (
    ColumnOrName,
    as_column,
    sql_name,
    to_sql_literal,
)

Period = Literal["year", "month", "day"]

# Validate the format with a regex because a cast accepts padding and trailing characters. The cast
# then rejects invalid calendar dates.
_YEAR = "(?!0000)[0-9]{4}"
_ISO_DATE = _YEAR + "-[0-9]{2}-[0-9]{2}"
_ISO_TIMESTAMP = _ISO_DATE + " [0-9]{2}:[0-9]{2}:[0-9]{2}"
_DAY_FIRST_DATE = "[0-9]{1,2}-[0-9]{1,2}-" + _YEAR


def _parse(
    column: str, pattern: str, data_type: str, iso_template: str = "{0}"
) -> Column:
    quoted_col = sql_name(column)
    anchored_regex = to_sql_literal(rf"\A{pattern}\z")
    return expr(
        f"if({quoted_col} rlike {anchored_regex}, try_cast({iso_template.format(quoted_col)} as {data_type}), null)"
    )


def parse_iso_date(column: str) -> Column:
    """Parse a strict ``yyyy-MM-dd`` date, returning null for invalid input."""
    return _parse(column, _ISO_DATE, "date")


def parse_iso_timestamp(column: str) -> Column:
    """Parse a strict ``yyyy-MM-dd HH:mm:ss`` timestamp, returning null for invalid input."""
    return _parse(column, _ISO_TIMESTAMP, "timestamp_ntz")


def parse_day_first_date(column: str) -> Column:
    """Parse a strict ``d-M-yyyy`` date (1-2 digit day and month), returning null for invalid input."""
    day = "substring_index({0}, '-', 1)"
    month = "substring_index(substring_index({0}, '-', 2), '-', -1)"
    year = "substring_index({0}, '-', -1)"
    return _parse(
        column, _DAY_FIRST_DATE, "date", f"concat_ws('-', {year}, {month}, {day})"
    )


def timestamp_literal(timestamp: datetime) -> Column:
    """Convert a naive datetime to a ``timestamp_ntz`` literal."""
    return lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def start_of_day(column: ColumnOrName) -> Column:
    """Convert a date to a timestamp at midnight."""
    return as_column(column).cast("timestamp_ntz")


def day_of(column: ColumnOrName) -> Column:
    """Extract the date from a timestamp."""
    return as_column(column).cast("date")


def start_of_period(column: ColumnOrName, period: Period) -> Column:
    """Truncate a date or timestamp to the first day of its ``period``."""
    return day_of(column) if period == "day" else trunc(day_of(column), period)


def start_of_month(column: ColumnOrName) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return start_of_period(column, "month")


def month_index(column: ColumnOrName) -> Column:
    """Return a sequential index that increments by one each calendar month."""
    return F.year(column) * 12 + F.month(column)


def exact_seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from ``start`` to ``end`` as a decimal with microsecond precision."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from ``start`` to ``end``, rounded down."""
    return floor(exact_seconds_between(start, end)).cast("bigint")


def millis_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the milliseconds from ``start`` to ``end``, rounded down."""
    return floor(exact_seconds_between(start, end) * 1000).cast("bigint")


def completed_years(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of full years from ``start`` to ``end``, or null if ``start`` is a later date.

    In non-leap years, the anniversary of 29 February falls on 1 March.
    """
    start, end = day_of(start), day_of(end)

    def to_month_day(date_col: Column) -> Column:
        return F.month(date_col) * 100 + dayofmonth(date_col)

    before_anniversary = (to_month_day(end) < to_month_day(start)).cast("int")
    return when(start <= end, F.year(end) - F.year(start) - before_anniversary)
