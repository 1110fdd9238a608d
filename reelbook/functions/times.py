"""Arithmetic on ``timestamp_ntz`` values, independent of the session time zone."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import call_function, col, lit, make_dt_interval


def interval_literal(duration: timedelta) -> Column:
    """Return a day-time interval literal with whole-second precision."""
    return make_dt_interval(days=lit(duration.days), secs=lit(duration.seconds))


def start_of_day(day: date | None) -> Column:
    """Return midnight on ``day`` as a literal that allows predicate pushdown; null for None."""
    return lit(day and day.isoformat()).cast("timestamp_ntz")


def in_date_range(
    time_col: str, first_day: date | None, last_day: date | None
) -> Column:
    """Return whether ``time_col`` falls between ``first_day`` and ``last_day``, inclusive."""
    end = start_of_day(last_day) + interval_literal(timedelta(days=1))
    return (col(time_col) >= start_of_day(first_day)) & (col(time_col) < end)


def time_bucket(time_col: str, width: timedelta) -> Column:
    """Return the index of the fixed-width time bucket that contains ``time_col``."""
    return call_function(
        "div", col(time_col) - start_of_day(date.min), interval_literal(width)
    )
