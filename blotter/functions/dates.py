"""Date arithmetic that does not depend on the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    array,
    dayofmonth,
    expr,
    hour,
    last_day,
    month,
    sequence,
    to_date,
    trunc,
    unix_date,
    when,
    year,
)


def month_start(moment: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(to_date(moment), "month")


def week_start(moment: Column | str) -> Column:
    """Return the Monday on or before a date or timestamp."""
    return trunc(to_date(moment), "week")


def year_month_key(moment: Column | str) -> Column:
    """Return the month as a ``yyyyMM`` integer partition key, such as 202407."""
    return year(moment) * 100 + month(moment)


def epoch_hour(moment: Column | str) -> Column:
    """Return whole hours since the Unix epoch, for use as a monotonic time bucket."""
    return unix_date(to_date(moment)).cast("bigint") * 24 + hour(moment)


def seconds_between(start: Column, end: Column) -> Column:
    """Return elapsed seconds as a decimal, so they can be summed and subtracted exactly."""
    return (end - start).cast("decimal(24, 6)")


def months_in_range(start_date: Column, end_date: Column) -> Column:
    """Return the first day of each month overlapping the range, or null if the range is reversed."""
    months = sequence(month_start(start_date), end_date, expr("interval 1 month"))
    return when(start_date <= end_date, months)


def month_day_key(day: Column) -> Column:
    """Return an ``MMdd`` integer that sorts dates within a year, such as 714 for 14 July."""
    return month(day) * 100 + dayofmonth(day)


def is_leap_day(day: Column) -> Column:
    """Check whether the date is 29 February."""
    return month_day_key(day) == 229


def days_looking_back_to(day: Column) -> Column:
    """Return the dates in the following year whose prior-year comparison date is ``day``.

    29 February maps to 28 February of the prior year, and no individual date maps to 29 February.
    """
    next_year_date = add_months(day, 12)
    end_date = when(month_day_key(day) == 228, last_day(next_year_date)).otherwise(
        next_year_date
    )
    return when(is_leap_day(day), array()).otherwise(sequence(next_year_date, end_date))


def in_prior_year_range(day: Column, start_date: Column, end_date: Column) -> Column:
    """Check whether ``day`` falls within the date range shifted back one year.

    A leap day is included only if the range covers all of the following February.
    """
    next_year_date = add_months(day, 12)
    covers_february = (start_date <= month_start(next_year_date)) & (
        next_year_date <= end_date
    )
    in_shifted_range = day.between(
        add_months(start_date, -12), add_months(end_date, -12)
    )
    return (start_date <= end_date) & when(is_leap_day(day), covers_february).otherwise(
        in_shifted_range
    )
