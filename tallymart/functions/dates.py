"""Month and date parsing for raw date strings.

Purchase dates arrive as strings and may have a time part, an invalid day or a different format. A
value has a valid month if it starts with ``yyyy-MM`` in the years 1900 to 2099, and a valid date if
it starts with a calendar date in that range. ``2019-08-32`` counts towards August but has no date.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    date_sub,
    datediff,
    greatest,
    last_day,
    lit,
    substring,
    weekday,
    when,
    year,
)

from tallymart.months import month_prefix

MONTH_PATTERN = r"\A(?:19|20)\d\d-(?:0[1-9]|1[0-2])"
DAY_PATTERN = MONTH_PATTERN + r"-(?:0[1-9]|[12]\d|3[01])"


def has_month(text: Column) -> Column:
    """Check whether ``text`` starts with a valid month."""
    return text.rlike(MONTH_PATTERN)


def parse_month_end(text: Column) -> Column:
    """Return the month-end date for ``text``, assuming its month prefix is already validated."""
    return last_day(substring(text, 1, 7).try_cast("date"))


def month_of(text: Column) -> Column:
    """Return the month-end date for ``text``, or null if it has no valid month prefix."""
    return when(has_month(text), parse_month_end(text))


def parse_date(text: Column) -> Column:
    """Parse the date prefix of ``text``, returning null if it is invalid."""
    return when(text.rlike(DAY_PATTERN), substring(text, 1, 10).try_cast("date"))


def in_month_range(
    text: Column,
    first_month: date | str | None = None,
    last_month: date | str | None = None,
) -> Column:
    """Check whether the month of ``text`` is from ``first_month`` to ``last_month``, inclusive.

    The bounds are compared as strings, so they can be pushed down to file scans.
    """
    predicate = has_month(text)
    if last_month is not None:
        predicate = (text < month_prefix(last_month, 1)) & predicate
    if first_month is not None:
        predicate = (text >= month_prefix(first_month)) & predicate
    return predicate


def in_months(text: Column, months: Collection[date | str]) -> Column:
    """Check whether ``text`` starts with one of ``months``. The range bounds can be pushed down."""
    prefixes = sorted(month_prefix(month) for month in months)
    if not prefixes:
        return lit(False)
    upper_bound = max(month_prefix(month, 1) for month in months)
    return (
        (text >= prefixes[0])
        & (text < upper_bound)
        & substring(text, 1, 7).isin(prefixes)
    )


def shift_month(day: Column, offset: Column | int) -> Column:
    """Return the month-end date ``offset`` months after the month of ``day``."""
    return last_day(add_months(day, offset))


def month_diff(end: Column, start: Column) -> Column:
    """Return the number of calendar months from ``start`` to ``end``, ignoring days."""
    return (year(end) - year(start)) * 12 + F.month(end) - F.month(start)


def days_after_close(day: Column, month: Column) -> Column:
    """Return the days from the close of ``month`` (month end + 1 day) to ``day``, floored at 0."""
    return greatest(datediff(day, last_day(month)) - 1, lit(0))


def week_start(day: Column) -> Column:
    """Return the Monday on or before ``day``."""
    return date_sub(day, weekday(day))
