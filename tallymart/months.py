"""Calendar arithmetic for run parameters. A month is always represented by its last day."""

from __future__ import annotations

import calendar
from datetime import date

# The month in which purchase history begins; by default nothing earlier is backfilled.
FIRST_MONTH = date(2018, 9, 30)


def as_date(day: date | str) -> date:
    """Return ``day`` as a date. Strings must be in ISO format."""
    return date.fromisoformat(day) if isinstance(day, str) else day


def month_end(day: date | str, offset: int = 0) -> date:
    """Return the last day of the month that is ``offset`` months after the month of ``day``."""
    day = as_date(day)
    year, month = divmod(day.year * 12 + day.month - 1 + offset, 12)
    return date(year, month + 1, calendar.monthrange(year, month + 1)[1])


def month_prefix(day: date | str, offset: int = 0) -> str:
    """Return the ``yyyy-MM`` prefix of the month that is ``offset`` months after ``day``."""
    return month_end(day, offset).isoformat()[:7]


def months_before(
    day: date | str, count: int, first_month: date | str | None = None
) -> list[date]:
    """Return up to ``count`` preceding months, oldest first, none before ``first_month``."""
    lower_bound = month_end(first_month) if first_month else date.min
    previous_months = (month_end(day, offset) for offset in range(-count, 0))
    return [month for month in previous_months if month >= lower_bound]
