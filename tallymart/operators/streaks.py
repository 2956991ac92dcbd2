"""Streaks of consecutive active months. Input rows must be unique per customer and month."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, lead, lit, when

from tallymart.functions.dates import month_diff, shift_month
from tallymart.months import month_end


def customer_month_window() -> WindowSpec:
    """Return a per-customer window ordered by month, bounded in size by the number of months."""
    return Window.partitionBy("customer_id").orderBy("part_date")


def get_adjacent_month_value(value: Column | str, offset: int) -> Column:
    """Return the customer's ``value`` in the previous (-1) or next (1) month; null if inactive."""
    if offset not in (-1, 1):
        raise ValueError(f"An adjacent month is at offset -1 or 1, got {offset}")
    lag_or_lead = lag if offset < 0 else lead
    window = customer_month_window()
    is_adjacent = lag_or_lead("part_date").over(window) == shift_month(
        col("part_date"), offset
    )
    return when(is_adjacent, lag_or_lead(value).over(window))


def with_streak(customer_months: DataFrame) -> DataFrame:
    """Add ``streak_start`` and ``loyal_months_nr``, the running count of consecutive active months.

    A missing month ends a streak. Rows with a null customer id cannot be attributed to a single
    customer, so each is a streak of length 1.
    """
    month = col("part_date")
    continues_streak = get_adjacent_month_value("customer_id", -1).isNotNull()
    running_window = customer_month_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        customer_months.withColumn("streak_start", when(~continues_streak, month))
        .withColumn("streak_start", F.max("streak_start").over(running_window))
        .withColumn("loyal_months_nr", month_diff(month, col("streak_start")) + 1)
    )


def extend_streaks(
    streaks: DataFrame, previous_counts: DataFrame, first_month: date | str
) -> DataFrame:
    """Add the previous month's streak lengths to streaks that start in ``first_month``.

    ``streaks`` is the output of ``with_streak``. ``previous_counts`` holds one ``loyal_months_nr``
    per customer and is not validated. Customers found only in ``previous_counts`` are omitted.
    """
    carryover = previous_counts.select(
        "customer_id", col("loyal_months_nr").alias("carried_months")
    )
    starts_in_first_month = col("streak_start") == month_end(first_month)
    prior_months = coalesce(when(starts_in_first_month, col("carried_months")), lit(0))
    return (
        streaks.join(carryover, "customer_id", "left")
        .withColumn("loyal_months_nr", col("loyal_months_nr") + prior_months)
        .drop("carried_months", "streak_start")
    )
