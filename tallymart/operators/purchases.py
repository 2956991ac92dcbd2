"""Date parsing and deduplication for raw purchases."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by

from tallymart.functions.dates import parse_date, in_month_range, parse_month_end
from tallymart.months import as_date
from tallymart.operators.rows import repeat_rows, filter_without_pushdown


def with_purchase_month(
    purchases: DataFrame,
    first: date | str | None = None,
    last: date | str | None = None,
) -> DataFrame:
    """Keep purchases with a valid month in the given range; add the month end as ``part_date``."""
    t_dat = col("t_dat")
    in_range = purchases.filter(in_month_range(t_dat, first, last))
    return in_range.withColumn("part_date", parse_month_end(t_dat))


def with_purchase_day(
    purchases: DataFrame, last: date | str | None = None
) -> DataFrame:
    """Keep purchases with a valid date on or before ``last``; add the date as ``purchase_day``."""
    t_dat = col("t_dat")
    if last is not None:
        purchases = purchases.filter(
            t_dat < (as_date(last) + timedelta(days=1)).isoformat()
        )
    parsed = purchases.withColumn("purchase_day", parse_date(t_dat))
    return filter_without_pushdown(parsed, col("purchase_day").isNotNull())


def drop_redelivered_rows(purchases: DataFrame) -> DataFrame:
    """Drop rows that duplicate a row with an earlier ``load_date`` in all other columns.

    Identical rows within the earliest load are separate units purchased, so all are kept. They are
    counted and then re-expanded, so that no task has to hold every copy of a row.
    """
    dedup_cols = [name for name in purchases.columns if name != "load_date"]
    counts_per_load = purchases.groupBy(*dedup_cols, "load_date").count()
    earliest_loads = counts_per_load.groupBy(*dedup_cols).agg(
        F.min("load_date").alias("load_date"),
        min_by("count", "load_date").alias("pieces"),
    )
    return repeat_rows(earliest_loads, "pieces").select(purchases.columns)
