"""Jobs that maintain the loyalty mart in a results folder."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallymart.functions.customers import validate_loyalty_level
from tallymart.functions.dates import month_diff
from tallymart.jobs.mart_table import MartTable
from tallymart.months import FIRST_MONTH, month_end, months_before
from tallymart.operators.customer_months import CUSTOMER_MONTH_KEY
from tallymart.operators.purchases import with_purchase_month
from tallymart.plans.marts import (
    LOYALTY_MART_SCHEMA,
    build_loyalty_history,
    build_loyalty_mart_rows,
    compute_streak_counters,
)
from tallymart.plans.refresh import compute_loyalty_changes
from tallymart.sources.csv_files import read_retail_csv
from tallymart.sources.month_table import MonthListener
from tallymart.sources.scratch import checkpoint_dataframe, staged
from tallymart.sources.tables import RetailData, collect_distinct_months


def loyalty_table(spark: SparkSession, results_folder: str, currency: str) -> MartTable:
    """Return the loyalty mart table in ``results_folder``, which may not exist yet."""
    return MartTable(spark, results_folder, "loyalty", LOYALTY_MART_SCHEMA, currency)


def rebuild_loyalty_month(
    data: RetailData,
    results_folder: str,
    part_date: date | str,
    currency: str,
    level: int,
    strict: bool = False,
) -> DataFrame:
    """Overwrite one month, computing streaks from the purchases of the last ``level`` months.

    Existing partitions are not used. Returns the written partition.
    """
    lookback_months = months_before(part_date, validate_loyalty_level(level) - 1)
    table = loyalty_table(data.spark, results_folder, currency)
    month = month_end(part_date)
    with table.converting(data.purchases, [month], strict, lookback_months) as (
        converted_df,
        side_outputs,
    ):
        counters = compute_streak_counters(converted_df, month_end(month, -1))
        month_data = data.with_purchases(converted_df.filter(col("part_date") == month))
        mart_df = build_loyalty_mart_rows(
            month_data, currency, level, counters, month, only_month=month
        )
        table.replace(mart_df, [month], side_outputs)
    return table.read([month])


def plan_backfill(
    part_date: date | str,
    level: int,
    existing_months: Collection[date],
    first_month: date | str | None,
) -> tuple[date | None, list[date]]:
    """Return the latest existing month in the lookback window and the months to build after it."""
    lookback_months = months_before(
        part_date, validate_loyalty_level(level) - 1, first_month
    )
    base_month = max(set(lookback_months) & set(existing_months), default=None)
    missing_months = [
        month for month in lookback_months if base_month is None or month > base_month
    ]
    return base_month, [*missing_months, month_end(part_date)]


def backfill_loyalty_mart(
    data: RetailData,
    results_folder: str,
    part_date: date | str,
    currency: str,
    level: int,
    strict: bool = False,
    first_month: date | str | None = FIRST_MONTH,
    on_stored: MonthListener | None = None,
) -> DataFrame:
    """Rebuild the month of ``part_date`` and backfill the earlier months that ``level`` requires.

    The backfill looks back up to ``level - 1`` months and stops at the latest existing month, whose
    streak counters are carried forward without being recomputed. The month k months before the
    target uses a loyalty threshold of ``level - k``. All months are built in one pass, and
    ``on_stored`` is called as each one is committed. Returns the updated mart.
    """
    table = loyalty_table(data.spark, results_folder, currency)
    table.recover()
    base_month, months = plan_backfill(part_date, level, table.months(), first_month)
    counters = table.read([base_month]) if base_month else None
    month_level = level - month_diff(lit(months[-1]), col("part_date"))
    with table.converting(data.purchases, months, strict) as (
        converted_df,
        side_outputs,
    ):
        mart_df = build_loyalty_mart_rows(
            data.with_purchases(converted_df),
            currency,
            month_level,
            counters,
            months[0],
        )
        table.replace(mart_df, months, side_outputs, on_stored)
    return table.read()


def run_loyalty_mart(
    spark: SparkSession,
    part_date: date | str,
    currency: str,
    level: int,
    data_folder: str,
    results_folder: str,
    strict: bool = False,
    multiline: Collection[str] = (),
) -> DataFrame:
    """Run ``backfill_loyalty_mart`` as a scheduled job on the CSV files in ``data_folder``."""
    validate_loyalty_level(level)
    data = read_retail_csv(spark, data_folder, multiline)
    return backfill_loyalty_mart(
        data, results_folder, part_date, currency, level, strict
    )


def rebuild_loyalty_history(
    data: RetailData,
    results_folder: str,
    currency: str,
    level: int,
    first_month: date | str | None = FIRST_MONTH,
) -> DataFrame:
    """Rebuild all months with the same loyalty level, overwrite the table and return it."""
    table = loyalty_table(data.spark, results_folder, currency)
    table.replace_all(build_loyalty_history(data, currency, level, first_month))
    return table.read()


def refresh_loyalty_history(
    data: RetailData,
    late_purchases: DataFrame,
    results_folder: str,
    currency: str,
    level: int,
    first_month: date | str | None = FIRST_MONTH,
) -> DataFrame:
    """Incrementally refresh the history with ``late_purchases``, which ``data`` must include.

    Only partitions with changed rows are rewritten, and reapplying the same purchases is a no-op.
    Returns the inserted and updated rows with their ``refresh_status``.
    """
    validate_loyalty_level(level)
    table = loyalty_table(data.spark, results_folder, currency)
    table.recover()
    affected_keys = staged(
        with_purchase_month(late_purchases, first_month)
        .select(*CUSTOMER_MONTH_KEY)
        .distinct()
    )
    months = collect_distinct_months(affected_keys)
    start_month = month_end(months[0], -1) if months else date.max
    existing_df = table.read(
        [month for month in table.months() if month >= start_month]
    )
    changes = checkpoint_dataframe(
        compute_loyalty_changes(
            existing_df, affected_keys, months, data, currency, level
        )
    )
    table.upsert(changes, CUSTOMER_MONTH_KEY)
    return changes
