"""Jobs that maintain the currency mart in a results folder. Each returns the updated mart."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tallymart.functions.money import currency_code
from tallymart.jobs.mart_table import MartTable
from tallymart.months import FIRST_MONTH, month_end, months_before
from tallymart.plans.marts import (
    CURRENCY_MART_SCHEMA,
    build_currency_mart_rows,
    select_currency_mart_rows,
    build_multi_currency_summary,
)
from tallymart.sources.csv_files import read_retail_csv
from tallymart.sources.filesystem import join_path
from tallymart.sources.scratch import cached
from tallymart.sources.tables import RetailData

# Number of months before the target month that a run backfills.
LOOKBACK_MONTHS = 2


def currency_table(
    spark: SparkSession, results_folder: str, currency: str
) -> MartTable:
    """Return the currency mart table in ``results_folder``, which may not exist yet."""
    return MartTable(spark, results_folder, "currency", CURRENCY_MART_SCHEMA, currency)


def rebuild_currency_months(
    data: RetailData,
    results_folder: str,
    months: Collection[date | str],
    currency: str,
    strict: bool = False,
) -> DataFrame:
    """Rebuild ``months`` in one pass and overwrite only their partitions.

    A month can be given as any date within it. Purchases that cannot be converted go to the side
    output or, if ``strict`` is set, fail the run before anything is written.
    """
    table = currency_table(data.spark, results_folder, currency)
    months = [month_end(month) for month in months]
    only_month = months[0] if len(months) == 1 else None
    with table.converting(data.purchases, months, strict) as (
        converted_df,
        side_outputs,
    ):
        mart_df = build_currency_mart_rows(
            data.with_purchases(converted_df), currency, only_month
        )
        table.replace(mart_df, months, side_outputs)
    return table.read()


def backfill_currency_mart(
    data: RetailData,
    results_folder: str,
    part_date: date | str,
    currency: str,
    strict: bool = False,
    lookback: int = LOOKBACK_MONTHS,
    first_month: date | str | None = FIRST_MONTH,
) -> DataFrame:
    """Rebuild the month of ``part_date`` and backfill missing months in the lookback window."""
    existing_months = currency_table(data.spark, results_folder, currency).months()
    lookback_months = months_before(part_date, lookback, first_month)
    missing_months = [
        month for month in lookback_months if month not in existing_months
    ]
    return rebuild_currency_months(
        data, results_folder, [*missing_months, part_date], currency, strict
    )


def run_currency_mart(
    spark: SparkSession,
    part_date: date | str,
    currency: str,
    data_folder: str,
    results_folder: str,
    strict: bool = False,
    multiline: Collection[str] = (),
) -> DataFrame:
    """Run ``backfill_currency_mart`` as a scheduled job on the CSV files in ``data_folder``."""
    data = read_retail_csv(spark, data_folder, multiline)
    return backfill_currency_mart(data, results_folder, part_date, currency, strict)


def publish_currency_marts(
    data: RetailData,
    results_root: str,
    currencies: Sequence[str],
    first_month: date | str | None = FIRST_MONTH,
) -> DataFrame:
    """Write all months for each currency to ``<results_root>/<code>`` from one shared summary."""
    codes = list(dict.fromkeys(map(currency_code, currencies)))
    tables = [
        currency_table(data.spark, join_path(results_root, code), code)
        for code in codes
    ]
    with cached(build_multi_currency_summary(data, codes, first_month)) as summary:
        for table in tables:
            table.replace_all(select_currency_mart_rows(summary, table.currency))
    return reduce(DataFrame.union, (table.read() for table in tables))
