"""Jobs that publish derived tables for downstream jobs. Each returns the written rows."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, last_day

from tallymart.plans import customers, estimates, exchange, loyalty
from tallymart.sources.csv_files import read_csv_output, write_csv
from tallymart.sources.filesystem import join_path
from tallymart.sources.month_table import MonthTable
from tallymart.sources.scratch import checkpoint_dataframe
from tallymart.sources.snapshot_table import SnapshotTable
from tallymart.sources.tables import RetailData


def _write_by_month(df: DataFrame, table_folder: str) -> DataFrame:
    table = MonthTable(df.sparkSession, table_folder, dict(df.dtypes))
    table.replace_all(df)
    return table.read()


def publish_enriched_purchases(data: RetailData, table_folder: str) -> DataFrame:
    """Write typed, priced purchases partitioned by month, for downstream partition pruning."""
    return _write_by_month(exchange.enrich_purchases(data), table_folder)


def publish_exchange_rates(purchases: DataFrame, table_folder: str) -> DataFrame:
    """Write the daily exchange rates quoted in purchases, partitioned by month."""
    rates = exchange.compute_daily_exchange_rates(purchases)
    published_df = _write_by_month(
        rates.withColumn("part_date", last_day("purchase_day")), table_folder
    )
    return published_df.drop("part_date")


def publish_buyer_sketches(
    purchases: DataFrame, articles: DataFrame, table_folder: str
) -> DataFrame:
    """Write one compact sketch of distinct buyers per month and product group."""
    return _write_by_month(estimates.buyer_sketches(purchases, articles), table_folder)


def publish_lifetime_mart(data: RetailData, table_folder: str) -> DataFrame:
    """Write one lifetime row per customer. Readers see the old snapshot until the write commits."""
    mart_df = customers.build_customer_lifetime_mart(data)
    table = SnapshotTable(data.spark, table_folder, dict(mart_df.dtypes))
    table.write(mart_df)
    return table.read()


def export_offer_arms(
    data: RetailData, output_folder: str, part_date: date | str, level: int
) -> DataFrame:
    """Export the month's offer list as two new CSV folders, ``offer`` and ``control``."""
    folders = {arm: join_path(output_folder, arm) for arm in ("offer", "control")}
    assignments = checkpoint_dataframe(
        loyalty.assign_offer_control_group(
            data.purchases, data.customers, part_date, level
        )
    )
    for arm, folder in folders.items():
        write_csv(assignments.filter(col("arm") == arm), folder)
    schema = dict(assignments.dtypes)
    arm_dfs = (
        read_csv_output(data.spark, folder, schema, multiline=True)
        for folder in folders.values()
    )
    return reduce(DataFrame.union, arm_dfs)
