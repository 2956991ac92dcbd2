"""Jobs that ingest raw CSV lines into tables and quarantine the rejected lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallymart.plans.deliveries import (
    CUSTOMER_LINEAGE_SCHEMA,
    CUSTOMER_TABLE_SCHEMA,
    get_accepted_purchases,
    validate_customer_lines,
    validate_purchase_lines,
    upsert_customers,
    get_rejected_lines,
    drop_header_lines,
)
from tallymart.sources.scratch import cached
from tallymart.sources.snapshot_table import SnapshotTable
from tallymart.sources.tables import append_missing

_LINE_KEY = ("file_name", "line_no")


def load_purchase_files(
    lines: DataFrame, table_folder: str, quarantine_folder: str
) -> DataFrame:
    """Append accepted purchase lines to a month-partitioned table and return the table.

    The load is idempotent: lines are keyed by file name and line number, so reloading a file or
    retrying after a failure creates no duplicates.
    """
    with cached(validate_purchase_lines(lines)) as validated_df:
        accepted_df = get_accepted_purchases(validated_df)
        rejected_df = drop_header_lines(get_rejected_lines(validated_df), validated_df)
        append_missing(rejected_df, quarantine_folder, _LINE_KEY)
        append_missing(accepted_df, table_folder, _LINE_KEY, by_month=True)
    return lines.sparkSession.read.schema(accepted_df.schema).parquet(table_folder)


def customer_table(spark: SparkSession, table_folder: str) -> SnapshotTable:
    """Return the customer snapshot table, which may not exist yet."""
    return SnapshotTable(spark, table_folder, CUSTOMER_TABLE_SCHEMA)


def overwrite_customers(customers: DataFrame, table_folder: str) -> None:
    """Overwrite the customer table with the records from the master file."""
    null_lineage = {
        name: lit(None).cast(dtype) for name, dtype in CUSTOMER_LINEAGE_SCHEMA.items()
    }
    snapshot_df = customers.withColumns({"origin": lit("kept"), **null_lineage})
    customer_table(customers.sparkSession, table_folder).write(snapshot_df)


def merge_customer_files(
    lines: DataFrame, table_folder: str, quarantine_folder: str
) -> DataFrame:
    """Upsert incoming customer files into the customer table and return the table."""
    table = customer_table(lines.sparkSession, table_folder)
    with cached(validate_customer_lines(lines)) as validated_df:
        append_missing(get_rejected_lines(validated_df), quarantine_folder, _LINE_KEY)
        table.write(upsert_customers(table.read(), validated_df))
    return table.read()
