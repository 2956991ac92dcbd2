"""Streaming ingestion of delivered purchase lines."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallymart.operators.masters import with_master_data
from tallymart.plans.deliveries import (
    QUARANTINE_SCHEMA,
    get_accepted_purchases,
    first_lines,
    validate_purchase_lines,
    get_rejected_lines,
    drop_header_lines,
)
from tallymart.sources.filesystem import join_path
from tallymart.sources.scratch import cached
from tallymart.sources.tables import TABLE_SCHEMAS
from tallymart.streaming.base import BatchLog, StreamJob

LOADED_PURCHASES_SCHEMA = {
    "file_name": "string",
    "line_no": "bigint",
    "t_dat": "date",
    "customer_id": "string",
    "article_id": "string",
    "price": "decimal(24,17)",
    "product_group_name": "string",
    "customer_group_by_age": "string",
    "part_date": "date",
}


class PurchaseIngestStream(StreamJob):
    """Appends each accepted purchase line exactly once, enriched with product group and age band.

    The table is partitioned by month, and rejected lines are quarantined with a reason. A header
    may arrive in any batch, so each file's first line is also stored to let ``quarantined``
    exclude headers.
    """

    def __init__(self, folder: str, articles: DataFrame, customers: DataFrame):
        super().__init__(articles.sparkSession, folder)
        self.articles = articles
        self.customers = customers
        self.purchases = BatchLog(
            self.spark, join_path(folder, "purchases"), LOADED_PURCHASES_SCHEMA
        )
        self._refused = BatchLog(
            self.spark, join_path(folder, "quarantine"), QUARANTINE_SCHEMA
        )
        self._first_lines = BatchLog(
            self.spark,
            join_path(folder, "first_lines"),
            TABLE_SCHEMAS["purchase_csv_lines"],
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return validate_purchase_lines(stream_df)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            enriched_df = with_master_data(
                get_accepted_purchases(batch_df), self.articles, self.customers
            )
            self.purchases.write(enriched_df, batch_id)
            self._first_lines.write(first_lines(batch_df), batch_id)
            self._refused.write(get_rejected_lines(batch_df), batch_id)

    def quarantined(self) -> DataFrame:
        """Return all rejected lines with their ``reason``, excluding blank lines and headers."""
        return drop_header_lines(self._refused.read(), self._first_lines.read())

    def read(self) -> DataFrame:
        return self.purchases.read().drop("part_date")
