"""Streaming aggregations: daily spend, sliding-window demand and word counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, date_sub, datediff, explode, lit, when

from tallymart.functions.dates import week_start
from tallymart.functions.money import parse_price
from tallymart.operators.conversion import with_usd_price
from tallymart.operators.masters import with_product_group
from tallymart.operators.purchases import with_purchase_day
from tallymart.plans.vocabulary import count_terms_with_load_dates
from tallymart.sources.filesystem import join_path
from tallymart.sources.tables import TABLE_SCHEMAS
from tallymart.sources.text_files import filter_top_level_lines
from tallymart.sources.totals_table import TotalsTable
from tallymart.streaming.base import BatchLog, StreamJob

DAILY_SPEND_SCHEMA = {
    "purchase_day": "date",
    "product_group_name": "string",
    "purchase_rows": "bigint",
    "usd_amount": "decimal(38,17)",
    "late_rows": "bigint",
}
SLIDING_DEMAND_SCHEMA = {
    "window_start": "date",
    "article_id": "string",
    "pieces": "bigint",
    "refunds": "bigint",
    "last_day": "date",
}
WORD_COUNTS_SCHEMA = {"word": "string", "count": "bigint", "first_load_date": "date"}


class DailySpendStream(StreamJob):
    """Aggregates spend by day and product group, counting and storing late purchases separately.

    A row is late if it was loaded more than ``grace_days`` after its purchase date. Lateness is
    evaluated per row, so an erroneous future date cannot make other rows late.
    """

    def __init__(self, folder: str, articles: DataFrame, grace_days: int = 7):
        super().__init__(articles.sparkSession, folder)
        self.articles = articles
        self.grace_days = grace_days
        self.totals = TotalsTable(
            self.spark, join_path(folder, "totals"), DAILY_SPEND_SCHEMA, self._total
        )
        self.late_purchases = BatchLog(
            self.spark, join_path(folder, "late"), TABLE_SCHEMAS["purchases"]
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        is_late = datediff("load_date", "purchase_day") > self.grace_days
        return with_purchase_day(stream_df).withColumn("late", is_late)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        is_late = col("late")
        self.late_purchases.write(batch_df.filter(is_late), batch_id)
        metrics_df = with_product_group(
            with_usd_price(batch_df), self.articles
        ).withColumns(
            {
                "purchase_rows": (~is_late).cast("bigint"),
                "usd_amount": when(~is_late, col("usd_price")),
                "late_rows": is_late.cast("bigint"),
            }
        )
        self.totals.add(self._total(metrics_df), batch_id)

    @staticmethod
    def _total(df: DataFrame) -> DataFrame:
        sums = (
            F.sum(name).alias(name)
            for name in ("purchase_rows", "usd_amount", "late_rows")
        )
        return df.groupBy("purchase_day", "product_group_name").agg(*sums)

    def read(self) -> DataFrame:
        return self.totals.read()


class SlidingDemandStream(StreamJob):
    """Counts units and refunds per article in ``weeks``-week sliding windows starting each Monday.

    Windows are computed from dates, so they are independent of the session time zone. Each batch
    is pre-aggregated by week, and only the weekly totals are exploded into overlapping windows.
    """

    def __init__(self, spark: SparkSession, folder: str, weeks: int = 4):
        super().__init__(spark, folder)
        self.weeks = weeks
        self.totals = TotalsTable(
            spark, join_path(folder, "totals"), SLIDING_DEMAND_SCHEMA, self._total
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        is_refund = (parse_price(col("price")) < 0).eqNullSafe(True)
        return with_purchase_day(stream_df.dropna(subset="article_id")).select(
            week_start(col("purchase_day")).alias("window_start"),
            "article_id",
            lit(1).alias("pieces"),
            is_refund.cast("int").alias("refunds"),
            col("purchase_day").alias("last_day"),
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        window_starts = array(
            *(date_sub("window_start", 7 * week) for week in range(self.weeks))
        )
        windows_df = self._total(batch_df).withColumn(
            "window_start", explode(window_starts)
        )
        self.totals.add(self._total(windows_df), batch_id)

    @staticmethod
    def _total(df: DataFrame) -> DataFrame:
        return df.groupBy("window_start", "article_id").agg(
            F.sum("pieces").alias("pieces"),
            F.sum("refunds").alias("refunds"),
            F.max("last_day").alias("last_day"),
        )

    def read(self) -> DataFrame:
        return self.totals.read()


class WordCountStream(StreamJob):
    """Tracks the count and earliest ``load_date`` of each word in a folder's top-level files."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.counts = TotalsTable(
            spark, join_path(folder, "counts"), WORD_COUNTS_SCHEMA, self._total
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return filter_top_level_lines(stream_df).select("value", "load_date")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.counts.add(count_terms_with_load_dates(batch_df, length=1), batch_id)

    @staticmethod
    def _total(df: DataFrame) -> DataFrame:
        return df.groupBy("word").agg(
            F.sum("count").alias("count"),
            F.min("first_load_date").alias("first_load_date"),
        )

    def read(self) -> DataFrame:
        return self.counts.read()
