"""Streaming jobs that incrementally update the currency mart and loyalty offers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_size,
    col,
    collect_list,
    explode,
    flatten,
    lit,
    when,
)

from tallymart.functions.customers import validate_loyalty_level
from tallymart.functions.dates import shift_month
from tallymart.functions.money import currency_code
from tallymart.months import FIRST_MONTH
from tallymart.operators.customer_months import CUSTOMER_MONTH_KEY, summarise_months
from tallymart.operators.masters import filter_reachable_customers, with_age_band
from tallymart.operators.purchases import with_purchase_month
from tallymart.plans.marts import (
    CURRENCY_MART_SCHEMA,
    prepare_priced_purchases,
    with_mart_currency,
)
from tallymart.sources.filesystem import join_path
from tallymart.sources.scratch import cached
from tallymart.sources.tables import collect_distinct_months
from tallymart.sources.totals_table import TotalsTable
from tallymart.streaming.base import BatchLog, StreamJob

# Partial aggregates per customer-month that can be merged across micro-batches.
_PARTIAL_MART_SCHEMA = {
    "part_date": "date",
    "customer_id": "string",
    "customer_group_by_age": "string",
    "transaction_amount": "decimal(38,17)",
    "number_of_articles": "bigint",
    "top_purchase": (
        "struct<falling_price:decimal(38,17),t_dat:string,no_article:boolean,article_id:string>"
    ),
    "product_groups": "array<string>",
}

OFFERS_SCHEMA = {"customer_id": "string", "part_date": "date", "qualified_on": "date"}


class CurrencyMartStream(StreamJob):
    """Merges each micro-batch into the currency mart, so late rows update their purchase month."""

    def __init__(
        self,
        folder: str,
        articles: DataFrame,
        customers: DataFrame,
        currency: str,
        first_month: date | str | None = FIRST_MONTH,
    ):
        super().__init__(articles.sparkSession, folder)
        self.articles = articles
        self.customers = customers
        self.first_month = first_month
        self.currency = currency_code(currency)
        mart_path = join_path(folder, "mart")
        self.mart = TotalsTable(
            self.spark, mart_path, _PARTIAL_MART_SCHEMA, self._combine, self.currency
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        priced_df = prepare_priced_purchases(stream_df, self.currency, self.first_month)
        return priced_df.select(*CUSTOMER_MONTH_KEY, "t_dat", "article_id", "dm_price")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        updates_df = with_age_band(
            summarise_months(batch_df, self.articles), self.customers
        )
        self.mart.add(updates_df.sortWithinPartitions("customer_id"), batch_id)

    @staticmethod
    def _combine(df: DataFrame) -> DataFrame:
        """Merge the partial aggregates for each customer-month.

        Keys are unique within a run, so map-side aggregation would not reduce the data.
        Partitioning by customer keeps their months together, which improves shuffle compression.
        """
        partitioned_df = df.repartition("customer_id")
        return partitioned_df.groupBy(*CUSTOMER_MONTH_KEY).agg(
            F.max("customer_group_by_age").alias("customer_group_by_age"),
            F.sum("transaction_amount").alias("transaction_amount"),
            F.sum("number_of_articles").alias("number_of_articles"),
            F.min("top_purchase").alias("top_purchase"),
            array_distinct(flatten(collect_list("product_groups"))).alias(
                "product_groups"
            ),
        )

    def read(self) -> DataFrame:
        derived_columns = {
            "most_exp_article_id": col("top_purchase.article_id"),
            "number_of_product_groups": array_size("product_groups").cast("bigint"),
        }
        return with_mart_currency(
            self.mart.read().withColumns(derived_columns), self.currency
        ).select(*CURRENCY_MART_SCHEMA)


class LoyaltyOfferStream(StreamJob):
    """Issues each offer once, in the batch that completes ``level`` consecutive active months.

    A purchase counts towards the offers for its own month and the next ``level - 1`` months. For
    each candidate offer, the streaming state stores the earliest ``load_date`` of every required
    month, so a late row that fills a gap triggers all offers pending on that month. Files must
    arrive in ``load_date`` order for ``qualified_on`` to be the earliest possible date.

    State is only stored for customers who are reachable when their purchase arrives.
    """

    def __init__(
        self,
        folder: str,
        customers: DataFrame,
        level: int,
        first_month: date | str | None = FIRST_MONTH,
    ):
        super().__init__(customers.sparkSession, folder)
        self.customers = customers
        self.level = validate_loyalty_level(level)
        self.first_month = first_month
        self.offers = BatchLog(self.spark, join_path(folder, "offers"), OFFERS_SCHEMA)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        purchases_df = with_purchase_month(
            filter_reachable_customers(stream_df, self.customers), self.first_month
        )
        month_offset = col("months_before_offer")
        first_loads = {
            f"first_load_{months}": F.min(
                when(month_offset == months, col("load_date"))
            )
            for months in range(self.level)
        }
        candidates_df = (
            purchases_df.withColumn(
                "months_before_offer", explode(lit(list(range(self.level))))
            )
            .groupBy(
                "customer_id",
                shift_month(col("part_date"), month_offset).alias("part_date"),
            )
            .agg(*(first_load.alias(name) for name, first_load in first_loads.items()))
        )
        qualified_on = array_max(array(*first_loads)).alias("qualified_on")
        return candidates_df.dropna(subset=list(first_loads)).select(
            *CUSTOMER_MONTH_KEY, qualified_on
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Later purchases update an offer's state and re-emit it, so exclude offers already issued.
        with cached(batch_df):
            issued_df = self.offers.read(before=batch_id).filter(
                col("part_date").isin(collect_distinct_months(batch_df))
            )
            self.offers.write(
                batch_df.join(issued_df, list(CUSTOMER_MONTH_KEY), "left_anti"),
                batch_id,
            )

    def read(self) -> DataFrame:
        return self.offers.read()
