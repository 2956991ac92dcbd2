"""Purchase aggregations per customer and month, the grain of every mart."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, collect_list, lit, when
from pyspark.sql.types import DecimalType

from tallymart.functions.aggregates import (
    count_per_choice,
    most_frequent_choice,
    most_frequent,
    count_distinct_choices,
    top_purchase,
)
from tallymart.months import month_end
from tallymart.operators.conversion import with_usd_price
from tallymart.operators.masters import (
    with_product_group_and_pivot_values,
    with_product_group,
)

CUSTOMER_MONTH_KEY = ("customer_id", "part_date")


def filter_identified_purchases(purchases: DataFrame) -> DataFrame:
    """Return purchases with a non-null ``customer_id``, whether or not the customer is known."""
    return purchases.filter(col("customer_id").isNotNull())


def active_months(purchases: DataFrame) -> DataFrame:
    """Return one row per identified customer and ``part_date`` with a purchase, ignoring price."""
    return filter_identified_purchases(purchases).select(*CUSTOMER_MONTH_KEY).distinct()


def monthly_spend(purchases: DataFrame) -> DataFrame:
    """Aggregate ``purchase_rows`` and ``usd_amount`` per identified customer and ``part_date``."""
    usd_purchases = with_usd_price(filter_identified_purchases(purchases))
    return usd_purchases.groupBy(*CUSTOMER_MONTH_KEY).agg(
        F.count("*").alias("purchase_rows"), F.sum("usd_price").alias("usd_amount")
    )


def group_spend(purchases: DataFrame, articles: DataFrame) -> DataFrame:
    """Aggregate ``purchase_rows`` and ``usd_amount`` per customer, ``part_date`` and product group.

    The result is partitioned by customer, so later steps per customer need no further shuffle.
    """
    enriched = with_product_group(with_usd_price(purchases), articles)
    totals = enriched.groupBy(*CUSTOMER_MONTH_KEY, "product_group_name").agg(
        F.count("*").alias("purchase_rows"), F.sum("usd_price").alias("usd_amount")
    )
    return totals.repartition("customer_id")


def summarise_months(
    purchases: DataFrame,
    articles: DataFrame,
    price_cols: str | Mapping[str, str] = "dm_price",
    only_month: date | str | None = None,
) -> DataFrame:
    """Compute the mart measures per customer and ``part_date``, for any number of months at once.

    ``price_cols`` is the name of the price column. To handle several currencies in one pass, it may
    instead map prefixes for the spend measure names to price columns.

    Purchases are partially aggregated into fixed-size buffers before the shuffle, which reduces
    even the most skewed customer to a few rows. The streak window and the customer join then reuse
    one partitioning by customer. Spark prunes the measures that a mart doesn't select.

    If all purchases fall in one month, passing it as ``only_month`` saves a shuffle: the rows are
    then grouped by customer alone, which already produces that partitioning.
    """
    price_cols = {"": price_cols} if isinstance(price_cols, str) else price_cols
    enriched, pivot_values = with_product_group_and_pivot_values(purchases, articles)
    if pivot_values:
        month = col("part_date") if only_month is None else lit(month_end(only_month))
        return _summary_from_group_columns(enriched, pivot_values, price_cols, month)
    return _summary_from_group_rows(purchases, enriched, price_cols)


def _summary_from_group_columns(
    enriched: DataFrame,
    pivot_values: Sequence[Column],
    price_cols: Mapping[str, str],
    month: Column,
) -> DataFrame:
    """Pivot product group counts into columns, so that a customer-month is shuffled as one row.

    The distinct group count does not use those columns, so Spark can prune them for a mart that
    doesn't select the most frequent group.
    """
    spend_measures = []
    for prefix, price_col in price_cols.items():
        amount = F.sum(price_col)
        data_type = enriched.schema[price_col].dataType
        if isinstance(data_type, DecimalType):
            amount = amount.cast(DecimalType(38, data_type.scale))
        top = top_purchase(col(price_col), col("t_dat"), col("article_id"))
        spend_measures += [
            amount.alias(f"{prefix}transaction_amount"),
            top["article_id"].alias(f"{prefix}most_exp_article_id"),
            top.alias(f"{prefix}top_purchase"),
        ]
    group = col("product_group_name")
    counts = count_per_choice(group, pivot_values)
    num_groups = count_distinct_choices(group, pivot_values)
    purchased_groups = array(
        *(when(count > 0, name) for name, count in zip(pivot_values, counts))
    )
    summary = enriched.groupBy("customer_id", month.alias("part_date")).agg(
        F.count("*").alias("number_of_articles"),
        num_groups.alias("number_of_product_groups"),
        (num_groups + (F.count("*") > F.count(group)).cast("int")).alias(
            "groups_with_unknown"
        ),
        array_compact(purchased_groups).alias("product_groups"),
        most_frequent_choice(pivot_values, counts).alias(
            "most_freq_product_group_name"
        ),
        *spend_measures,
    )
    return summary.repartition("customer_id")


def _summary_from_group_rows(
    purchases: DataFrame, enriched: DataFrame, price_cols: Mapping[str, str]
) -> DataFrame:
    """Aggregate per product group, then roll up to customer-month. Works for any number of groups.

    Multi-currency spend would make the per-group rows too wide. It is aggregated directly per
    customer-month instead, and the groups are counted in a separate scan of the ids and dates.
    """
    group_measures, month_measures = [], []
    for prefix, price_col in price_cols.items():
        amount_col = f"{prefix}transaction_amount"
        top_col = f"{prefix}top_purchase"
        group_measures += [
            F.sum(price_col).alias(amount_col),
            top_purchase(col(price_col), col("t_dat"), col("article_id")).alias(
                top_col
            ),
        ]
        month_measures += [
            F.sum(amount_col).alias(amount_col),
            F.min(top_col)["article_id"].alias(f"{prefix}most_exp_article_id"),
            F.min(top_col).alias(top_col),
        ]
    group = col("product_group_name")
    by_group = enriched.groupBy(*CUSTOMER_MONTH_KEY, group)
    purchase_count = F.count("*").alias("pieces")
    if len(price_cols) > 1:
        spend = purchases.groupBy(*CUSTOMER_MONTH_KEY).agg(*group_measures)
        totals = by_group.agg(purchase_count).unionByName(
            spend, allowMissingColumns=True
        )
    else:
        totals = by_group.agg(purchase_count, *group_measures)
    return (
        totals.repartition("customer_id")
        .groupBy(*CUSTOMER_MONTH_KEY)
        .agg(
            F.sum("pieces").alias("number_of_articles"),
            F.count(group).alias("number_of_product_groups"),
            F.count("pieces").alias("groups_with_unknown"),
            collect_list(group).alias("product_groups"),
            most_frequent(group, col("pieces")).alias("most_freq_product_group_name"),
            *month_measures,
        )
    )
