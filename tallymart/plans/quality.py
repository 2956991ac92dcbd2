"""Data quality checks to run on the purchase feed before building marts.

Purchases are pre-aggregated by id before joining master tables, so hot keys do not skew the join.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    create_map,
    explode,
    lit,
    ltrim,
    min_by,
)

from tallymart.functions.aggregates import sum_if
from tallymart.functions.dates import parse_date, days_after_close, month_of
from tallymart.functions.money import parse_price
from tallymart.operators.conversion import with_usd_price
from tallymart.operators.customer_months import CUSTOMER_MONTH_KEY
from tallymart.operators.joins import filter_by_keys
from tallymart.operators.purchases import with_purchase_month
from tallymart.sources.scratch import staged
from tallymart.sources.tables import RetailData

_ID_KINDS = ("customer", "article")


def _unpivot_purchase_ids(purchases: DataFrame) -> DataFrame:
    """Unpivot each purchase's customer and article ids into two rows with ``kind`` and ``id``."""
    ids = create_map(
        *(expr for kind in _ID_KINDS for expr in (lit(kind), col(f"{kind}_id")))
    )
    return purchases.select("*", explode(ids).alias("kind", "id"))


def _get_master_ids(data: RetailData) -> DataFrame:
    customers = data.customers.select(lit("customer"), "customer_id")
    return customers.union(data.articles.select(lit("article"), "article_id")).toDF(
        "kind", "id"
    )


def build_purchase_quality_report(data: RetailData) -> DataFrame:
    """Count the rows that fail each check per month. Rows without a month are grouped under null."""
    t_dat, price = col("t_dat"), col("price")
    row_flags = {"purchase_rows": lit(True), "no_day": parse_date(t_dat).isNull()}
    value_error_flags = {
        "bad_price": price.isNull(),
        "negative_price": price < 0,
        "zero_price": price == 0,
        "odd_currency": ~col("currency").rlike(r"\A[A-Z]{3}\z").eqNullSafe(True),
    }
    flags = row_flags | value_error_flags
    parsed = data.purchases.withColumns(
        {"part_date": month_of(t_dat), "price": parse_price(price)}
    )
    counts = (
        _unpivot_purchase_ids(parsed.withColumns(flags))
        .groupBy("kind", "id", "part_date")
        .agg(*(count_if(name).alias(name) for name in flags))
        .join(
            _get_master_ids(data).withColumn("known", lit(True)), ["kind", "id"], "left"
        )
    )

    def sum_once_per_purchase(names: Iterable[str]) -> list[Column]:
        return [
            sum_if(col("kind") == _ID_KINDS[0], col(name)).alias(name) for name in names
        ]

    is_null = col("id").isNull()
    key_error_counts = [
        sum_if((col("kind") == kind) & condition, col("purchase_rows")).alias(
            f"{name}_{kind}"
        )
        for kind in _ID_KINDS
        for name, condition in (
            ("null", is_null),
            ("unknown", ~is_null & col("known").isNull()),
        )
    ]
    return counts.groupBy("part_date").agg(
        *sum_once_per_purchase(row_flags),
        *key_error_counts,
        *sum_once_per_purchase(value_error_flags),
    )


def find_unknown_keys(data: RetailData) -> DataFrame:
    """Find customer and article ids that appear in purchases but not in the master tables.

    Detection reads only the id columns, so prices are converted only for the few affected rows.
    """
    keys = ["kind", "id"]
    references = _unpivot_purchase_ids(data.purchases).filter(col("id").isNotNull())
    unknown_ids = staged(
        references.select(keys)
        .distinct()
        .join(_get_master_ids(data), keys, "left_anti")
    )
    id_stats = (
        with_usd_price(filter_by_keys(references, col("id"), unknown_ids.select("id")))
        .groupBy(keys)
        .agg(
            count("*").alias("purchase_rows"),
            F.sum("usd_price").alias("usd_amount"),
            F.min("load_date").alias("first_load_date"),
            F.max("load_date").alias("last_load_date"),
        )
    )
    return id_stats.join(unknown_ids, keys).withColumnRenamed("id", "unknown_id")


def find_article_id_repairs(purchases: DataFrame, articles: DataFrame) -> DataFrame:
    """Match unknown all-digit article ids to catalogue ids that differ only in leading zeros.

    Ids are compared as strings with leading zeros stripped, so they may be of any length.
    """
    article_id = col("article_id")
    is_numeric = article_id.rlike(r"\A\d+\z")
    normalized_id = ltrim(article_id, lit("0"))
    article_counts = (
        purchases.filter(is_numeric)
        .groupBy("article_id")
        .agg(count("*").alias("purchase_rows"))
    )
    unmatched = article_counts.join(articles, "article_id", "left_anti").withColumn(
        "digits", normalized_id
    )
    catalogue = (
        articles.filter(is_numeric)
        .groupBy(normalized_id.alias("digits"))
        .agg(
            count("*").alias("candidates"),
            F.min("article_id").alias("matched_article_id"),
            min_by("product_group_name", "article_id").alias("product_group_name"),
        )
    )
    matched = unmatched.join(catalogue, "digits", "left").fillna({"candidates": 0})
    return matched.select(
        "article_id",
        "candidates",
        "matched_article_id",
        "product_group_name",
        "purchase_rows",
    )


def with_repaired_article_ids(purchases: DataFrame, articles: DataFrame) -> DataFrame:
    """Replace each article id with its match from ``find_article_id_repairs``, if there is one."""
    repairs = find_article_id_repairs(purchases, articles).select(
        "article_id", "matched_article_id"
    )
    matched = purchases.join(staged(repairs.dropna()), "article_id", "left")
    repaired = matched.withColumn(
        "article_id", coalesce("matched_article_id", "article_id")
    )
    return repaired.select(purchases.columns)


def build_late_arrival_report(purchases: DataFrame) -> DataFrame:
    """Report new rows, new buyers and cumulative completeness per month and day after month close."""
    keys = ["part_date", "days_after_close"]
    delay = days_after_close(col("load_date"), col("part_date"))
    arrivals = with_purchase_month(purchases).withColumn("days_after_close", delay)
    delivery_counts = arrivals.groupBy("customer_id", *keys).count()
    # Window partitions stay small: each customer-month has at most one row per day.
    first_arrival_day = F.min("days_after_close").over(
        Window.partitionBy(*CUSTOMER_MONTH_KEY)
    )
    is_new = col("customer_id").isNotNull() & (
        col("days_after_close") == first_arrival_day
    )
    report = (
        delivery_counts.withColumn("is_new", is_new)
        .groupBy(keys)
        .agg(
            F.sum("count").alias("purchase_rows"),
            count_if("is_new").alias("new_buyers"),
        )
    )
    month_window = Window.partitionBy("part_date")
    row_count = F.sum("purchase_rows")
    cumulative_share = row_count.over(
        month_window.orderBy("days_after_close")
    ) / row_count.over(month_window)
    return report.withColumn("complete_share", cumulative_share)


def find_duplicate_purchases(purchases: DataFrame) -> DataFrame:
    """Find groups of duplicate rows, counting the first delivery and later copies separately."""
    keys = ["t_dat", "customer_id", "article_id", "price", "currency"]
    delivery_counts = purchases.groupBy(*keys, "load_date").count()
    groups = delivery_counts.groupBy(keys).agg(
        F.sum("count").alias("copies"),
        count("*").alias("deliveries"),
        F.min("load_date").alias("first_load_date"),
        min_by("count", "load_date").alias("pieces"),
    )
    later_copies = col("copies") - col("pieces")
    return groups.filter(col("copies") > 1).withColumn("later_copies", later_copies)
