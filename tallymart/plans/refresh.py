"""Incremental refresh and drift audit of existing marts for purchases arriving after month close."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    last,
    lit,
    struct,
    when,
)

from tallymart.functions.aggregates import top_purchase
from tallymart.functions.dates import days_after_close, in_months, month_diff
from tallymart.functions.money import zero_if_null
from tallymart.operators.conversion import with_price, with_usd_price
from tallymart.operators.customer_months import CUSTOMER_MONTH_KEY, summarise_months
from tallymart.operators.joins import sparse_join
from tallymart.operators.purchases import with_purchase_month
from tallymart.operators.streaks import customer_month_window, with_streak
from tallymart.plans.marts import (
    LOYALTY_MART_SCHEMA,
    with_mart_currency,
    with_loyalty_flags,
)
from tallymart.sources.tables import RetailData

_MEASURES = (
    "transaction_amount",
    "most_exp_article_id",
    "number_of_articles",
    "number_of_product_groups",
    "most_freq_product_group_name",
)


def compute_loyalty_changes(
    stored_mart: DataFrame,
    affected_keys: DataFrame,
    months: Collection[date],
    data: RetailData,
    currency: str,
    loyalty_level: int,
) -> DataFrame:
    """Return loyalty mart rows added or changed by late purchases, with a ``refresh_status``.

    ``affected_keys`` lists the customer-months of the late purchases, and ``months`` their months.
    ``data`` holds all purchases, including the late ones. ``stored_mart`` holds the mart rows
    starting one month before the earliest of ``months``.

    Affected customer-months are recomputed from all their purchases, so the refresh is idempotent:
    a rerun returns no rows once the changes are stored. Later rows of the same streak get updated
    streak lengths and flags.
    """
    purchases = with_purchase_month(
        data.purchases.filter(in_months(col("t_dat"), months))
    )
    purchases = sparse_join(purchases, affected_keys, CUSTOMER_MONTH_KEY, "left_semi")
    recomputed = summarise_months(
        with_price(purchases, currency, "dm_price"), data.articles
    )
    recomputed = recomputed.select(
        *CUSTOMER_MONTH_KEY, struct(*_MEASURES).alias("fresh")
    )
    existing = sparse_join(stored_mart, affected_keys, ["customer_id"], "left_semi")
    existing = existing.select(
        *CUSTOMER_MONTH_KEY, struct(*LOYALTY_MART_SCHEMA).alias("old")
    )
    versions = (
        recomputed.unionByName(existing, allowMissingColumns=True)
        .repartition("customer_id")
        .groupBy(*CUSTOMER_MONTH_KEY)
        .agg(F.max("fresh").alias("fresh"), F.max("old").alias("old"))
    )

    # A streak may start before the loaded rows, so count on from its first stored length.
    month = col("part_date")
    streak_start = col("streak_start")
    is_recomputed = col("fresh").isNotNull()
    running_window = customer_month_window()
    initial_length = when(
        month == streak_start, coalesce("old.loyal_months_nr", lit(1))
    )
    streak_length = last(initial_length, ignorenulls=True).over(
        running_window
    ) + month_diff(month, streak_start)
    streaks = with_streak(versions).select(
        *CUSTOMER_MONTH_KEY,
        "old",
        *(
            when(is_recomputed, col("fresh")[name])
            .otherwise(col("old")[name])
            .alias(name)
            for name in _MEASURES
        ),
        streak_length.alias("loyal_months_nr"),
        (F.max(when(is_recomputed, month)).over(running_window) >= streak_start).alias(
            "affected"
        ),
    )
    refreshed = with_mart_currency(
        with_loyalty_flags(streaks.filter("affected"), data.customers, loyalty_level),
        currency,
    )
    status = when(col("old").isNull(), "added").otherwise("changed")
    changes = refreshed.filter(~struct(*LOYALTY_MART_SCHEMA).eqNullSafe(col("old")))
    return changes.select(*LOYALTY_MART_SCHEMA, status.alias("refresh_status"))


def audit_mart_drift(purchases: DataFrame) -> DataFrame:
    """Compare, per month, a USD mart built at month close with a rebuild from all purchases.

    Both versions are computed in a single pass over the purchases.
    """
    priced = with_usd_price(with_purchase_month(purchases))
    is_on_time = days_after_close(col("load_date"), col("part_date")) == 0
    price = col("usd_price")

    def get_most_expensive_article(price_col: Column) -> Column:
        return top_purchase(price_col, col("t_dat"), col("article_id"))["article_id"]

    customer_months = priced.groupBy(*CUSTOMER_MONTH_KEY).agg(
        bool_or(is_on_time).alias("stored"),
        count_if(~is_on_time).alias("late_rows"),
        F.sum(when(~is_on_time, price)).alias("late_amount"),
        get_most_expensive_article(when(is_on_time, price))
        .eqNullSafe(get_most_expensive_article(price))
        .alias("same_top"),
    )
    is_stored = col("stored")
    return customer_months.groupBy("part_date").agg(
        count_if(is_stored).alias("stored_customers"),
        count_if(~is_stored).alias("missing_customers"),
        count_if(is_stored & (col("late_rows") > 0)).alias("changed_customers"),
        count_if(is_stored & ~col("same_top")).alias("changed_top_articles"),
        F.sum("late_rows").alias("missing_articles"),
        zero_if_null(F.sum("late_amount")).alias("missing_amount"),
    )
