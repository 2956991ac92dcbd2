"""The three monthly customer marts.

Each has one row per customer and month with a purchase. Purchases are not deduplicated, since each
row is one unit sold, and are retained even if the buyer or article is missing from the master tables.

- The purchase mart sums prices without currency conversion.
- The currency mart converts every purchase to one currency first.
- The loyalty mart adds the most frequent product group, the streak of active months and two flags.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from tallymart.functions.customers import validate_loyalty_level, loyalty_flags
from tallymart.functions.money import currency_code
from tallymart.months import FIRST_MONTH, month_end
from tallymart.operators.conversion import price_column, with_price, with_prices
from tallymart.operators.customer_months import active_months, summarise_months
from tallymart.operators.masters import with_age_band, with_customer_profile
from tallymart.operators.purchases import with_purchase_month
from tallymart.operators.streaks import extend_streaks, with_streak
from tallymart.sources.tables import RetailData

# The published columns of each mart, in order. Consumers rely on the spelling "loyality".
PURCHASE_MART_SCHEMA = {
    "part_date": "date",
    "customer_id": "string",
    "customer_group_by_age": "string",
    "transaction_amount": "decimal(38,17)",
    "most_exp_article_id": "string",
    "number_of_articles": "bigint",
    "number_of_product_groups": "bigint",
}
CURRENCY_MART_SCHEMA = {**PURCHASE_MART_SCHEMA, "dm_currency": "string"}
LOYALTY_MART_SCHEMA = {
    "part_date": "date",
    "customer_id": "string",
    "customer_group_by_age": "string",
    "transaction_amount": "decimal(38,17)",
    "dm_currency": "string",
    "most_exp_article_id": "string",
    "number_of_articles": "bigint",
    "number_of_product_groups": "bigint",
    "most_freq_product_group_name": "string",
    "loyal_months_nr": "int",
    "customer_loyality": "int",
    "offer": "int",
}

_SPEND_MEASURES = ("transaction_amount", "most_exp_article_id")


def purchase_mart(data: RetailData, part_date: date | str) -> DataFrame:
    """Build the purchase mart for the month of ``part_date`` from purchases with a numeric ``price``.

    Articles that are unknown or have no product group count as one additional group.
    """
    dated_purchases = with_purchase_month(data.purchases, part_date, part_date)
    summary = summarise_months(
        dated_purchases, data.articles, "price", only_month=part_date
    )
    summary = summary.withColumn("number_of_product_groups", col("groups_with_unknown"))
    return with_age_band(summary, data.customers).select(*PURCHASE_MART_SCHEMA)


def prepare_priced_purchases(
    purchases: DataFrame,
    currency: str,
    first_month: date | str | None,
    last_month: date | str | None = None,
) -> DataFrame:
    """Filter purchases to a month range, adding ``part_date`` and the converted ``dm_price``."""
    return with_price(
        with_purchase_month(purchases, first_month, last_month), currency, "dm_price"
    )


def build_currency_mart_rows(
    priced_data: RetailData, currency: str, only_month: date | str | None = None
) -> DataFrame:
    """Build currency mart rows for all months in the output of ``prepare_priced_purchases``.

    A purchase without a converted price counts as a unit sold but adds nothing to the spend.
    ``only_month`` is passed to ``summarise_months``.
    """
    summary = summarise_months(
        priced_data.purchases, priced_data.articles, only_month=only_month
    )
    return with_mart_currency(
        with_age_band(summary, priced_data.customers), currency
    ).select(*CURRENCY_MART_SCHEMA)


def currency_mart(data: RetailData, part_date: date | str, currency: str) -> DataFrame:
    """Build the currency mart for the month of ``part_date``."""
    priced_purchases = prepare_priced_purchases(
        data.purchases, currency, part_date, part_date
    )
    return build_currency_mart_rows(
        data.with_purchases(priced_purchases), currency, only_month=part_date
    )


def build_multi_currency_summary(
    data: RetailData,
    currencies: Sequence[str],
    first_month: date | str | None = FIRST_MONTH,
) -> DataFrame:
    """Aggregate by customer and month with spend columns for each currency, converting only once."""
    priced_purchases = with_prices(
        with_purchase_month(data.purchases, first_month), currencies
    )
    price_cols = {
        f"{currency_code(currency)}_": price_column(currency) for currency in currencies
    }
    summary = with_age_band(
        summarise_months(priced_purchases, data.articles, price_cols), data.customers
    )
    shared_cols = [name for name in PURCHASE_MART_SCHEMA if name not in _SPEND_MEASURES]
    return summary.select(
        *shared_cols,
        *(prefix + name for prefix in price_cols for name in _SPEND_MEASURES),
    )


def select_currency_mart_rows(summary: DataFrame, currency: str) -> DataFrame:
    """Select one currency's mart rows from the output of ``build_multi_currency_summary``."""
    column_mapping = {
        f"{currency_code(currency)}_{name}": name for name in _SPEND_MEASURES
    }
    return with_mart_currency(
        summary.withColumnsRenamed(column_mapping), currency
    ).select(*CURRENCY_MART_SCHEMA)


def build_loyalty_mart_rows(
    priced_data: RetailData,
    currency: str,
    level: Column | int,
    counters: DataFrame | None = None,
    first_month: date | str | None = None,
    only_month: date | str | None = None,
) -> DataFrame:
    """Build loyalty mart rows for all months in the output of ``prepare_priced_purchases``.

    Streaks are computed across those months. If ``counters`` provides the streaks of the month
    before ``first_month``, they are extended. ``level`` may depend on ``part_date``. ``only_month``
    is passed to ``summarise_months``.
    """
    summary = summarise_months(
        priced_data.purchases, priced_data.articles, only_month=only_month
    )
    streaks = with_streak(summary)
    if counters is not None:
        streaks = extend_streaks(streaks, counters, first_month)
    return with_mart_currency(
        with_loyalty_flags(streaks, priced_data.customers, level), currency
    ).select(*LOYALTY_MART_SCHEMA)


def loyalty_mart(
    data: RetailData,
    part_date: date | str,
    currency: str,
    level: int,
    previous: DataFrame | None = None,
) -> DataFrame:
    """Build the loyalty mart for the month of ``part_date``.

    A buyer is loyal after ``level`` consecutive active months. If ``previous``, the prior month's
    mart, is provided, its streaks are extended without a cap. Otherwise streaks are computed from
    the last ``level`` months of purchases. At level 1 every streak is 1.
    """
    if validate_loyalty_level(level) == 1:
        previous = None
    elif previous is None:
        lookback_purchases = with_purchase_month(
            data.purchases, month_end(part_date, 1 - level), month_end(part_date, -1)
        )
        previous = compute_streak_counters(lookback_purchases, month_end(part_date, -1))
    priced_data = data.with_purchases(
        prepare_priced_purchases(data.purchases, currency, part_date, part_date)
    )
    return build_loyalty_mart_rows(
        priced_data, currency, level, previous, part_date, only_month=part_date
    )


def build_loyalty_history(
    data: RetailData,
    currency: str,
    level: int,
    first_month: date | str | None = FIRST_MONTH,
) -> DataFrame:
    """Build the loyalty mart from ``first_month`` onward, with a fixed level and uncapped streaks."""
    priced_purchases = prepare_priced_purchases(data.purchases, currency, first_month)
    return build_loyalty_mart_rows(
        data.with_purchases(priced_purchases), currency, validate_loyalty_level(level)
    )


def compute_streak_counters(dated_purchases: DataFrame, month: date) -> DataFrame:
    """Compute the streak of each buyer in ``month``, limited to the history in ``dated_purchases``."""
    streaks = with_streak(
        active_months(dated_purchases.filter(col("part_date") <= month))
    )
    return streaks.filter(col("part_date") == month)


def with_loyalty_flags(
    streaks: DataFrame, customers: DataFrame, level: Column | int
) -> DataFrame:
    """Add the customer's profile and the loyalty and offer flags derived from the streak."""
    flags = loyalty_flags(col("loyal_months_nr"), level, col("reachable"))
    return with_customer_profile(streaks, customers).withColumns(flags)


def with_mart_currency(df: DataFrame, currency: str) -> DataFrame:
    """Add the mart's currency as ``dm_currency``."""
    return df.withColumn("dm_currency", lit(currency_code(currency)))
