"""Currency conversion and analysis of the exchange rate dictionaries embedded in purchases."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    inline,
    last,
    lit,
    when,
)

from tallymart.functions.aggregates import most_frequent
from tallymart.functions.dates import parse_date, month_of
from tallymart.functions.money import (
    AMOUNT_TYPE,
    RATE_TYPE,
    currency_code,
    is_price,
    parse_price,
    apply_rate,
)
from tallymart.functions.rates import (
    last_entry_per_code,
    parse_rate_entries,
    parse_rate,
)
from tallymart.months import FIRST_MONTH
from tallymart.operators.conversion import (
    failure_reason,
    price_column,
    with_prices,
    with_rate,
    with_usd_price,
)
from tallymart.operators.joins import splittable_join
from tallymart.operators.masters import with_master_data
from tallymart.operators.purchases import with_purchase_day, with_purchase_month
from tallymart.operators.ranking import compute_lower_quantiles
from tallymart.operators.rows import filter_without_pushdown
from tallymart.sources.scratch import checkpoint_dataframe, staged
from tallymart.sources.tables import RetailData

REPORTING_CURRENCIES = ("USD", "EUR", "BYN")

_MEDIAN_QUANTILE = Fraction(1, 2)


def convert_prices(
    purchases: DataFrame,
    currencies: Sequence[str] = REPORTING_CURRENCIES,
    strict: bool = False,
) -> DataFrame:
    """Convert every purchase price to each currency; ``strict`` fails on unconvertible prices."""
    base_cols = ("t_dat", "customer_id", "article_id", "price", "currency")
    return with_prices(purchases, currencies, strict).select(
        *base_cols, *map(price_column, currencies)
    )


def summarize_conversion_failures(
    purchases: DataFrame, currencies: Sequence[str] = REPORTING_CURRENCIES
) -> DataFrame:
    """Count the rows and buyers that fail strict conversion per target currency, month and reason."""
    failed_currencies = array(
        *(
            when(col(price_column(currency)).isNull(), currency_code(currency))
            for currency in currencies
        )
    )
    conversions = with_prices(purchases, currencies).withColumn(
        "dm_currency", explode(failed_currencies)
    )
    return (
        conversions.filter(col("dm_currency").isNotNull())
        .groupBy(
            "dm_currency",
            month_of(col("t_dat")).alias("part_date"),
            failure_reason().alias("reason"),
        )
        .agg(
            count("*").alias("purchase_rows"),
            count_distinct("customer_id").alias("buyers"),
        )
    )


def enrich_purchases(data: RetailData) -> DataFrame:
    """Enrich every purchase with parsed dates, USD price, product group and the buyer's age band."""
    t_dat = col("t_dat")
    parsed = with_usd_price(data.purchases).withColumns(
        {"part_date": month_of(t_dat), "purchase_day": parse_date(t_dat)}
    )
    parsed = parsed.select(
        "part_date", "purchase_day", "customer_id", "article_id", "usd_price"
    )
    return with_master_data(parsed, data.articles, data.customers).select(
        "part_date",
        "purchase_day",
        "customer_id",
        "article_id",
        "usd_price",
        "known_article",
        "product_group_name",
        "customer_group_by_age",
    )


def _count_rate_dictionaries(dated_purchases: DataFrame, *keys: str) -> DataFrame:
    """Count rows per raw rate dictionary as ``quotes``, so each is parsed once rather than per row."""
    rate_cols = ["currency", "current_exchange_rate"]
    return (
        dated_purchases.dropna(subset=rate_cols)
        .groupBy(*keys, *rate_cols)
        .agg(count("*").alias("quotes"))
    )


def compute_daily_exchange_rates(purchases: DataFrame) -> DataFrame:
    """Compute the most frequent, lowest and highest quoted rate per day and currency pair."""
    dictionaries = _count_rate_dictionaries(
        with_purchase_day(purchases), "purchase_day"
    )
    entries = dictionaries.withColumn(
        "entries", parse_rate_entries(col("current_exchange_rate"))
    )
    entries = entries.select(
        "purchase_day",
        "currency",
        "quotes",
        inline(last_entry_per_code(col("entries"))),
    )
    rates = entries.withColumns(
        {"target_currency": col("code"), "rate": parse_rate(col("number"))}
    )
    keys = ["purchase_day", "currency", "target_currency"]
    rate_counts = (
        filter_without_pushdown(rates, col("rate").isNotNull())
        .groupBy(*keys, "rate")
        .agg(F.sum("quotes").alias("rate_quotes"))
    )
    return rate_counts.groupBy(keys).agg(
        F.sum("rate_quotes").alias("quotes"),
        count("*").alias("distinct_rates"),
        most_frequent(col("rate"), col("rate_quotes")).alias("usual_rate"),
        F.min("rate").alias("low_rate"),
        F.max("rate").alias("high_rate"),
    )


def forward_fill_rates(purchases: DataFrame) -> DataFrame:
    """Convert purchases that lack a USD rate using the last known rate for their currency.

    The most frequent daily rate is forward-filled over a calendar with one row per currency and
    day, which turns the as-of lookup into an equi-join.
    """
    keys = ["currency", "purchase_day"]
    rate = col("usd_rate")
    non_usd_purchases = with_purchase_day(purchases.filter(col("currency") != "USD"))

    # Fill nulls so that days without any rate dictionary still appear in the calendar.
    dictionaries = _count_rate_dictionaries(
        non_usd_purchases.fillna({"current_exchange_rate": ""}), "purchase_day"
    )
    daily_rates = (
        with_rate(dictionaries, "USD", "usd_rate")
        .groupBy(*keys, "usd_rate")
        .agg(F.sum("quotes").alias("quotes"))
        .groupBy(keys)
        .agg(most_frequent(rate, col("quotes")).alias("usd_rate"))
    )
    currency_window = Window.partitionBy("currency").orderBy("purchase_day")
    rate_calendar = daily_rates.select(
        *keys,
        F.max(when(rate.isNotNull(), col("purchase_day")))
        .over(currency_window)
        .alias("rate_day"),
        last(rate, ignorenulls=True).over(currency_window).alias("usd_rate"),
    )

    purchases_with_rate = with_rate(
        non_usd_purchases.filter(is_price(col("price"))), "USD", "usd_rate"
    )
    purchases_missing_rate = filter_without_pushdown(
        purchases_with_rate, rate.isNull()
    ).drop("usd_rate")
    price = parse_price(col("price"))
    return purchases_missing_rate.join(rate_calendar, keys, "left").select(
        "purchase_day",
        "customer_id",
        "article_id",
        "currency",
        price.alias("price"),
        "rate_day",
        "usd_rate",
        apply_rate(price, rate).alias("usd_price"),
    )


def find_rate_outliers(
    purchases: DataFrame, tolerance: Fraction = Fraction(1, 10)
) -> DataFrame:
    """Find USD rates outside a relative ``tolerance`` of the median for their month and currency.

    Exact medians are computed from the rate dictionary counts. Buyers are then counted only for
    purchases whose dictionary contains an outlier.
    """
    keys = ["part_date", "currency"]
    rate = col("usd_rate")
    median = col("median_rate")
    dated_purchases = with_purchase_month(purchases)
    rates = checkpoint_dataframe(
        with_rate(
            _count_rate_dictionaries(dated_purchases, "part_date"), "USD", "usd_rate"
        )
    )
    medians = compute_lower_quantiles(
        rates, keys, "usd_rate", {"median_rate": _MEDIAN_QUANTILE}, "quotes"
    )
    is_outlier = (
        F.abs(rate - median) * tolerance.denominator
        > F.abs(median) * tolerance.numerator
    )
    outliers = staged(splittable_join(rates, medians, *keys).filter(is_outlier))
    return (
        dated_purchases.join(outliers, [*keys, "current_exchange_rate"])
        .groupBy(*keys, rate, median)
        .agg(
            count("*").alias("purchase_rows"),
            count_distinct("customer_id").alias("buyers"),
        )
    )


def compute_constant_currency_spend(
    purchases: DataFrame, base_month: date | str = FIRST_MONTH
) -> DataFrame:
    """Compute monthly USD spend per currency at actual rates and at the ``base_month`` median rate."""
    currency = col("currency")
    priced_purchases = with_usd_price(
        with_purchase_month(purchases.filter(currency.isNotNull()))
    )
    spend = (
        filter_without_pushdown(priced_purchases, col("usd_price").isNotNull())
        .groupBy("part_date", "currency")
        .agg(
            count("*").alias("purchase_rows"),
            F.sum(parse_price(col("price")).cast(AMOUNT_TYPE)).alias("local_amount"),
            F.sum("usd_price").alias("usd_amount"),
        )
    )

    base_purchases = with_purchase_month(purchases, base_month, base_month)
    dictionaries = _count_rate_dictionaries(
        base_purchases.filter((currency != "USD") & is_price(col("price")))
    )
    rates = with_rate(dictionaries, "USD", "usd_rate")
    base_rates = compute_lower_quantiles(
        rates, ["currency"], "usd_rate", {"base_rate": _MEDIAN_QUANTILE}, "quotes"
    )

    base_rate = when(currency == "USD", lit(1).cast(RATE_TYPE)).otherwise(
        col("base_rate")
    )
    constant_usd_amount = col("local_amount").cast("double") * base_rate.cast("double")
    return spend.join(base_rates, "currency", "left").select(
        *spend.columns,
        base_rate.alias("base_rate"),
        constant_usd_amount.alias("constant_usd_amount"),
    )
