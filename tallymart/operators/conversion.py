"""Currency conversion of purchase prices, using the exchange rates stored on each row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    raise_error,
    struct,
    to_json,
    when,
)

from tallymart.functions.money import (
    AMOUNT_TYPE,
    currency_code,
    is_price,
    parse_price,
    apply_rate,
)
from tallymart.functions.rates import is_well_formed, parse_rate, extract_rate_text

_RATES_COLUMN = "current_exchange_rate"


def with_rate(
    df: DataFrame, currency: str, output_col: str, condition: Column | None = None
) -> DataFrame:
    """Add each row's ``currency`` rate as ``output_col``, skipping rows that fail ``condition``."""
    rates = (
        col(_RATES_COLUMN) if condition is None else when(condition, col(_RATES_COLUMN))
    )
    # Extract the text into its own column so that the rates string is matched only once per row.
    extracted = df.withColumn(output_col, extract_rate_text(rates, currency))
    return extracted.withColumn(output_col, parse_rate(col(output_col)))


def with_price(
    purchases: DataFrame, currency: str, output_col: str, strict: bool = False
) -> DataFrame:
    """Add each row's price in ``currency`` as ``output_col``.

    A row whose currency matches exactly keeps its price, regardless of its rates. Any other row is
    converted with its own rate. A row without a valid price or a required rate gets null, or fails
    the job if ``strict`` is set.
    """
    code = currency_code(currency)
    is_same_currency = col("currency").eqNullSafe(code)
    rate = col(output_col)
    price = parse_price(col("price"))
    converted = when(is_same_currency, price.cast(AMOUNT_TYPE)).otherwise(
        apply_rate(price, rate)
    )
    if strict:
        row_json = to_json(
            struct("t_dat", "customer_id", "article_id", "price", "currency")
        )
        message = concat_ws(
            ": ", lit(f"Cannot convert to {code}"), failure_reason(), row_json
        )
        converted = coalesce(converted, raise_error(message))
    return with_rate(purchases, code, output_col, ~is_same_currency).withColumn(
        output_col, converted
    )


def with_usd_price(purchases: DataFrame) -> DataFrame:
    """Add ``usd_price``, the common measure of spend in reports."""
    return with_price(purchases, "USD", "usd_price")


def price_column(currency: str) -> str:
    """Return the name of the price column for ``currency``."""
    return f"{currency.lower()}_price"


def with_prices(
    purchases: DataFrame, currencies: Sequence[str], strict: bool = False
) -> DataFrame:
    """Add a price column per currency, each converted directly from the original price."""
    for code in dict.fromkeys(map(currency_code, currencies)):
        purchases = with_price(purchases, code, price_column(code), strict)
    return purchases


def failure_reason() -> Column:
    """Return the reason a conversion failed. Only meaningful for rows with no converted price."""
    rates = col(_RATES_COLUMN)
    return (
        when(~is_price(col("price")), "bad_price")
        .when(rates.isNull(), "no_rates")
        .when(~is_well_formed(rates), "malformed_rates")
        .otherwise("missing_rate")
    )
