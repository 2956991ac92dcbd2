"""Exact decimal arithmetic for prices and amounts."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when
from pyspark.sql.types import DecimalType

# price * rate has a precision of exactly 38, so the product is rounded only once.
PRICE_TYPE = DecimalType(24, 17)
RATE_TYPE = DecimalType(13, 8)
AMOUNT_TYPE = DecimalType(38, 17)

PRICE_PATTERN = r"\A-?\d{1,7}(?:\.\d{1,17})?\z"


def currency_code(currency: str) -> str:
    """Validate a target currency parameter and return it in upper case."""
    code = currency.upper()
    if not re.fullmatch("[A-Z]+", code):
        raise ValueError(f"A currency code consists of letters, got {currency!r}")
    return code


def is_price(text: Column) -> Column:
    """Check the price format: optional minus, 1-7 digits, up to 17 decimal places. Never null."""
    return text.rlike(PRICE_PATTERN).eqNullSafe(True)


def parse_price(text: Column) -> Column:
    """Parse a price as an exact decimal, returning null if it is invalid."""
    return when(is_price(text), text.try_cast(PRICE_TYPE))


def apply_rate(price: Column, rate: Column) -> Column:
    """Multiply ``price`` by ``rate``, rounding half up to 17 decimal places."""
    return (price * rate).cast(AMOUNT_TYPE)


def zero_if_null(amount: Column) -> Column:
    """Replace a null ``amount`` with zero at full decimal scale."""
    return coalesce(amount, lit(0).cast(AMOUNT_TYPE))
