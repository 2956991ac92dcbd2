"""A small synthetic retail dataset covering boundary cases in the data mart rules."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import SparkSession

from tallymart.sources.tables import RetailData
from tests.support.frames import table


def customer(
    customer_id: str,
    age: int | None = 30,
    status: str | None = "ACTIVE",
    news: str | None = "Regularly",
) -> tuple:
    return (
        customer_id,
        'Mall, "Old Town"',
        date(2015, 1, 1),
        status,
        news,
        age,
        "00123",
    )


def article(article_id: str, product_group: str | None) -> tuple:
    return (
        article_id,
        1,
        "Thing, plain",
        "Red",
        "Thing",
        product_group,
        'Two lines,\n"quoted"',
    )


def make_purchase(
    purchase_date: str,
    customer_id: str | None,
    article_id: str | None = "0101",
    price: str | None = "1",
    currency: str | None = "USD",
    rates: str | None = None,
    loaded: str | None = None,
) -> tuple:
    """Build a purchase row. The load date defaults to the day after the purchase."""
    load_date = (
        date.fromisoformat(loaded)
        if loaded
        else date.fromisoformat(purchase_date) + timedelta(1)
    )
    return (
        purchase_date,
        customer_id,
        article_id,
        price,
        "store",
        currency,
        rates,
        load_date,
    )


CUSTOMERS = [
    customer("c1", 22),
    customer("c2", 23, news="NONE"),
    customer("c3", 59, status="PAUSED"),
    customer("c4", 60),
    customer("c5", None, None, None),
    customer("c6", 40),
]

ARTICLES = [
    article("0101", "Shoes"),
    article("0102", "Shoes"),
    article("0103", "Bags"),
    article("0104", "Socks"),
]

PURCHASES = [
    # c1 buys every month. In August two prices tie; the third is higher only before conversion to USD.
    make_purchase("2019-05-10", "c1"),
    make_purchase("2019-06-10", "c1"),
    make_purchase("2019-07-31", "c1"),
    make_purchase("2019-08-01", "c1", "0102", "10"),
    make_purchase("2019-08-15", "c1", "0101", "10"),
    make_purchase("2019-08-31", "c1", "0103", "16", "BYN", "{'usd':0.5}"),
    make_purchase("2019-09-01", "c1", "0101", "50"),
    # c2 is loyal but has no news subscription. In August price, date and top product group all tie.
    make_purchase("2019-06-05", "c2", "0103", "2"),
    make_purchase("2019-07-05", "c2", "0103", "2"),
    make_purchase("2019-08-05", "c2", "0104", "4", "EUR", '{"USD":1.25, "BYN": 2}'),
    make_purchase("2019-08-05", "c2", "0103", "5"),
    # Edge cases: unknown article (c3), no July purchase (c4), zero price (c5), unknown customer (c9).
    make_purchase("2019-07-20", "c3", "0101", "3"),
    make_purchase("2019-08-20", "c3", "0999", "7"),
    make_purchase("2019-06-15", "c4", "0104", "6"),
    make_purchase("2019-08-15", "c4", "0104", "6"),
    make_purchase("2019-08-31", "c5", "0101", "0"),
    make_purchase("2019-08-09", "c9", "0103", "9"),
]


def make_retail_data(
    spark: SparkSession, purchases: Sequence[tuple] = tuple(PURCHASES)
) -> RetailData:
    return RetailData(
        table(spark, "purchases", purchases),
        table(spark, "articles", ARTICLES),
        table(spark, "customers", CUSTOMERS),
    )
