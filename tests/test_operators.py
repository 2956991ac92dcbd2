"""Tests for the shared DataFrame operators against brute-force reference results."""

from __future__ import annotations

import random
from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    desc,
    format_string,
    lit,
    row_number,
    when,
)

from tallymart.months import month_end, months_before
from tallymart.operators.conversion import with_prices, with_usd_price
from tallymart.operators.customer_months import CUSTOMER_MONTH_KEY
from tallymart.operators.purchases import drop_redelivered_rows
from tallymart.operators.ranking import compute_lower_quantiles, with_running_totals
from tallymart.operators.rows import repeat_rows
from tallymart.operators.streaks import extend_streaks, with_streak
from tallymart.operators.terms import terms
from tallymart.plans.exchange import convert_prices
from tallymart.plans.loyalty import advance_streaks
from tests.support.compare import assert_same_rows
from tests.support.frames import make_df, settings, table
from tests.support.shop import PURCHASES, make_purchase

MONTHS = months_before("2019-04-30", 6)


def test_streaks_match_brute_force_for_all_activity_patterns(spark):
    patterns = [f"{mask:06b}" for mask in range(64)]
    active_keys = [
        (p, month) for p in patterns for month, bit in zip(MONTHS, p) if bit == "1"
    ]
    null_keys = [(None, month) for month in MONTHS]
    streaks = with_streak(
        make_df(spark, active_keys + null_keys, customer_id="string", part_date="date")
    )

    def make_expected_row(pattern: str | None, month: date) -> tuple:
        length = (
            len(pattern[: MONTHS.index(month) + 1].split("0")[-1]) if pattern else 1
        )
        return pattern, month, month_end(month, 1 - length), length

    assert_same_rows(
        streaks, [make_expected_row(*key) for key in active_keys + null_keys]
    )

    # Extending any month's streak counters incrementally matches a full recompute.
    later_streaks = with_streak(
        streaks.filter(col("part_date") > MONTHS[2]).select(*CUSTOMER_MONTH_KEY)
    )
    extended = extend_streaks(
        later_streaks, streaks.filter(col("part_date") == MONTHS[2]), MONTHS[3]
    )
    assert_same_rows(
        extended, streaks.filter(col("part_date") > MONTHS[2]).drop("streak_start")
    )


@pytest.mark.parametrize(
    ("level", "expected"), [(1, (1, 1, 1)), (8, (8, 1, 1)), (9, (8, 0, 0))]
)
def test_advance_streaks_uses_only_previous_month_counter(spark, shop, level, expected):
    prior_streaks = table(
        spark,
        "prior_streaks",
        [("c1", date(2019, 8, 31), 7), ("c1", date(2019, 7, 31), 99)],
    )
    result = advance_streaks(
        shop.purchases, prior_streaks, shop.customers, "2019-09-10", level
    )
    assert_same_rows(result, [(date(2019, 9, 30), "c1", *expected)])


def test_running_totals_match_window_functions_when_groups_span_partitions(spark):
    rng = random.Random(4)
    rows = [
        (
            rng.choice(["hot", "hot", "hot", "cold", None]),
            row_id,
            Decimal(rng.randrange(10**20)) / 10**17,
        )
        for row_id in range(2000)
    ]
    amounts = make_df(spark, rows, group="string", id="int", amount="decimal(38,17)")
    order = [desc("amount"), asc("id")]
    group_window = Window.partitionBy("group")
    expected = amounts.select(
        "*",
        row_number().over(group_window.orderBy(*order)),
        count("*").over(group_window),
        F.sum("amount").over(group_window.orderBy(*order)),
        F.sum("amount").over(group_window),
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert_same_rows(
            with_running_totals(amounts, ["group"], order, ["amount"]), expected
        )


def test_lower_quantiles_apply_weights_and_ignore_nulls(spark):
    rows = [
        ("even", 1, 2),
        ("even", 5, 1),
        ("even", 9, 1),
        ("even", None, 50),
        ("odd", 3, 1),
        ("odd", 4, 2),
    ]
    values = make_df(spark, rows, group="string", value="int", weight="int")
    probabilities = {"median": Fraction(1, 2), "high": Fraction(3, 4)}
    quantiles = compute_lower_quantiles(
        values, ["group"], "value", probabilities, "weight"
    )
    assert_same_rows(quantiles, [("even", 1, 5), ("odd", 4, 4)])


def test_rows_are_repeated_across_chunks(spark):
    rows = [("a", 1), ("b", 3), (None, 7)]
    repeated = repeat_rows(
        make_df(spark, rows, name="string", times="bigint"), "times", chunk=3
    )
    assert_same_rows(repeated, [row for row in rows for _ in range(row[1])])


def test_drops_redelivered_rows_but_keeps_duplicates_within_first_delivery(spark):
    original = [make_purchase("2019-08-01", None)] * 2
    redelivered = [make_purchase("2019-08-01", None, loaded="2019-09-09")] * 3
    new_rows = [make_purchase("2019-08-01", None, price="2", loaded="2019-09-09")]
    assert_same_rows(
        drop_redelivered_rows(
            table(spark, "purchases", original + redelivered + new_rows)
        ),
        original + new_rows,
    )


def test_only_exact_currency_match_skips_conversion(spark):
    rows = [
        make_purchase("2019-08-01", "c", price="3", currency=c, rates="{'usd': 2}")
        for c in ("USD", "usd", None)
    ]
    prices = with_usd_price(table(spark, "purchases", rows)).select(
        "currency", "usd_price"
    )
    assert dict(prices.collect()) == {"USD": 3, "usd": 6, None: 6}


def test_conversion_is_consistent_for_frequent_and_rare_rate_dictionaries(spark):
    row_id = col("id")
    rate = when(row_id % 2 == 0, 7).otherwise(row_id % 99_991)
    purchases = spark.range(150_000).select(
        rate.alias("rate"),
        lit("2").alias("price"),
        lit("EUR").alias("currency"),
        format_string("{'usd': %d.0, 'byn': 3}", rate).alias("current_exchange_rate"),
    )
    converted = with_prices(purchases, ["usd", "EUR", "BYN"])
    has_expected_prices = "usd_price = 2 * rate AND eur_price = 2 AND byn_price = 6"
    assert converted.filter(has_expected_prices).count() == 150_000


def test_strict_conversion_raises_only_on_unconvertible_rows(shop):
    assert len(convert_prices(shop.purchases, ["USD"], strict=True).collect()) == len(
        PURCHASES
    )
    with pytest.raises(SparkRuntimeException, match="Cannot convert to EUR: no_rates"):
        convert_prices(
            shop.purchases.filter("currency = 'USD'"), ["EUR"], strict=True
        ).collect()


@pytest.mark.parametrize(
    ("length", "expected"),
    [
        (1, ["red", "fox", "red", "one", "two", "a", "a", "a"]),
        (2, ["red fox", "fox red", "a a", "a a"]),
        (3, ["red fox red", "a a a"]),
        (4, []),
    ],
)
def test_ngrams_span_dropped_tokens_but_not_line_breaks(spark, length, expected):
    texts = make_df(
        spark,
        [("Red -- fox. Red",), ("one\rtwo\r\na a a\n",), ("",), (None,)],
        value="string",
    )
    assert_same_rows(terms(texts, length=length), [(ngram,) for ngram in expected])
