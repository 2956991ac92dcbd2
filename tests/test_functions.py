"""Compare column expressions with plain Python implementations of the same rules."""

from __future__ import annotations

import csv
import json
import random
import sys
from datetime import date
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, inline, struct

from tallymart.functions import customers, dates, money, rates, records, text
from tallymart.months import month_end, months_before
from tallymart.operators.conversion import with_rate, with_usd_price
from tests.support.compare import assert_same_rows
from tests.support.frames import evaluate_expression, make_df, table
from tests.support.odd_rows import EDGE_CASE_DATES, EDGE_CASE_PRICES, EDGE_CASE_RATES
from tests.support.shop import make_purchase


def test_month_parses_from_prefix_but_day_requires_valid_date(spark):
    cases = {
        "2019-08-05": (date(2019, 8, 31), date(2019, 8, 5)),
        "2020-02-29 10:00:00": (date(2020, 2, 29), date(2020, 2, 29)),
        "1900-01-01": (date(1900, 1, 31), date(1900, 1, 1)),
        "2019-02-29": (date(2019, 2, 28), None),
        "2019-08-32": (date(2019, 8, 31), None),
        "2019-08": (date(2019, 8, 31), None),
        **dict.fromkeys(
            ["2019-13-01", "2019-8-5", "2100-01-01", " 2019-08-05", "", None],
            (None, None),
        ),
    }
    parsed = evaluate_expression(
        spark,
        list(cases),
        lambda col: struct(dates.month_of(col), dates.parse_date(col)),
    )
    assert list(map(tuple, parsed)) == list(cases.values())


def test_month_filters_match_parsed_month_across_year_boundary(spark):
    raw_dates = [
        *EDGE_CASE_DATES,
        "2018-10-31",
        "2018-11",
        "2018-12-99",
        "2019-01-31",
        "2019-02-01",
    ]
    months = [date(2018, 11, 30), date(2018, 12, 31), date(2019, 1, 31)]
    expected = [
        month in months
        for month in evaluate_expression(spark, raw_dates, dates.month_of)
    ]
    for predicate in (
        lambda col: dates.in_months(col, months),
        lambda col: dates.in_month_range(col, "2018-11-15", "2019-01-02"),
    ):
        assert (
            list(map(bool, evaluate_expression(spark, raw_dates, predicate)))
            == expected
        )


def test_month_parameters_resolve_to_month_end():
    assert month_end("2020-01-15", 1) == date(2020, 2, 29)
    assert months_before("2019-01-01", 2) == [date(2018, 11, 30), date(2018, 12, 31)]
    assert months_before("2018-10-31", 3, "2018-09-01") == [date(2018, 9, 30)]


def test_parse_price_accepts_only_plain_decimals(spark):
    prices = evaluate_expression(spark, EDGE_CASE_PRICES, money.parse_price)
    valid = [
        "0",
        "-0",
        "0.00",
        "-5",
        "-19.99",
        "007",
        "5.000",
        "9999999.99999999999999999",
    ]
    valid += ["0.00000000000000001", "-0.00000000000000001"]
    assert prices == [
        Decimal(raw) if raw in valid else None for raw in EDGE_CASE_PRICES
    ]


USD_RATES = {
    "{'usd': 0.5}": "0.5",
    '{"EUR": 0.9, "USD": 1.25}': "1.25",
    " { 'Usd' : '5e-1' }\n": "0.5",
    "{'usd': 0.5, 'x': 1234567, 'y': null, 'z': 'n/a'}": "0.5",
    "{'usd': 1.5, 'USD': 2.5}": "2.5",
    "{'usd': 'n/a', 'usd': -2}": "-2",
    '{"\\u0055sd": 3}': "3",
    "{'usd': 0.123456785}": "0.12345679",
    "{'usd': 0.12345678499999999999999}": "0.12345678",
    "{'usd': 99999.999999994}": "99999.99999999",
    "{'usd': 1e-999999999}": "0",
    "{'usd': 0e99}": "0",
    "{" + "'x': 1.5, " * 20_000 + "'usd': 7.0}": "7",
    "{" + "'x':'\\n'," * 20_000 + "'usd': 8}": "8",
    **dict.fromkeys(
        [
            "{'usd': 99999.999999995}",
            "{'usd': 1e999999999}",
            "{'usd': 1.5, 'usd': 'n/a'}",
        ]
    ),
    **dict.fromkeys(
        ["{'usd': 0.5,}", "{'usd': 0.5, ", "{'usd': 0.5} x", "{'usd': 0.5, 'x': [1]}"]
    ),
    **dict.fromkeys(
        [
            "{'usd': .5}",
            "{'usd': 00.5}",
            "{'usd': 1/2}",
            "{'usd': NaN}",
            "{'usd': ' 1'}",
        ]
    ),
    **dict.fromkeys(
        ["{'eur': 2.0}", "{'usdt': 2.0}", "{'x': \"'usd': 9\"}", "{}", "", None]
    ),
}


def test_with_rate_extracts_rate_from_dictionary_strings(spark):
    df = make_df(spark, [(raw,) for raw in USD_RATES], current_exchange_rate="string")
    actual = dict(with_rate(df.repartition(2), "usd", "rate").collect())
    assert actual == {raw: rate and Decimal(rate) for raw, rate in USD_RATES.items()}


def test_single_rate_lookup_matches_exploded_rate_entries(spark):
    df = make_df(
        spark,
        [(raw,) for raw in {*EDGE_CASE_RATES, *USD_RATES}],
        current_exchange_rate="string",
    )
    entries_df = df.withColumn(
        "entries", rates.parse_rate_entries(F.col("current_exchange_rate"))
    )
    exploded_df = entries_df.select(
        "*", inline(rates.last_entry_per_code(F.col("entries")))
    )
    for code in ("USD", "BYN"):
        currency_df = exploded_df.filter(F.col("code") == code)
        parsed_rates_df = currency_df.select(
            "current_exchange_rate", rates.parse_rate(F.col("number")).alias("rate")
        )
        assert_same_rows(parsed_rates_df.dropna(), with_rate(df, code, "rate").dropna())


def test_is_well_formed_matches_strict_json_parser(spark):
    def is_flat_object(raw: str) -> bool:
        try:
            parsed = json.loads(raw, object_pairs_hook=tuple)
        except ValueError:
            return False
        return isinstance(parsed, tuple) and not any(
            isinstance(v, (tuple, list)) for _, v in parsed
        )

    # Fuzz a synthetic JSON object by replacing or deleting one character per sample.
    rng = random.Random(5)
    valid_json = '{"usd": 10.5, "a\\n": "b", "eur": -1e3, "x": null}'
    positions = [rng.randrange(len(valid_json)) for _ in range(3000)]
    samples = [
        valid_json[:i] + rng.choice(["", *'{}[],:"\\ \t\n0.e-u']) + valid_json[i + 1 :]
        for i in positions
    ]
    assert evaluate_expression(spark, samples, rates.is_well_formed) == list(
        map(is_flat_object, samples)
    )


def test_conversion_is_exact_and_rounds_half_away_from_zero(spark):
    rng = random.Random(2)
    cases = [
        ("9999999.99999999999999999", "99999.99999999"),
        ("-0.00000000000000001", "0.5"),
    ]
    cases += [
        (f"{rng.uniform(-99, 99):.17f}", f"{rng.uniform(0, 9):.8f}") for _ in range(300)
    ]
    rows = [
        make_purchase("2019-08-01", "c", "a", price, "EUR", f"{{'usd': {rate}}}")
        for price, rate in cases
    ]
    converted_df = with_usd_price(table(spark, "purchases", rows).repartition(2))
    with localcontext() as context:
        context.prec = 60
        expected = [
            (
                price,
                (Decimal(price) * Decimal(rate)).quantize(
                    Decimal("1e-17"), ROUND_HALF_UP
                ),
            )
            for price, rate in cases
        ]
    assert_same_rows(converted_df.select("price", "usd_price"), expected)


def test_currency_code_is_uppercased_and_validated():
    assert money.currency_code("usd") == "USD"
    with pytest.raises(ValueError, match="letters"):
        money.currency_code("U.D")


def test_age_bands(spark):
    ages = [None, "-1", "22", "23", "59", "60", "999"]
    assert evaluate_expression(
        spark, ages, lambda age: customers.age_band(age.cast("int"))
    ) == list("SSSAARR")


def test_tokenization_with_default_alphabet(spark):
    cases = {
        "The cat, the CAT!": ["the", "cat", "the", "cat"],
        "it's 2019 -- well-known": ["it's", "219", "wellknown"],
        "café 100 0 ...": ["caf", "1"],
        "the\xa0cat\t'": ["the", "cat", "'"],
        "\ufeffİz \u212aelvin a\u200bb": ["iz", "kelvin", "ab"],
        "   ": [],
        None: None,
    }
    assert evaluate_expression(spark, list(cases), text.words) == list(cases.values())


def test_unicode_alphabet_preserves_zeros_accents_and_non_latin_scripts(spark):
    line = "2019 Café cafe\u0301 Well-known ΟΔΟΣ, Вода ½"
    expected = ["2019", "café", "cafe\u0301", "wellknown", "οδος", "вода"]
    assert evaluate_expression(
        spark, [line], lambda col: text.words(col, text.UNICODE_ALPHABET)
    ) == [expected]


def test_tokenization_splits_on_exactly_unicode_whitespace(spark):
    code_points = (cp for cp in range(sys.maxunicode + 1) if not 0xD800 <= cp <= 0xDFFF)
    all_chars = "x".join(map(chr, code_points))
    assert evaluate_expression(spark, [all_chars], text.spellings) == [
        all_chars.split()
    ]


def test_case_conversion_is_locale_independent(spark):
    locale = spark.sparkContext._jvm.java.util.Locale
    original_locale = locale.getDefault()
    locale.setDefault(locale.forLanguageTag("tr"))
    try:
        actual = evaluate_expression(
            spark, ["Éi I"], lambda col: array(text.lower(col), text.upper(col))
        )
    finally:
        locale.setDefault(original_locale)
    assert actual == [["éi i", "ÉI I"]]


def test_record_fields_unquotes_valid_csv_and_returns_null_for_malformed(spark):
    valid = [
        "a,b",
        ",",
        ' a ,"b,""c""",',
        '"",""""',
        '"two\nlines"',
        '"' + '""x' * 30_000 + '"',
    ]
    malformed = ['a"b', '"open', '"a"b', ' "a"', "a\nb"]
    expected = [*csv.reader(valid), *[None] * len(malformed)]
    assert (
        evaluate_expression(spark, valid + malformed, records.record_fields) == expected
    )
