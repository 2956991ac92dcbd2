"""Tests for reports on small synthetic datasets, with results hand-computed from business rules."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import DataFrame

from tallymart.months import FIRST_MONTH, months_before
from tallymart.queries import (
    customers,
    deliveries,
    exchange,
    loyalty,
    marts,
    quality,
    sales,
    vocabulary,
)
from tests.support.compare import assert_same_rows
from tests.support.frames import write_tables
from tests.support.shop import ARTICLES, CUSTOMERS, article, make_purchase

JAN, FEB, MAR, APR, MAY = months_before("2019-06-30", 5)

# Customer c1 has a duplicate purchase, an inactive month and a month with no valid price.
# The remaining rows cover an unknown customer, a null customer ID and an unparseable date.
PURCHASE_ROWS = [
    *[make_purchase("2019-01-10", "c1", "0101", "10")] * 2,
    make_purchase("2019-02-09", "c1", "0103", "5"),
    make_purchase("2019-04-10", "c1", "0104", "n/a"),
    make_purchase("2019-01-20", "c9", "0999", "20"),
    make_purchase("2019-02-01", None, "0101", "1"),
    make_purchase("soon", "c2", "0101", "7", loaded="2019-05-01"),
]

EXPECTED_PURCHASE_REPORTS = {
    customers.rolling_spend: [
        ("c1", JAN, 20, 0, 20, 20, 1),
        ("c1", FEB, 5, 20, 25, 25, 2),
        ("c1", APR, 0, 0, 5, 25, 2),
        ("c9", JAN, 20, 0, 20, 20, 0),
    ],
    customers.cohort_retention: [
        (JAN, 0, 2, 2, 2, 1.0, 40),
        (JAN, 1, 2, 1, 1, 0.5, 5),
        (JAN, 3, 2, 1, 0, 0.5, None),
    ],
    customers.customer_flows: [
        (JAN, "S", 1, 0, 0, 0),
        (JAN, None, 1, 0, 0, 0),
        (FEB, "S", 0, 1, 0, 0),
        (FEB, None, 0, 0, 0, 1),
        (MAR, "S", 0, 0, 0, 1),
        (APR, "S", 0, 0, 1, 0),
        (MAY, "S", 0, 0, 0, 1),
    ],
    customers.repurchase_gaps: [("c1", 2, 45.0, 45.0, 60, date(2019, 4, 10), True)],
    customers.favourite_group_moves: [(FEB, "Shoes", "Bags", 1, 1.0)],
    customers.customer_lifetime_mart: [
        ("c1", "S", JAN, APR, 3, 2, 4, 3, "Shoes", 25),
        ("c9", None, JAN, JAN, 1, 1, 1, 0, None, 20),
        *(
            (f"c{n}", band, None, None, 0, 0, 0, 0, None, None)
            for n, band in enumerate("AARSA", 2)
        ),
    ],
    customers.customer_base_by_age_band: [
        ("S", "ACTIVE", "Regularly", 1, 0, 0, 0),
        ("A", "ACTIVE", "NONE", 1, 0, 0, 0),
        ("A", "PAUSED", "Regularly", 1, 0, 0, 1),
        ("R", "ACTIVE", "Regularly", 1, 0, 0, 1),
        ("S", None, None, 1, 1, 0, 1),
        ("A", "ACTIVE", "Regularly", 1, 0, 0, 1),
    ],
    loyalty.loyalty_spells: [
        ("c1", 1, JAN, FEB, 2, 3, 25, 1),
        ("c1", 2, APR, APR, 1, 1, None, None),
        ("c9", 1, JAN, JAN, 1, 1, 20, None),
    ],
    loyalty.offer_follow_up: [
        (JAN, "other", 2, 1, 0.5, 5),
        (FEB, "other", 1, 0, 0.0, 0),
        (APR, "other", 1, 0, 0.0, 0),
    ],
    loyalty.offer_funnel: [
        *((JAN, n, 2, *([2, 1, 1] if n == 1 else [0, 0, 0])) for n in range(1, 13)),
        *((FEB, n, 1, *[int(n <= 2)] * 3) for n in range(1, 13)),
        *((APR, n, 1, *[int(n == 1)] * 3) for n in range(1, 13)),
    ],
    sales.top_articles_by_group: [
        (JAN, "Shoes", 1, "0101", 2, 1, 20, None),
        (JAN, None, 1, "0999", 1, 1, 20, None),
        (FEB, "Shoes", 1, "0101", 1, 0, 1, 1),
        (FEB, "Bags", 1, "0103", 1, 1, 5, None),
        (APR, "Socks", 1, "0104", 1, 1, None, None),
    ],
    quality.unknown_keys: [
        (key_type, unknown_key, 1, 20, date(2019, 1, 21), date(2019, 1, 21))
        for key_type, unknown_key in (("customer", "c9"), ("article", "0999"))
    ],
    quality.purchase_quality_report: [
        (JAN, 3, 0, 0, 1, 0, 1, 0, 0, 0, 0),
        (FEB, 2, 0, 1, 0, 0, 0, 0, 0, 0, 0),
        (APR, 1, 0, 0, 0, 0, 0, 1, 0, 0, 0),
        (None, 1, 1, 0, 0, 0, 0, 0, 0, 0, 0),
    ],
}

TEXT_LINES = [
    ("a.txt", 1, "Go go go go go go", JAN),
    ("a.txt", 2, "go -- on.\nstop", JAN),
    ("drafts/b.txt", 1, "go in", JAN),
    ("empty.txt", 1, "", JAN),
]

EXPECTED_TEXT_REPORTS = {
    vocabulary.trigram_count: [("go go go", 4, 1)],
    vocabulary.next_word_table: [
        ("go", 1, "go", 5, 5 / 7, 3),
        ("go", 2, "in", 1, 1 / 7, 3),
        ("go", 3, "on", 1, 1 / 7, 3),
    ],
    vocabulary.bigram_collocations: [("go", "go", 5, 7, 5, 1.0)],
    vocabulary.file_keywords: [
        ("a.txt", 1, "on", 1, 1, math.log(2)),
        ("a.txt", 2, "stop", 1, 1, math.log(2)),
        ("a.txt", 3, "go", 7, 2, 0.0),
        ("drafts/b.txt", 1, "in", 1, 1, math.log(2)),
        ("drafts/b.txt", 2, "go", 1, 2, 0.0),
    ],
    vocabulary.vocabulary_coverage: [
        ("go", 8, 1, 8, 8 / 11),
        ("in", 1, 2, 9, 9 / 11),
        ("on", 1, 3, 10, 10 / 11),
        ("stop", 1, 4, 11, 1.0),
    ],
    vocabulary.word_spellings: [("go", 2, 8, 1, "go")],
}


@pytest.fixture
def run(spark, tmp_path) -> Callable[..., DataFrame]:
    """Return a helper that runs a query on the sample master tables and the given rows."""

    def run_query(
        query: Callable, purchases: Sequence[tuple] = (), **tables: Sequence
    ) -> DataFrame:
        tables = {
            "articles": ARTICLES,
            "customers": CUSTOMERS,
            "purchases": purchases,
            **tables,
        }
        return query(spark, write_tables(tmp_path, **tables))

    return run_query


def make_eur_purchase(
    day: str, rate: float | None, price: str = "10", buyer: str | None = "c1"
) -> tuple:
    return make_purchase(
        day, buyer, "0101", price, "EUR", rate and f"{{'usd': {rate}}}"
    )


@pytest.mark.parametrize(
    "query", EXPECTED_PURCHASE_REPORTS, ids=lambda query: query.__name__
)
def test_purchase_report_matches_expected_rows(run, query):
    assert_same_rows(run(query, PURCHASE_ROWS), EXPECTED_PURCHASE_REPORTS[query])


@pytest.mark.parametrize(
    "query", EXPECTED_TEXT_REPORTS, ids=lambda query: query.__name__
)
def test_text_report_matches_expected_rows(run, query):
    assert_same_rows(run(query, text_lines=TEXT_LINES), EXPECTED_TEXT_REPORTS[query])


def test_tied_customers_get_equal_rfm_scores(run):
    rows = [
        *PURCHASE_ROWS,
        make_purchase("2019-01-20", "c3", price="20"),
        make_purchase("2020-01-01", "c3"),
    ]
    tied_rows = [(customer_id, 345, 1, 20, 1, 1, 1) for customer_id in ("c3", "c9")]
    assert_same_rows(
        run(customers.rfm_scores, rows), [("c1", 265, 3, 25, 4, 4, 4), *tied_rows]
    )


def test_spend_cube_distinguishes_subtotals_from_null_keys(run):
    known_totals = (2, 1, 20)
    unknown_totals = (1, 1, 20)
    grand_totals = (3, 2, 40)
    by_band_and_group = [
        (0, "S", "Shoes", *known_totals),
        (0, None, None, *unknown_totals),
        (1, "S", None, *known_totals),
        (1, None, None, *unknown_totals),
        (2, None, "Shoes", *known_totals),
        (2, None, None, *unknown_totals),
        (3, None, None, *grand_totals),
    ]
    expected = [
        (grouping_id + month_bit, month, *rest)
        for month_bit, month in ((0, JAN), (4, None))
        for grouping_id, *rest in by_band_and_group
    ]
    assert_same_rows(
        run(sales.spend_cube, [*PURCHASE_ROWS[:2], PURCHASE_ROWS[4], PURCHASE_ROWS[6]]),
        expected,
    )


def test_missing_rate_is_forward_filled_with_latest_daily_mode(run):
    quotes = [make_eur_purchase("2019-01-05", rate, "n/a") for rate in (3, 3, 2, 2, 1)]
    missing_rate_rows = [
        make_eur_purchase(day, None)
        for day in ("2019-01-04", "2019-03-01", "2019-03-01")
    ]
    filled_row = (date(2019, 3, 1), "c1", "0101", "EUR", 10, date(2019, 1, 5), 2, 20)
    assert_same_rows(
        run(
            exchange.rate_gap_fill,
            [*quotes, *missing_rate_rows, make_eur_purchase("2019-03-02", 9)],
        ),
        [
            filled_row,
            filled_row,
            (date(2019, 1, 4), "c1", "0101", "EUR", 10, None, None, None),
        ],
    )


def test_daily_rates_use_last_duplicate_key_and_break_ties_by_lowest_rate(run):
    duplicate_key_row = make_purchase(
        "2019-01-05", "c1", currency="EUR", rates="""{"USD": 9, 'usd': "3"}"""
    )
    rates_df = run(
        exchange.daily_exchange_rates,
        [duplicate_key_row, make_eur_purchase("2019-01-05", 2)],
    )
    assert_same_rows(rates_df, [(date(2019, 1, 5), "EUR", "USD", 2, 2, 2, 2, 3)])


def test_rate_deviation_of_exactly_ten_percent_is_not_an_outlier(run):
    rows = [
        make_eur_purchase("2019-01-05", rate, buyer=None) for rate in (9, 10, 11, 12)
    ]
    assert_same_rows(run(exchange.rate_outliers, rows), [(JAN, "EUR", 12, 10, 1, 0)])


def test_constant_currency_spend_uses_lower_median_rate_of_first_month(run):
    rows = [
        make_eur_purchase("2018-09-01", 2),
        make_eur_purchase("2018-09-02", 4),
        make_eur_purchase("2019-01-05", 5),
    ]
    expected = [
        (FIRST_MONTH, "EUR", 2, 20, 60, 2, 40.0),
        (JAN, "EUR", 1, 10, 50, 2, 20.0),
    ]
    assert_same_rows(run(exchange.constant_currency_spend, rows), expected)


def test_bad_price_fails_all_conversions_and_missing_rate_fails_only_its_currency(run):
    rows = [
        make_eur_purchase("2019-01-05", 2),
        make_eur_purchase("2019-01-05", None, "1,5", buyer=None),
    ]
    expected = [
        (currency, JAN, "bad_price", 1, 0) for currency in ("USD", "EUR", "BYN")
    ]
    assert_same_rows(
        run(exchange.conversion_failures, rows),
        [*expected, ("BYN", JAN, "missing_rate", 1, 1)],
    )


LATE_ROWS = [
    make_purchase("2019-01-31", "c1", "0101", "1"),
    make_purchase("2019-01-31", "c1", "0101", "1", loaded="2019-02-03"),
    make_purchase("2019-01-05", None, "0101", "n/a"),
    make_purchase("2019-01-05", None, "0102", "2", loaded="2019-02-03"),
    make_purchase("2019-01-05", "c2", "0101", "4", loaded="2019-02-03"),
]


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (marts.mart_drift_audit, [(JAN, 2, 1, 2, 1, 3, 7)]),
        (quality.late_arrival_report, [(JAN, 0, 2, 1, 0.4), (JAN, 2, 3, 1, 1.0)]),
        (
            quality.repeated_purchases,
            [(*LATE_ROWS[0][:4], "USD", 2, 2, date(2019, 2, 1), 1, 1)],
        ),
    ],
)
def test_reports_handle_late_arriving_rows(run, query, expected):
    assert_same_rows(run(query, LATE_ROWS), expected)


def test_win_back_list_includes_only_contactable_lapsed_loyal_customers(run):
    rows = [
        make_purchase(
            f"2019-{month:02}-10", customer_id, "0101" if month % 2 else "0103"
        )
        for customer_id, months in (
            ("c1", "1234"),
            ("c2", "1234"),
            ("c4", "1235"),
            ("c6", "1234"),
        )
        for month in map(int, months)
    ]
    result_df = run(customers.win_back_list, [*rows, make_purchase("2019-12-01", "c6")])
    assert_same_rows(result_df, [("c1", APR, 8, 4, 4, "Bags")])


def test_top_customers_require_positive_spend_and_break_ties_by_id(run):
    prices = [("c3", "5"), ("c2", "5"), ("c6", "9"), ("c6", "-9")]
    rows = [
        make_purchase("2019-01-05", customer_id, price=price)
        for customer_id, price in prices
    ]
    expected = [(JAN, "A", 1, "c2", 5, 0.5), (JAN, "A", 2, "c3", 5, 0.5)]
    assert_same_rows(run(sales.top_customers_by_age_band, rows), expected)


def test_price_period_spans_months_without_sales_and_reverted_price_starts_new_period(
    run,
):
    prices = [(1, "5"), (1, "4"), (3, "5.0"), (4, "6"), (5, "5")]
    rows = [
        make_purchase(f"2019-{month:02}-05", "c1", price=price)
        for month, price in prices
    ]
    periods = [(JAN, MAR, 5, None, 3), (APR, APR, 6, 5, 1), (MAY, MAY, 5, 6, 1)]
    assert_same_rows(
        run(sales.article_price_history, rows), [("0101", "USD", *p) for p in periods]
    )


@pytest.mark.parametrize(
    ("last_price", "classes"), [("0.5", "ABC"), ("0.50000000000000001", "AAB")]
)
def test_abc_classification_is_exact_at_thresholds(run, last_price, classes):
    rows = [
        make_purchase("2019-01-05", "c1", *sale)
        for sale in zip("abc", ("8", "1.5", last_price))
    ]
    result = sorted(run(sales.article_abc_classes, rows).collect())
    assert "".join(row.abc_class for row in result) == classes


def test_abc_classification_does_not_overflow_on_large_amounts(run):
    rows = [make_eur_purchase("2019-01-05", 99_999, "9999999")] * 12_000
    amount = Decimal(99_999 * 9_999_999 * 12_000)
    assert_same_rows(
        run(sales.article_abc_classes, rows), [("0101", amount, 1, 1.0, "A")]
    )


def test_article_id_repair_selects_lowest_candidate(run):
    rows = [
        make_purchase("2019-01-05", "c1", article_id)
        for article_id in ("101", "101", "7", "x101", "0101")
    ]
    result_df = run(
        quality.article_id_repair, rows, articles=[*ARTICLES, article("00101", "Hats")]
    )
    assert_same_rows(
        result_df, [("101", 2, "00101", "Hats", 2), ("7", 0, None, None, 1)]
    )


def test_inferred_column_types_fit_all_non_empty_values(run):
    header = "a,b,c,d,e,f"
    records = ['1,1234567890,1.5,2019-01-31,2019-02-30,""', "-2,3,4,,2019-02-01,"]
    lines = [header, *records, header, "x"]
    rows = [("f.csv", line_no, line, JAN) for line_no, line in enumerate(lines, 1)]
    column_stats = [
        ("int", 2),
        ("bigint", 2),
        ("double", 2),
        ("date", 1),
        ("string", 2),
        ("string", 0),
    ]
    expected = [
        ("f.csv", i, "abcdef"[i], dtype, n, 2 - n)
        for i, (dtype, n) in enumerate(column_stats)
    ]
    assert_same_rows(
        run(deliveries.csv_column_types, customer_csv_lines=rows), expected
    )
