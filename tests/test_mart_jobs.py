"""Test the purchase, currency and loyalty mart jobs against hand-computed results."""

from __future__ import annotations

import csv
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit, raise_error

from tallymart import cli
from tallymart.jobs.currency_mart import (
    backfill_currency_mart,
    currency_table,
    rebuild_currency_months,
    run_currency_mart,
)
from tallymart.jobs.loyalty_mart import (
    plan_backfill,
    backfill_loyalty_mart,
    loyalty_table,
    rebuild_loyalty_history,
    rebuild_loyalty_month,
    refresh_loyalty_history,
    run_loyalty_mart,
)
from tallymart.jobs.mart_table import (
    UnconvertedPurchasesError,
    ResultsFolderMismatchError,
)
from tallymart.jobs.publish import publish_enriched_purchases
from tallymart.jobs.purchase_mart import run_purchase_mart
from tallymart.months import FIRST_MONTH, months_before
from tallymart.operators.customer_months import CUSTOMER_MONTH_KEY
from tallymart.plans.deliveries import PURCHASE_FIELDS
from tallymart.plans.marts import (
    LOYALTY_MART_SCHEMA,
    PURCHASE_MART_SCHEMA,
    build_loyalty_history,
    loyalty_mart,
)
from tallymart.sources.csv_files import (
    ARTICLES_FILE,
    CUSTOMERS_FILE,
    PURCHASE_LINES_FILE,
    PURCHASES_FILE,
    read_csv,
)
from tallymart.sources.tables import TABLE_SCHEMAS, collect_distinct_months
from tests.support.compare import assert_same_rows
from tests.support.frames import get_file_mtimes, table
from tests.support.shop import (
    ARTICLES,
    CUSTOMERS,
    PURCHASES,
    make_purchase,
    make_retail_data,
)

MAY, JUNE, JULY, AUGUST, SEPTEMBER = months_before("2019-10-31", 5)

# Columns: customer, age band, amount, most expensive article, item count, product group count,
# followed by the loyalty columns: favourite product group, streak, loyalty flag, offer flag.
AUGUST_AT_LEVEL_3 = [
    ("c1", "S", 28, "0102", 3, 2, "Shoes", 3, 1, 1),
    ("c2", "A", 10, "0103", 2, 2, "Bags", 3, 1, 0),
    ("c3", "A", 7, "0999", 1, 0, None, 2, 0, 0),
    ("c4", "R", 6, "0104", 1, 1, "Socks", 1, 0, 0),
    ("c5", "S", 0, "0101", 1, 1, "Shoes", 1, 0, 0),
    ("c9", None, 9, "0103", 1, 1, "Bags", 1, 0, 0),
]
LOYALTY_ROWS = [(AUGUST, *row[:3], "USD", *row[3:]) for row in AUGUST_AT_LEVEL_3]
CURRENCY_ROWS = [(AUGUST, *row[:6], "USD") for row in AUGUST_AT_LEVEL_3]


@pytest.fixture(scope="module")
def data_folder(tmp_path_factory) -> str:
    """Write the sample retail data as CSV files, each with a duplicate header mid-file."""
    folder = tmp_path_factory.mktemp("data")
    malformed_rows = [
        ("2019-08-02", "c1", "0101", "n/a"),
        ("2019-08-03", "c1"),
        ("2019-07-03", "c1"),
    ]
    files = {
        ARTICLES_FILE: (TABLE_SCHEMAS["articles"], ARTICLES),
        CUSTOMERS_FILE: (TABLE_SCHEMAS["customers"], CUSTOMERS),
        PURCHASES_FILE: (TABLE_SCHEMAS["purchases"], PURCHASES),
        PURCHASE_LINES_FILE: (
            PURCHASE_FIELDS,
            [row[:4] for row in PURCHASES] + malformed_rows,
        ),
    }
    for name, (header, rows) in files.items():
        with open(folder / name, "w", newline="") as file:
            csv.writer(file).writerows([header, *rows[:2], header, *rows[2:]])
    return str(folder)


@pytest.fixture
def results(tmp_path) -> str:
    return str(tmp_path / "results")


def filter_by_month(mart_df: DataFrame, month: date) -> DataFrame:
    return mart_df.filter(col("part_date") == month)


def collect_loyalty_flags(
    mart_df: DataFrame, month: date
) -> dict[str, tuple[int, int, int]]:
    """Return each customer's streak, loyalty flag and offer flag for ``month``."""
    return {
        row.customer_id: row[-3:]
        for row in filter_by_month(mart_df, month)
        .select(*LOYALTY_MART_SCHEMA)
        .collect()
    }


def test_purchase_mart_export(spark, data_folder, results, tmp_path):
    mart_df = run_purchase_mart(
        spark, "2019-08-10", data_folder, results, multiline=["articles"]
    )
    expected = [
        ("c1", "S", 36, "0103", 3, 2),
        ("c2", "A", 9, "0103", 2, 2),
        ("c3", "A", 7, "0999", 1, 1),
        *(row[:6] for row in AUGUST_AT_LEVEL_3[3:]),
    ]
    assert_same_rows(mart_df, [(AUGUST, *row) for row in expected])
    assert read_csv(spark, results).columns == list(PURCHASE_MART_SCHEMA)
    rejects = [("bad_price", "2019-08-02,c1,0101,n/a"), ("short", "2019-08-03,c1")]
    assert_same_rows(
        spark.read.parquet(results + "_rejects").select("reason", "value"), rejects
    )

    mtimes_before = get_file_mtimes(tmp_path)
    with pytest.raises(FileExistsError):
        run_purchase_mart(spark, JULY, data_folder, results)
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_currency_job_backfills_empty_results_folder(spark, data_folder, results):
    folder_args = ["--data-folder", data_folder, "--results-folder", results]
    cli.main(
        [
            "currency-mart",
            "2019-08-15",
            "usd",
            "--strict",
            "--multiline=articles",
            *folder_args,
        ]
    )
    mart_table = currency_table(spark, results, "USD")
    assert mart_table.months() == [JUNE, JULY, AUGUST]
    assert_same_rows(mart_table.read([AUGUST]), CURRENCY_ROWS)
    first_run_rows = mart_table.read().collect()
    rerun_df = run_currency_mart(
        spark, AUGUST, "USD", data_folder, results, multiline=["articles"]
    )
    assert_same_rows(rerun_df, first_run_rows)


@pytest.mark.parametrize("kept", [[JUNE], [JULY], [JUNE, JULY]])
def test_currency_job_skips_existing_partitions_and_rebuilds_target(
    spark, shop, results, kept
):
    stale_data = make_retail_data(
        spark, [make_purchase(str(month), "old") for month in (JUNE, JULY, AUGUST)]
    )
    rebuild_currency_months(stale_data, results, [*kept, AUGUST], "USD")
    mart_table = currency_table(spark, results, "USD")
    mtimes_before = [get_file_mtimes(mart_table.folder_of(month)) for month in kept]

    mart_df = backfill_currency_mart(shop, results, AUGUST, "USD")
    assert mart_table.months() == [JUNE, JULY, AUGUST]
    assert collect_distinct_months(mart_df.filter("customer_id = 'old'")) == kept
    assert [
        get_file_mtimes(mart_table.folder_of(month)) for month in kept
    ] == mtimes_before


def test_backfill_excludes_months_before_first_month(spark, results):
    data = make_retail_data(
        spark, [make_purchase(f"2018-{month:02}-05", "c1") for month in (7, 8, 9, 10)]
    )
    months = [date(2018, 9, 30), date(2018, 10, 31)]
    assert (
        collect_distinct_months(
            backfill_currency_mart(data, f"{results}/a", months[1], "USD")
        )
        == months
    )
    mart_df = backfill_loyalty_mart(data, f"{results}/b", months[1], "USD", 4)
    assert collect_distinct_months(mart_df) == months
    assert collect_loyalty_flags(mart_df, months[1]) == {"c1": (2, 0, 0)}


def test_unconverted_purchases_are_reported_or_raise_in_strict_mode(spark, results):
    invalid_rows = {
        "bad_price": make_purchase("2019-08-01", "c1", price="12,99"),
        "no_rates": make_purchase("2019-08-02", "c1", currency="EUR"),
        "malformed_rates": make_purchase(
            "2019-08-03", "c1", currency="EUR", rates="{'usd': 0."
        ),
        "missing_rate": make_purchase(
            "2019-08-04", "c1", currency="EUR", rates="{'byn': 2}"
        ),
    }
    data = make_retail_data(
        spark, [*invalid_rows.values(), make_purchase("2019-07-01", "c1", price=None)]
    )
    for run_strict in (
        lambda: backfill_currency_mart(data, results, AUGUST, "USD", strict=True),
        lambda: backfill_loyalty_mart(data, results, AUGUST, "USD", 2, strict=True),
    ):
        with pytest.raises(UnconvertedPurchasesError):
            run_strict()
        assert not Path(results).exists()

    mart_df = rebuild_loyalty_month(data, results, AUGUST, "USD", 2)
    assert_same_rows(
        mart_df, [(AUGUST, "c1", "S", None, "USD", None, 4, 1, "Shoes", 2, 1, 1)]
    )
    unconverted_df = loyalty_table(spark, results, "USD").unconverted()
    assert_same_rows(
        unconverted_df,
        [(AUGUST, *row[:4], *row[5:7], reason) for reason, row in invalid_rows.items()],
    )


def test_failed_rebuild_preserves_unconverted_purchases(spark, shop, results):
    bad_price_data = make_retail_data(
        spark, [make_purchase("2019-08-01", "c1", price="n/a")]
    )
    rebuild_currency_months(bad_price_data, results, [AUGUST], "USD")
    error_col = raise_error(concat(lit("made-up failure "), "customer_id")).cast("int")
    failing_data = replace(
        shop, customers=shop.customers.repartition(1).withColumn("age", error_col)
    )
    with pytest.raises(Exception, match="made-up failure"):
        rebuild_currency_months(failing_data, results, [AUGUST], "USD")
    mart_table = currency_table(spark, results, "USD")
    assert (mart_table.read().count(), mart_table.unconverted().count()) == (1, 1)


def test_backfill_rejects_folder_with_different_currency_or_mart(shop, results):
    rebuild_currency_months(shop, results, [AUGUST], "USD")
    mtimes_before = get_file_mtimes(results)
    with pytest.raises(ResultsFolderMismatchError):
        backfill_currency_mart(shop, results, AUGUST, "BYN")
    with pytest.raises(ResultsFolderMismatchError):
        backfill_loyalty_mart(shop, results, AUGUST, "USD", 2)
    assert get_file_mtimes(results) == mtimes_before


def test_backfill_rejects_folder_with_unrelated_table(shop, results):
    publish_enriched_purchases(shop, results)
    with pytest.raises(ResultsFolderMismatchError, match="another table"):
        backfill_currency_mart(shop, results, AUGUST, "USD")


def test_loyalty_mart_for_single_month(shop, results):
    assert_same_rows(loyalty_mart(shop, AUGUST, "usd", 3), LOYALTY_ROWS)
    level_1_df = rebuild_loyalty_month(shop, results, AUGUST, "USD", 1)
    assert {row[:2] for row in collect_loyalty_flags(level_1_df, AUGUST).values()} == {
        (1, 1)
    }
    august_df = rebuild_loyalty_month(shop, results, "2019-08-02", "USD", 3)
    assert_same_rows(august_df, LOYALTY_ROWS)
    assert collect_loyalty_flags(
        loyalty_mart(shop, SEPTEMBER, "USD", 3, august_df), SEPTEMBER
    ) == {"c1": (4, 1, 1)}


def test_rejects_loyalty_level_below_one(spark, shop, results):
    with pytest.raises(ValueError, match="at least 1"):
        run_loyalty_mart(spark, AUGUST, "USD", 0, "no such folder", results)
    with pytest.raises(ValueError, match="at least 1"):
        rebuild_loyalty_month(shop, results, AUGUST, "USD", -1)


@pytest.mark.parametrize(
    ("level", "stored", "anchor", "built"),
    [
        (1, [JULY], None, [AUGUST]),
        (3, [], None, [JUNE, JULY, AUGUST]),
        (3, [MAY, AUGUST], None, [JUNE, JULY, AUGUST]),
        (4, [MAY], MAY, [JUNE, JULY, AUGUST]),
        (4, [MAY, JULY], JULY, [AUGUST]),
    ],
)
def test_backfill_lookback_stops_at_nearest_existing_partition(
    level, stored, anchor, built
):
    assert plan_backfill(AUGUST, level, stored, FIRST_MONTH) == (anchor, built)


def test_loyalty_job_backfills_then_runs_incrementally(spark, data_folder, results):
    folder_args = ["--data-folder", data_folder, "--results-folder", results]
    cli.main(
        ["loyalty-mart", "2019-08-31", "USD", "3", "--multiline=articles", *folder_args]
    )
    mart_table = loyalty_table(spark, results, "USD")
    assert collect_loyalty_flags(mart_table.read(), JUNE) == {
        "c1": (1, 1, 1),
        "c2": (1, 1, 0),
        "c4": (1, 1, 1),
    }
    assert collect_loyalty_flags(mart_table.read(), JULY) == {
        "c1": (2, 1, 1),
        "c2": (2, 1, 0),
        "c3": (1, 0, 0),
    }
    assert_same_rows(mart_table.read([AUGUST]), LOYALTY_ROWS)

    august_mtimes = get_file_mtimes(mart_table.folder_of(AUGUST))
    mart_df = run_loyalty_mart(
        spark, SEPTEMBER, "USD", 3, data_folder, results, False, ["articles"]
    )
    assert collect_loyalty_flags(mart_df, SEPTEMBER) == {"c1": (4, 1, 1)}
    assert get_file_mtimes(mart_table.folder_of(AUGUST)) == august_mtimes


def test_stored_streaks_take_precedence_over_purchase_history(shop, results):
    backfill_loyalty_mart(shop, results, JULY, "USD", 1)
    assert collect_loyalty_flags(
        backfill_loyalty_mart(shop, results, AUGUST, "USD", 3), AUGUST
    )["c1"] == (2, 0, 0)


def test_restart_keeps_published_partitions_and_rebuilds_the_rest(spark, shop, results):
    def simulate_crash(month: date) -> None:
        raise OSError(f"made-up failure after {month}")

    initial_data = make_retail_data(
        spark, [*PURCHASES, make_purchase("2019-07-01", "withdrawn")]
    )
    with pytest.raises(OSError):
        backfill_loyalty_mart(
            initial_data, results, AUGUST, "USD", 3, on_stored=simulate_crash
        )
    mart_table = loyalty_table(spark, results, "USD")
    (part_file,) = Path(mart_table.folder_of(JULY, staging=True)).glob("part-*")
    part_file.write_bytes(part_file.read_bytes()[:100])
    assert (
        collect_distinct_months(mart_table.read())
        == collect_distinct_months(spark.read.parquet(results))
        == [JUNE]
    )
    june_mtimes = get_file_mtimes(mart_table.folder_of(JUNE))

    backfill_loyalty_mart(shop, results, AUGUST, "USD", 3)
    assert get_file_mtimes(mart_table.folder_of(JUNE)) == june_mtimes
    assert spark.read.parquet(results).filter("customer_id = 'withdrawn'").isEmpty()
    assert_same_rows(mart_table.read([AUGUST]), LOYALTY_ROWS)


def test_backfill_resumes_from_committed_partition_left_in_staging(
    spark, shop, results
):
    backfill_loyalty_mart(shop, results, JULY, "USD", 2)
    mart_table = loyalty_table(spark, results, "USD")
    Path(mart_table.folder_of(JULY)).rename(mart_table.folder_of(JULY, staging=True))
    mart_df = backfill_loyalty_mart(shop, results, AUGUST, "USD", 3)
    assert_same_rows(filter_by_month(mart_df, AUGUST), LOYALTY_ROWS)


def test_late_arriving_purchase_in_gap_month_extends_later_streaks(
    spark, shop, results
):
    rebuild_loyalty_history(shop, results, "USD", 3)
    mart_table = loyalty_table(spark, results, "USD")
    unaffected_mtimes = {
        month: get_file_mtimes(mart_table.folder_of(month))
        for month in (MAY, JUNE, SEPTEMBER)
    }
    late_rows = [make_purchase("2019-07-02", "c4"), make_purchase("2019-07-02", "c1")]
    data = make_retail_data(spark, PURCHASES + late_rows)
    late_df = table(spark, "purchases", late_rows)

    changes_df = refresh_loyalty_history(data, late_df, results, "USD", 3)
    assert_same_rows(
        changes_df.select(
            *CUSTOMER_MONTH_KEY, "loyal_months_nr", "offer", "refresh_status"
        ),
        [
            ("c1", JULY, 3, 1, "changed"),
            ("c4", JULY, 2, 0, "added"),
            ("c4", AUGUST, 3, 1, "changed"),
        ],
    )
    assert_same_rows(mart_table.read(), build_loyalty_history(data, "USD", 3))
    assert {
        month: get_file_mtimes(mart_table.folder_of(month))
        for month in unaffected_mtimes
    } == unaffected_mtimes

    mtimes_before = get_file_mtimes(results)
    assert refresh_loyalty_history(data, late_df, results, "USD", 3).isEmpty()
    assert get_file_mtimes(results) == mtimes_before


def test_history_rebuild_overwrites_entire_table(spark, shop, results):
    rebuild_loyalty_month(
        make_retail_data(spark, [make_purchase("2019-01-01", "old")]),
        results,
        "2019-01-31",
        "USD",
        1,
    )
    assert (
        collect_distinct_months(rebuild_loyalty_history(shop, results, "USD", 3))[0]
        == MAY
    )
