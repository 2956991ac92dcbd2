"""Tests for the side outputs and idempotency of the ingest, term count and export jobs."""

from __future__ import annotations

from collections import Counter
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import DataFrame

from tallymart import cli
from tallymart.jobs.ingest import (
    load_purchase_files,
    merge_customer_files,
    overwrite_customers,
)
from tallymart.jobs.term_counts import merge_term_counts
from tallymart.plans.loyalty import assign_offer_control_group
from tallymart.queries import loyalty, marts
from tests.support.compare import assert_same_rows, fetch_sql_rows
from tests.support.frames import get_file_mtimes, table
from tests.support.odd_rows import CUSTOMER_HEADER, PURCHASE_HEADER
from tests.support.shop import customer, make_purchase


def test_purchase_file_load_is_idempotent(spark, tmp_path):
    # Synthetic CSV lines, some intentionally malformed.
    csv_lines = [
        PURCHASE_HEADER,
        "2019-07-01,,007,5",
        "2019-07-01,,007,5",
        "",
        "x",
        "x,c,a,5",
        "2019-07-01,c,a,",
    ]
    first_file = [("a.csv", line_no, line) for line_no, line in enumerate(csv_lines, 1)]
    second_file = [("b.csv", 2, "2019-08-31 10:00,c,,-1.5,web")]
    output_dirs = str(tmp_path / "purchases"), str(tmp_path / "quarantine")
    load_purchase_files(table(spark, "purchase_csv_lines", first_file), *output_dirs)
    loaded = load_purchase_files(
        table(spark, "purchase_csv_lines", first_file + second_file), *output_dirs
    )

    july_rows = [
        ("a.csv", line_no, date(2019, 7, 1), None, "007", 5, date(2019, 7, 31))
        for line_no in (2, 3)
    ]
    august_row = (
        "b.csv",
        2,
        date(2019, 8, 31),
        "c",
        None,
        Decimal("-1.5"),
        date(2019, 8, 31),
    )
    assert_same_rows(loaded, [*july_rows, august_row])
    reasons = spark.read.parquet(output_dirs[1]).select("line_no", "reason")
    assert_same_rows(reasons, [(5, "short"), (6, "bad_date"), (7, "bad_price")])


def test_customer_file_merge_is_idempotent_and_order_independent(spark, shop, tmp_path):
    def make_delivery(day: int, *csv_lines: str) -> DataFrame:
        lines = enumerate([CUSTOMER_HEADER, *csv_lines], 1)
        return table(
            spark,
            "customer_csv_lines",
            [(f"{day}.csv", *line, date(2020, 1, day)) for line in lines],
        )

    # Synthetic CSV lines, some intentionally malformed.
    older = make_delivery(6, "c1,,,,,30,", "new,,,,,31,")
    newer = make_delivery(
        13, "c1,,,,,40.0,", "new,,,,,,", 'c2,"open', "c2,,", ",,,,,1,", "c2,,,,,old,"
    )
    output_dirs = str(tmp_path / "customers"), str(tmp_path / "quarantine")
    overwrite_customers(shop.customers.filter("customer_id <= 'c2'"), output_dirs[0])
    for lines in (newer, older, newer):
        merged = merge_customer_files(lines, *output_dirs).select(
            "customer_id", "age", "origin"
        )
        assert_same_rows(
            merged, [("c1", 40, "replaced"), ("c2", 23, "kept"), ("new", None, "added")]
        )
    reasons = spark.read.parquet(output_dirs[1]).select("line_no", "reason")
    assert_same_rows(
        reasons,
        [(4, "malformed"), (5, "field_count"), (6, "no_customer_id"), (7, "bad_age")],
    )


def test_word_and_bigram_counts_overwrite_single_sorted_csv(spark, tmp_path):
    input_dir = tmp_path / "texts"
    output_path = tmp_path / "counts.csv"
    (input_dir / "drafts").mkdir(parents=True)
    (input_dir / "a.txt").write_text("The cat, the CAT!\n\ncat\n")
    (input_dir / "b.txt").write_text("2019 -- café", encoding="utf-8")
    (input_dir / "drafts" / "c.txt").write_text("never read")
    for command, expected in {
        "word-count": ["cat,3", "the,2", "219,1", "caf,1"],
        "bigram-count": ["the cat,2", "219 caf,1", "cat the,1"],
        "word-count --unicode": ["cat,3", "the,2", "2019,1", "café,1"],
    }.items():
        cli.main([*command.split(), str(input_dir), "--output", str(output_path)])
        assert output_path.read_text(encoding="utf-8").splitlines() == [
            "word,count",
            *expected,
        ]


def test_term_count_merge_is_idempotent_per_delivery(spark, tmp_path):
    load_dates = date(2019, 1, 1), date(2019, 2, 1)
    first, second = (
        table(spark, "text_lines", [("a.txt", 1, "red fox", day)]) for day in load_dates
    )
    merge_term_counts(first, "first", str(tmp_path), length=2)
    merge_term_counts(second, "second", str(tmp_path), length=2)
    mtimes_before = get_file_mtimes(tmp_path)
    assert_same_rows(
        merge_term_counts(first, "first", str(tmp_path), length=2),
        [("red fox", 2, *load_dates)],
    )
    assert get_file_mtimes(tmp_path) == mtimes_before
    with pytest.raises(ValueError, match="terms of 2 words"):
        merge_term_counts(first, "third", str(tmp_path), length=1)


@pytest.mark.parametrize("tables", ["odd_tables", "small_tables", "empty_tables"])
def test_offer_list_matches_loyalty_mart_offers(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    offers_sql = f"""SELECT customer_id, customer_group_by_age,
            count(*) OVER (PARTITION BY customer_group_by_age)
        FROM ({marts.LOYALTY_MART_SQL}) WHERE offer = 1"""
    assert_same_rows(
        loyalty.offer_control_sample(spark, data_dir).drop("arm"),
        fetch_sql_rows(data_dir, offers_sql),
    )


def test_control_group_is_exact_uniform_deterministic_ten_percent_sample(spark):
    ages = {
        f"c{index:04}": age for index, age in enumerate([40] * 2000 + [20] * 11 + [70])
    }
    customers = table(spark, "customers", [customer(*entry) for entry in ages.items()])
    purchases = table(
        spark,
        "purchases",
        [make_purchase("2019-08-01", customer_id) for customer_id in ages],
    )
    assignments = assign_offer_control_group(
        purchases, customers, "2019-08-31", level=1
    ).collect()

    controls = [row for row in assignments if row.arm == "control"]
    assert Counter(row.customer_group_by_age for row in controls) == {
        "A": 200,
        "S": 2,
        "R": 1,
    }
    assert 70 <= sum(row.customer_id < "c1000" for row in controls) <= 130
    assert_same_rows(
        assign_offer_control_group(
            purchases.repartition(5), customers, "2019-08-31", level=1
        ),
        assignments,
    )
