"""Check that sketch estimates stay within their documented error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Mapping, Sequence

import pytest
from pyspark.sql import Row
from pyspark.sql.functions import col, concat, floor, lit, sqrt, translate, when

from tallymart.plans.estimates import estimate_frequent_bigrams
from tallymart.queries import estimates
from tallymart.queries.shared_sql import FACT_CTES, STREAK_CTES, TOKENS_CTE
from tests.support.compare import fetch_sql_rows


@pytest.fixture(params=["odd_tables", "medium_tables", "empty_tables"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


def assert_close_counts(
    estimated_rows: Sequence[tuple], exact_rows: Sequence[tuple], exact_columns: int
) -> None:
    """Assert that the first ``exact_columns`` columns match and the rest are within 5% or 2."""
    estimated = {row[:exact_columns]: row[exact_columns:] for row in estimated_rows}
    exact = {row[:exact_columns]: row[exact_columns:] for row in exact_rows}
    assert len(estimated_rows) == len(exact_rows) and estimated.keys() == exact.keys()
    for key, counts in exact.items():
        assert estimated[key] == pytest.approx(counts, rel=0.05, abs=2)


def test_rolling_buyers(spark, tables):
    exact_sql = f"""WITH {FACT_CTES},
        named AS (SELECT * FROM facts WHERE customer_id IS NOT NULL AND part_date IS NOT NULL),
        cells AS (
            SELECT part_date, month_no, product_group_name, count(*) AS n FROM named GROUP BY ALL)
        SELECT cells.part_date, cells.product_group_name, n,
            count(DISTINCT customer_id) FILTER (named.month_no = cells.month_no),
            count(DISTINCT customer_id) FILTER (named.month_no >= cells.month_no - 2),
            count(DISTINCT customer_id)
        FROM cells JOIN named ON named.month_no <= cells.month_no
            AND named.product_group_name IS NOT DISTINCT FROM cells.product_group_name
        GROUP BY 1, 2, 3"""
    rows = estimates.approx_rolling_buyers(spark, tables).collect()
    assert_close_counts(rows, fetch_sql_rows(tables, exact_sql), exact_columns=3)


def test_vocabulary_growth(spark, tables):
    exact_sql = f"""WITH {TOKENS_CTE}
        SELECT load_month, count(word), count(DISTINCT word), count(DISTINCT word || ' ' || second)
        FROM (SELECT DISTINCT last_day(load_date) AS load_month FROM text_lines)
        LEFT JOIN tokens ON load_date <= load_month GROUP BY 1"""
    rows = estimates.approx_vocabulary_growth(spark, tables).collect()
    assert_close_counts(rows, fetch_sql_rows(tables, exact_sql), exact_columns=2)


def test_spend_quantiles_are_observed_values_within_rank_tolerance(spark, tables):
    exact_sql = f"""WITH {STREAK_CTES}
        SELECT part_date, customer_group_by_age, list(usd_amount ORDER BY usd_amount)
        FROM streaks LEFT JOIN people USING (customer_id)
        WHERE usd_amount IS NOT NULL GROUP BY 1, 2"""
    amounts_by_group = {
        (month, band): list(map(float, amounts))
        for month, band, amounts in fetch_sql_rows(tables, exact_sql)
    }
    rows = estimates.approx_spend_quantiles(spark, tables).collect()
    assert len(rows) == len(amounts_by_group)
    for month, band, buyer_count, *quantiles in rows:
        amounts = amounts_by_group[month, band]
        assert buyer_count == len(amounts)
        for probability, amount in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = bisect_left(amounts, amount) + 1
            max_rank = bisect_right(amounts, amount)
            tolerance = 0.002 * buyer_count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= probability * buyer_count
                <= max_rank + tolerance
            )


def assert_frequent_bigrams(
    rows: Sequence[Row], exact_counts: Mapping[str, int]
) -> None:
    total = sum(exact_counts.values())
    assert {row.word for row in rows} >= {
        bigram for bigram, n in exact_counts.items() if n >= 0.0005 * total
    }
    for row in rows:
        assert row.total_bigrams == total
        assert exact_counts[row.word] >= 0.0004 * total
        assert abs(row.estimated_count - exact_counts[row.word]) <= 0.0001 * total


def test_frequent_bigrams(spark, tables):
    exact_sql = f"""WITH {TOKENS_CTE}
        SELECT word || ' ' || second, count(*) FROM tokens WHERE second IS NOT NULL GROUP BY 1"""
    rows = estimates.approx_frequent_bigrams(spark, tables).collect()
    assert_frequent_bigrams(rows, dict(fetch_sql_rows(tables, exact_sql)))


def test_frequent_bigrams_when_cardinality_exceeds_sketch_capacity(spark):
    id_col = col("id")
    second_word = when(id_col % 4 == 0, floor(sqrt(id_col) / 2)).otherwise(id_col)
    lines_df = spark.range(0, 1_000_000, 1, 5).select(
        concat(lit("pair w"), translate(second_word.cast("string"), "0", "o")).alias(
            "value"
        )
    )
    rows = estimate_frequent_bigrams(lines_df).collect()
    assert len(rows) > 100
    assert_frequent_bigrams(rows, Counter(lines_df.toArrow()["value"].to_pylist()))
