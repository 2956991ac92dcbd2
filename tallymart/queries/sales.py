"""Sales rankings and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallymart.plans import sales
from tallymart.queries.shared_sql import FACT_CTES, STREAK_CTES
from tallymart.sources.tables import read_retail_tables, read_table

TOP_CUSTOMERS_SQL = f"""
WITH {STREAK_CTES}
SELECT part_date, customer_group_by_age,
    (row_number() OVER (band ORDER BY usd_amount DESC, customer_id))::INT AS spend_rank,
    customer_id, usd_amount, usd_amount::DOUBLE / (sum(usd_amount) OVER band)::DOUBLE AS band_share
FROM streaks LEFT JOIN people USING (customer_id) WHERE usd_amount > 0
WINDOW band AS (PARTITION BY part_date, customer_group_by_age)
QUALIFY spend_rank <= 100"""


def top_customers_by_age_band(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top 100 customers by spend per month and age band."""
    data = read_retail_tables(spark, tables)
    return sales.get_top_customers_by_age_band(data.purchases, data.customers)


SPEND_CUBE_SQL = f"""
WITH {FACT_CTES}
SELECT grouping(part_date, customer_group_by_age, product_group_name)::INT AS totalled,
    part_date, customer_group_by_age, product_group_name, count(*) AS purchase_rows,
    count(DISTINCT customer_id) AS buyers, sum(usd_price) AS usd_amount
FROM facts LEFT JOIN people USING (customer_id) WHERE part_date IS NOT NULL
GROUP BY CUBE (part_date, customer_group_by_age, product_group_name) HAVING count(*) > 0"""


def spend_cube(spark: SparkSession, tables: str) -> DataFrame:
    """Build a cube of spend, units and distinct buyers by month, age band and product group."""
    return sales.build_spend_cube(read_retail_tables(spark, tables))


TOP_ARTICLES_SQL = f"""
WITH {FACT_CTES},
ranked AS (
    SELECT part_date, product_group_name,
        (row_number() OVER (
            PARTITION BY part_date, product_group_name ORDER BY count(*) DESC, article_id
        ))::INT AS sales_rank,
        article_id, count(*) AS pieces, count(DISTINCT customer_id) AS buyers,
        sum(usd_price) AS usd_amount
    FROM facts WHERE part_date IS NOT NULL AND article_id IS NOT NULL
    GROUP BY part_date, product_group_name, article_id)
SELECT this.*, earlier.sales_rank AS previous_rank
FROM ranked this LEFT JOIN ranked earlier
    ON earlier.article_id = this.article_id AND last_day(earlier.part_date + 1) = this.part_date
WHERE this.sales_rank <= 10"""


def top_articles_by_group(spark: SparkSession, tables: str) -> DataFrame:
    """Return the ten best sellers per month and product group, with their previous month's rank."""
    data = read_retail_tables(spark, tables)
    return sales.get_top_articles_by_group(data.purchases, data.articles)


ABC_CLASSES_SQL = f"""
WITH {FACT_CTES},
revenue AS (
    SELECT article_id, sum(usd_price) AS usd_amount FROM facts WHERE article_id IS NOT NULL
    GROUP BY article_id HAVING usd_amount > 0),
ranked AS (
    SELECT *, row_number() OVER falling AS revenue_rank, sum(usd_amount) OVER falling AS so_far,
        sum(usd_amount) OVER () AS total
    FROM revenue WINDOW falling AS (ORDER BY usd_amount DESC, article_id))
SELECT article_id, usd_amount, revenue_rank, so_far::DOUBLE / total::DOUBLE AS cumulative_share,
    CASE WHEN (so_far - usd_amount) * 5 < total * 4 THEN 'A'
        WHEN (so_far - usd_amount) * 20 < total * 19 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked"""


def article_abc_classes(spark: SparkSession, tables: str) -> DataFrame:
    """Rank articles by revenue and assign ABC classes at 80% and 95% of cumulative revenue."""
    return sales.assign_article_abc_classes(read_table(spark, tables, "purchases"))


PRICE_HISTORY_SQL = f"""
WITH {FACT_CTES},
prices AS (
    SELECT article_id, currency, part_date, amount, count(*) AS n FROM facts
    WHERE article_id IS NOT NULL AND currency IS NOT NULL AND part_date IS NOT NULL AND amount > 0
    GROUP BY ALL),
months AS (
    SELECT article_id, currency, part_date,
        first(amount ORDER BY n DESC, amount DESC) AS usual_price, sum(n) AS pieces
    FROM prices GROUP BY ALL),
islands AS (
    SELECT *, row_number() OVER (PARTITION BY article_id, currency ORDER BY part_date)
        - row_number() OVER (PARTITION BY article_id, currency, usual_price ORDER BY part_date)
        AS island
    FROM months)
SELECT article_id, currency, min(part_date) AS from_part_date, max(part_date) AS to_part_date,
    usual_price,
    lag(usual_price) OVER (PARTITION BY article_id, currency ORDER BY min(part_date))
        AS previous_price,
    sum(pieces)::BIGINT AS purchase_rows
FROM islands GROUP BY article_id, currency, usual_price, island"""


def article_price_history(spark: SparkSession, tables: str) -> DataFrame:
    """Return each article's price periods per currency to show when it was marked down."""
    return sales.build_article_price_history(read_table(spark, tables, "purchases"))
