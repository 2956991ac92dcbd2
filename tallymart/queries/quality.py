"""Data quality checks for the purchase feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallymart.functions.dates import in_months
from tallymart.plans import quality
from tallymart.plans.marts import currency_mart
from tallymart.queries.marts import CURRENCY_MART_SQL
from tallymart.queries.shared_sql import FACT_CTES
from tallymart.queries.standards import REPORT_MONTH
from tallymart.sources.tables import read_retail_tables, read_table

QUALITY_REPORT_SQL = f"""
WITH {FACT_CTES}
SELECT part_date, count(*) AS purchase_rows,
    count(*) FILTER (purchase_day IS NULL) AS no_day,
    count(*) FILTER (customer_id IS NULL) AS null_customer,
    count(customer_id) FILTER (customer_group_by_age IS NULL) AS unknown_customer,
    count(*) FILTER (article_id IS NULL) AS null_article,
    count(article_id) FILTER (NOT known_article) AS unknown_article,
    count(*) FILTER (amount IS NULL) AS bad_price,
    count(*) FILTER (amount < 0) AS negative_price,
    count(*) FILTER (amount = 0) AS zero_price,
    count(*) FILTER (NOT regexp_full_match(coalesce(currency, ''), '[A-Z]{{3}}')) AS odd_currency
FROM facts LEFT JOIN people USING (customer_id) GROUP BY part_date"""


def purchase_quality_report(spark: SparkSession, tables: str) -> DataFrame:
    """Count rows with null or unknown keys, invalid dates and invalid prices per month."""
    return quality.build_purchase_quality_report(read_retail_tables(spark, tables))


UNKNOWN_KEYS_SQL = f"""
WITH {FACT_CTES},
uses AS (
    SELECT 'customer' AS kind, customer_id AS unknown_id, usd_price, load_date
    FROM facts ANTI JOIN customers USING (customer_id)
    UNION ALL
    SELECT 'article', article_id, usd_price, load_date FROM facts WHERE NOT known_article)
SELECT kind, unknown_id, count(*) AS purchase_rows, sum(usd_price) AS usd_amount,
    min(load_date) AS first_load_date, max(load_date) AS last_load_date
FROM uses WHERE unknown_id IS NOT NULL GROUP BY kind, unknown_id"""


def unknown_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Find foreign keys in purchases missing from the dimension tables, with their total spend."""
    return quality.find_unknown_keys(read_retail_tables(spark, tables))


ARTICLE_ID_REPAIR_SQL = """
WITH strays AS (
    SELECT article_id, count(*) AS purchase_rows
    FROM purchases ANTI JOIN articles USING (article_id)
    WHERE regexp_full_match(article_id, '[0-9]+') GROUP BY article_id)
SELECT strays.article_id, count(known.article_id) AS candidates,
    min(known.article_id) AS matched_article_id,
    first(product_group_name ORDER BY known.article_id) AS product_group_name, purchase_rows
FROM strays
LEFT JOIN (SELECT * FROM articles WHERE regexp_full_match(article_id, '[0-9]+')) known
    ON regexp_replace(known.article_id, '^0+', '') = regexp_replace(strays.article_id, '^0+', '')
GROUP BY strays.article_id, purchase_rows"""


def article_id_repair(spark: SparkSession, tables: str) -> DataFrame:
    """Match article IDs with missing or extra leading zeros to the catalogue."""
    purchases = read_table(spark, tables, "purchases")
    return quality.find_article_id_repairs(
        purchases, read_table(spark, tables, "articles")
    )


REPAIRED_ID_MART_SQL = f"""
WITH repairs AS ({ARTICLE_ID_REPAIR_SQL}),
repaired AS (
    SELECT purchases.* REPLACE (coalesce(matched_article_id, article_id) AS article_id)
    FROM purchases LEFT JOIN repairs USING (article_id)),
purchases AS (FROM repaired)
FROM ({CURRENCY_MART_SQL})"""


def repaired_id_mart(spark: SparkSession, tables: str) -> DataFrame:
    """Build the report month's USD mart, ignoring leading zeros when matching article IDs."""
    data = read_retail_tables(spark, tables)
    month_purchases = data.purchases.filter(in_months(col("t_dat"), [REPORT_MONTH]))
    repaired_purchases = quality.with_repaired_article_ids(
        month_purchases, data.articles
    )
    return currency_mart(data.with_purchases(repaired_purchases), REPORT_MONTH, "USD")


LATE_ARRIVALS_SQL = f"""
WITH {FACT_CTES},
arrivals AS (
    SELECT part_date, customer_id,
        greatest(load_date - (part_date + 1), 0)::INT AS days_after_close,
        min(days_after_close) OVER (PARTITION BY part_date, customer_id) AS first_seen
    FROM facts WHERE part_date IS NOT NULL)
SELECT part_date, days_after_close, count(*) AS purchase_rows,
    count(DISTINCT customer_id) FILTER (first_seen = days_after_close) AS new_buyers,
    sum(count(*)) OVER (PARTITION BY part_date ORDER BY days_after_close)
        / sum(count(*)) OVER (PARTITION BY part_date) AS complete_share
FROM arrivals GROUP BY part_date, days_after_close"""


def late_arrival_report(spark: SparkSession, tables: str) -> DataFrame:
    """Report each month's completeness by days since month close, to help schedule its build."""
    return quality.build_late_arrival_report(read_table(spark, tables, "purchases"))


DUPLICATE_PURCHASES_SQL = """
WITH marked AS (
    SELECT *, min(load_date)
        OVER (PARTITION BY t_dat, customer_id, article_id, price, currency) AS earliest
    FROM purchases)
SELECT t_dat, customer_id, article_id, price, currency, count(*) AS copies,
    count(DISTINCT load_date) AS deliveries, min(load_date) AS first_load_date,
    count(*) FILTER (load_date = earliest) AS pieces,
    count(*) FILTER (load_date > earliest) AS later_copies
FROM marked GROUP BY ALL HAVING copies > 1"""


def repeated_purchases(spark: SparkSession, tables: str) -> DataFrame:
    """Find duplicate purchases, distinguishing multi-unit purchases from redelivered rows."""
    return quality.find_duplicate_purchases(read_table(spark, tables, "purchases"))
