"""Currency conversion and exchange rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallymart.jobs import publish
from tallymart.plans import exchange
from tallymart.queries.shared_sql import FACT_CTES
from tallymart.sources.scratch import session_folder
from tallymart.sources.tables import read_retail_tables, read_table

CONVERTED_PRICES_SQL = f"""
WITH {FACT_CTES}
SELECT t_dat, customer_id, article_id, price, currency, usd_price, eur_price, byn_price
FROM facts"""


def convert_prices(spark: SparkSession, tables: str) -> DataFrame:
    """Convert each purchase to USD, EUR and BYN in exact decimals using its own rate dictionary."""
    return exchange.convert_prices(read_table(spark, tables, "purchases"))


CONVERSION_FAILURES_SQL = f"""
WITH {FACT_CTES},
checks AS (SELECT *, unnest(['USD', 'EUR', 'BYN']) AS dm_currency FROM typed)
SELECT dm_currency, part_date,
    CASE WHEN amount IS NULL THEN 'bad_price'
        WHEN currency = dm_currency THEN NULL
        WHEN current_exchange_rate IS NULL THEN 'no_rates'
        WHEN dictionaries.dictionary IS NULL THEN 'malformed_rates'
        WHEN rate IS NULL THEN 'missing_rate' END AS reason,
    count(*) AS purchase_rows, count(DISTINCT customer_id) AS buyers
FROM checks
LEFT JOIN dictionaries ON dictionaries.dictionary = current_exchange_rate
LEFT JOIN rates ON rates.dictionary = current_exchange_rate AND code = dm_currency
WHERE reason IS NOT NULL GROUP BY ALL"""


def conversion_failures(spark: SparkSession, tables: str) -> DataFrame:
    """Count conversion errors that would fail a strict mart run, by currency, month and reason."""
    return exchange.summarize_conversion_failures(
        read_table(spark, tables, "purchases")
    )


DAILY_RATES_SQL = f"""
WITH {FACT_CTES},
by_rate AS (
    SELECT purchase_day, currency, code AS target_currency, rate, count(*) AS n
    FROM typed JOIN rates ON dictionary = current_exchange_rate
    WHERE purchase_day IS NOT NULL AND currency IS NOT NULL GROUP BY ALL)
SELECT purchase_day, currency, target_currency, sum(n)::BIGINT AS quotes,
    count(*) AS distinct_rates,
    first(rate ORDER BY n DESC, rate) AS usual_rate, min(rate) AS low_rate, max(rate) AS high_rate
FROM by_rate GROUP BY ALL"""


def daily_exchange_rates(spark: SparkSession, tables: str) -> DataFrame:
    """Write a daily exchange rate table built from the rate dictionaries in purchases."""
    purchases = read_table(spark, tables, "purchases")
    return publish.publish_exchange_rates(
        purchases, session_folder(spark, "exchange-rates")
    )


RATE_GAP_FILL_SQL = f"""
WITH {FACT_CTES},
foreign_rows AS (SELECT * FROM facts WHERE purchase_day IS NOT NULL AND currency <> 'USD'),
usual AS (
    SELECT currency, purchase_day AS rate_day, usd_rate
    FROM foreign_rows WHERE usd_rate IS NOT NULL GROUP BY currency, purchase_day, usd_rate
    QUALIFY row_number()
        OVER (PARTITION BY currency, purchase_day ORDER BY count(*) DESC, usd_rate) = 1)
SELECT purchase_day, customer_id, article_id, gaps.currency, amount AS price, rate_day,
    usual.usd_rate, round(amount * usual.usd_rate, 17)::DECIMAL(38, 17) AS usd_price
FROM (SELECT * FROM foreign_rows WHERE amount IS NOT NULL AND usd_rate IS NULL) gaps
ASOF LEFT JOIN usual ON usual.currency = gaps.currency AND rate_day <= purchase_day"""


def rate_gap_fill(spark: SparkSession, tables: str) -> DataFrame:
    """Forward-fill missing USD rates with the latest rate quoted by other purchases."""
    return exchange.forward_fill_rates(read_table(spark, tables, "purchases"))


_LOWER_MEDIAN_SQL = "list(usd_rate ORDER BY usd_rate)[(count(*) + 1) // 2]"

RATE_OUTLIERS_SQL = f"""
WITH {FACT_CTES},
rated AS (SELECT * FROM facts WHERE usd_rate IS NOT NULL),
medians AS (SELECT part_date, currency, {_LOWER_MEDIAN_SQL} AS median_rate FROM rated GROUP BY 1, 2)
SELECT part_date, currency, usd_rate, median_rate, count(*) AS purchase_rows,
    count(DISTINCT customer_id) AS buyers
FROM rated JOIN medians USING (part_date, currency)
WHERE abs(usd_rate - median_rate) > abs(median_rate) * 0.1 GROUP BY ALL"""


def rate_outliers(spark: SparkSession, tables: str) -> DataFrame:
    """Find USD rates over 10% from their monthly median to detect inverted or mis-scaled values."""
    return exchange.find_rate_outliers(read_table(spark, tables, "purchases"))


ENRICHED_PURCHASES_SQL = f"""
WITH {FACT_CTES}
SELECT part_date, purchase_day, customer_id, article_id, usd_price, known_article,
    product_group_name, customer_group_by_age
FROM facts LEFT JOIN people USING (customer_id)"""


def enrich_purchases(spark: SparkSession, tables: str) -> DataFrame:
    """Write typed purchases with USD price, product group and age band, partitioned by month."""
    data = read_retail_tables(spark, tables)
    return publish.publish_enriched_purchases(
        data, session_folder(spark, "enriched-purchases")
    )


CONSTANT_CURRENCY_SQL = f"""
WITH {FACT_CTES},
used AS (
    SELECT * FROM facts
    WHERE part_date IS NOT NULL AND currency IS NOT NULL AND usd_price IS NOT NULL),
base AS (
    SELECT currency, {_LOWER_MEDIAN_SQL} AS median_rate
    FROM used WHERE part_date = '2018-09-30' GROUP BY 1)
SELECT part_date, currency, count(*) AS purchase_rows, sum(amount) AS local_amount,
    sum(usd_price) AS usd_amount,
    CASE WHEN currency = 'USD' THEN 1 ELSE median_rate END::DECIMAL(13, 8) AS base_rate,
    local_amount::DOUBLE * base_rate::DOUBLE AS constant_usd_amount
FROM used LEFT JOIN base USING (currency) GROUP BY part_date, currency, median_rate"""


def constant_currency_spend(spark: SparkSession, tables: str) -> DataFrame:
    """Compute monthly spend at actual and September 2018 rates to isolate exchange rate effects."""
    return exchange.compute_constant_currency_spend(
        read_table(spark, tables, "purchases")
    )
