"""Monthly mart queries: full-history builds and replays of incremental runs.

A replay limits each run to the purchases loaded as of its run date. It shows what a schedule
writes to the output directory, and therefore which late-arriving purchases it misses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallymart.functions.dates import in_months
from tallymart.jobs import currency_mart as currency_jobs
from tallymart.jobs import loyalty_mart as loyalty_jobs
from tallymart.months import months_before
from tallymart.operators.customer_months import CUSTOMER_MONTH_KEY
from tallymart.operators.joins import sparse_join
from tallymart.operators.purchases import drop_redelivered_rows
from tallymart.plans import marts, refresh
from tallymart.plans.exchange import REPORTING_CURRENCIES
from tallymart.queries.shared_sql import (
    FACT_CTES,
    build_currency_mart_sql,
    build_loyalty_mart_sql,
)
from tallymart.queries.standards import LOYALTY_CURRENCY, LOYALTY_LEVEL, REPORT_MONTH
from tallymart.sources.scratch import session_folder
from tallymart.sources.tables import read_retail_tables

LOYALTY_MART_SQL = f"""
SELECT *
FROM ({build_loyalty_mart_sql("BYN", "part_date BETWEEN '2019-05-31' AND '2019-08-31'", "4")})
WHERE part_date = '2019-08-31'"""


def loyalty_mart_preview(spark: SparkSession, tables: str) -> DataFrame:
    """Build the report month's loyalty mart from the source tables without writing it."""
    data = read_retail_tables(spark, tables)
    return marts.loyalty_mart(data, REPORT_MONTH, LOYALTY_CURRENCY, LOYALTY_LEVEL)


CURRENCY_MART_SQL = build_currency_mart_sql("USD", "part_date = '2019-08-31'")


def currency_mart_preview(spark: SparkSession, tables: str) -> DataFrame:
    """Build the report month's USD mart from the source tables without writing it."""
    return marts.currency_mart(read_retail_tables(spark, tables), REPORT_MONTH, "USD")


UNCONVERTED_PURCHASES_SQL = f"""
WITH {FACT_CTES}
SELECT part_date, t_dat, customer_id, article_id, price, currency, current_exchange_rate,
    CASE WHEN amount IS NULL THEN 'bad_price'
        WHEN current_exchange_rate IS NULL THEN 'no_rates'
        WHEN dictionary IS NULL THEN 'malformed_rates' ELSE 'missing_rate' END AS reason
FROM facts LEFT JOIN dictionaries ON dictionary = current_exchange_rate
WHERE part_date = '2019-08-31' AND usd_price IS NULL"""


def unconverted_purchases(spark: SparkSession, tables: str) -> DataFrame:
    """Write the report month's USD mart and return its side output of failed price conversions."""
    data = read_retail_tables(spark, tables)
    output_dir = session_folder(spark, "currency-mart")
    currency_jobs.rebuild_currency_months(data, output_dir, [REPORT_MONTH], "USD")
    return currency_jobs.currency_table(spark, output_dir, "USD").unconverted()


CURRENCY_MART_RESUME_SQL = build_currency_mart_sql(
    "USD",
    """part_date BETWEEN '2019-04-30' AND '2019-06-30' AND load_date <= '2019-07-01'
    OR part_date = '2019-07-31' AND load_date <= '2019-08-15'
    OR part_date = '2019-08-31'""",
)


def currency_mart_resume(spark: SparkSession, tables: str) -> DataFrame:
    """Replay three backfills of one USD mart: as of June close, as of mid-August and on all data.

    Existing months are skipped and the target month is always rebuilt, so April to June come from
    the first run, July from the second and August from the third.
    """
    data = read_retail_tables(spark, tables)
    output_dir = session_folder(spark, "currency-mart")
    currency_jobs.backfill_currency_mart(
        data.loaded_by("2019-07-01"), output_dir, "2019-06-30", "USD"
    )
    currency_jobs.backfill_currency_mart(
        data.loaded_by("2019-08-15"), output_dir, REPORT_MONTH, "USD"
    )
    return currency_jobs.backfill_currency_mart(data, output_dir, REPORT_MONTH, "USD")


LOYALTY_MART_RESUME_SQL = build_loyalty_mart_sql(
    "BYN",
    """part_date BETWEEN '2019-03-31' AND '2019-05-31' AND load_date <= '2019-06-01'
    OR part_date BETWEEN '2019-06-30' AND '2019-08-31'""",
    "month(part_date) - CASE WHEN part_date <= '2019-05-31' THEN 2 ELSE 4 END",
)


def loyalty_mart_resume(spark: SparkSession, tables: str) -> DataFrame:
    """Replay a level 3 run as of May close, then an August run that continues May's streaks."""
    data = read_retail_tables(spark, tables)
    output_dir = session_folder(spark, "loyalty-mart")
    may_snapshot = data.loaded_by("2019-06-01")
    loyalty_jobs.backfill_loyalty_mart(
        may_snapshot, output_dir, "2019-05-31", LOYALTY_CURRENCY, 3
    )
    return loyalty_jobs.backfill_loyalty_mart(
        data, output_dir, REPORT_MONTH, LOYALTY_CURRENCY, LOYALTY_LEVEL
    )


LOYALTY_HISTORY_SQL = build_loyalty_mart_sql("BYN", "part_date >= '2018-09-30'", "4")


def loyalty_mart_history(spark: SparkSession, tables: str) -> DataFrame:
    """Write the full loyalty mart history at one loyalty level, carrying streaks across months."""
    data = read_retail_tables(spark, tables)
    output_dir = session_folder(spark, "loyalty-mart")
    return loyalty_jobs.rebuild_loyalty_history(
        data, output_dir, LOYALTY_CURRENCY, LOYALTY_LEVEL
    )


LOYALTY_LATE_REFRESH_SQL = f"""
SELECT new.*,
    CASE WHEN old.part_date IS NULL THEN 'added'
        WHEN old IS DISTINCT FROM new THEN 'changed' ELSE 'same' END AS refresh_status
FROM ({LOYALTY_HISTORY_SQL}) new
LEFT JOIN (
    {build_loyalty_mart_sql("BYN", "part_date >= '2018-09-30' AND load_date <= '2020-01-01'", "4")}
) old ON old.part_date = new.part_date AND old.customer_id IS NOT DISTINCT FROM new.customer_id"""


def loyalty_mart_late_refresh(spark: SparkSession, tables: str) -> DataFrame:
    """Write the loyalty history as of 2020-01-01, then merge in the purchases loaded since.

    ``refresh_status`` marks each row as ``added``, ``changed`` or ``same`` after the merge.
    """
    cutoff_date = "2020-01-01"
    data = read_retail_tables(spark, tables)
    output_dir = session_folder(spark, "loyalty-mart")
    mart_args = (output_dir, LOYALTY_CURRENCY, LOYALTY_LEVEL)
    loyalty_jobs.rebuild_loyalty_history(data.loaded_by(cutoff_date), *mart_args)
    changes = loyalty_jobs.refresh_loyalty_history(
        data, data.purchases.filter(col("load_date") > cutoff_date), *mart_args
    )
    refreshed_mart = loyalty_jobs.loyalty_table(
        spark, output_dir, LOYALTY_CURRENCY
    ).read()
    statuses = changes.select(*CUSTOMER_MONTH_KEY, "refresh_status")
    mart_with_status = sparse_join(refreshed_mart, statuses, CUSTOMER_MONTH_KEY, "left")
    return mart_with_status.fillna({"refresh_status": "same"})


MULTI_CURRENCY_MART_SQL = " UNION ALL ".join(
    "(" + build_currency_mart_sql(currency, "part_date >= '2018-09-30'") + ")"
    for currency in ("USD", "EUR", "BYN")
)


def multi_currency_mart(spark: SparkSession, tables: str) -> DataFrame:
    """Publish every month of the currency mart in USD, EUR and BYN."""
    data = read_retail_tables(spark, tables)
    output_dir = session_folder(spark, "currency-marts")
    return currency_jobs.publish_currency_marts(data, output_dir, REPORTING_CURRENCIES)


MART_MONTH_REPLACE_SQL = build_currency_mart_sql(
    "USD",
    """part_date = '2019-06-30' OR part_date = '2019-08-31' AND NOT EXISTS (
        SELECT 1 FROM purchases earlier
        WHERE earlier.load_date < facts.load_date
            AND earlier.t_dat = facts.t_dat
            AND earlier.customer_id IS NOT DISTINCT FROM facts.customer_id
            AND earlier.article_id IS NOT DISTINCT FROM facts.article_id
            AND earlier.price IS NOT DISTINCT FROM facts.price
            AND earlier.sales_channel IS NOT DISTINCT FROM facts.sales_channel
            AND earlier.currency IS NOT DISTINCT FROM facts.currency
            AND earlier.current_exchange_rate IS NOT DISTINCT FROM facts.current_exchange_rate)""",
)


def mart_month_replace(spark: SparkSession, tables: str) -> DataFrame:
    """Write the USD mart for June to August, then overwrite only the July and August partitions.

    July's purchases are removed from the input, which empties that month. August is rebuilt
    without redelivered duplicates.
    """
    data = read_retail_tables(spark, tables)
    output_dir = session_folder(spark, "currency-mart")
    june, july = months_before(REPORT_MONTH, 2)
    t_dat = col("t_dat")
    currency_jobs.rebuild_currency_months(
        data, output_dir, [june, july, REPORT_MONTH], "USD"
    )

    data_without_july = data.with_purchases(
        data.purchases.filter(~in_months(t_dat, [july]))
    )
    currency_jobs.rebuild_currency_months(data_without_july, output_dir, [july], "USD")

    august_purchases = data.purchases.filter(in_months(t_dat, [REPORT_MONTH]))
    deduplicated_data = data.with_purchases(drop_redelivered_rows(august_purchases))
    return currency_jobs.rebuild_currency_months(
        deduplicated_data, output_dir, [REPORT_MONTH], "USD"
    )


MART_DRIFT_AUDIT_SQL = f"""
SELECT new.part_date, count(old.part_date) AS stored_customers,
    count(*) - count(old.part_date) AS missing_customers,
    count(*) FILTER (old.number_of_articles <> new.number_of_articles) AS changed_customers,
    count(old.part_date) FILTER (old.most_exp_article_id IS DISTINCT FROM new.most_exp_article_id)
        AS changed_top_articles,
    (sum(new.number_of_articles) - coalesce(sum(old.number_of_articles), 0))::BIGINT
        AS missing_articles,
    coalesce(sum(new.transaction_amount), 0) - coalesce(sum(old.transaction_amount), 0)
        AS missing_amount
FROM ({build_currency_mart_sql("USD", "true")}) new
LEFT JOIN ({build_currency_mart_sql("USD", "load_date <= part_date + 1")}) old
    ON old.part_date = new.part_date AND old.customer_id IS NOT DISTINCT FROM new.customer_id
GROUP BY new.part_date"""


def mart_drift_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Measure how far each month's USD mart drifts if built at month close and never refreshed."""
    return refresh.audit_mart_drift(read_retail_tables(spark, tables).purchases)
