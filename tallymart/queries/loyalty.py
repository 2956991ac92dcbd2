"""Loyalty streak and offer queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallymart.jobs import publish
from tallymart.months import FIRST_MONTH
from tallymart.plans import loyalty
from tallymart.queries.shared_sql import CUSTOMER_PROFILES_CTE, STREAK_CTES
from tallymart.queries.standards import LOYALTY_LEVEL, REPORT_MONTH
from tallymart.sources.scratch import session_folder
from tallymart.sources.tables import read_retail_tables, read_table

MONTH_STREAKS_SQL = f"""
WITH {STREAK_CTES}
SELECT customer_id, part_date, streak AS loyal_months_nr,
    min(part_date) OVER (PARTITION BY customer_id, island) AS streak_start
FROM streaks"""


def month_streaks(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each customer's streaks of consecutive active months over the full history."""
    return loyalty.compute_month_streaks(read_table(spark, tables, "purchases"))


ADVANCED_STREAKS_SQL = f"""
WITH {CUSTOMER_PROFILES_CTE}
SELECT DATE '2018-09-30' AS part_date, customer_id, coalesce(carried, 0) + 1 AS loyal_months_nr,
    (loyal_months_nr >= 4)::INT AS customer_loyality,
    coalesce(loyal_months_nr >= 4 AND reachable, false)::INT AS offer
FROM (SELECT DISTINCT customer_id FROM purchases WHERE t_dat LIKE '2018-09%')
LEFT JOIN (
    SELECT customer_id, loyal_months_nr AS carried FROM prior_streaks WHERE part_date = '2018-08-31'
) USING (customer_id)
LEFT JOIN people USING (customer_id)"""


def advance_streaks(spark: SparkSession, tables: str) -> DataFrame:
    """Advance the streak counters that predate the purchase data through its first month."""
    return loyalty.advance_streaks(
        read_table(spark, tables, "purchases"),
        read_table(spark, tables, "prior_streaks"),
        read_table(spark, tables, "customers"),
        FIRST_MONTH,
        LOYALTY_LEVEL,
    )


LOYALTY_PERIODS_SQL = f"""
WITH {STREAK_CTES}
SELECT customer_id, (row_number() OVER turn)::INT AS spell_no, min(part_date) AS first_part_date,
    max(part_date) AS last_part_date, count(*)::INT AS active_months,
    sum(purchase_rows)::BIGINT AS purchase_rows, sum(usd_amount) AS usd_amount,
    (lead(island) OVER turn - island)::INT AS pause_months
FROM streaks GROUP BY customer_id, island
WINDOW turn AS (PARTITION BY customer_id ORDER BY island)"""


def loyalty_spells(spark: SparkSession, tables: str) -> DataFrame:
    """Return each customer's periods of consecutive active months, with spend and following gap."""
    return loyalty.compute_loyalty_periods(read_table(spark, tables, "purchases"))


OFFER_FUNNEL_SQL = f"""
WITH {STREAK_CTES},
tried AS (SELECT *, unnest(range(1, 13))::INT AS loyalty_level FROM streaks)
SELECT part_date, loyalty_level, count(*) AS buyers,
    count(*) FILTER (streak >= loyalty_level) AS loyal,
    count(*) FILTER (streak >= loyalty_level AND club_member_status = 'ACTIVE') AS loyal_active,
    count(*) FILTER (streak >= loyalty_level AND reachable) AS offers
FROM tried LEFT JOIN people USING (customer_id) GROUP BY ALL"""


def offer_funnel(spark: SparkSession, tables: str) -> DataFrame:
    """Count loyal and offer-eligible customers per month at each candidate loyalty level."""
    purchases = read_table(spark, tables, "purchases")
    return loyalty.build_offer_funnel(purchases, read_table(spark, tables, "customers"))


OFFER_FOLLOW_UP_SQL = f"""
WITH {STREAK_CTES}
SELECT this.part_date,
    CASE WHEN this.streak < 4 THEN 'other' WHEN reachable THEN 'offer' ELSE 'loyal' END AS segment,
    count(*) AS buyers, count(later.month_no) AS returned, returned / buyers AS return_rate,
    coalesce(sum(later.usd_amount), 0) AS next_usd_amount
FROM streaks this
LEFT JOIN streaks later
    ON later.customer_id = this.customer_id AND later.month_no = this.month_no + 1
LEFT JOIN people ON people.customer_id = this.customer_id
GROUP BY 1, 2"""


def offer_follow_up(spark: SparkSession, tables: str) -> DataFrame:
    """Compare next-month retention and spend between offer-eligible customers and other buyers."""
    data = read_retail_tables(spark, tables)
    return loyalty.build_offer_follow_up(data.purchases, data.customers, LOYALTY_LEVEL)


def offer_control_sample(spark: SparkSession, tables: str) -> DataFrame:
    """Export the report month's offer list with a 10% control group, stratified by age band."""
    data = read_retail_tables(spark, tables)
    output_dir = session_folder(spark, "offer-arms")
    return publish.export_offer_arms(data, output_dir, REPORT_MONTH, LOYALTY_LEVEL)
