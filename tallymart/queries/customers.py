"""Customer lifecycle, retention and segmentation queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallymart.jobs import publish
from tallymart.plans import customers
from tallymart.queries.shared_sql import (
    FACT_CTES,
    CUSTOMER_PROFILES_CTE,
    STREAK_CTES,
    build_mart_ctes,
)
from tallymart.queries.standards import LOYALTY_LEVEL, REPORT_MONTH, YEAR_END
from tallymart.sources.scratch import session_folder
from tallymart.sources.tables import read_retail_tables, read_table

CUSTOMER_BASE_SQL = f"""
WITH {CUSTOMER_PROFILES_CTE},
buyers AS (SELECT customer_id, t_dat FROM purchases WHERE customer_id IS NOT NULL)
SELECT customer_group_by_age, club_member_status, fashion_news_frequency,
    count(*) AS customer_count, count(*) - count(age) AS without_age,
    count(*) FILTER (customer_id IN (SELECT customer_id FROM buyers WHERE t_dat LIKE '2019-08%'))
        AS month_buyers,
    count(*) FILTER (customer_id NOT IN (SELECT customer_id FROM buyers)) AS never_bought
FROM people GROUP BY 1, 2, 3"""


def customer_base_by_age_band(spark: SparkSession, tables: str) -> DataFrame:
    """Count all customers by age band and club settings, including those absent from the marts."""
    purchases = read_table(spark, tables, "purchases")
    customer_master = read_table(spark, tables, "customers")
    return customers.summarize_customers_by_age_band(
        customer_master, purchases, REPORT_MONTH
    )


def _build_lifetime_ctes(last_month: str) -> str:
    return f"""{STREAK_CTES},
spans AS (
    SELECT customer_id, min(part_date) AS first_part_date, max(part_date) AS last_part_date,
        count(*) AS months, max(streak) AS longest, sum(purchase_rows) AS pieces,
        sum(usd_amount) AS usd_amount
    FROM streaks WHERE part_date <= '{last_month}' GROUP BY customer_id),
tastes AS (
    SELECT customer_id, count(*) AS product_groups,
        first(product_group_name ORDER BY n DESC, product_group_name)
            AS most_freq_product_group_name
    FROM (
        SELECT customer_id, product_group_name, count(*) AS n FROM facts
        WHERE part_date <= '{last_month}' AND product_group_name IS NOT NULL GROUP BY ALL)
    GROUP BY customer_id),
lifetimes AS (SELECT * FROM spans LEFT JOIN tastes USING (customer_id))"""


LIFETIME_MART_SQL = f"""
WITH {_build_lifetime_ctes("2099-12-31")}
SELECT customer_id, customer_group_by_age, first_part_date, last_part_date,
    coalesce(months, 0)::INT AS active_months, coalesce(longest, 0) AS longest_streak,
    coalesce(pieces, 0)::BIGINT AS number_of_articles,
    coalesce(product_groups, 0) AS number_of_product_groups, most_freq_product_group_name,
    usd_amount
FROM people FULL JOIN lifetimes USING (customer_id)"""


def customer_lifetime_mart(spark: SparkSession, tables: str) -> DataFrame:
    """Write one row of lifetime metrics per customer, including those with no purchases."""
    data = read_retail_tables(spark, tables)
    return publish.publish_lifetime_mart(data, session_folder(spark, "lifetime-mart"))


WIN_BACK_SQL = f"""
WITH {_build_lifetime_ctes("2019-12-31")}
SELECT customer_id, last_part_date,
    date_diff('month', last_part_date, DATE '2019-12-31')::INT AS months_away,
    longest AS longest_streak, usd_amount, most_freq_product_group_name
FROM lifetimes JOIN people USING (customer_id)
WHERE reachable AND longest >= 4 AND last_part_date < '2019-12-31'"""


def win_back_list(spark: SparkSession, tables: str) -> DataFrame:
    """List contactable, formerly loyal customers who had lapsed by year end."""
    return customers.build_win_back_list(
        read_retail_tables(spark, tables), YEAR_END, LOYALTY_LEVEL
    )


COHORT_RETENTION_SQL = f"""
WITH {STREAK_CTES},
cohorts AS (
    SELECT customer_id, min(part_date) AS cohort_date, min(month_no) AS first_month,
        count(*) OVER (PARTITION BY min(part_date)) AS cohort_size
    FROM streaks GROUP BY customer_id)
SELECT cohort_date, (month_no - first_month)::INT AS months_since, cohort_size, count(*) AS buyers,
    count(*) FILTER (streak = month_no - first_month + 1) AS unbroken,
    buyers / cohort_size AS retention, sum(usd_amount) AS usd_amount
FROM streaks JOIN cohorts USING (customer_id) GROUP BY 1, 2, 3"""


def cohort_retention(spark: SparkSession, tables: str) -> DataFrame:
    """Compute retention and spend for customer cohorts defined by month of first purchase."""
    return customers.compute_cohort_retention(read_table(spark, tables, "purchases"))


CUSTOMER_FLOWS_SQL = f"""
WITH {STREAK_CTES},
present AS (
    SELECT customer_id, part_date,
        part_date = min(part_date) OVER (PARTITION BY customer_id) AS is_new
    FROM streaks),
expected AS (
    SELECT customer_id, last_day(part_date + 1) AS part_date, true AS bought_before FROM streaks)
SELECT part_date, customer_group_by_age, count(*) FILTER (is_new) AS new_buyers,
    count(is_new) FILTER (bought_before) AS retained,
    count(*) FILTER (NOT is_new AND bought_before IS NULL) AS reactivated,
    count(*) FILTER (is_new IS NULL) AS lapsed
FROM present FULL JOIN expected USING (customer_id, part_date) LEFT JOIN people USING (customer_id)
GROUP BY 1, 2"""


def customer_flows(spark: SparkSession, tables: str) -> DataFrame:
    """Count new, retained, reactivated and lapsed buyers per month and age band."""
    purchases = read_table(spark, tables, "purchases")
    return customers.compute_customer_flows(
        purchases, read_table(spark, tables, "customers")
    )


FAVOURITE_GROUP_TRANSITIONS_SQL = f"""
WITH {FACT_CTES}, {build_mart_ctes("USD", "true")}
SELECT later.part_date, earlier.most_freq_product_group_name AS from_group,
    later.most_freq_product_group_name AS to_group, count(*) AS customer_count,
    count(*) / sum(count(*)) OVER (PARTITION BY later.part_date, from_group) AS from_share
FROM summary earlier
JOIN summary later
    ON later.customer_id = earlier.customer_id AND later.month_no = earlier.month_no + 1
GROUP BY 1, 2, 3"""


def favourite_group_moves(spark: SparkSession, tables: str) -> DataFrame:
    """Count month-to-month transitions between customers' favourite product groups."""
    data = read_retail_tables(spark, tables)
    return customers.count_favourite_group_transitions(data.purchases, data.articles)


ROLLING_SPEND_SQL = f"""
WITH {STREAK_CTES},
bought AS (
    SELECT customer_id, month_no AS bought_in, product_group_name, sum(usd_price) AS spent
    FROM facts GROUP BY ALL)
SELECT customer_id, part_date,
    coalesce(sum(spent) FILTER (bought_in = month_no), 0) AS usd_amount,
    coalesce(sum(spent) FILTER (bought_in = month_no - 1), 0) AS previous_amount,
    coalesce(sum(spent) FILTER (bought_in >= month_no - 2), 0) AS amount_3m,
    coalesce(sum(spent), 0) AS amount_to_date,
    count(DISTINCT product_group_name) FILTER (bought_in >= month_no - 2) AS product_groups_3m
FROM streaks JOIN bought USING (customer_id) WHERE bought_in <= month_no GROUP BY 1, 2"""


def rolling_spend(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each customer's monthly spend, with prior-month and trailing three-month totals."""
    data = read_retail_tables(spark, tables)
    return customers.compute_rolling_spend(data.purchases, data.articles)


RFM_SCORES_SQL = f"""
WITH {FACT_CTES},
buyers AS (
    SELECT customer_id, (DATE '2019-12-31' - max(purchase_day))::INT AS recency_days,
        count(DISTINCT purchase_day) AS shopping_days, coalesce(sum(usd_price), 0) AS usd_amount
    FROM facts WHERE customer_id IS NOT NULL AND purchase_day <= '2019-12-31' GROUP BY customer_id)
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT
        AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY shopping_days) - 1) // count(*) OVER ())::INT
        AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY usd_amount) - 1) // count(*) OVER ())::INT
        AS spend_score
FROM buyers"""


def rfm_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score every buyer from 1 to 5 on recency, frequency and spend as of year end."""
    return customers.compute_rfm_scores(
        read_table(spark, tables, "purchases"), YEAR_END
    )


REPURCHASE_GAPS_SQL = f"""
WITH {FACT_CTES},
gaps AS (
    SELECT customer_id, purchase_day,
        purchase_day - lag(purchase_day) OVER (PARTITION BY customer_id ORDER BY purchase_day)
            AS gap
    FROM facts WHERE customer_id IS NOT NULL AND purchase_day <= '2019-12-31'
    GROUP BY customer_id, purchase_day)
SELECT customer_id, count(gap) AS gap_count, avg(gap) AS mean_gap, median(gap) AS median_gap,
    max(gap)::INT AS longest_gap, max(purchase_day) AS last_day,
    DATE '2019-12-31' - last_day > longest_gap AS overdue
FROM gaps GROUP BY customer_id HAVING gap_count > 0"""


def repurchase_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Compute repurchase interval statistics per customer and flag those overdue at year end."""
    return customers.compute_repurchase_gaps(
        read_table(spark, tables, "purchases"), YEAR_END
    )
