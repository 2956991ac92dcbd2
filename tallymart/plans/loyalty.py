"""Streaks of consecutive active months and the offer eligibility derived from them.

Purchases without a month or a customer id are ignored unless noted otherwise.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    lead,
    lit,
    row_number,
    sequence,
    when,
    xxhash64,
)

from tallymart.functions.aggregates import sum_if
from tallymart.functions.customers import validate_loyalty_level
from tallymart.functions.dates import month_diff
from tallymart.functions.money import zero_if_null
from tallymart.months import month_end
from tallymart.operators.customer_months import (
    CUSTOMER_MONTH_KEY,
    active_months,
    monthly_spend,
)
from tallymart.operators.masters import with_customer_profile
from tallymart.operators.purchases import with_purchase_month
from tallymart.operators.ranking import with_running_totals
from tallymart.operators.streaks import (
    extend_streaks,
    get_adjacent_month_value,
    with_streak,
)
from tallymart.plans.marts import with_loyalty_flags


def compute_month_streaks(purchases: DataFrame) -> DataFrame:
    """Compute each customer's full streak in every active month, independently of stored marts."""
    streaks = with_streak(active_months(with_purchase_month(purchases)))
    return streaks.select(*CUSTOMER_MONTH_KEY, "loyal_months_nr", "streak_start")


def advance_streaks(
    purchases: DataFrame,
    counters: DataFrame,
    customers: DataFrame,
    part_date: date | str,
    level: int,
) -> DataFrame:
    """Compute streaks for this month's buyers by incrementing last month's stored ``counters``.

    Only the previous month is read from ``counters``. Purchases without a customer id also get a
    row, with a streak of 1. At level 1 no history is needed, and every streak is 1.
    """
    buyers = (
        with_purchase_month(purchases, part_date, part_date)
        .select("customer_id")
        .distinct()
    )
    streaks = with_streak(buyers.withColumn("part_date", lit(month_end(part_date))))
    if validate_loyalty_level(level) > 1:
        previous_counters = counters.filter(
            col("part_date") == month_end(part_date, -1)
        )
        streaks = extend_streaks(streaks, previous_counters, part_date)
    return with_loyalty_flags(streaks, customers, level).select(
        "part_date", "customer_id", "loyal_months_nr", "customer_loyality", "offer"
    )


def compute_loyalty_periods(purchases: DataFrame) -> DataFrame:
    """Group each customer's consecutive active months into periods, with spend and gap to the next."""
    customer_months = with_streak(monthly_spend(with_purchase_month(purchases)))
    periods = customer_months.groupBy(
        "customer_id", col("streak_start").alias("first_part_date")
    ).agg(
        F.max("part_date").alias("last_part_date"),
        F.max("loyal_months_nr").alias("active_months"),
        F.sum("purchase_rows").alias("purchase_rows"),
        F.sum("usd_amount").alias("usd_amount"),
    )
    customer_window = Window.partitionBy("customer_id").orderBy("first_part_date")
    gap_months = (
        month_diff(lead("first_part_date").over(customer_window), col("last_part_date"))
        - 1
    )
    return periods.select(
        "customer_id",
        row_number().over(customer_window).alias("spell_no"),
        *periods.columns[1:],
        gap_months.alias("pause_months"),
    )


def build_offer_funnel(
    purchases: DataFrame, customers: DataFrame, max_level: int = 12
) -> DataFrame:
    """Count loyal and offer-eligible buyers per month at each loyalty level up to ``max_level``."""
    buyers = with_customer_profile(compute_month_streaks(purchases), customers)
    counts_by_streak = buyers.groupBy("part_date", "loyal_months_nr").agg(
        count("*").alias("everyone"),
        count_if("active").alias("active"),
        count_if("reachable").alias("reachable"),
    )
    levels = sequence(lit(1), lit(validate_loyalty_level(max_level)))
    is_loyal = col("loyal_months_nr") >= col("loyalty_level")
    return (
        counts_by_streak.withColumn("loyalty_level", explode(levels))
        .groupBy("part_date", "loyalty_level")
        .agg(
            F.sum("everyone").alias("buyers"),
            sum_if(is_loyal, col("everyone")).alias("loyal"),
            sum_if(is_loyal, col("active")).alias("loyal_active"),
            sum_if(is_loyal, col("reachable")).alias("offers"),
        )
    )


def build_offer_follow_up(
    purchases: DataFrame, customers: DataFrame, level: int
) -> DataFrame:
    """Report next-month retention and spend per month for offer-eligible, loyal and other buyers."""
    customer_months = with_streak(
        monthly_spend(with_purchase_month(purchases))
    ).withColumns(
        {
            "next_month": get_adjacent_month_value("part_date", 1),
            "next_amount": get_adjacent_month_value("usd_amount", 1),
        }
    )
    is_loyal = col("loyal_months_nr") >= validate_loyalty_level(level)
    segment = (
        when(is_loyal & col("reachable"), "offer")
        .when(is_loyal, "loyal")
        .otherwise("other")
    )
    buyer_count = count("*")
    retained_count = count("next_month")
    return (
        with_customer_profile(customer_months, customers)
        .groupBy("part_date", segment.alias("segment"))
        .agg(
            buyer_count.alias("buyers"),
            retained_count.alias("returned"),
            (retained_count / buyer_count).alias("return_rate"),
            zero_if_null(F.sum("next_amount")).alias("next_usd_amount"),
        )
    )


def assign_offer_control_group(
    purchases: DataFrame,
    customers: DataFrame,
    part_date: date | str,
    level: int,
    holdout_divisor: int = 10,
) -> DataFrame:
    """Hold out ``1 / holdout_divisor`` of the month's offer list per age band, rounded up.

    The control arm is sampled by a hash of customer and month, so assignment is deterministic for
    the same input and varies from month to month.
    """
    recent_purchases = with_purchase_month(
        purchases, month_end(part_date, 1 - validate_loyalty_level(level)), part_date
    )
    loyal_buyers = (
        active_months(recent_purchases)
        .groupBy("customer_id")
        .count()
        .filter(col("count") == level)
    )
    eligible_buyers = with_customer_profile(loyal_buyers, customers).filter("reachable")
    sampling_hash = xxhash64("customer_id", lit(month_end(part_date)))
    ranked_buyers = with_running_totals(
        eligible_buyers.select("customer_id", "customer_group_by_age"),
        ["customer_group_by_age"],
        [sampling_hash, col("customer_id")],
    )
    is_control = (col("position") - 1) * holdout_divisor < col("group_size")
    return ranked_buyers.select(
        "customer_id",
        "customer_group_by_age",
        col("group_size").alias("band_size"),
        when(is_control, "control").otherwise("offer").alias("arm"),
    )
