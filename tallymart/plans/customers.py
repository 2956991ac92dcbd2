"""Customer analytics: lifetime metrics, cohorts, lifecycle flows, purchase frequency and value.

Purchases are ignored if they have no customer id, or lack the month or day that a plan requires.
Amounts are in USD.
"""

from __future__ import annotations

from datetime import date
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    first,
    lead,
    lit,
    posexplode,
    row_number,
    when,
    year,
)

from tallymart.functions.aggregates import (
    count_per_choice,
    most_frequent_choice,
    most_frequent,
    count_nonzero,
    sum_if,
)
from tallymart.functions.customers import age_band, validate_loyalty_level
from tallymart.functions.dates import in_months, month_diff, shift_month
from tallymart.functions.money import zero_if_null
from tallymart.months import as_date, month_end
from tallymart.operators.conversion import with_usd_price
from tallymart.operators.customer_months import (
    CUSTOMER_MONTH_KEY,
    active_months,
    group_spend,
    monthly_spend,
    filter_identified_purchases,
)
from tallymart.operators.masters import (
    get_customer_age_bands,
    with_age_band,
    with_customer_profile,
    with_product_group_and_pivot_values,
    with_product_group,
)
from tallymart.operators.month_blocks import explode_month_blocks, with_month_bit
from tallymart.operators.purchases import with_purchase_day, with_purchase_month
from tallymart.operators.ranking import compute_lower_quantiles
from tallymart.operators.streaks import (
    customer_month_window,
    get_adjacent_month_value,
    with_streak,
)
from tallymart.sources.scratch import checkpoint_dataframe
from tallymart.sources.tables import RetailData


def summarize_customers_by_age_band(
    customers: DataFrame, purchases: DataFrame, part_date: date | str
) -> DataFrame:
    """Count customers, the month's buyers and lifetime non-buyers by age band and club settings."""
    buyers = purchases.groupBy("customer_id").agg(
        count_if(in_months(col("t_dat"), [part_date])).alias("month_rows")
    )
    band = age_band(col("age")).alias("customer_group_by_age")
    return (
        customers.join(buyers, "customer_id", "left")
        .groupBy(band, "club_member_status", "fashion_news_frequency")
        .agg(
            count("*").alias("customer_count"),
            count_if(col("age").isNull()).alias("without_age"),
            count_if(col("month_rows") > 0).alias("month_buyers"),
            count_if(col("month_rows").isNull()).alias("never_bought"),
        )
    )


def _aggregate_customer_lifetimes(
    dated_purchases: DataFrame, articles: DataFrame
) -> DataFrame:
    """Aggregate ``dated_purchases`` into one row of lifetime metrics per buyer.

    A single pass produces one row per customer and month block, with a count for each pivoted
    product group. If the groups are not pivoted, a second grouping set gives them separate rows.
    Each grouping set is null in the other's key, so the measures select theirs by ignoring nulls.
    """
    df, pivot_values = with_product_group_and_pivot_values(
        with_usd_price(filter_identified_purchases(dated_purchases)), articles
    )
    customer, month, group = map(col, (*CUSTOMER_MONTH_KEY, "product_group_name"))
    df = with_month_bit(df)
    block = col("month_block")
    totals = {"pieces": count("*"), "amount": F.sum("usd_price")}
    if pivot_values:
        grouped = df.groupBy(customer, block)
        totals["group_pieces"] = array(*count_per_choice(group, pivot_values))
        counts = [F.sum(col("group_pieces")[i]) for i in range(len(pivot_values))]
        num_groups = count_nonzero(counts)
        top_group = most_frequent_choice(pivot_values, counts)
    else:
        grouped = df.groupingSets(
            [[customer, block], [customer, group]], customer, block, group
        )
        num_groups = count(group)
        top_group = most_frequent(group, col("pieces"))
    measures = (total.alias(name) for name, total in totals.items())
    blocks = grouped.agg(bit_or("month_bit").alias("month_bits"), *measures)
    is_month_row = month.isNotNull()
    return (
        with_streak(explode_month_blocks(blocks, totals))
        .groupBy("customer_id")
        .agg(
            F.min(month).alias("first_part_date"),
            F.max(month).alias("last_part_date"),
            count(month).cast("int").alias("active_months"),
            F.max("loyal_months_nr").alias("longest_streak"),
            sum_if(is_month_row, col("pieces")).alias("number_of_articles"),
            num_groups.alias("number_of_product_groups"),
            top_group.alias("most_freq_product_group_name"),
            F.sum(when(is_month_row, col("amount"))).alias("usd_amount"),
        )
    )


def build_customer_lifetime_mart(data: RetailData) -> DataFrame:
    """Build lifetime metrics per customer, including unknown buyers and those who never bought."""
    lifetimes = _aggregate_customer_lifetimes(
        with_purchase_month(data.purchases), data.articles
    )
    age_bands = get_customer_age_bands(data.customers)
    count_cols = [
        "active_months",
        "longest_streak",
        "number_of_articles",
        "number_of_product_groups",
    ]
    return age_bands.join(lifetimes, "customer_id", "full").fillna(0, count_cols)


def build_win_back_list(
    data: RetailData, part_date: date | str, loyalty_level: int
) -> DataFrame:
    """Return reachable, previously loyal customers with no purchases in the ``part_date`` month."""
    lifetimes = _aggregate_customer_lifetimes(
        with_purchase_month(data.purchases, last=part_date), data.articles
    )
    months_inactive = month_diff(lit(month_end(part_date)), col("last_part_date"))
    lapsed = lifetimes.filter(
        (months_inactive > 0)
        & (col("longest_streak") >= validate_loyalty_level(loyalty_level))
    )
    return (
        with_customer_profile(lapsed, data.customers)
        .filter("reachable")
        .select(
            "customer_id",
            "last_part_date",
            months_inactive.alias("months_away"),
            "longest_streak",
            "usd_amount",
            "most_freq_product_group_name",
        )
    )


def compute_cohort_retention(purchases: DataFrame) -> DataFrame:
    """Compute monthly buyer counts, retention and spend for each first-purchase cohort."""
    customer_months = monthly_spend(with_purchase_month(purchases)).withColumns(
        {
            "cohort_date": first("part_date").over(customer_month_window()),
            "earlier_months": row_number().over(customer_month_window()) - 1,
        }
    )
    months_since = month_diff(col("part_date"), col("cohort_date"))
    cohort_months = customer_months.groupBy(
        "cohort_date", months_since.alias("months_since")
    ).agg(
        count("*").alias("buyers"),
        count_if(col("earlier_months") == months_since).alias("unbroken"),
        F.sum("usd_amount").alias("usd_amount"),
    )
    cohort_size = F.max("buyers").over(Window.partitionBy("cohort_date"))
    return cohort_months.select(
        "cohort_date",
        "months_since",
        cohort_size.alias("cohort_size"),
        "buyers",
        "unbroken",
        (col("buyers") / cohort_size).alias("retention"),
        "usd_amount",
    )


def compute_customer_flows(purchases: DataFrame, customers: DataFrame) -> DataFrame:
    """Count new, retained, reactivated and lapsed customers per month and age band."""
    active_status = (
        when(F.lag("part_date").over(customer_month_window()).isNull(), "new_buyers")
        .when(get_adjacent_month_value("part_date", -1).isNotNull(), "retained")
        .otherwise("reactivated")
    )
    lapsed_status = when(get_adjacent_month_value("part_date", 1).isNull(), "lapsed")
    customer_months = active_months(with_purchase_month(purchases)).withColumn(
        "flows", array(active_status, lapsed_status)
    )
    # The array index is the month offset: an active status counts this month, a lapse the next.
    flows = with_age_band(customer_months, customers).select(
        "*", posexplode("flows").alias("offset", "flow")
    )
    month = shift_month(col("part_date"), col("offset"))
    statuses = ("new_buyers", "retained", "reactivated", "lapsed")
    return (
        flows.filter(col("flow").isNotNull())
        .groupBy(month.alias("part_date"), "customer_group_by_age")
        .agg(*(count_if(col("flow") == status).alias(status) for status in statuses))
    )


def count_favourite_group_transitions(
    purchases: DataFrame, articles: DataFrame
) -> DataFrame:
    """Count customers by month-over-month transition of their most purchased product group."""
    enriched = with_product_group(
        filter_identified_purchases(with_purchase_month(purchases)), articles
    )
    favourites = (
        enriched.groupBy(*CUSTOMER_MONTH_KEY, "product_group_name")
        .count()
        .repartition("customer_id")
        .groupBy(*CUSTOMER_MONTH_KEY)
        .agg(most_frequent(col("product_group_name"), col("count")).alias("to_group"))
    )
    transitions = favourites.withColumns(
        {
            "from_group": get_adjacent_month_value("to_group", -1),
            "is_move": get_adjacent_month_value("part_date", -1).isNotNull(),
        }
    )
    counts = (
        transitions.filter("is_move")
        .groupBy("part_date", "from_group", "to_group")
        .agg(count("*").alias("customer_count"))
    )
    from_group_total = F.sum("customer_count").over(
        Window.partitionBy("part_date", "from_group")
    )
    return counts.withColumn("from_share", col("customer_count") / from_group_total)


def compute_rolling_spend(purchases: DataFrame, articles: DataFrame) -> DataFrame:
    """Compute current, previous-month, trailing 3-month and cumulative spend per customer-month.

    Distinct product groups in the 3-month window are counted without collecting them into a set:
    each group counts only in the last month of the window in which it was purchased.
    """
    month_lags = range(3)
    month = col("part_date")
    group_window = Window.partitionBy("customer_id", "product_group_name").orderBy(
        "part_date"
    )
    spend_by_group = group_spend(
        filter_identified_purchases(with_purchase_month(purchases)), articles
    ).withColumn(
        "bought_again_after", month_diff(lead(month).over(group_window), month)
    )

    def count_groups_not_repurchased(within_months: int) -> Column:
        is_repurchased = (col("bought_again_after") <= within_months).eqNullSafe(True)
        return count(when(~is_repurchased, col("product_group_name")))

    customer_months = spend_by_group.groupBy(*CUSTOMER_MONTH_KEY).agg(
        zero_if_null(F.sum("usd_amount")).alias("usd_amount"),
        *(
            count_groups_not_repurchased(lag).alias(f"groups_{lag}")
            for lag in month_lags
        ),
    )
    month_window = Window.partitionBy("customer_id").orderBy("month_no")

    def sum_over_months(name: str, start: int, end: int) -> Column:
        return F.sum(name).over(month_window.rangeBetween(start, end))

    group_counts = (
        coalesce(sum_over_months(f"groups_{lag}", -lag, -lag), lit(0))
        for lag in month_lags
    )
    return customer_months.withColumn(
        "month_no", year(month) * 12 + F.month(month)
    ).select(
        *CUSTOMER_MONTH_KEY,
        "usd_amount",
        zero_if_null(sum_over_months("usd_amount", -1, -1)).alias("previous_amount"),
        sum_over_months("usd_amount", -2, 0).alias("amount_3m"),
        sum_over_months("usd_amount", Window.unboundedPreceding, 0).alias(
            "amount_to_date"
        ),
        sum(group_counts, lit(0)).alias("product_groups_3m"),
    )


def compute_rfm_scores(
    purchases: DataFrame, as_of: date | str, max_score: int = 5
) -> DataFrame:
    """Score each buyer's recency, frequency and spend by the fraction of buyers who rank lower.

    At least ``k / max_score`` of buyers rank strictly lower if and only if a value exceeds that
    lower quantile. A few exact cut points per metric therefore replace three global rankings.
    """
    usd_purchases = with_usd_price(
        filter_identified_purchases(with_purchase_day(purchases, as_of))
    )
    buyers = checkpoint_dataframe(
        usd_purchases.groupBy("customer_id").agg(
            datediff(lit(as_date(as_of)), F.max("purchase_day")).alias("recency_days"),
            count_distinct("purchase_day").alias("shopping_days"),
            zero_if_null(F.sum("usd_price")).alias("usd_amount"),
        )
    )
    metrics = {
        "recency_score": -col("recency_days"),
        "frequency_score": col("shopping_days"),
        "spend_score": col("usd_amount"),
    }
    quantiles = {f"cut_{k}": Fraction(k, max_score) for k in range(1, max_score)}
    unpivoted = buyers.withColumns(metrics).unpivot([], list(metrics), "score", "merit")
    quantile_rows = compute_lower_quantiles(
        unpivoted, ["score"], "merit", quantiles
    ).collect()
    cut_points = {row.score: [row[name] for name in quantiles] for row in quantile_rows}
    return buyers.withColumns(
        {
            score: sum(
                ((metric > lit(cut)).cast("int") for cut in cut_points.get(score, [])),
                lit(1),
            )
            for score, metric in metrics.items()
        }
    )


def compute_repurchase_gaps(purchases: DataFrame, as_of: date | str) -> DataFrame:
    """Summarize gaps between each customer's purchase days and flag a longest-ever current gap."""
    day = col("purchase_day")
    customer_window = Window.partitionBy("customer_id")
    purchase_days = (
        filter_identified_purchases(with_purchase_day(purchases, as_of))
        .select("customer_id", day)
        .distinct()
    )
    gaps = purchase_days.withColumn(
        "gap", datediff(day, F.lag(day).over(customer_window.orderBy(day)))
    )
    gap_window = customer_window.orderBy("gap")
    unbounded_window = gap_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    midpoint_distance = F.abs(
        2 * row_number().over(gap_window) - count("*").over(unbounded_window) - 1
    )
    days_since_last_purchase = datediff(lit(as_date(as_of)), F.max(day))
    return (
        gaps.filter(col("gap").isNotNull())
        .withColumn("middle_gap", when(midpoint_distance <= 1, col("gap")))
        .groupBy("customer_id")
        .agg(
            count("*").alias("gap_count"),
            avg("gap").alias("mean_gap"),
            avg("middle_gap").alias("median_gap"),
            F.max("gap").alias("longest_gap"),
            F.max(day).alias("last_day"),
            (days_since_last_purchase > F.max("gap")).alias("overdue"),
        )
    )
