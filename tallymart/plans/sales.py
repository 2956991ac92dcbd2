"""Customer spend and article sales analytics. Amounts are in USD and include refunds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    floor,
    grouping,
    grouping_id,
    lag,
    row_number,
    struct,
    when,
)

from tallymart.functions.dates import shift_month
from tallymart.functions.money import parse_price
from tallymart.operators.conversion import with_usd_price
from tallymart.operators.customer_months import group_spend, monthly_spend
from tallymart.operators.joins import null_safe_join
from tallymart.operators.masters import with_age_band, with_product_group
from tallymart.operators.purchases import with_purchase_month
from tallymart.operators.ranking import get_top_n_per_group, with_running_totals
from tallymart.operators.rows import filter_without_pushdown
from tallymart.sources.tables import RetailData


def get_top_customers_by_age_band(
    purchases: DataFrame, customers: DataFrame, limit: int = 100
) -> DataFrame:
    """Return the top spenders per month and age band, with their share of its positive spend."""
    keys = ["part_date", "customer_group_by_age"]
    amount = col("usd_amount")
    spenders = with_age_band(
        monthly_spend(with_purchase_month(purchases)).filter(amount > 0), customers
    )
    band_totals = spenders.groupBy(keys).agg(F.sum(amount).alias("band_amount"))
    top_spenders = get_top_n_per_group(
        spenders, keys, [amount.desc(), asc("customer_id")], limit, "spend_rank"
    )
    share = amount.cast("double") / col("band_amount").cast("double")
    return null_safe_join(top_spenders, band_totals, keys).select(
        *keys, "spend_rank", "customer_id", "usd_amount", share.alias("band_share")
    )


def build_spend_cube(data: RetailData) -> DataFrame:
    """Build a cube of units, exact distinct buyers and spend by month, age band and product group.

    ``totalled`` is the grouping ID, a bitmask of the rolled-up dimensions: 4 for the month, 2 for
    the age band and 1 for the product group.

    A distinct count inside a cube would shuffle every customer eight times. Instead, each
    customer's first row is flagged overall, per month and per product group. The flag counts are
    additive, so the cube runs over a pre-aggregated table with one row per cell.
    """
    month = "part_date"
    band = "customer_group_by_age"
    group = "product_group_name"
    has_customer_id = col("customer_id").isNotNull()

    def is_first_customer_row(*partition_cols: str) -> Column:
        window = Window.partitionBy("customer_id", *partition_cols).orderBy(
            month, group
        )
        return has_customer_id & (row_number().over(window) == 1)

    buyer_flags = {
        "cell_buyers": has_customer_id,
        "month_buyers": is_first_customer_row(month),
        "all_buyers": is_first_customer_row(),
        "group_buyers": is_first_customer_row(group),
    }
    flagged_spend = group_spend(
        with_purchase_month(data.purchases), data.articles
    ).withColumns(buyer_flags)
    cells = (
        with_age_band(flagged_spend, data.customers)
        .groupBy(month, band, group)
        .agg(
            F.sum("purchase_rows").alias("purchase_rows"),
            F.sum("usd_amount").alias("usd_amount"),
            *(count_if(name).alias(name) for name in buyer_flags),
        )
    )
    is_month_rolled_up = grouping(month) == 1
    is_group_rolled_up = grouping(group) == 1
    buyer_count = (
        when(is_month_rolled_up & is_group_rolled_up, F.sum("all_buyers"))
        .when(is_month_rolled_up, F.sum("group_buyers"))
        .when(is_group_rolled_up, F.sum("month_buyers"))
        .otherwise(F.sum("cell_buyers"))
    )
    cube = cells.cube(month, band, group).agg(
        grouping_id().cast("int").alias("totalled"),
        F.sum("purchase_rows").alias("purchase_rows"),
        buyer_count.alias("buyers"),
        F.sum("usd_amount").alias("usd_amount"),
    )
    return cube.select(
        "totalled", month, band, group, "purchase_rows", "buyers", "usd_amount"
    )


def get_top_articles_by_group(
    purchases: DataFrame, articles: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the best sellers per month and product group, with their uncapped prior-month rank."""
    keys = ["part_date", "product_group_name"]
    priced = with_usd_price(with_purchase_month(purchases.dropna(subset="article_id")))
    sales = priced.groupBy("article_id", "part_date").agg(
        count("*").alias("pieces"),
        count_distinct("customer_id").alias("buyers"),
        F.sum("usd_price").alias("usd_amount"),
    )
    order_by = [desc("pieces"), asc("article_id")]
    ranked = with_running_totals(with_product_group(sales, articles), keys, order_by)
    rank = col("position").cast("int")
    article_window = Window.partitionBy("article_id").orderBy("part_date")
    sold_previous_month = lag("part_date").over(article_window) == shift_month(
        col("part_date"), -1
    )
    return ranked.select(
        *keys,
        rank.alias("sales_rank"),
        "article_id",
        "pieces",
        "buyers",
        "usd_amount",
        when(sold_previous_month, lag(rank).over(article_window)).alias(
            "previous_rank"
        ),
    ).filter(col("sales_rank") <= limit)


def assign_article_abc_classes(
    purchases: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank all articles with positive revenue and assign each an ABC class.

    The class depends on the cumulative revenue share of the higher-ranked articles.
    """
    amount = col("usd_amount")
    priced = with_usd_price(purchases.dropna(subset="article_id"))
    revenue = priced.groupBy("article_id").agg(F.sum("usd_price").alias("usd_amount"))
    order_by = [amount.desc(), asc("article_id")]
    ranked = with_running_totals(
        revenue.filter(amount > 0), [], order_by, ["usd_amount"]
    )

    running_total = col("running_usd_amount")
    grand_total = col("total_usd_amount")

    def is_preceding_share_below(percent: int) -> Column:
        # Handle integer and fractional parts separately to avoid rounding or overflow in products.
        integer_parts, fractional_parts = zip(
            *((floor(x), x % 1) for x in (running_total, amount, grand_total))
        )
        integer_diff, fractional_diff = (
            100 * (running - current) - percent * total
            for running, current, total in (integer_parts, fractional_parts)
        )
        return integer_diff + floor(fractional_diff) < 0

    abc_class = (
        when(is_preceding_share_below(a_percent), "A")
        .when(is_preceding_share_below(b_percent), "B")
        .otherwise("C")
    )
    return ranked.select(
        "article_id",
        "usd_amount",
        col("position").alias("revenue_rank"),
        (running_total.cast("double") / grand_total.cast("double")).alias(
            "cumulative_share"
        ),
        abc_class.alias("abc_class"),
    )


def build_article_price_history(purchases: DataFrame) -> DataFrame:
    """Return the periods with an unchanged ``usual_price`` for each article and currency.

    A month's ``usual_price`` is the mode of its positive prices, with ties going to the highest.
    Months without sales do not end a period.
    """
    keys = ["article_id", "currency"]
    parsed_purchases = with_purchase_month(purchases.dropna(subset=keys)).withColumn(
        "price", parse_price(col("price"))
    )
    monthly_prices = (
        filter_without_pushdown(parsed_purchases, col("price") > 0)
        .groupBy(*keys, "part_date", "price")
        .count()
        .groupBy(*keys, "part_date")
        .agg(
            F.max(struct("count", "price"))["price"].alias("usual_price"),
            F.sum("count").alias("purchase_rows"),
        )
    )
    price_window = Window.partitionBy(keys).orderBy("part_date")
    price_changed = ~col("usual_price").eqNullSafe(col("price_before"))
    period_start = F.max(when(price_changed, col("part_date"))).over(price_window)
    return (
        monthly_prices.withColumn("price_before", lag("usual_price").over(price_window))
        .withColumn("from_part_date", period_start)
        .groupBy(*keys, "from_part_date")
        .agg(
            F.max("part_date").alias("to_part_date"),
            F.max("usual_price").alias("usual_price"),
            F.max(when(price_changed, col("price_before"))).alias("previous_price"),
            F.sum("purchase_rows").alias("purchase_rows"),
        )
    )
