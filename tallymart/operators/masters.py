"""Lookups against the article and customer master tables, whose ids must be unique.

Both tables grow with the business, so neither is broadcast unconditionally. Product groups are
broadcast if ``choose_join_strategy`` finds that they fit in memory, and customers if they are under
the session's broadcast threshold. Otherwise Spark shuffles, and AQE splits skewed partitions. Where
possible, plans aggregate by customer before the customer lookup, which reduces a hot key to a
single row. Elsewhere they salt the ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit

from tallymart.functions.customers import age_band, is_active, is_reachable
from tallymart.operators.joins import choose_join_strategy, salted_join

# Maximum number of product groups to pivot into separate count columns.
_GROUP_COLUMNS = 32


def with_product_group(
    df: DataFrame, articles: DataFrame, strategy: str | None = None
) -> DataFrame:
    """Add ``product_group_name``, keeping rows for unknown articles with a null group.

    Shuffling by article would spread each customer's rows across partitions and defeat downstream
    partial aggregation. To avoid that where possible, ``choose_join_strategy`` measures the
    catalogue, unless a precomputed ``strategy`` is passed.
    """
    product_groups = articles.select("article_id", "product_group_name")
    return df.join(
        product_groups.hint(strategy or choose_join_strategy(product_groups)),
        "article_id",
        "left",
    )


def with_product_group_and_pivot_values(
    df: DataFrame, articles: DataFrame
) -> tuple[DataFrame, list[Column]]:
    """Return the result of ``with_product_group`` and the sorted group names to pivot on.

    The list is empty if there are too many groups. It is also empty if the join shuffles by
    article: partial aggregation is then ineffective, and pivot columns would only widen the rows.
    """
    strategy = choose_join_strategy(articles.select("article_id", "product_group_name"))
    enriched = with_product_group(df, articles, strategy)
    if strategy != "broadcast":
        return enriched, []
    # Cast to binary to match Spark's string ordering and preserve names that are not valid UTF-8.
    distinct_names = (
        articles.select(col("product_group_name").cast("binary")).dropna().distinct()
    )
    pivot_values = sorted(name for (name,) in distinct_names.take(_GROUP_COLUMNS + 1))
    if len(pivot_values) > _GROUP_COLUMNS:
        return enriched, []
    return enriched, [lit(name).cast("string") for name in pivot_values]


def get_customer_age_bands(customers: DataFrame) -> DataFrame:
    """Return each customer's age band as ``customer_group_by_age``."""
    return customers.select(
        "customer_id", age_band(col("age")).alias("customer_group_by_age")
    )


def with_age_band(df: DataFrame, customers: DataFrame) -> DataFrame:
    """Add the age band. Unknown customers get null; known ones get a band even without an age."""
    return df.join(get_customer_age_bands(customers), "customer_id", "left")


def with_master_data(
    purchases: DataFrame, articles: DataFrame, customers: DataFrame
) -> DataFrame:
    """Add ``known_article``, ``product_group_name`` and the age band to individual purchases.

    The input is not yet aggregated, so hot keys (best sellers, the walk-in account and null ids)
    are salted wherever the purchases have to be shuffled.
    """
    known_flag = lit(True).alias("known_article")
    catalogue = articles.select("article_id", "product_group_name", known_flag)
    if choose_join_strategy(catalogue) == "broadcast":
        with_articles = purchases.join(broadcast(catalogue), "article_id", "left")
    else:
        with_articles = salted_join(purchases, catalogue, ["article_id"], "left")
    enriched = salted_join(
        with_articles,
        get_customer_age_bands(customers),
        ["customer_id"],
        "left",
        like=purchases,
    )
    return enriched.fillna({"known_article": False})


def _get_customer_profiles(customers: DataFrame) -> DataFrame:
    status = col("club_member_status")
    return customers.select(
        "customer_id",
        age_band(col("age")).alias("customer_group_by_age"),
        is_active(status).alias("active"),
        is_reachable(status, col("fashion_news_frequency")).alias("reachable"),
    )


def with_customer_profile(df: DataFrame, customers: DataFrame) -> DataFrame:
    """Add the age band and the ``active`` and ``reachable`` flags (null for unknown customers)."""
    return df.join(_get_customer_profiles(customers), "customer_id", "left")


def filter_reachable_customers(df: DataFrame, customers: DataFrame) -> DataFrame:
    """Keep rows whose customer is eligible to receive offers."""
    return df.join(
        _get_customer_profiles(customers).filter("reachable"),
        "customer_id",
        "left_semi",
    )
