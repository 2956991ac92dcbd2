"""Recommend unpurchased articles to reachable customers by popularity and product group affinity.

An article's score is its distinct buyer count times the customer's affinity for its product group
relative to all buyers. The ranking within a group is therefore the same for every customer, so
candidates come from the top of a few shared best-seller lists. This gives the exact top N over the
whole catalogue, in time linear in the history size, without scoring every customer-article pair.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    floor,
    lit,
    sequence,
    when,
)

from tallymart.months import month_end
from tallymart.operators.customer_months import filter_identified_purchases
from tallymart.operators.joins import salted_join
from tallymart.operators.masters import filter_reachable_customers
from tallymart.operators.purchases import with_purchase_month
from tallymart.operators.ranking import get_top_n_per_group, with_running_totals
from tallymart.sources.scratch import checkpoint_dataframe, staged
from tallymart.sources.tables import RetailData

# Pseudo-count that smooths each customer's group affinity towards the population average.
_PRIOR_PURCHASES = 10

# Number of articles per page when joining best-seller lists.
_PAGE_SIZE = 16

# Key of the global list, which ranks every article. It cannot collide with a per-group list key.
_ALL_ARTICLES = "*"


def _group_list_key(group: Column) -> Column:
    return coalesce(concat(lit("group "), group), lit("no group"))


def _best_seller_lists(history: DataFrame) -> DataFrame:
    """Rank each article within its group and globally, and add its group's share of purchases."""
    articles = history.groupBy("article_id", "group").agg(count("*").alias("buyers"))
    list_entries = articles.withColumn(
        "list", explode(array("group", lit(_ALL_ARTICLES)))
    )
    ranked = with_running_totals(
        list_entries, ["list"], [desc("buyers"), asc("article_id")]
    )
    totals = history.groupBy("group").count()
    shares = totals.select(
        "group",
        (col("count") / totals.select(F.sum("count")).scalar()).alias("group_share"),
    )
    page = floor((col("position") - 1) / _PAGE_SIZE).alias("page")
    return ranked.join(shares, "group").select(
        "list", page, "position", "article_id", "group", "buyers", "group_share"
    )


def _candidate_pages(history: DataFrame, top_n: int) -> DataFrame:
    """Return the pages needed per customer and list to cover ``top_n`` unpurchased articles."""
    lists = history.select(
        "customer_id", explode(array("group", lit(_ALL_ARTICLES))).alias("list")
    )
    purchase_counts = lists.groupBy("customer_id", "list").agg(
        count("*").alias("owned")
    )
    depth = col("owned") + top_n
    pages = sequence(lit(0).cast("bigint"), floor((depth - 1) / _PAGE_SIZE))
    return purchase_counts.withColumns(
        {
            "all_owned": F.max("owned").over(Window.partitionBy("customer_id")),
            "depth": depth,
        }
    ).withColumn("page", explode(pages))


def recommend_articles(
    data: RetailData, part_date: date | str, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` articles that each reachable customer had not bought by ``part_date``.

    Scoring uses only purchases of catalogue articles through that month. ``bought_later`` flags
    recommendations that the customer subsequently purchased, for model evaluation.
    """
    key_cols = ["customer_id", "article_id"]
    is_history = col("part_date") <= month_end(part_date)
    catalogue = data.articles.select(
        "article_id", _group_list_key(col("product_group_name")).alias("group")
    )
    interactions = checkpoint_dataframe(
        with_purchase_month(filter_identified_purchases(data.purchases))
        .groupBy(key_cols)
        .agg(
            bool_or(is_history).alias("in_history"),
            bool_or(~is_history).alias("bought_later"),
        )
        .join(catalogue, "article_id")
    )
    history = interactions.filter("in_history")
    pages = staged(
        _candidate_pages(filter_reachable_customers(history, data.customers), top_n)
    )
    # Few pages are needed, and nearly every customer needs the first ones, which skews the join.
    page_keys = pages.select("list", "page").distinct()
    lists = staged(
        _best_seller_lists(history).join(page_keys, ["list", "page"], "left_semi")
    )
    page_articles = salted_join(pages, lists, ["list", "page"])

    # Group affinity is unknown on the global list and defaults to zero. If the customer has an
    # affinity and the article could make the top N, it is also retrieved from the group's list.
    group_purchases = when(col("list") == col("group"), col("owned")).otherwise(0)
    affinity = group_purchases / col("group_share")
    score = (
        col("buyers")
        * (affinity + _PRIOR_PURCHASES)
        / (col("all_owned") + _PRIOR_PURCHASES)
    )
    candidates = (
        page_articles.filter(col("position") <= col("depth"))
        .groupBy(key_cols)
        .agg(F.max(score).alias("score"))
        .join(interactions, key_cols, "left")
        .fillna(False, ["in_history", "bought_later"])
        .filter(~col("in_history"))
    )
    order_by = [desc("score"), asc("article_id")]
    ranked = get_top_n_per_group(
        candidates, ["customer_id"], order_by, top_n, "pick_rank"
    )
    return ranked.select(
        "customer_id", "pick_rank", "article_id", "score", "bought_later"
    )
