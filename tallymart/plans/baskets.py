"""Market basket analysis. A basket is the set of articles one club member bought on one day."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    lit,
    size,
    sort_array,
)

from tallymart.operators.baskets import (
    club_baskets,
    club_purchases,
    frequent_pairs,
    neighbour_counts,
)
from tallymart.operators.graph import (
    basket_page_rank,
    basket_ties,
    connected_components,
)
from tallymart.operators.masters import with_product_group
from tallymart.sources.scratch import checkpoint_dataframe, staged
from tallymart.sources.tables import RetailData

# Target number of purchases per task when aggregating baskets.
_PURCHASES_PER_TASK = 500_000


def find_article_pairs(
    purchases: DataFrame, customers: DataFrame, min_baskets: int = 3
) -> DataFrame:
    """Return article pairs that co-occur in at least ``min_baskets`` baskets, with their lift."""
    basket_items = club_baskets(purchases, customers)
    num_baskets = basket_items.select("basket").distinct().count()
    marginal_product = col("baskets_a").cast("double") * col("baskets_b")
    lift = col("pair_baskets") * float(num_baskets) / marginal_product
    return frequent_pairs(basket_items, min_baskets).withColumn("lift", lift)


def _collect_basket_groups(data: RetailData) -> DataFrame:
    """Collect the distinct product groups of each basket into ``items``.

    The aggregation sorts each partition in memory, so the partition count scales with the input.
    """
    purchases = with_product_group(
        club_purchases(data.purchases, data.customers), data.articles
    )
    num_partitions = math.ceil(data.purchases.count() / _PURCHASES_PER_TASK)
    num_partitions = max(num_partitions, data.spark.sparkContext.defaultParallelism)
    # Deduplicate first, so that a basket sends at most one row per article to its task.
    return (
        purchases.dropna(subset="product_group_name")
        .repartition(num_partitions, "basket", "article_id")
        .distinct()
        .repartition(num_partitions, "basket")
        .groupBy("basket")
        .agg(collect_set("product_group_name").alias("items"))
        .select("items")
    )


def find_frequent_group_sets(
    data: RetailData, min_baskets: int = 3, min_support: Fraction = Fraction(2, 1000)
) -> DataFrame:
    """Find product group itemsets of any size that meet ``min_baskets`` and ``min_support``.

    FP-growth avoids enumerating the subsets of each basket. Baskets in which no article has a
    product group are excluded.
    """
    baskets = checkpoint_dataframe(_collect_basket_groups(data))
    num_baskets = max(baskets.count(), 1)
    min_count = max(min_baskets, math.ceil(min_support * num_baskets))
    # Subtract 0.5 so that floating-point error cannot shift the threshold.
    model = FPGrowth(minSupport=min((min_count - 0.5) / num_baskets, 1.0)).fit(baskets)
    return model.freqItemsets.filter(col("freq") >= min_count).select(
        sort_array("items").alias("product_groups"),
        size("items").alias("set_size"),
        col("freq").alias("basket_count"),
        (col("freq") / num_baskets).alias("support"),
    )


def find_article_families(
    purchases: DataFrame,
    customers: DataFrame,
    min_baskets: int = 3,
    min_confidence: Fraction = Fraction(3, 100),
) -> DataFrame:
    """Assign each basket article to a family: its connected component in the co-purchase graph.

    Two articles share an edge if they co-occur in at least ``min_baskets`` baskets and in at least
    ``min_confidence`` of each article's baskets. The family id is the lowest article id in the
    component. An isolated article forms a family of size 1.
    """
    basket_items = club_baskets(purchases, customers)
    max_basket_count = greatest("baskets_a", "baskets_b")
    meets_confidence = (
        col("pair_baskets") * min_confidence.denominator
        >= max_basket_count * min_confidence.numerator
    )
    pairs = frequent_pairs(basket_items, min_baskets)
    edges = staged(pairs.filter(meets_confidence).select("article_a", "article_b"))

    families = connected_components(edges).toDF(
        "article_id", "family_id", "family_size"
    )
    endpoints = edges.select(
        explode(array("article_a", "article_b")).alias("article_id")
    )
    connected_articles = families.join(
        endpoints.groupBy("article_id").count(), "article_id"
    )
    articles = basket_items.select("article_id").distinct()
    return articles.join(connected_articles, "article_id", "left").select(
        "article_id",
        coalesce("family_id", "article_id").alias("family_id"),
        coalesce("family_size", lit(1)).alias("family_size"),
        coalesce("count", lit(0)).alias("link_count"),
    )


def compute_article_pagerank(
    purchases: DataFrame, customers: DataFrame, damping: float = 0.85
) -> DataFrame:
    """Compute the neighbour count and weighted PageRank of each co-purchased article."""
    with basket_ties(club_baskets(purchases, customers)) as graph:
        degrees = staged(graph.named(neighbour_counts(graph.members, met=graph.met())))
        return degrees.join(basket_page_rank(graph, damping), "article_id")
