"""Market basket analysis of club members' purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallymart.plans import baskets
from tallymart.queries.shared_sql import FACT_CTES
from tallymart.sources.tables import read_retail_tables

# members: one row per basket and article. pairs: all article pairs that co-occur in a basket.
_BASKET_CTES = f"""{FACT_CTES},
members AS (
    SELECT DISTINCT customer_id, purchase_day, article_id, product_group_name
    FROM facts JOIN people USING (customer_id)
    WHERE club_member_status IS NOT NULL AND purchase_day IS NOT NULL AND article_id IS NOT NULL),
counted AS (SELECT *, count(*) OVER (PARTITION BY article_id) AS baskets FROM members),
pairs AS (
    SELECT a.article_id AS article_a, b.article_id AS article_b, count(*) AS pair_baskets,
        a.baskets AS baskets_a, b.baskets AS baskets_b
    FROM counted a JOIN counted b USING (customer_id, purchase_day)
    WHERE a.article_id <> b.article_id GROUP BY ALL)"""

ARTICLE_PAIRS_SQL = f"""
WITH {_BASKET_CTES}
SELECT *, pair_baskets * (SELECT count(DISTINCT (customer_id, purchase_day)) FROM members)
    / (baskets_a * baskets_b) AS lift
FROM pairs WHERE article_a < article_b AND pair_baskets >= 3"""


def article_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Find co-purchased article pairs, with support and lift, for designing offers."""
    data = read_retail_tables(spark, tables)
    return baskets.find_article_pairs(data.purchases, data.customers)


GROUP_SETS_SQL = f"""
WITH RECURSIVE {_BASKET_CTES},
held AS (
    SELECT DISTINCT customer_id, purchase_day, product_group_name FROM members
    WHERE product_group_name IS NOT NULL),
subsets AS (
    SELECT customer_id, purchase_day, [product_group_name] AS product_groups FROM held
    UNION ALL
    SELECT customer_id, purchase_day, list_append(product_groups, product_group_name)
    FROM subsets JOIN held USING (customer_id, purchase_day)
    WHERE product_group_name > product_groups[-1]),
total AS (SELECT count(DISTINCT (customer_id, purchase_day)) FROM held)
SELECT product_groups, len(product_groups)::INT AS set_size, count(*) AS basket_count,
    count(*) / (FROM total) AS support
FROM subsets GROUP BY product_groups HAVING count(*) >= 3 AND count(*) * 500 >= (FROM total)"""


def frequent_group_sets(spark: SparkSession, tables: str) -> DataFrame:
    """Find all frequent itemsets of product groups bought by a customer on the same day."""
    return baskets.find_frequent_group_sets(read_retail_tables(spark, tables))


ARTICLE_FAMILIES_SQL = f"""
WITH RECURSIVE {_BASKET_CTES},
links AS (
    SELECT * FROM pairs
    WHERE pair_baskets >= 3
        AND pair_baskets >= 0.03 * baskets_a AND pair_baskets >= 0.03 * baskets_b),
reached AS (
    SELECT DISTINCT article_id, article_id AS relative FROM members
    UNION
    SELECT article_id, article_b FROM reached JOIN links ON article_a = relative)
SELECT article_id, min(relative) AS family_id, count(*) AS family_size,
    (SELECT count(*) FROM links WHERE article_a = article_id) AS link_count
FROM reached GROUP BY article_id"""


def article_families(spark: SparkSession, tables: str) -> DataFrame:
    """Group articles into families: the connected components of strong co-purchase links."""
    data = read_retail_tables(spark, tables)
    return baskets.find_article_families(data.purchases, data.customers)


def article_rank(spark: SparkSession, tables: str) -> DataFrame:
    """Rank articles by PageRank in the co-purchase graph to identify anchor products."""
    data = read_retail_tables(spark, tables)
    return baskets.compute_article_pagerank(data.purchases, data.customers)
