"""Compare pair counts and graph metrics with brute-force reference results."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Collection, Sequence
from itertools import combinations, permutations

import numpy as np
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor, lit

from tallymart.operators.baskets import frequent_pairs, neighbour_counts
from tallymart.operators.graph import (
    _CooccurrenceMatrix,
    _check_convergence,
    basket_page_rank,
    connected_components,
)
from tallymart.plans.baskets import _collect_basket_groups
from tallymart.queries import baskets
from tallymart.queries.shared_sql import FACT_CTES
from tallymart.sources.scratch import cached
from tallymart.sources.tables import read_retail_tables
from tests.support.compare import assert_same_rows, fetch_sql_rows
from tests.support.frames import make_df, settings


def make_basket_items_df(
    spark: SparkSession, basket_items: Sequence[Collection[str]]
) -> DataFrame:
    rows = [
        (f"b{i}", article) for i, items in enumerate(basket_items) for article in items
    ]
    return make_df(spark, rows, basket="string", article_id="string")


def generate_random_baskets() -> list[list[str]]:
    rng = random.Random(7)
    catalogue = [f"a{i:02}" for i in range(40)]
    sizes = [40, 30, 30, 12, 9, 6, 6, *rng.choices([1, 2, 3, 4], k=50)]
    return [
        *(rng.sample(catalogue, size) for size in sizes),
        ["alone"],
        ["x", "y"],
        ["x", "z"],
    ]


def compute_reference_pagerank(
    basket_items: Sequence[Collection[str]],
) -> list[tuple[str, int, float]]:
    """Return each article's neighbour count and PageRank using a dense transition matrix."""
    pair_counts = Counter(
        pair for items in basket_items for pair in permutations(items, 2)
    )
    articles = sorted({src for src, _ in pair_counts})
    weights = np.array(
        [[pair_counts[src, dst] for dst in articles] for src in articles], dtype=float
    )
    coefficients = np.eye(len(articles)) - 0.85 * weights / weights.sum(axis=0)
    scores = np.linalg.solve(coefficients, np.full(len(articles), 0.15 / len(articles)))
    return list(zip(articles, (weights > 0).sum(axis=1).tolist(), scores.tolist()))


@pytest.mark.parametrize(
    ("min_baskets", "block_size"), [(3, 1000), (3, 5), (2, 1), (1, 8)]
)
def test_frequent_pairs(spark, min_baskets, block_size):
    basket_items = generate_random_baskets()
    item_counts = Counter(article for items in basket_items for article in items)
    pair_counts = Counter(
        pair for items in basket_items for pair in combinations(sorted(items), 2)
    )
    expected = [
        (a, b, n, item_counts[a], item_counts[b])
        for (a, b), n in pair_counts.items()
        if n >= min_baskets
    ]
    assert_same_rows(
        frequent_pairs(
            make_basket_items_df(spark, basket_items), min_baskets, block_size
        ),
        expected,
    )


@pytest.mark.parametrize("block_size", [1000, 5])
def test_neighbour_counts(spark, block_size):
    basket_items = generate_random_baskets()[1:]
    expected = [row[:2] for row in compute_reference_pagerank(basket_items)]
    assert_same_rows(
        neighbour_counts(make_basket_items_df(spark, basket_items), block_size),
        expected,
    )


def test_large_basket_is_not_exploded_into_pairs(spark):
    # Enumerating this basket's 20 billion pairs would hang the test.
    large_basket_df = spark.range(200_000).select(
        lit("giant"), col("id").cast("string")
    )
    items_df = make_basket_items_df(
        spark, [["1", "2", "3"], ["1", "2", "outsider"]]
    ).union(large_basket_df)
    assert_same_rows(frequent_pairs(items_df, 3), [("1", "2", 3, 3, 3)])
    histogram_df = neighbour_counts(items_df).groupBy("neighbours").count()
    assert_same_rows(histogram_df, [(199_999, 199_998), (200_000, 2), (2, 1)])


@pytest.mark.parametrize("ties_per_salt", [100_000, 3])
def test_pagerank_with_large_baskets_and_disconnected_bipartite_components(
    spark, monkeypatch, ties_per_salt
):
    monkeypatch.setattr("tallymart.operators.graph._TIES_PER_SALT", ties_per_salt)
    basket_items = generate_random_baskets()[3:]
    expected = [
        (article, score)
        for article, _, score in compute_reference_pagerank(basket_items)
    ]
    assert_same_rows(
        basket_page_rank(make_basket_items_df(spark, basket_items), small_basket=5),
        expected,
    )


def test_matrix_vector_product_does_not_shuffle_small_basket_edges(spark):
    matrix = _CooccurrenceMatrix(
        make_basket_items_df(spark, [["1", "2"], ["2", "3"]]), small_basket=5
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}), cached(
        matrix.pairs
    ):
        product_df = matrix.times(matrix.degrees.withColumn("value", lit(1.0)), "value")
        assert_same_rows(
            product_df.select("article_id", "received"), [("1", 1), ("2", 2), ("3", 1)]
        )
        plan = product_df.select("*")._jdf.queryExecution().executedPlan().toString()
    join_plan = plan[plan.index("ShuffledHashJoin") : plan.index("InMemoryTableScan")]
    assert "Exchange" not in join_plan


def test_matrix_packs_edges_into_bounded_number_of_rows(spark):
    id_col = col("id")
    items_df = spark.range(10_000).select(floor(id_col / 10), id_col.cast("string"))
    matrix = _CooccurrenceMatrix(items_df.toDF("basket", "article_id"), small_basket=10)
    with cached(matrix.pairs):
        assert matrix.pairs.count() <= 4 * spark.sparkContext.defaultParallelism
        product_df = matrix.times(matrix.degrees.withColumn("value", lit(1.0)), "value")
        assert_same_rows(product_df.groupBy("received").count(), [(9, 10_000)])


@pytest.mark.parametrize("errors", [[1.0, float("nan")], [1.0, 0.5, *[0.7] * 50]])
def test_convergence_check_raises_on_nan_or_stalled_error(errors):
    _check_convergence(errors[:-1])
    with pytest.raises(ArithmeticError, match="stuck"):
        _check_convergence(errors)


def test_article_rank_on_edge_case_rows(spark, odd_tables):
    baskets_sql = f"""WITH {FACT_CTES}
        SELECT list(DISTINCT article_id) FROM facts JOIN people USING (customer_id)
        WHERE club_member_status IS NOT NULL AND purchase_day IS NOT NULL AND article_id IS NOT NULL
        GROUP BY customer_id, purchase_day"""
    expected = compute_reference_pagerank(
        [items for (items,) in fetch_sql_rows(odd_tables, baskets_sql)]
    )
    assert_same_rows(baskets.article_rank(spark, odd_tables), expected)


def test_article_rank_without_baskets(spark, empty_tables):
    assert baskets.article_rank(spark, empty_tables).collect() == []


def test_connected_components_of_long_chain_star_and_pair(spark):
    chain = [(node, node + 1) for node in range(3000)]
    star = [(9000, leaf) for leaf in range(5000, 5500)]
    edges_df = make_df(
        spark, [*chain, *star, (7001, 7000), (7000, 7001)], one="int", other="int"
    )
    expected = [
        *((node, 0, 3001) for node in range(3001)),
        *((node, 5000, 501) for node in [*range(5000, 5500), 9000]),
        (7000, 7000, 2),
        (7001, 7000, 2),
    ]
    assert_same_rows(connected_components(edges_df), expected)


def test_basket_partition_count_scales_with_purchase_count(
    spark, monkeypatch, odd_tables
):
    data = read_retail_tables(spark, odd_tables)
    expected = Counter(
        frozenset(row["items"]) for row in _collect_basket_groups(data).collect()
    )
    num_tasks = 3 * spark.sparkContext.defaultParallelism
    purchases_per_task = data.purchases.count() // num_tasks
    monkeypatch.setattr(
        "tallymart.plans.baskets._PURCHASES_PER_TASK", purchases_per_task
    )
    groups_df = _collect_basket_groups(data)
    assert groups_df.rdd.getNumPartitions() >= num_tasks
    assert Counter(frozenset(row["items"]) for row in groups_df.collect()) == expected
