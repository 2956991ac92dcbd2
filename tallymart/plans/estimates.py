"""Approximate aggregates using mergeable, bounded-size sketches, for tables too large to count exactly."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    last_day,
    lit,
    month,
    percentile_approx,
    spark_partition_id,
    when,
    xxhash64,
    year,
)

from tallymart.operators.customer_months import (
    monthly_spend,
    filter_identified_purchases,
)
from tallymart.operators.masters import with_age_band, with_product_group
from tallymart.operators.purchases import with_purchase_month
from tallymart.operators.terms import terms, explode_word_pairs

# 2 ** 14 HyperLogLog registers take 16 KB and have a standard error of 0.8%.
_HLL_PRECISION_BITS = 14

# The count error of a frequent-items sketch is at most this factor * total items / capacity.
_FREQUENT_ITEMS_ERROR = 3.5


def _build_hll_sketch(*cols: Column) -> Column:
    """Build a HyperLogLog sketch over ``cols``, skipping rows where the last column is null.

    Values are hashed first because the sketch would otherwise ignore empty strings.
    """
    return hll_sketch_agg(
        when(cols[-1].isNotNull(), xxhash64(*cols)), _HLL_PRECISION_BITS
    )


def _estimate_distinct_over_window(sketch_col: str, window: WindowSpec) -> Column:
    return hll_sketch_estimate(hll_union_agg(sketch_col).over(window))


def buyer_sketches(purchases: DataFrame, articles: DataFrame) -> DataFrame:
    """Count purchases with a customer id and build a buyer sketch per month and product group."""
    identified_purchases = with_product_group(
        filter_identified_purchases(with_purchase_month(purchases)), articles
    )
    return identified_purchases.groupBy("part_date", "product_group_name").agg(
        count("*").alias("purchase_rows"),
        _build_hll_sketch(col("customer_id")).alias("buyer_sketch"),
    )


def estimate_rolling_buyers(sketches: DataFrame) -> DataFrame:
    """Estimate monthly, rolling three-month and cumulative distinct buyers per product group."""
    month_index = year("part_date") * 12 + month("part_date")
    group_window = Window.partitionBy("product_group_name").orderBy(month_index)
    return sketches.select(
        "part_date",
        "product_group_name",
        "purchase_rows",
        hll_sketch_estimate("buyer_sketch").alias("buyers"),
        _estimate_distinct_over_window(
            "buyer_sketch", group_window.rangeBetween(-2, 0)
        ).alias("buyers_3m"),
        _estimate_distinct_over_window("buyer_sketch", group_window).alias(
            "buyers_to_date"
        ),
    )


def estimate_spend_quantiles(
    purchases: DataFrame, customers: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of customer USD spend per month and age band.

    Each estimate is an observed amount with a relative rank error of at most about ``1 / accuracy``.
    """
    keys = ["part_date", "customer_group_by_age"]
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    amounts = monthly_spend(with_purchase_month(purchases)).dropna(subset="usd_amount")
    estimates = percentile_approx(
        col("usd_amount").cast("double"), list(quantiles.values()), accuracy
    )
    by_age_band = with_age_band(amounts, customers).groupBy(keys)
    return by_age_band.agg(
        count("*").alias("buyers"), estimates.alias("estimates")
    ).select(
        *keys,
        "buyers",
        *(col("estimates")[i].alias(name) for i, name in enumerate(quantiles)),
    )


def estimate_frequent_bigrams(
    lines: DataFrame, min_share: float = 0.0005, error: float = 0.0001
) -> DataFrame:
    """Find bigrams with a relative frequency of at least ``min_share``, without a full count table.

    Bigrams rarer than ``min_share - error`` are never reported, and each count is accurate to
    within ``error`` times the exact ``total_bigrams``. Each task builds a partial sketch, and only
    the sketches are shuffled. They are merged in two stages, so no single task receives them all.
    """
    if not 0 < error < min_share:
        raise ValueError("The error must be positive and below the minimum share")
    capacity = math.ceil(_FREQUENT_ITEMS_ERROR / (error / 2))
    max_results = math.ceil(1 / (min_share - error))
    num_buckets = math.isqrt(lines.sparkSession.sparkContext.defaultParallelism) * 4

    bigrams = terms(lines.select("value"), length=2).withColumn(
        "lane", spark_partition_id() % num_buckets
    )
    bucket_sketches = bigrams.groupBy("lane").agg(
        expr(f"approx_top_k_accumulate(word, {capacity})").alias("sketch"),
        count("*").alias("bigrams"),
    )
    # Group by a constant so that empty input yields no rows rather than an empty sketch.
    merged = bucket_sketches.groupBy(lit(True)).agg(
        expr(f"approx_top_k_combine(sketch, {capacity})").alias("sketch"),
        F.sum("bigrams").alias("total_bigrams"),
    )
    top_bigrams = inline(expr(f"approx_top_k_estimate(sketch, {max_results})"))
    estimates = merged.select(
        top_bigrams.alias("word", "estimated_count"), "total_bigrams"
    )
    return estimates.filter(
        col("estimated_count") >= col("total_bigrams") * (min_share - error / 2)
    )


def estimate_vocabulary_growth(lines: DataFrame) -> DataFrame:
    """Compute cumulative word totals and estimated distinct words and bigrams per load month.

    Months whose lines contain no words are included.
    """
    load_month = last_day("load_date").alias("load_month")
    by_month = explode_word_pairs(lines).groupBy(load_month)
    monthly_sketches = by_month.agg(
        count("word").alias("words"),
        _build_hll_sketch(col("word")).alias("word_sketch"),
        _build_hll_sketch(col("word"), col("next_word")).alias("bigram_sketch"),
    )
    # An unpartitioned window is safe here because there is only one row per calendar month.
    cumulative_window = Window.orderBy("load_month")
    return monthly_sketches.select(
        "load_month",
        F.sum("words").over(cumulative_window).alias("word_total"),
        _estimate_distinct_over_window("word_sketch", cumulative_window).alias(
            "distinct_words"
        ),
        _estimate_distinct_over_window("bigram_sketch", cumulative_window).alias(
            "distinct_bigrams"
        ),
    )
