"""Approximate queries based on sketches. The tests compare them with exact counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallymart.jobs import publish
from tallymart.plans import estimates
from tallymart.sources.scratch import session_folder
from tallymart.sources.tables import read_retail_tables, read_table


def approx_rolling_buyers(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate monthly, three-month and all-time distinct buyers per group from stored sketches."""
    data = read_retail_tables(spark, tables)
    folder = session_folder(spark, "buyer-sketches")
    sketches = publish.publish_buyer_sketches(data.purchases, data.articles, folder)
    return estimates.estimate_rolling_buyers(sketches)


def approx_spend_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate quantiles of monthly spend per customer in each age band."""
    data = read_retail_tables(spark, tables)
    return estimates.estimate_spend_quantiles(data.purchases, data.customers)


def approx_frequent_bigrams(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the most frequent bigrams when the full bigram table is too large to store."""
    return estimates.estimate_frequent_bigrams(read_table(spark, tables, "text_lines"))


def approx_vocabulary_growth(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the growth in distinct word and bigram counts as text is loaded."""
    return estimates.estimate_vocabulary_growth(read_table(spark, tables, "text_lines"))
