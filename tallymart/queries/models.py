"""Segmentation, forecasting and recommendation models. Tests evaluate them on held-out data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallymart.models import classifiers, forecasts, recommendations, segments, topics
from tallymart.months import month_end
from tallymart.queries.standards import REPORT_MONTH, YEAR_END
from tallymart.sources.filesystem import join_path
from tallymart.sources.scratch import session_folder
from tallymart.sources.tables import read_retail_tables, read_table

# Forecast as of the end of November so that December can be used for evaluation.
FORECAST_MONTH = month_end(YEAR_END, -1)


def customer_segments(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster customers into segments by the mix of product groups they buy."""
    data = read_retail_tables(spark, tables)
    profiles_dir = join_path(session_folder(spark, "segments"), "mean_profiles")
    return segments.fit_segments(data.purchases, data.articles, profiles_dir)


def return_propensity(spark: SparkSession, tables: str) -> DataFrame:
    """Predict which November buyers will buy again in December and extend their streak."""
    data = read_retail_tables(spark, tables)
    model_dir = join_path(session_folder(spark, "return-propensity"), "model")
    return forecasts.train_return_propensity(
        data.purchases, data.customers, FORECAST_MONTH, model_dir
    )


def next_month_spend(spark: SparkSession, tables: str) -> DataFrame:
    """Forecast each recent buyer's December spend from their history through November."""
    data = read_retail_tables(spark, tables)
    return forecasts.forecast_spend(data.purchases, data.customers, FORECAST_MONTH)


def article_recommendations(spark: SparkSession, tables: str) -> DataFrame:
    """Recommend ten new articles for each reachable customer's offer in the report month."""
    return recommendations.recommend_articles(
        read_retail_tables(spark, tables), REPORT_MONTH
    )


def product_group_prediction(spark: SparkSession, tables: str) -> DataFrame:
    """Predict missing product groups from article names and descriptions."""
    return classifiers.predict_product_groups(read_table(spark, tables, "articles"))


def age_band_prediction(spark: SparkSession, tables: str) -> DataFrame:
    """Predict age bands for customers with a missing age, who default to band S in the marts."""
    return classifiers.predict_age_bands(read_retail_tables(spark, tables))


def text_topics(spark: SparkSession, tables: str) -> DataFrame:
    """Fit a topic model and return each file's topic distribution with the top words per topic."""
    return topics.fit_topics(read_table(spark, tables, "text_lines"))
