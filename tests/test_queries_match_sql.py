"""Tests that every built-in query expressible in SQL matches its reference SQL."""

from __future__ import annotations

import pytest

from tallymart.queries import (
    baskets,
    customers,
    deliveries,
    exchange,
    loyalty,
    marts,
    quality,
    sales,
    vocabulary,
)
from tests.support.compare import assert_matches_sql

REFERENCE_SQL_BY_QUERY = {
    marts.currency_mart_preview: marts.CURRENCY_MART_SQL,
    marts.loyalty_mart_preview: marts.LOYALTY_MART_SQL,
    marts.unconverted_purchases: marts.UNCONVERTED_PURCHASES_SQL,
    marts.currency_mart_resume: marts.CURRENCY_MART_RESUME_SQL,
    marts.loyalty_mart_resume: marts.LOYALTY_MART_RESUME_SQL,
    marts.loyalty_mart_history: marts.LOYALTY_HISTORY_SQL,
    marts.loyalty_mart_late_refresh: marts.LOYALTY_LATE_REFRESH_SQL,
    marts.multi_currency_mart: marts.MULTI_CURRENCY_MART_SQL,
    marts.mart_month_replace: marts.MART_MONTH_REPLACE_SQL,
    marts.mart_drift_audit: marts.MART_DRIFT_AUDIT_SQL,
    deliveries.purchase_csv_ingest: deliveries.PURCHASE_INGEST_SQL,
    deliveries.refused_purchase_lines: deliveries.REJECTED_LINES_SQL,
    deliveries.purchase_csv_audit: deliveries.PURCHASE_AUDIT_SQL,
    deliveries.customer_csv_upsert: deliveries.CUSTOMER_UPSERT_SQL,
    deliveries.csv_column_types: deliveries.COLUMN_TYPES_SQL,
    quality.purchase_quality_report: quality.QUALITY_REPORT_SQL,
    quality.unknown_keys: quality.UNKNOWN_KEYS_SQL,
    quality.article_id_repair: quality.ARTICLE_ID_REPAIR_SQL,
    quality.repaired_id_mart: quality.REPAIRED_ID_MART_SQL,
    quality.late_arrival_report: quality.LATE_ARRIVALS_SQL,
    quality.repeated_purchases: quality.DUPLICATE_PURCHASES_SQL,
    exchange.convert_prices: exchange.CONVERTED_PRICES_SQL,
    exchange.conversion_failures: exchange.CONVERSION_FAILURES_SQL,
    exchange.daily_exchange_rates: exchange.DAILY_RATES_SQL,
    exchange.rate_gap_fill: exchange.RATE_GAP_FILL_SQL,
    exchange.rate_outliers: exchange.RATE_OUTLIERS_SQL,
    exchange.enrich_purchases: exchange.ENRICHED_PURCHASES_SQL,
    exchange.constant_currency_spend: exchange.CONSTANT_CURRENCY_SQL,
    loyalty.month_streaks: loyalty.MONTH_STREAKS_SQL,
    loyalty.advance_streaks: loyalty.ADVANCED_STREAKS_SQL,
    loyalty.loyalty_spells: loyalty.LOYALTY_PERIODS_SQL,
    loyalty.offer_funnel: loyalty.OFFER_FUNNEL_SQL,
    loyalty.offer_follow_up: loyalty.OFFER_FOLLOW_UP_SQL,
    customers.customer_base_by_age_band: customers.CUSTOMER_BASE_SQL,
    customers.customer_lifetime_mart: customers.LIFETIME_MART_SQL,
    customers.win_back_list: customers.WIN_BACK_SQL,
    customers.cohort_retention: customers.COHORT_RETENTION_SQL,
    customers.customer_flows: customers.CUSTOMER_FLOWS_SQL,
    customers.favourite_group_moves: customers.FAVOURITE_GROUP_TRANSITIONS_SQL,
    customers.rolling_spend: customers.ROLLING_SPEND_SQL,
    customers.rfm_scores: customers.RFM_SCORES_SQL,
    customers.repurchase_gaps: customers.REPURCHASE_GAPS_SQL,
    sales.top_customers_by_age_band: sales.TOP_CUSTOMERS_SQL,
    sales.spend_cube: sales.SPEND_CUBE_SQL,
    sales.top_articles_by_group: sales.TOP_ARTICLES_SQL,
    sales.article_abc_classes: sales.ABC_CLASSES_SQL,
    sales.article_price_history: sales.PRICE_HISTORY_SQL,
    baskets.article_pairs: baskets.ARTICLE_PAIRS_SQL,
    baskets.frequent_group_sets: baskets.GROUP_SETS_SQL,
    baskets.article_families: baskets.ARTICLE_FAMILIES_SQL,
    vocabulary.document_term_count: vocabulary.DOCUMENT_TERMS_SQL,
    vocabulary.unicode_word_count: vocabulary.UNICODE_WORDS_SQL,
    vocabulary.trigram_count: vocabulary.TRIGRAMS_SQL,
    vocabulary.next_word_table: vocabulary.NEXT_WORDS_SQL,
    vocabulary.bigram_collocations: vocabulary.COLLOCATIONS_SQL,
    vocabulary.file_keywords: vocabulary.FILE_KEYWORDS_SQL,
    vocabulary.vocabulary_coverage: vocabulary.VOCABULARY_COVERAGE_SQL,
    vocabulary.word_spellings: vocabulary.SPELLING_VARIANTS_SQL,
    vocabulary.bigram_count_merge: vocabulary.DATED_BIGRAMS_SQL,
}


@pytest.mark.parametrize("tables", ["odd_tables", "small_tables", "empty_tables"])
@pytest.mark.parametrize(
    "query", REFERENCE_SQL_BY_QUERY, ids=lambda query: query.__name__
)
def test_query_matches_reference_sql(spark, request, query, tables):
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(query(spark, data_dir), data_dir, REFERENCE_SQL_BY_QUERY[query])
