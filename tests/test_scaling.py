"""Tests for the physical plan properties needed to scale to large inputs."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from datetime import date

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    concat,
    count,
    lit,
    nullif,
    sha1,
    sort_array,
    spark_partition_id,
    to_json,
    when,
)

from tallymart.jobs.currency_mart import backfill_currency_mart, rebuild_currency_months
from tallymart.jobs.loyalty_mart import rebuild_loyalty_history, rebuild_loyalty_month
from tallymart.jobs.publish import publish_enriched_purchases
from tallymart.operators.customer_months import summarise_months
from tallymart.operators.joins import (
    filter_by_keys,
    null_safe_join,
    salted_join,
    sparse_join,
    splittable_join,
)
from tallymart.operators.masters import with_product_group
from tallymart.plans.customers import build_customer_lifetime_mart, build_win_back_list
from tallymart.plans.exchange import enrich_purchases
from tallymart.plans.marts import (
    LOYALTY_MART_SCHEMA,
    build_loyalty_history,
    build_multi_currency_summary,
    prepare_priced_purchases,
)
from tallymart.plans.refresh import compute_loyalty_changes
from tallymart.queries import (
    customers,
    exchange,
    loyalty,
    marts,
    models,
    quality,
    sales,
    vocabulary,
)
from tallymart.session import estimate_shuffle_partitions, configure_shuffle_partitions
from tallymart.sources.month_table import MonthTable
from tallymart.sources.tables import RetailData, read_retail_tables
from tallymart.streaming.marts import CurrencyMartStream
from tests.support.frames import settings

NO_BROADCAST_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

# Puts every table's file size above the auto-broadcast threshold.
LOW_BROADCAST_THRESHOLD_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "1"}

# Lowers the AQE thresholds so that a partition of a few kilobytes counts as skewed.
AGGRESSIVE_SKEW_JOIN_SETTINGS = {
    **NO_BROADCAST_SETTINGS,
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1KB",
    "spark.sql.shuffle.partitions": "32",
}


def get_physical_plan(df: DataFrame) -> str:
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": "2000"}):
        return df._jdf.queryExecution().executedPlan().toString()


def test_month_filter_and_projection_are_pushed_down_to_scan(spark, small_tables):
    plan = get_physical_plan(marts.currency_mart_preview(spark, small_tables))
    assert "GreaterThanOrEqual(t_dat,2019-08), LessThan(t_dat,2019-09)" in plan
    assert not re.search("sales_channel|detail_desc|home_store", plan)


def test_advance_streaks_scans_only_previous_month_counters(spark, small_tables):
    assert "EqualTo(part_date,2018-08-31)" in get_physical_plan(
        loyalty.advance_streaks(spark, small_tables)
    )


def test_summary_streak_and_customer_join_reuse_partitioning(spark, small_tables):
    with settings(spark, NO_BROADCAST_SETTINGS):
        plan = get_physical_plan(
            build_loyalty_history(read_retail_tables(spark, small_tables), "BYN", 4)
        )
    shuffle_keys = [
        re.sub(r"#\d+", "", keys)
        for keys in re.findall(r"hashpartitioning\((.*?), \d+\)", plan)
    ]
    # Each join shuffles both of its sides.
    assert Counter(shuffle_keys) == {
        "article_id": 2,
        "customer_id, part_date, product_group_name": 1,
        "customer_id": 2,
    }
    assert "collect_" not in plan


@pytest.mark.parametrize(
    "query",
    [
        marts.currency_mart_preview,
        marts.mart_drift_audit,
        customers.rolling_spend,
        customers.win_back_list,
        exchange.constant_currency_spend,
        sales.spend_cube,
    ],
    ids=lambda query: query.__name__,
)
def test_purchases_are_scanned_and_converted_once_without_python_udfs(
    spark, small_tables, query
):
    with settings(spark, NO_BROADCAST_SETTINGS):
        plan = get_physical_plan(query(spark, small_tables))
    assert plan.count("purchases.parquet") == 1
    # One regex for simple rate dictionaries and one fallback for the rest.
    assert plan.count("regexp_extract(") == 2
    assert not re.search("Python|Cartesian|Broadcast|SinglePartition", plan)


@pytest.mark.parametrize(
    "query",
    [
        sales.top_customers_by_age_band,
        vocabulary.next_word_table,
        vocabulary.file_keywords,
    ],
    ids=lambda query: query.__name__,
)
def test_top_n_queries_apply_group_limit_before_shuffle(spark, small_tables, query):
    assert re.search(
        r"WindowGroupLimit .*Partial", get_physical_plan(query(spark, small_tables))
    )


def test_text_is_tokenised_once_for_ngrams(spark, small_tables):
    assert (
        get_physical_plan(vocabulary.trigram_count(spark, small_tables)).count(
            "regexp_replace("
        )
        == 1
    )


@pytest.fixture
def skewed(spark) -> DataFrame:
    """Return skewed purchases where a third of the rows share one article ID."""
    row_id = col("id")
    return spark.range(0, 60_000, 1, 8).select(
        when(row_id % 3 == 0, 0).otherwise(row_id).cast("string").alias("article_id"),
        sha1(row_id.cast("string")).alias("customer_id"),
    )


def test_skewed_partition_is_split_when_articles_are_too_large_to_broadcast(
    spark, shop, skewed
):
    with settings(spark, AGGRESSIVE_SKEW_JOIN_SETTINGS):
        enriched = with_product_group(skewed, shop.articles)
        counts = enriched.groupBy("customer_id", "product_group_name").count()
        assert len(counts.collect()) == 60_000
        assert "skew=true" in get_physical_plan(counts)


def test_splittable_join_splits_hot_key_between_aggregations_on_join_key(spark, skewed):
    def compute_totals(
        join: Callable[[DataFrame, DataFrame, str], DataFrame],
    ) -> DataFrame:
        joined = join(skewed, skewed.groupBy("article_id").count(), "article_id")
        # Skew is measured in compressed bytes, so the rows need a payload besides the join key.
        return joined.groupBy("article_id").agg(
            F.sum("count").alias("square"), F.max("customer_id")
        )

    with settings(spark, AGGRESSIVE_SKEW_JOIN_SETTINGS):
        for join, expect_split in ((splittable_join, True), (type(skewed).join, False)):
            totals = compute_totals(join)
            assert Counter(row.square for row in totals.collect()) == {
                20_000**2: 1,
                1: 40_000,
            }
            assert ("skew=true" in get_physical_plan(totals)) == expect_split


def test_salted_join_distributes_hot_and_null_keys_without_aqe(spark, skewed):
    df = skewed.union(skewed.filter("article_id = '0'").replace("0", None))
    lookup = spark.range(50_000).select(
        col("id").cast("string").alias("article_id"), "id"
    )
    with settings(
        spark, {**AGGRESSIVE_SKEW_JOIN_SETTINGS, "spark.sql.adaptive.enabled": "false"}
    ):
        joined = salted_join(df, lookup, ["article_id"], "left")
        partition_stats = (
            joined.groupBy(spark_partition_id()).agg(count("*"), F.sum("id")).collect()
        )
    expected = (
        df.join(lookup, "article_id", "left").agg(count("*"), F.sum("id")).first()
    )
    assert (
        sum(row[1] for row in partition_stats),
        sum(row[2] for row in partition_stats),
    ) == expected
    assert max(row[1] for row in partition_stats) < 3 * 80_000 / 32


def test_key_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(100_000)
    keys = spark.range(0, 100_000, 100)
    matched, unmatched = (
        filter_by_keys(df, col("id"), keys, how) for how in ("semi", "anti")
    )
    assert keys.exceptAll(matched).isEmpty() and matched.count() < 1050
    assert matched.count() + unmatched.count() == 100_000


def test_enriched_purchases_have_one_file_per_month_for_any_task_count(
    spark, small_tables, tmp_path
):
    no_coalesce_settings = {
        **NO_BROADCAST_SETTINGS,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, no_coalesce_settings):
        stored = publish_enriched_purchases(
            read_retail_tables(spark, small_tables), str(tmp_path)
        )
    assert len(stored.inputFiles()) == stored.select("part_date").distinct().count()


def test_customer_join_with_best_seller_lists_is_salted(spark, small_tables):
    with settings(spark, NO_BROADCAST_SETTINGS):
        plan = get_physical_plan(models.article_recommendations(spark, small_tables))
    assert re.search(r"hashpartitioning\(list#\d+, page#\d+L, _salt", plan)


@pytest.mark.parametrize(
    "query", [quality.purchase_quality_report, quality.late_arrival_report]
)
def test_quality_reports_scan_purchases_once(spark, small_tables, query):
    assert get_physical_plan(query(spark, small_tables)).count("purchases.parquet") == 1


def test_shuffle_partitions_scale_with_input_size_unless_configured(
    spark, small_tables
):
    conf_key = "spark.sql.shuffle.partitions"
    assert estimate_shuffle_partitions(100 << 40, cores=4000) == 102_400
    with settings(spark, {conf_key: "5"}):
        configure_shuffle_partitions(spark, small_tables)
        assert spark.conf.get(conf_key) == "5"
        spark.conf.unset(conf_key)
        configure_shuffle_partitions(spark, small_tables)
        assert (
            int(spark.conf.get(conf_key)) == 2 * spark.sparkContext.defaultParallelism
        )


def test_multi_currency_spend_is_excluded_from_product_group_aggregations(
    spark, small_tables
):
    with settings(spark, NO_BROADCAST_SETTINGS):
        plan = get_physical_plan(
            build_multi_currency_summary(
                read_retail_tables(spark, small_tables), ["USD", "EUR"]
            )
        )
    group_aggregates = re.findall(
        r"Aggregate\(keys?=\[[^\]]*product_group_name.*", plan
    )
    assert group_aggregates and not any("price" in node for node in group_aggregates)
    assert plan.count("regexp_extract(") == 4


@pytest.mark.parametrize(
    ("room", "join"),
    [
        (100_000, "BroadcastHashJoin"),
        (50_000, "ShuffledHashJoin"),
        (1000, "SortMergeJoin"),
    ],
)
def test_product_group_join_strategy_depends_on_broadcast_limit(
    spark, monkeypatch, skewed, room, join
):
    monkeypatch.setattr("tallymart.operators.joins._BROADCAST_BYTES", room)
    articles = spark.range(1000).select(col("id").cast("string"), lit("Tops"))
    with settings(
        spark,
        {**LOW_BROADCAST_THRESHOLD_SETTINGS, "spark.sql.shuffle.partitions": "16"},
    ):
        enriched = with_product_group(
            skewed, articles.toDF("article_id", "product_group_name")
        )
        assert join in get_physical_plan(enriched)
        assert enriched.agg(count("*"), count("product_group_name")).first() == (
            60_000,
            20_666,
        )


def test_enrich_purchases_avoids_article_shuffle_when_groups_fit_broadcast(
    spark, odd_tables
):
    data = read_retail_tables(spark, odd_tables)
    with settings(spark, NO_BROADCAST_SETTINGS):
        shuffle_join_rows = Counter(enrich_purchases(data).collect())
    with settings(spark, LOW_BROADCAST_THRESHOLD_SETTINGS):
        enriched = enrich_purchases(data)
        assert "hashpartitioning(article_id" not in get_physical_plan(enriched)
        assert Counter(enriched.collect()) == shuffle_join_rows


@pytest.fixture
def large_files(spark, odd_tables) -> Iterator[RetailData]:
    with settings(spark, LOW_BROADCAST_THRESHOLD_SETTINGS):
        yield read_retail_tables(spark, odd_tables)


def assert_product_groups_broadcast(df: DataFrame) -> None:
    plan = get_physical_plan(df)
    assert "BroadcastHashJoin [article_id" in plan
    assert "hashpartitioning(article_id" not in plan


def test_late_refresh_avoids_article_shuffle(spark, large_files):
    columns = [
        lit(None).cast(dtype).alias(name) for name, dtype in LOYALTY_MART_SCHEMA.items()
    ]
    stored = spark.range(1).select(columns)
    affected_keys = large_files.purchases.select(
        "customer_id", col("load_date").alias("part_date")
    )
    changes = compute_loyalty_changes(
        stored, affected_keys, ["2019-08-31"], large_files, "BYN", 4
    )
    assert_product_groups_broadcast(changes)


def test_micro_batch_avoids_article_shuffle(monkeypatch, large_files, tmp_path):
    job = CurrencyMartStream(
        str(tmp_path), large_files.articles, large_files.customers, "USD"
    )
    captured_dfs = []
    monkeypatch.setattr(
        job.mart, "add", lambda changes, batch_id: captured_dfs.append(changes)
    )
    job.write_batch(job.transform(large_files.purchases), 0)
    assert_product_groups_broadcast(*captured_dfs)


def test_loyalty_history_avoids_article_shuffle(large_files):
    assert_product_groups_broadcast(build_loyalty_history(large_files, "BYN", 4))


def test_win_back_list_avoids_article_shuffle(large_files):
    assert_product_groups_broadcast(build_win_back_list(large_files, "2019-12-31", 4))


def test_lifetime_mart_avoids_article_shuffle(large_files):
    assert_product_groups_broadcast(build_customer_lifetime_mart(large_files))


def is_shuffled_by_group(df: DataFrame) -> bool:
    return bool(
        re.search(r"hashpartitioning\([^)]*product_group_name", get_physical_plan(df))
    )


def assert_pivoted_matches_unpivoted(
    monkeypatch, build_df: Callable[[], DataFrame]
) -> None:
    pivoted = build_df()
    monkeypatch.setattr("tallymart.operators.masters._GROUP_COLUMNS", 0)
    unpivoted = build_df()
    assert is_shuffled_by_group(unpivoted) and not is_shuffled_by_group(pivoted)
    assert pivoted.dtypes == unpivoted.dtypes
    assert Counter(pivoted.collect()) == Counter(unpivoted.collect()) != Counter()


def test_monthly_summary_shuffles_one_row_per_customer_month(monkeypatch, large_files):
    priced = prepare_priced_purchases(large_files.purchases, "BYN", None)
    groups_as_json = {"product_groups": to_json(sort_array("product_groups"))}
    assert_pivoted_matches_unpivoted(
        monkeypatch,
        lambda: summarise_months(priced, large_files.articles).withColumns(
            groups_as_json
        ),
    )


@pytest.mark.parametrize("groups", [32, 33])
def test_all_product_groups_are_counted_at_and_above_pivot_limit(spark, groups):
    article_id = col("id").cast("string").alias("article_id")
    # Synthetic group names that are intentionally invalid UTF-8.
    group_name = concat(article_id, lit(b"\xff").cast("string")).alias(
        "product_group_name"
    )
    priced = spark.range(groups).select(article_id, col("id").alias("dm_price"))
    constants = {
        "customer_id": "c1",
        "part_date": date(2019, 8, 31),
        "t_dat": "2019-08-01",
    }
    priced = priced.withColumns(
        {column: lit(value) for column, value in constants.items()}
    )
    summary = summarise_months(
        priced, spark.range(groups).select(article_id, group_name)
    )
    assert is_shuffled_by_group(summary) == (groups > 32)
    actual = summary.select(
        "number_of_product_groups", F.hex("most_freq_product_group_name")
    )
    assert actual.collect() == [(groups, "30FF")]


@pytest.mark.parametrize("how", ["left", "left_semi"])
def test_sparse_join_shuffles_only_candidate_matches(spark, how):
    df = spark.range(20_000).select(nullif(col("id") % 10_000, lit(0)).alias("key"))
    lookup = spark.range(0, 10_000, 100).select(nullif("id", lit(0)).alias("key"), "id")
    with settings(spark, NO_BROADCAST_SETTINGS):
        joined, expected = (
            join(df, lookup, ["key"], how) for join in (sparse_join, null_safe_join)
        )
        assert Counter(joined.collect()) == Counter(expected.collect())
    plan = spark._jvm.PythonSQLUtils.explainString(
        joined._jdf.queryExecution(), "formatted"
    )
    shuffle_row_counts = re.findall(r"ShuffleQueryStage .*rowCount=([^)]+)", plan)
    assert 200 <= max(map(float, shuffle_row_counts)) < 210


@pytest.fixture
def replacements(monkeypatch) -> list[DataFrame]:
    """Capture the DataFrames passed to MonthTable.replace instead of writing them."""
    captured_dfs = []
    monkeypatch.setattr(
        MonthTable, "replace", lambda table, df, *args: captured_dfs.append(df)
    )
    return captured_dfs


def test_currency_backfill_avoids_product_group_shuffle(shop, replacements, tmp_path):
    backfill_currency_mart(shop, str(tmp_path), "2019-08-31", "USD")
    assert not is_shuffled_by_group(*replacements)


def test_streaming_totals_are_merged_in_one_shuffle_by_customer(shop, tmp_path):
    job = CurrencyMartStream(str(tmp_path), shop.articles, shop.customers, "USD")
    for batch_id in range(2):
        job.write_batch(job.transform(shop.purchases), batch_id)
    assert re.findall(
        r"hashpartitioning\((\w+)#\d+, \d+\)", get_physical_plan(job.read())
    ) == ["customer_id"]
    assert get_physical_plan(job.read()).count("Exchange") == 1
    august = job.read().filter("customer_id = 'c1' AND part_date = '2019-08-31'")
    measures = august.select(
        "transaction_amount", "number_of_articles", "number_of_product_groups"
    )
    assert measures.collect() == [(56, 6, 2)]


@pytest.mark.parametrize("chosen", [None, "1g"])
def test_history_rebuild_uses_small_scan_partitions_unless_configured(
    spark, monkeypatch, shop, tmp_path, chosen
):
    conf_key = "spark.sql.files.maxPartitionBytes"
    observed_sizes = []

    def record_partition_size(*args) -> list[str]:
        observed_sizes.append(spark.conf.get(conf_key))
        return []

    monkeypatch.setattr(MonthTable, "_stage", record_partition_size)
    with settings(spark, {conf_key: chosen} if chosen else {}):
        rebuild_loyalty_history(shop, str(tmp_path), "BYN", 4)
        assert spark.conf.get(conf_key, None) == chosen
    assert observed_sizes == [chosen or str(32 << 20)]


def test_win_back_list_avoids_product_group_shuffle(monkeypatch, shop):
    assert_pivoted_matches_unpivoted(
        monkeypatch, lambda: build_win_back_list(shop, "2019-12-31", 4)
    )


def test_lifetime_mart_avoids_product_group_shuffle(monkeypatch, large_files):
    assert_pivoted_matches_unpivoted(
        monkeypatch, lambda: build_customer_lifetime_mart(large_files)
    )


def test_loyalty_month_rebuild_avoids_product_group_shuffle(
    shop, replacements, tmp_path
):
    rebuild_loyalty_month(shop, str(tmp_path), "2019-08-31", "BYN", 4)
    assert not is_shuffled_by_group(*replacements)


def test_currency_month_rebuild_avoids_product_group_shuffle(
    shop, replacements, tmp_path
):
    rebuild_currency_months(shop, str(tmp_path), ["2019-08-31"], "USD")
    assert not is_shuffled_by_group(*replacements)


def test_currency_backfill_does_not_shuffle_per_product_group_counts(
    shop, replacements, tmp_path
):
    backfill_currency_mart(shop, str(tmp_path), "2019-08-31", "USD")
    partial_aggregates = re.findall(
        r"partial_(\w+)\(", get_physical_plan(*replacements)
    )
    assert sorted(partial_aggregates) == ["bit_or", "count", "min", "sum"]


@pytest.mark.parametrize(
    "joins",
    [LOW_BROADCAST_THRESHOLD_SETTINGS, NO_BROADCAST_SETTINGS],
    ids=["broadcast", "shuffled"],
)
def test_lifetime_mart_preaggregates_months_before_shuffle(spark, shop, joins):
    # Two purchases per month from 1900 to 2099, except for two months with none.
    months = spark.range(0, 4800, 1, 1).select(
        (col("id") % 2400).cast("int").alias("month")
    )
    purchase_date = add_months(lit(date(1900, 1, 15)), "month").cast("string")
    constants = {
        "customer_id": "c1",
        "article_id": "a",
        "price": "1.50",
        "currency": "USD",
    }
    purchases = months.filter("month NOT IN (100, 2000)").select(
        purchase_date.alias("t_dat"),
        lit("{}").alias("current_exchange_rate"),
        *(lit(value).alias(name) for name, value in constants.items()),
    )
    articles = spark.range(1).selectExpr(
        "'a' AS article_id", "'Tops' AS product_group_name"
    )
    with settings(spark, joins):
        mart = build_customer_lifetime_mart(
            RetailData(purchases, articles, shop.customers)
        )
        (lifetime,) = (row[2:] for row in mart.collect() if row.customer_id == "c1")
    assert lifetime == (
        date(1900, 1, 31),
        date(2099, 12, 31),
        2398,
        1899,
        4796,
        1,
        "Tops",
        7194,
    )
    plan = spark._jvm.PythonSQLUtils.explainString(
        mart._jdf.queryExecution(), "formatted"
    )
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage .*rowCount=([^)]+).*\n.*\n.*Aggregate", plan
    )
    assert max(map(float, shuffle_row_counts)) <= 40


def count_shuffle_keys(df: DataFrame) -> Counter[str]:
    keys = re.findall(r"hashpartitioning\((.*?), \d+\)", get_physical_plan(df))
    return Counter(re.sub(r"#\d+", "", key) for key in keys)


def test_loyalty_month_rebuild_aggregates_in_one_shuffle(
    large_files, replacements, tmp_path
):
    rebuild_loyalty_month(large_files, str(tmp_path), "2019-08-31", "BYN", 4)
    # The customer join adds one shuffle, and the prior months' streaks add two.
    assert count_shuffle_keys(*replacements) == {
        "customer_id": 3,
        "customer_id, part_date": 1,
    }


def test_currency_month_rebuild_aggregates_in_one_shuffle(
    large_files, replacements, tmp_path
):
    rebuild_currency_months(large_files, str(tmp_path), ["2019-08-15"], "USD")
    # The second shuffle comes from the customer join.
    assert count_shuffle_keys(*replacements) == {"customer_id": 2}
