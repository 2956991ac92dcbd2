"""Check that the models beat simple baselines on held-out data without data leakage."""

from __future__ import annotations

import random
import shutil
from itertools import product
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from tallymart.models import classifiers, forecasts, segments, topics
from tallymart.models.features import MAX_GROUPS
from tallymart.months import FIRST_MONTH
from tallymart.queries import models
from tallymart.queries.shared_sql import FACT_CTES, STREAK_CTES, TOKENS_CTE
from tallymart.sources.tables import read_retail_tables
from tests.support.compare import assert_same_rows, connect_duckdb, fetch_sql_rows
from tests.support.frames import table
from tests.support.shop import article, make_purchase, make_retail_data

MODEL_QUERIES = [
    models.customer_segments,
    models.return_propensity,
    models.next_month_spend,
    models.article_recommendations,
    models.product_group_prediction,
    models.age_band_prediction,
    models.text_topics,
]


@pytest.fixture(params=["odd_tables", "medium_tables"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


def copy_with_replaced_table(
    source_dir: str, target_dir: Path, table_name: str, sql: str
) -> str:
    """Copy the tables to ``target_dir``, replacing ``table_name`` with the result of ``sql``."""
    for path in Path(source_dir).glob("*.parquet"):
        shutil.copyfile(path, target_dir / path.name)
    with connect_duckdb(source_dir) as connection:
        connection.sql(sql).write_parquet(str(target_dir / f"{table_name}.parquet"))
    return str(target_dir)


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    rank_sum = scores.rank()[labels == 1].sum()
    return (rank_sum - positives * (positives + 1) / 2) / (
        positives * (len(labels) - positives)
    )


def compute_centroid_distances(profiles: pd.DataFrame, labels: pd.Series) -> pd.Series:
    return ((profiles - profiles.groupby(labels).transform("mean")) ** 2).sum(
        axis=1
    ) ** 0.5


@pytest.mark.parametrize("query", MODEL_QUERIES, ids=lambda query: query.__name__)
def test_returns_no_rows_for_empty_tables(spark, empty_tables, query):
    assert query(spark, empty_tables).collect() == []


def test_segment_inertia_does_not_exceed_favourite_group_baseline(
    spark, tables, tmp_path
):
    data = read_retail_tables(spark, tables)
    centroids_dir = str(tmp_path / "means")
    result = segments.fit_segments(
        data.purchases, data.articles, centroids_dir
    ).toPandas()
    result = result.set_index("customer_id").sort_index()
    counts = fetch_sql_rows(
        tables,
        """SELECT customer_id, product_group_name, count(*)
        FROM purchases JOIN articles USING (article_id)
        WHERE customer_id IS NOT NULL AND product_group_name IS NOT NULL GROUP BY ALL""",
    )
    counts = pd.DataFrame(counts).pivot(index=0, columns=1, values=2).fillna(0)
    profiles = counts.div(counts.sum(axis=1), axis=0)

    assert result.grouped_rows.to_dict() == counts.sum(axis=1).to_dict()
    assert set(result.segment) <= set(range(8))
    assert np.allclose(
        result.distance, compute_centroid_distances(profiles, result.segment), atol=1e-6
    )
    favourites = profiles.idxmax(axis=1)
    top_groups = favourites.value_counts().sort_index().nlargest(7).index
    baseline = compute_centroid_distances(
        profiles, favourites.where(favourites.isin(top_groups), "others")
    )
    assert (result.distance**2).sum() <= (baseline**2).sum() + 1e-9

    centroids = profiles.groupby(result.segment).mean()
    for row in spark.read.parquet(centroids_dir).collect():
        assert row.mean_share == pytest.approx(
            centroids.loc[row.segment, row.product_group_name]
        )


def test_return_propensity_beats_streak_and_constant_baselines(spark, tables):
    result = models.return_propensity(spark, tables).toPandas()
    expected_sql = f"""WITH {STREAK_CTES}
        SELECT customer_id, streak, (customer_id IN (
            SELECT customer_id FROM streaks WHERE part_date = '2019-12-31'))::INT
        FROM streaks WHERE part_date = '2019-11-30'"""
    assert_same_rows(
        result.iloc[:, :3].values.tolist(), fetch_sql_rows(tables, expected_sql)
    )
    assert result.probability.between(0, 1).all()
    if len(result) >= 400:
        streak_auc = compute_roc_auc(result.loyal_months_nr, result.returned)
        assert compute_roc_auc(result.probability, result.returned) > streak_auc
        assert (
            (result.probability - result.returned) ** 2
        ).mean() < result.returned.var(ddof=0)


def test_saved_model_scores_without_retraining(spark, small_tables, tmp_path):
    data = read_retail_tables(spark, small_tables)
    model_dir = str(tmp_path / "model")
    inputs = (data.purchases, data.customers)
    expected_df = forecasts.train_return_propensity(*inputs, "2019-11-30", model_dir)
    assert_same_rows(
        forecasts.score_return_propensity(*inputs, "2019-11-30", model_dir), expected_df
    )
    assert (
        forecasts.score_return_propensity(*inputs, "2019-12-31", model_dir).count() > 0
    )


def test_spend_forecast_beats_last_month_and_constant_baselines(spark, tables):
    result = models.next_month_spend(spark, tables).toPandas()
    expected_sql = f"""WITH {STREAK_CTES}
        SELECT customer_id, coalesce(sum(usd_amount) FILTER (part_date = '2019-11-30'), 0),
            coalesce(sum(usd_amount) FILTER (part_date = '2019-12-31'), 0)
        FROM streaks GROUP BY 1 HAVING bool_or(part_date BETWEEN '2019-09-30' AND '2019-11-30')"""
    assert_same_rows(
        result.iloc[:, :3].values.tolist(), fetch_sql_rows(tables, expected_sql)
    )
    assert (
        np.isfinite(result.predicted_amount).all()
        and (result.predicted_amount >= 0).all()
    )
    if len(result) >= 500:
        previous, actual, predicted = np.log1p(
            result.iloc[:, 1:].astype(float).clip(lower=0)
        ).values.T
        assert np.mean((predicted - actual) ** 2) < min(
            np.mean((previous - actual) ** 2), actual.var()
        )


@pytest.mark.parametrize("query", [models.return_propensity, models.next_month_spend])
def test_forecasts_ignore_purchases_after_cutoff(spark, small_tables, tmp_path, query):
    truncated_dir = copy_with_replaced_table(
        small_tables, tmp_path, "purchases", "FROM purchases WHERE t_dat < '2019-12'"
    )
    full_df = query(spark, small_tables)
    truncated_df = query(spark, truncated_dir)
    forecast_columns = ["customer_id", full_df.columns[-1]]
    assert_same_rows(
        truncated_df.select(forecast_columns), full_df.select(forecast_columns)
    )


_ALL_CANDIDATES_SQL = f"""WITH {FACT_CTES},
history AS (
    SELECT DISTINCT customer_id, article_id, [product_group_name] AS grp FROM facts
    WHERE part_date <= '2019-08-31' AND known_article AND customer_id IS NOT NULL),
sellers AS (
    SELECT article_id, grp, count(*) AS buyers,
        sum(count(*)) OVER (PARTITION BY grp) / sum(count(*)) OVER () AS share
    FROM history GROUP BY 1, 2),
served AS (
    SELECT customer_id, count(*) AS owned FROM history JOIN people USING (customer_id)
    WHERE reachable GROUP BY 1),
likings AS (SELECT customer_id, grp, count(*) AS liked FROM history GROUP BY 1, 2),
later AS (
    SELECT DISTINCT customer_id, article_id, true AS hit FROM facts WHERE part_date > '2019-08-31'),
candidates AS (
    SELECT customer_id, article_id, buyers, coalesce(hit, false) AS bought_later,
        buyers * (coalesce(liked, 0) / share + 10) / (owned + 10) AS score
    FROM served JOIN sellers ON true ANTI JOIN history USING (customer_id, article_id)
    LEFT JOIN likings USING (customer_id, grp) LEFT JOIN later USING (customer_id, article_id))"""


def test_recommendations_match_exact_top_ten_and_beat_popularity_baseline(
    spark, tables
):
    def fetch_top_ten(order_column: str) -> list[tuple]:
        return fetch_sql_rows(
            tables,
            f"""{_ALL_CANDIDATES_SQL}
            SELECT customer_id,
                row_number() OVER (PARTITION BY customer_id ORDER BY {order_column} DESC, article_id)
                    AS pick,
                article_id, score, bought_later
            FROM candidates QUALIFY pick <= 10""",
        )

    recommendations = models.article_recommendations(spark, tables).collect()
    assert_same_rows(recommendations, fetch_top_ten("score"))
    if len({rec.customer_id for rec in recommendations}) >= 400:
        assert sum(rec.bought_later for rec in recommendations) > sum(
            row[-1] for row in fetch_top_ten("buyers")
        )


def test_product_group_prediction_beats_majority_class_baseline(spark, tables):
    result = models.product_group_prediction(spark, tables).toPandas()
    expected_sql = """SELECT article_id, CASE WHEN product_group_name IS NULL THEN 'unlabelled'
        WHEN product_code % 5 = 0 THEN 'test' ELSE 'train' END, product_group_name FROM articles"""
    assert_same_rows(
        result.iloc[:, :3].values.tolist(), fetch_sql_rows(tables, expected_sql)
    )
    train, test = (result[result.data_split == split] for split in ("train", "test"))
    assert result.predicted_group.isin(train.product_group_name).all()
    if len(test) >= 100:
        baseline = (
            test.product_group_name == train.product_group_name.mode()[0]
        ).mean()
        assert (
            test.predicted_group == test.product_group_name
        ).mean() >= baseline + 0.2


def test_age_band_balanced_accuracy_is_above_chance(spark, tables):
    result = models.age_band_prediction(spark, tables).toPandas()
    expected_sql = """SELECT customer_id,
        CASE WHEN age IS NULL THEN 'unlabelled'
            WHEN right(customer_id, 1) IN ('0', '1', '2') THEN 'test' ELSE 'train' END,
        CASE WHEN age < 23 THEN 'S' WHEN age <= 59 THEN 'A' WHEN age > 59 THEN 'R' END
        FROM customers SEMI JOIN purchases USING (customer_id)"""
    assert_same_rows(
        result.iloc[:, :3].values.tolist(), fetch_sql_rows(tables, expected_sql)
    )
    assert result.predicted_band.isin(["S", "A", "R"]).all()
    test = result[result.data_split == "test"]
    if len(test) >= 250:
        is_correct = test.predicted_band == test.known_band
        assert is_correct.groupby(test.known_band).mean().mean() >= 0.42


@pytest.mark.parametrize(
    ("query", "name", "change"),
    [
        (
            models.product_group_prediction,
            "articles",
            "if(product_code % 5 = 0, 'Other', product_group_name) AS product_group_name",
        ),
        (
            models.age_band_prediction,
            "customers",
            "if(right(customer_id, 1) < '3', 90, age) AS age",
        ),
    ],
    ids=["product groups", "age bands"],
)
def test_held_out_labels_do_not_leak_into_predictions(
    spark, small_tables, tmp_path, query, name, change
):
    relabelled_dir = copy_with_replaced_table(
        small_tables, tmp_path, name, f"SELECT * REPLACE ({change}) FROM {name}"
    )
    original_df = query(spark, small_tables)
    relabelled_df = query(spark, relabelled_dir)
    prediction_columns = [original_df.columns[0], original_df.columns[-1]]
    assert_same_rows(
        relabelled_df.select(prediction_columns), original_df.select(prediction_columns)
    )


def test_topic_model_recovers_topics_despite_stop_words(spark):
    topic_words = {
        "sea": "wave sail tide reef gull".split(),
        "farm": "barn goat corn plough hay".split(),
    }
    rng = random.Random(3)
    stop_words = ["the", "and", "of"] * 5
    lines = [
        (
            f"{topic}_{i}.txt",
            1,
            " ".join(rng.choices(words + stop_words, k=240)),
            FIRST_MONTH,
        )
        for topic, words in topic_words.items()
        for i in range(15)
    ]
    distributions = topics.fit_topics(
        table(spark, "text_lines", lines), topics=2, leading_words=5
    )
    dominant_topics = distributions.where("share > 0.9").collect()
    assert len(dominant_topics) == len(lines)
    for row in dominant_topics:
        assert set(row.leading_words) == set(topic_words[row.file_path.split("_")[0]])


def test_topic_model_recovers_topics_with_large_vocabulary(spark):
    rng = random.Random(3)
    stop_words = ["the", "and", "of"] * 1000
    suffixes = ["".join(letters) for letters in product("abcdefghijklm", repeat=3)]
    topic_words = {
        topic: [topic + suffix for suffix in suffixes]
        for topic in ("sea", "sky", "ore")
    }
    lines = [
        (
            f"{topic}_{i}.txt",
            1,
            " ".join(rng.choices(words + stop_words, k=1500)),
            FIRST_MONTH,
        )
        for topic, words in topic_words.items()
        for i in range(20)
    ]
    distributions = topics.fit_topics(table(spark, "text_lines", lines), topics=3)
    dominant_topics = distributions.where("share > 0.9").collect()
    assert len(dominant_topics) == len(lines)
    for row in dominant_topics:
        assert {word[:3] for word in row.leading_words} == {row.file_path[:3]}


def test_snapshots_span_full_purchase_history(spark):
    data = make_retail_data(
        spark,
        [make_purchase(f"2019-{month:02}-05", "c1") for month in (1, 2, 8, 9, 11)],
    )
    rows = forecasts.history_snapshots(
        data.purchases, data.customers, "2019-10-31"
    ).collect()
    outcomes = {row.as_of.month: (row.loyal_months_nr, row.returned) for row in rows}
    first_active_period = {1: (1, 1), 2: (2, 0), 3: (0, 0), 4: (0, 0)}
    assert outcomes == first_active_period | {8: (1, 1), 9: (2, 0), 10: (0, 1)}


def test_rejects_too_many_product_groups(spark):
    articles_df = table(
        spark, "articles", [article(str(n), str(n)) for n in range(MAX_GROUPS + 1)]
    )
    with pytest.raises(ValueError, match="product groups"):
        classifiers.predict_product_groups(articles_df)


def test_every_file_with_tokens_has_complete_topic_distribution(spark, odd_tables):
    distributions = models.text_topics(spark, odd_tables).toPandas()
    files = fetch_sql_rows(
        odd_tables, f"WITH {TOKENS_CTE} SELECT DISTINCT file_path FROM tokens"
    )
    assert distributions.groupby("file_path").size().to_dict() == {
        name: 10 for (name,) in files
    }
    assert np.allclose(distributions.groupby("file_path").share.sum(), 1)
