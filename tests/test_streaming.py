"""Tests that streaming jobs match batch results across restarts and micro-batch replays."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from tallymart.jobs.ingest import load_purchase_files
from tallymart.operators.masters import with_age_band, with_product_group
from tallymart.plans.deliveries import (
    get_accepted_purchases,
    validate_purchase_lines,
    audit_purchase_csv,
    get_rejected_purchase_lines,
)
from tallymart.plans.vocabulary import count_terms_with_load_dates
from tallymart.queries.shared_sql import FACT_CTES, build_currency_mart_sql
from tallymart.sources.tables import (
    TABLE_SCHEMAS,
    RetailData,
    read_retail_tables,
    read_table,
)
from tallymart.sources.text_files import filter_top_level_lines
from tallymart.streaming.base import StreamJob, deliver, read_table_stream
from tallymart.streaming.ingest import PurchaseIngestStream
from tallymart.streaming.marts import CurrencyMartStream, LoyaltyOfferStream
from tallymart.streaming.totals import (
    DailySpendStream,
    SlidingDemandStream,
    WordCountStream,
)
from tests.support.compare import assert_matches_sql, assert_same_rows, fetch_sql_rows
from tests.support.frames import settings, table
from tests.support.odd_rows import generate_edge_case_rows
from tests.support.shop import make_purchase

ROWS = generate_edge_case_rows()


class StreamingJobRunner:
    """Runs a streaming job one micro-batch at a time, restarting the query for each batch."""

    def __init__(self, job: StreamJob, input_dir: Path, name: str):
        self.job = job
        self.inbox = input_dir
        self.name = name
        self.batches = 0
        input_dir.mkdir()

    def deliver(self, rows: Sequence[tuple]) -> None:
        batch_df = table(self.job.spark, self.name, rows).coalesce(1)
        deliver(batch_df, str(self.inbox), str(self.batches))
        self.batches += 1
        self._run()

    def replay_last_batch(self) -> None:
        """Restart as if the job had crashed between writing a batch and its checkpoint commit."""
        commits_dir = Path(self.job.folder, "checkpoint", "commits")
        for file_name in (f"{self.batches - 1}", f".{self.batches - 1}.crc"):
            (commits_dir / file_name).unlink()
        self._run()

    def _run(self) -> None:
        stream_df = read_table_stream(
            self.job.spark, str(self.inbox), self.name, files_per_batch=1
        )
        query = self.job.start(stream_df, availableNow=True)
        query.awaitTermination()
        assert [progress.batchId for progress in query.recentProgress] == [
            self.batches - 1
        ]


@pytest.fixture
def folder(tmp_path) -> str:
    return str(tmp_path / "job")


@pytest.fixture
def streamed(tmp_path) -> Callable[[StreamJob, str], DataFrame]:
    """Return a helper that streams a table's edge-case rows through a job.

    The rows are split into two interleaved micro-batches, and the second one is replayed.
    """

    def run_stream(job: StreamJob, name: str) -> DataFrame:
        assert job.read().isEmpty()
        runner = StreamingJobRunner(job, tmp_path / "inbox", name)
        runner.deliver(ROWS[name][::2])
        runner.deliver(ROWS[name][1::2])
        runner.replay_last_batch()
        return job.read()

    return run_stream


@pytest.fixture
def data(spark, odd_tables) -> RetailData:
    return read_retail_tables(spark, odd_tables)


def test_purchase_ingest(spark, odd_tables, data, folder, streamed):
    job = PurchaseIngestStream(folder, data.articles, data.customers)
    loaded_df = streamed(job, "purchase_csv_lines")
    lines_df = read_table(spark, odd_tables, "purchase_csv_lines")
    validated_df = validate_purchase_lines(lines_df)
    expected_df = with_age_band(
        with_product_group(get_accepted_purchases(validated_df), data.articles),
        data.customers,
    )
    assert_same_rows(loaded_df, expected_df.select(loaded_df.columns))
    assert_same_rows(job.quarantined(), get_rejected_purchase_lines(lines_df))


def test_header_detection_matches_across_batch_stream_and_audit(
    spark, shop, folder, tmp_path
):
    # Synthetic lines include a nonstandard header and a header concatenated with a purchase.
    header = "day,buyer,item,cost"
    sale = "2019-07-01,c1,0101,5"
    lines = [
        header,
        sale,
        "",
        header,
        header + sale,
        "t_dat,customer_id,article_id,price",
        "x",
    ]
    rows = [("a.csv", line_no, line) for line_no, line in enumerate(lines, 1)]
    lines_df = table(spark, "purchase_csv_lines", rows)
    audit_counts = dict(
        audit_purchase_csv(lines_df).select("verdict", "line_count").collect()
    )
    assert audit_counts == {
        "accepted": 1,
        "blank": 1,
        "header": 2,
        "bad_date": 2,
        "short": 1,
    }

    loaded_df = load_purchase_files(
        lines_df, str(tmp_path / "table"), str(tmp_path / "refused")
    )
    job = PurchaseIngestStream(folder, shop.articles, shop.customers)
    runner = StreamingJobRunner(job, tmp_path / "inbox", "purchase_csv_lines")
    runner.deliver(rows[2:])
    runner.deliver(rows[:2])
    assert loaded_df.count() == job.read().count() == 1
    for rejected_df in (
        spark.read.parquet(str(tmp_path / "refused")),
        job.quarantined(),
    ):
        expected_reasons = [(5, "bad_date"), (6, "bad_date"), (7, "short")]
        assert_same_rows(rejected_df.select("line_no", "reason"), expected_reasons)


def test_currency_mart(odd_tables, data, folder, streamed):
    mart_df = streamed(
        CurrencyMartStream(folder, data.articles, data.customers, "eur"), "purchases"
    )
    assert_matches_sql(
        mart_df, odd_tables, build_currency_mart_sql("EUR", "part_date >= '2018-09-30'")
    )


def test_daily_spend(odd_tables, data, folder, streamed):
    job = DailySpendStream(folder, data.articles)
    totals_df = streamed(job, "purchases")
    ctes = f"WITH {FACT_CTES}, days AS (SELECT *, load_date > purchase_day + 7 AS late FROM facts)"
    totals_sql = f"""{ctes} SELECT purchase_day, product_group_name, count(*) FILTER (NOT late),
        sum(usd_price) FILTER (NOT late), count(*) FILTER (late)
        FROM days WHERE purchase_day IS NOT NULL GROUP BY 1, 2"""
    assert_same_rows(totals_df, fetch_sql_rows(odd_tables, totals_sql))
    late_sql = (
        f"{ctes} SELECT {', '.join(TABLE_SCHEMAS['purchases'])} FROM days WHERE late"
    )
    assert_same_rows(job.late_purchases.read(), fetch_sql_rows(odd_tables, late_sql))


def test_sliding_demand_in_non_utc_time_zone(spark, odd_tables, folder, streamed):
    with settings(spark, {"spark.sql.session.timeZone": "Pacific/Auckland"}):
        totals_df = streamed(SlidingDemandStream(spark, folder), "purchases")
    windows = defaultdict(list)
    sql = f"""WITH {FACT_CTES} SELECT purchase_day, article_id, coalesce(amount < 0, false) FROM facts
        WHERE purchase_day IS NOT NULL AND article_id IS NOT NULL"""
    for day, article_id, is_refund in fetch_sql_rows(odd_tables, sql):
        for window_start in map(
            date.fromordinal, range(day.toordinal() - 27, day.toordinal() + 1)
        ):
            if window_start.weekday() == 0:
                windows[window_start, article_id].append((day, is_refund))
    expected = [
        (*key, len(rows), sum(is_refund for _, is_refund in rows), max(rows)[0])
        for key, rows in windows.items()
    ]
    assert_same_rows(totals_df, expected)


def test_word_count(spark, odd_tables, folder, streamed):
    counts_df = streamed(WordCountStream(spark, folder), "text_lines")
    expected_df = count_terms_with_load_dates(
        filter_top_level_lines(read_table(spark, odd_tables, "text_lines")), 1
    )
    assert_same_rows(counts_df, expected_df.drop("last_load_date"))


def test_late_purchase_triggers_newly_eligible_offers_exactly_once(
    shop, folder, tmp_path
):
    def make_purchases(
        customer_id: str | None, *months: int, loaded: str | None = None
    ) -> list[tuple]:
        return [
            make_purchase(f"2019-{month:02}-10", customer_id, loaded=loaded)
            for month in months
        ]

    job = LoyaltyOfferStream(folder, shop.customers, level=4)
    runner = StreamingJobRunner(job, tmp_path / "inbox", "purchases")
    ineligible_rows = [
        row
        for customer_id in ("c2", "c9", None)
        for row in make_purchases(customer_id, 1, 2, 3, 4)
    ]
    runner.deliver(
        make_purchases("c1", 1, 3, 4, 5)
        + make_purchases("c4", 1, 2, 3, 4)
        + ineligible_rows
    )
    on_time_offer = ("c4", date(2019, 4, 30), date(2019, 4, 11))
    assert_same_rows(job.read(), [on_time_offer])
    state_df = shop.spark.read.format("statestore").load(f"{folder}/checkpoint")
    assert {row.key.customer_id for row in state_df.collect()} == {"c1", "c4"}

    runner.deliver(
        make_purchases("c1", 2, 2, loaded="2019-09-09")
        + make_purchases("c4", 4, loaded="2019-09-09")
    )
    runner.replay_last_batch()
    late_offers = [
        ("c1", month, date(2019, 9, 9))
        for month in (date(2019, 4, 30), date(2019, 5, 31))
    ]
    assert_same_rows(job.read(), [on_time_offer, *late_offers])
