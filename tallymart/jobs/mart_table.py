"""Storage for a single-currency mart and its side output of unconverted purchases."""

from __future__ import annotations

from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when

from tallymart.functions.dates import in_months, parse_month_end
from tallymart.functions.money import currency_code
from tallymart.operators.conversion import failure_reason, with_price
from tallymart.session import short_scans
from tallymart.sources.filesystem import join_path
from tallymart.sources.month_table import MonthTable
from tallymart.sources.scratch import cached
from tallymart.sources.tables import Schema

UNCONVERTED_PURCHASES = {
    "part_date": "date",
    "t_dat": "string",
    "customer_id": "string",
    "article_id": "string",
    "price": "string",
    "currency": "string",
    "current_exchange_rate": "string",
    "reason": "string",
}

_MART_MARKER = "_MART"
_UNCONVERTED = "unconverted"


class ResultsFolderMismatchError(ValueError):
    """The results folder contains a different table, or the same mart in another currency."""


class UnconvertedPurchasesError(ValueError):
    """A purchase could not be converted to the mart's currency in strict mode."""


class MartTable(MonthTable):
    """A month-partitioned mart. The first write adds a marker file that locks out other marts.

    Each partition keeps its side output in a hidden subfolder, so any Parquet reader can read the mart.
    """

    def __init__(
        self, spark: SparkSession, root: str, kind: str, schema: Schema, currency: str
    ):
        super().__init__(spark, root, schema)
        self.currency = currency_code(currency)
        self._label = {"mart": kind, "currency": self.currency}
        self._stored_label = self._files.read_note(join_path(root, _MART_MARKER))
        is_unused = self._stored_label is None and self.is_blank()
        if not is_unused and self._stored_label != self._label:
            found = self._stored_label or "another table"
            raise ResultsFolderMismatchError(f"{root} holds {found}, not {self._label}")

    def unconverted(self, months: Collection[date | str] | None = None) -> DataFrame:
        """Read the side output of purchases that failed currency conversion, with the reason."""
        return self.read_side(_UNCONVERTED, UNCONVERTED_PURCHASES, months)

    @contextmanager
    def converting(
        self,
        purchases: DataFrame,
        months: Collection[date],
        strict: bool,
        activity_months: Collection[date] = (),
    ) -> Iterator[tuple[DataFrame, dict[str, DataFrame]]]:
        """Convert and cache the purchases in ``months`` for both the mart and its side output.

        Yields the purchases with ``part_date`` and ``dm_price``, and the side output of failed
        conversions to pass to ``replace``. In strict mode a failure raises before anything is
        written. Purchases in ``activity_months`` are included only to track customer activity.
        """
        t_dat = col("t_dat")
        needs_conversion = in_months(t_dat, months) if activity_months else lit(True)
        filtered_df = purchases.filter(in_months(t_dat, [*months, *activity_months]))
        filtered_df = filtered_df.withColumn(
            "current_exchange_rate",
            when(needs_conversion, col("current_exchange_rate")),
        )
        failure_details = struct(
            "price",
            "currency",
            "current_exchange_rate",
            failure_reason().alias("reason"),
        )
        converted_df = with_price(filtered_df, self.currency, "dm_price").select(
            parse_month_end(t_dat).alias("part_date"),
            "t_dat",
            "customer_id",
            "article_id",
            "dm_price",
            when(needs_conversion & col("dm_price").isNull(), failure_details).alias(
                "failure"
            ),
        )
        with cached(converted_df):
            failed_df = converted_df.filter(col("failure").isNotNull()).select(
                "*", "failure.*"
            )
            failed_df = failed_df.select(*UNCONVERTED_PURCHASES)
            if strict and (example := failed_df.first()):
                raise UnconvertedPurchasesError(
                    f"No {self.currency} price for {example.asDict()}"
                )
            yield converted_df, {_UNCONVERTED: failed_df}

    def _stage(
        self,
        df: DataFrame,
        cleared_partitions: set[str],
        side_outputs: Mapping[str, DataFrame],
    ) -> list[str]:
        # Each scan task sorts its entire input to find the most expensive purchases.
        with short_scans(self.spark):
            return super()._stage(df, cleared_partitions, side_outputs)

    def _before_write(self) -> None:
        if self._stored_label is None:
            self._files.write_note(join_path(self.root, _MART_MARKER), self._label)
            self._stored_label = self._label
