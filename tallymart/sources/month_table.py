"""A month-partitioned Parquet table whose partitions can be overwritten independently."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Collection, Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallymart.months import month_end
from tallymart.sources.filesystem import HadoopFileSystem, join_path
from tallymart.sources.scratch import staged, step_folder
from tallymart.sources.tables import (
    Schema,
    schema_to_ddl,
    create_empty_dataframe,
    collect_distinct_months,
)

COMPLETE_MARKER = "_COMPLETE"
_PARTITION_PREFIX = "part_date="
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"

MonthListener = Callable[[date], None]

_log = logging.getLogger(__name__)


def _format_partition_value(month: date | str) -> str:
    return month_end(month).isoformat()


def _folder(parent: str, partition: str, *path_parts: str) -> str:
    return join_path(parent, _PARTITION_PREFIX + partition, *path_parts)


class MonthTable:
    """A single-writer Parquet table partitioned by ``part_date``.

    New partitions are written to ``_staging``, which Parquet readers skip. Side outputs are stored
    in the partition folder, which is committed by a marker file and published by a rename. A
    committed but unpublished partition is read from staging, and the next write publishes it.
    After a failure at any step, a partition and its side outputs are either all old or all new.

    Replaced partitions are moved to ``_superseded`` and never deleted automatically; clean up that
    folder according to your retention policy.
    """

    def __init__(self, spark: SparkSession, root: str, schema: Schema):
        self.spark = spark
        self.root = root
        self.schema = schema
        self._staging = join_path(root, "_staging")
        self._files = HadoopFileSystem(spark, root)

    def folder_of(self, month: date | str, staging: bool = False) -> str:
        """Return the published or staging partition folder for ``month``."""
        return _folder(
            self._staging if staging else self.root, _format_partition_value(month)
        )

    def months(self) -> list[date]:
        """Return the committed months, oldest first, including empty ones."""
        return sorted(
            map(date.fromisoformat, self._current().keys() - {_NULL_PARTITION_VALUE})
        )

    def is_blank(self) -> bool:
        """Return whether the table has no partitions, not even incomplete ones."""
        return not self._partitions(self.root) and not self._committed()

    def read(self, months: Collection[date | str] | None = None) -> DataFrame:
        """Read all committed partitions, or those in ``months`` without listing other data files."""
        return self._read(self.schema, months)

    def read_side(
        self, name: str, schema: Schema, months: Collection[date | str] | None = None
    ) -> DataFrame:
        """Read side output ``name`` from all committed partitions, or from those in ``months``."""
        return self._read(schema, months, "_side", name)

    def replace(
        self,
        df: DataFrame,
        months: Collection[date | str],
        side_outputs: Mapping[str, DataFrame] | None = None,
        on_stored: MonthListener | None = None,
    ) -> None:
        """Overwrite exactly ``months`` and their side outputs. Months with no rows become empty.

        Partitions are written in one pass and committed oldest first, so no month is committed
        before one it depends on. ``on_stored`` is called for each month once it is published.
        """
        month_filter = col("part_date").isin([month_end(month) for month in months])
        side_outputs = {
            name: side_df.filter(month_filter)
            for name, side_df in (side_outputs or {}).items()
        }
        for partition in self._stage(
            df.filter(month_filter),
            set(map(_format_partition_value, months)),
            side_outputs,
        ):
            self._files.touch(_folder(self._staging, partition, COMPLETE_MARKER))
            self._publish(partition)
            if on_stored is not None:
                on_stored(date.fromisoformat(partition))

    def replace_all(self, df: DataFrame) -> None:
        """Atomically overwrite the table. Rows with a null month go to the default partition."""
        self._replace_together(df, self._partitions(self.root) | self._committed())

    def upsert(self, updates_df: DataFrame, key_columns: Sequence[str]) -> None:
        """Upsert ``updates_df``, matching on ``key_columns`` with null-safe equality.

        Only the affected partitions are rewritten, in a single atomic commit.
        """
        self.recover()
        if incomplete_partitions := sorted(
            self._partitions(self.root) - self._current().keys()
        ):
            raise RuntimeError(
                f"Rebuild the half-written months {incomplete_partitions} of {self.root} first"
            )
        with step_folder(self.spark, "upsert") as folder:
            updates_df = staged(
                updates_df.select(*self.schema), join_path(folder, "changes")
            )
            if months := collect_distinct_months(updates_df):
                existing_df = self.read(months)
                join_condition = [
                    existing_df[name].eqNullSafe(updates_df[name])
                    for name in key_columns
                ]
                self._replace_together(
                    existing_df.join(updates_df, join_condition, "anti").union(
                        updates_df
                    ),
                    set(),
                )

    def recover(self) -> None:
        """Publish any partitions that an interrupted write committed but left in staging.

        Every write runs this first. A job that derives new rows from existing ones should call it
        before reading, so that its input files are not moved while it runs.
        """
        for partition in sorted(self._committed()):
            self._files.touch(_folder(self._staging, partition, COMPLETE_MARKER))
            self._publish(partition)

    def _before_write(self) -> None:
        """Hook called before every write, for subclasses that store metadata with the table."""

    def _replace_together(self, df: DataFrame, required_partitions: set[str]) -> None:
        self._stage(df, required_partitions, {})
        self._files.touch(join_path(self._staging, COMPLETE_MARKER))
        self.recover()

    def _stage(
        self,
        df: DataFrame,
        required_partitions: set[str],
        side_outputs: Mapping[str, DataFrame],
    ) -> list[str]:
        """Stage ``df`` and its side outputs, and return the sorted partition values.

        Any of ``required_partitions`` without rows is staged as an empty partition.
        """

        def write_partitioned(output_df: DataFrame, folder: str) -> None:
            # Rebalance to produce few, evenly sized files regardless of partition size.
            writer = output_df.hint("rebalance", "part_date").write
            writer = writer.option("partitionOverwriteMode", "static")
            writer.parquet(folder, mode="overwrite", partitionBy="part_date")

        self.recover()
        self._before_write()
        write_partitioned(df.select(*self.schema), self._staging)
        for partition in required_partitions - self._partitions(self._staging):
            empty_df = create_empty_dataframe(self.spark, self.schema).drop("part_date")
            empty_df.write.parquet(_folder(self._staging, partition))
        for name, side_df in side_outputs.items():
            side_folder = join_path(self._staging, f"_{name}")
            write_partitioned(side_df, side_folder)
            for partition in self._partitions(side_folder):
                target = _folder(self._staging, partition, "_side", name)
                self._files.move(_folder(side_folder, partition), target)
        return sorted(self._partitions(self._staging))

    def _publish(self, partition: str) -> None:
        target = _folder(self.root, partition)
        if self._files.exists(target):
            version = f"{partition}-{time.time_ns()}"
            self._files.move(target, join_path(self.root, "_superseded", version))
        self._files.move(_folder(self._staging, partition), target)
        _log.info("Stored %s", target)

    def _partitions(self, parent: str, *path_parts: str) -> set[str]:
        """Return the partition values in ``parent``, optionally only those containing a subpath."""
        paths = self._files.glob(_folder(parent, "*", *path_parts))
        return {
            path.rpartition(_PARTITION_PREFIX)[2].partition("/")[0] for path in paths
        }

    def _committed(self) -> set[str]:
        """Return the staged partitions committed by their own marker or a staging-level marker."""
        if self._files.exists(join_path(self._staging, COMPLETE_MARKER)):
            return self._partitions(self._staging)
        return self._partitions(self._staging, COMPLETE_MARKER)

    def _current(self) -> dict[str, str]:
        """Map each committed partition to the parent folder of its current version."""
        published = dict.fromkeys(
            self._partitions(self.root, COMPLETE_MARKER), self.root
        )
        return published | dict.fromkeys(self._committed(), self._staging)

    def _read(
        self, schema: Schema, months: Collection[date | str] | None, *path_parts: str
    ) -> DataFrame:
        locations = self._current()
        requested = (
            locations.keys()
            if months is None
            else set(map(_format_partition_value, months))
        )
        dfs = []
        for parent in sorted(set(locations.values())):
            partitions = sorted(self._partitions(parent, *path_parts) & requested)
            if folders := [
                _folder(parent, p, *path_parts)
                for p in partitions
                if locations.get(p) == parent
            ]:
                reader = self.spark.read.schema(schema_to_ddl(schema)).option(
                    "basePath", parent
                )
                dfs.append(reader.parquet(*folders).select(*schema))
        return (
            reduce(DataFrame.union, dfs)
            if dfs
            else create_empty_dataframe(self.spark, schema)
        )
