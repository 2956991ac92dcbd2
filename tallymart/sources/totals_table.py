"""An incremental totals table whose update cost scales with the batch size."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tallymart.sources.filesystem import HadoopFileSystem, join_path
from tallymart.sources.tables import Schema, schema_to_ddl, create_empty_dataframe

_RUN_METADATA_FILE = "_RUN"


class TotalsTable:
    """Partial aggregates stored in a few Parquet runs and merged on read by ``combine``.

    ``combine`` must return one row per key and give the same result on already combined rows.
    Runs use tiered compaction, as in an LSM tree. Each batch is a level-0 run, and the
    ``fan_in``-th run of a level is merged with the others into one run of the next level. A row is
    therefore rewritten about once per level, and a read opens fewer than ``fan_in`` runs per level.

    Each run is written to an unused folder and committed by its metadata file. Only one writer is
    supported at a time. Reading or writing with a different ``label`` raises an error.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: Schema,
        combine: Callable[[DataFrame], DataFrame],
        label: str = "",
        fan_in: int = 8,
    ):
        self.spark = spark
        self.root = root
        self.schema = schema
        self._combine = combine
        self._layout = {"label": label, "fan_in": fan_in}
        self._files = HadoopFileSystem(spark, root)

    def read(self) -> DataFrame:
        """Read the current totals. They remain valid until the second ``add`` after this call."""
        return self._combine(self._runs(self._digits(self._note()["batches"]))).select(
            *self.schema
        )

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        """Add a batch's partial aggregates, skipping a replay of the last committed batch."""
        metadata = self._note()
        if metadata["batch_id"] == batch_id:
            return
        run_counts = [*self._digits(metadata["batches"]), 0]
        level = next(
            n
            for n, count in enumerate(run_counts)
            if count + 1 < self._layout["fan_in"]
        )
        run_df = batch_df.select(*self.schema)
        if level:
            run_df = self._combine(run_df.union(self._runs(run_counts[:level]))).select(
                *self.schema
            )
        folder = self._folder(level, run_counts[level])
        run_df.write.parquet(folder, mode="overwrite")
        metadata |= {"batches": metadata["batches"] + 1, "batch_id": batch_id}
        self._files.write_note(join_path(folder, _RUN_METADATA_FILE), metadata)

    def _folder(self, level: int | str, run: int | str) -> str:
        return join_path(self.root, f"level-{level}-run-{run}")

    def _digits(self, batch_count: int) -> list[int]:
        """Return the number of active runs per level, starting at level 0."""
        run_counts = []
        while batch_count:
            batch_count, run_count = divmod(batch_count, self._layout["fan_in"])
            run_counts.append(run_count)
        return run_counts

    def _runs(self, run_counts: list[int]) -> DataFrame:
        folders = [
            self._folder(level, n)
            for level, count in enumerate(run_counts)
            for n in range(count)
        ]
        if not folders:
            return create_empty_dataframe(self.spark, self.schema)
        return self.spark.read.schema(schema_to_ddl(self.schema)).parquet(*folders)

    def _note(self) -> dict[str, Any]:
        paths = self._files.glob(join_path(self._folder("*", "*"), _RUN_METADATA_FILE))
        metadata_entries = filter(None, map(self._files.read_note, paths))
        default_metadata = {"batches": 0, "batch_id": None, "layout": self._layout}
        metadata = max(
            metadata_entries,
            key=lambda entry: entry["batches"],
            default=default_metadata,
        )
        if metadata["layout"] != self._layout:
            raise ValueError(
                f"{self.root} holds {metadata['layout']}, not {self._layout}"
            )
        return metadata
