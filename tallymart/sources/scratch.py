"""Scratch storage for intermediate results that must survive executor loss.

Results are stored in the shared folder configured by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallymart.sources.filesystem import HadoopFileSystem, join_path


def _get_local_scratch_folder(spark: SparkSession) -> str:
    parent = f"file:{tempfile.gettempdir()}"
    return HadoopFileSystem(spark, parent).session_folder(parent, "tallymart")


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, which must be configured except in local mode."""
    context = spark.sparkContext
    configured_folder = spark.conf.get("spark.checkpoint.dir", None)
    if context.getCheckpointDir() is None:
        if configured_folder is None and context.master.split("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        context.setCheckpointDir(configured_folder or _get_local_scratch_folder(spark))
    return configured_folder or context.getCheckpointDir()


def session_folder(spark: SparkSession, label: str) -> str:
    """Create a shared temporary folder that is deleted when the application exits."""
    parent = get_checkpoint_folder(spark)
    return HadoopFileSystem(spark, parent).session_folder(parent, label)


def step_folder(spark: SparkSession, label: str) -> AbstractContextManager[str]:
    """Create a shared temporary folder that is deleted when the ``with`` block succeeds."""
    parent = get_checkpoint_folder(spark)
    return HadoopFileSystem(spark, parent).step_folder(parent, label)


def checkpoint_dataframe(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to materialize the DataFrame and truncate its lineage."""
    get_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


def staged(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``rows`` to Parquet and read them back. The default path is deleted on application exit.

    Use this for a derived table that is joined to a large one. Spark then knows its actual size: it
    broadcasts the table only below the session's broadcast threshold, and otherwise shuffles both
    sides, which lets adaptive query execution split skewed partitions. That optimization does not
    apply to a join fed directly by an aggregation on the join key.
    """
    spark = rows.sparkSession
    path = path or join_path(session_folder(spark, "staged"), "rows")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def latest_only(
    spark: SparkSession, label: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that stages each iteration's result, then deletes the previous one."""
    with ExitStack() as stack:

        def stage_iteration(rows: DataFrame) -> DataFrame:
            with stack.pop_all():
                folder = stack.enter_context(step_folder(spark, label))
                return staged(rows, join_path(folder, "rows"))

        yield stage_iteration


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse within a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
