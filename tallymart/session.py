"""SparkSession builders and settings tuned for the jobs, which also run on any other session."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

from tallymart.sources.filesystem import HadoopFileSystem

# Static settings that must be set before the session starts.
_STARTUP_SETTINGS = {
    # Delete checkpoint files once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Default settings; cluster and user configuration take precedence.
_DEFAULTS = {
    # Split skewed join partitions even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let adaptive query execution resize the partitions of cached plans too.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Keep streaming state on disk so that it can exceed executor memory.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

# Pruning and partial aggregation reduce this much input to a moderately sized shuffle partition.
_INPUT_BYTES_PER_PARTITION = 1 << 30

# Purchases expand to about 20x their Parquet size while a task sorts them.
_SORTED_SCAN_BYTES = 32 << 20


def _set_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> None:
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The master and resources come from ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name)
    spark = builder.config(map={**_STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    _set_defaults(spark, _DEFAULTS)
    return spark


def estimate_shuffle_partitions(input_bytes: int, cores: int) -> int:
    """Estimate the partition count needed to use all cores and fit each partition in memory.

    Overestimating is cheap because adaptive query execution coalesces small partitions.
    """
    return max(2 * cores, math.ceil(input_bytes / _INPUT_BYTES_PER_PARTITION))


def configure_shuffle_partitions(spark: SparkSession, input_dir: str) -> None:
    """Set the shuffle partition count from the input size, unless it is already configured."""
    input_bytes = HadoopFileSystem(spark, input_dir).size(input_dir)
    num_partitions = estimate_shuffle_partitions(
        input_bytes, spark.sparkContext.defaultParallelism
    )
    _set_defaults(spark, {"spark.sql.shuffle.partitions": str(num_partitions)})


@contextmanager
def short_scans(spark: SparkSession) -> Iterator[None]:
    """Temporarily reduce the file split size so that tasks can sort their rows without spilling.

    A split size configured by the cluster or the user is left unchanged.
    """
    key = "spark.sql.files.maxPartitionBytes"
    if spark.conf.get(key, None) is not None:
        yield
        return
    spark.conf.set(key, str(_SORTED_SCAN_BYTES))
    try:
        yield
    finally:
        spark.conf.unset(key)


def build_local_session(
    app_name: str, cores: int | str = "*", memory: str = "8g"
) -> SparkSession:
    """Build a local session with minimal logging, for tests and trial runs."""
    spark = build_session(
        app_name,
        {
            "spark.master": f"local[{cores}]",
            "spark.driver.memory": memory,
            # Local files are cheap to open, so even files of a few megabytes are worth splitting.
            "spark.sql.files.openCostInBytes": "256k",
            "spark.sql.session.timeZone": "UTC",
            "spark.sql.shuffle.partitions": str(cores) if str(cores).isdigit() else "8",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark
