"""Shared streaming components: the file source, checkpointing and idempotent appends."""

from __future__ import annotations

import uuid
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from tallymart.sources.filesystem import HadoopFileSystem, join_path
from tallymart.sources.tables import (
    TABLE_SCHEMAS,
    Schema,
    schema_to_ddl,
    create_empty_dataframe,
)


def read_table_stream(
    spark: SparkSession,
    landing_folder: str,
    table: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files recursively from ``landing_folder`` using the schema of ``table``."""
    reader = spark.readStream.schema(schema_to_ddl(TABLE_SCHEMAS[table])).option(
        "recursiveFileLookup", True
    )
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_folder)


def deliver(
    df: DataFrame, landing_folder: str, name: str, rows_per_file: int = 0
) -> None:
    """Atomically publish ``df`` as the new subfolder ``name`` of ``landing_folder``.

    The data is written to a hidden folder that streams ignore, then renamed once complete.
    """
    staging_folder = join_path(landing_folder, f"_arriving-{uuid.uuid4().hex}")
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(staging_folder)
    HadoopFileSystem(df.sparkSession, landing_folder).move(
        staging_folder, join_path(landing_folder, name)
    )


class StreamJob(ABC):
    """Base class for streaming jobs that store their outputs and checkpoint in one ``folder``.

    A job restarted on the same folder resumes from its checkpoint. Spark may then replay the last
    micro-batch, so ``write_batch`` must be idempotent.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def start(self, stream_df: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start the streaming query, passing ``trigger`` to ``DataStreamWriter.trigger``."""
        writer = self.transform(stream_df).writeStream.outputMode("update")
        writer = writer.option(
            "checkpointLocation", join_path(self.folder, "checkpoint")
        )
        if trigger:
            writer = writer.trigger(**trigger)
        return writer.foreachBatch(self.write_batch).start()

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Transform the input stream before its micro-batches are passed to ``write_batch``."""
        return stream_df

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the outputs with one micro-batch."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the job's current output."""


class BatchLog:
    """An append-only Parquet table in which a replayed batch overwrites its own partitions."""

    def __init__(self, spark: SparkSession, root: str, schema: Schema):
        self.spark = spark
        self.root = root
        self.schema = schema
        self._months = ["part_date"] if "part_date" in schema else []

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write one batch, partitioned by ``part_date`` (if in the schema) and ``batch_id``."""
        df = df.select(*self.schema).hint("rebalance", *self._months)
        writer = df.withColumn("batch_id", lit(batch_id)).write
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self.root, mode="overwrite", partitionBy=[*self._months, "batch_id"]
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read all batches, or only those with a batch ID less than ``before``."""
        if not HadoopFileSystem(self.spark, self.root).exists(self.root):
            return create_empty_dataframe(self.spark, self.schema)
        df = self.spark.read.schema(
            schema_to_ddl({**self.schema, "batch_id": "bigint"})
        ).parquet(self.root)
        if before is not None:
            df = df.filter(col("batch_id") < before)
        return df.select(*self.schema)
