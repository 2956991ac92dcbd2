"""DataFrame helpers for adding result columns to documents without shuffling their text."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    inline,
    lit,
    xxhash64,
)

from tallymart.llm.arrays import sizes_to_offsets, run_starts
from tallymart.operators.joins import filter_by_keys
from tallymart.sources.tables import Schema, schema_to_ddl

# This block size keeps working arrays cache-friendly and well within worker memory.
BLOCK_BYTES = 2 << 20

# Consumes a task's text blocks and yields one array per result column for each block.
BlockWorker = Callable[[Iterator[pa.Array]], Iterator[Sequence[pa.Array]]]


def private_name(label: str) -> str:
    """Return a temporary column name that avoids collisions with input columns."""
    return f"_{label}_{uuid.uuid5(uuid.NAMESPACE_OID, label).hex[:12]}"


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as columns, evaluating it once regardless of downstream use."""
    field_names = df.select(struct).schema[0].dataType.names
    passthrough_cols = [
        f"`{name.replace('`', '``')}`" for name in df.drop(*field_names).columns
    ]
    return df.select(*passthrough_cols, inline(array(struct)))


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to a few blocks, unless the session already configures a size.

    Each batch is copied several times on its way to Python, outside the executor's managed heap.
    """
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(config_key, None) is None:
        spark.conf.set(config_key, 2 * BLOCK_BYTES)


def iter_text_blocks(
    batches: Iterator[pa.Array], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.Array]:
    """Yield whole texts in order, in blocks of about ``block_bytes``, with nulls as empty text."""
    for batch in batches:
        offsets = sizes_to_offsets(pc.binary_length(batch).fill_null(0).to_numpy())[:-1]
        starts = run_starts(offsets // block_bytes)
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch[start:end].fill_null("")


def with_text_results(
    docs_df: DataFrame,
    worker: BlockWorker,
    result_schema: Schema,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add the columns that ``worker`` computes from blocks of the ``text`` column."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for columns in worker(iter_text_blocks(batches, block_bytes)):
            yield pa.StructArray.from_arrays(list(columns), field_names)

    field_names = list(result_schema)
    use_small_batches(docs_df.sparkSession)
    return with_struct_fields(
        docs_df,
        arrow_udf(process_batches, schema_to_ddl(result_schema))(
            col("text").cast("string")
        ),
    )


def left_join_sparse(
    df: DataFrame, join_key: Column, lookup_df: DataFrame
) -> DataFrame:
    """Left join to a materialized table with one row per ``key``, optimized for few matches.

    Only rows that may have a match are shuffled. ``df`` is scanned twice.
    """
    key_col = private_name("key")
    keys_df = lookup_df.select("key")
    value_schema = lookup_df.drop("key").schema
    keyed_df = df.withColumn(key_col, join_key).drop(*value_schema.names)
    candidates_df = filter_by_keys(keyed_df, col(key_col), keys_df)
    joined_df = candidates_df.join(
        lookup_df.withColumnRenamed("key", key_col), key_col, "left"
    ).drop(key_col)
    unmatched_df = filter_by_keys(keyed_df, col(key_col), keys_df, "anti").drop(key_col)
    return joined_df.union(
        unmatched_df.withColumns(
            {f.name: lit(None).cast(f.dataType) for f in value_schema}
        )
    )


def document_key() -> Column:
    """Return a non-null key that distinguishes different texts with the same ``doc_id``."""
    return concat_ws(":", col("doc_id").cast("string"), xxhash64("text").cast("string"))


def empty_array_if_null(array_col: Column | str) -> Column:
    """Coalesce a null array to an empty array."""
    return coalesce(array_col, array())
