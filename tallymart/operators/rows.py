"""Row filtering and replication for cases where the built-in DataFrame methods are expensive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_repeat, col, explode, least, lit, sequence


def _explode_copies(df: DataFrame, num_copies: Column) -> DataFrame:
    exploded = explode(array_repeat(lit(0), num_copies.cast("int")))
    return df.withColumn("_copy", exploded).drop("_copy")


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter like ``where`` but without predicate pushdown, for expensive derived columns.

    Spark pushes a filter below the projection that computes its column by inlining the full
    expression at every reference. Exploding each row into zero or one copies prevents that.
    """
    return _explode_copies(df, condition)


def repeat_rows(df: DataFrame, count_col: str, chunk: int = 100_000) -> DataFrame:
    """Repeat each row the number of times given in ``count_col``.

    Rows with more than ``chunk`` copies are expanded in chunks across multiple tasks.
    """
    num_copies = col(count_col)
    chunk_starts = sequence(
        lit(0).cast("bigint"), num_copies - 1, lit(chunk).cast("bigint")
    )
    chunks = df.filter(num_copies > chunk).withColumn("_start", explode(chunk_starts))
    chunks = chunks.repartition(*chunks.columns)
    expanded_chunks = _explode_copies(
        chunks, least(num_copies - col("_start"), lit(chunk))
    ).drop("_start")
    return _explode_copies(df.filter(num_copies <= chunk), num_copies).union(
        expanded_chunks
    )
