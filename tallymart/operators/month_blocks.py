"""Bitmask encoding of active months, so years of a customer's history shuffle as a single row."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    posexplode_outer,
    sequence,
    transform,
    when,
)

from tallymart.functions.dates import month_diff, shift_month

_BLOCK_MONTHS = 64
_EPOCH_DATE = date(1970, 1, 1)


def with_month_bit(df: DataFrame) -> DataFrame:
    """Add the 64-month ``month_block`` containing ``part_date``, and its ``month_bit`` mask."""
    month_index = month_diff(col("part_date"), lit(_EPOCH_DATE))
    offset = pmod(month_index, lit(_BLOCK_MONTHS))
    mask = call_function("shiftleft", lit(1).cast("bigint"), offset)
    return df.withColumns({"month_block": month_index - offset, "month_bit": mask})


def explode_month_blocks(blocks: DataFrame, total_cols: Collection[str]) -> DataFrame:
    """Explode each customer's ``month_block`` into a ``part_date`` row per set ``month_bits`` bit.

    Rows are repartitioned by customer before exploding. Only the first month of each block keeps
    the ``total_cols`` values, to avoid double counting. A row with a null block yields a single
    row with a null month.
    """
    block_start = col("month_block")
    offsets = sequence(lit(0), lit(_BLOCK_MONTHS - 1))
    active_offsets = F.filter(
        offsets, lambda offset: bit_get("month_bits", offset) == 1
    )
    months = transform(
        active_offsets,
        lambda offset: shift_month(lit(_EPOCH_DATE), block_start + offset),
    )
    exploded_months = posexplode_outer(when(block_start.isNotNull(), months)).alias(
        "_place", "part_date"
    )
    is_first = coalesce("_place", lit(0)) == 0
    return (
        blocks.repartition("customer_id")
        .select("*", exploded_months)
        .withColumns({name: when(is_first, col(name)) for name in total_cols})
        .drop("month_block", "month_bits", "_place")
    )
