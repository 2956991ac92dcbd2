"""Arg-max aggregates that keep one candidate per group and break ties deterministically.

Each takes the minimum of a sort key, so it supports partial aggregation before a shuffle and can be
rolled up across grouping levels.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    array_remove,
    array_size,
    bit_count,
    bit_or,
    coalesce,
    count,
    lit,
    struct,
    when,
)


def top_purchase(price: Column, date_text: Column, article_id: Column) -> Column:
    """Return the most expensive purchase in a group, as a struct with an ``article_id`` field.

    Ties are broken by date string, then article id, ascending with nulls last. Null prices are
    ignored. Taking the minimum of several such structs gives the most expensive purchase overall.
    """
    sort_key = struct(
        (-price).alias("falling_price"),
        date_text.alias("t_dat"),
        article_id.isNull().alias("no_article"),
        article_id.alias("article_id"),
    )
    return F.min(when(price.isNotNull(), sort_key))


def most_frequent(value: Column, occurrences: Column) -> Column:
    """Return the most frequent non-null value, the lowest on a tie. Expects one row per value."""
    sort_key = struct((-occurrences).alias("falling_count"), value.alias("value"))
    return F.min(when(value.isNotNull(), sort_key))["value"]


def count_per_choice(value: Column, choices: Sequence[Column]) -> list[Column]:
    """Count the rows where ``value`` equals each of ``choices``."""
    return [count(when(value == choice, 1)) for choice in choices]


def most_frequent_choice(choices: Sequence[Column], counts: Sequence[Column]) -> Column:
    """Return the choice with the highest count, the first on a tie, or null if all counts are 0."""
    count_array = array(*counts)
    max_count = array_max(count_array)
    return when(
        max_count > 0,
        array(*choices)[(array_position(count_array, max_count) - 1).cast("int")],
    )


def count_nonzero(counts: Sequence[Column]) -> Column:
    """Count the non-zero values in ``counts``."""
    return array_size(array_remove(array(*counts), 0)).cast("bigint")


def count_distinct_choices(value: Column, choices: Sequence[Column]) -> Column:
    """Count the distinct ``choices`` in ``value`` using a bitmask. Supports up to 63 choices."""
    bits = (when(value == choice, 1 << index) for index, choice in enumerate(choices))
    return bit_count(bit_or(coalesce(*bits, lit(0).cast("bigint")))).cast("bigint")


def sum_if(condition: Column, counts: Column) -> Column:
    """Sum ``counts`` over the rows matching ``condition``, returning 0 if none match."""
    return coalesce(F.sum(when(condition, counts)), lit(0))
