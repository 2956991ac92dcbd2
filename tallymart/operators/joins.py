"""Join operators for nullable or skewed join keys."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    concat_ws,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    xxhash64,
)

# Number of 64-bit words in the key filter bitmap. Keeps its broadcast under about 16 MB.
_FILTER_WORDS = 1 << 18

# Maximum size of a hot key's salt bucket, as a fraction of an average shuffle partition.
_PART_FRACTION = 0.25

# Per-row overhead in a join hash table, on top of the string length of the row's values.
_HASHED_ROW_BYTES = 64

# Size limits for a broadcast lookup: a fraction of the smallest heap, and an absolute cap.
_HEAP_FRACTION = 1 / 8
_BROADCAST_BYTES = 512 << 20

# Approximate number of tasks that may build hash tables concurrently on one executor.
_TASKS_PER_HEAP = 8


def _get_hash_table_budget_bytes(spark: SparkSession) -> float:
    """Return the per-node memory budget for a lookup's hash table, in bytes."""
    is_local = spark.sparkContext.master.split("[")[0] == "local"
    heap_sizes = []
    for role in ["driver"] if is_local else ["driver", "executor"]:
        setting = spark.conf.get(f"spark.{role}.memory", "1g").lower()
        amount, unit = re.match(r"\s*(\d+)([bkmgtp]?)", setting).groups()
        heap_sizes.append(int(amount) * 1024 ** "bkmgtp".index(unit or "m"))
    return min(min(heap_sizes) * _HEAP_FRACTION, _BROADCAST_BYTES)


def _estimate_hash_table_bytes(lookup: DataFrame) -> int:
    row_text = concat_ws("", *(col(name).cast("string") for name in lookup.columns))
    return lookup.agg(F.sum(octet_length(row_text) + _HASHED_ROW_BYTES)).first()[0] or 0


def choose_join_strategy(lookup: DataFrame) -> str:
    """Choose a join hint for ``lookup`` based on the measured size of its columns.

    Spark estimates the size from the whole table's files, so it shuffles and sorts the other side
    even when the selected columns would easily fit in memory. Return ``broadcast`` if the lookup
    fits and the session has not disabled broadcasts. Otherwise return ``shuffle_hash`` if its
    partitions fit, which avoids sorting the other side, or else ``merge``, which can spill to disk.
    """
    spark = lookup.sparkSession
    size = _estimate_hash_table_bytes(lookup)
    budget = _get_hash_table_budget_bytes(spark)
    if size <= budget and not spark.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-"):
        return "broadcast"
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        "shuffle_hash" if size / num_partitions <= budget / _TASKS_PER_HEAP else "merge"
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner, left or semi join on the shared columns ``keys``, treating nulls as equal."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def splittable_join(rows: DataFrame, lookup: DataFrame, *keys: str) -> DataFrame:
    """Inner join to a ``lookup`` with one row per key, allowing skewed partitions to be split.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from a
    shuffle and no later step relies on the partitioning. Aggregating by the join key before or
    after the join prevents that. Adding a hash to the join keys forces a dedicated shuffle.
    """
    rows, lookup = (
        df.withColumn("_key_hash", xxhash64(*keys)) for df in (rows, lookup)
    )
    return rows.join(lookup, [*keys, "_key_hash"]).drop("_key_hash")


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    like: DataFrame | None = None,
) -> DataFrame:
    """Inner or left join that salts the hot keys of ``rows``, including null, to reduce skew.

    An extra pass over the key columns detects the hot keys. Each exceeds a fixed fraction of a
    partition, so their number is bounded by the partition count and the list can be broadcast.
    Their rows are salted with a hash of all columns, and matching ``lookup`` rows are replicated to
    every salt bucket. ``like`` is an optional DataFrame with the same keys as ``rows`` that is
    cheaper to scan for the detection pass.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_hash = xxhash64(*keys)
    num_buckets = coalesce("_parts", lit(1))
    key_counts = (
        (rows if like is None else like).groupBy(key_hash.alias("_hot_key")).count()
    )
    rows_per_bucket = (
        key_counts.select(F.sum("count")).scalar() / num_partitions * _PART_FRACTION
    )
    required_buckets = least(ceil(col("count") / rows_per_bucket), col("count"))
    hot_keys = broadcast(
        key_counts.select("_hot_key", required_buckets.alias("_parts")).filter(
            "_parts > 1"
        )
    )

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.join(hot_keys, key_hash == col("_hot_key"), "left")
        return joined.select(*df.columns, salt.alias("_salt"))

    salted_rows = with_salt(rows, pmod(xxhash64(*rows.columns), num_buckets))
    replicated_lookup = with_salt(
        lookup, explode(sequence(lit(0).cast("bigint"), num_buckets - 1))
    )
    return salted_rows.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def filter_by_keys(
    rows: DataFrame, key: Column, keys: DataFrame, how: str = "semi"
) -> DataFrame:
    """Keep rows whose ``key`` may be in the single-column ``keys``, or the rest with ``"anti"``.

    This single-hash Bloom filter saves a downstream join from shuffling rows that cannot match.
    Only a fixed-size bitmap is broadcast, with one bit set per key. False positives increase with
    the number of keys, but there are no false negatives.
    """

    def get_word_index_and_mask(value: Column) -> tuple[Column, Column]:
        bit_index = pmod(xxhash64(value), lit(64 * _FILTER_WORDS))
        mask = call_function(
            "shiftleft", lit(1).cast("bigint"), (bit_index % 64).cast("int")
        )
        return shiftright(bit_index, 6), mask

    word_index, mask = get_word_index_and_mask(keys[0])
    bitmap = keys.groupBy(word_index.alias("_filter_word")).agg(
        bit_or(mask).alias("_filter_bits")
    )
    word_index, mask = get_word_index_and_mask(key)
    is_set = (word_index == bitmap["_filter_word"]) & (
        mask.bitwiseAND(bitmap["_filter_bits"]) != 0
    )
    return rows.join(broadcast(bitmap), is_set, how)


def sparse_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Run a ``left`` or ``left_semi`` ``null_safe_join`` where few rows match ``lookup``.

    Only candidate matches are shuffled, even when the lookup is too large to broadcast. Both
    inputs are scanned more than once, so they should be materialized tables.
    """
    key_hash = xxhash64(*keys)
    joined = null_safe_join(
        filter_by_keys(rows, key_hash, lookup.select(key_hash)), lookup, keys, how
    )
    if how == "left_semi":
        return joined
    unmatched = filter_by_keys(rows, key_hash, lookup.select(key_hash), "anti")
    return joined.unionByName(unmatched, allowMissingColumns=True)
