"""Exact ranks, running totals and quantiles for groups of any size.

A standard window function sorts each group in a single task. These operators produce the same
results while distributing large groups across multiple tasks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.types import DataType, DecimalType

from tallymart.sources.scratch import checkpoint_dataframe


def get_top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows per group by ``order_by``, numbered from 1 in ``rank_col``.

    Spark applies the limit in each task before the shuffle, as long as it does not exceed
    ``spark.sql.optimizer.windowGroupLimitThreshold``, so no task receives an entire large group.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= limit)


def _get_lossless_sum_type(data_type: DataType) -> DataType:
    """Return a type for lossless addition, since Spark rounds the sum of two 38-digit decimals."""
    return (
        DecimalType(37, data_type.scale)
        if isinstance(data_type, DecimalType)
        else data_type
    )


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column],
    measures: Sequence[str] = (),
) -> DataFrame:
    """Add row numbers and running totals of ``measures`` per group, sorted by ``order_by``.

    Adds ``position`` (1-based) and ``group_size``, plus ``running_<measure>`` (including the
    current row) and ``total_<measure>`` for each measure. ``order_by`` must not produce ties. If
    ``group_cols`` is empty, all rows form one group.

    Rows are range-partitioned evenly on the sort order. Each partition is summed independently and
    offset by the subtotals of the preceding partitions, which take one row per partition and group.
    """
    measures = ["_one", *measures]
    partitioned = df.repartitionByRange(*group_cols, *order_by).withColumns(
        {
            "_slice": spark_partition_id(),
            # A struct makes the join key null-safe: structs compare equal even with null fields.
            "_group": struct(lit(0), *group_cols),
            "_one": lit(1),
        }
    )
    # Range boundaries are sampled, so checkpoint to give both passes the same partitioning.
    partitioned = checkpoint_dataframe(partitioned)

    partition_sums = partitioned.groupBy("_slice", "_group").agg(
        *(F.sum(m).alias(m) for m in measures)
    )
    group_window = Window.partitionBy("_group")
    preceding_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = partition_sums.select(
        "_slice",
        "_group",
        *(
            F.sum(name).over(preceding_window).alias(f"_before_{name}")
            for name in measures
        ),
        *(F.sum(name).over(group_window).alias(f"total_{name}") for name in measures),
    )

    running_window = Window.partitionBy("_slice", "_group").orderBy(*order_by)
    running_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    def compute_running_total(name: str) -> Column:
        sum_type = _get_lossless_sum_type(offsets.schema[f"total_{name}"].dataType)
        offset = coalesce(col(f"_before_{name}"), lit(0))
        return offset.cast(sum_type) + F.sum(name).over(running_window).cast(sum_type)

    return partitioned.join(offsets, ["_slice", "_group"]).select(
        *df.columns,
        compute_running_total("_one").alias("position"),
        col("total__one").alias("group_size"),
        *(
            compute_running_total(name).alias(f"running_{name}")
            for name in measures[1:]
        ),
        *(f"total_{name}" for name in measures[1:]),
    )


def compute_lower_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Fraction],
    weight_col: str | None = None,
) -> DataFrame:
    """Compute each named quantile ``q`` per group: the value at ascending position ``ceil(q * n)``.

    Results are exact and ignore null values. Rows are weighted by ``weight_col`` if it is given.
    """
    frequency = F.sum(weight_col) if weight_col else count("*")
    value_counts = df.groupBy(*group_cols, value_col).agg(frequency.alias("n"))
    value_counts = value_counts.filter(col(value_col).isNotNull())
    cumulative_counts = with_running_totals(
        value_counts, group_cols, [col(value_col)], ["n"]
    )

    def compute_quantile(q: Fraction) -> Column:
        reaches_quantile = (
            col("running_n") * q.denominator >= col("total_n") * q.numerator
        )
        return F.min(when(reaches_quantile, col(value_col)))

    return cumulative_counts.groupBy(*group_cols).agg(
        *(compute_quantile(q).alias(name) for name, q in quantiles.items())
    )
