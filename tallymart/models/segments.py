"""Customer segmentation: k-means on each customer's purchase shares by product group.

Centroids are initialised from the customers' top product groups, which MLlib's k-means does not
support. This makes the segments reproducible, and never worse than grouping by top group alone.
"""

from __future__ import annotations

import json
from collections import Counter, defaultdict

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    array_position,
    arrays_zip,
    col,
    count_if,
    desc,
    element_at,
    from_json,
    greatest,
    lit,
    posexplode,
    sqrt,
    struct,
    transform,
    zip_with,
)

from tallymart.models.features import check_group_count, group_profiles
from tallymart.sources.scratch import checkpoint_dataframe


def _share_sums(assignments: DataFrame) -> DataFrame:
    """Sum ``shares`` per segment and group. ``counted`` counts each customer in one group only."""
    entries = assignments.select(
        "segment", posexplode("profile").alias("place", "entry")
    )
    return entries.groupBy(
        "segment", col("entry.group").alias("product_group_name")
    ).agg(
        F.sum("entry.share").alias("shares"),
        count_if(col("place") == 0).alias("counted"),
    )


class _Centroids:
    """Centroids of the non-empty segments: one mean share per segment and product group."""

    def __init__(self, assignments: DataFrame):
        sums = _share_sums(assignments).collect()
        sizes: Counter[int] = Counter()
        for row in sums:
            sizes[row.segment] += row.counted
        self._segments = sorted(sizes)
        self._means: dict[str, list[float]] = defaultdict(lambda: [0.0] * len(sizes))
        self._squares = [0.0] * len(sizes)
        # The within-cluster sum of squares decreases by exactly as much as this increases.
        self.explained = 0.0
        for row in sorted(sums):
            index = self._segments.index(row.segment)
            mean = row.shares / sizes[row.segment]
            self._means[row.product_group_name][index] = mean
            self._squares[index] += mean * mean
            self.explained += row.shares * mean

    def _squared_distances(self) -> Column:
        """Return the squared distance to each centroid, iterating only over the row's groups."""
        means = from_json(lit(json.dumps(self._means)), "map<string,array<double>>")

        def accumulate(acc: Column, entry: Column) -> Column:
            share = entry["share"]
            group_means = means[entry["group"]]
            return zip_with(
                acc, group_means, lambda total, mean: total + share * (share - 2 * mean)
            )

        return aggregate(
            "profile", from_json(lit(str(self._squares)), "array<double>"), accumulate
        )

    def nearest(self) -> Column:
        """Return the segment whose centroid is nearest to the row's profile."""
        segments = lit(self._segments).alias("segment")
        return array_min(arrays_zip(self._squared_distances(), segments))["segment"]

    def own_distance(self) -> Column:
        """Return the distance from the row's profile to the centroid of its ``segment``."""
        position = array_position(
            lit(self._segments).cast("array<int>"), col("segment")
        )
        squared_distance = element_at(self._squared_distances(), position.cast("int"))
        return sqrt(greatest(squared_distance, lit(0.0)))


def _initial_segment(profiles: DataFrame, num_segments: int) -> Column:
    """Assign one segment to each of the most common top groups, and segment 0 to the rest."""
    sort_keys = transform(
        "profile", lambda entry: struct(-entry["share"], entry["group"].alias("group"))
    )
    top_group = array_min(sort_keys)["group"]
    counts = profiles.groupBy(top_group.alias("group")).count()
    most_common = [
        row.group
        for row in counts.orderBy(desc("count"), "group").take(num_segments - 1)
    ]
    return array_position(lit(most_common).cast("array<string>"), top_group).cast("int")


def fit_segments(
    purchases: DataFrame,
    articles: DataFrame,
    profiles_path: str,
    num_segments: int = 8,
    tolerance: float = 1e-3,
) -> DataFrame:
    """Return each customer's ``segment`` and ``distance`` from its centroid.

    Only customers who bought an article with a product group are included. The centroids are
    written to ``profiles_path``, which must not exist yet. Training stops when an iteration's
    relative improvement is less than ``tolerance``.
    """
    check_group_count(articles)
    profiles = checkpoint_dataframe(
        group_profiles(purchases, articles).filter(col("grouped_rows") > 0)
    )
    assignments = profiles.withColumn(
        "segment", _initial_segment(profiles, num_segments)
    )
    centroids = _Centroids(assignments)
    prev_explained = 0.0
    while centroids.explained > prev_explained * (1 + tolerance):
        assignments = profiles.withColumn("segment", centroids.nearest())
        centroids, prev_explained = _Centroids(assignments), centroids.explained

    segment_size = F.sum("counted").over(Window.partitionBy("segment"))
    _share_sums(assignments).select(
        "segment",
        segment_size.alias("customers"),
        "product_group_name",
        (col("shares") / segment_size).alias("mean_share"),
    ).write.parquet(profiles_path)
    return assignments.select(
        "customer_id",
        "grouped_rows",
        "segment",
        centroids.own_distance().alias("distance"),
    )
