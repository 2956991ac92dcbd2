"""Connected components for mostly star-shaped graphs, such as graphs of duplicate pairs.

Every edge points from a node to a parent with a smaller id. Each iteration redirects edges to
their grandparent (pointer jumping) and links a node's other parents to its minimum parent. Path
lengths halve per iteration. At convergence, each component is a star rooted at its minimum node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, greatest, least, lit, when

from tallymart.sources.scratch import staged


def _link_to_min_parent(edges_df: DataFrame) -> DataFrame:
    """Link each node and its other parents to its minimum parent, flagging its edge as ``own``."""
    parent = col("parent")
    min_parent = col("lowest")
    by_edge = edges_df.repartition("node").groupBy("node", "parent")
    edges_df = by_edge.agg(bool_or("moved").alias("moved"))
    edges_df = edges_df.withColumn(
        "lowest", F.min(parent).over(Window.partitionBy("node"))
    )
    return edges_df.select(
        when(parent == min_parent, col("node")).otherwise(parent).alias("node"),
        min_parent.alias("parent"),
        (parent == min_parent).alias("own"),
        (col("moved") | (parent != min_parent)).alias("moved"),
    )


def find_component_roots(links_df: DataFrame) -> DataFrame:
    """Map each non-root ``node`` in an edge list to ``root``, the minimum node of its component.

    Each iteration is materialized, so losing an executor recomputes only part of one iteration.
    A root's children are never grouped together: they share a key only in a join, where adaptive
    query execution splits skewed partitions.
    """
    pairs_df = links_df.toDF("one", "other").filter("one != other")
    edges_df = pairs_df.select(
        greatest("one", "other").alias("node"),
        least("one", "other").alias("parent"),
        lit(True).alias("moved"),
    )
    edges_df = staged(_link_to_min_parent(edges_df))
    while edges_df.filter("moved").count():
        parents_df = (
            edges_df.filter("own").select("node", "parent").toDF("parent", "up")
        )
        grandparent = col("up")
        redirected_df = edges_df.join(parents_df, "parent", "left").select(
            "node",
            coalesce(grandparent, "parent").alias("parent"),
            grandparent.isNotNull().alias("moved"),
        )
        edges_df = staged(_link_to_min_parent(redirected_df))
    return edges_df.select("node", col("parent").alias("root"))
