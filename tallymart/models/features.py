"""Feature tables and vector helpers shared across models."""

from __future__ import annotations

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    from_json,
    lit,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import StructType

from tallymart.operators.customer_months import filter_identified_purchases
from tallymart.operators.masters import with_product_group

# Models hold parameters for every product group in one process, so cardinality is checked first.
MAX_GROUPS = 1000


def check_group_count(articles: DataFrame) -> None:
    """Raise ``ValueError`` if there are more than ``MAX_GROUPS`` distinct product groups."""
    count = articles.select("product_group_name").distinct().count()
    if count > MAX_GROUPS:
        raise ValueError(
            f"{count} product groups are more than {MAX_GROUPS}; clean their names"
        )


def sparse_vector(size: int, entries: Column) -> Column:
    """Build a sparse MLlib vector from an array of ``(index, value)`` structs with unique indices.

    Spark has no built-in function for this, but can parse one from JSON without leaving the JVM.
    """
    sorted_entries = sort_array(entries)
    vector = struct(
        lit(0).alias("type"),
        lit(size).alias("size"),
        sorted_entries["index"].alias("indices"),
        sorted_entries["value"].alias("values"),
    )
    vector_json = to_json(struct(vector.alias("vector")))
    return from_json(vector_json, StructType().add("vector", VectorUDT()))["vector"]


def group_profiles(purchases: DataFrame, articles: DataFrame) -> DataFrame:
    """Compute each identified buyer's ``grouped_rows`` and ``profile``, ignoring dates and prices.

    A profile is an array of ``(group, share)`` structs sorted by group name, with one entry per
    product group purchased. It is empty if none of the buyer's articles has a group.
    """
    group = col("product_group_name")
    enriched = with_product_group(filter_identified_purchases(purchases), articles)
    counts = enriched.groupBy("customer_id", group).count()
    entry = when(group.isNotNull(), struct(group.alias("group"), "count"))
    buyers = counts.groupBy("customer_id").agg(
        F.sum(entry["count"]).alias("grouped_rows"), collect_list(entry).alias("counts")
    )
    shares = transform(
        sort_array("counts"),
        lambda item: struct(
            item["group"].alias("group"),
            (item["count"] / col("grouped_rows")).alias("share"),
        ),
    )
    return buyers.select("customer_id", "grouped_rows", shares.alias("profile"))
