"""Exact co-purchase counts that scale to very large baskets.

The input is always a table of memberships: one row per ``basket`` and ``article_id``. Pairing all
articles of a basket would take quadratic time, so each article's largest baskets are excluded
from the self-join and counted through lookups instead. The rest of a large basket is paired in
blocks distributed across many tasks. No basket is truncated or dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    ceil,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    stack,
    substring,
    xxhash64,
)

from tallymart.operators.joins import filter_by_keys
from tallymart.operators.purchases import with_purchase_day
from tallymart.operators.ranking import get_top_n_per_group
from tallymart.sources.scratch import checkpoint_dataframe, staged

# A basket with more articles than this is large, and is paired in blocks of about this size.
BLOCK_SIZE = 1024

_SIZE_HASH_BUCKETS = 1 << 20

_MEMBERSHIP_COLUMNS = ["basket", "article_id"]
_PAIR_COLUMNS = ["article_a", "article_b"]


def club_purchases(purchases: DataFrame, customers: DataFrame) -> DataFrame:
    """Return club members' purchased articles, with one ``basket`` key per customer and day."""
    club_members = customers.filter(col("club_member_status").isNotNull()).select(
        "customer_id"
    )
    # Pre-filter to drop the walk-in account, a heavily skewed key, before the shuffle.
    filtered = filter_by_keys(
        purchases.dropna(subset="article_id"), col("customer_id"), club_members
    )
    # A shuffle hash join holds one partition of members per task and avoids sorting the purchases.
    joined = with_purchase_day(filtered).join(
        club_members.hint("shuffle_hash"), "customer_id"
    )
    # The date has a fixed width, so the concatenated keys cannot collide.
    basket_key = concat(substring("t_dat", 1, 10), col("customer_id"))
    return joined.select(basket_key.alias("basket"), "article_id")


def club_baskets(purchases: DataFrame, customers: DataFrame) -> DataFrame:
    """Return club members' basket-article rows, deduplicated and checkpointed."""
    return checkpoint_dataframe(club_purchases(purchases, customers).distinct())


def large_baskets(members: DataFrame, threshold: int) -> DataFrame:
    """Return the staged ``basket_size`` of each basket with more than ``threshold`` articles.

    Memberships are first counted in a fixed number of hash buckets. A basket is no larger than its
    bucket, so only baskets in buckets over the threshold need an exact count.
    """
    bucketed = members.withColumn(
        "slot", pmod(xxhash64("basket"), lit(_SIZE_HASH_BUCKETS))
    )
    large_buckets = staged(
        bucketed.groupBy("slot").count().filter(col("count") > threshold)
    )
    sizes = bucketed.join(large_buckets, "slot", "left_semi").groupBy("basket").count()
    return staged(sizes.filter(col("count") > threshold).toDF("basket", "basket_size"))


class _LargeBaskets:
    """Skew handling for baskets of more than ``block_size`` articles. Usually there are none."""

    def __init__(self, members: DataFrame, block_size: int):
        self.block_size = block_size
        self.sizes = large_baskets(members, block_size)
        self.number = self.sizes.count()
        self.members = (
            staged(members.join(self.sizes, "basket")) if self.number else None
        )

    def largest(self, top_n: int) -> DataFrame:
        """Return each article's ``top_n`` largest baskets, using one ordering for all articles."""
        order = [desc("basket_size"), asc("basket")]
        return staged(
            get_top_n_per_group(self.members, ["article_id"], order, top_n, "rank")
        )

    def shared(
        self, pairs: DataFrame, excluded: DataFrame, join_key: str, other: str
    ) -> DataFrame:
        """Return a row per pair and basket excluded for ``join_key`` that contains ``other``."""
        excluded_baskets = excluded.select("basket", col("article_id").alias(join_key))
        basket_articles = self.members.select("basket", col("article_id").alias(other))
        matched = pairs.join(excluded_baskets, join_key).join(
            basket_articles, ["basket", other], "left_semi"
        )
        return matched.select(*_PAIR_COLUMNS, "basket")

    def meetings(self, left: DataFrame, right: DataFrame) -> DataFrame:
        """Pair ``article_a`` of ``left`` and ``article_b`` of ``right`` once per shared basket."""
        if self.number:
            left = self._in_blocks(left, own="block_a", other="block_b")
            right = self._in_blocks(right, own="block_b", other="block_a")
        join_keys = [name for name in left.columns if name != "article_id"]
        left = left.withColumnRenamed("article_id", "article_a")
        return left.join(
            right.withColumnRenamed("article_id", "article_b"), join_keys
        ).select(*_PAIR_COLUMNS)

    def _in_blocks(self, members: DataFrame, own: str, other: str) -> DataFrame:
        """Hash each article to a basket block (``own``) and replicate it per block (``other``)."""
        num_blocks = coalesce(ceil(col("basket_size") / self.block_size), lit(1))
        replicated = members.join(self.sizes, "basket", "left").select(
            *_MEMBERSHIP_COLUMNS,
            pmod(xxhash64("article_id"), num_blocks).alias(own),
            explode(sequence(lit(0).cast("bigint"), num_blocks - 1)).alias(other),
        )
        # Set the partition count explicitly: AQE would coalesce based on the small join input.
        num_partitions = int(
            members.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        return replicated.repartition(num_partitions, "basket", "block_a", "block_b")


def frequent_pairs(
    members: DataFrame, min_baskets: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return the pairs ``article_a < article_b`` that share at least ``min_baskets`` baskets.

    The result includes ``pair_baskets`` and each article's basket count as ``baskets_a`` and
    ``baskets_b``. ``members`` is read several times and should be materialised.

    Infrequent articles are pruned first. Then up to ``min_baskets - 1`` of each article's largest
    baskets are excluded from the self-join. The smallest basket that a frequent pair shares is
    excluded for neither article, so the pair still becomes a candidate (prefix filtering). Only
    candidate pairs are looked up in the excluded baskets.
    """
    article_counts = members.groupBy("article_id").agg(count("*").alias("baskets"))
    article_counts = staged(article_counts.filter(col("baskets") >= min_baskets))
    frequent_members = members.join(article_counts, "article_id", "left_semi")
    large = _LargeBaskets(members, block_size)

    def count_cooccurrences(df: DataFrame) -> DataFrame:
        cooccurrences = large.meetings(df, df).filter("article_a < article_b")
        return cooccurrences.groupBy(*_PAIR_COLUMNS).agg(
            count("*").alias("pair_baskets")
        )

    if large.number:
        excluded = large.largest(min_baskets - 1)
        candidates = count_cooccurrences(
            frequent_members.join(excluded, _MEMBERSHIP_COLUMNS, "left_anti")
        )
        candidates = staged(
            candidates.filter(col("pair_baskets") + large.number >= min_baskets)
        )
        uncounted = large.shared(candidates, excluded, "article_a", "article_b").union(
            large.shared(candidates, excluded, "article_b", "article_a")
        )
        partial_counts = candidates.union(
            uncounted.distinct().select(*_PAIR_COLUMNS, lit(1))
        )
        pairs = partial_counts.groupBy(*_PAIR_COLUMNS).agg(
            F.sum("pair_baskets").alias("pair_baskets")
        )
    else:
        pairs = count_cooccurrences(frequent_members)

    pairs = pairs.filter(col("pair_baskets") >= min_baskets)
    for side in "ab":
        pairs = pairs.join(
            article_counts.toDF(f"article_{side}", f"baskets_{side}"), f"article_{side}"
        )
    return pairs.select(*_PAIR_COLUMNS, "pair_baskets", "baskets_a", "baskets_b")


def neighbour_counts(
    members: DataFrame, block_size: int = BLOCK_SIZE, met: DataFrame | None = None
) -> DataFrame:
    """Count each article's distinct co-purchased articles, omitting articles that have none.

    An article's largest large basket is counted from its size alone. Only its other baskets are
    paired, and neighbours found there count unless they are also in that largest basket.
    ``members`` is read several times and should be materialised. To avoid pairing the baskets of up
    to ``block_size`` articles again, pass their distinct pairs, in both directions, as ``met``.
    """
    members = members.select(*_MEMBERSHIP_COLUMNS)
    large = _LargeBaskets(members, block_size)
    if met is None:
        small = (
            members.join(large.sizes, "basket", "left_anti")
            if large.number
            else members
        )
        # Small-basket pairs are symmetric, so shuffle one direction and mirror it afterwards.
        joined = small.toDF("basket", "article_a").join(
            small.toDF("basket", "article_b"), "basket"
        )
        pairs = joined.filter("article_a < article_b").select(*_PAIR_COLUMNS).distinct()
        met = pairs.select(
            stack(lit(2), *_PAIR_COLUMNS, *reversed(_PAIR_COLUMNS)).alias(
                *_PAIR_COLUMNS
            )
        )
    if large.number:
        excluded = large.largest(1)
        remaining = large.members.join(
            excluded, _MEMBERSHIP_COLUMNS, "left_anti"
        ).select(*_MEMBERSHIP_COLUMNS)
        large_pairs = large.meetings(
            remaining, large.members.select(*_MEMBERSHIP_COLUMNS)
        )
        met = staged(met.union(large_pairs.filter("article_a != article_b")).distinct())
        double_counted = large.shared(met, excluded, "article_a", "article_b")
        partial_counts = (
            excluded.select("article_id", col("basket_size") - 1)
            .union(met.select("article_a", lit(1)))
            .union(double_counted.select("article_a", lit(-1)))
        )
    else:
        partial_counts = met.select("article_a", lit(1))
    return (
        partial_counts.toDF("article_id", "n")
        .groupBy("article_id")
        .agg(F.sum("n").alias("neighbours"))
    )
