"""Iterative graph algorithms.

Every iteration is staged as a table in shared storage, so losing an executor repeats at most one.
Checkpointing is not enough: a checkpoint inherits its plan's size estimate, which every join
multiplies, and after about twenty iterations Spark spends minutes just computing that estimate.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from tallymart.operators.baskets import BLOCK_SIZE, large_baskets
from tallymart.operators.joins import splittable_join
from tallymart.sources.scratch import cached, latest_only, staged

# Target number of edges per tile, which sets how many salts a block's pairs are spread over.
_TIES_PER_SALT = 2_000_000

# Approximate number of memberships a task groups, or pairs it generates, at a time.
_ROWS_PER_BATCH = 500_000

# The solver is considered stalled after this many iterations without a new lowest error.
_MAX_STALLED_ITERATIONS = 50


def _relabel(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its leader, if it has one."""
    lookup = leaders.select(col("node").alias(column), col("leader").alias("_leader"))
    joined = df.join(lookup, column, "left")
    return joined.withColumn(column, coalesce("_leader", column)).select(df.columns)


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Find each node's ``leader`` in two hops to the lowest-hash neighbour, including itself."""
    endpoints = edges.withColumn("node", explode(array("one", "other")))
    priorities = (
        struct(xxhash64(lit(seed), endpoint).alias("lot"), col(endpoint).alias("node"))
        for endpoint in ("one", "other")
    )
    first_hop = staged(
        endpoints.groupBy("node").agg(F.min(least(*priorities))["node"].alias("leader"))
    )
    return _relabel(first_hop, "leader", first_hop)


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each ``node`` of a materialised edge list with its component's lowest node and size.

    Every iteration rehashes the nodes with a new seed and merges those with the same leader
    (randomised contraction). The graph shrinks by a constant factor each time, so even a long chain
    takes only a logarithmic number of iterations.
    """
    edges = edge_list.toDF("one", "other").filter("one != other")
    contractions: list[DataFrame] = []
    while not edges.isEmpty():
        leaders = _choose_leaders(edges, seed=len(contractions))
        contractions.append(leaders)
        merged = _relabel(_relabel(edges, "one", leaders), "other", leaders).filter(
            "one != other"
        )
        canonical = merged.select(least("one", "other"), greatest("one", "other"))
        edges = staged(canonical.toDF("one", "other").distinct())

    # Apply the last and smallest contraction first, so the large tables are joined only once.
    leaders = edges.toDF("node", "leader")
    for contraction in reversed(contractions):
        leaders = _relabel(contraction, "leader", leaders)
    leaders = staged(leaders)
    components = leaders.groupBy("leader").agg(
        F.min("node").alias("component"), count("*").alias("component_size")
    )
    return leaders.join(staged(components), "leader").drop("leader")


def _collect_basket_nodes(members: DataFrame, num_rows: int) -> DataFrame:
    """Collect the ``nodes`` of each multi-node basket. ``num_rows`` estimates the input size."""

    def collect_nodes(bucket: pa.Table) -> pa.Table:
        baskets = bucket.group_by("basket", use_threads=False).aggregate(
            [("node", "list")]
        )
        return pa.table({"nodes": baskets["node_list"]})

    parallelism = members.sparkSession.sparkContext.defaultParallelism
    num_buckets = max(math.ceil(num_rows / _ROWS_PER_BATCH), 16 * parallelism)
    bucketed = members.withColumn(
        "lot", pmod(xxhash64("basket"), lit(num_buckets)).cast("int")
    )
    return (
        bucketed.groupBy("lot")
        .applyInArrow(collect_nodes, "nodes array<bigint>")
        .filter("size(nodes) > 1")
    )


def _build_tiles(basket_nodes: DataFrame, num_blocks: int) -> DataFrame:
    """Count the pairs within the ``nodes`` lists and pack them into one row per pair of blocks.

    A node id is ``offset * num_blocks + block``, where ``offset`` is its index within the block. A
    pair is encoded as its two offsets in one 64-bit integer. Its ``block`` is the first node's
    block, and its ``salt`` is the second node's block.
    """

    def encode_pairs(node_lists: pa.ListArray) -> pa.RecordBatch:
        nodes = node_lists.flatten().to_numpy()
        sizes = node_lists.value_lengths().to_numpy()
        starts = np.cumsum(sizes) - sizes
        pair_indices = [
            starts[sizes == size, None, None] + np.argwhere(~np.eye(size, dtype=bool))
            for size in np.unique(sizes)
        ]
        src, dst = np.vstack([indices.reshape(-1, 2) for indices in pair_indices]).T
        offsets, block_ids = np.divmod(nodes, num_blocks)
        tile_ids = block_ids[src] * num_blocks + block_ids[dst]
        order = np.argsort(tile_ids)
        tiles, tile_starts = np.unique(tile_ids[order], return_index=True)
        encoded = np.split((offsets[src] << 32 | offsets[dst])[order], tile_starts[1:])
        packed = pa.array([chunk.tobytes() for chunk in encoded])
        return pa.record_batch(
            [*np.divmod(tiles, num_blocks), packed], ["block", "salt", "pairs"]
        )

    def generate_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunk_ids = (
                np.cumsum(batch["nodes"].value_lengths().to_numpy() ** 2.0)
                // _ROWS_PER_BATCH
            )
            _, starts, lengths = np.unique(
                chunk_ids, return_index=True, return_counts=True
            )
            yield from map(encode_pairs, map(batch["nodes"].slice, starts, lengths))

    def count_pairs(tile: pa.Table) -> pa.Table:
        encoded = np.frombuffer(b"".join(tile["pairs"].to_pylist()), np.int64)
        pairs, counts = np.unique(encoded, return_counts=True)
        packed = {
            "pairs": [pairs.tobytes()],
            "counts": [counts.astype(np.uint32).tobytes()],
        }
        return pa.table(
            {"block": tile["block"][:1], "salt": tile["salt"][:1], **packed}
        )

    schema = "block bigint, salt bigint, pairs binary"
    partial_tiles = basket_nodes.mapInArrow(generate_pairs, schema)
    return partial_tiles.groupBy("block", "salt").applyInArrow(
        count_pairs, f"{schema}, counts binary"
    )


def _tile_products(tiles: DataFrame, num_blocks: int) -> DataFrame:
    """Multiply each tile by its vector block and sum the results per ``node`` as ``part``.

    The vector block is given as ``values`` at the offsets in ``places``.
    """

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for salt, pairs, counts, offsets, values in zip(*batch.columns):
                vector = np.bincount(
                    offsets.values.to_numpy(), values.values.to_numpy()
                )
                encoded = np.frombuffer(pairs.as_buffer(), np.int64)
                contributions = vector[encoded >> 32] * np.frombuffer(
                    counts.as_buffer(), np.uint32
                )
                sums = np.bincount(encoded & 0xFFFFFFFF, contributions)
                yield pa.record_batch(
                    {"block": [salt.as_py()], "sums": [sums.tobytes()]}
                )

    def sum_partials(block: pa.Table) -> pa.Table:
        partials = [np.frombuffer(sums.as_buffer()) for sums in block["sums"]]
        total = np.zeros(max(map(len, partials)))
        for partial in partials:
            total[: len(partial)] += partial
        nodes = np.arange(len(total)) * num_blocks + block["block"][0].as_py()
        return pa.table({"node": nodes, "part": total})

    tiles = tiles.select("salt", "pairs", "counts", "places", "values")
    products = tiles.mapInArrow(multiply, "block bigint, sums binary")
    return products.groupBy("block").applyInArrow(
        sum_partials, "node bigint, part double"
    )


class _CooccurrenceMatrix:
    """Sparse matrix of the number of baskets shared by each pair of articles.

    Nearly all baskets are small and are expanded into weighted pairs. Articles are split into
    blocks, and the pairs between two blocks are packed into one tile. More edges produce more
    tiles, not larger ones, and a high-degree article's pairs spread over all tiles of its block.
    Tiles are partitioned once and never reshuffled: a matrix-vector product shuffles only one array
    of values to each tile and one array of sums back. Large baskets are never expanded into pairs.
    The product sums over each one and joins the sum back to its articles, in linear time.

    Large baskets are keyed by an integer ``number`` and articles by an integer ``node``, which are
    cheaper to hash and shuffle than the original keys. The ``members`` attribute has node ids in
    place of the article ids.
    """

    def __init__(self, members: DataFrame, small_basket: int):
        spark = members.sparkSession
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        # Interleave node ids across evenly sized hash buckets, so value arrays have few gaps.
        bucket = pmod(xxhash64("article_id"), lit(num_partitions))
        offset = row_number().over(Window.partitionBy(bucket).orderBy("article_id")) - 1
        articles = members.groupBy("article_id").count()
        articles = staged(
            articles.withColumn("node", offset.cast("bigint") * num_partitions + bucket)
        )
        num_rows = articles.agg(F.sum("count")).first()[0] or 0
        self._nodes = articles.select("article_id", "node")
        members = members.join(self._nodes, "article_id").select("basket", "node")
        self.members = members.toDF("basket", "article_id")

        large = large_baskets(members, small_basket)
        self._large = None
        if not large.isEmpty():
            large = staged(large.withColumn("number", monotonically_increasing_id()))
            self._large = staged(members.join(large, "basket").select("number", "node"))
            members = members.join(large, "basket", "left_anti")

        basket_nodes = staged(_collect_basket_nodes(members.dropna(), num_rows))
        size = F.size("nodes").cast("bigint")
        num_pairs = basket_nodes.agg(F.sum(size * (size - 1))).first()[0] or 0
        num_tiles = max(
            num_pairs / _TIES_PER_SALT, spark.sparkContext.defaultParallelism
        )
        self._blocks = num_blocks = math.ceil(math.sqrt(num_tiles))
        self.pairs = _build_tiles(basket_nodes, num_blocks).repartition(
            min(num_blocks**2, num_partitions), "block", "salt"
        )

    @cached_property
    def degrees(self) -> DataFrame:
        """The ``node`` id and weighted ``degree`` of each article that has an edge."""
        totals = self.times(self._nodes.withColumn("one", lit(1.0)), "one").filter(
            "received > 0"
        )
        return staged(
            totals.select("article_id", "node", col("received").alias("degree"))
        )

    def met(self) -> DataFrame:
        """Return small-basket node pairs as ``article_a`` and ``article_b``, in both directions."""
        num_blocks = self._blocks

        def decode_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block, salt, pairs in zip(*batch.columns):
                    encoded = np.frombuffer(pairs.as_buffer(), np.int64)
                    src = (encoded >> 32) * num_blocks + block.as_py()
                    dst = (encoded & 0xFFFFFFFF) * num_blocks + salt.as_py()
                    yield pa.record_batch({"article_a": src, "article_b": dst})

        tiles = self.pairs.select("block", "salt", "pairs")
        return tiles.mapInArrow(decode_pairs, "article_a bigint, article_b bigint")

    def named(self, df: DataFrame) -> DataFrame:
        """Map the node ids in ``article_id`` back to the original article ids."""
        return self._nodes.join(
            df.withColumnRenamed("article_id", "node"), "node"
        ).drop("node")

    def times(self, articles: DataFrame, column: str) -> DataFrame:
        """Multiply the matrix by a column of ``articles`` and add the result as ``received``."""
        num_blocks = lit(self._blocks).cast("bigint")
        vector = articles.groupBy(pmod("node", num_blocks).alias("block")).agg(
            collect_list((col("node") / num_blocks).cast("int")).alias("places"),
            collect_list(column).alias("values"),
        )
        vector = vector.withColumn(
            "salt", explode(sequence(lit(0).cast("bigint"), num_blocks - 1))
        )
        tiles = self.pairs.join(vector.hint("shuffle_hash"), ["block", "salt"])
        contributions = _tile_products(tiles, self._blocks)
        if self._large is not None:
            large = self._large.join(articles.select("node", column), "node")
            basket_sums = large.groupBy("number").agg(F.sum(column).alias("pool"))
            joined = splittable_join(large, basket_sums, "number")
            contributions = contributions.union(
                joined.select("node", col("pool") - col(column))
            )
        product = contributions.groupBy("node").agg(F.sum("part").alias("received"))
        return product.join(articles, "node")


@contextmanager
def basket_ties(
    members: DataFrame, small_basket: int = BLOCK_SIZE
) -> Iterator[_CooccurrenceMatrix]:
    """Yield the co-occurrence matrix of materialised memberships, cached within the context."""
    matrix = _CooccurrenceMatrix(members, small_basket)
    with cached(matrix.pairs):
        yield matrix


def basket_page_rank(
    members: DataFrame | _CooccurrenceMatrix,
    damping: float = 0.85,
    tolerance: float = 1e-9,
    small_basket: int = 16,
) -> DataFrame:
    """Compute each article's PageRank ``score``, weighting edges by the number of shared baskets.

    ``members`` is read several times and should be materialised. Isolated articles are omitted.
    Baskets of up to ``small_basket`` articles are expanded into pairs; this does not affect the
    result. A matrix already built by ``basket_ties`` may be passed as ``members`` instead.

    The matrix is symmetric, so the scores solve a positive definite linear system, and the
    conjugate gradient method converges in far fewer steps than power iteration. Iteration stops
    once every score's relative error is within ``tolerance``. Raises ``ArithmeticError`` if
    rounding prevents convergence.
    """
    if not 0 <= damping < 1:
        raise ValueError(
            f"The damping factor must be at least 0 and below 1, got {damping}"
        )
    if isinstance(members, _CooccurrenceMatrix):
        return _solve_scores(members, damping, tolerance)
    with basket_ties(members, small_basket) as matrix:
        return _solve_scores(matrix, damping, tolerance)


def _check_convergence(errors: list[float]) -> None:
    """Raise if the latest error is not finite or the solver has stalled."""
    stalled_iterations = len(errors) - 1 - errors.index(min(errors))
    if not math.isfinite(errors[-1]) or stalled_iterations >= _MAX_STALLED_ITERATIONS:
        raise ArithmeticError(f"PageRank is stuck at an error of {errors[-1]}")


def _solve_scores(
    matrix: _CooccurrenceMatrix, damping: float, tolerance: float
) -> DataFrame:
    """Solve ``(D - damping * W) * solution = 1`` and scale the result to PageRank scores.

    D is the degree matrix and W the co-occurrence matrix. The residual is the right-hand side minus
    the left-hand side. Its largest absolute entry bounds every score's relative error.
    """
    degree, solution, residual, direction = map(
        col, ("degree", "solution", "residual", "direction")
    )
    matvec = degree * direction - damping * col("received")
    metric_exprs = [
        count("*").alias("articles"),
        F.max(F.abs(residual)).alias("error"),
        F.sum(residual * residual / degree).alias("residual_norm"),
        F.sum(direction * matvec).alias("curvature"),
        F.sum(residual * matvec / degree).alias("overlap"),
        F.sum(matvec * matvec / degree).alias("image_norm"),
    ]
    # Scores proportional to degree (PageRank without teleportation) are a good initial guess.
    mean_degree = matrix.degrees.select(avg(degree)).scalar()
    initial = {
        "solution": 1 / (mean_degree * (1 - damping)),
        "residual": 1 - degree / mean_degree,
    }
    state = staged(
        matrix.degrees.withColumns(initial).withColumn("direction", residual / degree)
    )
    errors: list[float] = []
    with latest_only(state.sparkSession, "page-rank") as save_state:
        while True:
            observation = Observation()
            state = save_state(
                matrix.times(state, "direction").observe(observation, *metric_exprs)
            )
            metrics = Row(**observation.get)
            if metrics.articles == 0 or metrics.error <= tolerance:
                teleport_prob = (1 - damping) / max(metrics.articles, 1)
                score = (degree * solution * teleport_prob).alias("score")
                return staged(state.select("article_id", score))
            errors.append(metrics.error)
            _check_convergence(errors)
            alpha = metrics.residual_norm / metrics.curvature
            next_norm = (
                metrics.residual_norm
                - 2 * alpha * metrics.overlap
                + alpha**2 * metrics.image_norm
            )
            beta = max(next_norm, 0.0) / metrics.residual_norm
            next_residual = residual - alpha * matvec
            state = state.select(
                "article_id",
                "node",
                degree,
                (solution + alpha * direction).alias("solution"),
                next_residual.alias("residual"),
                (next_residual / degree + beta * direction).alias("direction"),
            )
