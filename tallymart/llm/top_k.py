"""Exact top-k vector search, pruned by segment statistics (Hwang, Han and Ahn, 2012).

Split two vectors into matching segments, each with length n, means m and standard deviations s:

    |x - y|^2  >=  sum of n * ((m_x - m_y)^2 + (s_x - s_y)^2).

The statistics preserve a vector's norm, so this lower bound on the distance gives an upper bound on
the inner product: ``x . y <= sum of n * (m_x * m_y + s_x * s_y)``. Finer segments give tighter
bounds. For both metrics, candidates are pruned level by level from coarse to fine, and only the
remaining ones are scored exactly.

Query blocks are cross-joined with row blocks in tiles of bounded size, so neither side is broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    raise_error,
    sequence,
    transform,
    when,
    xxhash64,
)

from tallymart.operators.ranking import get_top_n_per_group

_QUERY_BATCH_SIZE = 64

# Tolerance for floating-point rounding in the bounds, relative to the largest possible score.
_BOUND_TOLERANCE = 1e-9


def quantise(vector: Column, scale: int) -> Column:
    """Quantise each component to ``floor(scale * x)``; return null if any is null or non-finite.

    Fails the job if a vector's norm is so large that its inner products could overflow 64 bits.
    """
    scaled = transform(vector, lambda x: x.cast("double") * scale)
    is_finite = forall(scaled, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    fits_int64 = aggregate(scaled, lit(0.0), lambda acc, x: acc + x * x) < 2.0**62
    overflow_error = raise_error(
        "A vector is too long for 64-bit scores; lower the scale"
    )
    quantised = transform(scaled, lambda x: floor(x))
    return when(is_finite, when(fits_int64, quantised).otherwise(overflow_error))


def segment_statistics(vectors: np.ndarray, segment_length: int) -> np.ndarray:
    """Return segment means and standard deviations, scaled by the square root of segment size."""
    starts = np.arange(0, vectors.shape[1], segment_length)
    sizes = np.diff(starts, append=vectors.shape[1])
    means = np.add.reduceat(vectors, starts, axis=1, dtype=np.float64) / sizes
    sum_squares = np.add.reduceat(
        (vectors - np.repeat(means, sizes, axis=1)) ** 2, starts, axis=1
    )
    return np.hstack([means * np.sqrt(sizes), np.sqrt(sum_squares)])


class SegmentIndex:
    """An inner product index over a block of integer vectors, with multi-resolution statistics."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, segment_lengths: Sequence[int]
    ):
        order = np.argsort(ids, kind="stable")
        self._ids = ids[order]
        self._vectors = vectors[order]
        self._lengths = sorted(segment_lengths, reverse=True)
        self._levels = [
            segment_statistics(self._vectors, length) for length in self._lengths
        ]
        self._longest = np.linalg.norm(self._levels[0], axis=1).max()
        self.exact_scores = 0

    def _exact(self, queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        return np.einsum("ij,ij->i", queries, vectors)

    def _bounds(self, query_stats: np.ndarray, row_stats: np.ndarray) -> np.ndarray:
        """Return an upper bound on the score of every ``(query, row)`` pair."""
        return query_stats @ row_stats.T

    def _largest(self, query_norms: np.ndarray) -> np.ndarray:
        """Return an upper bound on the absolute score for each query."""
        return self._longest * query_norms

    def _scores(
        self, queries: np.ndarray, vectors: np.ndarray, pairs: np.ndarray
    ) -> np.ndarray:
        """Compute the exact score of each ``(query, row)`` pair, in chunks that fit in CPU cache."""
        self.exact_scores += len(pairs)
        chunks = np.array_split(pairs, len(pairs) * queries.shape[1] // (1 << 16) + 1)
        scores = [
            self._exact(queries.take(c[:, 0], 0), vectors.take(c[:, 1], 0))
            for c in chunks
        ]
        return np.concatenate(scores)

    def _survivors(
        self,
        levels: list[np.ndarray],
        thresholds: np.ndarray,
        rows: np.ndarray,
        mask: np.ndarray,
    ) -> np.ndarray:
        """Return the ``(query, row)`` pairs whose bounds meet the query threshold at all levels."""
        for query_stats, row_stats in zip(levels, self._levels):
            mask &= self._bounds(query_stats, row_stats[rows]) >= thresholds[:, None]
            is_candidate = mask.any(axis=0)
            rows = rows[is_candidate]
            mask = mask.compress(is_candidate, axis=1)
        query_indices, column_indices = np.nonzero(mask)
        return np.column_stack([query_indices, rows[column_indices]])

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> np.ndarray:
        """Return the top ``k`` ``(query index, id, score)`` rows per query, excluding self-matches.

        Rows are scanned in batches that double in size. The current k-th best score is the pruning
        threshold for the next batch.
        """
        levels = [segment_statistics(queries, length) for length in self._lengths]
        max_scores = self._largest(np.linalg.norm(levels[0], axis=1))
        if max_scores.max() * (1 + _BOUND_TOLERANCE) >= 2.0**63:
            raise OverflowError("Vectors are too long for 64-bit scores")
        # Gathering candidate vectors dominates the cost, so use the narrowest exact dtype.
        exact_dtype = np.min_scalar_type(-math.ceil(max_scores.max()) - 2)
        queries, vectors = queries.astype(exact_dtype), self._vectors.astype(
            exact_dtype
        )
        tolerance = _BOUND_TOLERANCE * max_scores
        thresholds = np.full(len(queries), -np.inf)
        top_k = np.empty((0, 3), np.int64)
        start = 0
        while start < len(self._ids):
            rows = np.arange(start, min(max(2 * start, 4 * k), len(self._ids)))
            pairs = self._survivors(
                levels, thresholds, rows, query_ids[:, None] != self._ids[rows]
            )
            scores = self._scores(queries, vectors, pairs)
            qualifies = scores >= thresholds[pairs[:, 0]]
            top_k = np.vstack(
                [top_k, np.column_stack([pairs[qualifies], scores[qualifies]])]
            )
            top_k = top_k[np.lexsort((top_k[:, 1], -top_k[:, 2], top_k[:, 0]))]
            rank = np.arange(len(top_k)) - np.searchsorted(top_k[:, 0], top_k[:, 0])
            top_k, kth_best = top_k[rank < k], top_k[rank == k - 1]
            # Later rows have larger ids and lose ties, so they need a strictly higher integer score.
            thresholds[kth_best[:, 0]] = kth_best[:, 2] + 1 - tolerance[kth_best[:, 0]]
            start = rows[-1] + 1
        return np.column_stack([top_k[:, 0], self._ids[top_k[:, 1]], top_k[:, 2]])


class DistanceIndex(SegmentIndex):
    """A ``SegmentIndex`` that scores by negative squared Euclidean distance."""

    def _exact(self, queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        differences = queries - vectors
        return -super()._exact(differences, differences)

    def _bounds(self, query_stats: np.ndarray, row_stats: np.ndarray) -> np.ndarray:
        sum_squares = np.add.outer(
            (query_stats**2).sum(axis=1), (row_stats**2).sum(axis=1)
        )
        return 2 * super()._bounds(query_stats, row_stats) - sum_squares

    def _largest(self, query_norms: np.ndarray) -> np.ndarray:
        return (self._longest + query_norms) ** 2


def _to_padded_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Build a matrix with one row per vector, right-padding shorter vectors with zeros."""
    sizes = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(sizes), max(sizes.max(), 1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def _replicate_to_tiles(
    df: DataFrame, is_query: bool, n_blocks: int, n_other_blocks: int
) -> DataFrame:
    """Hash each row to a block and replicate it once for every block on the other side."""
    block = pmod(xxhash64("vec_id", "vector"), lit(n_blocks))
    other = explode(
        sequence(lit(0).cast("bigint"), lit(n_other_blocks - 1).cast("bigint"))
    )
    query_block, row_block = (block, other) if is_query else (other, block)
    tiles = df.select(
        "*", query_block.alias("query_block"), row_block.alias("row_block")
    )
    return tiles.withColumn("is_query", lit(is_query))


def top_inner_products(
    queries: DataFrame,
    rows: DataFrame,
    k: int,
    segment_lengths: Sequence[int] = (16, 4, 2),
    block_queries: int = 4096,
    block_rows: int = 16384,
    index_type: type[SegmentIndex] = SegmentIndex,
) -> DataFrame:
    """Return the top ``k`` rows by inner product for each query, or all rows if there are fewer.

    Both inputs need a ``vec_id`` and an integer ``vector``. The result has ``query_id``, ``rank``
    (1-based), ``vec_id`` and ``score``. Ties go to the smaller id, and rows with the query's own id
    are excluded.

    Rows with a null id, vector or component are dropped, and shorter vectors are zero-padded.
    Queries are deduplicated, but candidate rows are not. Queries with the same id and different
    vectors are ranked separately. Other columns are ignored. The default block sizes suit vectors
    of up to a few hundred dimensions; neither they nor ``segment_lengths`` affect the result.
    ``index_type`` defines the score. Vectors whose scores could overflow 64 bits fail the job.
    """
    if k < 1 or not segment_lengths:
        raise ValueError(
            "Ask for at least one result, with at least one segment length"
        )

    def search_tile(tile: pa.Table) -> pa.Table:
        ids = tile["vec_id"].to_numpy()
        vectors = _to_padded_matrix(tile["vector"])
        is_query = tile["is_query"].to_numpy()
        query_rows = np.flatnonzero(is_query)
        matches = [np.empty((0, 3), np.int64)]
        if not is_query.all():
            index = index_type(ids[~is_query], vectors[~is_query], segment_lengths)
            for start in range(0, len(query_rows), _QUERY_BATCH_SIZE):
                batch = query_rows[start : start + _QUERY_BATCH_SIZE]
                matches.append(
                    index.search(ids[batch], vectors[batch], k) + [start, 0, 0]
                )
        query_indices, vec_id, score = np.vstack(matches).T
        query_rows = tile.select(["vec_id", "variant"]).take(query_rows[query_indices])
        names = ["query_id", "variant", "vec_id", "score"]
        return pa.table([*query_rows.columns, vec_id, score], names)

    def select_valid_vectors(df: DataFrame) -> DataFrame:
        df = df.select(
            col("vec_id").cast("bigint"), col("vector").cast("array<bigint>")
        )
        return df.filter(
            col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull())
        )

    queries = select_valid_vectors(queries).distinct()
    rows = select_valid_vectors(rows)
    n_query_blocks = max(math.ceil(queries.count() / block_queries), 1)
    n_row_blocks = max(math.ceil(rows.count() / block_rows), 1)
    tiles = _replicate_to_tiles(queries, True, n_query_blocks, n_row_blocks).union(
        _replicate_to_tiles(rows, False, n_row_blocks, n_query_blocks)
    )
    tiles = tiles.withColumn("variant", when(col("is_query"), xxhash64("vector")))
    tile_matches = tiles.groupBy("query_block", "row_block").applyInArrow(
        search_tile, "query_id bigint, variant bigint, vec_id bigint, score bigint"
    )
    order = [desc("score"), col("vec_id")]
    top_k = get_top_n_per_group(tile_matches, ["query_id", "variant"], order, k, "rank")
    return top_k.select("query_id", "rank", "vec_id", "score")


def nearest_neighbours(
    queries: DataFrame, rows: DataFrame, k: int, **options
) -> DataFrame:
    """Return the ``k`` nearest rows per query, with squared Euclidean ``distance`` as the score.

    See ``top_inner_products`` for inputs, tie-breaking, edge cases and ``options``.
    """
    top_k = top_inner_products(queries, rows, k, index_type=DistanceIndex, **options)
    return top_k.withColumn("distance", -col("score")).drop("score")
