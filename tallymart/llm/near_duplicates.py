"""Groups near-duplicate documents with MinHash and sequential Bayesian verification.

Documents that share an LSH band are candidates. Their signatures are compared batch by batch, and
a pair is pruned once its posterior probability of matching is too low (BayesLSH; Satuluri and
Parthasarathy, 2012). The remaining pairs are verified on their full shingle sets.

Candidate pairs are never materialised as rows. Documents are compared in tiles of bounded size,
which emit only the edges that merge groups:

1. Documents with identical shingle sets are deduplicated.
2. Each document is assigned to a tile of its largest bucket, along with that bucket's lowest-id
   and highest-id documents. This connects most of a near-duplicate cluster, however large, at the
   cost of one comparison per member.
3. Buckets that still span several groups are split into blocks, and all pairs of blocks are
   compared, except those within the same large group. Every candidate pair is therefore either
   compared or already connected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from tallymart.llm import arrays, minhash
from tallymart.llm.components import find_component_roots
from tallymart.llm.frames import (
    private_name,
    iter_text_blocks,
    left_join_sparse,
    with_text_results,
)
from tallymart.llm.minhash import MinHashConfig
from tallymart.operators.joins import filter_by_keys
from tallymart.sources.scratch import staged

_SKETCH_SCHEMA = {
    "n_shingles": "bigint",
    "fingerprint": "binary",
    "buckets": "array<bigint>",
}

# Fixed weight added to each document's shingle count, so a tile's row count is bounded too.
_ROW_WEIGHT = 256


def _compute_sketches(docs: DataFrame, config: MinHashConfig) -> DataFrame:
    """Return each row's ``doc_id``, shingle count, 128-bit set fingerprint and LSH buckets."""

    def sketch_blocks(blocks: Iterator[pa.Array]) -> Iterator[list[pa.Array]]:
        for texts in blocks:
            sets = minhash.shingle_sets(texts, config.shingle_words)
            keys = minhash.band_keys(
                minhash.compute_signatures(sets, config.hashes), config
            )
            yield [
                pa.array(map(len, sets), pa.int64()),
                pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
                arrays.list_array(np.full(len(sets), config.bands), keys.ravel()),
            ]

    return with_text_results(
        docs.select("doc_id", "text"), sketch_blocks, _SKETCH_SCHEMA
    ).drop("text")


def _shared_buckets(sketches: DataFrame) -> DataFrame:
    """Return the members of multi-document buckets, joined with their bucket's statistics."""
    weight = (col("n_shingles") + _ROW_WEIGHT).alias("weight")
    members = sketches.select("doc_id", weight, explode("buckets").alias("bucket"))
    bucket_stats = members.groupBy("bucket").agg(
        F.sum("weight").alias("load"),
        F.min("doc_id").alias("first"),
        F.max("doc_id").alias("last"),
    )
    bucket_stats = staged(bucket_stats.filter("first != last"))
    candidates = filter_by_keys(members, col("bucket"), bucket_stats.select("bucket"))
    return candidates.join(bucket_stats, "bucket")


def _doc_salt(num_salts: Column) -> Column:
    """Return a deterministic salt in ``[0, num_salts)`` derived from ``doc_id``."""
    return pmod(xxhash64("doc_id"), num_salts)


def _assign_primary_tiles(members: DataFrame, block_weight: int) -> DataFrame:
    """Return each document's ``tile`` in its largest bucket, with that bucket's min and max ids."""
    largest_bucket = F.max(struct("load", "bucket", "first", "last")).alias("home")
    primary_buckets = (
        members.groupBy("doc_id").agg(largest_bucket).select("doc_id", "home.*")
    )
    tile = xxhash64("bucket", _doc_salt(ceil(col("load") / block_weight)))
    return primary_buckets.select("doc_id", "first", "last", tile.alias("tile"))


def _primary_tile_members(primary_tiles: DataFrame) -> DataFrame:
    assignments = primary_tiles.select(
        "tile", explode(array("doc_id", "first", "last")).alias("doc_id")
    )
    return assignments.distinct().withColumns(
        {"group": col("doc_id"), "side": col("doc_id")}
    )


def _find_unresolved_areas(
    members: DataFrame, primary_tiles: DataFrame, groups: DataFrame
) -> DataFrame:
    """Return the documents in buckets with pairs that are not yet connected or compared.

    Buckets with the same minimum group id are merged into one ``area``, so documents that share
    many bands are compared once rather than once per band.
    """
    doc_state = primary_tiles.join(groups, "doc_id", "left").select(
        "doc_id", col("tile").alias("home"), coalesce("group", "doc_id").alias("group")
    )
    members = members.select("bucket", "doc_id", "weight").join(doc_state, "doc_id")
    buckets = members.groupBy("bucket").agg(
        F.min("group").alias("area"),
        ((F.min("group") != F.max("group")) & (F.min("home") != F.max("home"))).alias(
            "open"
        ),
    )
    buckets = staged(buckets.filter("open").drop("open"))
    return members.join(buckets, "bucket").drop("bucket").distinct()


def _assign_area_tiles(areas: DataFrame, block_weight: int) -> DataFrame:
    """Assign documents to tiles, one per pair of blocks in an area that may yield a new edge.

    An area's largest group by weight gets dedicated blocks, which need no comparison with each
    other. They are numbered after the ``loose`` blocks that hold all other groups.
    """
    group_weights = areas.groupBy("area", "group").agg(F.sum("weight").alias("load"))
    layouts = group_weights.groupBy("area").agg(
        F.max(struct("load", "group"))["group"].alias("heaviest"),
        ceil(F.max("load") / block_weight).alias("settled"),
        ceil((F.sum("load") - F.max("load")) / block_weight).alias("loose"),
    )
    n_minor, n_dominant, block, paired_block = map(
        col, ("loose", "settled", "block", "partner")
    )
    in_minor_group = col("group") != col("heaviest")
    doc_blocks = areas.join(staged(layouts), "area").withColumn(
        "block",
        when(in_minor_group, _doc_salt(n_minor)).otherwise(
            n_minor + _doc_salt(n_dominant)
        ),
    )
    paired_blocks = sequence(
        lit(0), when(in_minor_group, n_minor + n_dominant).otherwise(n_minor) - 1
    )
    tile = xxhash64("area", least(block, paired_block), greatest(block, paired_block))
    # Within a block, skip pairs that were already compared in the same primary tile.
    side = when(block == paired_block, col("home")).otherwise(block)
    assignments = doc_blocks.withColumn("partner", explode(paired_blocks))
    return assignments.select(tile.alias("tile"), "doc_id", "group", side.alias("side"))


def _find_verified_edges(
    assignments: DataFrame, docs: DataFrame, config: MinHashConfig
) -> DataFrame:
    """Return verified edges between groups, at most one per tile assignment."""
    schedule = config.least_agreements()

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        blocks = iter_text_blocks(tile["text"].chunks)
        sets = [
            s for b in blocks for s in minhash.shingle_sets(b, config.shingle_words)
        ]
        old_groups = tile["group"].to_numpy()
        new_groups = minhash.cluster_tile(
            sets, old_groups, tile["side"].to_numpy(), config, schedule
        )
        old_groups, first_rows = np.unique(old_groups, return_index=True)
        is_merged = old_groups != new_groups[first_rows]
        return pa.table(
            {"one": old_groups[is_merged], "other": new_groups[first_rows][is_merged]}
        )

    assignments = staged(assignments)
    texts = filter_by_keys(docs, col("doc_id"), assignments.select("doc_id")).distinct()
    tiles = assignments.join(texts, "doc_id").drop("doc_id").groupBy("tile")
    return tiles.applyInArrow(find_tile_edges, "one bigint, other bigint")


def _groups_from_edges(edges: DataFrame) -> DataFrame:
    return find_component_roots(edges).toDF("doc_id", "group")


def _cluster_documents(
    docs: DataFrame, sketches: DataFrame, config: MinHashConfig, block_weight: int
) -> DataFrame:
    """Return the ``group`` of every ``doc_id`` that is connected to a lower id."""
    sketches = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    fingerprint_stats = sketches.groupBy(col("fingerprint").alias("key")).agg(
        F.min("doc_id").alias("original"), count("*").alias("copies")
    )
    sketches = left_join_sparse(
        sketches, col("fingerprint"), staged(fingerprint_stats.filter("copies > 1"))
    )
    is_duplicate = coalesce(col("original") != col("doc_id"), lit(False))
    duplicate_edges = sketches.filter(is_duplicate).select("doc_id", "original")

    members = staged(_shared_buckets(sketches.filter(~is_duplicate)))
    primary_tiles = staged(_assign_primary_tiles(members, block_weight))
    groups = _groups_from_edges(
        _find_verified_edges(_primary_tile_members(primary_tiles), docs, config)
    )
    areas = staged(_find_unresolved_areas(members, primary_tiles, groups))
    remaining_edges = _find_verified_edges(
        _assign_area_tiles(areas, block_weight), docs, config
    )
    return _groups_from_edges(remaining_edges.union(groups).union(duplicate_edges))


def near_duplicate_groups(
    docs: DataFrame,
    config: MinHashConfig = MinHashConfig(),
    block_weight: int = 500_000,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    Words are split on ASCII whitespace, with A to Z lowercased. Two documents share an edge if the
    Jaccard similarity of their shingle sets meets the threshold. ``component_id`` is the minimum
    id in the connected component, and ``kept`` is true when it equals the row's ``doc_id``.

    A null or blank text has no shingles and no edges. A row with a null id also has no edges, gets
    a null component and is kept. Rows that share an id form one node, with the edges of all their
    texts. Other columns are ignored. ``block_weight`` is the approximate number of shingles per
    block of a tile; it affects performance but never the result.
    """
    docs = docs.select(col("doc_id").cast("bigint").alias("doc_id"), "text")
    sketches = staged(_compute_sketches(docs, config))
    groups = _cluster_documents(docs, sketches, config, block_weight)
    component_id = coalesce("group", "doc_id")
    return sketches.join(groups, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Keep the lowest-id document in each near-duplicate group, with all of its columns.

    If several rows share that id, the tie is broken by a hash of the row's values. All rows with a
    null id are kept.
    """
    dropped_col, duplicate_id_col, row_col = map(
        private_name, ("dropped", "repeated", "row")
    )
    groups = near_duplicate_groups(docs, config).filter(col("doc_id").isNotNull())
    dedup_flags = groups.groupBy(col("doc_id").alias("key")).agg(
        (~bool_and("kept")).alias(dropped_col), (count("*") > 1).alias(duplicate_id_col)
    )
    dedup_flags = staged(dedup_flags.filter(col(dropped_col) | col(duplicate_id_col)))
    join_key = col("doc_id").cast("bigint")
    unique_docs = left_join_sparse(docs, join_key, dedup_flags).filter(
        col(dropped_col).isNull()
    )

    duplicate_ids = dedup_flags.filter(~col(dropped_col)).select(
        col("key").alias("doc_id")
    )
    row_structs = docs.select("doc_id", struct("*").alias(row_col))
    tied_rows = filter_by_keys(row_structs, join_key, duplicate_ids).join(
        duplicate_ids, "doc_id", "semi"
    )
    deduplicated = tied_rows.groupBy("doc_id").agg(
        min_by(row_col, xxhash64(to_json(row_col))).alias(row_col)
    )
    return unique_docs.drop(dropped_col, duplicate_id_col).union(
        deduplicated.select(f"{row_col}.*")
    )
