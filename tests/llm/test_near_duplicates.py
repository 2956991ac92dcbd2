"""Test near-duplicate grouping against exact all-pairs Jaccard similarity."""

from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, when

from tallymart.llm import minhash
from tallymart.llm.components import find_component_roots
from tallymart.llm.minhash import MinHashConfig
from tallymart.llm.near_duplicates import (
    _assign_area_tiles,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.llm.support import (
    documents,
    generate_text,
    with_conflicting_columns,
    extract_words,
)
from tests.support.compare import assert_same_rows
from tests.support.frames import make_df


def build_shingles(text, width):
    words = extract_words(text, r"[^\x20\x09-\x0D]+")
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, 1))
        if words
    }


def compute_reference_groups(rows, config):
    shingle_sets = [
        (doc_id, build_shingles(text, config.shingle_words)) for doc_id, text in rows
    ]
    group_ids = {doc_id: doc_id for doc_id, _ in rows}
    for (id_a, a), (id_b, b) in combinations(
        [s for s in shingle_sets if s[1] and s[0] is not None], 2
    ):
        n_shared = len(a & b)
        if n_shared >= config.threshold * (len(a) + len(b) - n_shared):
            low, high = sorted((group_ids[id_a], group_ids[id_b]))
            group_ids = {
                node: low if root == high else root for node, root in group_ids.items()
            }
    return [
        (i, len(shingles), group_ids[i], group_ids[i] == i)
        for i, shingles in shingle_sets
    ]


def apply_random_edits(text, seed, n_edits):
    words, rng = text.split(), random.Random(seed)
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.random()}"
    return " ".join(words)


def make_near_duplicate_corpus():
    """Build exact, transitive and borderline duplicates, and dissimilar texts sharing a passage."""
    base = generate_text(1, 150)
    passage = generate_text(2, 60)
    chain_words = generate_text(3, 700).split()
    texts = [apply_random_edits(base, seed, seed % 7) for seed in range(120)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 600, 8)]
    texts += [f"{passage} {generate_text(10 + n // 2, 12)} end{n}" for n in range(60)]
    texts += [None, None, "", " \n", "one", "ONE", "one two", "one\ttwo ", "É", "é"]
    random.Random(0).shuffle(texts)
    return [
        *enumerate(texts),
        (None, base),
        (None, base),
        (5, texts[5]),
        (6, "one two"),
    ]


@pytest.mark.parametrize("block_weight", [500_000, 4000])
def test_groups_match_reference_regardless_of_tile_size(spark, block_weight):
    rows = make_near_duplicate_corpus()
    groups_df = near_duplicate_groups(
        with_conflicting_columns(documents(spark, rows)), MinHashConfig(), block_weight
    )
    assert_same_rows(groups_df, compute_reference_groups(rows, MinHashConfig()))


def test_connected_components_of_shuffled_chain_and_star_with_high_id_hub(spark):
    chain = random.Random(0).sample(range(500), 500)
    edges = [
        *zip(chain, chain[1:]),
        *((2000, n) for n in range(1000, 1100)),
        (7000, 7000),
    ]
    roots_df = find_component_roots(make_df(spark, edges, one="bigint", other="bigint"))
    star_roots = [(n, 1000) for n in (*range(1001, 1100), 2000)]
    assert_same_rows(roots_df, [(n, 0) for n in range(1, 500)] + star_roots)


def find_similarity_links(texts, config):
    shingle_sets = minhash.shingle_sets(pa.array(texts), config.shingle_words)
    indices = np.arange(len(texts))
    return minhash.cluster_tile(
        shingle_sets, indices, indices, config, config.least_agreements()
    )


def test_similarity_threshold_is_exact():
    words = [f"w{n}" for n in range(100)]
    config = MinHashConfig(shingle_words=1, threshold=Fraction(85, 100))
    assert find_similarity_links(
        [" ".join(words), " ".join(words[:85])], config
    ).tolist() == [0, 0]
    assert find_similarity_links(
        [" ".join(words), " ".join(words[:84])], config
    ).tolist() == [0, 1]


def measure_minhash_rates(n_shared, config, n_pairs=400):
    """Return hash agreement and retention rates for pairs sharing ``n_shared`` of 100 shingles."""
    shingle_hashes = (
        np.random.default_rng(0).integers(0, 1 << 63, (n_pairs, 100)).astype(np.uint64)
    )
    signatures = minhash.compute_signatures(
        [*shingle_hashes, *shingle_hashes[:, :n_shared]], config.hashes
    )
    min_agreements = config.least_agreements()
    candidate_pairs = enumerate(np.arange(n_pairs, 2 * n_pairs)[:, None])
    retained = [
        len(minhash.prune_candidates(signatures, i, candidates, min_agreements))
        for i, candidates in candidate_pairs
    ]
    return (signatures[:n_pairs] == signatures[n_pairs:]).mean(), np.mean(retained)


def test_pruning_keeps_similar_pairs_and_drops_dissimilar_pairs():
    assert measure_minhash_rates(80, MinHashConfig()) == (
        pytest.approx(0.8, abs=0.01),
        1,
    )
    assert measure_minhash_rates(50, MinHashConfig()) == (
        pytest.approx(0.5, abs=0.01),
        0,
    )


def test_higher_miss_probability_prunes_more_within_false_negative_bound():
    assert 0.8 <= measure_minhash_rates(80, MinHashConfig(miss_probability=0.2))[1] < 1


def test_large_group_is_split_across_tiles_without_intra_group_comparisons(spark):
    doc_id = col("id")
    areas_df = spark.range(20_010).select(
        lit(0).alias("area"),
        doc_id.alias("doc_id"),
        doc_id.alias("home"),
        when(doc_id < 20_000, 0).otherwise(doc_id).alias("group"),
        lit(10).alias("weight"),
    )
    tile_sizes = [
        row["count"]
        for row in _assign_area_tiles(areas_df, 1000).groupBy("tile").count().collect()
    ]
    assert max(tile_sizes) < 160
    assert sum(tile_sizes) == 20_000 + 10 * len(tile_sizes)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    long_text = generate_text(1, 300_000)
    rows = [
        (2, long_text),
        (1, f"{long_text} more"),
        (3, "a b"),
        (3, "a b"),
        (4, "a b"),
    ]
    rows += [(None, "a b"), (5, None), (6, None)]
    docs_df = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_same_rows(
        deduplicated_df.select("doc_id", "key"),
        [(n, "extra") for n in (1, 3, 5, 6, None)],
    )


def test_empty_table(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0
