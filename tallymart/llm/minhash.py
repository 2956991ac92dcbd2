"""Shingling, MinHash signatures, and near-duplicate clustering within a single tile."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from math import comb

import numpy as np
import pyarrow as pa

from tallymart.llm import arrays

# Number of shingles run through all hash functions at once, sized to fit in the CPU cache.
_SHINGLE_BATCH_SIZE = 512


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and LSH settings for near-duplicate detection.

    A pair with similarity ``s`` shares no band with probability ``(1 - s ** band_size) ** bands``.
    ``miss_probability`` bounds the posterior probability that a pruned candidate is a true match.
    """

    shingle_words: int = 5
    threshold: Fraction = Fraction(4, 5)
    bands: int = 42
    band_size: int = 6
    batch_size: int = 32
    miss_probability: float = 1e-6

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or not 0 < self.miss_probability < 1:
            raise ValueError(
                "The threshold and the miss probability must lie between 0 and 1"
            )

    @property
    def hashes(self) -> int:
        return self.bands * self.band_size

    def least_agreements(self) -> list[tuple[int, int]]:
        """Return the pruning schedule: (hashes compared so far, minimum matches) for each batch.

        With a uniform prior, ``m`` matches in ``n`` hashes give the similarity the posterior
        Beta(m + 1, n - m + 1). Its mass above the threshold equals the probability of at most ``m``
        successes in ``n + 1`` trials at that threshold. The miss probability is split evenly
        across the batches.
        """
        hash_counts = [
            *range(self.batch_size, self.hashes, self.batch_size),
            self.hashes,
        ]
        p = float(self.threshold)
        batch_miss_probability = self.miss_probability / len(hash_counts)
        schedule = []
        for n in hash_counts:
            pmf = [comb(n + 1, m) * p**m * (1 - p) ** (n + 1 - m) for m in range(n)]
            schedule.append(
                (n, int(np.searchsorted(np.cumsum(pmf), batch_miss_probability)))
            )
        return schedule


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct ``width``-word shingles.

    A text with fewer than ``width`` words yields a single shingle. One with no words yields none.
    """
    words = arrays.split_words(texts, arrays.WHITE_SPACE)
    hashes = arrays.hash_words(words.vocabulary)[words.codes]
    # Zero-pad each text so that short texts still produce a complete shingle.
    hashes = np.insert(hashes, np.repeat(words.bounds[1:], width - 1), 0)
    shingles = hashes
    for offset in range(1, width):
        shingles = arrays.mix64(shingles[:-1]) + hashes[offset:]
    starts = words.bounds[:-1] + (width - 1) * np.arange(len(texts))
    ends = starts + np.maximum(words.counts - width + 1, words.counts > 0)
    return [arrays.distinct(shingles[start:end]) for start, end in zip(starts, ends)]


def compute_signatures(sets: list[np.ndarray], num_hashes: int) -> np.ndarray:
    """Return one MinHash signature per set, using ``num_hashes`` 32-bit permutations."""
    factors = (
        arrays.mix64(np.arange(1, num_hashes + 1, dtype=np.uint64)).astype(np.uint32)
        | 1
    )
    signatures = np.full((len(sets), num_hashes), np.iinfo(np.uint32).max, np.uint32)
    for signature, shingles in zip(signatures, sets):
        # An odd number times a random odd factor is uniformly distributed over the odd numbers.
        values = (shingles.astype(np.uint32) | 1)[:, None]
        for start in range(0, len(values), _SHINGLE_BATCH_SIZE):
            permuted = values[start : start + _SHINGLE_BATCH_SIZE] * factors
            np.minimum(signature, permuted.min(axis=0), out=signature)
    return signatures


def band_keys(signatures: np.ndarray, config: MinHashConfig) -> np.ndarray:
    """Return each signature's LSH bucket keys, hashing every band together with its index."""
    bands = signatures.reshape(len(signatures), config.bands, config.band_size)
    keys = arrays.mix64(np.arange(config.bands, dtype=np.uint64))
    for row in range(config.band_size):
        keys = arrays.mix64(keys + bands[:, :, row])
    return keys.view(np.int64)


def prune_candidates(
    signatures: np.ndarray,
    index: int,
    candidates: np.ndarray,
    schedule: list[tuple[int, int]],
) -> np.ndarray:
    """Return the ``candidates`` for signature ``index`` that pass sequential Bayesian pruning."""
    match_counts = np.zeros(len(candidates), np.int64)
    start = 0
    for end, min_matches in schedule:
        if not len(candidates):
            break
        match_counts += (
            signatures[candidates, start:end] == signatures[index, start:end]
        ).sum(axis=1)
        keep_mask = match_counts >= min_matches
        candidates = candidates[keep_mask]
        match_counts = match_counts[keep_mask]
        start = end
    return candidates


class _JaccardVerifier:
    """Checks exact Jaccard similarity between the full shingle sets of a tile.

    Each set is delta-encoded against the shingles present in most sets. This preserves pairwise
    symmetric differences, and the deltas are small when the tile holds near duplicates.
    """

    def __init__(self, sets: list[np.ndarray], threshold: Fraction):
        self._threshold = Fraction(threshold).limit_denominator(10**6)
        self._sizes = np.array([len(shingles) for shingles in sets])
        shingles, doc_counts = np.unique(np.concatenate(sets), return_counts=True)
        majority_shingles = shingles[2 * doc_counts > len(sets)]
        deltas = [
            np.setxor1d(shingles, majority_shingles, assume_unique=True)
            for shingles in sets
        ]
        self._changed = np.array([len(delta) for delta in deltas])
        # Delta entries unique to one set only need to be counted, not stored.
        _, codes, doc_counts = np.unique(np.concatenate(deltas), False, True, True)
        is_shared = doc_counts[codes] > 1
        self._codes = codes[is_shared]
        self._marks = np.zeros(len(doc_counts), bool)
        self._bounds = arrays.sizes_to_offsets(is_shared)[
            arrays.sizes_to_offsets(self._changed)
        ]

    def similar(self, index: int, candidates: np.ndarray) -> np.ndarray:
        """Return the ``candidates`` whose similarity to set ``index`` meets the threshold."""
        query_codes = self._codes[self._bounds[index] : self._bounds[index + 1]]
        sizes = self._bounds[candidates + 1] - self._bounds[candidates]
        self._marks[query_codes] = True
        in_query = self._marks[
            self._codes[arrays.concat_ranges(self._bounds[candidates], sizes)]
        ]
        self._marks[query_codes] = False
        delta_overlap = np.diff(
            arrays.sizes_to_offsets(in_query)[arrays.sizes_to_offsets(sizes)]
        )
        sym_diff = self._changed[index] + self._changed[candidates] - 2 * delta_overlap
        intersection = (self._sizes[index] + self._sizes[candidates] - sym_diff) // 2
        threshold = self._threshold
        return candidates[
            threshold.denominator * intersection
            >= threshold.numerator * (intersection + sym_diff)
        ]


def cluster_tile(
    sets: list[np.ndarray],
    groups: np.ndarray,
    sides: np.ndarray,
    config: MinHashConfig,
    schedule: list[tuple[int, int]],
) -> np.ndarray:
    """Merge ``groups`` connected by verified matches and return each set's minimum group id.

    Candidate pairs share an LSH band. Sets in the same group or on the same side are never
    compared, so a cluster of near duplicates costs about one comparison per member.
    """
    signatures = compute_signatures(sets, config.hashes)
    keys = band_keys(signatures, config)
    groups = groups.copy()
    verifier = None
    for index in range(len(sets) - 1):
        remaining = slice(index + 1, None)
        is_eligible = (groups[remaining] != groups[index]) & (
            sides[remaining] != sides[index]
        )
        eligible_indices = index + 1 + np.flatnonzero(is_eligible)
        candidates = eligible_indices[
            (keys[eligible_indices] == keys[index]).any(axis=1)
        ]
        to_verify = prune_candidates(signatures, index, candidates, schedule)
        if len(to_verify):
            verifier = verifier or _JaccardVerifier(sets, config.threshold)
            connected_groups = np.append(
                groups[verifier.similar(index, to_verify)], groups[index]
            )
            groups[np.isin(groups, connected_groups)] = connected_groups.min()
    return groups
