"""Score texts for toxicity with a factorization machine over hashed terms.

An insult and a mention of a group can be harmless separately but toxic together. A linear model
misses this interaction; the factorization machine's latent factors capture it.

Spark computes each hashed term's document frequency in toxic and clean examples. Terms too rare to
be statistically significant get zero weight, which prevents overfitting to long documents. The
model is fitted on the remaining terms and sent to the tasks that score the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    log,
    struct,
    when,
    xxhash64,
)

from tallymart.llm import arrays
from tallymart.llm.factorization import (
    FactorizationMachine,
    SparseRows,
    TrainingConfig,
    fit_factorization_machine,
)
from tallymart.llm.frames import iter_text_blocks, with_text_results
from tallymart.sources.scratch import staged

# Terms are hashed to this many bits, which bounds the model size.
HASH_BITS = 22

# A word's prefix is also a term, so variants of the same insult share learned weights.
_STEM_BYTES = 4

# Added to each text's word count so that a single word cannot dominate a very short text.
_LENGTH_SMOOTHING = 20


class ToxicityModel(NamedTuple):
    """A fitted model: the sorted hashes of the selected ``terms``, their feature ``scales``, and a
    factorization ``machine`` with one feature per term."""

    terms: np.ndarray
    scales: np.ndarray
    machine: FactorizationMachine


def _hashed_terms(words: arrays.TokenizedTexts) -> np.ndarray:
    """Hash the vocabulary into a two-row array: word hashes, then stem hashes."""
    stems = pc.binary_slice(words.vocabulary, 0, _STEM_BYTES).dictionary_encode()
    stem_hashes = arrays.mix64(arrays.hash_words(stems.dictionary))[
        stems.indices.to_numpy()
    ]
    hashes = np.stack([arrays.hash_words(words.vocabulary), stem_hashes])
    return (hashes >> 64 - HASH_BITS).astype(np.int64)


def _extract_features(
    texts: pa.Array, terms: np.ndarray, scales: np.ndarray
) -> SparseRows:
    """Compute the scaled square root of the smoothed term frequency for each text and term."""
    words = arrays.split_words(texts, arrays.NON_ALPHANUMERIC)
    indices = (
        pc.index_in(_hashed_terms(words).ravel(), pa.array(terms))
        .fill_null(-1)
        .to_numpy()
    )
    columns = indices.reshape(2, -1)[:, words.codes]
    is_known = columns >= 0
    doc_indices = np.broadcast_to(arrays.parent_indices(words.counts), columns.shape)
    entries, counts = np.unique(
        doc_indices[is_known] << 32 | columns[is_known], return_counts=True
    )
    rows, columns = np.divmod(entries, 1 << 32)
    values = scales[columns] * np.sqrt(
        counts / (words.counts[rows] + _LENGTH_SMOOTHING)
    )
    return SparseRows(np.searchsorted(rows, np.arange(len(texts) + 1)), columns, values)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each term's total and toxic document frequency for every block of examples."""
    for batch in batches:
        labels = batch["toxic"].to_numpy()
        for texts in iter_text_blocks([batch["text"]]):
            words = arrays.split_words(texts, arrays.NON_ALPHANUMERIC)
            pairs = _hashed_terms(words)[:, words.codes] << 32 | arrays.parent_indices(
                words.counts
            )
            terms, rows = np.divmod(arrays.distinct(pairs.ravel()), 1 << 32)
            offsets = np.append(arrays.run_starts(terms), len(terms))
            toxic_counts = np.diff(arrays.sizes_to_offsets(labels[rows])[offsets])
            yield pa.record_batch(
                {
                    "term": terms[offsets[:-1]],
                    "n": np.diff(offsets),
                    "toxic": toxic_counts,
                }
            )
            labels = labels[len(texts) :]


def _log_likelihood(successes: Column, trials: Column) -> Column:
    """Return the Bernoulli log-likelihood of ``successes`` in ``trials`` at the observed rate."""
    return sum(
        when(n > 0, n * log(n / trials)).otherwise(0)
        for n in (successes, trials - successes)
    )


def _select_informative_terms(
    examples: DataFrame,
    total: int,
    toxic_total: int,
    min_g_statistic: float,
    common_fraction: float,
) -> pa.Table:
    """Select terms that are associated with the label or common, each with a feature ``scale``."""
    counts = examples.mapInArrow(_count_terms, "term bigint, n bigint, toxic bigint")
    counts = counts.groupBy("term").agg(
        F.sum("n").alias("n"), F.sum("toxic").alias("toxic")
    )
    n, toxic = col("n"), col("toxic")
    g_statistic = 2 * (
        _log_likelihood(toxic, n)
        + _log_likelihood(toxic_total - toxic, total - n)
        - _log_likelihood(lit(toxic_total), lit(total))
    )
    prior = (toxic_total + 0.5) / (total + 1)
    log_odds = log((toxic + prior) / (n - toxic + 1 - prior) * (1 - prior) / prior)
    selected = counts.filter(
        (g_statistic >= min_g_statistic) | (n >= max(common_fraction * total, 20))
    )
    # Larger values weaken regularization, so a rare but informative term can still drive the score.
    scale = 1 + 3 * F.abs(log_odds)
    return selected.select("term", scale.alias("scale")).toArrow().sort_by("term")


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    min_g_statistic: float = 12.0,
    common_fraction: float = 0.1,
    training: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Fit a model on the ``text`` of ``docs`` using 0/1 ``labels`` (``doc_id``, ``toxic``).

    At most ``max_examples`` labels are sampled by id hash; training runs in a single process. A
    term becomes a feature if its G statistic against the label is at least ``min_g_statistic``, or
    if it occurs in at least ``common_fraction`` of the examples, which is frequent enough to learn
    pairwise interactions even when neither term is predictive alone.

    Null ids and null labels are ignored. An id with conflicting labels counts as toxic, and an id
    with several texts yields one example. If there are no examples, every text scores 0.
    """
    targets = labels.filter(col("doc_id").isNotNull() & col("toxic").isNotNull())
    targets = targets.groupBy("doc_id").agg(
        F.max(col("toxic").cast("int") > 0).alias("toxic")
    )
    sample = targets.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
    examples = staged(
        docs.select("doc_id", "text")
        .join(broadcast(sample), "doc_id")
        .groupBy("doc_id", col("toxic").cast("int").alias("toxic"))
        .agg(F.max("text").alias("text"))
    )
    total, toxic_total = examples.agg(count("*"), F.sum("toxic")).first()
    if not total:
        empty_machine = FactorizationMachine(-np.inf, np.zeros((0, 1)))
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), empty_machine)
    selected = _select_informative_terms(
        examples, total, toxic_total, min_g_statistic, common_fraction
    )
    terms = selected["term"].to_numpy()
    scales = selected["scale"].to_numpy()

    def featurize(blocks: Iterator[pa.Array]) -> Iterator[list[pa.Array]]:
        for features in (_extract_features(texts, terms, scales) for texts in blocks):
            flat_arrays = features.columns.astype(np.int32), features.values.astype(
                np.float32
            )
            yield [
                arrays.list_array(np.diff(features.bounds), array)
                for array in flat_arrays
            ]

    schema = {"columns": "array<int>", "values": "array<float>"}
    table = (
        with_text_results(examples, featurize, schema)
        .drop("text")
        .toArrow()
        .sort_by("doc_id")
    )
    offsets = arrays.sizes_to_offsets(pc.list_value_length(table["columns"]).to_numpy())
    features = SparseRows(
        offsets, *(pc.list_flatten(table[name]).to_numpy() for name in schema)
    )
    machine = fit_factorization_machine(
        features, table["toxic"].to_numpy(), len(terms), training
    )
    return ToxicityModel(terms, scales, machine)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``: the probability that a document is toxic, based only on its full ``text``.

    Null or empty text gets the same score as text with no known terms.
    """
    terms, scales, machine = model

    def score_blocks(blocks: Iterator[pa.Array]) -> Iterator[list[pa.Array]]:
        for texts in blocks:
            yield [
                pa.array(
                    machine.probabilities(_extract_features(texts, terms, scales)),
                    pa.float64(),
                )
            ]

    return with_text_results(docs, score_blocks, {"score": "double"})


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Return the ``docs`` that score below ``threshold``, with their columns unchanged."""
    scored = score_toxicity(docs.select(struct("*").alias("row"), "text"), model)
    return scored.filter(col("score") < threshold).select("row.*")
