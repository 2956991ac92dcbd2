"""Detect and remove benchmark passages to keep evaluation data out of the training corpus.

The corpus is sharded within its input partitions, so no text is shuffled. A word-level FM-index is
built per shard and searched for all benchmark n-grams at once. Matches are then located and merged
into removal spans.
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
    aggregate,
    array,
    array_append,
    array_union,
    col,
    concat,
    greatest,
    inline,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from tallymart.llm import arrays
from tallymart.llm.fm_index import END, PADDING, FmIndex
from tallymart.llm.frames import (
    BLOCK_BYTES,
    private_name,
    with_struct_fields,
    with_text_results,
)
from tallymart.llm.spans import replace_spans
from tallymart.sources.scratch import latest_only, staged

# The document separator symbol, and the first symbol assigned to words.
_BREAK, _FIRST_WORD = 1, 2
_SPAN_FIELDS = ("first_word", "end_word", "start", "end")
_SPANS = f"array<struct<{', '.join(f'{name}: bigint' for name in _SPAN_FIELDS)}>>"


class _NgramIndex(NamedTuple):
    """An inverted index from distinct n-grams to the benchmark items of one block."""

    vocabulary: pa.Array
    words: np.ndarray  # one left-padded row of vocabulary indices per n-gram
    item_ids: pa.Array  # distinct item ids
    item_bounds: (
        np.ndarray
    )  # n-gram i occurs in items[item_bounds[i] : item_bounds[i + 1]]
    items: np.ndarray  # indices into item_ids


def _build_ngram_index(items: pa.Table, width: int) -> _NgramIndex:
    words = arrays.split_words(items["text"].combine_chunks(), arrays.NON_ALPHANUMERIC)
    encoded_ids = (
        items["item_id"].combine_chunks().dictionary_encode(null_encoding="encode")
    )
    lengths = np.minimum(words.counts, width)
    ngram_counts = np.where(lengths > 0, words.counts - lengths + 1, 0)
    item_idx = arrays.parent_indices(ngram_counts)
    ends = arrays.concat_ranges(words.bounds[:-1] + lengths, ngram_counts)
    positions = ends[:, None] + np.arange(-width, 0)
    ngrams = np.where(
        positions >= words.bounds[item_idx, None],
        words.codes[positions.clip(0)],
        PADDING,
    )
    unique_ngrams, ngram_idx = np.unique(ngrams, axis=0, return_inverse=True)
    postings = encoded_ids.indices.to_numpy()[item_idx[np.argsort(ngram_idx)]]
    offsets = arrays.sizes_to_offsets(np.bincount(ngram_idx))
    return _NgramIndex(
        words.vocabulary, unique_ngrams, encoded_ids.dictionary, offsets, postings
    )


def _find_ngram_matches(
    words: arrays.TokenizedTexts, ngrams: _NgramIndex
) -> tuple[np.ndarray, ...]:
    """Return the n-gram index, document index and shard-relative word offset of every match."""
    fm_index = FmIndex(np.insert(words.codes + _FIRST_WORD, words.bounds[1:], _BREAK))
    # Benchmark words missing from the shard map to END (unknown); the last entry maps padding.
    symbols = np.append(
        np.full(len(ngrams.vocabulary), END, np.int32), np.int32(PADDING)
    )
    benchmark_codes = (
        pc.index_in(words.vocabulary, ngrams.vocabulary).fill_null(-1).to_numpy()
    )
    shared_codes = np.flatnonzero(benchmark_codes >= 0)
    symbols[benchmark_codes[shared_codes]] = shared_codes + _FIRST_WORD

    ngram_idx, positions = fm_index.occurrences(symbols[ngrams.words])
    doc_starts = words.bounds + np.arange(len(words.bounds))
    doc_idx = np.searchsorted(doc_starts, positions, "right") - 1
    return ngram_idx, doc_idx, positions - doc_idx


def _removal_spans(
    texts: pa.Array,
    words: arrays.TokenizedTexts,
    doc_idx: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> pa.Array:
    """Merge overlapping or adjacent word ranges per text and add their code point offsets."""
    order = np.argsort(starts)
    doc_idx = doc_idx[order]
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = (starts[1:] > max_ends[:-1]) | (doc_idx[1:] != doc_idx[:-1])
    doc_idx = doc_idx[is_new_span]
    starts = starts[is_new_span]
    ends = max_ends[np.roll(is_new_span, -1)]

    data, text_offsets = arrays.text_bytes(texts)
    continuation_offsets = np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 == 0x80)
    byte_offsets = np.stack(
        [text_offsets[doc_idx], words.starts[starts], words.ends[ends - 1]]
    )
    char_base, char_starts, char_ends = byte_offsets - np.searchsorted(
        continuation_offsets, byte_offsets
    )
    word_base = words.bounds[doc_idx]
    fields = [
        starts - word_base,
        ends - word_base,
        char_starts - char_base,
        char_ends - char_base,
    ]
    sizes = np.bincount(doc_idx, minlength=len(texts))
    return arrays.list_array(sizes, pa.StructArray.from_arrays(fields, _SPAN_FIELDS))


def _matched_item_ids(
    ngrams: _NgramIndex, ngram_idx: np.ndarray, doc_idx: np.ndarray, num_docs: int
) -> pa.Array:
    """Return, for each document, the distinct ids of benchmark items with a matching n-gram."""
    doc_idx, ngram_idx = np.divmod(arrays.distinct(doc_idx << 32 | ngram_idx), 1 << 32)
    sizes = np.diff(ngrams.item_bounds)[ngram_idx]
    item_idx = ngrams.items[arrays.concat_ranges(ngrams.item_bounds[ngram_idx], sizes)]
    doc_idx, item_idx = np.divmod(
        arrays.distinct(np.repeat(doc_idx, sizes) << 32 | item_idx), 1 << 32
    )
    sizes = np.bincount(doc_idx, minlength=num_docs)
    return arrays.list_array(sizes, ngrams.item_ids.take(item_idx))


def _match_benchmark_block(
    docs_df: DataFrame, items_df: DataFrame, width: int, shard_bytes: int
) -> DataFrame:
    """Add ``n_words``, ``spans`` and ``item_ids`` for one size-bounded block of benchmark items."""
    ngrams = _build_ngram_index(items_df.toArrow(), width)

    def search_shards(shards: Iterator[pa.Array]) -> Iterator[list[pa.Array]]:
        lengths = (ngrams.words != PADDING).sum(axis=1)
        for texts in shards:
            words = arrays.split_words(texts, arrays.NON_ALPHANUMERIC)
            ngram_idx, doc_idx, starts = _find_ngram_matches(words, ngrams)
            yield [
                pa.array(words.counts),
                _removal_spans(
                    texts, words, doc_idx, starts, starts + lengths[ngram_idx]
                ),
                _matched_item_ids(ngrams, ngram_idx, doc_idx, len(texts)),
            ]

    id_type = items_df.schema["item_id"].dataType.simpleString()
    result_schema = {
        "n_words": "bigint",
        "spans": _SPANS,
        "item_ids": f"array<{id_type}>",
    }
    return with_text_results(docs_df, search_shards, result_schema, shard_bytes)


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans from different benchmark blocks."""

    def merge_or_append(acc: Column, span: Column) -> Column:
        last = try_element_at(acc, lit(-1))
        merged = last
        for name in ("end_word", "end"):
            merged = merged.withField(name, greatest(last[name], span[name]))
        prefix = F.slice(acc, 1, greatest(size(acc) - 1, lit(0)))
        can_merge = span["first_word"] <= last["end_word"]
        return when(can_merge, array_append(prefix, merged)).otherwise(
            array_append(acc, span)
        )

    return aggregate(sort_array(spans), array().cast(_SPANS), merge_or_append)


def find_contamination(
    docs_df: DataFrame,
    benchmark: DataFrame,
    width: int = 13,
    min_percent: int = 5,
    shard_bytes: int = BLOCK_BYTES,
    benchmark_block_bytes: int = 4 << 20,
) -> DataFrame:
    """Find n-gram overlap between each document's ``text`` and the items in ``benchmark``.

    ``benchmark`` has the columns ``item_id`` and ``text``. Words are runs of ASCII letters, digits
    and non-ASCII characters, with ASCII letters lowercased. An n-gram is ``width`` consecutive
    words of an item, or the whole item if it is shorter. Adds these columns:

    - ``n_words`` and ``n_hit``: the word count, and the number of words covered by a match;
    - ``spans``: runs of matched words, as zero-based, end-exclusive word offsets (``first_word``,
      ``end_word``) and code point offsets (``start``, ``end``);
    - ``item_ids``: the sorted ids of items with a matching n-gram;
    - ``contaminated``: whether at least one word, and at least ``min_percent`` of all words, match.

    Null or empty text has no words in either input. Duplicate item ids count once, with null
    treated as a single id. Each row of ``docs_df`` is evaluated independently. Texts are never
    split, so a shard may exceed ``shard_bytes``. The benchmark is sent to tasks in blocks of about
    ``benchmark_block_bytes``, and each block requires one pass over the corpus.
    """
    items_df = benchmark.select("item_id", "text").filter(col("text") != "").distinct()
    total_bytes = items_df.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_blocks = total_bytes // benchmark_block_bytes + 1
    block_col = pmod(xxhash64("item_id", "text"), lit(num_blocks))

    result_df = _match_benchmark_block(
        docs_df, items_df.filter(block_col == 0), width, shard_bytes
    )
    previous_col = private_name("earlier")
    with latest_only(docs_df.sparkSession, "contamination") as stage_intermediate:
        for block_id in range(1, num_blocks):
            # Each pass materializes the whole corpus, so retain only the copy the result reads.
            materialize = staged if block_id == num_blocks - 1 else stage_intermediate
            result_df = materialize(
                result_df.withColumn(previous_col, struct("spans", "item_ids"))
            )
            result_df = _match_benchmark_block(
                result_df, items_df.filter(block_col == block_id), width, shard_bytes
            )
            merged = struct(
                _merge_spans(concat(f"{previous_col}.spans", "spans")).alias("spans"),
                array_union(f"{previous_col}.item_ids", "item_ids").alias("item_ids"),
            )
            result_df = with_struct_fields(result_df, merged).drop(previous_col)

    hit_count = aggregate(
        "spans", lit(0).cast("bigint"), lambda acc, s: acc + s.end_word - s.first_word
    )
    result_df = result_df.withColumns(
        {"item_ids": sort_array("item_ids"), "n_hit": hit_count}
    )
    meets_threshold = 100 * col("n_hit") >= min_percent * col("n_words")
    return result_df.withColumn("contaminated", (col("n_hit") > 0) & meets_threshold)


def decontaminate(
    docs_df: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Drop contaminated documents and remove matched spans from the remaining ones.

    Each span is replaced with a newline. ``options`` are passed to ``find_contamination``.
    """
    nested_df = docs_df.select(struct("*").alias("row"), "text")
    annotated_df = find_contamination(nested_df, benchmark, **options)
    replacements = transform(
        "spans", lambda span: span.withField("replacement", lit("\n"))
    )
    cleaned_row = col("row").withField("text", replace_spans(col("text"), replacements))
    return annotated_df.filter(~col("contaminated")).select(inline(array(cleaned_row)))
