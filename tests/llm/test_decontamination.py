"""Test the FM-index against naive search and decontamination against a brute-force n-gram scan."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallymart.llm.decontamination import decontaminate, find_contamination
from tallymart.llm.fm_index import END, PADDING, FmIndex, _sort_order, suffix_array
from tests.llm.support import (
    collect_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
    extract_words,
)
from tests.support.frames import make_df

SYMBOL_LISTS = st.lists(st.integers(1, 4), max_size=150)


@settings(deadline=None, database=None)
@given(SYMBOL_LISTS)
def test_suffix_array_sorts_suffixes(symbols):
    text = [*symbols, END]
    assert suffix_array(np.array(text)).tolist() == sorted(
        range(len(text)), key=lambda i: text[i:]
    )


def test_sort_order_handles_keys_too_wide_to_pack():
    order, keys = _sort_order(np.array([1 << 62, 5, 1 << 61]), (1 << 62) + 1)
    assert (order.tolist(), keys.tolist()) == ([1, 2, 0], [5, 1 << 61, 1 << 62])


@settings(deadline=None, database=None)
@given(
    SYMBOL_LISTS,
    st.lists(st.lists(st.integers(1, 9), min_size=1, max_size=4)),
    st.integers(1, 20),
)
def test_index_locates_every_occurrence(text, patterns, sample_rate):
    padded = np.array([[PADDING] * (4 - len(p)) + p for p in patterns], int).reshape(
        -1, 4
    )
    occurrences = FmIndex(np.array(text, int), sample_rate).occurrences(padded)
    positions = range(len(text))
    expected = [
        (n, i)
        for n, p in enumerate(patterns)
        for i in positions
        if text[i : i + len(p)] == p
    ]
    assert sorted(zip(*occurrences)) == expected


def benchmark(spark, rows):
    return make_df(spark, rows, item_id="bigint", text="string")


def find_reference_overlaps(text, items, ngram_size):
    words = extract_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = extract_words(item)
        size = min(ngram_size, len(item))
        ngrams = {
            tuple(item[i : i + size]) for i in range(len(item) - size + 1) if size
        }
        for start in range(len(words)):
            if tuple(words[start : start + size]) in ngrams:
                hit_positions.update(range(start, start + size))
                matched_ids.add(item_id)
    return len(words), sorted(hit_positions), sorted(matched_ids)


@pytest.mark.parametrize(
    "options", [{}, {"shard_bytes": 300, "benchmark_block_bytes": 100}]
)
def test_overlaps_match_reference_regardless_of_shard_and_block_size(spark, options):
    items = [(n, generate_text(n, n + 2, vocabulary=4)) for n in range(9)] + [
        (20, None),
        (21, "?!"),
    ]
    items += [(3, "Été, WG"), items[0]]
    rows = [(n, generate_text(100 + n, 3 * n, vocabulary=4)) for n in range(30)]
    rows += [
        (30, None),
        (31, "été wg; Été—wg, Été-Wg"),
        (None, rows[9][1]),
        rows[9],
        (9, "wg"),
    ]
    contamination_df = find_contamination(
        documents(spark, rows), benchmark(spark, items), 4, **options
    )
    results = contamination_df.collect()
    assert len(results) == len(rows)
    for row in results:
        hit_positions = [
            pos for span in row.spans for pos in range(span.first_word, span.end_word)
        ]
        assert (row.n_words, hit_positions, row.item_ids) == find_reference_overlaps(
            row.text, items, 4
        )
        assert row.n_hit == len(hit_positions)
        assert all(a.end_word < b.first_word for a, b in zip(row.spans, row.spans[1:]))
        for span in row.spans:
            span_words = extract_words(row.text)[span.first_word : span.end_word]
            assert extract_words(row.text[span.start : span.end]) == span_words


def test_ngrams_do_not_cross_document_boundaries(spark):
    docs_df = make_df(
        spark, [(1, "x a b"), (2, "c d x")], doc_id="bigint", text="string"
    ).coalesce(1)
    contamination_df = find_contamination(docs_df, benchmark(spark, [(1, "a b c d")]))
    assert collect_by_id(contamination_df, "n_hit") == {1: 0, 2: 0}


def test_drops_documents_at_five_percent_overlap_and_removes_spans_below_it(spark):
    passage = "The quick brown fox"
    long_text = generate_text(3, 400_000)
    rows = [
        (1, f"{generate_text(1, 76)} {passage}"),
        (2, f"\ufeff😀 {passage.upper()}! {generate_text(2, 76)}"),
        (3, f"{long_text} {passage} end"),
        (4, None),
        (5, "clean"),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    cleaned_df = decontaminate(
        docs_df, with_conflicting_columns(benchmark(spark, [(None, passage)]))
    )
    assert cleaned_df.columns == docs_df.columns
    assert collect_by_id(cleaned_df, "text") == {
        2: f"\ufeff😀 \n! {generate_text(2, 76)}",
        3: f"{long_text} \n end",
        4: None,
        5: "clean",
    }
    assert set(collect_by_id(cleaned_df, "spans").values()) == {"extra"}


def test_long_repetitive_text_yields_single_span(spark):
    docs_df = with_conflicting_columns(documents(spark, [(1, "ha " * 100_000)]))
    row = find_contamination(docs_df, benchmark(spark, [(7, "ha " * 20)])).first()
    assert (row.n_hit, len(row.spans), row.item_ids, row["a.b"]) == (
        100_000,
        1,
        [7],
        "extra",
    )


def test_empty_tables(spark):
    assert (
        find_contamination(documents(spark, []), benchmark(spark, [(1, "a")])).count()
        == 0
    )
    contamination_df = find_contamination(
        documents(spark, [(1, "a"), (2, "")]), benchmark(spark, [])
    )
    assert collect_by_id(contamination_df, "contaminated") == {1: False, 2: False}
