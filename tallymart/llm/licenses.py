"""Detect license names and notices using diagonal voting, as in sequence alignment.

Document and template word n-grams are joined on their hashes. Each hit votes for a diagonal: its
position in the text minus its position in the template. An exact copy puts all votes on one
diagonal, while insertions and deletions shift later votes to a nearby one, so neighbouring
diagonals are merged. Spans with enough votes are then verified against the template.

Uses only built-in Spark functions. Only the hits and the few texts with candidate spans are
shuffled.
"""

from __future__ import annotations

import re
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    get,
    greatest,
    inline,
    lag,
    least,
    levenshtein,
    lit,
    lower,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from tallymart.llm.frames import (
    document_key,
    empty_array_if_null,
    with_struct_fields,
    left_join_sparse,
)
from tallymart.llm.license_templates import LICENSE_TEMPLATES, Template
from tallymart.llm.spans import let
from tallymart.sources.scratch import staged

# Non-alphanumeric ASCII. Java regexes match listed characters much faster than ranges.
_SEPARATORS = "".join(
    f"\\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)

# Template n-grams are broadcast, so cap the total template size.
_MAX_TEMPLATE_WORDS = 1_000_000


def extract_words(text: Column | str) -> Column:
    """Tokenize into runs of ASCII letters, digits and non-ASCII characters. Null gives no words."""
    return array_remove(split(coalesce(text, lit("")), f"[{_SEPARATORS}]+"), "")


def _normalise_words(words: Column) -> Column:
    """Join words with spaces and lowercase ASCII letters."""
    return translate(
        array_join(words, " "), string.ascii_uppercase, string.ascii_lowercase
    )


def _template_catalogue(templates: Sequence[Template]) -> Column:
    """Build a constant array of each template's ``label``, ``words`` and ``min_similarity``."""
    return array(
        *(
            struct(
                lit(template.label).alias("label"),
                extract_words(lit(template.text)).alias("words"),
                lit(float(template.min_similarity)).alias("min_similarity"),
            )
            for template in templates
        )
    )


def _hash_ngrams(df: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Explode ``hashes`` into ``width``-word n-grams with position ``place`` and hash ``gram``."""
    position, width = col("place"), col("width")
    ngrams_df = df.select("*", posexplode("hashes").alias("place", "first"))
    ngrams_df = ngrams_df.filter(position + width <= size("hashes"))
    next_hashes = [
        when(width > i, get("hashes", position + i)) for i in range(1, max(widths))
    ]
    return ngrams_df.withColumn("gram", xxhash64(width, "first", *next_hashes)).drop(
        "hashes", "first"
    )


def _word_hashes(words: Column) -> Column:
    """Hash each lowercased word. Span verification removes the rare false positives."""
    return transform(words, lambda word: xxhash64(lower(word)))


def _find_ngram_matches(
    docs_df: DataFrame, templates: Sequence[Template], ngram_size: int
) -> DataFrame:
    """Return matching n-grams with their ``place`` in the text, ``template`` and its ``offset``."""
    lengths = [
        len(re.findall(f"[^{_SEPARATORS}]+", template.text)) for template in templates
    ]
    if not templates or min(lengths) < 1 or sum(lengths) > _MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"Templates need words, and at most {_MAX_TEMPLATE_WORDS} in all"
        )
    widths = sorted({min(length, ngram_size) for length in lengths})

    catalogue_df = docs_df.sparkSession.range(1).select(
        posexplode(_template_catalogue(templates))
    )
    templates_df = catalogue_df.select(
        col("pos").alias("template"),
        size("col.words").alias("length"),
        (col("col.min_similarity") >= 1).alias("exact"),
        least(size("col.words"), lit(ngram_size)).alias("width"),
        _word_hashes(col("col.words")).alias("hashes"),
    )
    template_ngrams_df = _hash_ngrams(templates_df, widths).withColumnRenamed(
        "place", "offset"
    )

    hashed_doc = struct(
        document_key().alias("key"), _word_hashes(extract_words("text")).alias("hashes")
    )
    hashed_df = docs_df.select(inline(array(hashed_doc))).withColumn(
        "width", explode(lit(widths))
    )
    return (
        _hash_ngrams(hashed_df, widths)
        .drop("width")
        .join(broadcast(template_ngrams_df), "gram")
    )


def _find_candidates(hits_df: DataFrame, max_drift: int, min_votes: float) -> DataFrame:
    """Select candidate ``matches`` (template and word span) per document ``key`` by voting."""
    hit = struct("offset", "place")
    group_cols = ["key", "template", "length", "width", "exact"]
    diagonals_df = hits_df.groupBy(
        *group_cols, (col("place") - col("offset")).alias("diagonal")
    ).agg(
        collect_set("offset").alias("offsets"),
        F.min(hit).alias("first"),
        F.max(hit).alias("last"),
    )
    num_ngrams = col("length") - col("width") + 1
    diagonals_df = diagonals_df.filter(~col("exact") | (size("offsets") == num_ngrams))

    # Consecutive copies are one template length apart and must not be merged.
    max_gap = when(col("exact"), 0).otherwise(least(lit(max_drift), col("length") / 2))
    window = Window.partitionBy("key", "template").orderBy("diagonal")
    is_new_band = col("diagonal") - lag("diagonal").over(window) > max_gap
    banded_df = diagonals_df.withColumn("gap", is_new_band).withColumn(
        "band", count_if("gap").over(window)
    )
    bands_df = banded_df.groupBy(*group_cols, "band").agg(
        F.sum(size("offsets")).alias("votes"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
    )

    first_hit = col("first")
    last_hit = col("last")
    span = struct(
        greatest(first_hit.place - first_hit.offset, lit(0))
        .cast("bigint")
        .alias("first_word"),
        "template",
        (last_hit.place - last_hit.offset + col("length"))
        .cast("bigint")
        .alias("end_word"),
    )
    candidates_df = bands_df.filter(col("votes") >= min_votes * num_ngrams)
    return candidates_df.groupBy("key").agg(
        sort_array(collect_list(span)).alias("matches")
    )


def _verify_candidates(candidates: Column, words: Column, catalogue: Column) -> Column:
    """Keep the candidates whose Levenshtein similarity meets their template's threshold."""

    def score_candidate(span: Column) -> Column:
        template = catalogue[span.template]
        end = least(span.end_word, size(words).cast("bigint"))
        start = span.first_word.cast("int")
        span_words = F.slice(words, start + 1, end.cast("int") - start)
        text_pair = array(
            _normalise_words(span_words), _normalise_words(template.words)
        )
        similarity = let(
            text_pair,
            lambda pair: 1
            - levenshtein(pair[0], pair[1]) / array_max(transform(pair, F.length)),
        )
        match = span.withField("end_word", end).withField("label", template.label)
        return match.withField("similarity", similarity)

    matches = transform(candidates, score_candidate)
    return F.filter(
        matches, lambda m: m.similarity >= catalogue[m.template].min_similarity
    )


def scan_licenses(
    docs_df: DataFrame,
    templates: Sequence[Template] = LICENSE_TEMPLATES,
    ngram_size: int = 3,
    max_drift: int = 8,
    min_votes: float = 0.3,
) -> DataFrame:
    """Scan each ``text`` for ``templates`` and add ``matches`` and ``n_words`` columns.

    Each match has a zero-based ``first_word``, an exclusive ``end_word``, the ``template`` index,
    the template's ``label``, and a ``similarity``: 1 minus the edit distance divided by the longer
    text's length. Matches may overlap and are sorted by first word, then template. Matching
    ignores ASCII case and word separators.

    Diagonals at most ``max_drift`` words apart are merged. ``min_votes`` is the fraction of a
    template's n-grams that a span must match to be verified. A template shorter than
    ``ngram_size`` words is treated as a single n-gram.

    Null or empty text has no words and no matches. Each row is scanned independently, even if its
    ``doc_id`` is null or duplicated.
    """
    candidates_df = staged(
        _find_candidates(
            _find_ngram_matches(docs_df, templates, ngram_size), max_drift, min_votes
        )
    )

    def build_result(words: Column) -> Column:
        matches = _verify_candidates(
            empty_array_if_null("matches"), words, _template_catalogue(templates)
        )
        return struct(
            size(words).cast("bigint").alias("n_words"), matches.alias("matches")
        )

    joined_df = left_join_sparse(docs_df, document_key(), candidates_df)
    return with_struct_fields(joined_df, let(extract_words("text"), build_result))
