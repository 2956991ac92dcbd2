"""Tokenize text into one row per word or n-gram, preserving the other columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrays_zip,
    asc,
    col,
    concat_ws,
    count,
    desc,
    explode,
    inline,
    inline_outer,
)

from tallymart.functions.text import STANDARD_ALPHABET, split_lines, word_ngrams, words


def deduplicate_lines_with_counts(texts: DataFrame, column: str) -> DataFrame:
    """Split ``column`` into lines and deduplicate the rows, counting occurrences in ``repeats``.

    Shuffling a line is much cheaper than tokenizing it. Afterwards, boilerplate and duplicates are
    tokenized only once, and the lines of a large document or file are distributed across all tasks.
    """
    lines = texts.withColumn(column, explode(split_lines(col(column))))
    return lines.groupBy(*texts.columns).agg(count("*").alias("repeats"))


def tokenize_lines(
    texts: DataFrame, column: str, alphabet: str = STANDARD_ALPHABET
) -> DataFrame:
    """Return one row per line of ``column``, with its tokens in the ``words`` array."""
    lines = texts.withColumn(column, explode(split_lines(col(column))))
    return lines.withColumn("words", words(col(column), alphabet)).drop(column)


def explode_word_pairs(texts: DataFrame, column: str = "value") -> DataFrame:
    """Return one row per ``word`` with its ``next_word``, which is null at the end of a line.

    A line with no words yields one row in which both are null.
    """
    next_words = F.slice("words", 2, array_size("words"))
    pairs = inline_outer(arrays_zip("words", next_words)).alias("word", "next_word")
    return tokenize_lines(texts, column).select("*", pairs).drop("words")


def terms(
    texts: DataFrame,
    column: str = "value",
    length: int = 1,
    alphabet: str = STANDARD_ALPHABET,
) -> DataFrame:
    """Return one row per occurrence of an n-gram of ``length`` words, space-separated in ``word``.

    N-grams can span dropped tokens and sentence boundaries, but never line breaks.
    """
    if length < 1:
        raise ValueError(f"A term has at least one word, got {length}")
    passthrough_cols = [name for name in texts.columns if name not in (column, "word")]
    if length == 1:
        return texts.select(
            *passthrough_cols, explode(words(col(column), alphabet)).alias("word")
        )
    word_cols = [f"_word_{index}" for index in range(length)]
    ngrams = tokenize_lines(texts, column, alphabet).select(
        *passthrough_cols, inline(word_ngrams(col("words"), length)).alias(*word_cols)
    )
    return ngrams.select(*passthrough_cols, concat_ws(" ", *word_cols).alias("word"))


def frequency_order() -> list[Column]:
    """Return sort keys for descending ``count``, breaking ties by ``word`` in code point order."""
    return [desc("count"), asc("word")]
