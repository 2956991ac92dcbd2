"""Exact word and n-gram statistics. Duplicate lines are included in the counts.

Unless a plan takes a column name, it reads a table of lines with the text in ``value``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    concat,
    count_distinct,
    desc,
    explode,
    lit,
    log,
    posexplode,
    stack,
)

from tallymart.functions.aggregates import most_frequent, sum_if
from tallymart.functions.text import STANDARD_ALPHABET, normalise, spellings
from tallymart.operators.joins import salted_join
from tallymart.operators.ranking import get_top_n_per_group, with_running_totals
from tallymart.operators.terms import (
    deduplicate_lines_with_counts,
    frequency_order,
    terms,
    explode_word_pairs,
)
from tallymart.sources.scratch import checkpoint_dataframe, staged

TERM_COUNTS_SCHEMA = {"word": "string", "count": "bigint"}
DATED_TERM_COUNTS_SCHEMA = {
    **TERM_COUNTS_SCHEMA,
    "first_load_date": "date",
    "last_load_date": "date",
}


def count_terms(
    texts: DataFrame,
    column: str = "value",
    length: int = 1,
    alphabet: str = STANDARD_ALPHABET,
) -> DataFrame:
    """Count each word, or each n-gram of ``length`` words, returning ``word`` and ``count``."""
    return terms(texts.select(column), column, length, alphabet).groupBy("word").count()


def count_terms_with_file_frequency(
    lines: DataFrame, length: int = 1, alphabet: str = STANDARD_ALPHABET
) -> DataFrame:
    """Like ``count_terms``, with the number of distinct ``file_path`` values for each term."""
    occurrences = terms(lines, length=length, alphabet=alphabet)
    return occurrences.groupBy("word").agg(
        F.count("*").alias("count"), count_distinct("file_path").alias("file_count")
    )


def count_terms_with_load_dates(lines: DataFrame, length: int) -> DataFrame:
    """Like ``count_terms``, with the first and last ``load_date`` of each term."""
    return (
        terms(lines, length=length)
        .groupBy("word")
        .agg(
            F.count("*").alias("count"),
            F.min("load_date").alias("first_load_date"),
            F.max("load_date").alias("last_load_date"),
        )
    )


def add_term_counts(stored_counts: DataFrame, new_counts: DataFrame) -> DataFrame:
    """Merge two ``count_terms_with_load_dates`` results as if their texts were counted together."""
    return (
        stored_counts.unionByName(new_counts)
        .groupBy("word")
        .agg(
            F.sum("count").alias("count"),
            F.min("first_load_date").alias("first_load_date"),
            F.max("last_load_date").alias("last_load_date"),
        )
    )


def count_document_terms(documents: DataFrame) -> DataFrame:
    """Count words and bigrams per ``lang`` in a single pass over the multi-line ``text`` column."""
    word = col("word")
    stacked_terms = stack(
        lit(2), word, lit(1), concat(word, lit(" "), "next_word"), lit(2)
    )
    lines = deduplicate_lines_with_counts(documents.select("lang", "text"), "text")
    occurrences = explode_word_pairs(lines, "text").select(
        "lang", "repeats", stacked_terms.alias("word", "term_words")
    )
    by_term = occurrences.filter(word.isNotNull()).groupBy("lang", "word", "term_words")
    return by_term.agg(F.sum("repeats").alias("count"))


def _count_word_pairs(lines: DataFrame) -> DataFrame:
    pairs = explode_word_pairs(lines).filter(col("next_word").isNotNull())
    return pairs.groupBy("word", "next_word").count()


def build_next_word_table(lines: DataFrame, limit: int = 3) -> DataFrame:
    """Return the most frequent next words for each word, with their conditional probabilities."""
    pair_counts = _count_word_pairs(lines)
    word_totals = pair_counts.groupBy("word").agg(
        F.sum("count").alias("total"), F.count("*").alias("followers")
    )
    top_next_words = get_top_n_per_group(
        pair_counts, ["word"], [desc("count"), asc("next_word")], limit, "next_rank"
    )
    probability = col("count") / col("total")
    return top_next_words.join(word_totals, "word").select(
        "word",
        "next_rank",
        "next_word",
        "count",
        probability.alias("probability"),
        "followers",
    )


def find_bigram_collocations(lines: DataFrame, min_count: int = 5) -> DataFrame:
    """Return the bigrams that occur at least ``min_count`` times, with their lift.

    The totals used to compute lift also include bigrams below ``min_count``.
    """
    pair_counts = checkpoint_dataframe(
        _count_word_pairs(lines).toDF("first_word", "second_word", "count")
    )
    count, position = col("count"), col("place")
    exploded_words = pair_counts.select(
        count, posexplode(array("first_word", "second_word")).alias("place", "word")
    )
    word_totals = staged(
        exploded_words.groupBy("word").agg(
            sum_if(position == 0, count).alias("first_total"),
            sum_if(position == 1, count).alias("second_total"),
        )
    )
    frequent_pairs = pair_counts.filter(count >= min_count)
    for prefix in ("first", "second"):
        frequent_words = word_totals.filter(col(f"{prefix}_total") >= min_count)
        frequent_words = frequent_words.select(
            col("word").alias(f"{prefix}_word"), f"{prefix}_total"
        )
        frequent_pairs = frequent_pairs.join(frequent_words, f"{prefix}_word")
    total_pairs = word_totals.select(F.sum("first_total").cast("double")).scalar()
    lift = (
        count * total_pairs / (col("first_total").cast("double") * col("second_total"))
    )
    return frequent_pairs.select(
        *pair_counts.columns, "first_total", "second_total", lift.alias("lift")
    )


def extract_file_keywords(lines: DataFrame, limit: int = 5) -> DataFrame:
    """Return the words with the highest TF-IDF scores in each file.

    Scores are rounded to 6 decimals for ranking so that floating-point error doesn't break ties.
    """
    term_frequencies = checkpoint_dataframe(
        terms(lines).groupBy("file_path", "word").count()
    )
    document_frequencies = staged(
        term_frequencies.groupBy("word").agg(F.count("*").alias("file_count"))
    )
    total_files = term_frequencies.select(count_distinct("file_path")).scalar()
    score = col("count") * log(total_files / col("file_count"))
    scored = salted_join(term_frequencies, document_frequencies, ["word"]).withColumn(
        "score", score
    )
    order_by = [F.round("score", 6).desc(), asc("word")]
    top_keywords = get_top_n_per_group(
        scored, ["file_path"], order_by, limit, "keyword_rank"
    )
    return top_keywords.select(
        "file_path", "keyword_rank", "word", "count", "file_count", "score"
    )


def compute_vocabulary_coverage(lines: DataFrame) -> DataFrame:
    """Rank all words by frequency and compute their cumulative share of all occurrences."""
    ranked = with_running_totals(count_terms(lines), [], frequency_order(), ["count"])
    return ranked.select(
        "word",
        "count",
        col("position").alias("frequency_rank"),
        col("running_count").alias("cumulative_count"),
        (col("running_count") / col("total_count")).alias("coverage"),
    )


def find_spelling_variants(lines: DataFrame) -> DataFrame:
    """Return the normalised words that have more than one raw spelling.

    Spellings that normalise to an empty string are grouped under the word ``''``.
    """
    spelling = col("spelling")
    frequency = col("uses")
    raw_spellings = lines.select(explode(spellings(col("value"))).alias("spelling"))
    spelling_counts = raw_spellings.groupBy("spelling").agg(F.count("*").alias("uses"))
    return (
        spelling_counts.withColumn("word", normalise(spelling))
        .groupBy("word")
        .agg(
            F.count("*").alias("spellings"),
            F.sum(frequency).alias("count"),
            sum_if(spelling != col("word"), frequency).alias("altered_count"),
            most_frequent(spelling, frequency).alias("top_spelling"),
        )
        .filter(col("spellings") > 1)
    )
