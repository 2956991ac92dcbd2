"""Word and n-gram queries over the text directory (read recursively) and the documents table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallymart.functions.text import UNICODE_ALPHABET
from tallymart.jobs.term_counts import merge_term_counts
from tallymart.plans import vocabulary
from tallymart.queries.shared_sql import (
    WHITESPACE_PATTERN,
    TOKENS_CTE,
    build_tokens_cte,
)
from tallymart.sources.scratch import session_folder
from tallymart.sources.tables import read_table

DOCUMENT_TERMS_SQL = f"""
WITH {build_tokens_cte("documents", "text")}
SELECT lang, word, 1 AS term_words, count(*) AS count FROM tokens GROUP BY 1, 2
UNION ALL
SELECT lang, word || ' ' || second, 2, count(*)
FROM tokens WHERE second IS NOT NULL GROUP BY 1, 2"""


def document_term_count(spark: SparkSession, tables: str) -> DataFrame:
    """Count words and bigrams per language in a column of multi-line documents."""
    return vocabulary.count_document_terms(read_table(spark, tables, "documents"))


# DuckDB lowercases one character at a time, so map the dotted I and the final sigma first.
UNICODE_WORDS_SQL = rf"""
WITH pieces AS (
    SELECT file_path, unnest(regexp_split_to_array(value, '{WHITESPACE_PATTERN}')) AS piece FROM text_lines),
cased AS (
    SELECT file_path, lower(regexp_replace(replace(piece, 'İ', 'i' || chr(775)),
        '([\p{{Lu}}\p{{Ll}}]\pM*)Σ([^\p{{Lu}}\p{{Ll}}]*)$', '\1ς\2')) AS piece
    FROM pieces)
SELECT regexp_replace(piece, '[^\pL\pM\p{{Nd}}'']', '', 'g') AS word, count(*) AS count,
    count(DISTINCT file_path) AS file_count
FROM cased WHERE word <> '' GROUP BY word"""


def unicode_word_count(spark: SparkSession, tables: str) -> DataFrame:
    """Count words using a Unicode alphabet that preserves zeros, accents and non-Latin scripts."""
    return vocabulary.count_terms_with_file_frequency(
        read_table(spark, tables, "text_lines"), alphabet=UNICODE_ALPHABET
    )


TRIGRAMS_SQL = f"""
WITH {TOKENS_CTE}
SELECT concat_ws(' ', word, second, third) AS word, count(*) AS count,
    count(DISTINCT file_path) AS file_count
FROM tokens WHERE third IS NOT NULL GROUP BY 1"""


def trigram_count(spark: SparkSession, tables: str) -> DataFrame:
    """Count each trigram's occurrences and the files that contain it."""
    return vocabulary.count_terms_with_file_frequency(
        read_table(spark, tables, "text_lines"), length=3
    )


NEXT_WORDS_SQL = f"""
WITH {TOKENS_CTE}
SELECT word, (row_number() OVER (same ORDER BY count(*) DESC, second))::INT AS next_rank,
    second AS next_word, count(*) AS count, count(*) / sum(count(*)) OVER same AS probability,
    count(*) OVER same AS followers
FROM tokens WHERE second IS NOT NULL GROUP BY word, second
WINDOW same AS (PARTITION BY word) QUALIFY next_rank <= 3"""


def next_word_table(spark: SparkSession, tables: str) -> DataFrame:
    """Return each word's three most frequent next words, for text completion."""
    return vocabulary.build_next_word_table(read_table(spark, tables, "text_lines"))


COLLOCATIONS_SQL = f"""
WITH {TOKENS_CTE}
SELECT word AS first_word, second AS second_word, count(*) AS count,
    (sum(count(*)) OVER (PARTITION BY word))::BIGINT AS first_total,
    (sum(count(*)) OVER (PARTITION BY second))::BIGINT AS second_total,
    count(*) * sum(count(*)) OVER () / (first_total * second_total) AS lift
FROM tokens WHERE second IS NOT NULL GROUP BY word, second QUALIFY count(*) >= 5"""


def bigram_collocations(spark: SparkSession, tables: str) -> DataFrame:
    """Score bigrams by lift, the ratio of observed frequency to that expected by chance."""
    return vocabulary.find_bigram_collocations(read_table(spark, tables, "text_lines"))


FILE_KEYWORDS_SQL = f"""
WITH {TOKENS_CTE},
scored AS (
    SELECT file_path, word, count(*) AS count, count(*) OVER (PARTITION BY word) AS file_count,
        count(*) * ln((SELECT count(DISTINCT file_path) FROM tokens) / file_count) AS score
    FROM tokens GROUP BY file_path, word)
SELECT file_path,
    (row_number() OVER (PARTITION BY file_path ORDER BY round(score, 6) DESC, word))::INT
        AS keyword_rank,
    word, count, file_count, score
FROM scored QUALIFY keyword_rank <= 5"""


def file_keywords(spark: SparkSession, tables: str) -> DataFrame:
    """Extract each file's top five keywords by TF-IDF."""
    return vocabulary.extract_file_keywords(read_table(spark, tables, "text_lines"))


VOCABULARY_COVERAGE_SQL = f"""
WITH {TOKENS_CTE}
SELECT word, count(*) AS count, row_number() OVER falling AS frequency_rank,
    (sum(count(*)) OVER falling)::BIGINT AS cumulative_count,
    cumulative_count / sum(count(*)) OVER () AS coverage
FROM tokens GROUP BY word WINDOW falling AS (ORDER BY count(*) DESC, word)"""


def vocabulary_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Rank all words by frequency and compute their cumulative coverage of the corpus."""
    return vocabulary.compute_vocabulary_coverage(
        read_table(spark, tables, "text_lines")
    )


SPELLING_VARIANTS_SQL = f"""
WITH written AS (
    SELECT spelling, regexp_replace(lower(spelling), '[^a-z1-9'']', '', 'g') AS word, count(*) AS n
    FROM (SELECT unnest(regexp_split_to_array(value, '{WHITESPACE_PATTERN}')) AS spelling FROM text_lines)
    WHERE spelling <> '' GROUP BY spelling)
SELECT word, count(*) AS spellings, sum(n)::BIGINT AS count,
    (sum(n) FILTER (spelling <> word))::BIGINT AS altered_count,
    first(spelling ORDER BY n DESC, spelling) AS top_spelling
FROM written GROUP BY word HAVING count(*) >= 2"""


def word_spellings(spark: SparkSession, tables: str) -> DataFrame:
    """Find spelling variants that normalise to the same token, such as 2019 and 219."""
    return vocabulary.find_spelling_variants(read_table(spark, tables, "text_lines"))


DATED_BIGRAMS_SQL = f"""
WITH {TOKENS_CTE}
SELECT word || ' ' || second AS word, count(*) AS count, min(load_date) AS first_load_date,
    max(load_date) AS last_load_date
FROM tokens WHERE second IS NOT NULL GROUP BY 1"""


def bigram_count_merge(spark: SparkSession, tables: str) -> DataFrame:
    """Write bigram counts for text loaded through August 2019, then merge the rest as one batch.

    That batch is submitted twice to simulate a retry. The merge is idempotent, so it counts once.
    """
    lines = read_table(spark, tables, "text_lines")
    output_dir = session_folder(spark, "bigrams")
    is_initial_load = col("load_date") <= "2019-08-31"
    merge_term_counts(
        lines.filter(is_initial_load), "through-2019-08", output_dir, length=2
    )
    merge_term_counts(
        lines.filter(~is_initial_load), "from-2019-09", output_dir, length=2
    )
    return merge_term_counts(
        lines.filter(~is_initial_load), "from-2019-09", output_dir, length=2
    )
