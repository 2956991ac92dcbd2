"""Report queries that run each operator with production settings on a folder of Parquet tables."""

from __future__ import annotations

import os
from collections.abc import Sequence
from datetime import datetime, timezone
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    inline,
    lit,
    sha2,
    size,
    sort_array,
    substring,
    when,
)

from tallymart.llm import packing, pii, secrets, top_k, toxicity, url_filter, warc
from tallymart.llm.decontamination import find_contamination
from tallymart.llm.license_templates import CORE_PHRASES
from tallymart.llm.licenses import scan_licenses
from tallymart.llm.minhash import MinHashConfig
from tallymart.llm.near_duplicates import near_duplicate_groups
from tallymart.llm.spans import format_spans
from tallymart.llm.tables import read_corpus_table
from tallymart.sources.filesystem import join_path
from tallymart.sources.scratch import session_folder

# With these bands, a pair exactly at the threshold has an LSH false negative probability of 2e-7.
NEAR_DUPLICATE_CONFIG = MinHashConfig(
    shingle_words=3, threshold=Fraction(85, 100), bands=40, band_size=7
)
TOXICITY_THRESHOLD = 0.3
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
SITE_RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_corpus_table(spark, folder, "documents").select("doc_id", "text")


def _format_distinct_values(values: Column) -> Column:
    return array_join(sort_array(array_distinct(values.cast("array<string>"))), ",")


def _span_report(docs: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    """Report each document's span count per base kind, a digest of those spans, and all spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    return docs.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's 13-gram overlap with the benchmark and which items it matches."""
    contamination = find_contamination(
        _read_texts(spark, folder), read_corpus_table(spark, folder, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(_format_distinct_values(col("item_ids")), 256).alias("items_sha256"),
        "contaminated",
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write the pages to WARC archives, read them back, and return their inventory."""
    archive_path = join_path(session_folder(spark, "warc"), "pages")
    pages = read_corpus_table(spark, folder, "pages")
    warc.write_archives(
        warc.page_records(pages, datetime.now(timezone.utc)), archive_path
    )
    return warc.archive_inventory(warc.read_archives(spark, archive_path)).drop("url")


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group, at 85% Jaccard similarity of 3-word shingles."""
    return near_duplicate_groups(_read_texts(spark, folder), NEAR_DUPLICATE_CONFIG)


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the PII in each document and the terms that could be used to re-identify it."""
    kinds = [entity.kind for entity in pii.CORE_ENTITIES]
    return _span_report(pii.sanitise(_read_texts(spark, folder)), kinds)


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report all secrets in each document, with counts for the generic kinds."""
    kinds = [rule.kind for rule in secrets.GENERIC_RULES]
    return _span_report(secrets.scan_secrets(_read_texts(spark, folder)), kinds)


def best_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for every 20th vector, quantised to 1/64."""
    embeddings = read_corpus_table(spark, folder, "embeddings")
    vectors = embeddings.select(
        "vec_id", top_k.quantise(col("embedding"), 64).alias("vector")
    )
    return top_k.top_inner_products(
        vectors.filter(col("vec_id") % 20 == 0), vectors, k=20
    )


def training_sequences(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack ``docs`` into sequences of up to 2048 tokens.

    ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``.
    """
    tokenizer_path = join_path(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return packing.pack_sequences(docs, tokenizer_path, END_OF_DOCUMENT)


def piece_report(sequences: DataFrame) -> DataFrame:
    """Return one row per packed piece, with its token ids, their checksum and its step and device."""
    token_ids = col("token_ids")
    length = col("length")
    piece_token_ids = substring(
        token_ids, (4 * col("offset") + 1).cast("int"), (4 * length).cast("int")
    )
    pieces = sequences.select("sequence_id", token_ids, inline("pieces"))
    pieces = pieces.withColumn("token_ids", piece_token_ids).withColumn(
        "ids_crc32", crc32(token_ids)
    )
    return pieces.join(packing.plan_steps(sequences), "sequence_id").select(
        *(
            "doc_id",
            "start",
            "length",
            "ids_crc32",
            "doc_tokens",
            "sequence_id",
            "offset",
        ),
        *("tier", "step", "device", "token_ids"),
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document's token ranges to their positions in the training sequences."""
    return piece_report(training_sequences(_read_texts(spark, folder))).drop(
        "token_ids"
    )


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's core license phrases, all its labels, and its best match score."""
    scan_results = scan_licenses(_read_texts(spark, folder))
    scan_results = scan_results.withColumn(
        "base", F.filter("matches", lambda m: m.template < len(CORE_PHRASES))
    )
    return scan_results.select(
        "doc_id",
        "n_words",
        size("base").cast("bigint").alias("n_base"),
        array_min("base.first_word").alias("first_word"),
        array_max("base.first_word").alias("last_word"),
        _format_distinct_values(col("base.label")).alias("base_labels"),
        _format_distinct_values(col("matches.label")).alias("labels"),
        coalesce(array_max("matches.similarity"), lit(0.0)).alias("score"),
    )


def _is_holdout() -> Column:
    return coalesce(crc32(col("doc_id").cast("string")) % 4 == 2, lit(False))


def train_toxicity_model(docs: DataFrame, folder: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the labels in ``folder``, holding out a quarter for testing."""
    labels = read_corpus_table(docs.sparkSession, folder, "labels")
    return toxicity.fit_toxicity(docs, labels.filter(~_is_holdout()))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    docs = _read_texts(spark, folder)
    return toxicity.score_toxicity(docs, train_toxicity_model(docs, folder)).select(
        "doc_id",
        _is_holdout().alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's verdict, with the site ``rule`` or blocklist ``pattern`` that decided it."""
    rules = url_filter.site_rules(spark, SITE_RULES).unionByName(
        url_filter.block_rules(spark)
    )
    verdicts = url_filter.apply_url_rules(
        read_corpus_table(spark, folder, "pages"), rules
    )
    is_site_rule = col("rule").isin([site for _, site in SITE_RULES])
    return verdicts.select(
        "page_id",
        "host",
        "path",
        when(is_site_rule, col("rule")).alias("rule"),
        "verdict",
        when(~is_site_rule, col("rule")).alias("pattern"),
    )
