"""Preprocessing pipeline that converts raw documents into training sequences.

Toxicity filtering runs first, so that a toxic document is never chosen as the representative of a
duplicate cluster. Deduplication runs next, so that duplicates do not bias the later stages.

Each stage is materialised before the next one reads it, so losing an executor recomputes at most
part of one stage. Its output is released once the next stage is written, so the shared folder holds
at most two stages. Handling of null ids, null texts and duplicate rows follows the underlying
operators, and every stage except the last preserves its input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, inline, length, struct

from tallymart.llm import queries
from tallymart.llm.decontamination import decontaminate
from tallymart.llm.near_duplicates import drop_near_duplicates
from tallymart.llm.pii import sanitise
from tallymart.llm.tables import read_corpus_table
from tallymart.llm.toxicity import drop_toxic
from tallymart.sources.scratch import latest_only, staged


def _update_char_counts(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` from ``text``, keeping the existing value where the text is null."""
    return docs.withColumn(
        "n_chars", coalesce(length("text").cast("bigint"), "n_chars")
    )


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labelled ``docs``. No-op without labels."""
    return drop_toxic(
        docs, queries.train_toxicity_model(docs, sf_dir), queries.TOXICITY_THRESHOLD
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster (80% similarity on 5-word shingles).

    Documents with no words are not treated as duplicates and are all kept.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop contaminated documents and remove any remaining benchmark passages from the rest."""
    return _update_char_counts(
        decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and the terms that reveal it. No documents are dropped."""
    masked = sanitise(docs.select(struct("*").alias("row"), "doc_id", "text"))
    masked_row = col("row").withField("text", col("sanitised_text"))
    return _update_char_counts(masked.select(inline(array(masked_row))))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack into sequences of up to 2048 tokens; return one row per chunk with its ``token_ids``."""
    return queries.piece_report(queries.training_sequences(docs))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_text),
    ("personal_data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, using its ``labels`` and ``benchmark``."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *cleaning_stages, final_stage = (stage for _, stage in STAGES)
    with latest_only(spark, "corpus") as checkpoint:
        for stage in cleaning_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return staged(final_stage(spark, docs, sf_dir))
