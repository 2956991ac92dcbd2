"""Jobs that compute word and n-gram counts and update them incrementally."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallymart.functions.text import STANDARD_ALPHABET
from tallymart.operators.terms import frequency_order
from tallymart.plans.vocabulary import (
    DATED_TERM_COUNTS_SCHEMA,
    TERM_COUNTS_SCHEMA,
    add_term_counts,
    count_terms_with_load_dates,
    count_terms,
)
from tallymart.sources.csv_files import read_csv_output, write_sorted_csv
from tallymart.sources.snapshot_table import SnapshotTable
from tallymart.sources.text_files import read_lines


def run_term_count(
    spark: SparkSession,
    text_folder: str,
    output: str,
    length: int = 1,
    alphabet: str = STANDARD_ALPHABET,
    single_file: bool = True,
) -> DataFrame:
    """Count words (``length`` 1), bigrams (2) or longer n-grams in a folder of text files.

    Overwrites the CSV file ``output`` with the counts in descending frequency order and reads it
    back. If ``single_file`` is false, ``output`` is a folder of part files in the same order.
    """
    counts_df = count_terms(
        read_lines(spark, text_folder), length=length, alphabet=alphabet
    )
    write_sorted_csv(counts_df, output, frequency_order(), single_file)
    return read_csv_output(spark, output, TERM_COUNTS_SCHEMA)


def merge_term_counts(
    lines_df: DataFrame, batch_id: str, table_path: str, length: int
) -> DataFrame:
    """Merge the term counts of ``lines_df`` into a snapshot table and return the updated table.

    Earlier batches are not reprocessed. The merge is idempotent: each ``batch_id`` is recorded in
    the table metadata, and replaying a batch is a no-op.
    """
    table = SnapshotTable(lines_df.sparkSession, table_path, DATED_TERM_COUNTS_SCHEMA)
    metadata = table.contents() or {"length": length, "deliveries": []}
    if metadata["length"] != length:
        raise ValueError(
            f"{table_path} counts terms of {metadata['length']} words, not {length}"
        )
    if batch_id not in metadata["deliveries"]:
        metadata["deliveries"].append(batch_id)
        table.write(
            add_term_counts(
                table.read(), count_terms_with_load_dates(lines_df, length)
            ),
            metadata,
        )
    return table.read()
