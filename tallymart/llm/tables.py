"""The corpus tables and their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallymart.sources.filesystem import join_path
from tallymart.sources.tables import Schema, schema_to_ddl

CORPUS_TABLES: dict[str, Schema] = {
    "documents": {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    "benchmark": {"item_id": "bigint", "text": "string"},
    "labels": {"doc_id": "bigint", "quality": "int", "toxic": "int"},
    "pages": {"page_id": "bigint", "url": "string", "html": "string"},
    "embeddings": {"vec_id": "bigint", "embedding": "array<float>"},
}


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with the table's declared schema."""
    path = join_path(folder, f"{name}.parquet")
    return spark.read.schema(schema_to_ddl(CORPUS_TABLES[name])).parquet(path)
