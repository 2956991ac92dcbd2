"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallymart.llm.tables import CORPUS_TABLES
from tallymart.sources.tables import schema_to_ddl
from tests.support.frames import make_df

ALPHANUMERIC_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
NO_BROADCAST_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
}

# Output and intermediate column names used by operators, plus two names that need quoting.
CONFLICTING_COLUMN_NAMES = (
    *(
        "key",
        "row",
        "spans",
        "score",
        "rank",
        "matches",
        "n_words",
        "item_ids",
        "words",
        "value",
    ),
    *(
        "host",
        "rule",
        "verdict",
        "target",
        "payload",
        "response",
        "tier",
        "kept",
        "a.b",
        "c`d",
    ),
)


def extract_words(text: str | None, pattern: str = ALPHANUMERIC_PATTERN) -> list[str]:
    return re.findall(pattern, (text or "").encode().lower().decode())


def generate_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    """Generate reproducible text made of random alphabetic words."""
    word_ids = random.Random(seed).choices(range(vocabulary), k=n_words)
    return " ".join(
        "w" + "".join("ghijklmnop"[int(d)] for d in str(n)) for n in word_ids
    )


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return make_df(spark, rows, doc_id="bigint", text="string").repartition(2)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names may collide with those an operator uses."""
    return df.select(
        "*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def collect_by_id(df: DataFrame, column: str, key: str = "doc_id") -> dict:
    return dict(df.select(key, column).collect())


def read_table_rows(folder: str, name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(Path(folder) / f"{name}.parquet", columns=list(columns))
    return [tuple(row.values()) for row in table.to_pylist()]


def write_corpus(folder: Path, **rows_by_table: Iterable[Sequence]) -> str:
    """Write all corpus tables to ``folder`` and return its path. Omitted tables are empty."""
    for name, schema in CORPUS_TABLES.items():
        records = [dict(zip(schema, row)) for row in rows_by_table.get(name, [])]
        table = pa.Table.from_pylist(
            records, to_arrow_schema(StructType.fromDDL(schema_to_ddl(schema)))
        )
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)
