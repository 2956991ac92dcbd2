"""Helpers for building small DataFrames and Parquet tables from Python rows."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallymart.sources.tables import TABLE_SCHEMAS, Schema

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "decimal(38,17)": pa.decimal128(38, 17),
}


def make_arrow_table(schema: Schema, rows: Iterable[Sequence]) -> pa.Table:
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in schema.items()]
    )
    return pa.Table.from_pylist(
        [dict(zip(schema, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, rows: Iterable[Sequence], **schema: str) -> DataFrame:
    """Create a DataFrame with column names and types given as keyword arguments."""
    return spark.createDataFrame(make_arrow_table(schema, rows))


def table(spark: SparkSession, name: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame with the schema of the named input table."""
    return make_df(spark, rows, **TABLE_SCHEMAS[name])


def evaluate_expression(
    spark: SparkSession, texts: Sequence[str | None], expression: Callable
) -> list:
    """Evaluate a column expression on each text and return the results in input order."""
    df = make_df(spark, enumerate(texts), place="int", text="string").repartition(2)
    return [
        row[1] for row in sorted(df.select("place", expression(col("text"))).collect())
    ]


def write_table(path: Path, name: str, rows: Iterable[Sequence]) -> None:
    pq.write_table(make_arrow_table(TABLE_SCHEMAS[name], rows), path)


def write_tables(directory: Path, **rows_by_table: Iterable[Sequence]) -> str:
    """Write all input tables to ``directory`` and return its path. Omitted tables are empty."""
    directory.mkdir(exist_ok=True)
    for name in TABLE_SCHEMAS:
        write_table(directory / f"{name}.parquet", name, rows_by_table.get(name, []))
    return str(directory)


def get_file_mtimes(directory: str | Path) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of every file under ``directory``."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
