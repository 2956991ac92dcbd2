"""Read and write CSV files with a header row.

Quotes inside a field are escaped by doubling, and whitespace is not trimmed. An unquoted empty
field is null and a quoted one is the empty string, so all values round-trip.
"""

from __future__ import annotations

import csv
import io
import re
import uuid
from collections.abc import Collection, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, lit, regexp_replace
from pyspark.sql.types import DecimalType

from tallymart.sources.filesystem import HadoopFileSystem, join_path
from tallymart.sources.scratch import step_folder
from tallymart.sources.tables import (
    TABLE_SCHEMAS,
    RetailData,
    Schema,
    schema_to_ddl,
    create_empty_dataframe,
)
from tallymart.sources.task_files import FileCopySpec, run_copies

# Input names within a data folder. Each may be a file or a folder of files.
ARTICLES_FILE = "articles.csv"
CUSTOMERS_FILE = "customers.csv"
PURCHASE_LINES_FILE = "transactions_train.csv"
PURCHASES_FILE = "transactions_train_with_currency.csv"

# Spark maps unquoted empty fields to nullValue. Setting it to a Unicode noncharacter prevents
# quoted empty fields from being read as null too. Every file's header is validated, since a file
# with a different column order would otherwise be silently misread.
_READ_OPTIONS = {
    "header": True,
    "escape": '"',
    "nullValue": "\uffff",
    "enforceSchema": False,
}
# Parse every field to detect records with an unescaped quote or the wrong number of fields.
_STRICT_OPTIONS = {
    "mode": "FAILFAST",
    "columnPruning": False,
    "unescapedQuoteHandling": "RAISE_ERROR",
}
_WRITE_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _quoted_col(name: str) -> Column:
    return col("`" + name.replace("`", "``") + "`")


def drop_header_rows(
    df: DataFrame, header: Sequence[str | None] | None = None
) -> DataFrame:
    """Drop repeated header rows, such as those left by concatenating files.

    ``header`` defaults to the column names.
    """
    fields = zip(df.columns, header or df.columns)
    header_matches = (
        _quoted_col(name).cast("string").eqNullSafe(lit(field))
        for name, field in fields
    )
    return df.filter(~reduce(and_, header_matches))


def conform_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select string columns by name and cast them to ``schema``; invalid values become null.

    Integers may have a zero fractional part, such as ``34.0``.
    """

    def cast_column(name: str, data_type: str) -> Column:
        column = _quoted_col(name)
        if data_type in ("int", "bigint"):
            column = regexp_replace(column, r"\.0*\z", "")
        return column.try_cast(data_type).alias(name)

    return df.select(
        [cast_column(name, data_type) for name, data_type in schema.items()]
    )


def _build_csv_reader(
    spark: SparkSession, multiline: bool, strict: bool
) -> DataFrameReader:
    # An unclosed quote consumes the following lines, so multiline reads are always strict.
    strict_options = _STRICT_OPTIONS if strict or multiline else {}
    return spark.read.options(**_READ_OPTIONS, **strict_options, multiLine=multiline)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: Schema | None = None,
    multiline: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Read the ``schema`` columns by header name, or all columns as strings without a schema.

    The file may contain extra columns, in any order. Strings preserve leading zeros and full price
    precision. Each line is one record, so large files are splittable, and fields missing from a
    malformed line are null. With ``strict``, a malformed line fails the read instead. ``multiline``
    allows line breaks inside quotes, at the cost of one task per file, and is always strict.
    """
    df = _build_csv_reader(spark, multiline, strict).csv(path)
    if schema is None:
        return drop_header_rows(df)
    return conform_to_schema(
        drop_header_rows(df.select([_quoted_col(name) for name in schema])), schema
    )


def read_csv_inferred(
    spark: SparkSession, path: str, multiline: bool = False
) -> DataFrame:
    """Read a CSV file with schema inference, which requires an extra pass over the data.

    Numeric-looking IDs lose their leading zeros, so the marts use explicit schemas.
    """
    return _build_csv_reader(spark, multiline, strict=False).csv(path, inferSchema=True)


def read_csv_positions(
    spark: SparkSession,
    path: str,
    fields: Mapping[int, tuple[str, str]],
    multiline: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Read fields by zero-based position, even if their header names are blank or duplicated.

    ``fields`` maps each position to a column name and type. The first line of every file and any
    repeated header rows are dropped. See ``read_csv`` for the other options.
    """
    schema = dict(fields.values())
    header = (
        _build_csv_reader(spark, multiline, strict=False)
        .csv(path, header=False)
        .first()
    )
    if header is None:
        return create_empty_dataframe(spark, schema)
    if max(fields) >= len(header):
        raise ValueError(
            f"{path} has {len(header)} fields, so none at position {max(fields)}"
        )
    positional_ddl = schema_to_ddl(dict.fromkeys(header.asDict(), "string"))
    df = _build_csv_reader(spark, multiline, strict).csv(
        path, positional_ddl, enforceSchema=True
    )
    selected_df = df.select([df.columns[index] for index in fields]).toDF(*schema)
    return conform_to_schema(
        drop_header_rows(selected_df, [header[index] for index in fields]), schema
    )


def read_retail_csv(
    spark: SparkSession, data_folder: str, multiline: Collection[str] = ()
) -> RetailData:
    """Read the columns required by the marts from the three CSV inputs in ``data_folder``.

    ``multiline`` lists which of ``purchases``, ``articles`` and ``customers`` contain quoted line
    breaks. A malformed record in a master file fails the read, since it would affect other rows.
    """

    def read_input(file_name: str, table: str, columns: str) -> DataFrame:
        schema = {name: TABLE_SCHEMAS[table][name] for name in columns.split()}
        path = join_path(data_folder, file_name)
        return read_csv(
            spark, path, schema, table in multiline, strict=table != "purchases"
        )

    purchase_columns = (
        "t_dat customer_id article_id price currency current_exchange_rate"
    )
    customer_columns = "customer_id club_member_status fashion_news_frequency age"
    return RetailData(
        purchases=read_input(PURCHASES_FILE, "purchases", purchase_columns),
        articles=read_input(ARTICLES_FILE, "articles", "article_id product_group_name"),
        customers=read_input(CUSTOMERS_FILE, "customers", customer_columns),
    )


def _format_plain_decimals(df: DataFrame) -> DataFrame:
    """Format decimals in plain notation; the CSV writer would otherwise write zero as ``0E-17``."""
    decimal_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns(
        {name: _quoted_col(name).try_cast("string") for name in decimal_columns}
    )


def write_csv(df: DataFrame, path: str, **layout: str | int) -> None:
    """Write a folder of CSV files, each with a header. Fail if the path already exists.

    ``layout`` accepts Spark writer options, such as ``compression`` and ``maxRecordsPerFile``.
    """
    _format_plain_decimals(df).write.options(
        **_WRITE_OPTIONS, **layout, header=True
    ).csv(path)


def write_sorted_csv(
    df: DataFrame, path: str, sort_columns: Sequence[Column], single_file: bool = True
) -> None:
    """Write ``df`` to a single file sorted by ``sort_columns``, replacing any existing file.

    Sorting and formatting run in parallel over range partitions. One task then concatenates the
    part files into a temporary file next to ``path``, which is renamed into place, so a failed run
    leaves the existing file intact. With ``single_file=False``, that serial step is skipped and
    ``path`` becomes a new folder of part files numbered in sort order.
    """
    sorted_df = df.orderBy(*sort_columns)
    if not single_file:
        write_csv(sorted_df, path)
        return
    spark = df.sparkSession
    header = io.StringIO()
    csv.writer(header, lineterminator="\n").writerow(df.columns)
    with step_folder(spark, "sorted") as folder:
        parts_folder = join_path(folder, "parts")
        _format_plain_decimals(sorted_df).write.options(**_WRITE_OPTIONS).csv(
            parts_folder
        )
        parts = HadoopFileSystem(spark, folder).glob(join_path(parts_folder, "part-*"))
        parts.sort(key=lambda part: int(re.findall(r"/part-(\d+)", part)[-1]))
        fs = HadoopFileSystem(spark, path)
        temp_path = join_path(
            fs.qualified(path).rpartition("/")[0], f".{uuid.uuid4().hex}.csv"
        )
        run_copies(spark, [FileCopySpec(parts, temp_path, header.getvalue().encode())])
        fs.put_in_place(temp_path, path)


def read_csv_output(
    spark: SparkSession, path: str, schema: Schema, multiline: bool = False
) -> DataFrame:
    """Read CSV output written by this module, with a known schema and column order."""
    reader = spark.read.schema(schema_to_ddl(schema)).options(
        **_READ_OPTIONS, multiLine=multiline
    )
    return reader.csv(path, mode="FAILFAST")
