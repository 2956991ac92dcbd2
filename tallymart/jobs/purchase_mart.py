"""Purchase mart job: aggregate one month of raw lines per customer and export the result as CSV."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tallymart.functions.money import is_price, parse_price
from tallymart.months import month_end, month_prefix
from tallymart.plans.deliveries import PURCHASE_FIELDS, split_purchase_lines
from tallymart.plans.marts import PURCHASE_MART_SCHEMA, purchase_mart
from tallymart.sources.csv_files import (
    ARTICLES_FILE,
    CUSTOMERS_FILE,
    PURCHASE_LINES_FILE,
    read_csv_positions,
    read_csv_output,
    write_csv,
)
from tallymart.sources.filesystem import HadoopFileSystem, join_path
from tallymart.sources.month_table import MonthTable
from tallymart.sources.scratch import cached
from tallymart.sources.tables import RetailData
from tallymart.sources.text_files import read_lines

# Zero-based positions of the master file columns that this mart reads.
CUSTOMER_POSITIONS = {0: ("customer_id", "string"), 5: ("age", "int")}
ARTICLE_POSITIONS = {0: ("article_id", "string"), 5: ("product_group_name", "string")}

REJECTED_LINES = {"part_date": "date", "reason": "string", "value": "string"}


def run_purchase_mart(
    spark: SparkSession,
    part_date: date | str,
    data_folder: str,
    output: str,
    rejects: str | None = None,
    line_separator: str | None = None,
    multiline: Collection[str] = (),
) -> DataFrame:
    """Export one month of the purchase mart to the CSV folder ``output`` and read it back.

    The month's lines without a valid price are written with a reason to the ``rejects`` table
    (default ``<output>_rejects``). If ``output`` exists, the job fails without writing anything.
    ``multiline`` lists the inputs (``articles``, ``customers``) with line breaks in quoted fields.
    """
    if HadoopFileSystem(spark, output).exists(output):
        raise FileExistsError(f"The output {output} exists already")
    input_path = partial(join_path, data_folder)
    articles = read_csv_positions(
        spark,
        input_path(ARTICLES_FILE),
        ARTICLE_POSITIONS,
        "articles" in multiline,
        strict=True,
    )
    customers = read_csv_positions(
        spark,
        input_path(CUSTOMERS_FILE),
        CUSTOMER_POSITIONS,
        "customers" in multiline,
        strict=True,
    )
    lines = read_lines(spark, input_path(PURCHASE_LINES_FILE), line_separator)

    with cached(
        lines.filter(col("value").startswith(month_prefix(part_date)))
    ) as month_lines:
        parsed_df = split_purchase_lines(month_lines)
        price = col("price")
        reason = when(price.isNull(), "short").otherwise("bad_price")
        rejected_df = parsed_df.filter(~is_price(price)).withColumns(
            {"part_date": lit(month_end(part_date)), "reason": reason}
        )
        # Write the mart last, so that a run that fails here can be retried without cleanup.
        reject_table = MonthTable(
            spark, rejects or f"{output.rstrip('/')}_rejects", REJECTED_LINES
        )
        reject_table.replace(rejected_df, [part_date])

        purchases = parsed_df.filter(is_price(price)).withColumn(
            "price", parse_price(price)
        )
        data = RetailData(purchases.select(*PURCHASE_FIELDS), articles, customers)
        write_csv(purchase_mart(data, part_date), output)
    return read_csv_output(spark, output, PURCHASE_MART_SCHEMA, multiline=True)
