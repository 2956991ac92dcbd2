"""Input tables, their declared schemas, and basic Parquet helpers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallymart.months import as_date
from tallymart.sources.filesystem import HadoopFileSystem, join_path

# Ordered mapping of column names to Spark SQL types.
Schema = Mapping[str, str]

TABLE_SCHEMAS: dict[str, Schema] = {
    "purchases": {
        "t_dat": "string",
        "customer_id": "string",
        "article_id": "string",
        "price": "string",
        "sales_channel": "string",
        "currency": "string",
        "current_exchange_rate": "string",
        "load_date": "date",
    },
    "customers": {
        "customer_id": "string",
        "home_store": "string",
        "signup_date": "date",
        "club_member_status": "string",
        "fashion_news_frequency": "string",
        "age": "int",
        "postal_code": "string",
    },
    "articles": {
        "article_id": "string",
        "product_code": "bigint",
        "prod_name": "string",
        "colour_name": "string",
        "product_type_name": "string",
        "product_group_name": "string",
        "detail_desc": "string",
    },
    "purchase_csv_lines": {
        "file_name": "string",
        "line_no": "bigint",
        "value": "string",
    },
    "customer_csv_lines": {
        "file_name": "string",
        "line_no": "bigint",
        "value": "string",
        "load_date": "date",
    },
    "prior_streaks": {
        "customer_id": "string",
        "part_date": "date",
        "loyal_months_nr": "int",
    },
    "text_lines": {
        "file_path": "string",
        "line_no": "bigint",
        "value": "string",
        "load_date": "date",
    },
    "documents": {"doc_id": "bigint", "text": "string", "lang": "string"},
}


def schema_to_ddl(schema: Schema) -> str:
    """Convert ``schema`` to a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


def create_empty_dataframe(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    null_columns = [
        lit(None).cast(data_type).alias(name) for name, data_type in schema.items()
    ]
    return spark.range(1).select(null_columns).filter(lit(False))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(schema_to_ddl(TABLE_SCHEMAS[name])).parquet(
        join_path(folder, f"{name}.parquet")
    )


@dataclass(frozen=True)
class RetailData:
    """The raw purchases and the two master tables that every mart reads."""

    purchases: DataFrame
    articles: DataFrame
    customers: DataFrame

    @property
    def spark(self) -> SparkSession:
        return self.purchases.sparkSession

    def with_purchases(self, purchases: DataFrame) -> RetailData:
        return replace(self, purchases=purchases)

    def loaded_by(self, as_of_date: date | str) -> RetailData:
        """Return a copy with only the purchases loaded on or before ``as_of_date``."""
        return self.with_purchases(
            self.purchases.filter(col("load_date") <= as_date(as_of_date))
        )


def read_retail_tables(spark: SparkSession, folder: str) -> RetailData:
    """Read the purchases, articles and customers Parquet tables from ``folder``."""
    names = ("purchases", "articles", "customers")
    return RetailData(*(read_table(spark, folder, name) for name in names))


def collect_distinct_months(df: DataFrame) -> list[date]:
    """Collect the sorted, distinct non-null ``part_date`` values; one per month, so few in total."""
    month_rows = df.select("part_date").distinct().collect()
    return sorted(row.part_date for row in month_rows if row.part_date is not None)


def append_missing(
    df: DataFrame, path: str, key_columns: Sequence[str], by_month: bool = False
) -> None:
    """Append rows whose key is not yet in the table, making loads idempotent and resumable.

    With ``by_month``, the table is partitioned by ``part_date`` and only the partitions present in
    ``df`` are read.
    """
    spark = df.sparkSession
    if HadoopFileSystem(spark, path).exists(path):
        existing_df = spark.read.schema(df.schema).parquet(path)
        if by_month:
            existing_df = existing_df.filter(
                col("part_date").isin(collect_distinct_months(df))
            )
        df = df.join(existing_df, list(key_columns), "left_anti").select(df.columns)
    partition_columns = ["part_date"] if by_month else []
    df.hint("rebalance", *partition_columns).write.parquet(
        path, "append", partition_columns
    )
