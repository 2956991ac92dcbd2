"""Ingestion and auditing of the delivered CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallymart.functions.customers import age_band
from tallymart.jobs import ingest
from tallymart.plans import deliveries
from tallymart.queries.shared_sql import PURCHASE_LINES_CTE, parse_day_sql
from tallymart.sources.filesystem import join_path
from tallymart.sources.scratch import session_folder
from tallymart.sources.tables import read_table

PURCHASE_INGEST_SQL = f"""
WITH {PURCHASE_LINES_CTE}
SELECT file_name, line_no, t_dat, customer_id, article_id, price, last_day(t_dat) AS part_date
FROM purchase_lines WHERE t_dat IS NOT NULL AND price IS NOT NULL"""


def purchase_csv_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Load raw purchase lines into a typed table partitioned by month; quarantine invalid lines."""
    folder = session_folder(spark, "purchase-ingest")
    return ingest.load_purchase_files(
        read_table(spark, tables, "purchase_csv_lines"),
        join_path(folder, "purchases"),
        join_path(folder, "quarantine"),
    )


REJECTED_LINES_SQL = f"""
WITH {PURCHASE_LINES_CTE}
SELECT file_name, line_no,
    CASE WHEN len(fields) < 4 THEN 'short' WHEN t_dat IS NULL THEN 'bad_date' ELSE 'bad_price' END
        AS reason,
    value
FROM purchase_lines
QUALIFY (t_dat IS NULL OR price IS NULL) AND value <> ''
    AND value <> first(value) OVER (PARTITION BY file_name ORDER BY line_no)"""


def refused_purchase_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Return the purchase lines that a load would quarantine, for reporting to the data provider.

    Each row includes the file name, line number and rejection reason.
    """
    return deliveries.get_rejected_purchase_lines(
        read_table(spark, tables, "purchase_csv_lines")
    )


PURCHASE_AUDIT_SQL = f"""
WITH {PURCHASE_LINES_CTE},
judged AS (
    SELECT file_name, line_no,
        CASE WHEN value = '' THEN 'blank'
            WHEN value = first(value) OVER (PARTITION BY file_name ORDER BY line_no) THEN 'header'
            WHEN len(fields) < 4 THEN 'short'
            WHEN t_dat IS NULL THEN 'bad_date'
            WHEN price IS NULL THEN 'bad_price'
            ELSE 'accepted' END AS verdict
    FROM purchase_lines)
SELECT file_name, verdict, count(*) AS line_count, min(line_no) AS first_line_no,
    count(*) / sum(count(*)) OVER (PARTITION BY file_name) AS file_share
FROM judged GROUP BY file_name, verdict"""


def purchase_csv_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Count each purchase file's lines by status: accepted, header, blank or rejection reason."""
    return deliveries.audit_purchase_csv(
        read_table(spark, tables, "purchase_csv_lines")
    )


# records: each customer line with its file's header, and its fields if it is well formed.
_RECORDS_CTE = r"""
records AS (
    SELECT *, first(value) OVER file AS header, row_number() OVER file = 1 AS is_first,
        CASE WHEN regexp_full_match(',' || value, '(,("([^"]|"")*"|[^",\r\n]*))+') THEN
            list_transform(
                regexp_extract_all(',' || value, ',("(?:[^"]|"")*"|[^",]*)', 1),
                lambda f: CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END)
        END AS fields
    FROM customer_csv_lines WINDOW file AS (PARTITION BY file_name ORDER BY line_no))"""

CUSTOMER_UPSERT_SQL = f"""
WITH {_RECORDS_CTE},
winners AS (
    SELECT fields[1] AS customer_id, nullif(fields[2], '') AS home_store,
        nullif(fields[4], '') AS club_member_status,
        nullif(fields[5], '') AS fashion_news_frequency,
        try_cast(fields[6] AS DOUBLE)::INT AS age, nullif(fields[7], '') AS postal_code
    FROM records
    WHERE value <> header AND len(fields) = 7 AND fields[1] <> ''
        AND regexp_full_match(fields[6], '(-?[0-9]{{1,3}}([.]0)?)?')
    QUALIFY row_number()
        OVER (PARTITION BY fields[1] ORDER BY load_date DESC, file_name DESC, line_no DESC) = 1),
merged AS (
    SELECT *, CASE WHEN customer_id IN (SELECT customer_id FROM customers)
        THEN 'replaced' ELSE 'added' END AS origin
    FROM winners
    UNION ALL BY NAME
    SELECT * EXCLUDE (signup_date), 'kept' AS origin
    FROM customers ANTI JOIN winners USING (customer_id))
SELECT * EXCLUDE (origin),
    CASE WHEN age IS NULL OR age < 23 THEN 'S' WHEN age > 59 THEN 'R' ELSE 'A' END
        AS customer_group_by_age,
    origin
FROM merged"""


def customer_csv_upsert(spark: SparkSession, tables: str) -> DataFrame:
    """Write the customer master, upsert the newer customer files into it, and return the result."""
    folder = session_folder(spark, "customer-upsert")
    table_folder = join_path(folder, "customers")
    ingest.overwrite_customers(read_table(spark, tables, "customers"), table_folder)
    lines = read_table(spark, tables, "customer_csv_lines")
    return ingest.merge_customer_files(
        lines, table_folder, join_path(folder, "quarantine")
    ).select(
        "customer_id",
        "home_store",
        "club_member_status",
        "fashion_news_frequency",
        "age",
        "postal_code",
        age_band(col("age")).alias("customer_group_by_age"),
        "origin",
    )


COLUMN_TYPES_SQL = f"""
WITH {_RECORDS_CTE},
names AS (
    SELECT file_name, len(fields) AS width, unnest(fields) AS column_name,
        generate_subscripts(fields, 1) AS place
    FROM records WHERE is_first AND value <> ''),
cells AS (
    SELECT file_name, len(fields) AS width, unnest(fields) AS cell,
        generate_subscripts(fields, 1) AS place
    FROM records WHERE value NOT IN ('', header)),
kinds AS (
    SELECT *, nullif(cell, '') AS filled FROM names LEFT JOIN cells USING (file_name, width, place))
SELECT file_name, (place - 1)::INT AS field_position, column_name,
    CASE WHEN bool_and(regexp_full_match(filled, '-?[0-9]{{1,9}}')) THEN 'int'
        WHEN bool_and(regexp_full_match(filled, '-?[0-9]{{1,18}}')) THEN 'bigint'
        WHEN bool_and(regexp_full_match(filled, '-?[0-9]+([.][0-9]+)?')) THEN 'double'
        WHEN bool_and(filled = coalesce(({parse_day_sql("filled")})::VARCHAR, '')) THEN 'date'
        ELSE 'string' END AS inferred_type,
    count(filled) AS filled_values, count(cell) - count(filled) AS empty_values
FROM kinds GROUP BY file_name, place, column_name"""


def csv_column_types(spark: SparkSession, tables: str) -> DataFrame:
    """Infer the column types of each customer file from all its values to detect schema drift."""
    return deliveries.infer_csv_column_types(
        read_table(spark, tables, "customer_csv_lines")
    )
