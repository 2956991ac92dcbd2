"""Parse and validate the raw lines of delivered CSV files.

Input DataFrames have ``file_name``, ``line_no`` and the raw text in ``value``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    get,
    last_day,
    length,
    lit,
    min_by,
    posexplode,
    split,
    struct,
    substring_index,
    when,
)

from tallymart.functions.dates import parse_date
from tallymart.functions.money import parse_price
from tallymart.functions.records import null_if_empty, record_fields
from tallymart.operators.joins import splittable_join
from tallymart.operators.rows import filter_without_pushdown
from tallymart.sources.scratch import staged
from tallymart.sources.tables import TABLE_SCHEMAS

ACCEPTED = "accepted"

# The leading fields of a purchase line, in order. Fields are never quoted; extra ones are ignored.
PURCHASE_FIELDS = ("t_dat", "customer_id", "article_id", "price")

QUARANTINE_SCHEMA = {
    "file_name": "string",
    "line_no": "bigint",
    "reason": "string",
    "value": "string",
}

# Lineage columns of a customer row. Deduplication keeps each customer's row with the highest values.
CUSTOMER_LINEAGE_SCHEMA = {
    "load_date": "date",
    "file_name": "string",
    "line_no": "bigint",
}
CUSTOMER_TABLE_SCHEMA = {
    **TABLE_SCHEMAS["customers"],
    "origin": "string",
    **CUSTOMER_LINEAGE_SCHEMA,
}


def split_purchase_lines(lines: DataFrame) -> DataFrame:
    """Add the four leading fields of each line as string columns; missing fields are null."""
    fields = split("value", ",", len(PURCHASE_FIELDS) + 1)
    field_exprs = {name: get("fields", i) for i, name in enumerate(PURCHASE_FIELDS)}
    return lines.withColumn("fields", fields).withColumns(field_exprs).drop("fields")


def validate_purchase_lines(lines: DataFrame) -> DataFrame:
    """Validate each purchase line independently, adding typed fields, ``part_date`` and ``verdict``.

    The verdict is the first match among ``blank``, ``short``, ``bad_date``, ``bad_price`` and
    ``accepted``. Header detection needs file-level context; see ``get_file_headers``.
    """
    value = col("value")
    parsed = split_purchase_lines(lines).withColumns(
        {
            "is_short": col("price").isNull(),
            "t_dat": parse_date(col("t_dat")),
            "customer_id": null_if_empty(col("customer_id")),
            "article_id": null_if_empty(col("article_id")),
            "price": parse_price(col("price")),
        }
    )
    verdict = (
        when(value == "", "blank")
        .when(col("is_short"), "short")
        .when(col("t_dat").isNull(), "bad_date")
        .when(col("price").isNull(), "bad_price")
        .otherwise(ACCEPTED)
    )
    validated_lines = parsed.withColumns(
        {"verdict": verdict, "part_date": last_day("t_dat")}
    )
    return validated_lines.drop("is_short")


def get_accepted_purchases(validated_lines: DataFrame) -> DataFrame:
    """Return the accepted lines as typed purchases, with their source file and line number."""
    accepted_lines = validated_lines.filter(col("verdict") == ACCEPTED)
    return accepted_lines.select("file_name", "line_no", *PURCHASE_FIELDS, "part_date")


def get_rejected_lines(validated_lines: DataFrame) -> DataFrame:
    """Return the invalid lines with their rejection ``reason``, excluding headers and blank lines."""
    rejected_lines = filter_without_pushdown(
        validated_lines, ~col("verdict").isin(ACCEPTED, "header", "blank")
    )
    return rejected_lines.withColumnRenamed("verdict", "reason").select(
        *QUARANTINE_SCHEMA
    )


def first_lines(lines: DataFrame) -> DataFrame:
    """Return the line with the lowest ``line_no`` in each file."""
    first_value = min_by("value", "line_no").alias("value")
    return lines.groupBy("file_name").agg(
        F.min("line_no").alias("line_no"), first_value
    )


def get_file_headers(lines: DataFrame) -> DataFrame:
    """Return each file's first line as ``header``, staged for joining back to all lines.

    Any line that exactly matches its file's first line is a header, regardless of column names.
    """
    return staged(first_lines(lines).select("file_name", col("value").alias("header")))


def drop_header_lines(rejected_lines: DataFrame, lines: DataFrame) -> DataFrame:
    """Drop the rows of ``rejected_lines`` that match their file's header in ``lines``."""
    headers = get_file_headers(lines).withColumnRenamed("header", "value")
    return rejected_lines.join(headers, ["file_name", "value"], "left_anti").select(
        rejected_lines.columns
    )


def get_rejected_purchase_lines(lines: DataFrame) -> DataFrame:
    """Return the invalid purchase lines with their ``reason``, excluding headers and blank lines."""
    return drop_header_lines(get_rejected_lines(validate_purchase_lines(lines)), lines)


def audit_purchase_csv(lines: DataFrame) -> DataFrame:
    """Report the line count, first line number and share of the file per file and verdict."""
    is_header = (col("value") == col("header")) & (col("value") != "")
    validated_lines = validate_purchase_lines(
        splittable_join(lines, get_file_headers(lines), "file_name")
    )
    validated_lines = validated_lines.withColumn(
        "verdict", when(is_header, "header").otherwise(col("verdict"))
    )
    counts = validated_lines.groupBy("file_name", "verdict").agg(
        count("*").alias("line_count"), F.min("line_no").alias("first_line_no")
    )
    file_line_count = F.sum("line_count").over(Window.partitionBy("file_name"))
    return counts.withColumn("file_share", col("line_count") / file_line_count)


def validate_customer_lines(lines: DataFrame) -> DataFrame:
    """Add the typed customer columns and a ``verdict`` to each line of a customer file.

    A line is accepted if it is a well-formed record of exactly those columns, has an id, and its
    age is empty or a whole number such as ``34`` or ``34.0``. Empty fields become null.
    """
    columns = list(TABLE_SCHEMAS["customers"])
    value = col("value")
    fields = col("fields")
    age = col("age")
    parsed = (
        lines.join(get_file_headers(lines), "file_name")
        .withColumn("fields", record_fields(value))
        .withColumns(
            {name: null_if_empty(get(fields, i)) for i, name in enumerate(columns)}
        )
    )
    verdict = (
        when(value == col("header"), "header")
        .when(value == "", "blank")
        .when(fields.isNull(), "malformed")
        .when(array_size(fields) != len(columns), "field_count")
        .when(col("customer_id").isNull(), "no_customer_id")
        .when(~age.rlike(r"\A-?\d{1,3}(?:\.0)?\z"), "bad_age")
        .otherwise(ACCEPTED)
    )
    output_exprs = {
        "verdict": verdict,
        "signup_date": parse_date(col("signup_date")),
        "age": substring_index(age, ".", 1).try_cast("int"),
    }
    return parsed.withColumns(output_exprs).drop("fields", "header")


def upsert_customers(
    existing_customers: DataFrame, validated_lines: DataFrame
) -> DataFrame:
    """Upsert the accepted lines into the customer table, replacing or inserting whole rows.

    Each customer's latest record is kept along with its lineage, so the merge is idempotent and
    independent of file order. ``origin`` is ``kept`` for an original master file row, ``replaced``
    once it has been updated, and ``added`` for a customer who was never in the master file.
    """
    updates = validated_lines.filter(col("verdict") == ACCEPTED).withColumn(
        "origin", lit("added")
    )
    attribute_cols = [
        name for name in TABLE_SCHEMAS["customers"] if name != "customer_id"
    ]
    merged = (
        existing_customers.unionByName(updates.select(*CUSTOMER_TABLE_SCHEMA))
        .groupBy("customer_id")
        .agg(
            F.max(struct(*CUSTOMER_LINEAGE_SCHEMA, *attribute_cols)).alias("latest"),
            bool_or(col("origin") != "added").alias("in_master"),
        )
    )
    origin = (
        when(~col("in_master"), "added")
        .when(col("latest.load_date").isNotNull(), "replaced")
        .otherwise("kept")
    )
    return merged.select("customer_id", "latest.*", origin.alias("origin")).select(
        *CUSTOMER_TABLE_SCHEMA
    )


def _build_type_checks(field: Column) -> dict[str, Column]:
    """Build a predicate per type, narrowest first, that tests whether a non-empty field matches it."""
    return {
        "int": field.rlike(r"\A-?\d{1,9}\z"),
        "bigint": field.rlike(r"\A-?\d{1,18}\z"),
        "double": field.rlike(r"\A-?\d+(?:\.\d+)?\z"),
        "date": (length(field) == 10) & parse_date(field).isNotNull(),
    }


def infer_csv_column_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type per file and column, and count its empty and non-empty values.

    Only well-formed lines with as many fields as the header are used. Files with an empty or
    malformed header are skipped, and columns with no non-empty values default to ``string``.
    """
    header = col("header")
    value = col("value")
    field = col("field")
    headers = (
        get_file_headers(lines)
        .filter(header != "")
        .withColumn("names", record_fields(header))
    )
    columns = headers.select(
        "file_name", posexplode("names").alias("field_position", "column_name")
    )

    field_counts = headers.select(
        "file_name", "header", array_size("names").alias("width")
    )
    records = splittable_join(lines, field_counts, "file_name").filter(
        (value != "") & (value != header)
    )
    records = records.select("file_name", "width", record_fields(value).alias("fields"))
    valid_fields = when(array_size("fields") == col("width"), col("fields"))
    fields = records.select(
        "file_name", posexplode(valid_fields).alias("field_position", "field")
    )

    is_non_empty = field != ""
    candidate_types = [
        when(bool_and(when(is_non_empty, check)), dtype)
        for dtype, check in _build_type_checks(field).items()
    ]
    profiles = fields.groupBy("file_name", "field_position").agg(
        coalesce(*candidate_types).alias("inferred_type"),
        count_if(is_non_empty).alias("filled_values"),
        count_if(~is_non_empty).alias("empty_values"),
    )
    profiled_columns = columns.join(profiles, ["file_name", "field_position"], "left")
    return profiled_columns.fillna(
        {"inferred_type": "string", "filled_values": 0, "empty_values": 0}
    )
