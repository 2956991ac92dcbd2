"""Parse fields from raw CSV records, stored one per row.

Spark's CSV reader silently repairs malformed quoting. Incoming files are validated line by line
instead, so that a malformed line can be rejected with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    transform,
    when,
)

# One RFC 4180 field: either quoted, with inner quotes doubled, or unquoted.
_FIELD = r'"[^"]*+(?:""[^"]*+)*+"|[^",\r\n]*+'
_RECORD = rf"\A(?:{_FIELD})(?:,(?:{_FIELD}))*+\z"


def _unquote(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).otherwise(field)


def record_fields(line: Column) -> Column:
    """Split an RFC 4180 record into unquoted, untrimmed fields. Returns null if it is malformed."""
    fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD}),"), 1)
    return when(line.rlike(_RECORD), transform(fields, _unquote))


def null_if_empty(field: Column) -> Column:
    """Replace an empty string with null."""
    return when(field != "", field)
