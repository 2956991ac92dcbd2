"""Parse exchange rates from the dictionary string on each purchase.

A dictionary is a flat JSON object that may use single quotes instead of double quotes, such as
``{'usd': 0.43, 'eur': 0.36}``. It is never evaluated as code. Keys are case-insensitive, and the
last occurrence of a duplicate key is used. A rate is a JSON number, quoted or unquoted, that is
below 100,000 after rounding half up to 8 decimal places.

Parsing uses regular expressions because ``from_json`` converts numbers through binary floats,
accepts trailing garbage and nested values, and is slower.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    concat,
    from_json,
    get,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    sort_array,
    struct,
    transform,
    when,
)

from tallymart.functions.money import RATE_TYPE, currency_code
from tallymart.functions.text import upper

# Flat JSON tokens. Repeated groups are possessive to avoid a stack overflow on long input.
_WHITESPACE = r"[ \t\r\n]*"
_NUMBER = r"-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?"
_ESCAPE = r'\\(?:["\\/bfnrt]|u\p{XDigit}{4})'
_STRING = (
    rf"(?:'[^'\\\x00-\x1f]*(?:(?:{_ESCAPE}|\\')[^'\\\x00-\x1f]*)*+'"
    rf'|"[^"\\\x00-\x1f]*(?:{_ESCAPE}[^"\\\x00-\x1f]*)*+")'
)
_VALUE = rf"(?:{_NUMBER}|{_STRING}|true|false|null)"
_COLON = rf"{_WHITESPACE}:{_WHITESPACE}"

# Matches a value without consuming it. The last group captures the number, or an empty string.
_NUMBER_LOOKAHEAD = (
    rf"""(?=(?<quote>['"]?+)({_NUMBER}(?=\k<quote>{_WHITESPACE}[,}}])|))"""
)


def _object_pattern(entry: str) -> str:
    """Build a regex for a complete flat object in which every entry matches ``entry``."""
    entry_end = rf"""{_WHITESPACE}(?:,{_WHITESPACE}(?=['"])|(?!['"]))"""
    return rf"\A{_WHITESPACE}\{{{_WHITESPACE}(?:{entry}{entry_end})*+\}}{_WHITESPACE}\z"


def _key_pattern(code: str) -> str:
    """Build a regex for any quoted key that upper-cases to ``code``, including Unicode escapes."""
    pattern = ""
    for letter in code:
        code_points = [cp for cp in range(0x180) if chr(cp).upper() == letter]
        escapes = "|".join(f"{cp:04x}" for cp in code_points)
        pattern += rf"(?:[{''.join(map(chr, code_points))}]|\\u(?i:{escapes}))"
    return f"""(?:'{pattern}'|"{pattern}")"""


def is_well_formed(dictionary: Column) -> Column:
    """Check whether the entire string is a valid flat dictionary."""
    return dictionary.rlike(_object_pattern(_STRING + _COLON + _VALUE))


def _plain_pattern(code: str) -> str:
    """Build a regex for the usual point-of-sale format: plain keys and decimals, fixed spacing."""
    number = r"(?:0|[1-9]\d*)\.\d+"
    entry = rf"\1(?:(?i:{code})\1: ({number})|\w+\1: {number})"
    return rf"""\A\{{(?=(['"]))(?:{entry}(?:, (?!\z)|\}}\z))++\z"""


def extract_rate_text(dictionary: Column, currency: str) -> Column:
    """Return the rate string for ``currency`` from a well-formed dictionary, otherwise ``''``.

    A single match validates the string and captures the last entry for the currency. This is the
    most expensive step in most jobs, so the plain pattern, which is twice as fast, is tried first.
    """
    code = currency_code(currency)
    entry = (
        f"(?:{_key_pattern(code)}{_COLON}{_NUMBER_LOOKAHEAD}|{_STRING}{_COLON}){_VALUE}"
    )
    fast_match = regexp_extract(dictionary, _plain_pattern(code), 2)
    fallback_match = regexp_extract(dictionary, _object_pattern(entry), 2)
    return coalesce(nullif(fast_match, lit("")), fallback_match)


def parse_rate(rate_text: Column) -> Column:
    """Parse a numeric string as a decimal rate, returning null if it is empty or too large.

    The magnitude is checked as a double first, since extreme exponents are slow to cast to decimal.
    """
    magnitude = F.abs(when(rate_text != "", rate_text.try_cast("double")))
    return when(magnitude < 1e-9, lit(0).cast(RATE_TYPE)).when(
        magnitude < 1e6, rate_text.try_cast(RATE_TYPE)
    )


def _unquote(key: Column) -> Column:
    decoded = get(from_json(concat(lit("["), key, lit("]")), "array<string>"), 0)
    return when(key.contains("\\"), decoded).otherwise(
        key.substr(lit(2), length(key) - 2)
    )


def parse_rate_entries(dictionary: Column) -> Column:
    """Parse a well-formed dictionary into sorted ``(code, position, number)`` structs."""
    entry_pattern = lit(f"({_STRING}){_COLON}{_NUMBER_LOOKAHEAD}{_VALUE}")
    pairs = arrays_zip(
        regexp_extract_all(dictionary, entry_pattern, 1).alias("key"),
        regexp_extract_all(dictionary, entry_pattern, 3).alias("number"),
    )
    entries = transform(
        pairs,
        lambda pair, position: struct(
            upper(_unquote(pair["key"])).alias("code"),
            position.alias("position"),
            pair["number"].alias("number"),
        ),
    )
    return when(is_well_formed(dictionary), sort_array(entries))


def last_entry_per_code(entries: Column) -> Column:
    """Deduplicate a column of ``parse_rate_entries`` output, keeping the last entry per code."""
    return F.filter(
        entries,
        lambda entry, index: ~entry["code"].eqNullSafe(get(entries, index + 1)["code"]),
    )
