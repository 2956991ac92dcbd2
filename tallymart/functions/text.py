"""Tokenisation and n-grams for free text.

Text is split on whitespace and lower-cased, and every character outside the alphabet is removed
rather than treated as a separator. With the standard alphabet ``Well-known`` gives ``wellknown``,
``2019`` gives ``219`` and ``café`` gives ``caf``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrays_zip,
    collate,
    greatest,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
)

# Characters allowed in tokens, as the body of a regex character class. They are listed
# individually because the JVM matches such a list several times faster than a set of ranges.
STANDARD_ALPHABET = "abcdefghijklmnopqrstuvwxyz123456789'"
UNICODE_ALPHABET = r"\p{L}\p{M}\p{Nd}'"

# Token delimiters: whitespace control characters and all Unicode separators.
WHITE_SPACE = r"\t\n\x0b\f\r\x1c\x1d\x1e\x1f \x85\p{Z}"


def lower(text: Column) -> Column:
    """Convert to lower case using Unicode rules; plain ``F.lower`` uses the executor's locale."""
    return F.lower(collate(text, "UNICODE")).cast("string")


def upper(text: Column) -> Column:
    """Convert to upper case using Unicode rules, regardless of the executor's locale."""
    return F.upper(collate(text, "UNICODE")).cast("string")


def split_lines(text: Column) -> Column:
    """Split ``text`` on CR and LF characters. A CRLF produces an empty element."""
    return split(replace(text, lit("\r"), lit("\n")), "\n")


def spellings(text: Column) -> Column:
    """Split ``text`` on whitespace into raw, unnormalised tokens."""
    return regexp_extract_all(text, lit(f"[^{WHITE_SPACE}]+"), 0)


def normalise(text: Column, alphabet: str = STANDARD_ALPHABET) -> Column:
    """Lower-case ``text`` and remove everything except ``alphabet`` characters and whitespace."""
    return regexp_replace(lower(text), f"[^{alphabet}{WHITE_SPACE}]+", "")


def words(text: Column, alphabet: str = STANDARD_ALPHABET) -> Column:
    """Return the normalised tokens of ``text`` in order, dropping any that become empty."""
    return spellings(normalise(text, alphabet))


def word_ngrams(tokens: Column, n: int) -> Column:
    """Return all n-grams of ``tokens`` as structs with fields ``w0``, ``w1``, ...

    ``tokens`` is evaluated several times, so pass a column rather than an expensive expression.
    """
    ngram_count = greatest(array_size(tokens) - (n - 1), lit(0))
    return arrays_zip(
        *(F.slice(tokens, i + 1, ngram_count).alias(f"w{i}") for i in range(n))
    )
