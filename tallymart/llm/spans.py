"""Column expressions for spans: structs with ``start`` and exclusive ``end`` code point offsets."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat,
    decode,
    element_at,
    encode,
    format_string,
    get,
    lit,
    make_valid_utf8,
    octet_length,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

# UTF-32 decoding strips a leading byte order mark, so prepend one to keep each slice intact.
_BYTE_ORDER_MARK = bytes.fromhex("0000feff")


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once no matter how often it is referenced."""
    return transform(array(value), func)[0]


def replace_spans(text: Column, spans: Column) -> Column:
    """Replace each span in ``text`` with its ``replacement``. Null text stays null.

    ``spans`` must be sorted by ``start``. Overlapping spans are merged and use the replacement of
    the first one.
    """

    def rewrite(utf32: Column, sorted_spans: Column, ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            chunk = substring(
                utf32, (4 * start + 1).cast("int"), (4 * (end - start)).cast("int")
            )
            return decode(concat(lit(_BYTE_ORDER_MARK), chunk), "UTF-32")

        def render_span(span: Column, index: Column) -> Column:
            # With starts and ends sorted independently, gaps run from each end to the next start.
            gap_start = coalesce(get(ends, index - 1), lit(0))
            return when(
                span.start >= gap_start,
                concat(slice_text(gap_start, span.start), span.replacement),
            )

        suffix = slice_text(element_at(ends, -1), octet_length(utf32) / 4)
        return concat(array_join(transform(sorted_spans, render_span), ""), suffix)

    # A fixed-width encoding allows slicing by offset without scanning from the start of the text.
    inputs = struct(
        encode(make_valid_utf8(text), "UTF-32").alias("wide"),
        spans.alias("starts"),
        sort_array(spans["end"]).alias("ends"),
    )
    rewritten = let(inputs, lambda args: rewrite(args.wide, args.starts, args.ends))
    return when(size(spans) > 0, rewritten).otherwise(text)


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    formatted = transform(
        spans, lambda s: format_string("%s:%d:%d", s.kind, s.start, s.end)
    )
    return array_join(formatted, ",")
