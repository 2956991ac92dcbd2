"""Detect keys, tokens and passwords using a trigram inverted index.

Each rule's regex is converted to a Boolean trigram query. The posting lists of those trigrams
identify candidate documents, and the regex runs only on the candidates. A rule with no required
trigrams falls back to a full scan. A persisted index can be reused by later scans with any rules.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    lit,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from tallymart.llm import arrays
from tallymart.llm.frames import (
    empty_array_if_null,
    private_name,
    iter_text_blocks,
    use_small_batches,
    with_struct_fields,
    left_join_sparse,
)
from tallymart.llm.spans import replace_spans
from tallymart.llm.trigrams import MATCH_ALL, Query, trigram_query
from tallymart.sources.scratch import staged


@dataclass(frozen=True)
class Rule:
    """A rule for leftmost Python ``pattern`` matches with ``group`` at least ``min_length`` long.

    Character classes and case-insensitive matching use ASCII semantics.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


GENERIC_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)

# Credentials with a publicly documented format.
SECRET_RULES = (
    *GENERIC_RULES,
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\r\n]*(?:-----END [A-Z ]+-----)?",
    ),
    Rule("github", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{20,}"),
    Rule("google", r"\bAIza[A-Za-z0-9_-]{35}"),
    Rule("jwt", r"(?<![\w-])eyJ[\w-]{10,}\.eyJ[\w-]{10,}\.[\w-]{10,}"),
    Rule("bearer", r"\bBearer [A-Za-z0-9._~+/=-]{20,}"),
    Rule("url_password", r"://[^\s:/@]+:[^\s/@]+@"),
)


def _posting_id() -> Column:
    """Return the document key used in posting lists. Collisions only add extra candidates."""
    return coalesce(col("doc_id").try_cast("bigint"), xxhash64("doc_id", "text"))


def _build_postings(ids: np.ndarray, texts: pa.Array) -> pa.RecordBatch:
    data, offsets = arrays.text_bytes(texts)
    lower_bytes = np.frombuffer(data.lower(), np.uint8).astype(np.int32)
    trigrams = lower_bytes[:-2] << 16 | lower_bytes[1:-1] << 8 | lower_bytes[2:]
    doc_trigrams = [
        arrays.distinct(trigrams[a : max(a, b - 2)])
        for a, b in zip(offsets, offsets[1:])
    ]
    doc_indices = arrays.parent_indices([len(grams) for grams in doc_trigrams])
    entries = np.sort(np.concatenate(doc_trigrams).astype(np.int64) << 32 | doc_indices)
    starts = arrays.run_starts(entries >> 32)
    postings = arrays.list_array(
        np.diff(starts, append=len(entries)), ids[entries & 0xFFFFFFFF]
    )
    return pa.record_batch(
        {"trigram": (entries[starts] >> 32).astype(np.int32), "ids": postings}
    )


def build_trigram_index(docs: DataFrame) -> DataFrame:
    """Build an inverted index from each ``trigram`` to the ``ids`` of the documents containing it.

    Each trigram gets one row per shard of a few megabytes, which keeps posting lists bounded as
    the corpus grows and avoids a shuffle.
    """

    def index_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["id"].to_numpy()
            for texts in iter_text_blocks([batch["text"]]):
                yield _build_postings(ids[: len(texts)], texts)
                ids = ids[len(texts) :]

    use_small_batches(docs.sparkSession)
    texts = docs.select(_posting_id().alias("id"), col("text").cast("string"))
    return texts.mapInArrow(index_batches, "trigram int, ids array<bigint>")


def _matches_query(doc_trigrams: Column, query: Query | int) -> Column:
    if isinstance(query, int):
        return array_contains(doc_trigrams, query)
    conditions = (_matches_query(doc_trigrams, term) for term in query.terms)
    return reduce(operator.and_ if query.mode == "all" else operator.or_, conditions)


def candidate_rules(index: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return each candidate document ``key`` with indices of the ``rules`` whose queries match."""
    queries = dict(enumerate(trigram_query(rule.pattern) for rule in rules))
    queries = {i: query for i, query in queries.items() if query != MATCH_ALL}
    query_trigrams = sorted(
        set().union(*(query.trigrams() for query in queries.values()))
    )
    postings = index.filter(col("trigram").isin(query_trigrams))
    postings = postings.select("trigram", explode("ids").alias("key"))
    doc_trigrams = postings.groupBy("key").agg(collect_set("trigram").alias("held"))
    matches = (
        when(_matches_query(col("held"), query), i) for i, query in queries.items()
    )
    rule_indices = array_compact(array(*matches).cast("array<int>"))
    return doc_trigrams.select("key", rule_indices.alias("rules")).filter(
        size("rules") > 0
    )


def _make_verifier(rules: Sequence[Rule]):
    """Build a UDF that takes a text and its candidate rule indices and returns the regex matches."""
    fields = {"start": pa.int64(), "end": pa.int64(), "kind": pa.string()}
    patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]

    def find_spans(text: str, rule_indices: list[int]) -> list[tuple[int, int, str]]:
        matches = sorted(
            (match.start(), rule_index, match.end())
            for rule_index in rule_indices
            for match in patterns[rule_index].finditer(text)
            if len(match[rules[rule_index].group] or "") >= rules[rule_index].min_length
        )
        return [
            (start, end, rules[rule_index].kind) for start, rule_index, end in matches
        ]

    def verify(texts: pa.Array, candidates: pa.Array) -> pa.Array:
        decoded = ((text.as_py() or b"").decode(errors="replace") for text in texts)
        return pa.array(
            map(find_spans, decoded, candidates.to_pylist()),
            pa.list_(pa.struct(fields)),
        )

    return arrow_udf(verify, "array<struct<start: bigint, end: bigint, kind: string>>")


def scan_secrets(
    docs: DataFrame,
    rules: Sequence[Rule] = SECRET_RULES,
    index: DataFrame | None = None,
) -> DataFrame:
    """Scan each ``text`` for secrets and add ``spans`` and ``redacted_text`` columns.

    Each span has ``start`` and exclusive ``end`` code point offsets and the ``kind`` of its rule.
    Spans are sorted by start, then by position in ``rules``. ``index`` is the persisted output of
    ``build_trigram_index`` for these documents; if omitted, it is built on the fly.

    Null or empty text has no spans and is returned unchanged. Each row is scanned independently,
    even if its ``doc_id`` is null or duplicated.
    """
    rules_col = private_name("rules")
    index = build_trigram_index(docs) if index is None else index
    candidates = staged(
        candidate_rules(index, rules).withColumnRenamed("rules", rules_col)
    )
    unindexed = [
        i for i, rule in enumerate(rules) if trigram_query(rule.pattern) == MATCH_ALL
    ]
    rule_indices = concat(
        empty_array_if_null(rules_col), lit(unindexed).cast("array<int>")
    )

    spans = _make_verifier(rules)(col("text").cast("binary"), rule_indices).alias(
        "spans"
    )
    scanned = with_struct_fields(
        left_join_sparse(docs, _posting_id(), candidates), struct(spans)
    ).drop(rules_col)
    redactions = transform(
        "spans", lambda span: span.withField("replacement", lit("[SECRET]"))
    )
    return scanned.withColumn("redacted_text", replace_spans(col("text"), redactions))
