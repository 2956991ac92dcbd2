"""Tests that trigram prefilters have no false negatives and indexed scans match full scans."""

from __future__ import annotations

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallymart.llm.secrets import (
    SECRET_RULES,
    Rule,
    build_trigram_index,
    candidate_rules,
    scan_secrets,
)
from tallymart.llm.trigrams import MATCH_ALL, trigram_query
from tallymart.sources.scratch import staged
from tests.llm.support import (
    collect_by_id,
    documents,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)


def matches_prefilter(query, text):
    if isinstance(query, int):
        return query.to_bytes(3) in text.encode().lower()
    return {"all": all, "any": any}[query.mode](
        matches_prefilter(term, text) for term in query.terms
    )


REGEX_ATOMS = st.sampled_from(
    ["a", "ab", "abc", "Bé", "[ab]", "[^a]", ".", r"\d", "(?i:ca)", "[a-c]"]
)
REGEX_PATTERNS = st.recursive(
    REGEX_ATOMS,
    lambda inner: st.one_of(
        st.lists(inner, min_size=2, max_size=4).map("".join),
        st.tuples(inner, inner).map("(?:{0[0]}|{0[1]})".format),
        st.tuples(
            inner, st.sampled_from(["?", "*", "+", "{2}", "{4}", "{2,5}", "{0}"])
        ).map("({0[0]}){0[1]}".format),
    ),
    max_leaves=8,
)


@settings(deadline=None, database=None, max_examples=300)
@given(
    REGEX_PATTERNS.flatmap(
        lambda p: st.tuples(st.just(p), st.from_regex(f"(?a){p}", fullmatch=True))
    )
)
def test_prefilter_has_no_false_negatives(example):
    pattern, text = example
    assert matches_prefilter(trigram_query(pattern), text)


@pytest.mark.parametrize(
    ("pattern", "admitted", "refused"),
    [
        ("api_?key", ["APIKEY", "api_key"], ["api key", "api-key"]),
        ("foo.*(bar|baz)", ["baz foo"], ["foo", "bar baz"]),
        (r"\bgh[po]_\w+", ["ghp_", "gho_"], ["ghx_"]),
        ("(abc)+", ["abc"], ["ab c"]),
    ],
)
def test_prefilter_rejects_texts_missing_required_trigrams(pattern, admitted, refused):
    query = trigram_query(pattern)
    assert [
        text for text in admitted + refused if matches_prefilter(query, text)
    ] == admitted


def test_only_hex_rule_requires_full_scan():
    unindexed = [
        rule.kind for rule in SECRET_RULES if trigram_query(rule.pattern) == MATCH_ALL
    ]
    assert unindexed == ["hex"]


# Fake credentials for testing only; they do not grant access to anything.
SAMPLE_SECRETS = {
    "assign": "PassWord' : \"hunter2",
    "access": "AKIA" + "X" * 16,
    "hex": "0a" * 12,
    "private_key": "-----BEGIN RSA PRIVATE KEY-----\nXXXX\n-----END RSA PRIVATE KEY-----",
    "github": "ghp_" + "x" * 36,
    "slack": "xoxb-" + "x" * 10,
    "stripe": "sk_live_" + "x" * 20,
    "google": "AIza" + "x" * 35,
    "jwt": "eyJxxxxxxxxxx.eyJxxxxxxxxxx.xxxxxxxxxx",
    "bearer": "Bearer " + "x" * 20,
    "url_password": "://user:word@",
}
NEAR_MISSES = ("token=short", "api_key=", "apikey", "toKen=abcdef")
NEAR_MISSES += ("AKIA" + "X" * 15, "0a" * 11)


def full_scan(text):
    spans = [
        (*match.span(), rule.kind)
        for rule in SECRET_RULES
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    ]
    return sorted(spans, key=lambda span: span[0])


def test_rules_match_samples_and_reject_near_misses():
    assert all(
        full_scan(text) == [(0, len(text), kind)]
        for kind, text in SAMPLE_SECRETS.items()
    )
    assert not any(map(full_scan, NEAR_MISSES))


def test_indexed_scan_matches_full_scan(spark, medium_tables):
    rng = random.Random(0)
    fragments = [*SAMPLE_SECRETS.values(), *NEAR_MISSES, *[" ", " 😀é\n"] * 8]
    rows = [(n % 150, "".join(rng.choices(fragments, k=5))) for n in range(300)]
    rows += [
        rows[0],
        (None, SAMPLE_SECRETS["assign"]),
        (None, None),
        (1, ""),
        (2, "to"),
    ]
    rows += [(3, f"{generate_text(1, 500_000)} {SAMPLE_SECRETS['jwt']}")]
    rows += read_table_rows(medium_tables, "documents", "doc_id", "text")
    results = scan_secrets(with_conflicting_columns(documents(spark, rows))).collect()
    assert len(results) == len(rows)
    for row in results:
        assert list(map(tuple, row.spans)) == full_scan(row.text)
        assert row.key == "extra"


def test_stored_index_supports_new_rules(spark):
    docs_df = documents(
        spark, [(1, "é pin 1234."), (2, "pin none"), (3, "nothing"), (4, None)]
    )
    index_df = staged(build_trigram_index(docs_df))
    rules = [Rule("pin", r"pin \d{4}")]
    assert collect_by_id(candidate_rules(index_df, rules), "rules", key="key") == {
        1: [0],
        2: [0],
    }
    redacted = collect_by_id(scan_secrets(docs_df, rules, index_df), "redacted_text")
    assert redacted == {1: "é [SECRET].", 2: "pin none", 3: "nothing", 4: None}


def test_handles_unindexed_rules_and_empty_input(spark):
    scanned_df = scan_secrets(documents(spark, [(1, "a 12")]), [Rule("number", r"\d+")])
    assert collect_by_id(scanned_df, "redacted_text") == {1: "a [SECRET]"}
    assert scan_secrets(documents(spark, [])).count() == 0
