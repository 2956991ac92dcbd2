"""Test exact phrase matching against a brute-force scan, and fuzzy matching of license notices."""

from __future__ import annotations

import random

import pytest

from tallymart.llm.license_templates import LICENSE_NOTICES, LICENSE_TEMPLATES, Template
from tallymart.llm.licenses import scan_licenses
from tests.llm.support import (
    NO_BROADCAST_SETTINGS,
    collect_by_id,
    documents,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
    extract_words,
)
from tests.support.frames import settings

FRAGMENTS = (
    "CC",
    "by",
    "cc-by",
    "All rights",
    "reserved.",
    "General\nPublic",
    "LICENSE",
)
FRAGMENTS += ("é", "ok")


def test_exact_phrases_match_brute_force_scan(spark, medium_tables):
    rng = random.Random(0)
    rows = [(n % 100, " ".join(rng.choices(FRAGMENTS, k=15))) for n in range(200)]
    rows += [
        rows[0],
        (None, "cc by"),
        (None, None),
        (1, ""),
        (2, "cc byé o\u212a"),
        (3, "cc"),
    ]
    rows += [(4, f"{generate_text(1, 200_000)} {'cc by ' * 3000}")]
    rows += read_table_rows(medium_tables, "documents", "doc_id", "text")
    templates = [
        *LICENSE_TEMPLATES[:6],
        Template("one", "OK"),
        Template("echo", "cc by cc by"),
    ]
    with settings(spark, NO_BROADCAST_SETTINGS):
        results = scan_licenses(
            with_conflicting_columns(documents(spark, rows)), templates
        ).collect()
    assert len(results) == len(rows)
    phrases = [extract_words(template.text) for template in templates]
    for row in results:
        words = extract_words(row.text)
        expected = [
            (start, template_id, start + len(phrase), templates[template_id].label, 1.0)
            for start in range(len(words))
            for template_id, phrase in enumerate(phrases)
            if words[start : start + len(phrase)] == phrase
        ]
        assert (row.n_words, list(map(tuple, row.matches))) == (len(words), expected)
        assert row.key == "extra"


def test_matches_edited_notices_but_not_distant_fragments(spark):
    notice = next(template for template in LICENSE_NOTICES if template.label == "mit")
    words = extract_words(notice.text)
    edited_words = [
        *words[:12],
        "and",
        "kindly",
        *words[12:24],
        *words[27:38],
        "so",
        *words[38:],
    ]
    texts = {
        1: f"{generate_text(1, 30)} {' '.join(edited_words)} {generate_text(2, 30)}",
        2: f"{notice.text} {notice.text}",
        3: f"{' '.join(words[:25])} {generate_text(3, 200)} {' '.join(words[25:])}",
        4: " ".join(words[3:-3]),
    }
    docs_df = documents(spark, texts.items())
    matches = collect_by_id(scan_licenses(docs_df, [notice]), "matches")
    spans = {
        doc_id: [(m.first_word, m.end_word) for m in matches[doc_id]]
        for doc_id in texts
    }
    n_words = len(words)
    assert spans == {
        1: [(30, 30 + len(edited_words))],
        2: [(0, n_words), (n_words, 2 * n_words)],
        3: [],
        4: [(0, n_words - 6)],
    }
    assert 0.8 < matches[1][0].similarity < 1
    no_drift_df = scan_licenses(docs_df, [notice], max_drift=0, min_votes=0.5)
    assert collect_by_id(no_drift_df, "matches")[1] == []


def test_every_template_matches_its_own_text(spark):
    docs_df = documents(
        spark, enumerate(template.text for template in LICENSE_TEMPLATES)
    )
    for template_id, matches in collect_by_id(
        scan_licenses(docs_df), "matches"
    ).items():
        assert (template_id, 1.0) in [
            (match.template, match.similarity) for match in matches
        ]


def test_accepts_empty_table_and_rejects_template_without_words(spark):
    assert scan_licenses(documents(spark, [])).count() == 0
    with pytest.raises(ValueError, match="need words"):
        scan_licenses(documents(spark, []), [Template("none", "...")])
