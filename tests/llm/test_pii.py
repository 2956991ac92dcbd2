"""Test PII detection against Python regexes and disclosure scores against hand-computed values."""

from __future__ import annotations

import math
import random
import re

import pytest

from tallymart.llm.pii import (
    CORE_ENTITIES,
    DisclosurePolicy,
    Entity,
    find_revealing_terms,
    sanitise,
)
from tests.llm.support import (
    NO_BROADCAST_SETTINGS,
    collect_by_id,
    documents,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support.frames import settings


def passes_luhn(digits):
    doubled = [sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def find_reference_spans(text):
    detectors = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value, digits: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value, digits: 12 <= len(digits) <= 19 and passes_luhn(digits),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value, digits: 9 <= len(digits) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]
    return sorted(spans, key=lambda span: span[1])


# All addresses and numbers in this file are synthetic test data.
FRAGMENTS = (
    *(
        "a@b.example",
        "x.y+z@",
        "@c.d.",
        "10.0.0.255",
        "1.2.3.256",
        "0001.02.3.4",
        ".5",
        "_",
        "😀é",
    ),
    *(
        "4111 1111 1111 1111",
        "4111-1111-1111-1112",
        "000000000000",
        "+1 (555) 010-0199",
        "+12 34",
    ),
    *(" ", " ", ", ", "\n", "-", "7", "word"),
)


def test_entity_spans_match_reference_regexes(spark, medium_tables):
    rng = random.Random(0)
    rows = [(n % 250, "".join(rng.choices(FRAGMENTS, k=12))) for n in range(500)]
    rows += [rows[0], (None, rows[1][1]), (None, None), (1, "")]
    rows += read_table_rows(medium_tables, "documents", "doc_id", "text")
    with settings(spark, NO_BROADCAST_SETTINGS):
        results = sanitise(with_conflicting_columns(documents(spark, rows))).collect()
    assert len(results) == len(rows)
    core_kinds = {entity.kind for entity in CORE_ENTITIES}
    for row in results:
        actual = [
            (span.kind, span.start, span.end)
            for span in row.spans
            if span.kind in core_kinds
        ]
        assert actual == find_reference_spans(row.text)
        assert row.key == "extra"
        assert (row.sanitised_text == row.text) == (not row.spans)


def test_masks_entities_and_handles_pathological_regex_inputs(spark):
    cases = {
        "é a@b.example, +1 555 010 0199.": "é [EMAIL], [PHONE].",
        "see 10.0.0.1@b.example!": "see [EMAIL]!",
        "10.0.0.9 4111111111111111 4111-1111-1111-1111": "[IP] [LISTED_CARD] [LISTED_CARD]",
        "a" * 1_000_000 + " @": None,
        "1 " * 300_000: None,
        "a@b" + ".c" * 200_000: "[EMAIL]",
        "é 10.0.0.1, " * 50_000: "é [IP], " * 50_000,
    }
    masked = collect_by_id(
        sanitise(documents(spark, enumerate(cases))), "sanitised_text"
    )
    assert [
        n
        for n, (text, expected) in enumerate(cases.items())
        if masked[n] != (expected or text)
    ] == []


@pytest.fixture(scope="module")
def gossip(spark):
    """A corpus of terms that co-occur with emails: two always, one usually and one only once."""
    texts = [f"the Zebulon of Stonefield quarry {n} zq@mail.example" for n in "abcd"]
    texts += [
        "the quarry",
        "unique solo@mail.example",
        *["copied twin@mail.example"] * 4,
    ]
    texts += [f"the stone of {generate_text(n, 5)}" for n in range(90)]
    return documents(spark, enumerate(texts))


def test_disclosure_scores_reflect_cooccurrence_counts(gossip):
    terms_df = find_revealing_terms(gossip, policy=DisclosurePolicy(threshold=0.9))
    quarry_score = math.log(100 * 4 / (4 * 5)) / math.log(100 / 4)
    expected = {"zebulon": 1, "stonefield": 1, "quarry": quarry_score}
    assert collect_by_id(terms_df, "disclosure", key="term") == pytest.approx(expected)


def test_revealing_terms_are_generalised_when_safe_and_otherwise_redacted(gossip):
    texts = collect_by_id(sanitise(gossip), "sanitised_text")
    assert texts[0] == "the [TERM] of sto* quarry a [EMAIL]"
    assert [texts[n] for n in (4, 5, 6)] == [
        "the quarry",
        "unique [EMAIL]",
        "copied [EMAIL]",
    ]


def test_revealing_term_is_redacted_in_documents_without_the_entity(gossip):
    entities = [Entity("name", r"\bZebulon\b")]
    texts = collect_by_id(
        sanitise(gossip, entities, DisclosurePolicy(threshold=0.9)), "sanitised_text"
    )
    assert texts[0].startswith("the [NAME] of sto* [TERM] a")
    assert texts[4] == "the [TERM]"


def test_handles_entity_in_every_document_and_empty_table(spark):
    rows = [(n, f"ask {'abc'[n]} a@b.example") for n in range(3)]
    assert (
        collect_by_id(sanitise(documents(spark, rows)), "sanitised_text")[0]
        == "ask a [EMAIL]"
    )
    assert sanitise(documents(spark, [])).count() == 0
