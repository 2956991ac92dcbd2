"""Tests for indexed URL rule matching against a brute-force reference."""

from __future__ import annotations

import random
import re

from tallymart.llm.queries import SITE_RULES
from tallymart.llm.url_filter import (
    block_rules,
    candidate_rules,
    index_rules,
    apply_url_rules,
    site_rules,
)
from tests.llm.support import (
    NO_BROADCAST_SETTINGS,
    collect_by_id,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows
from tests.support.frames import make_df, settings


def pages(spark, urls):
    return with_conflicting_columns(
        make_df(spark, [(url,) for url in urls], url="string")
    )


def test_applies_longest_site_rule_and_falls_back_to_patterns(spark):
    long_path = "/en/" + "a/" * 200_000
    # All URLs are synthetic.
    expected = [
        (
            "http://A.Example.COM/en/1?x#y",
            "a.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        (
            "x://www.example.com/en/",
            "www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://myexample.com/en/", "myexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://casino.com/", "casino.com", "/", "com/", "allow"),
        ("http://casino-x.org/", "casino-x.org", "/", "^casino^", "block"),
        ("http://a.com?b.net/es/", "a.com", "", None, "allow"),
        ("http://a.org/b://c.net/es/", "a.org", "/b://c.net/es/", None, "allow"),
        ("http://É\n.net/fr/", "É\n.net", "/fr/", "net/fr/", "block"),
        (
            f"http://example.com{long_path}",
            "example.com",
            long_path,
            "example.com/en/",
            "block",
        ),
        *[("net/es/", "", "", None, "allow")] * 2,
        (None, "", "", None, "allow"),
    ]
    rules_df = site_rules(spark, SITE_RULES).unionByName(block_rules(spark))
    result_df = apply_url_rules(pages(spark, [row[0] for row in expected]), rules_df)
    assert_same_rows(
        result_df.select("url", "host", "path", "rule", "verdict"), expected
    )
    assert set(collect_by_id(result_df, "target", key="url").values()) == {"extra"}


def matches(pattern, target):
    start, body, end = re.fullmatch(r"(\|*)([^|]*)(\|?)", pattern).groups()
    body = "".join(
        {"*": ".*", "^": r"([^a-z0-9]|^|$)"}.get(c, re.escape(c)) for c in body
    )
    anchor = {"||": r"^([^/?]*\.)?", "|": "^", "": ""}[start]
    return re.search(anchor + body + "$" * len(end), target)


def test_verdicts_match_brute_force(spark):
    rng = random.Random(0)
    parts = ["ad", "s", "shop", "7", ".", "/", "-", "?"]
    targets = {"".join(rng.choices(parts, k=7)) for _ in range(400)}
    bodies = ("".join(rng.choices([*parts, "*", "^"], k=4)) for _ in range(120))
    patterns = {
        rng.choice(["", "|", "||"]) + body + rng.choice(["", "|"]) for body in bodies
    }
    verdicts = ["allow", "block"]
    rules = [(p, p, rng.choice(verdicts), rng.randrange(3)) for p in sorted(patterns)]
    schema = {
        "rule": "string",
        "pattern": "string",
        "verdict": "string",
        "priority": "int",
    }
    rules_df = make_df(
        spark, [*rules, rules[0], ("broken", None, "block", 9)], **schema
    )
    expected = []
    for target in targets:
        matching_rules = [
            (priority, verdict, name)
            for name, p, verdict, priority in rules
            if matches(p, target)
        ]
        expected.append(
            (f"http://{target}", *max(matching_rules, default=(0, "unknown", None))[1:])
        )
    with settings(spark, NO_BROADCAST_SETTINGS):
        result_df = apply_url_rules(
            pages(spark, [row[0] for row in expected]), rules_df, default="unknown"
        )
        assert_same_rows(result_df.select("url", "verdict", "rule"), expected)


def test_indexes_rules_by_rarest_token_to_limit_candidates(spark):
    targets_df = make_df(
        spark, [(f"site{n}.example.com/en/{n}",) for n in range(300)], target="string"
    )
    rules_df = site_rules(
        spark, [("block", f"site{n}.example.com/en/") for n in range(0, 300, 3)]
    )
    tokens = collect_by_id(index_rules(rules_df, targets_df), "token", key="rule")
    assert tokens["site3.example.com/en/"] == "site3"
    assert candidate_rules(rules_df, targets_df).count() == 100


def test_empty_tables(spark):
    assert apply_url_rules(pages(spark, []), block_rules(spark)).count() == 0
    assert (
        apply_url_rules(pages(spark, ["http://a/"]), site_rules(spark, []))
        .first()
        .verdict
        == "allow"
    )
