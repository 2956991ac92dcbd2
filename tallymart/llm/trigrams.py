"""Derive the trigrams that every match of a regular expression must contain (Cox, 2012).

A trigram is three UTF-8 bytes, with A to Z lowercased, packed into one integer.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from re import _constants as nodes
from re import _parser as syntax
from typing import NamedTuple

# A subexpression that can match more strings than this is treated as matching anything.
_MAX_STRINGS = 16

_REPEATS = (nodes.MAX_REPEAT, nodes.MIN_REPEAT, nodes.POSSESSIVE_REPEAT)
_ZERO_WIDTH = (nodes.AT, nodes.ASSERT, nodes.ASSERT_NOT)


class Query(NamedTuple):
    """A Boolean query requiring ``all`` or ``any`` of its ``terms`` (trigrams or subqueries)."""

    mode: str
    terms: frozenset[int | Query]

    def trigrams(self) -> set[int]:
        """Return all trigrams referenced by the query and its subqueries."""
        return set().union(
            *(t.trigrams() if isinstance(t, Query) else {t} for t in self.terms)
        )


MATCH_ALL = Query("all", frozenset())


def _combine(mode: str, terms: Iterable[Query]) -> Query:
    terms = set(terms)
    if mode == "any" and MATCH_ALL in terms:
        return MATCH_ALL
    terms.discard(MATCH_ALL)
    return terms.pop() if len(terms) == 1 else Query(mode, frozenset(terms))


# Analysis result for a subexpression: the set of all strings it can match, or else a query.
_MatchInfo = set[bytes] | Query


def _to_query(facts: _MatchInfo) -> Query:
    if isinstance(facts, Query):
        return facts
    trigrams = (
        (int.from_bytes(s[i : i + 3]) for i in range(len(s) - 2)) for s in facts
    )
    return _combine("any", (Query("all", frozenset(grams)) for grams in trigrams))


def _analyse_char_class(members: list) -> _MatchInfo:
    code_points: list[int] = []
    for opcode, value in members:
        if opcode is nodes.LITERAL:
            code_points.append(value)
        elif opcode is nodes.RANGE and value[1] - value[0] < _MAX_STRINGS:
            code_points.extend(range(value[0], value[1] + 1))
        else:
            return MATCH_ALL
    strings = {
        chr(code_point).encode(errors="replace").lower() for code_point in code_points
    }
    return strings if len(strings) <= _MAX_STRINGS else MATCH_ALL


def _concat_match_info(parts: Iterable[_MatchInfo]) -> _MatchInfo:
    """Concatenate adjacent string sets where possible and combine the results with AND."""
    strings, required = {b""}, []
    for part in parts:
        if isinstance(part, Query):
            required += [_to_query(strings), part]
            strings = {b""}
        elif len(strings) * len(part) > _MAX_STRINGS:
            required.append(_to_query(strings))
            strings = part
        else:
            strings = {prefix + suffix for prefix in strings for suffix in part}
    return _combine("all", [*required, _to_query(strings)]) if required else strings


def _analyse_pattern(pattern: Iterable[tuple]) -> _MatchInfo:
    return _concat_match_info(_analyse_node(opcode, value) for opcode, value in pattern)


def _analyse_node(opcode: object, value) -> _MatchInfo:
    if opcode is nodes.LITERAL:
        return _analyse_char_class([(opcode, value)])
    if opcode is nodes.IN:
        return _analyse_char_class(value)
    if opcode in _ZERO_WIDTH:
        return {b""}
    if opcode is nodes.ATOMIC_GROUP:
        return _analyse_pattern(value)
    if opcode is nodes.SUBPATTERN:
        _, flags, _, inner = value
        return MATCH_ALL if flags & re.UNICODE else _analyse_pattern(inner)
    if opcode is nodes.BRANCH:
        branches = [_analyse_pattern(branch) for branch in value[1]]
        all_exact = all(isinstance(branch, set) for branch in branches)
        return (
            set().union(*branches)
            if all_exact
            else _combine("any", map(_to_query, branches))
        )
    if opcode in _REPEATS:
        min_count = value[0]
        max_count = value[1]
        inner = _analyse_pattern(value[2])
        if (min_count, max_count) == (0, 1) and isinstance(inner, set):
            return inner | {b""}
        # Three repetitions cover every trigram that further repetitions could produce.
        repeats = [inner] * min(min_count, 3)
        return _concat_match_info(
            repeats if len(repeats) == max_count else [*repeats, MATCH_ALL]
        )
    return MATCH_ALL


def trigram_query(pattern: str) -> Query:
    """Build a query that every matching text satisfies, or ``MATCH_ALL`` if no trigram is required.

    The pattern is parsed by Python's ``re`` module with the ``ASCII`` flag.
    """
    return _to_query(_analyse_pattern(syntax.parse(pattern, re.ASCII)))
