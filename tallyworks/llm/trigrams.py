"""Convert a regular expression into a Boolean query over byte trigrams that every matching text satisfies.

The analysis follows Cox, "Regular Expression Matching with a Trigram Index" (2012). ASCII letters are lowercased in
trigrams, so one index serves both case-sensitive and case-insensitive rules.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from re import _constants as syntax
from re import _parser as parser
from typing import NamedTuple

# Limits on exact expansion: the number of strings per subpattern and of characters per character class.
MAX_EXACT_STRINGS = 64
MAX_CLASS_SIZE = 8


class TrigramQuery(NamedTuple):
    """The AND of ``terms`` if ``needs_all`` is set, otherwise their OR. Each term is a trigram or a subquery."""

    needs_all: bool
    terms: frozenset[bytes | TrigramQuery]

    def trigrams(self) -> set[bytes]:
        return set().union(
            *(
                {term} if isinstance(term, bytes) else term.trigrams()
                for term in self.terms
            )
        )


MATCH_ALL = TrigramQuery(True, frozenset())


def build_trigram_query(pattern: re.Pattern[str]) -> TrigramQuery:
    """Build a query satisfied by every text with a match for ``pattern``; ``MATCH_ALL`` if no trigram is required."""
    if not pattern.flags & re.ASCII:
        raise ValueError(
            "The pattern must be compiled with re.ASCII, since the index folds the case of A to Z only"
        )
    return _to_query(_analyze_sequence(parser.parse(pattern.pattern, pattern.flags)))


def _analyze_sequence(nodes: Iterable[tuple]) -> set[bytes] | TrigramQuery:
    """Return the exact strings a sequence of regex nodes matches, or a trigram query if there are too many."""
    exact_strings, required_queries = {b""}, []
    for opcode, argument in nodes:
        match_info = _analyze_node(opcode, argument)
        if isinstance(match_info, TrigramQuery):
            required_queries += [_to_query(exact_strings), match_info]
            exact_strings = {b""}
        elif len(exact_strings) * len(match_info) > MAX_EXACT_STRINGS:
            required_queries.append(_to_query(exact_strings))
            exact_strings = match_info
        else:
            exact_strings = {
                prefix + suffix for prefix in exact_strings for suffix in match_info
            }
    return (
        _all_of([*required_queries, _to_query(exact_strings)])
        if required_queries
        else exact_strings
    )


def _analyze_node(opcode: int, argument) -> set[bytes] | TrigramQuery:
    match opcode:
        case syntax.LITERAL:
            return {chr(argument).encode(errors="surrogatepass").lower()}
        case syntax.IN:
            return _analyze_character_class(argument)
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
            return {b""}
        case syntax.SUBPATTERN if not argument[1] & re.UNICODE:
            return _analyze_sequence(argument[3])
        case syntax.ATOMIC_GROUP:
            return _analyze_sequence(argument)
        case syntax.BRANCH:
            return _merge_alternatives(
                [_analyze_sequence(branch) for branch in argument[1]]
            )
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT:
            min_count, max_count, body = argument
            if max_count <= 3:
                return _merge_alternatives(
                    [
                        _analyze_sequence(list(body) * n)
                        for n in range(min_count, max_count + 1)
                    ]
                )
            return _to_query(_analyze_sequence(list(body) * min(min_count, 3)))
    return MATCH_ALL


def _analyze_character_class(members: list[tuple]) -> set[bytes] | TrigramQuery:
    codes = set()
    for opcode, argument in members:
        if opcode is syntax.LITERAL:
            codes.add(argument)
        elif opcode is syntax.RANGE and argument[1] - argument[0] < MAX_CLASS_SIZE:
            codes.update(range(argument[0], argument[1] + 1))
        else:
            return MATCH_ALL
    return (
        _merge_alternatives([_analyze_node(syntax.LITERAL, code) for code in codes])
        if len(codes) <= MAX_CLASS_SIZE
        else MATCH_ALL
    )


def _merge_alternatives(
    alternatives: list[set[bytes] | TrigramQuery],
) -> set[bytes] | TrigramQuery:
    if all(isinstance(alternative, set) for alternative in alternatives):
        return set().union(*alternatives)
    return _any_of([_to_query(alternative) for alternative in alternatives])


def _to_query(match_info: set[bytes] | TrigramQuery) -> TrigramQuery:
    if isinstance(match_info, TrigramQuery):
        return match_info
    return _any_of(
        [
            TrigramQuery(True, frozenset(text[i : i + 3] for i in range(len(text) - 2)))
            for text in match_info
        ]
    )


def _all_of(queries: list[TrigramQuery]) -> TrigramQuery:
    return TrigramQuery(True, frozenset(queries) - {MATCH_ALL})


def _any_of(queries: list[TrigramQuery]) -> TrigramQuery:
    return (
        MATCH_ALL if MATCH_ALL in queries else TrigramQuery(False, frozenset(queries))
    )
