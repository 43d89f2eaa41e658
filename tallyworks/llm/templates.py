"""Tokenize text into templates: lowercase words with typed placeholders for numbers, names and units."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from tallyworks.llm.characters import (
    DIGIT,
    UPPER,
    CharacterTable,
    SpanHasher,
    code_points,
    join_texts,
)

WORD, NUMBER, NAME, UNIT = range(4)

# Numbers written out in English.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".split()

# Units of length, mass, volume, time, speed, currency, etc. Matched only after a number, with an optional plural "s".
UNIT_WORDS = """
    mm cm m km millimeter millimetre centimeter centimetre meter metre kilometer kilometre inch inches foot feet ft
    yard mile mg g kg milligram gram kilogram ton tonne ounce oz pound lb ml l milliliter millilitre liter litre cup
    pint quart gallon ms sec second min minute h hr hour day week month year mph kph knot cent dollar euro yen rupee
    usd eur gbp percent degree celsius fahrenheit kelvin acre hectare joule calorie watt kw volt kb mb gb tb
""".split()

# Words that commonly start a sentence or question. They are not treated as names even when capitalized.
SENTENCE_OPENERS = """
    a after all an and are as at before but by calculate can compute determine did do does during each every find
    for from given he her his how i if in is it its let my no now of on our she since so solve some suppose that the
    their then there these they this to was we were what when where which while who why will with you your
""".split()

UNIT_SIGNS = "$€£¥₹%°"
OPERATOR_SIGNS = "+-*/=<>^×÷"

_LETTERS, _DIGITS, _UNIT_SIGN, _OPERATOR = range(1, 5)


class TokenBlock(NamedTuple):
    """A tokenized block: the hash of each lowercased token, its kind, and the token offsets of each text."""

    values: np.ndarray
    kinds: np.ndarray
    offsets: np.ndarray

    def without_names(self) -> TokenBlock:
        """Return a copy with names reclassified as plain words, so capitalization is ignored."""
        return self._replace(kinds=np.where(self.kinds == NAME, WORD, self.kinds))

    def template(self) -> np.ndarray:
        """Return the token hashes with each number, name and unit replaced by the placeholder for its kind."""
        return np.where(self.kinds == WORD, self.values, self.kinds)


class TemplateTokenizer:
    """Splits texts into typed tokens, dropping punctuation and whitespace.

    * A number is a run of digits, optionally separated by periods or commas, or a number word.
    * A unit is a unit word after a number, or a unit symbol adjacent to one.
    * A name is any other capitalized word, unless it is all caps or listed in ``SENTENCE_OPENERS``.
    * An arithmetic operator between two numbers is kept as a word.
    """

    def __init__(self) -> None:
        self._alphabet = CharacterTable()
        self._roles = np.select(
            [self._alphabet.kinds <= UPPER, self._alphabet.kinds == DIGIT],
            [_LETTERS, _DIGITS],
        )
        self._roles = self._roles.astype(np.uint8)
        self._roles[code_points(UNIT_SIGNS)] = _UNIT_SIGN
        self._roles[code_points(OPERATOR_SIGNS)] = _OPERATOR
        self._numbers = self._lexicon(NUMBER_WORDS)
        self._units = self._lexicon([*UNIT_WORDS, *(f"{unit}s" for unit in UNIT_WORDS)])
        self._openers = self._lexicon(SENTENCE_OPENERS)

    def read(self, texts: Sequence[str]) -> TokenBlock:
        codes, offsets = join_texts(texts)
        starts, ends, roles = self._cut(codes)
        casefolded = self._alphabet.folded.take(codes)
        hasher = SpanHasher(casefolded)
        hashes = hasher(starts, ends)

        is_number = (roles == _DIGITS) | _in_lexicon(hashes, self._numbers)
        text_starts = np.searchsorted(starts, offsets)
        follows_number, precedes_number = _adjacent_flags(is_number, text_starts)
        kinds = np.full(len(hashes), WORD, np.uint8)
        capitalized_indices = np.flatnonzero(
            self._alphabet.kinds[codes[starts]] == UPPER
        )
        is_all_caps = (
            self._alphabet.kinds[codes[starts[capitalized_indices] + 1]] == UPPER
        )
        kinds[
            capitalized_indices[
                ~is_all_caps & ~_in_lexicon(hashes[capitalized_indices], self._openers)
            ]
        ] = NAME
        kinds[is_number] = NUMBER
        unit_candidates = np.flatnonzero(follows_number)
        units = unit_candidates[_in_lexicon(hashes[unit_candidates], self._units)]
        kinds[units] = kinds[roles == _UNIT_SIGN] = UNIT
        # Strip a trailing "s" so that singular and plural units get the same hash.
        hashes[units] = hasher(
            starts[units], ends[units] - (casefolded[ends[units] - 1] == ord("s"))
        )

        keep_mask = (roles <= _DIGITS) | (follows_number & precedes_number)
        keep_mask |= (roles == _UNIT_SIGN) & (follows_number | precedes_number)
        return TokenBlock(
            hashes[keep_mask],
            kinds[keep_mask],
            np.searchsorted(starts[keep_mask], offsets),
        )

    def _cut(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end and role of each run of token characters with the same role."""
        roles = self._roles.take(codes)
        between_digits = (
            np.flatnonzero((roles[:-2] == _DIGITS) & (roles[2:] == _DIGITS)) + 1
        )
        roles[between_digits[np.isin(codes[between_digits], code_points(".,"))]] = (
            _DIGITS
        )
        boundaries = np.flatnonzero(np.diff(roles, prepend=np.uint8(0)) != 0)
        is_token = roles[boundaries[:-1]] > 0
        starts = boundaries[:-1][is_token]
        return starts, boundaries[1:][is_token], roles[starts]

    def _lexicon(self, words: Sequence[str]) -> np.ndarray:
        codes, offsets = join_texts(words)
        return np.sort(SpanHasher(codes)(offsets[:-1], offsets[1:] - 1))


def _in_lexicon(hashes: np.ndarray, lexicon: np.ndarray) -> np.ndarray:
    return lexicon.take(np.searchsorted(lexicon, hashes), mode="clip") == hashes


def _adjacent_flags(
    flags: np.ndarray, text_starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the previous and next token's flag for each token, or False at text boundaries."""
    before = np.append(False, flags)
    after = np.append(flags, False)
    before[text_starts] = after[text_starts] = False
    return before[:-1], after[1:]
