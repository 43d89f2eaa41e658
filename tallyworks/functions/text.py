"""Unicode-aware text expressions."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode White_Space property, in code point order.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace. Spark's ``trim`` only removes ASCII spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def normalize_text(text: Column) -> Column:
    """Strip and lowercase ``text`` for comparing user input."""
    return F.lower(strip(text))


def tokens(text: Column) -> Column:
    """Split ``text`` on whitespace, preserving order and dropping empty tokens."""
    return F.array_remove(F.split(text, r"\p{IsWhite_Space}+"), "")


def contains_any(text: Column, keywords: Sequence[str]) -> Column:
    """Check whether ``text`` contains any of ``keywords`` as a literal, case-insensitive substring."""
    lowercase_text = F.lower(text)
    return reduce(
        operator.or_,
        (lowercase_text.contains(keyword.lower()) for keyword in keywords),
        F.lit(False),
    )


def parse_flag(value: Column) -> Column:
    """Parse ``true`` (case-insensitive) or a non-zero integer as true, else false. Ignores surrounding spaces."""
    return F.coalesce(
        value.cast("string").rlike(r"(?i)\A *(true|[+-]?0*[1-9][0-9]*) *\z"),
        F.lit(False),
    )


def canonical_phrase(
    words: Column, vocabulary: Sequence[str], prefix: str = ""
) -> Column:
    """Return ``prefix`` followed by the distinct vocabulary words in the ``words`` array, in vocabulary order."""
    matched_words = [F.when(F.array_contains(words, word), word) for word in vocabulary]
    return F.concat(F.lit(prefix), F.concat_ws(" ", *matched_words))


def seeded_digest(value: Column, seed: int) -> Column:
    """Return a deterministic pseudorandom sort key that is independent of the file layout."""
    return F.md5(F.concat(F.lit(f"{seed}:"), value.cast("string")))
