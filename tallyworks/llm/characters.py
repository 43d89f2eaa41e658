"""Character classification, run detection and span hashing on arrays of Unicode code points."""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np

from tallyworks.llm.blocks import lengths_to_offsets

LOWER, UPPER, DIGIT, PUNCTUATION, SYMBOL, SPACE, LINE_BREAK = range(7)

# Punctuation common in prose. All other punctuation is classified as SYMBOL.
PROSE_PUNCTUATION = ".,;:!?'\"()-¡¿«»–—‘’“”…、。"

_HASH_BASE = 0x9E3779B97F4A7C15


class CharacterTable:
    """Lookup tables for each code point's character class and lowercase form. Uncased letters are ``LOWER``."""

    def __init__(self) -> None:
        self.folded = np.arange(sys.maxunicode + 1, dtype=np.uint32)
        all_chars = self.folded.view("U1")
        self.kinds = np.full(len(all_chars), SYMBOL, np.uint8)
        self.kinds[np.strings.isalpha(all_chars)] = LOWER
        self.kinds[np.strings.isupper(all_chars)] = UPPER
        self.kinds[np.strings.isdecimal(all_chars)] = DIGIT
        self.kinds[np.strings.isspace(all_chars)] = SPACE
        self.kinds[code_points(PROSE_PUNCTUATION)] = PUNCTUATION
        self.kinds[ord("\n")] = LINE_BREAK
        uppercase_codes = np.flatnonzero(self.kinds == UPPER)
        self.folded[uppercase_codes] = [
            ord(chr(code).lower()[0]) for code in uppercase_codes
        ]


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def join_texts(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return concatenated code points and per-text offsets. A newline ends each text, so runs never span texts."""
    return code_points("\n".join([*texts, ""])), lengths_to_offsets(
        [len(text) + 1 for text in texts]
    )


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values in ``mask``."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


class SpanHasher:
    """Computes a 64-bit rolling hash of any span of a sequence in constant time. Equal content hashes identically."""

    def __init__(self, values: np.ndarray) -> None:
        powers = np.cumprod(np.full(len(values), _HASH_BASE, np.uint64))
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers, out=self._sums[1:])
        self._unshift = np.cumprod(
            np.full(len(values), pow(_HASH_BASE, -1, 2**64), np.uint64)
        )

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        hashes = (self._sums[ends] - self._sums[starts]) * self._unshift[starts]
        for _ in range(2):
            hashes *= np.uint64(_HASH_BASE)
            hashes ^= hashes >> np.uint64(32)
        return hashes
