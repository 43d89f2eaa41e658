"""A size-bounded Bloom filter that lets tasks test hashes for membership in a table of any size."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_WORDS = 1 << 22
WORDS_PER_HASH = 4

# Three 6-bit fields of the hash each select a bit within a word; the remaining bits select the word.
_BIT_FIELDS, _WORD_FIELD = (0, 6, 12), 18


@dataclass(frozen=True)
class HashFilter:
    """A Bloom filter with no false negatives. Capped at 32 MiB, after which only the false positive rate grows."""

    words: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, column: str) -> HashFilter:
        """Build a filter from the uniformly distributed 64-bit hashes in ``column`` of a materialized DataFrame."""
        n_words = min(1 << (WORDS_PER_HASH * df.count()).bit_length(), MAX_WORDS)
        one = F.lit(1).cast("long")
        masks = [
            F.call_function(
                "shiftleft", one, F.shiftright(column, shift).bitwiseAND(63)
            )
            for shift in _BIT_FIELDS
        ]
        word_index = (
            F.shiftright(column, _WORD_FIELD).bitwiseAND(n_words - 1).alias("word")
        )
        nonzero_words = (
            df.groupBy(word_index)
            .agg(F.bit_or(reduce(lambda a, b: a.bitwiseOR(b), masks)).alias("bits"))
            .toArrow()
        )
        words = np.zeros(n_words, np.int64)
        words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
        return cls(words)

    def may_contain(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the signed ``hashes`` that may be in the filter."""
        words = self.words[(hashes >> _WORD_FIELD) & (len(self.words) - 1)]
        candidates = np.flatnonzero(words)
        for shift in _BIT_FIELDS:
            candidates = candidates[
                (words[candidates] >> ((hashes[candidates] >> shift) & 63)) & 1 == 1
            ]
        return candidates
