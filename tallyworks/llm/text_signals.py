"""Quality signals for how closely text resembles prose. They use no word lists, so suit any space-delimited script."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from tallyworks.llm.blocks import segment_sums
from tallyworks.llm.characters import (
    DIGIT,
    LINE_BREAK,
    PUNCTUATION,
    SPACE,
    SYMBOL,
    UPPER,
    CharacterTable,
    SpanHasher,
    join_texts,
    find_true_runs,
)

SHORT_WORD, LONG_WORD = 3, 16

_COUNTED_KINDS = {
    "capital": UPPER,
    "digit": DIGIT,
    "punctuation": PUNCTUATION,
    "symbol": SYMBOL,
    "space": SPACE,
}


def compute_text_signals(
    texts: Sequence[str], char_table: CharacterTable
) -> dict[str, np.ndarray]:
    """Return the signals by name, each with one value per text. Ratios with a zero denominator are 0."""
    codes, offsets = join_texts(texts)
    kinds = char_table.kinds.take(codes)
    hasher = SpanHasher(char_table.folded.take(codes))
    signals = {"characters": np.diff(offsets) - 1}
    for name, kind in _COUNTED_KINDS.items():
        counts = np.diff(np.searchsorted(np.flatnonzero(kinds == kind), offsets))
        signals[f"{name}_share"] = counts / np.maximum(signals["characters"], 1)

    starts, ends = find_true_runs(kinds <= DIGIT)
    words = _TextSpans(np.searchsorted(starts, offsets))
    lengths = ends - starts
    hashes = hasher(starts, ends)
    prev_hashes = words.previous(hashes)
    duplicate_ratio, top_word_ratio = words.repetition(hashes)
    signals |= {
        "word_length": words.mean(lengths),
        "word_length_variance": words.mean(lengths**2) - words.mean(lengths) ** 2,
        "short_word_share": words.mean(lengths <= SHORT_WORD),
        "long_word_share": words.mean(lengths >= LONG_WORD),
        "capitalised_word_share": words.mean(kinds[starts] == UPPER),
        "punctuated_word_share": words.mean(kinds[ends] == PUNCTUATION),
        "repeated_word_share": duplicate_ratio,
        "commonest_word_share": top_word_ratio,
        "stutter_share": words.mean(hashes == prev_hashes),
        "repeated_triple_share": words.repetition(
            hashes + 3 * prev_hashes + 5 * words.previous(prev_hashes)
        )[0],
    }

    starts, ends = find_true_runs(kinds != LINE_BREAK)
    lines = _TextSpans(np.searchsorted(starts, offsets))
    return signals | {
        "line_length": lines.mean(ends - starts),
        "punctuated_line_share": lines.mean(kinds[ends - 1] == PUNCTUATION),
        "repeated_line_share": lines.repetition(hasher(starts, ends))[0],
    }


class _TextSpans:
    """Word or line spans, grouped into texts by ``offsets``."""

    def __init__(self, offsets: np.ndarray) -> None:
        self._offsets = offsets
        self._counts = np.diff(offsets)

    def mean(self, values: np.ndarray) -> np.ndarray:
        return segment_sums(values, self._offsets) / np.maximum(self._counts, 1)

    def previous(self, hashes: np.ndarray) -> np.ndarray:
        """Return the previous span's hash for each span, or 0 at the start of a text."""
        shifted = np.append(np.uint64(0), hashes)
        shifted[self._offsets] = 0
        return shifted[:-1]

    def repetition(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's fraction of duplicate spans and the relative frequency of its most common span."""
        text_ids = np.repeat(
            np.arange(len(self._counts), dtype=np.uint64), self._counts
        )
        keys = np.sort(text_ids << np.uint64(40) | hashes >> np.uint64(24))
        is_first = np.ones(len(keys), bool)
        is_first[1:] = keys[1:] != keys[:-1]
        run_starts = np.flatnonzero(is_first)
        max_counts = np.zeros(len(self._counts), np.int64)
        np.maximum.at(
            max_counts, text_ids[run_starts], np.diff(run_starts, append=len(keys))
        )
        return self.mean(~is_first), max_counts / np.maximum(self._counts, 1)
