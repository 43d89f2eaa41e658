"""Vectorized text processing within a task: size-bounded blocks, byte buffers and word splitting."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyworks.functions.text import WHITE_SPACE

# Small blocks keep per-character work in the CPU cache; large blocks amortize the work done per distinct word.
SMALL_BLOCK_BYTES = 1 << 18
LARGE_BLOCK_BYTES = 1 << 25

_SPLIT_BYTES = 1 << 20
_MULTIBYTE_SPACE_SUFFIXES = [
    int.from_bytes(space.encode()[-2:]) for space in WHITE_SPACE if not space.isascii()
]


def block_slices(texts: pa.Array, block_bytes: int = SMALL_BLOCK_BYTES) -> list[slice]:
    """Return row slices that group texts into blocks, each exceeding ``block_bytes`` by at most its last text."""
    block_ids = (
        lengths_to_offsets(pc.binary_length(texts).to_numpy() + 1)[:-1] // block_bytes
    )
    return [
        slice(*bounds)
        for bounds in pairwise(
            [*np.flatnonzero(np.diff(block_ids, prepend=-1)), len(texts)]
        )
    ]


def iter_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = SMALL_BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into blocks based on the byte size of their ``text`` column."""
    for batch in batches:
        for row_slice in block_slices(batch["text"], block_bytes):
            yield batch[row_slice]
        # Python workers are reused and would otherwise retain their peak memory allocation.
        pa.default_memory_pool().release_unused()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of ``values``. Empty segments sum to 0."""
    is_nonempty = np.diff(offsets) > 0
    sums = np.zeros(len(is_nonempty), np.result_type(values, np.int64))
    sums[is_nonempty] = np.add.reduceat(
        values, offsets[:-1][is_nonempty], dtype=sums.dtype
    )
    return sums


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts as a contiguous byte buffer and their offsets into it."""
    binary_array = texts.cast(pa.large_binary())
    _, offsets, data = binary_array.buffers()
    offsets = np.frombuffer(
        offsets, np.int64, len(binary_array) + 1, 8 * binary_array.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from ``data`` split at ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


class EncodedWords(NamedTuple):
    """A block's dictionary-encoded words: ``distinct[codes[i]]`` is word i, and ``offsets`` mark text boundaries."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, split: Callable[[pa.Array], pa.ListArray]
    ) -> EncodedWords:
        """Split and encode texts in chunks, so only encoded words stay in memory. Null lists are treated as empty."""
        chunks, word_counts = [], []
        for row_slice in block_slices(texts, _SPLIT_BYTES):
            word_lists = split(texts[row_slice])
            chunks.append(word_lists.flatten().dictionary_encode())
            word_counts.append(word_lists.value_lengths().fill_null(0).to_numpy())
        encoded = pa.chunked_array(chunks).unify_dictionaries().chunks
        codes = np.concatenate([chunk.indices.to_numpy() for chunk in encoded])
        return cls(
            encoded[0].dictionary.cast(pa.string()),
            codes,
            lengths_to_offsets(np.concatenate(word_counts)),
        )


def lower_words(texts: pa.Array) -> EncodedWords:
    """Lowercase ASCII letters and split the texts on ASCII whitespace."""

    def split(chunk: pa.Array) -> pa.ListArray:
        trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(chunk))
        return pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )

    return EncodedWords.of(texts, split)


def spaced_words(texts: pa.Array) -> EncodedWords:
    """Split texts into words that retain their leading whitespace, so concatenating them restores the text."""
    return cut_words(texts, space_starts)


def cut_words(
    texts: pa.Array, find_cuts: Callable[[np.ndarray], np.ndarray]
) -> EncodedWords:
    """Split texts at the byte offsets returned by ``find_cuts``."""

    def split(chunk: pa.Array) -> pa.ListArray:
        data, offsets = to_byte_buffer(chunk)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[find_cuts(data)] = is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return pa.ListArray.from_arrays(
            np.searchsorted(boundaries, offsets), to_binary_array(data, boundaries)
        )

    return EncodedWords.of(texts, split)


def space_starts(data: np.ndarray) -> np.ndarray:
    """Return the offsets of ASCII whitespace not preceded by whitespace or a control character."""
    spaces = np.flatnonzero(
        (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
    )
    prev = data.take(spaces - 1, mode="clip")
    second_prev = data.take(spaces - 2, mode="clip")
    return spaces[
        (prev > ord(" "))
        & ~np.isin(second_prev.astype(np.uint16) << 8 | prev, _MULTIBYTE_SPACE_SUFFIXES)
    ]


def word_ends(data: np.ndarray) -> np.ndarray:
    """Return :func:`space_starts` plus the offsets of periods and commas that follow an ASCII letter."""
    punctuation_offsets = np.flatnonzero((data == ord(".")) | (data == ord(",")))
    follows_letter = np.strings.isalpha(
        data.take(punctuation_offsets - 1, mode="clip").view("S1")
    )
    return np.concatenate([space_starts(data), punctuation_offsets[follows_letter]])
