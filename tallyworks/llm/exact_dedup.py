"""Exact deduplication using content-defined chunking.

A rolling hash picks the chunk boundaries, so identical passages produce identical chunks regardless of position.
Each document is represented by its recipe (the list of its chunk ids), which is shuffled instead of the text.
Chunks whose digest occurs more than once are also shuffled and compared byte by byte to detect hash collisions.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.blocks import iter_blocks, to_binary_array, to_byte_buffer
from tallyworks.llm.documents import (
    KEY_TYPE,
    document_key,
    filter_and_deduplicate,
    text_or_empty,
)
from tallyworks.llm.hash_filter import HashFilter
from tallyworks.llm.joins import salted_join
from tallyworks.sources.workspace import materialize

ROLLING_BYTES = 32

_RECIPE_SCHEMA = (
    f"key {KEY_TYPE}, text_sha256 binary, digests array<bigint>, recipe array<binary>"
)
_HASH_SEED = 42


@dataclass(frozen=True)
class ChunkingSettings:
    """Settings for splitting texts into chunks and hashing them.

    Attributes:
        min_bytes, max_bytes: Chunk size bounds. The last chunk of a text may be smaller.
        cut_bits: Within the size bounds, one position in ``2 ** cut_bits`` is a chunk boundary on average.
        digest_bits: Width of a chunk digest. Narrower digests collide more often but never change the result.
    """

    min_bytes: int = 256
    max_bytes: int = 8192
    cut_bits: int = 10
    digest_bits: int = 64

    def __post_init__(self) -> None:
        if not ROLLING_BYTES <= self.min_bytes <= self.max_bytes:
            raise ValueError(
                f"Chunk sizes must satisfy {ROLLING_BYTES} <= min_bytes <= max_bytes"
            )

    def cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Find the chunk boundaries of the texts in ``data`` using a gear hash. No chunk spans two texts."""
        gear_table = np.array(
            [xxhash.xxh32_intdigest(bytes([value])) for value in range(256)], np.uint32
        )
        hashes, span = gear_table.take(data), 1
        while span < ROLLING_BYTES:
            hashes[span:] += hashes[:-span] << span
            span *= 2
        candidates = [
            *(np.flatnonzero(hashes < 1 << (32 - self.cut_bits)) + 1).tolist(),
            len(data) + self.max_bytes,
        ]
        boundaries = [0]
        for end in offsets[1:].tolist():
            while (start := boundaries[-1]) < end:
                boundaries.append(
                    min(
                        candidates[bisect_left(candidates, start + self.min_bytes)],
                        start + self.max_bytes,
                        end,
                    )
                )
        return np.array(boundaries)


def exact_duplicate_groups(
    docs: DataFrame, chunking: ChunkingSettings = ChunkingSettings()
) -> DataFrame:
    """Group texts that are identical after ASCII lowercasing, marking the largest id in each group as kept.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``recipe`` and ``text_sha256`` (the binary digest of the
    normalised text) for each row. Null and empty texts form one group. Duplicate rows count towards ``group_size``
    and share the same ``kept`` value. A row with a null id is kept only if its group has no non-null id.
    """
    return _group_duplicates(docs, chunking).select(
        "key.doc_id", "keep_id", "group_size", "kept", "recipe", "text_sha256"
    )


def drop_exact_duplicates(
    docs: DataFrame, chunking: ChunkingSettings = ChunkingSettings()
) -> DataFrame:
    """Return the rows kept by :func:`exact_duplicate_groups`, unchanged. Duplicate rows are returned once."""
    return filter_and_deduplicate(
        docs, _group_duplicates(docs, chunking), F.col("kept")
    )


def build_chunk_store(
    docs: DataFrame, chunking: ChunkingSettings = ChunkingSettings()
) -> DataFrame:
    """Return each distinct ``chunk`` with its ``chunk_id``, for reconstructing normalised texts from their recipes."""
    collisions = _find_hash_collisions(
        docs, materialize(_build_recipes(docs, chunking)), chunking
    )

    def build_chunk_columns(chunks: _ChunkedBlock) -> dict:
        return {"chunk_id": chunks.identifiers(collisions), "chunk": chunks.contents}

    return _map_chunks(
        docs, chunking, build_chunk_columns, "chunk_id binary, chunk binary"
    ).distinct()


def _group_duplicates(docs: DataFrame, chunking: ChunkingSettings) -> DataFrame:
    recipes = materialize(_build_recipes(docs, chunking))
    if collisions := _find_hash_collisions(docs, recipes, chunking):
        recipes = materialize(_build_recipes(docs, chunking, collisions))
    groups = recipes.groupBy("recipe").agg(
        F.max("key.doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    grouped = salted_join(
        recipes.drop("digests"),
        materialize(groups),
        "recipe",
        "group_size",
        deal_by="key",
    )
    return grouped.withColumn("kept", F.col("key.doc_id").eqNullSafe(F.col("keep_id")))


def _build_recipes(
    docs: DataFrame, chunking: ChunkingSettings, collisions: HashFilter | None = None
) -> DataFrame:
    """Compute each document's ``recipe`` and chunk ``digests``. Recipes are exact if all ``collisions`` are given."""

    def build_recipe_columns(chunks: _ChunkedBlock) -> dict:
        return {
            "key": chunks.keys,
            "text_sha256": [
                hashlib.sha256(text).digest()
                for text in chunks.texts.cast(pa.binary()).to_pylist()
            ],
            "digests": pa.ListArray.from_arrays(chunks.offsets, chunks.digests),
            "recipe": pa.ListArray.from_arrays(
                chunks.offsets, chunks.identifiers(collisions)
            ),
        }

    return _map_chunks(docs, chunking, build_recipe_columns, _RECIPE_SCHEMA)


def _find_hash_collisions(
    docs: DataFrame, recipes: DataFrame, chunking: ChunkingSettings
) -> HashFilter | None:
    """Return a filter of the digests shared by different chunks, or None. Only duplicate digests need checking."""
    duplicate_filter = HashFilter.of(
        _find_duplicate_digests(recipes.select(F.explode("digests").alias("digest"))),
        "digest",
    )

    def select_candidates(chunks: _ChunkedBlock) -> dict:
        candidates = duplicate_filter.may_contain(chunks.digests)
        return {
            "digest": chunks.digests[candidates],
            "chunk": chunks.contents.take(candidates),
        }

    collisions = _find_duplicate_digests(
        _map_chunks(
            docs, chunking, select_candidates, "digest bigint, chunk binary"
        ).distinct()
    )
    return None if collisions.isEmpty() else HashFilter.of(collisions, "digest")


def _find_duplicate_digests(digests: DataFrame) -> DataFrame:
    return materialize(digests.groupBy("digest").count().filter(F.col("count") > 1))


def _map_chunks(
    docs: DataFrame,
    chunking: ChunkingSettings,
    func: Callable[[_ChunkedBlock], dict],
    schema: str,
) -> DataFrame:
    """Chunk the texts map-side and apply ``func`` to each block. Only its output columns leave the task."""

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches):
            yield pa.record_batch(func(_ChunkedBlock(block, chunking)))

    return docs.select(document_key(), text_or_empty()).mapInArrow(
        chunk_batches, schema
    )


class _ChunkedBlock:
    """A block of normalised, chunked ``texts``. ``offsets`` delimit each text in ``contents`` and ``digests``."""

    def __init__(self, block: pa.RecordBatch, chunking: ChunkingSettings) -> None:
        self.keys = block["key"]
        self.texts = pc.ascii_lower(block["text"])
        data, offsets = to_byte_buffer(self.texts)
        boundaries = chunking.cuts(data, offsets)
        self.contents = to_binary_array(data, boundaries).cast(pa.binary())
        self.offsets = np.searchsorted(boundaries, offsets)
        hashes = np.array(
            [
                xxhash.xxh64_intdigest(chunk, _HASH_SEED)
                for chunk in self.contents.to_pylist()
            ],
            np.uint64,
        )
        self.digests = hashes.view(np.int64) >> (64 - chunking.digest_bits)

    def identifiers(self, collisions: HashFilter | None) -> pa.Array:
        """Return each chunk's id: its digest, followed by its bytes if the digest matches the ``collisions`` filter."""
        chunk_ids = [
            digest.to_bytes(8, signed=True) for digest in self.digests.tolist()
        ]
        for index in collisions.may_contain(self.digests) if collisions else ():
            chunk_ids[index] += self.contents[index].as_py()
        return pa.array(chunk_ids, pa.binary())
