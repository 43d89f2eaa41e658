"""Near-duplicate detection using SimHash and deletion-variant signatures.

If two fingerprints within Hamming distance k are split into k // 2 + 1 segments, at least one segment differs by at
most one bit. Each segment value is therefore indexed under its single-bit wildcard variants. A self-join on the
variant generates candidates, whose full fingerprints are then verified. There are no false negatives.

Fingerprints are deduplicated first. Those that share a segment value are bucketed into tiles of bounded size.
Verifying a pair of tiles emits only enough edges to preserve connectivity, so a large cluster of near-duplicates is
never expanded into all of its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.components import (
    EDGE_SCHEMA,
    EDGES_PER_TASK,
    to_star_edges,
    connected_components,
)
from tallyworks.llm.documents import (
    KEY_TYPE,
    document_key,
    filter_and_deduplicate,
    text_or_empty,
)
from tallyworks.llm.joins import salted_join
from tallyworks.operators.joins import broadcast_if_small
from tallyworks.sources.workspace import materialize

BITS = 64
SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
TILE_SIZE = 1024

_SHINGLES_PER_STEP = 50_000


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the text's SimHash as a signed integer: the bits set in more than half of its shingles' XXH64 hashes.

    The text is ASCII-lowercased and split on ASCII whitespace. Every occurrence of a shingle is counted.
    A text with fewer than ``shingle_words`` words is a single shingle, and a text with no words returns 0.
    """
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxhash.xxh64_digest,
        map(b" ".join, zip(*shifted, strict=False)),
        repeat(HASH_SEED),
    )
    votes = np.zeros(BITS, np.int64)
    while digests := b"".join(islice(hashes, _SHINGLES_PER_STEP)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, BITS)
        votes += 2 * bits.sum(axis=0, dtype=np.int32) - len(bits)
    return int.from_bytes(np.packbits(votes > 0).tobytes(), signed=True)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest id in its connected component).

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. Null, empty and blank texts have
    fingerprint 0 and are matched like any other. Duplicate rows are preserved, and a component with only null ids
    has a null ``component_id``.
    """
    grouped = _group_near_duplicates(docs, shingle_words, max_distance)
    return grouped.select(
        "key.doc_id", "fingerprint", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep only the row with the smallest id in each group from :func:`near_duplicate_groups`, unchanged.

    If that row is duplicated, one copy is kept. Null, empty and blank texts share a group and are deduplicated together.
    """
    return filter_and_deduplicate(
        docs,
        _group_near_duplicates(docs, shingle_words, max_distance),
        F.col("key") == F.col("first"),
    )


def build_fingerprint_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Build edges (``a``, ``b``) between distinct ``fingerprint`` values.

    The edges form the same connected components as the full set of pairs within ``max_distance``.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(f"The distance must be from 0 to {BITS - 1} bits")
    segments = np.array_split(np.left_shift(1, np.arange(BITS)), max_distance // 2 + 1)
    tiles = materialize(_build_tiles(fingerprints, segments, tile_size))
    pairs = _find_candidate_tile_pairs(tiles, segments, max_distance)
    for side in ("left", "right"):
        members = tiles.select(
            "segment", F.col("tile").alias(f"{side}_tile"), F.col("members").alias(side)
        )
        pairs = pairs.join(members.hint("merge"), ["segment", f"{side}_tile"])

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for edges in _batch_edges(_find_close_pairs(batches, max_distance)):
            star_edges = to_star_edges(edges)
            yield pa.record_batch(
                list(star_edges[:, star_edges[0] != star_edges[1]]), ["a", "b"]
            )

    return pairs.select("left", "right").mapInArrow(verify_batches, EDGE_SCHEMA)


def _group_near_duplicates(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint``, and the smallest document key in its group (``first``)."""

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [
                fingerprint(text.as_py(), shingle_words) for text in batch["text"]
            ]
            yield pa.record_batch(
                {"key": batch["key"], "fingerprint": pa.array(values, pa.int64())}
            )

    texts = docs.select(document_key(), text_or_empty().cast("binary").alias("text"))
    hashed = materialize(
        texts.mapInArrow(fingerprint_batches, f"key {KEY_TYPE}, fingerprint bigint")
    )
    distinct = materialize(
        hashed.groupBy("fingerprint").agg(
            F.min("key").alias("first"), F.count("*").alias("copies")
        )
    )

    labels = connected_components(build_fingerprint_edges(distinct, max_distance)).toDF(
        "fingerprint", "label"
    )
    vertices = materialize(
        distinct.join(labels.hint("merge"), "fingerprint").drop("copies")
    )
    components = materialize(
        vertices.groupBy("label").agg(
            F.min("first").alias("leader"), F.count("*").alias("size")
        )
    )
    roots = salted_join(
        vertices, components, "label", "size", deal_by="fingerprint"
    ).select("fingerprint", "leader")
    groups = distinct.join(roots.hint("merge"), "fingerprint", "left")
    groups = materialize(
        groups.select(
            "fingerprint", "copies", F.coalesce("leader", "first").alias("first")
        )
    )
    return salted_join(hashed, groups, "fingerprint", "copies", deal_by="key")


def _build_tiles(
    fingerprints: DataFrame, segments: list[np.ndarray], tile_size: int
) -> DataFrame:
    """Bucket fingerprints by segment value, hash-partitioning oversized buckets into tiles of about ``tile_size``."""
    values = [
        F.col("fingerprint").bitwiseAND(int(np.bitwise_or.reduce(bits)))
        for bits in segments
    ]
    exploded = fingerprints.select(
        "fingerprint", F.posexplode(F.array(*values)).alias("segment", "value")
    )
    slice_counts = exploded.groupBy("segment", "value").agg(
        F.ceil(F.count("*") / tile_size).alias("slices")
    )
    joined = exploded.join(
        broadcast_if_small(slice_counts.filter(F.col("slices") > 1)),
        ["segment", "value"],
        "left",
    )
    slice_id = F.pmod(F.xxhash64("fingerprint"), F.col("slices")).alias("slice")
    return joined.groupBy("segment", "value", slice_id).agg(
        F.min("fingerprint").alias("tile"),
        F.collect_list("fingerprint").alias("members"),
        F.bit_and("fingerprint").alias("set_in_all"),
        F.bit_or("fingerprint").alias("set_in_any"),
    )


def _find_candidate_tile_pairs(
    tiles: DataFrame, segments: list[np.ndarray], max_distance: int
) -> DataFrame:
    """Return the unique tile pairs whose segment values differ by at most one bit.

    Pairs are pruned if the lower bound on their Hamming distance exceeds ``max_distance``. A variant goes on the left
    of the join if its masked bit is 0 and on the right if it is 1. Equal values would match under every wildcard, so
    they are joined on the zero mask instead.
    """
    wildcards = F.lit([[0, *bits.tolist()] for bits in segments]).cast(
        "array<array<bigint>>"
    )[F.col("segment")]
    value = F.col("value")
    wildcard = F.col("wildcard")
    has_collisions = (F.size("members") > 1) | F.col("slice").isNotNull()
    index = tiles.withColumn("has_company", has_collisions).withColumn(
        "wildcard", F.explode(wildcards)
    )
    index = index.filter((wildcard != 0) | F.col("has_company"))
    index = index.withColumn("variant", value.bitwiseAND(F.bitwise_not(wildcard)))

    def select_side(side: str, masked_bit: Column) -> DataFrame:
        columns = (
            F.col(column).alias(f"{side}_{column}")
            for column in ("tile", "set_in_all", "set_in_any")
        )
        return index.filter(value.bitwiseAND(wildcard) == masked_bit).select(
            "segment", "wildcard", "variant", *columns
        )

    def min_differing_bits(side: str, other_side: str) -> Column:
        return F.bit_count(
            F.col(f"{side}_set_in_all").bitwiseAND(
                F.bitwise_not(f"{other_side}_set_in_any")
            )
        )

    pairs = select_side("left", F.lit(0)).join(
        select_side("right", wildcard).hint("merge"), ["variant", "wildcard", "segment"]
    )
    pairs = pairs.filter(
        min_differing_bits("left", "right") + min_differing_bits("right", "left")
        <= max_distance
    )
    unique_pairs = pairs.filter(
        (wildcard != 0) | (F.col("left_tile") <= F.col("right_tile"))
    )
    return unique_pairs.select("segment", "left_tile", "right_tile")


def _find_close_pairs(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[np.ndarray]:
    for batch in batches:
        for left, right in zip(batch["left"], batch["right"], strict=True):
            left = left.values.to_numpy()
            right = right.values.to_numpy()
            rows, columns = np.nonzero(
                np.bitwise_count((left[:, None] ^ right).view(np.uint64))
                <= max_distance
            )
            yield np.stack([left[rows], right[columns]])


def _batch_edges(edge_arrays: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    """Combine edge arrays into batches that fit in a task's memory."""
    buffer, edge_count = [], 0
    for edges in filter(np.size, edge_arrays):
        buffer.append(edges)
        edge_count += edges.shape[1]
        if edge_count >= EDGES_PER_TASK:
            yield np.hstack(buffer)
            buffer, edge_count = [], 0
    if buffer:
        yield np.hstack(buffer)
