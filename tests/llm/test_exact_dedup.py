"""Tests for exact deduplication based on content-defined chunking."""

import hashlib
import random
from itertools import pairwise

import numpy as np
import pytest

from tallyworks.llm import queries, sql
from tallyworks.llm.exact_dedup import (
    ChunkingSettings,
    build_chunk_store,
    drop_exact_duplicates,
    exact_duplicate_groups,
)
from tests.llm.corpora import (
    assert_only_filtered,
    documents,
    make_edge_case_documents,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, assert_rows_equal


def normalise_text(text):
    return (text or "").encode().lower()


def split_into_chunks(data):
    boundaries = ChunkingSettings().cuts(
        np.frombuffer(data, np.uint8), np.array([0, len(data)])
    )
    return [data[start:end] for start, end in pairwise(boundaries)]


def test_insertion_changes_only_nearby_chunks():
    text = prose(random.Random(1), 20_000).encode()
    chunks = split_into_chunks(text)
    assert b"".join(chunks) == text and len(chunks) > 50
    assert all(
        ChunkingSettings.min_bytes <= len(chunk) <= ChunkingSettings.max_bytes
        for chunk in chunks[:-1]
    )
    assert (
        len(
            set(split_into_chunks(text[:5000] + b"inserted" + text[5000:]))
            - set(chunks)
        )
        <= 3
    )


@pytest.mark.parametrize("digest_bits", [64, 8, 1])
def test_groups_edge_case_rows_despite_hash_collisions(
    spark, large_corpus_paths, digest_bits
):
    rows = make_edge_case_documents()
    long_text = rows[-2][1]
    rows += [
        (11, long_text.replace("k", "K")),
        (12, long_text[:-1] + "!"),
        (None, "alone"),
    ]
    rows += [(100 + i, f"text {i % 40}") for i in range(60)]
    docs_df = with_conflicting_columns(documents(spark, rows))
    chunking = ChunkingSettings(digest_bits=digest_bits)
    groups = exact_duplicate_groups(docs_df, chunking).collect()

    expected = []
    for doc_id, text in rows:
        group_ids = [
            other_id
            for other_id, other_text in rows
            if normalise_text(other_text) == normalise_text(text)
        ]
        keep_id = max(
            (other_id for other_id in group_ids if other_id is not None), default=None
        )
        digest = hashlib.sha256(normalise_text(text)).digest()
        expected.append(
            (
                doc_id,
                keep_id,
                len(group_ids),
                doc_id == keep_id,
                digest,
                normalise_text(text),
            )
        )
    store = dict(build_chunk_store(docs_df, chunking).collect())
    assert_rows_equal(
        [
            (*row[:4], row.text_sha256, b"".join(map(store.get, row.recipe)))
            for row in groups
        ],
        expected,
    )


def test_keeps_single_row_with_largest_id(spark):
    rows = [
        (1, "Same"),
        (2, "sAME"),
        (2, "sAME"),
        (None, "same"),
        (3, "É"),
        (4, "é"),
        (5, None),
        (6, ""),
    ]
    deduplicated_df = drop_exact_duplicates(
        with_conflicting_columns(documents(spark, rows))
    )
    assert_only_filtered(deduplicated_df, [(2, "sAME"), (3, "É"), (4, "é"), (6, "")])


def test_handles_empty_input(spark):
    assert_rows_equal(exact_duplicate_groups(documents(spark, [])), [])


def test_query_matches_reference_sql(spark, odd_tables, tables):
    for data_dir in (odd_tables, tables):
        assert_matches_sql(
            queries.exact_duplicates(spark, data_dir), sql.EXACT_DUPLICATES, data_dir
        )
