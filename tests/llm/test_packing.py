"""Tests for sequence packing against a reference that tokenizes whole texts and splits the stream sequentially."""

import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer, models

from tallyworks.llm import queries
from tallyworks.llm.packing import (
    DEFAULT_TOKENIZER,
    ID_TYPE,
    assemble_sequences,
    pack_documents,
)
from tallyworks.llm.vocabularies import read_vocabulary
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, read_rows


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_buffer(read_vocabulary(None, DEFAULT_TOKENIZER))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def reference_packing(encoded_docs, seq_len):
    offset = 0
    for doc_id, ids in encoded_docs:
        start = 0
        while start < len(ids):
            segment = ids[start : start + seq_len - offset % seq_len]
            yield doc_id, start, len(segment), len(ids), *divmod(
                offset, seq_len
            ), np.array(segment, ID_TYPE).tobytes()
            start = start + len(segment)
            offset = offset + len(segment)


@pytest.mark.parametrize("partitions", [1, 7])
def test_packing_sorted_documents_is_independent_of_partitioning(
    spark, encode, partitions
):
    rng = random.Random(1)
    fragments = [
        *"ab'sé1. \n\r\t",
        "  ",
        "\x1c",
        "\x85",
        "\xa0",
        " ",
        " ",
        "　",
        "😀",
        "à",
        "<|endoftext|>",
    ]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randrange(40))))
        for doc_id in range(600)
    ]
    docs_df = (
        documents(spark, rows)
        .repartitionByRange(partitions, "doc_id")
        .sortWithinPartitions("doc_id")
    )
    assert_rows_equal(
        pack_documents(docs_df, length=16),
        reference_packing([(n, encode(text)) for n, text in rows], 16),
    )


def test_edge_case_documents_round_trip_through_sequences(spark, encode):
    rows = make_edge_case_documents()
    segments_df = pack_documents(with_conflicting_columns(documents(spark, rows)))
    sequences = sorted(assemble_sequences(segments_df, pad_id=7).collect())
    assert [row.sequence_id for row in sequences] == list(range(len(sequences)))
    assert {row.n_tokens for row in sequences[:-1]} == {1024}
    restored = []
    for row in sequences:
        ids = np.frombuffer(row.ids, ID_TYPE).tolist()
        assert ids[row.n_tokens :] == [7] * (1024 - row.n_tokens)
        for segment in row.boundaries:
            restored += [(segment.doc_id, [])] if segment.start == 0 else []
            restored[-1][1].extend(
                ids[segment.offset : segment.offset + segment.length]
            )
    assert_rows_equal(restored, [(doc_id, encode(text)) for doc_id, text in rows])


def test_handles_empty_input(spark):
    assert_rows_equal(assemble_sequences(pack_documents(documents(spark, []))), [])


def test_rejects_tokenizer_whose_tokens_may_span_words(spark, tmp_path):
    Tokenizer(models.BPE()).save(str(tmp_path / "plain.json"))
    with pytest.raises(ValueError, match="byte-level"):
        pack_documents(
            documents(spark, []), tokenizer_path=str(tmp_path / "plain.json")
        )


def test_query_checksums_every_segment(spark, small_tables, encode):
    texts = {row["doc_id"]: row["text"] for row in read_rows(small_tables, "documents")}
    segments = (
        queries.packed_sequences(spark, small_tables)
        .orderBy("sequence_id", "offset")
        .collect()
    )
    doc_order = [segment.doc_id for segment in segments if segment.start == 0]
    assert sorted(doc_order) == sorted(texts)
    expected = reference_packing(
        [(doc_id, encode(texts[doc_id])) for doc_id in doc_order], 1024
    )
    assert_rows_equal(
        segments,
        [(*segment[:3], zlib.crc32(segment[6]), *segment[3:6]) for segment in expected],
    )
