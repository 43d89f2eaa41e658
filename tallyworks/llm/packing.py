"""Sequence packing: concatenate the token ids of all documents and split them into fixed-length training sequences.

The first pass tokenizes each partition and keeps a running token count. Prefix sums over the partition totals then
give each document's global offset, which the second pass uses to split it into chunks. Token ids are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.blocks import LARGE_BLOCK_BYTES, iter_blocks, to_binary_array
from tallyworks.llm.byte_pairs import ID_TYPE, BlockTokenizer
from tallyworks.llm.documents import valid_utf8_text, doc_id
from tallyworks.llm.vocabularies import read_vocabulary
from tallyworks.sources.tables import create_local_df
from tallyworks.sources.workspace import materialize

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_LENGTH = 1024


def pack_documents(
    docs: DataFrame,
    length: int = SEQUENCE_LENGTH,
    eos_id: int = 0,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and split it into chunks that fill sequences of ``length`` tokens.

    Returns one row per chunk: ``doc_id``, ``start`` within the document, ``length``, ``doc_tokens``, ``sequence_id``,
    ``offset`` within the sequence, and ``ids`` as little-endian 32-bit integers. Only the last sequence can be
    incomplete. Documents are packed in input order, so sort or shuffle ``docs`` first to control the order.

    Null or empty text yields only ``eos_id``, long documents span multiple sequences, and duplicate rows are each
    packed. ``tokenizer_path`` is a byte-level BPE file in the ``tokenizers`` library format.
    """
    if length < 1:
        raise ValueError("A sequence must hold at least one token")
    encoded = materialize(
        _encode(docs, tokenizer_path, eos_id).withColumn("part", F.spark_partition_id())
    )
    partition_totals = dict(sorted(encoded.groupBy("part").sum("doc_tokens").collect()))
    offsets = list(
        zip(
            partition_totals,
            accumulate(partition_totals.values(), initial=0),
            strict=False,
        )
    )
    joined = encoded.join(
        F.broadcast(
            create_local_df(docs.sparkSession, "part int, base bigint", offsets)
        ),
        "part",
    )

    doc_start = F.col("base") + F.col("before")
    seq_length = F.lit(length)
    doc_end = doc_start + F.col("doc_tokens")
    seq_ids = F.sequence(
        F.call_function("div", doc_start, seq_length),
        F.call_function("div", doc_end - 1, seq_length),
    )
    seq_start = F.col("sequence_id") * length
    chunk_start = F.greatest(doc_start, seq_start)
    chunk_end = F.least(doc_end, seq_start + length)
    start_in_doc = chunk_start - doc_start
    chunk_length = chunk_end - chunk_start
    return joined.withColumn("sequence_id", F.explode(seq_ids)).select(
        "doc_id",
        start_in_doc.alias("start"),
        chunk_length.alias("length"),
        "doc_tokens",
        "sequence_id",
        (chunk_start - seq_start).alias("offset"),
        F.substring(
            "ids", start_in_doc * ID_TYPE.itemsize + 1, chunk_length * ID_TYPE.itemsize
        ).alias("ids"),
    )


def assemble_sequences(
    chunks: DataFrame, length: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, ``n_tokens``, ``ids`` padded to ``length``, and ``boundaries``."""
    sorted_chunks = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "start", "length", "ids"))
    ).alias("pieces")
    sequences = chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_chunks
    )
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.rpad(
            token_ids,
            length * ID_TYPE.itemsize,
            F.lit(np.array(pad_id, ID_TYPE).tobytes()),
        ).alias("ids"),
        F.transform("pieces", lambda chunk: chunk.dropFields("ids")).alias(
            "boundaries"
        ),
    )


def _encode(docs: DataFrame, tokenizer_path: str | None, eos_id: int) -> DataFrame:
    """Return each document's token ``ids``, token count, and token offset within its partition (``before``)."""
    tokenizer = BlockTokenizer(read_vocabulary(tokenizer_path, DEFAULT_TOKENIZER))

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block_offset = 0
        for block in iter_blocks(batches, LARGE_BLOCK_BYTES):
            for rows, ids, offsets in tokenizer.encode(block["text"]):
                ids = np.insert(ids, offsets[1:], eos_id)
                offsets = offsets + np.arange(len(offsets))
                packed = to_binary_array(
                    ids.view(np.uint8), offsets * ID_TYPE.itemsize
                ).cast(pa.binary())
                counts = {
                    "doc_tokens": np.diff(offsets),
                    "before": block_offset + offsets[:-1],
                }
                yield pa.record_batch(
                    {"doc_id": block["doc_id"][rows], "ids": packed, **counts}
                )
                block_offset += len(ids)

    schema = "doc_id bigint, ids binary, doc_tokens bigint, before bigint"
    return docs.select(doc_id(), valid_utf8_text()).mapInArrow(encode_batches, schema)
