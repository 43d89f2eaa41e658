"""Build tables with one row per distinct word in a corpus, and sum their values over each document's words."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyworks.llm.blocks import (
    LARGE_BLOCK_BYTES,
    EncodedWords,
    iter_blocks,
    segment_sums,
)
from tallyworks.sources.workspace import materialize

COMMON_WORDS_SETTING = "spark.tallyworks.maxCommonWords"
DEFAULT_COMMON_WORDS = 500_000
COMMON_WORD_BYTES = 48

Splitter = Callable[[pa.Array], EncodedWords]


def count_words(texts: DataFrame, split: Splitter) -> DataFrame:
    """Return each distinct ``word`` in ``text`` with its ``count``, pre-aggregating each block before the shuffle."""

    def count_per_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches, LARGE_BLOCK_BYTES):
            words = split(block["text"])
            yield pa.record_batch(
                {"word": words.distinct, "count": np.bincount(words.codes)}
            )

    partial_counts = texts.select("text").mapInArrow(
        count_per_block, "word string, count bigint"
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


class WordTableAggregator:
    """Sums the ``columns`` of a materialized word table over each document's words. Missing words contribute 0.

    A limited number of the most frequent words are broadcast and summed map-side (:meth:`start`). Only the remaining
    rare words go through a shuffle join (:meth:`finish`). The broadcast limit does not affect the results.
    """

    def __init__(self, word_table: DataFrame, columns: Sequence[str]) -> None:
        is_common = _is_common(word_table)
        self._columns = list(columns)
        self._rare = word_table.filter(~is_common).select("word", *columns)
        common_words = (
            word_table.filter(is_common)
            .select("word", *columns)
            .toArrow()
            .combine_chunks()
        )
        self._common = word_table.sparkSession.sparkContext.broadcast(common_words)

    def start(
        self,
        texts: DataFrame,
        split: Splitter,
        encode: Callable[[EncodedWords], pa.Array] | None = None,
    ) -> DataFrame:
        """Replace ``text`` with partial sums and materialize. If ``encode`` is given, add its output as ``encoded``."""
        common_broadcast = self._common

        def sum_common_words(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in iter_blocks(batches, LARGE_BLOCK_BYTES):
                words = split(block["text"])
                passthrough_columns = {
                    name: block[name] for name in block.column_names if name != "text"
                }
                encoded = {"encoded": encode(words)} if encode else {}
                yield pa.record_batch(
                    passthrough_columns
                    | _partial_sums(words, common_broadcast.value)
                    | encoded
                )

        fields = [*texts.drop("text").schema, *self._rare.drop("word").schema]
        schema = (
            StructType(fields)
            .add("rare_words", StructType.fromDDL("array<string>"))
            .toNullable()
        )
        if encode:
            schema.add("encoded", "binary")
        return materialize(
            texts.mapInArrow(sum_common_words, schema).withColumn(
                "row", F.monotonically_increasing_id()
            )
        )

    def finish(self, partial_df: DataFrame) -> DataFrame:
        """Add the values of rare words to the partial sums returned by :meth:`start`."""
        occurrences = partial_df.select("row", F.explode("rare_words").alias("word"))
        rare_sums = F.struct(
            *(F.sum(name).alias(name) for name in self._columns)
        ).alias("rare")
        rare_df = (
            occurrences.join(self._rare.hint("merge"), "word")
            .groupBy("row")
            .agg(rare_sums)
        )
        sums = {
            name: F.col(name) + F.zeroifnull(F.col("rare")[name])
            for name in self._columns
        }
        return (
            partial_df.drop("rare_words")
            .join(rare_df.hint("merge"), "row", "left")
            .withColumns(sums)
            .drop("row", "rare")
        )


def _is_common(word_table: DataFrame) -> Column:
    """Return a predicate selecting the words with the highest frequency-to-size ratio, up to the broadcast limit.

    Long words use several slots but stay eligible, so a frequent one, such as an address, does not skew the join.
    """
    remaining_slots = int(
        word_table.sparkSession.conf.get(
            COMMON_WORDS_SETTING, str(DEFAULT_COMMON_WORDS)
        )
    )
    word_slots = F.greatest(
        F.ceil(F.octet_length("word") / COMMON_WORD_BYTES), F.lit(1)
    )
    bucket = F.floor(8 * F.log2(F.col("count") / word_slots))
    for bucket_id, bucket_slots in sorted(
        word_table.groupBy(bucket).agg(F.sum(word_slots)).collect(), reverse=True
    ):
        remaining_slots -= bucket_slots
        if remaining_slots < 0:
            return bucket > bucket_id
    return F.lit(True)


def _partial_sums(
    words: EncodedWords, common_words: pa.Table
) -> dict[str, np.ndarray | pa.Array]:
    indices = pc.index_in(words.distinct, common_words["word"])
    sums = {
        name: segment_sums(
            common_words[name].take(indices).fill_null(0).to_numpy().take(words.codes),
            words.offsets,
        )
        for name in common_words.column_names[1:]
    }
    rare_idx = np.flatnonzero(
        indices.is_null().to_numpy(zero_copy_only=False).take(words.codes)
    )
    rare_words = pa.ListArray.from_arrays(
        np.searchsorted(rare_idx, words.offsets),
        words.distinct.take(words.codes[rare_idx]),
    )
    return sums | {"rare_words": rare_words}
