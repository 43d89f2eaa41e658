"""Word lists built from ordered edits: a word is appended unless it equals the last one, and an undo removes one.

An edit is a word, or null for an undo. A sequence of edits can be compacted without knowing the list it will be
applied to, so long histories are compacted chunk by chunk, in parallel, before the chunks are merged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.arrays import (
    collect_in_order,
    last_elements,
    string_array_literal,
)
from tallyworks.operators.joins import lookup_join
from tallyworks.operators.running import min_slice_rows

# Placeholder for omitted words that only need counting. Real words are never whitespace, so it cannot collide.
_ELLIPSIS = " "


def compact_edits(edits: Column) -> Column:
    """Compact ``edits`` while preserving their effect on any list. Adjacent words in the result always differ."""

    def merge_edit(acc: Column, edit: Column) -> Column:
        # The second of two different words is always appended, so an undo cancels exactly that word.
        cancels_last = (
            edit.isNull()
            & _element_from_end(acc, 1).isNotNull()
            & _element_from_end(acc, 2).isNotNull()
        )
        return F.when(cancels_last, _drop_last(acc)).otherwise(_appended(acc, edit))

    return F.aggregate(edits, string_array_literal([]), merge_edit)


def build_edit_chunks(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    edits: Column,
    *extra_aggs: Column,
) -> DataFrame:
    """Return the compacted ``edits`` per list and ``chunk``, a bounded range of the row number ``position_col``.

    ``keys`` identify a list, ``edits`` is each row's array of edits, and ``extra_aggs`` are additional aggregates.
    """
    chunk_id = F.expr(f"{position_col} div {min_slice_rows(df.sparkSession)}").alias(
        "chunk"
    )
    return df.groupBy(*keys, chunk_id).agg(
        compact_edits(F.flatten(collect_in_order(edits, position_col))).alias("edits"),
        *extra_aggs,
    )


def build_final_lists(
    chunks: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Apply the chunks from :func:`build_edit_chunks` in order, returning each list's ``words`` and ``extra_aggs``."""
    words = F.aggregate(
        collect_in_order("edits", "chunk"), string_array_literal([]), _apply_edits
    )
    return chunks.groupBy(*keys).agg(*extra_aggs, words.alias("words"))


def get_list_tails(chunks: DataFrame, keys: Sequence[str], tail_size: int) -> DataFrame:
    """Return each list's final ``length`` and last ``tail_size`` ``words``, without building long lists in full."""
    edits, margin = F.col("edits"), F.col("margin")
    undo_count = F.sum(F.size(edits) - F.size(F.array_compact(edits)))
    # Words further than this from both ends of their chunk can never be undone or appear in the tail.
    margins = chunks.groupBy(*keys).agg(
        (2 * undo_count + tail_size + 1).cast("int").alias("margin")
    )
    omitted_count = F.greatest(F.size(edits) - 2 * margin - 1, F.lit(0))
    truncated_edits = F.concat(
        F.slice(edits, 1, margin),
        F.array(F.lit(_ELLIPSIS)),
        F.slice(edits, -margin, margin),
    )
    truncated_chunks = lookup_join(chunks, margins, keys).withColumns(
        {
            "hidden": omitted_count,
            "edits": F.when(omitted_count > 0, truncated_edits).otherwise(edits),
        }
    )
    return build_final_lists(
        truncated_chunks, keys, F.sum("hidden").alias("hidden")
    ).select(
        *keys,
        (F.size("words") + F.col("hidden")).alias("length"),
        last_elements(F.col("words"), tail_size).alias("words"),
    )


def _apply_edits(words: Column, edits: Column) -> Column:
    """Apply compacted edits one by one through the first word after the last undo, then append the rest in bulk."""

    def apply_edit(acc: Column, edit: Column) -> Column:
        return F.when(edit.isNull(), _drop_last(acc)).otherwise(_appended(acc, edit))

    undo_positions = F.transform(
        edits, lambda edit, index: F.when(edit.isNull(), index + 1)
    )
    prefix_length = F.coalesce(F.array_max(undo_positions), F.lit(0)) + 1
    return F.concat(
        F.aggregate(F.slice(edits, 1, prefix_length), words, apply_edit),
        F.slice(edits, prefix_length + 1, F.size(edits)),
    )


def _appended(words: Column, word: Column) -> Column:
    return F.when(word == _element_from_end(words, 1), words).otherwise(
        F.array_append(words, word)
    )


def _drop_last(words: Column) -> Column:
    return F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0)))


def _element_from_end(words: Column, position: int) -> Column:
    return F.try_element_at(words, F.lit(-position))
