"""Count-based windows over ordered rows: sliding sequences, triggered clips and debouncing.

Each takes a :class:`SplitWindow` that defines how rows are partitioned and ordered. Group size is bounded by a
fixed number of rows, regardless of how many consecutive rows a key has without a gap.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.arrays import collect_in_order
from tallyworks.functions.tensors import to_list_array, to_tensor
from tallyworks.operators.intervals import select_non_overlapping
from tallyworks.operators.running import (
    LastNonNull,
    SplitWindow,
    RunningSum,
    running_count_if,
    row_number,
)
from tallyworks.sources.workspace import materialize

# Chunk length as a multiple of the window size. About one row in this many belongs to two chunks.
_CHUNK_SIZE_FACTOR = 8
_WINDOWS_PER_CALL = 1_024


def build_overlapping_chunks(
    rows: DataFrame, window: SplitWindow, value_col: str, size: int
) -> DataFrame:
    """Split the rows into short overlapping chunks, each a row of keys, ``ids`` (order columns) and ``values``.

    A null in ``value_col`` is a gap. Every gap-free window of ``size`` rows lies in exactly one chunk. Windows
    are expanded from chunks after the shuffle, which therefore moves about one copy of the data, not ``size``.
    Rows that tie in the window's order are deduplicated within that same shuffle.
    """
    rows, unsplit_window = window.overlapping(rows, size - 1)
    is_first_occurrence = ~F.struct(*window.order).eqNullSafe(F.col("_previous"))
    numbered = unsplit_window.running(
        rows,
        {
            "_previous": LastNonNull(F.struct(*window.order), before=True),
            "_gaps": running_count_if(F.col(value_col).isNull()),
        },
        {"_place": running_count_if(is_first_occurrence)},
    )
    chunk_size = size * _CHUNK_SIZE_FACTOR
    chunk_ids = F.sequence(
        F.expr(f"_place div {chunk_size}"),
        F.expr(f"(_place + {size - 1}) div {chunk_size}"),
    )
    return (
        numbered.filter(is_first_occurrence & F.col(value_col).isNotNull())
        .withColumn("_block", F.explode(chunk_ids))
        .groupBy(*unsplit_window.keys, "_gaps", "_block")
        .agg(
            collect_in_order(
                F.struct(F.struct(*window.order).alias("id"), value_col), "_place"
            ).alias("rows")
        )
        .filter(F.size("rows") >= size)
        .select(
            *window.keys,
            F.col("rows.id").alias("ids"),
            F.col("rows")[value_col].alias("values"),
        )
    )


def sliding_sequences(chunks: DataFrame, size: int) -> DataFrame:
    """Expand :func:`build_overlapping_chunks` output into windows: keys, ``first`` and ``last`` id, and ``sequence``."""
    start = F.col("_first")
    return chunks.withColumn(
        "_first", F.explode(F.sequence(F.lit(0), F.size("ids") - size))
    ).select(
        *chunks.drop("ids", "values").columns,
        F.col("ids")[start].alias("first"),
        F.col("ids")[start + (size - 1)].alias("last"),
        F.slice("values", start + 1, size).alias("sequence"),
    )


def map_sequences(
    chunks: DataFrame, shape: tuple[int, int], func: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    """Apply ``func`` to each window of :func:`build_overlapping_chunks`, returning keys, ``last`` id and ``result``.

    ``shape`` is the window size and the length of one value. ``func`` maps an array of n such windows to n
    rows of numbers. Windows are built only inside the Python worker, in batches of bounded size.
    """
    size, width = shape
    keys = chunks.drop("ids", "values").columns

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = to_tensor(batch["values"].flatten(), width)
            ids = batch["ids"].flatten()
            chunk_indices = batch["ids"].value_parent_indices().to_numpy()
            all_starts = np.flatnonzero(
                chunk_indices[: len(ids) - size + 1] == chunk_indices[size - 1 :]
            )
            for offset in range(0, len(all_starts), _WINDOWS_PER_CALL):
                starts = all_starts[offset : offset + _WINDOWS_PER_CALL]
                result = np.asarray(
                    func(values[starts[:, None] + np.arange(size)]), dtype=np.float64
                )
                columns = {key: batch[key].take(chunk_indices[starts]) for key in keys}
                yield pa.record_batch(
                    {
                        **columns,
                        "last": ids.take(starts + size - 1),
                        "result": to_list_array(result),
                    }
                )

    output = chunks.select(
        *keys,
        F.get("ids", 0).alias("last"),
        F.lit(None).cast("array<double>").alias("result"),
    )
    return chunks.mapInArrow(map_batches, output.schema.toNullable())


def assign_rows_to_clips(
    rows: DataFrame, window: SplitWindow, is_gap: Column, trigger: Column, size: int
) -> DataFrame:
    """Return the rows captured by each trigger, with their key and order columns, ``clip`` and ``step``.

    A non-null ``trigger`` starts a clip with that value as its id, unless an earlier clip extends past that row.
    The trigger row is step 0, followed by the next ``size`` rows. A gap truncates the clip.
    """
    flagged = rows.select(
        *window.keys, *window.order, is_gap.alias("_is_gap"), trigger.alias("clip")
    )
    numbered = materialize(
        window.running(
            flagged,
            {"_place": row_number(), "_gaps": running_count_if(F.col("_is_gap"))},
        )
    )
    segment_keys = [*window.keys, "_gaps"]
    clip_intervals = numbered.dropna(subset=["clip"]).select(
        *segment_keys,
        "clip",
        F.col("_place").alias("_from"),
        (F.col("_place") + size).alias("_to"),
    )
    return (
        select_non_overlapping(clip_intervals, segment_keys, "_from", "_to")
        .select(
            *segment_keys,
            "clip",
            F.posexplode(F.sequence("_from", "_to")).alias("step", "_place"),
        )
        .join(numbered.drop("clip"), [*segment_keys, "_place"])
        .select(*window.keys, *window.order, "clip", "step")
    )


def debounce(
    rows: DataFrame,
    window: SplitWindow,
    label: str,
    hold_count: int,
    **extra_aggs: RunningSum | LastNonNull,
) -> DataFrame:
    """Add ``run_position``, the row's position in its run of equal labels, and the debounced label ``held``.

    ``held`` is the label after every ``hold_count`` repeats, and null in between. Rows with a null label get
    nulls and do not end a run. The running aggregates in ``extra_aggs`` are added in the same pass.
    """
    current_label = F.col(label)
    is_run_start = current_label.isNotNull() & ~current_label.eqNullSafe(
        F.col("_previous")
    )
    with_counts = window.running(
        rows,
        {
            "_labelled": running_count_if(current_label.isNotNull()),
            "_previous": LastNonNull(current_label, before=True),
            **extra_aggs,
        },
        {"_run_start": LastNonNull(F.when(is_run_start, F.col("_labelled")))},
    )
    repeats = F.when(
        current_label.isNotNull(), F.col("_labelled") - F.col("_run_start")
    )
    debounced = F.when((repeats > 0) & (repeats % hold_count == 0), current_label)
    return with_counts.withColumns(
        {"run_position": repeats + 1, "held": debounced}
    ).drop("_labelled", "_previous", "_run_start")
