"""Convert per-frame predictions to words and phrases.

The input is a landmark log with a ``predicted`` column. Predictions are debounced into words, which are appended to
the camera's word list. The frame's key press is then applied: undo removes the last word and flush emits the list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.arrays import collect_in_order, string_array_literal
from tallyworks.functions.text import canonical_phrase
from tallyworks.operators.joins import lookup_join
from tallyworks.operators.running import (
    LastNonNull,
    RunningSum,
    running_count_if,
    row_number,
)
from tallyworks.operators.sequences import debounce
from tallyworks.operators.word_lists import (
    build_edit_chunks,
    build_final_lists,
    get_list_tails,
)
from tallyworks.plans.gestures.frames import (
    CAMERA_COL,
    deduplicate_frames,
    camera_window,
)
from tallyworks.plans.sentences.pairs import PROMPT_PREFIX
from tallyworks.sources.workspace import materialize

DEBOUNCE_FRAMES = 5
UNDO, FLUSH = "undo", "flush"
PHRASE_KEY = [CAMERA_COL, "phrase"]

# The order in which the sentence model expects the words of a prompt.
PROMPT_WORDS = ("i", "you", "my", "friend", "go", "school", "at", "12")


def is_key_pressed(key: str) -> Column:
    return F.col("key_press") == key


def frame_and_phrase_counters() -> dict[str, RunningSum]:
    """Return running aggregates for a frame's per-camera row number (``place``) and ``phrase`` number."""
    return {
        "place": row_number(),
        "phrase": running_count_if(is_key_pressed(FLUSH), before=True),
    }


def debounce_frames(
    frames: DataFrame, extra_aggs: dict[str, RunningSum | LastNonNull] | None = None
) -> DataFrame:
    """Return each frame with its ``run_position``, its debounced word (``held``) and the ``extra_aggs`` columns.

    ``extra_aggs`` defaults to :func:`frame_and_phrase_counters`.
    """
    unique_frames = deduplicate_frames(frames, "predicted", "key_press")
    return debounce(
        unique_frames,
        camera_window(frames),
        "predicted",
        DEBOUNCE_FRAMES,
        **(extra_aggs or frame_and_phrase_counters()),
    )


def get_debounced_words(debounced: DataFrame) -> DataFrame:
    """Return the frames that emit a word: the 6th, 11th, 16th and so on in a run of identical predictions."""
    word_frames = debounced.dropna(subset=["held"])
    return word_frames.select(
        "frame_id",
        CAMERA_COL,
        "captured_at",
        F.col("held").alias("word"),
        "run_position",
    )


def flushed_phrases(debounced: DataFrame, traced: bool = False) -> DataFrame:
    """Return one row per flush frame, with the emitted ``words`` and the ``prompt`` for the sentence model.

    If ``traced``, ``window_labels`` lists all predictions since the previous flush, and ``window_count`` counts them.
    """
    chunk_aggs, trace_aggs = [], []
    if traced:
        chunk_aggs = [
            F.array_compact(collect_in_order("predicted", "place")).alias("labels")
        ]
        labels = F.flatten(collect_in_order("labels", "chunk"))
        trace_aggs = [
            F.sum(F.size("labels")).alias("window_count"),
            labels.alias("window_labels"),
        ]
    word_lists = build_final_lists(
        _build_phrase_chunks(debounced, *chunk_aggs).dropna(subset=["flush"]),
        [CAMERA_COL, "flush"],
        *trace_aggs,
    )
    return word_lists.select(
        F.col("flush").alias("frame_id"),
        *word_lists.drop("flush", "words").columns,
        F.array_join("words", " ").alias("words"),
        canonical_phrase(F.col("words"), PROMPT_WORDS, PROMPT_PREFIX).alias("prompt"),
    )


def phrases(frames: DataFrame, traced: bool = False) -> DataFrame:
    """Debounce a landmark log's predictions and return the resulting :func:`flushed_phrases`."""
    return flushed_phrases(debounce_frames(frames), traced)


def live_words(frames: DataFrame, shown: int = 10) -> DataFrame:
    """Return each camera's count of unflushed words and the last ``shown`` of those words."""
    pending_edits = F.when(F.col("flush").isNull(), F.col("edits")).otherwise(
        string_array_literal([])
    )
    tails = get_list_tails(
        _build_phrase_chunks(debounce_frames(frames)).withColumn(
            "edits", pending_edits
        ),
        PHRASE_KEY,
        shown,
    )
    return tails.groupBy(CAMERA_COL).agg(
        F.max("length").alias("pending_words"),
        F.max(F.array_join("words", " ")).alias("shown_words"),
    )


def _build_phrase_chunks(debounced: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Group each phrase's edits into chunks. ``flush`` is the ID of the frame ending the phrase, or null if pending."""
    empty_array = string_array_literal([])
    edits = F.concat(
        F.when(F.col("held").isNotNull(), F.array("held")).otherwise(empty_array),
        F.when(is_key_pressed(UNDO), F.array(F.lit(None))).otherwise(empty_array),
    )
    flush_frame_id = F.max(F.when(is_key_pressed(FLUSH), F.col("frame_id"))).alias(
        "flush"
    )
    # Keep each camera's first frame even if it has no edit or flush, so that every camera has a chunk.
    relevant_frames = (
        debounced
        if extra_aggs
        else debounced.filter(
            (F.size(edits) > 0) | is_key_pressed(FLUSH) | (F.col("place") == 1)
        )
    )
    chunks = materialize(
        build_edit_chunks(
            relevant_frames, PHRASE_KEY, "place", edits, flush_frame_id, *extra_aggs
        )
    )
    return lookup_join(
        chunks.drop("flush"), chunks.select(*PHRASE_KEY, "flush").dropna(), PHRASE_KEY
    )
