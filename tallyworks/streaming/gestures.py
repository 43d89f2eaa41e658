"""Streaming jobs that build windows, clips, phrases and sentences from the frames of multiple cameras."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyworks.models.perceptron import Perceptron
from tallyworks.models.wording import WordingModel
from tallyworks.operators.cleaning import ensure_columns, union_all
from tallyworks.operators.joins import broadcast_if_small, lookup_join
from tallyworks.operators.ranking import last_rows_per_key
from tallyworks.operators.running import LastNonNull, running
from tallyworks.plans.gestures.classifier import classify_frames
from tallyworks.plans.gestures.clips import (
    START,
    get_captured_frames,
    get_complete_clips,
    with_sequence,
)
from tallyworks.plans.gestures.frames import (
    CAMERA_COL,
    FRAME_ORDER,
    SEQUENCE_FRAMES,
    device_prediction,
    deduplicate_frames,
)
from tallyworks.plans.gestures.phrases import (
    FLUSH,
    DEBOUNCE_FRAMES,
    debounce_frames,
    flushed_phrases,
    frame_and_phrase_counters,
    is_key_pressed,
)
from tallyworks.plans.gestures.windows import build_sliding_windows
from tallyworks.plans.sentences.pairs import strip_prompt_prefix
from tallyworks.sources.labelled import encode_folder_name
from tallyworks.sources.tables import stream_table
from tallyworks.sources.workspace import materialize
from tallyworks.streaming.replay import SETTLED_AT_COL, OrderedRule, ReplayProcessor
from tallyworks.streaming.sinks import PartitionedSnapshot, UpsertTable

_MIN_ID_SENTINEL = -(2**63)


def maintain_windows(
    spark: SparkSession, source: str, output: str, files_per_batch: int | None = None
) -> DataFrame:
    """Store each 30-frame sliding window as soon as its last frame arrives."""
    frames = stream_table(spark, source, "hand_frames", files_per_batch).select(
        CAMERA_COL, *FRAME_ORDER, "landmarks"
    )
    return ReplayProcessor(
        spark,
        OrderedRule(CAMERA_COL, "captured_at", ["frame_id"], _advance_windows),
        output,
    ).run(frames)


def maintain_clips(
    spark: SparkSession, source: str, output: str, files_per_batch: int | None = None
) -> DataFrame:
    """Store every triggered clip once it is complete.

    The latest version under clips/ is a plain Parquet snapshot, partitioned by gesture, with one row per current clip.
    """
    frames = stream_table(spark, source, "hand_frames", files_per_batch).drop("scores")
    processor = ReplayProcessor(
        spark,
        OrderedRule(
            CAMERA_COL, "captured_at", ["folder", "day", "clip_id"], _advance_clips
        ),
        output,
    )
    snapshot = PartitionedSnapshot(
        spark, processor.results, f"{output}/clips", ["folder", "day"]
    )
    return processor.run(frames, then=snapshot.refresh).drop("folder", "day")


def maintain_phrases(
    spark: SparkSession, source: str, output: str, files_per_batch: int | None = None
) -> DataFrame:
    """Debounce the on-device predictions and store a phrase for every flush."""

    def advance(frames: DataFrame) -> tuple[DataFrame, DataFrame]:
        debounced, state = _advance_debouncing(frames)
        return debounced.dropna(how="all", subset=["held", "key_press"]), state

    frames = stream_table(spark, source, "hand_frames", files_per_batch)
    predictions = frames.select(
        CAMERA_COL, *FRAME_ORDER, "key_press", device_prediction()
    )
    return _assemble_on_flush(predictions, advance, flushed_phrases, output)


def translate(
    spark: SparkSession,
    source: str,
    classifier: str,
    sentence_model: str,
    output: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Use the saved models to classify incoming frames, then generate and store a sentence for each flushed phrase."""
    gesture_model = Perceptron.load(spark, classifier)
    wording_model = WordingModel.load(spark, sentence_model)

    def advance(events: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return debounced predictions and the carry-over state.

        The state holds the debounce state and the first 29 frames of the next window, without their key presses.
        """
        events = ensure_columns(events, {"is_classified": F.lit(None).cast("boolean")})
        raw_frames = events.filter(F.col("is_classified").isNull()).drop("predicted")
        classified = union_all(
            [classify_frames(raw_frames, gesture_model), events.filter("is_classified")]
        )
        # Materialize first: debouncing reads its input several times and would rerun the prediction join each time.
        debounced, state = _advance_debouncing(
            materialize(classified.drop("landmarks"))
        )
        context_frames = _get_latest_frames(raw_frames, SEQUENCE_FRAMES - 1).drop(
            "key_press"
        )
        state = union_all(
            [state.withColumn("is_classified", F.lit(True)), context_frames]
        )
        return debounced.dropna(how="all", subset=["predicted", "key_press"]), state

    def generate_sentences(debounced: DataFrame) -> DataFrame:
        return wording_model.with_sentence(
            flushed_phrases(debounced, traced=True), strip_prompt_prefix()
        )

    frames = stream_table(spark, source, "hand_frames", files_per_batch).drop(
        "scores", "gesture"
    )
    return _assemble_on_flush(frames, advance, generate_sentences, output)


def _assemble_on_flush(
    frames: DataFrame,
    advance: Callable[[DataFrame], tuple[DataFrame, DataFrame]],
    assemble: Callable[[DataFrame], DataFrame],
    output: str,
) -> DataFrame:
    """Store debounced frames in a table and assemble a phrase from them when its flush arrives or changes.

    An unflushed phrase is therefore never held in state or read back, however long it grows.
    """
    processor = ReplayProcessor(
        frames.sparkSession,
        OrderedRule(CAMERA_COL, "captured_at", FRAME_ORDER, advance),
        output,
    )
    phrases = UpsertTable(
        frames.sparkSession, f"{output}/phrases", [CAMERA_COL, "frame_id"]
    )

    def upsert_phrases(batch_id: int) -> None:
        sort_key = F.struct(*FRAME_ORDER)
        flushes = processor.results.changed_by(batch_id).filter(is_key_pressed(FLUSH))
        bounds = flushes.groupBy(CAMERA_COL).agg(
            F.min("last_flush").alias("after"), F.max(sort_key).alias("through")
        )
        min_ts = F.lit(
            flushes.agg(F.min("last_flush.captured_at").cast("string")).first()[0]
        ).cast("timestamp_ntz")
        recent_frames = processor.results.read(batch_id, matching=flushes).filter(
            F.col("captured_at") >= min_ts
        )
        phrase_frames = lookup_join(
            recent_frames, bounds, [CAMERA_COL], "inner"
        ).filter((sort_key > F.col("after")) & (sort_key <= F.col("through")))
        phrases.apply(
            batch_id,
            assemble(
                running(
                    phrase_frames,
                    [CAMERA_COL],
                    FRAME_ORDER,
                    **frame_and_phrase_counters(),
                )
            ),
        )

    processor.run(frames, then=upsert_phrases)
    return phrases.read()


def _advance_windows(frames: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return sliding windows and the carry-over state: the first 29 frames of the next window."""
    windows = build_sliding_windows(frames).withColumnRenamed(
        "captured_at", SETTLED_AT_COL
    )
    return windows, _get_latest_frames(frames, SEQUENCE_FRAMES - 1)


def _advance_clips(frames: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return complete clips and the carry-over state.

    The state holds the last 30 frames, which cover any open clip. Only key presses that started a clip are retained.
    """
    captured_frames = get_captured_frames(frames)
    complete_clips = get_complete_clips(captured_frames).withColumnRenamed(
        "completed_at", SETTLED_AT_COL
    )
    partition_cols = {
        "folder": encode_folder_name(F.col("gesture")),
        "day": F.to_date("started_at"),
    }
    clips = with_sequence(complete_clips, captured_frames, frames).withColumns(
        partition_cols
    )
    starts = captured_frames.filter(F.col("step") == 0).select(
        "frame_id", F.lit(START).alias("key_press")
    )
    return clips, _get_latest_frames(frames, SEQUENCE_FRAMES).drop("key_press").join(
        starts, "frame_id", "left"
    )


def _advance_debouncing(frames: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return debounced frames with a ``last_flush`` column, and the carry-over state.

    The state holds each camera's latest flush and the frames of its current run that count towards the next word.
    """
    # Add a sentinel flush before each camera's first frame so that its first phrase also has a lower bound.
    sentinel_cols = F.min("captured_at").alias("captured_at"), F.lit(
        _MIN_ID_SENTINEL
    ).alias("frame_id")
    with_sentinels = union_all(
        [
            frames,
            frames.groupBy(CAMERA_COL).agg(
                *sentinel_cols, F.lit(FLUSH).alias("key_press")
            ),
        ]
    )
    last_flush = LastNonNull(
        F.when(is_key_pressed(FLUSH), F.struct(*FRAME_ORDER)), before=True
    )
    debounced = materialize(debounce_frames(with_sentinels, {"last_flush": last_flush}))
    results = debounced.filter(F.col("frame_id") != _MIN_ID_SENTINEL).withColumn(
        SETTLED_AT_COL, F.col("captured_at")
    )

    latest_flushes = last_rows_per_key(
        debounced.filter(is_key_pressed(FLUSH)), [CAMERA_COL], FRAME_ORDER, 1
    )
    recent_frames = last_rows_per_key(
        debounced.dropna(subset=["predicted"]),
        [CAMERA_COL],
        FRAME_ORDER,
        DEBOUNCE_FRAMES,
    )
    counter_reset = F.when(
        (F.col("run_position") - 1) % DEBOUNCE_FRAMES == 0, F.struct(*FRAME_ORDER)
    )
    with_last_reset = recent_frames.withColumn(
        "since", F.max(counter_reset).over(Window.partitionBy(CAMERA_COL))
    )
    current_run = with_last_reset.filter(
        F.struct(*FRAME_ORDER) >= F.col("since")
    ).select(CAMERA_COL, *FRAME_ORDER, "predicted")
    return results.drop("run_position"), union_all(
        [current_run, latest_flushes.select(CAMERA_COL, *FRAME_ORDER, "key_press")]
    )


def _get_latest_frames(frames: DataFrame, num_frames: int) -> DataFrame:
    """Return each camera's latest frames, filtering on a per-camera lower bound to avoid shuffling older landmarks."""
    sort_key = F.struct(*FRAME_ORDER)
    recency_rank = F.dense_rank().over(
        Window.partitionBy(CAMERA_COL).orderBy(*map(F.desc, FRAME_ORDER))
    )
    latest_keys = frames.select(
        CAMERA_COL, *FRAME_ORDER, recency_rank.alias("_age")
    ).filter(F.col("_age") <= num_frames)
    bounds = broadcast_if_small(
        latest_keys.groupBy(CAMERA_COL).agg(F.min(sort_key).alias("_since"))
    )
    recent_frames = lookup_join(frames, bounds, [CAMERA_COL], "inner").filter(
        sort_key >= F.col("_since")
    )
    return recent_frames.drop("_since").dropDuplicates(["frame_id"])
