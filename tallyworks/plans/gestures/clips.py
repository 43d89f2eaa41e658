"""Labelled training clips: the 30 frames that follow the end of a recording countdown."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.arrays import collect_in_order, flatten_points
from tallyworks.operators.cleaning import union_all
from tallyworks.operators.joins import broadcast_if_small
from tallyworks.operators.labels import build_class_table, encode_labels
from tallyworks.operators.ranking import random_split
from tallyworks.operators.running import row_number, running
from tallyworks.operators.sequences import assign_rows_to_clips
from tallyworks.plans.gestures.frames import (
    CAMERA_COL,
    FRAME_ORDER,
    SEQUENCE_FRAMES,
    deduplicate_frames,
    has_hand,
    camera_window,
)
from tallyworks.sources.workspace import materialize

START = "start"


def get_captured_frames(frames: DataFrame) -> DataFrame:
    """Return one row per started recording and captured frame, with IDs and labels but no coordinates.

    ``clip_id``, ``gesture`` and ``started_at`` come from the frame at which the countdown ended, which is step 0.
    """
    frame_metadata = deduplicate_frames(
        frames, "gesture", "key_press", (~has_hand()).alias("is_gap")
    )
    clip = F.struct(
        F.col("frame_id").alias("clip_id"),
        "gesture",
        F.col("captured_at").alias("started_at"),
    )
    clip_start = F.when(F.col("key_press") == START, clip)
    clip_frames = assign_rows_to_clips(
        frame_metadata,
        camera_window(frames),
        F.col("is_gap"),
        clip_start,
        SEQUENCE_FRAMES,
    )
    return materialize(clip_frames.select("*", "clip.*").drop("clip"))


def get_complete_clips(captured_frames: DataFrame) -> DataFrame:
    """Return the labelled recordings that captured all their frames, with their completion timestamps."""
    last_frames = captured_frames.filter(
        (F.col("step") == SEQUENCE_FRAMES) & F.col("gesture").isNotNull()
    )
    return last_frames.select(
        "clip_id",
        CAMERA_COL,
        "gesture",
        "started_at",
        F.col("captured_at").alias("completed_at"),
    )


def with_sequence(
    clips: DataFrame, captured_frames: DataFrame, frames: DataFrame
) -> DataFrame:
    """Add each clip's ``sequence``: the coordinates of its 30 frames.

    The partition key ``take`` is a clip's camera and start hour. Only frames within a key's time range are
    shuffled, and a single shuffle covers matching frames to steps, deduplicating them and grouping them by clip.
    """
    sort_key = F.struct(*FRAME_ORDER)
    camera_hour = _camera_hour("captured_at")
    steps = captured_frames.filter(F.col("step") > 0).withColumn(
        "take", _camera_hour("started_at")
    )
    time_ranges = steps.groupBy(camera_hour.alias("hour"), "take").agg(
        F.min(sort_key).alias("first"), F.max(sort_key).alias("last")
    )
    candidate_frames = frames.withColumn("hour", camera_hour).join(
        broadcast_if_small(time_ranges), "hour"
    )
    frames_in_range = candidate_frames.filter(
        sort_key.between(F.col("first"), F.col("last"))
    )
    coordinates = frames_in_range.select(
        "take", "frame_id", flatten_points(F.col("landmarks")).alias("hand")
    )

    clip_metadata = clips.select(
        "clip_id", F.struct("clip_id", *clips.drop("clip_id").columns).alias("clip")
    )
    frame_assignments = steps.join(clip_metadata, "clip_id").select(
        "take", "frame_id", F.struct("clip", "step").alias("use")
    )
    by_frame = (
        union_all([coordinates, frame_assignments])
        .repartition("take")
        .groupBy("take", "frame_id")
    )
    unique_frames = by_frame.agg(
        F.first("hand", ignorenulls=True).alias("hand"),
        F.collect_list("use").alias("uses"),
    )
    clip_frames = unique_frames.select("take", "hand", F.inline("uses"))
    sequence = collect_in_order("hand", "step").alias("sequence")
    return (
        clip_frames.groupBy("take", "clip").agg(sequence).select("clip.*", "sequence")
    )


def build_numbered_clips(frames: DataFrame) -> DataFrame:
    """Return complete clips with their ``sequence`` and a zero-based ``sample_no`` per gesture, in recording order."""
    captured_frames = get_captured_frames(frames)
    clips = running(
        get_complete_clips(captured_frames),
        ["gesture"],
        ["started_at", "clip_id"],
        sample_no=row_number(first=0),
    )
    return with_sequence(clips.drop("completed_at"), captured_frames, frames)


def split_clips(clips: DataFrame) -> DataFrame:
    """Return ``clip_id``, ``gesture`` and ``data_split`` for a deterministic 70/30 train/test split."""
    return random_split(clips.select("clip_id", "gesture"), "clip_id", test_percent=30)


def split_and_encode_clips(frames: DataFrame) -> DataFrame:
    """Apply :func:`split_clips` to the complete clips and encode each gesture as a class index and one-hot array."""
    clip_splits = split_clips(get_complete_clips(get_captured_frames(frames)))
    encoded = encode_labels(
        clip_splits, "gesture", build_class_table(clip_splits, "gesture")
    )
    return encoded.select("clip_id", "gesture", "class_index", "one_hot", "data_split")


def _camera_hour(timestamp_col: str) -> Column:
    return F.struct(CAMERA_COL, F.date_trunc("hour", timestamp_col).alias("hour"))
