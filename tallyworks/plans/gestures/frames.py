"""Helpers for the landmark log, which has one row per detected hand, or per image if no hand was detected."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.arrays import argmax_label, flatten_points, is_complete
from tallyworks.operators.running import SplitWindow

CAMERA_COL = "camera_id"
FRAME_ORDER = ["captured_at", "frame_id"]

HAND_LANDMARK_COUNT = 21
SEQUENCE_FRAMES = 30
SEQUENCE_SHAPE = (SEQUENCE_FRAMES, 3 * HAND_LANDMARK_COUNT)

# Class labels of the on-device model, in the same order as the logged scores.
DEVICE_CLASSES = ("12", "at", "friend", "go", "i", "my", "school", "you")


def camera_window(frames: DataFrame) -> SplitWindow:
    """Return a window partitioned by camera and ordered by capture time and frame ID."""
    return SplitWindow.fit(frames, [CAMERA_COL], FRAME_ORDER)


def deduplicate_frames(frames: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the camera, capture time, frame ID and given columns, and deduplicate re-sent frames."""
    return frames.select(CAMERA_COL, *FRAME_ORDER, *columns).distinct()


def has_hand() -> Column:
    """Return whether the frame has a complete set of hand landmarks; any other frame is a gap. Never null."""
    has_x, has_y, has_z = (
        is_complete(F.col("landmarks")[axis], HAND_LANDMARK_COUNT) for axis in "xyz"
    )
    return has_x & has_y & has_z


def extract_hand_landmarks(frames: DataFrame) -> DataFrame:
    """Flatten each row's landmarks into a ``hand`` array of interleaved x, y and z values, or null for a gap."""
    hand = F.when(has_hand(), flatten_points(F.col("landmarks")))
    return frames.select(CAMERA_COL, *FRAME_ORDER, hand.alias("hand"))


def device_prediction() -> Column:
    """Return the on-device model's top-scoring class, or null if its scores are missing or invalid."""
    return argmax_label(F.col("scores"), DEVICE_CLASSES).alias("predicted")
