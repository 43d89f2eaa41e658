"""Sliding 30-frame windows used as input to a gesture classifier."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.arrays import top_class_columns
from tallyworks.operators.sequences import (
    map_sequences,
    sliding_sequences,
    build_overlapping_chunks,
)
from tallyworks.plans.gestures.frames import (
    CAMERA_COL,
    SEQUENCE_FRAMES,
    SEQUENCE_SHAPE,
    extract_hand_landmarks,
    camera_window,
)

WindowFunction = Callable[[np.ndarray], np.ndarray]


def build_sliding_windows(frames: DataFrame) -> DataFrame:
    """Return one row per gap-free window of 30 consecutive frames from the same camera, with its ``sequence``."""
    return sliding_sequences(_build_frame_segments(frames), SEQUENCE_FRAMES).select(
        "last.frame_id",
        CAMERA_COL,
        "last.captured_at",
        F.col("first.frame_id").alias("first_frame_id"),
        "sequence",
    )


def map_windows(frames: DataFrame, func: WindowFunction, output_col: str) -> DataFrame:
    """Apply ``func`` to n x 30 x 63 batches of windows and return each window's result in ``output_col``."""
    results = map_sequences(_build_frame_segments(frames), SEQUENCE_SHAPE, func)
    return results.select(
        "last.frame_id", CAMERA_COL, F.col("result").alias(output_col)
    )


def predict_windows(
    frames: DataFrame, model: WindowFunction, classes: Sequence[str]
) -> DataFrame:
    """Predict the top class for each window. ``model`` must be picklable and return one probability per class."""
    scored = map_windows(frames, model, "probabilities")
    return scored.withColumns(top_class_columns(F.col("probabilities"), classes)).drop(
        "probabilities"
    )


def _build_frame_segments(frames: DataFrame) -> DataFrame:
    return build_overlapping_chunks(
        extract_hand_landmarks(frames), camera_window(frames), "hand", SEQUENCE_FRAMES
    )
