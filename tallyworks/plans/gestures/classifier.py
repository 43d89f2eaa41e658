"""Gesture classifier: a small neural network trained on hand shape and trajectory features."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.tensors import to_list_array, to_tensor
from tallyworks.models.perceptron import Perceptron, fit_incrementally
from tallyworks.operators.joins import lookup_join
from tallyworks.operators.labels import build_class_table
from tallyworks.plans.gestures.clips import (
    get_captured_frames,
    get_complete_clips,
    split_clips,
    with_sequence,
)
from tallyworks.plans.gestures.frames import (
    HAND_LANDMARK_COUNT,
    SEQUENCE_FRAMES,
    SEQUENCE_SHAPE,
)
from tallyworks.plans.gestures.windows import map_windows
from tallyworks.session import overridden
from tallyworks.sources.workspace import materialize

TRAINING_STEPS = 20

# Number of equal periods for average pooling over time. Hand shape changes more slowly than the trajectory.
_SHAPE_PERIODS, _PATH_PERIODS = 2, 10

# Limit Arrow batches to about 2 MB of clips. Spark's default exceeds 60 MB, and a worker holds several copies.
_SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxRecordsPerBatch": "256"}


class GestureDataset(NamedTuple):
    """Train and test splits (``clip_id``, ``gesture``, ``inputs``) and the class table covering both."""

    train: DataFrame
    test: DataFrame
    classes: DataFrame


def summarize(sequences: np.ndarray) -> np.ndarray:
    """Extract translation- and scale-invariant features from a batch of landmark sequences."""
    batch_size = len(sequences)
    landmarks = np.nan_to_num(sequences).reshape(
        batch_size, SEQUENCE_FRAMES, HAND_LANDMARK_COUNT, 3
    )
    poses = landmarks.reshape(
        batch_size, _SHAPE_PERIODS, -1, HAND_LANDMARK_COUNT, 3
    ).mean(axis=2, dtype=np.float64)
    hand_shape = (poses - poses[:, :, :1]).reshape(batch_size, -1)
    wrist = (
        landmarks[:, :, 0]
        .reshape(batch_size, _PATH_PERIODS, -1, 3)
        .mean(axis=2, dtype=np.float64)
    )
    trajectory = (wrist - wrist.mean(axis=1, keepdims=True)).reshape(batch_size, -1)
    hand_size = np.sqrt(np.square(hand_shape).mean(axis=1, keepdims=True))
    return np.hstack([hand_shape, trajectory, wrist.std(axis=1)]) / np.where(
        hand_size > 0, hand_size, 1
    )


def build_dataset_from_frames(frames: DataFrame) -> GestureDataset:
    """Extract clips from a landmark log, split them into train and test sets, and compute their features."""
    captured_frames = get_captured_frames(frames)
    return _build_dataset(
        with_sequence(
            split_clips(get_complete_clips(captured_frames)), captured_frames, frames
        )
    )


def build_dataset_from_files(loaded_files: DataFrame) -> GestureDataset:
    """Build train and test features from the readable array files, using each relative path as the clip ID."""
    clip_id = F.substring_index("path", "/", -2).alias("clip_id")
    clips = materialize(
        loaded_files.select(
            clip_id, F.col("label").alias("gesture"), "sequence"
        ).dropna()
    )
    return _build_dataset(split_clips(clips).join(clips.drop("gesture"), "clip_id"))


def fit_classifier(dataset: GestureDataset) -> Perceptron:
    """Fit a classifier on the training split only."""
    return next(
        fit_incrementally(dataset.train, "gesture", dataset.classes, TRAINING_STEPS)
    )


def classify_frames(frames: DataFrame, model: Perceptron) -> DataFrame:
    """Add ``predicted``: the top-scoring class for the window ending at each frame, or null if there is none."""
    predictions = model.predict(map_windows(frames, summarize, "inputs")).select(
        "frame_id", "predicted"
    )
    with overridden(frames.sparkSession, _SMALL_ARROW_BATCH_CONF):
        return lookup_join(frames, materialize(predictions), ["frame_id"])


def _build_dataset(clips: DataFrame) -> GestureDataset:
    @F.arrow_udf("array<double>")
    def extract_features(sequences: pa.Array) -> pa.Array:
        return to_list_array(summarize(to_tensor(sequences, *SEQUENCE_SHAPE)))

    with overridden(clips.sparkSession, _SMALL_ARROW_BATCH_CONF):
        examples = materialize(
            clips.withColumn("inputs", extract_features("sequence")).drop("sequence")
        )
    train, test = (
        examples.filter(F.col("data_split") == split).drop("data_split")
        for split in ("train", "test")
    )
    return GestureDataset(train, test, build_class_table(examples, "gesture"))
