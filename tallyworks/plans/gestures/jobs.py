"""Gesture recognition jobs.

``source`` is a folder containing the ``hand_frames`` table. Training and evaluation also accept a directory tree
of ``.npy`` clips.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.models.perceptron import Perceptron, train_with_early_stopping
from tallyworks.operators.labels import build_class_table, with_class_index
from tallyworks.operators.metrics import (
    classification_report,
    confusion_matrix,
    outcome_counts,
)
from tallyworks.plans.gestures.classifier import (
    GestureDataset,
    classify_frames,
    build_dataset_from_frames,
    build_dataset_from_files,
    fit_classifier,
)
from tallyworks.plans.gestures.clips import build_numbered_clips
from tallyworks.plans.gestures.frames import SEQUENCE_SHAPE
from tallyworks.plans.gestures.phrases import phrases
from tallyworks.sources import files
from tallyworks.sources.csv import write_csv
from tallyworks.sources.labelled import (
    load_array_files,
    write_array_files,
    write_by_label,
)
from tallyworks.sources.tables import create_local_df, read_table, table_path
from tallyworks.sources.workspace import materialize

log = logging.getLogger(__name__)

_HISTORY_SCHEMA = """
    epoch int, train_clips bigint, test_clips bigint, train_loss double, val_loss double, val_accuracy double,
    is_best boolean"""


def record_clips(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Extract labelled clips from the landmark log and write them to Parquet, partitioned by gesture."""
    return write_by_label(
        build_numbered_clips(_read_frames(spark, source)), f"{output}/clips", "gesture"
    )


def export_clips(spark: SparkSession, source: str, root: str) -> None:
    """Extract labelled clips from the landmark log and write each to <gesture>/sample_<number>.npy.

    Each export creates a new numbered version under the root. Loading the root reads the latest complete version.
    """
    file_count = write_array_files(
        build_numbered_clips(_read_frames(spark, source)),
        root,
        "gesture",
        SEQUENCE_SHAPE,
    )
    log.info("Wrote %d array files", file_count)


def load_clips(spark: SparkSession, root: str, output: str) -> DataFrame:
    """Load a tree of .npy clips with encoded labels. Files that hold no clip are listed in rejected.csv."""
    loaded_files = materialize(load_array_files(spark, root, SEQUENCE_SHAPE))
    write_csv(
        loaded_files.select("path", F.col("problem").alias("reason")).dropna(),
        f"{output}/rejected.csv",
    )
    valid_clips = loaded_files.filter(F.col("problem").isNull())
    indexed_clips = with_class_index(
        valid_clips, "label", build_class_table(valid_clips, "label")
    )
    return indexed_clips.select(
        F.col("label").alias("gesture"), "sample_no", "class_index", "sequence"
    )


def train(spark: SparkSession, source: str, model: str) -> DataFrame:
    """Train and save the gesture classifier, then return the saved model's predictions on the held-out clips."""
    dataset = _load_dataset(spark, source)
    fit_classifier(dataset).save(spark, model)
    return Perceptron.load(spark, model).predict(dataset.test)


def train_by_epochs(spark: SparkSession, source: str, model: str) -> DataFrame:
    """Train the gesture classifier with early stopping, save the most accurate checkpoint, and return the history."""
    dataset = _load_dataset(spark, source)
    history = train_with_early_stopping(
        dataset.train, dataset.test, "gesture", dataset.classes, model
    )
    best_entry = max(history, key=lambda entry: entry.val_accuracy)
    split_sizes = dataset.train.count(), dataset.test.count()
    rows = [
        (epoch, *split_sizes, *metrics, epoch == best_entry.epoch)
        for epoch, *metrics in history
    ]
    return create_local_df(spark, _HISTORY_SCHEMA, rows)


def evaluate(spark: SparkSession, source: str, model: str, output: str) -> DataFrame:
    """Measure the saved classifier on the held-out clips; write report.csv and confusion_matrix.csv."""
    return write_evaluation(
        Perceptron.load(spark, model), _load_dataset(spark, source), output
    )


def write_evaluation(
    model: Perceptron, dataset: GestureDataset, output: str
) -> DataFrame:
    """Evaluate an already loaded model on the dataset's test split, writing the same reports as :func:`evaluate`."""
    matrix = confusion_matrix(
        outcome_counts(model.predict(dataset.test), "gesture", "predicted"),
        dataset.classes,
    )
    report = materialize(classification_report(matrix))
    write_csv(report, f"{output}/report.csv")
    write_csv(matrix.orderBy("truth", "predicted"), f"{output}/confusion_matrix.csv")
    return report


def transcribe(spark: SparkSession, source: str, model: str) -> DataFrame:
    """Convert raw frames to phrases with the saved classifier: window, classify, debounce, edit and flush."""
    return phrases(
        classify_frames(_read_frames(spark, source), Perceptron.load(spark, model)),
        traced=True,
    )


def _read_frames(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "hand_frames")


def _load_dataset(spark: SparkSession, source: str) -> GestureDataset:
    if files.exists(spark, table_path(source, "hand_frames")):
        return build_dataset_from_frames(_read_frames(spark, source))
    return build_dataset_from_files(load_array_files(spark, source, SEQUENCE_SHAPE))
