"""Sign language queries. Each reads from a folder containing the ``hand_frames`` table.

Queries that need a saved classifier train one first, so each can run independently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyworks.models.perceptron import Perceptron
from tallyworks.plans.gestures import jobs, phrases
from tallyworks.plans.gestures.classifier import (
    build_dataset_from_frames,
    fit_classifier,
)
from tallyworks.plans.gestures.clips import split_and_encode_clips
from tallyworks.plans.gestures.frames import device_prediction, deduplicate_frames
from tallyworks.plans.gestures.windows import build_sliding_windows
from tallyworks.plans.sentences import jobs as sentences
from tallyworks.sources.tables import read_table
from tallyworks.sources.workspace import new_scratch_path
from tallyworks.streaming import gestures as streams


def gesture_clips_record(spark: SparkSession, folder: str) -> DataFrame:
    """Write the labelled 30-frame clips, partitioned by gesture, and return the stored rows."""
    return jobs.record_clips(spark, folder, new_scratch_path(spark, "clips"))


def gesture_clips_split(spark: SparkSession, folder: str) -> DataFrame:
    """Return each clip's encoded label and train/test assignment."""
    return split_and_encode_clips(_read_frames(spark, folder))


def gesture_classifier_train(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a classifier on the training clips and return its predictions on the test clips."""
    return jobs.train(spark, folder, new_scratch_path(spark, "gesture-model"))


def gesture_training_epochs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the per-epoch history of a training run with early stopping."""
    return jobs.train_by_epochs(spark, folder, new_scratch_path(spark, "gesture-model"))


def gesture_classifier_evaluate(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save a classifier, then return its classification report on the test clips."""
    output = new_scratch_path(spark, "gesture-model")
    dataset = build_dataset_from_frames(_read_frames(spark, folder))
    fit_classifier(dataset).save(spark, f"{output}/model")
    return jobs.write_evaluation(
        Perceptron.load(spark, f"{output}/model"), dataset, output
    )


def gesture_to_phrase(spark: SparkSession, folder: str) -> DataFrame:
    """Transcribe raw frames into phrases with the trained classifier."""
    return jobs.transcribe(spark, folder, _get_classifier_path(spark, folder))


def gesture_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Return all 30-frame sliding windows."""
    return build_sliding_windows(_read_frames(spark, folder)).drop("captured_at")


def gesture_debounce(spark: SparkSession, folder: str) -> DataFrame:
    """Debounce the on-device predictions and return the emitted words."""
    return phrases.get_debounced_words(
        phrases.debounce_frames(_read_predicted_frames(spark, folder))
    )


def gesture_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Return the words and prompt for each flush."""
    return phrases.phrases(_read_predicted_frames(spark, folder))


def sentence_generate(spark: SparkSession, folder: str) -> DataFrame:
    """Generate a sentence for each flushed phrase and held-out pair, after training on the remaining ``sign_pairs``."""
    output = new_scratch_path(spark, "sentences")
    sentences.train(spark, folder, f"{output}/model")
    return sentences.generate_and_score_sentences(
        spark, gesture_phrases(spark, folder), folder, f"{output}/model", output
    )


def gesture_live_words(spark: SparkSession, folder: str) -> DataFrame:
    """Return each camera's last ten unflushed words."""
    return phrases.live_words(_read_predicted_frames(spark, folder))


def gesture_windows_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all frames and return the stored sliding windows."""
    return streams.maintain_windows(spark, folder, new_scratch_path(spark, "windows"))


def gesture_clips_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all frames and return the stored clips."""
    return streams.maintain_clips(spark, folder, new_scratch_path(spark, "clips"))


def gesture_phrases_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all frames and return the stored phrases."""
    return streams.maintain_phrases(spark, folder, new_scratch_path(spark, "phrases"))


def gesture_translate_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all raw frames through the trained gesture and sentence models and return the stored sentences."""
    output = new_scratch_path(spark, "translation")
    sentences.train(spark, folder, f"{output}/model")
    return streams.translate(
        spark, folder, _get_classifier_path(spark, folder), f"{output}/model", output
    )


def _get_classifier_path(spark: SparkSession, folder: str) -> str:
    model_path = new_scratch_path(spark, "gesture-model")
    fit_classifier(build_dataset_from_frames(_read_frames(spark, folder))).save(
        spark, model_path
    )
    return model_path


def _read_frames(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "hand_frames")


def _read_predicted_frames(spark: SparkSession, folder: str) -> DataFrame:
    return _read_frames(spark, folder).select("*", device_prediction())
