"""Tests for gesture windows, clips, phrases and the classifier."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyworks.models.perceptron import Perceptron
from tallyworks.plans.gestures import jobs, phrases, queries, sql
from tallyworks.plans.gestures.classifier import summarize
from tallyworks.plans.gestures.windows import predict_windows
from tallyworks.plans.sentences import jobs as sentences
from tallyworks.sources.tables import read_table
from tallyworks.sources.versions import VersionedDirectory
from tallyworks.streaming import gestures as streams
from tests import brute_force, odd_rows
from tests.support import (
    append_parquet_file,
    assert_matches_sql,
    assert_rows_equal,
    capture_checkpoints,
    collect_validated_rows,
    read_rows,
)

BRUTE_FORCE_CASES = {
    queries.gesture_clips_record: "clips",
    queries.gesture_windows: "windows",
    queries.gesture_debounce: "debounce",
    queries.gesture_phrases: "phrases",
    queries.gesture_live_words: "live_words",
}
STREAMING_CASES = {
    streams.maintain_windows: "windows",
    streams.maintain_clips: "clips",
    streams.maintain_phrases: "phrases",
}


@pytest.fixture(scope="module")
def training(spark, tables, tmp_path_factory):
    model_dir = str(tmp_path_factory.mktemp("model"))
    return model_dir, jobs.train(spark, tables, model_dir).collect()


@pytest.mark.parametrize("query", BRUTE_FORCE_CASES)
def test_query_with_split_keys_matches_brute_force(
    spark, odd_tables, split_everything, query
):
    expected = brute_force.compute_gesture_results(
        read_rows(odd_tables, "hand_frames")
    )[BRUTE_FORCE_CASES[query]]
    assert len(expected) > 3
    assert_rows_equal(query(spark, odd_tables).drop("sample_no"), expected)


@pytest.mark.parametrize("job", STREAMING_CASES)
def test_stream_resumes_and_handles_late_frames(spark, tmp_path, job):
    ingested_frames = []
    for frames in odd_rows.split_into_arrival_batches(
        odd_rows.hand_frames(seed=1), "captured_at", 3
    ):
        ingested_frames += frames
        append_parquet_file(tmp_path, "hand_frames", frames)
        assert_rows_equal(
            job(spark, str(tmp_path), str(tmp_path / "out")),
            brute_force.compute_gesture_results(ingested_frames)[STREAMING_CASES[job]],
        )


def test_predict_windows_accepts_custom_model(spark, odd_tables):
    def stub_model(windows):
        is_rising = windows[:, -1, 5] > windows[:, 0, 5]
        return np.where(is_rising[:, None], [0.25, 0.75], [0.5, 0.5])

    windows = brute_force.compute_gesture_results(read_rows(odd_tables, "hand_frames"))[
        "windows"
    ]
    expected = [
        (*row[:2], *(("up", 0.75) if row[3][-1][5] > row[3][0][5] else ("tie", 0.5)))
        for row in windows
    ]
    assert_rows_equal(
        predict_windows(
            read_table(spark, odd_tables, "hand_frames"), stub_model, ["tie", "up"]
        ),
        expected,
    )


def test_summarize_is_translation_and_scale_invariant():
    sequences = np.random.default_rng(0).random((4, 30, 63))
    np.testing.assert_allclose(
        summarize(3 * sequences + 0.5), summarize(sequences), atol=1e-12
    )
    assert not summarize(np.zeros((1, 30, 63))).any()


def test_held_out_accuracy_and_report(spark, tables, training, tmp_path):
    model_dir, predictions = training
    accuracy = np.mean([row.predicted == row.gesture for row in predictions])
    assert accuracy >= 0.7 and all(0 < row.probability <= 1 for row in predictions)

    report = jobs.evaluate(spark, tables, model_dir, str(tmp_path)).collect()
    assert report[-1].support == len(predictions)
    assert report[-1].recall == pytest.approx(accuracy) == report[-1].overall_accuracy
    assert spark.read.csv(str(tmp_path / "report.csv"), header=True).count() == len(
        report
    )
    assert (
        spark.read.csv(str(tmp_path / "confusion_matrix.csv"), header=True).count()
        == (len(report) - 2) ** 2
    )


def test_exported_clips_can_be_loaded_and_used_for_training(spark, tables, tmp_path):
    export_dir = str(tmp_path / "tree")
    jobs.export_clips(spark, tables, export_dir)
    (tmp_path / "tree" / "000000" / "go" / "notes.txt").write_text("not a clip")
    expected_sql = (
        f"SELECT gesture, sample_no, sequence FROM ({sql.GESTURE_CLIPS_RECORD})"
    )
    assert_matches_sql(
        jobs.load_clips(spark, export_dir, str(tmp_path)).drop("class_index"),
        expected_sql,
        tables,
    )
    (rejected,) = spark.read.csv(str(tmp_path / "rejected.csv"), header=True).collect()
    assert rejected.path.endswith("go/notes.txt")
    predictions = jobs.train(spark, export_dir, str(tmp_path / "model")).collect()
    assert np.mean([row.predicted == row.gesture for row in predictions]) >= 0.7


def test_early_stopping_keeps_the_most_accurate_epoch(spark, tables, tmp_path):
    history = jobs.train_by_epochs(spark, tables, str(tmp_path / "model")).collect()
    losses = [row.val_loss for row in history]
    accuracies = [row.val_accuracy for row in history]
    assert [row.epoch for row in history] == list(
        range(1, min(50, np.argmin(losses) + 6) + 1)
    )
    assert [row.epoch for row in history if row.is_best] == [
        np.argmax(accuracies) + 1
    ] and max(accuracies) >= 0.6
    report_df = jobs.evaluate(spark, tables, str(tmp_path / "model"), str(tmp_path))
    assert report_df.first().overall_accuracy == pytest.approx(max(accuracies))


def test_transcript_matches_saved_model_predictions(spark, small_tables, training):
    frames = read_rows(small_tables, "hand_frames")
    windows = brute_force.compute_gesture_results(frames)["windows"]
    features = summarize(
        np.array([row[3] for row in windows], dtype=np.float32)
    ).tolist()
    features_df = spark.createDataFrame(
        zip([row[0] for row in windows], features, strict=True), ["frame_id", "inputs"]
    )
    predictions = dict(
        Perceptron.load(spark, training[0])
        .predict(features_df)
        .select("frame_id", "predicted")
        .collect()
    )

    transcript_df = jobs.transcribe(spark, small_tables, training[0])
    expected = brute_force.compute_gesture_results(frames, predictions)
    assert_rows_equal(
        transcript_df.select("frame_id", "camera_id", "words", "prompt"),
        expected["phrases"],
    )
    assert_rows_equal(
        transcript_df.select("frame_id", "window_count", "window_labels"),
        expected["traces"],
    )
    assert transcript_df.filter(F.col("words") != "").count() > 0


def test_gesture_partitions_have_no_stale_or_duplicate_clips(spark, tmp_path):
    default_landmarks = [{"x": 0.0, "y": 0.0, "z": 0.0}] * 21

    def make_frame(camera_id, step, gesture, landmarks=default_landmarks):
        captured_at = odd_rows.START + dt.timedelta(seconds=step)
        key_press = None if step else "start"
        metadata = {
            "frame_id": 1000 * camera_id + step,
            "camera_id": camera_id,
            "captured_at": captured_at,
        }
        return metadata | {
            "landmarks": landmarks,
            "gesture": gesture,
            "key_press": key_press,
        }

    def make_recording(camera_id, gesture):
        return [make_frame(camera_id, step, gesture) for step in range(0, 62, 2)]

    append_parquet_file(
        tmp_path,
        "hand_frames",
        make_recording(1, "go") + make_recording(2, "go") + make_recording(3, "a/b 5%"),
    )
    append_parquet_file(tmp_path, "hand_frames", make_recording(4, "at"))
    append_parquet_file(
        tmp_path,
        "hand_frames",
        [
            make_frame(1, 5, "go"),
            make_frame(2, 5, "go", None),
            make_frame(3, 5, None, None),
        ],
    )
    clips_df = streams.maintain_clips(
        spark, str(tmp_path), str(tmp_path / "out"), files_per_batch=1
    )
    assert_rows_equal(clips_df.select("clip_id"), [(1000,), (4000,)])
    snapshot_df = spark.read.parquet(
        VersionedDirectory(spark, str(tmp_path / "out" / "clips")).latest()
    )
    assert_rows_equal(
        snapshot_df.select("folder", "clip_id"), [("go", 1000), ("at", 4000)]
    )


def test_camera_without_flush_does_not_skew_partitions(
    spark, split_everything, monkeypatch
):
    columns = (
        "1L AS camera_id",
        "timestamp_ntz'2023-01-01' AS captured_at",
        "string(NULL) AS key_press",
    )
    frames_df = spark.range(3000).selectExpr(
        *columns, "id AS frame_id", "string(id div 6 % 3) AS predicted"
    )
    checkpoints = capture_checkpoints(monkeypatch, spark)
    assert_rows_equal(phrases.live_words(frames_df, shown=3), [(1, 500, "2 0 1")])
    chunks_per_partition = [
        row["count"]
        for row in checkpoints[-1].groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(chunks_per_partition) < sum(chunks_per_partition) / 3


def test_streaming_translation_matches_batch_with_late_frames(
    spark, small_tables, training, tmp_path
):
    wording_model_dir = str(tmp_path / "wording")
    output_dir = str(tmp_path / "out")
    sentences.train(spark, small_tables, wording_model_dir)
    for frames in odd_rows.split_into_arrival_batches(
        read_rows(small_tables, "hand_frames"), "captured_at", 3
    ):
        append_parquet_file(tmp_path, "hand_frames", frames)
        translated_df = streams.translate(
            spark, str(tmp_path), training[0], wording_model_dir, output_dir
        )
    jobs.transcribe(spark, small_tables, training[0]).write.parquet(
        str(tmp_path / "transcript")
    )
    assert_rows_equal(
        translated_df,
        sentences.generate(
            spark, str(tmp_path / "transcript"), wording_model_dir
        ).collect(),
    )


def test_classifier_queries_use_same_test_set(spark, small_tables):
    schema = "clip_id bigint, gesture string, predicted string, probability double"
    clips = collect_validated_rows(
        queries.gesture_classifier_train(spark, small_tables), schema, "clip_id"
    )
    schema = """
        row_type string, label string, precision double, recall double, f1 double, support bigint,
        overall_accuracy double"""
    report = collect_validated_rows(
        queries.gesture_classifier_evaluate(spark, small_tables),
        schema,
        "row_type",
        "label",
    )
    assert report[-1][-2:] == (
        len(clips),
        pytest.approx(np.mean([row.predicted == row.gesture for row in clips])),
    )
    schema = """
        epoch int, train_clips bigint, test_clips bigint, train_loss double, val_loss double, val_accuracy double,
        is_best boolean"""
    history = collect_validated_rows(
        queries.gesture_training_epochs(spark, small_tables), schema, "epoch"
    )
    assert sum(row.is_best for row in history) == 1 and {
        row.test_clips for row in history
    } == {len(clips)}


def test_translation_query_adds_sentences_to_batch_phrases(spark, small_tables):
    schema = "frame_id bigint, camera_id bigint, window_count bigint, window_labels array<string>, words string"
    transcript = collect_validated_rows(
        queries.gesture_to_phrase(spark, small_tables),
        f"{schema}, prompt string",
        "frame_id",
    )
    schema += ", prompt string, sentence string"
    translated = collect_validated_rows(
        queries.gesture_translate_stream(spark, small_tables), schema, "frame_id"
    )
    assert_rows_equal([row[:-1] for row in translated], transcript)
    assert all(row.window_count == len(row.window_labels) for row in translated)
    assert all(bool(row.words) == bool(row.sentence) for row in translated)
