"""Tests for shuffle, scheduling and memory costs in training and streaming. All frames and pairs are synthetic."""

import re

import numpy as np
import pytest
from tallyworks.models.wording import WordingModel
from tallyworks.operators.joins import BROADCAST_ROWS_SETTING
from tallyworks.plans.gestures import classifier
from tallyworks.plans.gestures import queries as gestures
from tallyworks.sources.tables import read_table, table_path
from tallyworks.streaming import gestures as streams
from tallyworks.streaming.sinks import BatchLog
from tests import brute_force
from tests.support import assert_rows_equal, capture_checkpoints, read_rows, settings


@pytest.fixture
def shuffles_of(spark, capsys, monkeypatch):
    """Lower the broadcast limit and yield a function listing each shuffle's columns for a result and its checkpoints."""
    checkpoints = capture_checkpoints(monkeypatch, spark)

    def get_shuffle_columns(result_df):
        exchange_inputs = []
        for df in [*checkpoints, result_df]:
            capsys.readouterr()
            df.select("*").explain("formatted")
            exchange_inputs += re.findall(
                r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
            )
        checkpoints.clear()
        return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]

    with settings(
        spark,
        {"spark.sql.autoBroadcastJoinThreshold": "-1", BROADCAST_ROWS_SETTING: "60"},
    ):
        yield get_shuffle_columns


def test_clips_shuffle_coordinates_once(spark, odd_tables, shuffles_of):
    dataset = classifier.build_dataset_from_frames(
        read_table(spark, odd_tables, "hand_frames")
    )
    assert (
        sum(
            bool(columns & {"landmarks", "hand"})
            for columns in shuffles_of(dataset.train)
        )
        == 1
    )
    expected = brute_force.compute_gesture_results(
        read_rows(odd_tables, "hand_frames")
    )["clips"]
    assert dataset.train.count() + dataset.test.count() == len(expected)


def test_windows_with_split_keys_shuffle_once(
    spark, odd_tables, split_everything, capsys
):
    windows_df = gestures.gesture_windows(spark, odd_tables)
    windows_df.explain()
    plan = capsys.readouterr().out
    assert "_window_slice" in plan and plan.count("hashpartitioning") == 1
    assert_rows_equal(
        windows_df,
        brute_force.compute_gesture_results(read_rows(odd_tables, "hand_frames"))[
            "windows"
        ],
    )


def test_get_latest_frames_does_not_shuffle_landmarks(spark, odd_tables, shuffles_of):
    latest_df = streams._get_latest_frames(
        read_table(spark, odd_tables, "hand_frames"), 29
    )
    assert not any("landmarks" in columns for columns in shuffles_of(latest_df))
    sort_keys_by_camera = {}
    for frame in read_rows(odd_tables, "hand_frames"):
        sort_keys_by_camera.setdefault(frame["camera_id"], set()).add(
            (frame["captured_at"], frame["frame_id"])
        )
    expected = [
        sort_key
        for sort_keys in sort_keys_by_camera.values()
        for sort_key in sorted(sort_keys)[-29:]
    ]
    assert_rows_equal(latest_df.select("captured_at", "frame_id"), expected)


def test_batch_write_partitions_by_bucket_without_sorting(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), "id")
    log.write(0, spark.range(100))
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    plan = (
        spark._jsparkSession.sharedState()
        .statusStore()
        .executionsList()
        .last()
        .physicalPlanDescription()
    )
    assert "WriteFiles" in plan and "Sort" not in plan
    assert_rows_equal(log.read_batch(0), [(row_id,) for row_id in range(100)])
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


@pytest.fixture
def pairs(spark):
    rows = [("we go park", "We go to the park.")] * 3 + [
        ("dog go home", "The dog goes home.")
    ]
    return spark.createDataFrame(rows, "input string, target string")


def test_wording_inference_does_not_shuffle_exploded_features(
    spark, pairs, shuffles_of, tmp_path
):
    WordingModel.fit(pairs).save(str(tmp_path))
    input_df = spark.createDataFrame(
        [("dog go park",), *((f"we go place{n}",) for n in range(40))], "words string"
    )
    sentences_df = WordingModel.load(spark, str(tmp_path)).with_sentence(
        input_df, input_df.words
    )
    assert not any({"id", "clue"} <= columns for columns in shuffles_of(sentences_df))
    assert dict(sentences_df.collect())["we go place7"] == "We go to the place7."


def test_wording_fit_shuffles_features_once_and_never_aligned_words(pairs, shuffles_of):
    rules_df = WordingModel.fit(pairs).rules
    shuffles = shuffles_of(rules_df)
    assert sum("clue" in columns for columns in shuffles) == 1
    assert not any(columns & {"place", "rank", "piece"} for columns in shuffles)
    assert_rows_equal(
        rules_df.filter("clue = 'word1\tgo'"), [("kept", "word1\tgo", "true", 4 / 4.5)]
    )


@pytest.mark.parametrize(
    "query",
    [
        gestures.gesture_classifier_evaluate,
        gestures.gesture_training_epochs,
        gestures.gesture_classifier_train,
    ],
)
def test_worker_clip_batch_size_is_bounded(spark, tmp_path, monkeypatch, query):
    def summarize_with_batch_limit(sequences):
        if len(sequences) > 256:
            raise MemoryError(f"{len(sequences)} clips at once")
        return np.zeros((len(sequences), 2))

    spark.range(600 * 31).selectExpr(
        "id AS frame_id",
        "1L AS camera_id",
        "timestamp_ntz'2024-01-01' AS captured_at",
        "array_repeat(named_struct('x', 0F, 'y', 0F, 'z', 0F), 21) AS landmarks",
        "string(id % 2) AS gesture",
        "if(id % 31 = 0, 'start', NULL) AS key_press",
    ).write.parquet(table_path(str(tmp_path), "hand_frames"))
    monkeypatch.setattr(classifier, "summarize", summarize_with_batch_limit)
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        assert query(spark, str(tmp_path)).count() > 0
    assert spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch") == "10000"
