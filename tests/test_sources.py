"""Tests for CSV I/O, label-partitioned files, versioned directories and scratch space."""

import datetime as dt
import io
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException

from tallyworks.operators.quality import MissingColumnsError
from tallyworks.sources import labelled, workspace
from tallyworks.sources.csv import (
    apply_schemas,
    convert_columns,
    read_csv_text,
    write_csv,
)
from tallyworks.sources.outputs import write_parquet
from tallyworks.sources.versions import VersionedDirectory
from tallyworks.streaming import sinks
from tests.support import assert_rows_equal

EDGE_CASE_LABELS = ["go", "Go", "12", "", "_hidden", "..", "a/b c+d", "100%", "é*"]


@pytest.mark.parametrize("line_end", ["\r", "\n", "\r\n"])
def test_csv_columns_are_matched_by_normalized_header(spark, tmp_path, line_end):
    lines = [" Amount ,day,\tNote", "3.0,2021-01-01, padded ", 'NA,,""', ",2021-01-02,"]
    (tmp_path / "t.csv").write_bytes(line_end.join(lines).encode("utf-8-sig"))
    raw_df = read_csv_text(spark, str(tmp_path / "t.csv"))
    (typed_df,) = apply_schemas({"t": (raw_df, "day date, amount int, note string")})
    assert_rows_equal(
        typed_df,
        [
            (dt.date(2021, 1, 1), 3, " padded "),
            (None, None, ""),
            (dt.date(2021, 1, 2), None, None),
        ],
    )


def test_csv_round_trip(spark, tmp_path):
    schema = "text string, time timestamp_ntz, number double"
    rows = [(' a,"b"\n\\é ', dt.datetime(2021, 3, 14, 2, 30, 0, 123456), 0.1 + 0.2)]
    rows += [("", None, None), (None, None, 1.0)]
    write_csv(spark.createDataFrame(rows, schema), str(tmp_path / "t"))
    assert_rows_equal(
        convert_columns(
            read_csv_text(spark, str(tmp_path / "t"), multiline=True), schema
        ),
        rows,
        tolerance=0,
    )


def test_malformed_values_raise_only_in_strict_mode(spark):
    raw_df = spark.createDataFrame([("31/12/2021",)], "day string")
    assert_rows_equal(convert_columns(raw_df, "day date", strict=False), [(None,)])
    with pytest.raises(
        SparkRuntimeException, match="Unreadable date in column day: 31/12/2021"
    ):
        convert_columns(raw_df, "day date").collect()


def test_missing_columns_of_all_inputs_are_reported_together(spark):
    with pytest.raises(MissingColumnsError) as exc_info:
        apply_schemas(
            {
                "one": (spark.range(1), "id int, a int, b int"),
                "two": (spark.range(1), "c int"),
            }
        )
    assert exc_info.value.missing == {"one": ["a", "b"], "two": ["c"]}


def test_writers_overwrite_only_previous_outputs(spark, tmp_path):
    for row_count in (3, 2):
        assert (
            write_parquet(spark.range(row_count), str(tmp_path / "table")).count()
            == row_count
        )
    (tmp_path / "features.csv").write_text("somebody's input")
    with pytest.raises(FileExistsError):
        write_csv(spark.range(1), str(tmp_path / "features.csv"))
    assert (tmp_path / "features.csv").read_text() == "somebody's input"


def test_edge_case_labels_round_trip_as_directory_names(spark, tmp_path):
    rows = [
        (label, sample_no, [[float(sample_no), 0.5]])
        for sample_no, label in enumerate(EDGE_CASE_LABELS)
    ]
    samples_df = spark.createDataFrame(
        rows, "label string, sample_no bigint, sequence array<array<float>>"
    )
    for _ in range(2):
        assert_rows_equal(
            labelled.write_by_label(samples_df, str(tmp_path / "table"), "label"), rows
        )
        assert labelled.write_array_files(
            samples_df, str(tmp_path / "a tree"), "label", (1, 2)
        ) == len(rows)
    assert len(list((tmp_path / "table").glob("folder=*"))) == len(rows)
    assert_rows_equal(
        labelled.load_array_files(spark, str(tmp_path / "a tree"), (1, 2)).drop(
            "path", "problem"
        ),
        rows,
    )


def test_stale_files_are_not_loaded_after_smaller_reexport(spark, tmp_path):
    for row_count in (3, 2):
        samples_df = spark.range(row_count).selectExpr(
            "'go' AS label", "id AS sample_no", "array(array(1F)) AS sequence"
        )
        labelled.write_array_files(samples_df, str(tmp_path), "label", (1, 1))
        assert (
            labelled.load_array_files(spark, str(tmp_path), (1, 1)).count() == row_count
        )


class MaliciousPickle:
    """Test payload that creates a file if it is unpickled."""

    def __init__(self, path):
        self.path = path

    def __reduce__(self):
        return open, (str(self.path), "w")


def test_invalid_array_files_are_rejected_without_unpickling(spark, tmp_path):
    label_dir = tmp_path / "tree" / "go"
    (label_dir / "deeper").mkdir(parents=True)
    valid_array = np.asfortranarray([[1, 2], [3, 4]])
    for path in (
        label_dir / "sample_7.npy",
        label_dir.parent / "sample_0.npy",
        label_dir / "deeper" / "sample_1.npy",
    ):
        np.save(path, valid_array)
    # Create deliberately invalid test files.
    buffer = io.BytesIO()
    np.save(buffer, valid_array)
    np.save(label_dir / "shape.npy", np.zeros(4))
    np.save(
        label_dir / "pickle.npy",
        np.full((2, 2), MaliciousPickle(tmp_path / "sprung")),
        allow_pickle=True,
    )
    (label_dir / "cut.npy").write_bytes(buffer.getvalue()[:-9])
    (label_dir / "header.npy").write_bytes(buffer.getvalue().replace(b"}", b"("))
    (label_dir / "text.txt").write_text("not an array")
    (label_dir / "huge.npy").write_bytes(bytes(100_000))
    (label_dir / "empty.npy").touch()
    (label_dir.parent / "_stop").mkdir()
    for hidden_path in (
        label_dir / ".sample_8.npy",
        label_dir.parent / "_stop" / "_sample_9.npy",
    ):
        np.save(hidden_path, valid_array)

    rows = labelled.load_array_files(spark, str(label_dir.parent), (2, 2)).collect()
    valid_keys = [("_stop", 9), ("go", 7), ("go", 8)]
    assert sorted(row[1:4] for row in rows if not row.problem) == [
        (*key, [[1, 2], [3, 4]]) for key in valid_keys
    ]
    rejected = {
        row.path.rsplit("/", 1)[1]
        for row in rows
        if row.problem and row.sequence is None
    }
    assert rejected == set(
        "shape.npy pickle.npy cut.npy header.npy text.txt huge.npy empty.npy deeper".split()
    )
    assert not (tmp_path / "sprung").exists()


def test_partially_written_version_is_not_visible_to_readers(spark, tmp_path):
    versioned_dir = VersionedDirectory(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        versioned_dir.latest()
    versioned_dir.publish({"first": spark.range(1), "second": spark.range(1)})
    with pytest.raises(SparkRuntimeException):
        versioned_dir.publish(
            {
                "first": spark.range(2),
                "second": spark.range(1).selectExpr("int(raise_error('stop')) AS id"),
            }
        )
    assert versioned_dir.read("first").count() == 1
    versioned_dir.publish({"first": spark.range(3), "second": spark.range(3)})
    assert (
        versioned_dir.numbers() == [0, 1] and versioned_dir.read("first").count() == 3
    )


def test_upsert_table_handles_upserts_deletes_retries_and_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sinks, "MERGED_RUNS", 2)
    table = sinks.UpsertTable(spark, str(tmp_path), ["id"])
    expected = {}
    for batch_id in range(8):
        upserts_df = spark.range(10 * batch_id, 10 * batch_id + 30).selectExpr(
            "id", f"{batch_id} AS value"
        )
        table.apply(
            batch_id,
            upserts_df,
            deletes=spark.range(10 * batch_id - 2, 10 * batch_id + 1, 2),
        )
        table.apply(batch_id, upserts_df.selectExpr("id", "-1 AS value"))
        expected.pop(10 * batch_id - 2, None)
        expected |= dict.fromkeys(range(10 * batch_id, 10 * batch_id + 30), batch_id)
        assert_rows_equal(table.read(), expected.items())
    assert_rows_equal(
        table.read(matching=spark.range(27, 30).union(spark.range(29, 31))),
        [(27, 2), (29, 2), (30, 3)],
    )
    scanned_runs = {
        tuple(path.split("/")[-4:-1])
        for path in table.read(matching=spark.range(1)).inputFiles()
    }
    assert len({bucket for *_, bucket in scanned_runs}) == 1 and len(scanned_runs) <= 3


def make_fake_cluster_session(conf):
    """Return a mock cluster session, since the checkpoint setting cannot be changed on a running session."""
    sc = Mock(master="yarn", **{"getCheckpointDir.return_value": None})
    return Mock(sparkContext=sc, conf=conf)


def test_cluster_uses_shared_checkpoint_dir_without_fallback():
    session = make_fake_cluster_session(
        {workspace.CHECKPOINT_DIR_KEY: "hdfs:///shared"}
    )
    first_path, second_path = (
        workspace.new_scratch_path(session, "job") for _ in range(2)
    )
    assert first_path != second_path and first_path.startswith("hdfs:///shared/job-")
    session.sparkContext.setCheckpointDir.assert_called_with("hdfs:///shared")
    with pytest.raises(RuntimeError, match=workspace.CHECKPOINT_DIR_KEY):
        workspace.ensure_checkpoint_dir(make_fake_cluster_session({}))
