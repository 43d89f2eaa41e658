"""Tests for attendance users, face samples, scans and the clock-in log."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyworks.models import templates as recogniser
from tallyworks.models.templates import fit_templates, classify_images
from tallyworks.plans.attendance import jobs, queries, sql
from tallyworks.plans.attendance.store import AttendanceStore
from tallyworks.plans.attendance.users import get_current_users
from tallyworks.sources.tables import create_local_df, table_path
from tallyworks.streaming import attendance as streams
from tests import brute_force, odd_rows
from tests.support import (
    append_parquet_file,
    assert_matches_sql,
    assert_rows_equal,
    collect_validated_rows,
    read_rows,
)

SQL_CASES = {
    queries.attendance_register_users: sql.ATTENDANCE_REGISTER_USERS,
    queries.attendance_enrol_faces: sql.ATTENDANCE_ENROL_FACES,
    queries.attendance_resolve_scans: sql.ATTENDANCE_RESOLVE_SCANS,
    queries.attendance_log_violations: sql.ATTENDANCE_LOG_VIOLATIONS,
    queries.attendance_delete_users: sql.ATTENDANCE_DELETE_USERS,
    queries.attendance_history: sql.ATTENDANCE_HISTORY,
    queries.attendance_profiles: sql.ATTENDANCE_PROFILES,
}
BRUTE_FORCE_CASES = {
    queries.attendance_resolve_scans: "scans",
    queries.attendance_delete_users: "deletions",
}


def request(request_id, request_type, **payload):
    """Build a synthetic request timestamped ``request_id`` days after ``odd_rows.START``."""
    requested_at = odd_rows.START + dt.timedelta(days=request_id)
    return {
        "request_id": request_id,
        "requested_at": requested_at,
        "request_type": request_type,
        **payload,
    }


@pytest.mark.parametrize("query", SQL_CASES)
def test_query_matches_sql(spark, odd_tables, query):
    assert_matches_sql(query(spark, odd_tables), SQL_CASES[query], odd_tables)


@pytest.mark.parametrize("query", BRUTE_FORCE_CASES)
def test_query_with_split_keys_matches_brute_force(
    spark, odd_tables, split_everything, query
):
    expected = brute_force.compute_attendance_results(
        read_rows(odd_tables, "kiosk_requests")
    )[BRUTE_FORCE_CASES[query]]
    assert_rows_equal(query(spark, odd_tables), expected)


def test_registrations_merge_into_existing_users(spark, tmp_path):
    requests = brute_force.deduplicate_and_sort(
        odd_rows.kiosk_requests(seed=1), "requested_at", "request_id"
    )
    append_parquet_file(tmp_path / "first", "kiosk_requests", requests[:200])
    append_parquet_file(tmp_path / "second", "kiosk_requests", requests[200:])
    for source in ("first", "second", "first"):
        result_df = jobs.register_users(
            spark, str(tmp_path / source), str(tmp_path / "out")
        )
    assert_rows_equal(
        result_df, brute_force.compute_attendance_results(requests)["registrations"]
    )


def test_delete_publishes_users_samples_and_logs_together(spark, odd_tables, tmp_path):
    store = AttendanceStore(spark, str(tmp_path))
    report = jobs.delete_users(spark, odd_tables, str(tmp_path)).collect()
    logs = store.read("logs").collect()
    assert_rows_equal(jobs.delete_users(spark, odd_tables, str(tmp_path)), report)
    assert_matches_sql(
        get_current_users(store.read("users")), sql.CURRENT_USERS, odd_tables
    )
    samples_sql = (
        f"SELECT request_id, label, sample_no FROM ({sql.ATTENDANCE_ENROL_FACES})"
    )
    assert_matches_sql(
        store.read("samples").drop("at", "image"), samples_sql, odd_tables
    )
    assert_rows_equal(streams.append_logs(spark, odd_tables, str(tmp_path)), logs)


def test_delete_cascades_to_rows_from_previous_runs(spark, tmp_path):
    requests_by_job = {
        jobs.register_users: [
            request(n, "register", user_name=f"User {n}", email=str(n)) for n in (1, 2)
        ],
        jobs.enrol_faces: [
            request(n + 2, "enrol", user_id=n, image=bytes(64)) for n in (1, 2)
        ],
        streams.append_logs: [
            request(n + 4, "log", user_id=n, log_type="IN") for n in (1, 2)
        ],
        jobs.delete_users: [request(7, "delete", user_id=1)],
    }
    for job, requests in requests_by_job.items():
        append_parquet_file(tmp_path / job.__name__, "kiosk_requests", requests)
        job(spark, str(tmp_path / job.__name__), str(tmp_path))
    assert_rows_equal(
        jobs.delete_users(spark, str(tmp_path / "delete_users"), str(tmp_path)),
        [(7, 1, True, 1, 1)],
    )
    store = AttendanceStore(spark, str(tmp_path))
    assert [
        [row[0] for row in store.read(name).collect()]
        for name in ("users", "samples", "logs")
    ] == [[2], [4], [6]]


def test_history_filters_by_user_and_date(spark, tmp_path):
    users = [
        request(user_id, "register", user_name="Ann", email=str(user_id))
        for user_id in (1, 2)
    ]
    logs = [
        request(log_id, "log", user_id=user_id, log_type="IN")
        for log_id, user_id in [(3, 1), (4, 1), (5, 2)]
    ]
    append_parquet_file(tmp_path, "kiosk_requests", users + logs)
    assert_rows_equal(
        jobs.list_history(spark, str(tmp_path), user_id=1).select("log_id", "position"),
        [(4, 1), (3, 2)],
    )
    assert_rows_equal(
        jobs.list_history(
            spark, str(tmp_path), date=logs[2]["requested_at"].date()
        ).select("log_id"),
        [(5,)],
    )


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (streams.append_logs, sql.ATTENDANCE_LOG),
        (streams.maintain_users, sql.CURRENT_USERS),
    ],
    ids=["log", "users"],
)
def test_stream_resumes_and_handles_out_of_order_requests(
    spark, tmp_path, job, statement
):
    requests = odd_rows.kiosk_requests(seed=2)
    for start in range(3):
        append_parquet_file(tmp_path, "kiosk_requests", requests[start::3])
        assert_matches_sql(
            job(spark, str(tmp_path), str(tmp_path / "out")), statement, tmp_path
        )


def test_recogniser_classifies_held_out_faces_and_is_removed_when_no_users_remain(
    spark, tables, tmp_path
):
    model_path = str(tmp_path / "model")
    predictions = jobs.train_recogniser(spark, tables, model_path).collect()
    assert np.mean([row.predicted == row.label for row in predictions]) >= 0.7
    assert all(0 < row.probability <= 1 for row in predictions)
    scored_df = jobs.recognise_faces(
        spark, table_path(tables, "kiosk_requests"), model_path
    )
    scored_by_id = {row.request_id: row for row in scored_df.collect()}
    assert all(
        scored_by_id[row.request_id].predicted == row.predicted for row in predictions
    )
    assert all(
        (row.predicted is None) == (len(row.image or b"") != 64)
        for row in scored_by_id.values()
    )

    registration = request(1, "register", user_name="Ann", email="a")
    requests = [
        registration,
        request(2, "enrol", user_id=1, image=bytes(64)),
        request(3, "delete", user_id=1),
    ]
    append_parquet_file(tmp_path, "kiosk_requests", requests)
    assert jobs.train_recogniser(spark, str(tmp_path), model_path).isEmpty()
    with pytest.raises(FileNotFoundError):
        jobs.load_recogniser(spark, model_path)


def test_cell_search_is_accurate_and_tiling_preserves_predictions(spark, monkeypatch):
    # Synthetic faces: one random pattern per person, plus noise.
    rng = np.random.default_rng(0)
    samples = (
        (rng.normal(128, 30, (400, 64)) + rng.normal(0, 15, (4, 400, 64)))
        .clip(0, 255)
        .astype(np.uint8)
    )
    rows = [
        (f"person {i}", face.tobytes())
        for faces in samples
        for i, face in enumerate(faces)
    ]
    schema = "label string, image binary"
    templates = fit_templates(create_local_df(spark, schema, rows[400:]), 64)
    faces = create_local_df(
        spark, schema, [*rows[:400], ("flat", bytes(64)), ("flat", bytes(64))]
    )
    predictions = classify_images(faces, templates, 64, cell_labels=8).collect()
    assert np.mean([row.predicted == row.label for row in predictions]) > 0.95
    assert all(row.predicted and 0 < row.probability <= 1 for row in predictions)
    monkeypatch.setattr(recogniser, "_TILE_ROWS", 8)
    tiled_df = classify_images(faces, templates, 64, cell_labels=8)
    assert_rows_equal(
        tiled_df.select("label", "predicted"),
        [(row.label, row.predicted) for row in predictions],
    )


@pytest.mark.parametrize(
    ("cell_labels", "tile_rows"), [(256, 2_000), (8, 2_000), (8, 3)]
)
def test_softmax_counts_each_similar_template_once(
    spark, monkeypatch, cell_labels, tile_rows
):
    # Synthetic faces: one random pattern, and thirty people who share a noisy copy of it.
    rng = np.random.default_rng(1)
    target = rng.normal(128, 30, 64)
    target, similar = (
        np.array([target, target + rng.normal(0, 14, 64)]).clip(0, 255).astype(np.uint8)
    )
    rows = [
        ("own", target.tobytes()),
        *((f"alike {i}", similar.tobytes()) for i in range(30)),
    ]
    rows += [(f"other {i}", (255 - target).tobytes()) for i in range(30)]
    schema = "label string, image binary"
    monkeypatch.setattr(recogniser, "_TILE_ROWS", tile_rows)
    templates = fit_templates(create_local_df(spark, schema, rows), 64)
    result_df = classify_images(
        create_local_df(spark, schema, rows[:1]), templates, 64, cell_labels
    )

    correlations = [
        np.corrcoef(target, np.frombuffer(image, np.uint8))[0, 1] for _, image in rows
    ]
    weights = np.exp(
        recogniser.SOFTMAX_SCALE
        * np.array([*correlations, recogniser.UNKNOWN_CLASS_SIMILARITY])
    )
    assert_rows_equal(
        result_df.select("predicted", "probability"),
        [("own", weights[0] / weights.sum())],
        tolerance=1e-6,
    )


def test_faces_are_identified_as_registered_users(spark, tables):
    schema = "request_id bigint, label string, predicted string, probability double"
    eval_rows = collect_validated_rows(
        queries.face_classifier_train(spark, tables), schema, "request_id"
    )
    labels = {row.request_id: row.label for row in eval_rows}
    schema = "request_id bigint, predicted string, probability double, status string, user_id bigint, user_name string"
    rows = collect_validated_rows(
        queries.attendance_identify_faces(spark, tables), schema, "request_id"
    )
    user_id_by_name = dict(
        queries.attendance_profiles(spark, tables)
        .groupBy("user_name")
        .agg(F.min("user_id"))
        .collect()
    )
    images = {
        row["request_id"]: row["image"] or b""
        for row in read_rows(tables, "kiosk_requests")
    }
    for row in rows:
        user_id = (
            user_id_by_name.get(row.predicted)
            if row.probability >= 0.85 and row.predicted != "unknown"
            else None
        )
        assert row[3:] == (
            ("unrecognized", None, None)
            if user_id is None
            else ("recognized", user_id, row.predicted)
        )
        assert (row[1:3] == ("unknown", 0)) == (len(images[row.request_id]) != 64)

    held_out = [row for row in rows if row.request_id in labels]
    accuracy = np.mean([row.user_name == labels[row.request_id] for row in held_out])
    assert len(held_out) == len(labels) and accuracy >= 0.6
    assert np.mean([row.status == "recognized" for row in held_out]) - accuracy <= 0.05
    assert (
        np.mean(
            [
                row.status == "recognized"
                for row in rows
                if row.probability and row not in held_out
            ]
        )
        < accuracy
    )


def test_scan_resolves_to_first_recognized_face(spark, tmp_path):
    ann_face, bo_face, deleted_face = (
        np.random.default_rng(seed).bytes(64) for seed in range(3)
    )
    people = {1: ("Ann", ann_face), 2: ("Bo", bo_face), 3: ("Gone", deleted_face)}
    requests = [
        request(n, "register", user_name=name, email=name)
        for n, (name, _) in people.items()
    ]
    requests += [
        request(n + 3, "enrol", user_id=n, image=face)
        for n, (_, face) in people.items()
    ]
    append_parquet_file(tmp_path, "kiosk_requests", requests)
    scans_path, users_path, model_path = (
        str(tmp_path / name) for name in ("scans", "users", "model")
    )
    scans = [
        (1, [None, deleted_face, bo_face, ann_face]),
        (2, [deleted_face]),
        (3, None),
    ]
    create_local_df(
        spark, "request_id bigint, images array<binary>", scans
    ).write.parquet(scans_path)
    create_local_df(
        spark, "user_id bigint, user_name string", [(1, "Ann"), (9, "Bo"), (2, "Bo")]
    ).write.parquet(users_path)
    assert_rows_equal(
        jobs.identify_faces(spark, scans_path, model_path, users_path).select(
            "predicted"
        ),
        [("unknown",)] * 3,
    )
    jobs.train_recogniser(spark, str(tmp_path), model_path)
    result_df = jobs.identify_faces(spark, scans_path, model_path, users_path).select(
        "request_id", "predicted", "user_id"
    )
    assert_rows_equal(
        result_df, [(1, "Bo", 2), (2, "Gone", None), (3, "unknown", None)]
    )
