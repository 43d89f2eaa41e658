"""Attendance jobs. ``source`` is a folder containing the ``kiosk_requests`` table.

Jobs with the same ``output`` share one store of users, logs and samples. A source may contain only new requests,
or replay requests that were already applied.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.models.templates import fit_templates, classify_images
from tallyworks.operators.cleaning import union_all
from tallyworks.plans.attendance import faces, logs, users
from tallyworks.plans.attendance.deletions import build_deletion_report
from tallyworks.plans.attendance.faces import (
    IMAGE_BYTES,
    validate_enrolments,
    get_enrolled_samples,
    is_valid_image,
    number_samples,
)
from tallyworks.plans.attendance.requests import get_requests_by_type
from tallyworks.plans.attendance.store import AttendanceStore, build_user_tables
from tallyworks.sources import files
from tallyworks.sources.tables import create_local_df, read_table
from tallyworks.sources.versions import VersionedDirectory
from tallyworks.sources.workspace import materialize

# Every Nth sample of each label is held out of training to evaluate the recogniser.
HOLDOUT_EVERY = 5


def register_users(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Merge registrations into the stored user table, quarantine rejected ones, and return all outcomes."""
    store = AttendanceStore(spark, output)
    store.commit(build_user_tables(*_merge_users(store, _read_requests(spark, source))))
    return users.get_registration_outcomes(
        store.accounts(), store.read("refused_users")
    )


def enrol_faces(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Merge face samples into the store, sorted by label, quarantine invalid enrolments, and return all samples."""
    store = AttendanceStore(spark, output)
    requests = _read_requests(spark, source)
    accounts, rejected_users = _merge_users(store, requests)
    enrolments = validate_enrolments(requests, accounts)
    previously_rejected = store.read("rejected_samples").join(
        enrolments, "request_id", "left_anti"
    )
    tables = {
        "samples": _number_and_sort_samples(
            _merge_samples(store, enrolments), accounts
        ),
        "rejected_samples": union_all(
            [previously_rejected, enrolments.dropna(subset=["problem"])]
        ),
    }
    store.commit(build_user_tables(accounts, rejected_users) | tables)
    return store.read("samples").drop("at")


def delete_users(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Delete users and their logs and samples from the store in a single commit, and report on each request."""
    store = AttendanceStore(spark, output)
    requests = _read_requests(spark, source)
    accounts, rejected_users = _merge_users(store, requests)
    samples = materialize(
        _merge_samples(store, validate_enrolments(requests, accounts))
    )
    log_entries = materialize(
        logs.logs_to_requests(store.read("logs"))
        .union(logs.get_accepted_logs(requests))
        .distinct()
    )

    deletes = get_requests_by_type(requests, "delete", "user_id")
    applied_deletes = store.read("deletions")
    report = build_deletion_report(
        deletes.join(applied_deletes, "request_id", "left_anti"),
        accounts,
        log_entries,
        samples,
    )
    deletions = materialize(applied_deletes.unionByName(report))
    updated_tables = {
        "samples": _number_and_sort_samples(samples, accounts),
        "logs": logs.get_active_logs(log_entries, deletions),
    }
    store.commit(
        build_user_tables(accounts, rejected_users)
        | updated_tables
        | {"deletions": deletions}
    )
    return deletions.join(deletes, "request_id", "left_semi").drop("at")


def train_recogniser(spark: SparkSession, source: str, model: str) -> DataFrame:
    """Train the face recogniser, save it as the latest version, and return its predictions on the holdout set."""
    requests = _read_requests(spark, source)
    samples = save_recogniser(requests, users.accounts(requests), model)
    if samples.isEmpty():
        return create_local_df(
            spark,
            "request_id bigint, label string, predicted string, probability double",
        )
    holdout = samples.filter(is_holdout()).select("request_id", "label", "image")
    return classify_images(holdout, load_recogniser(spark, model), IMAGE_BYTES).drop(
        "image"
    )


def is_holdout() -> Column:
    return F.col("sample_no") % HOLDOUT_EVERY == HOLDOUT_EVERY - 1


def save_recogniser(requests: DataFrame, accounts: DataFrame, model: str) -> DataFrame:
    """Fit and save the recogniser, and return all samples, including the holdout set."""
    samples = materialize(
        number_samples(
            get_enrolled_samples(validate_enrolments(requests, accounts)), accounts
        )
    )
    # Publishing a version without templates invalidates the previous model, which would still identify deleted users.
    tables = (
        {}
        if samples.isEmpty()
        else {"templates": fit_templates(samples.filter(~is_holdout()), IMAGE_BYTES)}
    )
    VersionedDirectory(requests.sparkSession, model).publish(tables)
    return samples


def identify_faces(
    spark: SparkSession,
    scans: str,
    model: str,
    user_table: str,
    min_confidence: float = faces.MIN_CONFIDENCE,
) -> DataFrame:
    """Identify the registered user in each scan of a Parquet table with request_id and an image or array of images.

    ``user_table`` is a Parquet table with user_id and user_name, or the output folder of the other attendance jobs.
    """
    is_store = files.exists(spark, f"{user_table}/store")
    registered_users = (
        AttendanceStore(spark, user_table).read("users")
        if is_store
        else spark.read.parquet(user_table)
    )
    return identify_scans(
        spark.read.parquet(scans), model, registered_users, min_confidence
    )


def identify_scans(
    scans: DataFrame,
    model: str,
    registered_users: DataFrame,
    min_confidence: float = faces.MIN_CONFIDENCE,
) -> DataFrame:
    """Return the first recognized face per ``request_id`` in detection order, falling back to its first face.

    Without a saved model or a readable image, a face is ``unknown`` with probability 0.
    """
    images = "images" if "images" in scans.columns else F.array("image")
    detections = materialize(
        scans.select("request_id", F.posexplode_outer(images).alias("face", "image"))
    )
    predictions = detections.withColumns(
        {"predicted": F.lit(faces.UNKNOWN_FACE), "probability": F.lit(0.0)}
    )
    if _has_recogniser(scans.sparkSession, model):
        templates = load_recogniser(scans.sparkSession, model)
        predictions = predictions.filter(~is_valid_image()).unionByName(
            classify_images(detections.filter(is_valid_image()), templates, IMAGE_BYTES)
        )
    results = faces.identify(
        predictions.drop("image"), registered_users, min_confidence
    )
    result_struct = F.struct(*results.drop("request_id", "face").columns)
    selected_result = F.min_by(
        result_struct, F.struct(F.col("user_id").isNull(), "face")
    ).alias("verdict")
    return (
        results.groupBy("request_id")
        .agg(selected_result)
        .select("request_id", "verdict.*")
    )


def recognise_faces(spark: SparkSession, images: str, model: str) -> DataFrame:
    """Classify the face in each row of a Parquet table with an image column. Unreadable images get null predictions."""
    images_df = spark.read.parquet(images)
    predictions = classify_images(
        images_df.filter(is_valid_image()), load_recogniser(spark, model), IMAGE_BYTES
    )
    return union_all([predictions, images_df.filter(~is_valid_image())])


def load_recogniser(spark: SparkSession, model: str) -> DataFrame:
    """Load the templates of the saved face recogniser."""
    if not _has_recogniser(spark, model):
        raise FileNotFoundError(
            f"There is no recogniser under {model}, because no faces are enrolled"
        )
    return VersionedDirectory(spark, model).read("templates")


def list_history(
    spark: SparkSession,
    source: str,
    date: datetime.date | None = None,
    user_id: int | None = None,
) -> DataFrame:
    """List the attendance records of current users, newest first, optionally filtered by date or user."""
    requests = _read_requests(spark, source)
    return logs.get_attendance_history(
        requests, users.accounts(requests), date, user_id
    )


def _read_requests(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "kiosk_requests")


def _has_recogniser(spark: SparkSession, model: str) -> bool:
    store = VersionedDirectory(spark, model)
    return bool(store.numbers()) and files.exists(spark, f"{store.latest()}/templates")


def _merge_users(
    store: AttendanceStore, requests: DataFrame
) -> tuple[DataFrame, DataFrame]:
    return users.merge_registrations(
        requests, store.accounts(), store.read("refused_users")
    )


def _merge_samples(store: AttendanceStore, enrolments: DataFrame) -> DataFrame:
    existing = store.read("samples").drop("sample_no")
    return existing.unionByName(
        get_enrolled_samples(enrolments).join(existing, "request_id", "left_anti")
    )


def _number_and_sort_samples(samples: DataFrame, accounts: DataFrame) -> DataFrame:
    # Label cardinality is too high to partition by; sorted files give readers equally effective data skipping.
    return number_samples(samples, accounts).orderBy("label", "sample_no")
