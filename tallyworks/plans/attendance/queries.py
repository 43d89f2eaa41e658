"""Attendance queries. Each reads from a folder containing the ``kiosk_requests`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.plans.attendance import faces, jobs, logs
from tallyworks.plans.attendance.requests import get_requests_by_type
from tallyworks.plans.attendance.users import accounts, get_current_users
from tallyworks.sources.tables import read_table
from tallyworks.sources.workspace import new_scratch_path
from tallyworks.streaming import attendance as streams


def attendance_register_users(spark: SparkSession, folder: str) -> DataFrame:
    """Return the outcome of each registration and the sequence number of each new user."""
    return jobs.register_users(spark, folder, new_scratch_path(spark, "attendance"))


def attendance_enrol_faces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored face samples with their labels."""
    samples = jobs.enrol_faces(spark, folder, new_scratch_path(spark, "attendance"))
    return samples.withColumn("image_hex", F.lower(F.hex("image"))).drop("image")


def face_classifier_train(spark: SparkSession, folder: str) -> DataFrame:
    """Train the face classifier and return its predictions on the holdout set."""
    return jobs.train_recogniser(spark, folder, new_scratch_path(spark, "face-model"))


def attendance_identify_faces(spark: SparkSession, folder: str) -> DataFrame:
    """Use the saved classifier to identify the registered user, if any, in each enrolled image not used in training."""
    requests = read_table(spark, folder, "kiosk_requests")
    model_path = new_scratch_path(spark, "face-model")
    all_accounts = accounts(requests)
    train_samples = jobs.save_recogniser(requests, all_accounts, model_path).filter(
        ~jobs.is_holdout()
    )
    unseen_images = get_requests_by_type(requests, "enrol", "image").join(
        train_samples, "request_id", "left_anti"
    )
    return jobs.identify_scans(
        unseen_images, model_path, get_current_users(all_accounts)
    )


def attendance_resolve_scans(spark: SparkSession, folder: str) -> DataFrame:
    """Return the matching user, if any, for each scan."""
    requests = read_table(spark, folder, "kiosk_requests")
    return faces.resolve_scans(requests, accounts(requests))


def attendance_log_append(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all requests and return the stored attendance log."""
    return streams.append_logs(spark, folder, new_scratch_path(spark, "attendance-log"))


def attendance_log_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Return log requests with an invalid ``log_type``."""
    return logs.refused_logs(read_table(spark, folder, "kiosk_requests"))


def attendance_delete_users(spark: SparkSession, folder: str) -> DataFrame:
    """Return a summary of the records removed by each delete request."""
    return jobs.delete_users(spark, folder, new_scratch_path(spark, "attendance"))


def attendance_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the attendance records of all current users, newest first."""
    return jobs.list_history(spark, folder)


def attendance_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return current users, flagging those with stored face data."""
    requests = read_table(spark, folder, "kiosk_requests")
    return faces.build_user_profiles(requests, accounts(requests))


def attendance_users_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all requests and return the stored user table."""
    return streams.maintain_users(spark, folder, new_scratch_path(spark, "users"))
