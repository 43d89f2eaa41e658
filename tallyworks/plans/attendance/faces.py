"""Face samples and face identification. Samples are keyed by name, so users with the same name share them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.numbers import nan_to_null
from tallyworks.operators.intervals import min_active_value
from tallyworks.operators.joins import asof_join, flag_exists, lookup_join
from tallyworks.operators.removals import filter_after_last_removal
from tallyworks.operators.running import row_number, running
from tallyworks.plans.attendance.requests import get_requests_by_type
from tallyworks.plans.attendance.users import get_current_users, is_active_at

IMAGE_BYTES = 64
MIN_CONFIDENCE = 0.85

# Label that the kiosk's recogniser assigns to a face it cannot identify.
UNKNOWN_FACE = "unknown"


def is_valid_image() -> Column:
    """Check that ``image`` has the byte length of an 8x8 greyscale image. Never null."""
    return F.length("image").eqNullSafe(IMAGE_BYTES)


def validate_enrolments(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return every enrol request with its user's name as ``label`` and any rejection reason as ``problem``."""
    is_active_user = F.coalesce(is_active_at(F.col("at")), F.lit(False))
    rejection_reason = F.when(~is_active_user, "unknown_user").when(
        ~is_valid_image(), "unreadable_image"
    )
    return (
        get_requests_by_type(requests, "enrol", "user_id", "image")
        .join(accounts, "user_id", "left")
        .select(
            "request_id",
            "at",
            "user_id",
            F.col("user_name").alias("label"),
            "image",
            rejection_reason.alias("problem"),
        )
    )


def get_enrolled_samples(enrolments: DataFrame) -> DataFrame:
    """Return the samples accepted by :func:`validate_enrolments`, including any that were deleted later."""
    return enrolments.filter(F.col("problem").isNull()).select(
        "request_id", "at", "label", "image"
    )


def get_sample_deletions(accounts: DataFrame) -> DataFrame:
    """Return ``label`` and ``at`` for every user deletion. Each removes all earlier samples under that name."""
    return accounts.dropna(subset=["ended"]).select(
        F.col("user_name").alias("label"), F.col("ended").alias("at")
    )


def get_active_samples(samples: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return the samples from :func:`get_enrolled_samples` that have not been deleted."""
    return filter_after_last_removal(samples, get_sample_deletions(accounts), "label")


def number_samples(samples: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return the active samples with a 0-based ``sample_no`` per label, in request order."""
    return running(
        get_active_samples(samples, accounts),
        ["label"],
        ["at"],
        sample_no=row_number(first=0),
    )


def identify(
    predictions: DataFrame, users: DataFrame, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Add ``status``, ``user_id`` and ``user_name`` to faces that have a ``predicted`` name and its ``probability``.

    A face is ``recognized`` if it matches a user's name with at least ``min_confidence``. Ties go to the smallest id.
    """
    user_ids_by_name = users.groupBy("user_name").agg(F.min("user_id").alias("user_id"))
    is_confident = (F.col("probability") >= min_confidence) & (
        F.col("predicted") != UNKNOWN_FACE
    )
    joined = lookup_join(
        predictions.withColumn("user_name", F.when(is_confident, F.col("predicted"))),
        user_ids_by_name,
        ["user_name"],
    )
    is_matched = F.col("user_id").isNotNull()
    status = F.when(is_matched, "recognized").otherwise("unrecognized").alias("status")
    return joined.select(
        *predictions.columns,
        status,
        "user_id",
        F.when(is_matched, F.col("user_name")).alias("user_name"),
    )


def build_user_profiles(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return the current users, flagging those with an active sample under their name as ``has_face_data``."""
    samples = get_active_samples(
        get_enrolled_samples(validate_enrolments(requests, accounts)), accounts
    )
    enrolled_names = samples.select(F.col("label").alias("user_name"))
    return flag_exists(
        get_current_users(accounts), enrolled_names, ["user_name"], "has_face_data"
    )


def resolve_scans(
    requests: DataFrame, accounts: DataFrame, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Return each scan's first face, in detection order, that confidently matches a user active at scan time.

    If users share a name, the smallest ``user_id`` is chosen. A scan without a match is ``unrecognized``.
    """
    candidates = (
        get_requests_by_type(requests, "scan", "faces")
        .select("request_id", "at", F.posexplode("faces").alias("index", "face"))
        .filter(
            (nan_to_null(F.col("face.prob")) >= min_confidence)
            & (F.col("face.name") != UNKNOWN_FACE)
        )
        .select(
            "request_id",
            "at",
            (F.col("index") + 1).alias("face_no"),
            F.col("face.name").alias("user_name"),
        )
    )
    user_id_history = min_active_value(
        accounts, ["user_name"], "created", "ended", "user_id"
    )
    matches = (
        asof_join(
            candidates, user_id_history, ["user_name"], "at", "since", ["user_id"]
        )
        .dropna(subset=["user_id"])
        .groupBy("request_id")
        .agg(F.min(F.struct("face_no", "user_id", "user_name")).alias("match"))
    )
    status = (
        F.when(F.col("match").isNull(), "unrecognized")
        .otherwise("recognized")
        .alias("status")
    )
    return (
        get_requests_by_type(requests, "scan")
        .join(matches, "request_id", "left")
        .select("request_id", status, "match.*")
    )
