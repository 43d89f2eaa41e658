"""User accounts. A registration creates one unless a required field is missing or a current user has the same email.

An *account* row covers a user's lifecycle: ``user_id`` (the registration's request ID), ``user_name``, ``email``, and
the validity bounds ``created`` and ``ended`` as (timestamp, request ID) structs. ``ended`` is null for current users.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.operators.cleaning import union_all
from tallyworks.operators.intervals import select_non_overlapping
from tallyworks.operators.joins import lookup_join
from tallyworks.operators.ranking import with_position
from tallyworks.plans.attendance.requests import (
    REQUEST_ORDER_TYPE,
    get_requests_by_type,
)
from tallyworks.sources.workspace import materialize

USERS_SCHEMA = f"user_id bigint, user_name string, email string, created {REQUEST_ORDER_TYPE}, ended {REQUEST_ORDER_TYPE}, user_no bigint"
REFUSED_SCHEMA = "request_id bigint, user_name string, email string, outcome string"


def accounts(requests: DataFrame) -> DataFrame:
    """Build all accounts, current and deleted, from the request log."""
    candidates = _close_deleted_accounts(
        _build_candidate_accounts(_get_registrations(requests)), requests
    )
    return materialize(
        select_non_overlapping(candidates, ["email"], "created", "ended")
    )


def is_active_at(as_of: Column) -> Column:
    """Check whether an account is active at ``as_of``."""
    return (F.col("created") < as_of) & (
        F.col("ended").isNull() | (as_of < F.col("ended"))
    )


def get_current_users(accounts_df: DataFrame) -> DataFrame:
    """Return users who have not been deleted."""
    current = accounts_df.filter(F.col("ended").isNull())
    return current.select(
        "user_id",
        "user_name",
        "email",
        F.col("created.requested_at").alias("created_at"),
    )


def merge_registrations(
    requests: DataFrame, users: DataFrame, rejected: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Merge ``requests`` into the ``users`` and ``rejected`` tables. New users continue the ``user_no`` sequence.

    Stored outcomes are final, so replaying requests is idempotent. A new registration can reuse an email
    only after all stored accounts with that email have ended.
    """
    processed_ids = union_all(
        [
            users.select(F.col("user_id").alias("request_id")),
            rejected.select("request_id"),
        ]
    )
    pending = _get_registrations(requests).join(
        processed_ids, "request_id", "left_anti"
    )
    existing = _close_deleted_accounts(users, requests)
    email_status = existing.groupBy("email").agg(
        F.bool_or(F.isnull("ended")).alias("in_use"), F.max("ended").alias("freed")
    )
    is_email_available = F.col("in_use").isNull() | (
        ~F.col("in_use") & (F.col("freed") < F.col("created"))
    )
    candidates = (
        lookup_join(
            _close_deleted_accounts(_build_candidate_accounts(pending), requests),
            email_status,
            ["email"],
        )
        .filter(is_email_available)
        .drop("in_use", "freed")
    )

    accepted = with_position(
        select_non_overlapping(candidates, ["email"], "created", "ended"),
        ["created"],
        "user_no",
    )
    max_user_no = users.agg(F.max("user_no")).first()[0] or 0
    rejection_reason = (
        F.when(_has_required_fields(), "email_taken")
        .otherwise("missing_field")
        .alias("outcome")
    )
    newly_rejected = pending.join(
        accepted, F.col("request_id") == F.col("user_id"), "left_anti"
    )
    return (
        materialize(
            existing.unionByName(
                accepted.withColumn("user_no", F.col("user_no") + max_user_no)
            )
        ),
        rejected.unionByName(
            newly_rejected.select("request_id", "user_name", "email", rejection_reason)
        ),
    )


def get_registration_outcomes(users: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return one row per registration with its ``outcome`` and, if accepted, its ``user_no``."""
    accepted = users.select(
        F.col("user_id").alias("request_id"),
        "user_name",
        "email",
        F.lit("accepted").alias("outcome"),
        "user_no",
    )
    return union_all([accepted, rejected])


def _get_registrations(requests: DataFrame) -> DataFrame:
    return get_requests_by_type(requests, "register", "user_name", "email")


def _has_required_fields() -> Column:
    return F.col("user_name").isNotNull() & F.col("email").isNotNull()


def _build_candidate_accounts(registrations: DataFrame) -> DataFrame:
    """Build candidate accounts from registrations with all required fields, without checking email uniqueness."""
    return registrations.filter(_has_required_fields()).select(
        F.col("request_id").alias("user_id"),
        "user_name",
        "email",
        F.col("at").alias("created"),
        F.lit(None).cast(REQUEST_ORDER_TYPE).alias("ended"),
    )


def _close_deleted_accounts(accounts_df: DataFrame, requests: DataFrame) -> DataFrame:
    """Set ``ended`` on each open account from its first delete request after creation, if any."""
    deletes = get_requests_by_type(requests, "delete", "user_id").select(
        "user_id", "at"
    )
    first_deletes = (
        lookup_join(
            deletes, accounts_df.select("user_id", "created"), ["user_id"], "inner"
        )
        .filter(F.col("at") > F.col("created"))
        .groupBy("user_id")
        .agg(F.min("at").alias("deleted"))
    )
    updated = accounts_df.join(first_deletes, "user_id", "left").withColumn(
        "ended", F.coalesce("ended", "deleted")
    )
    return updated.drop("deleted")
