"""Attendance log of clock-in and clock-out events."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.dates import format_time_of_day
from tallyworks.operators.joins import lookup_join
from tallyworks.operators.quality import find_domain_violations, in_domain
from tallyworks.operators.ranking import with_position
from tallyworks.operators.removals import filter_after_last_removal
from tallyworks.plans.attendance.requests import get_requests_by_type
from tallyworks.plans.attendance.users import get_current_users

CLOCK_IN, CLOCK_OUT = "IN", "OUT"
LOG_TYPES = (CLOCK_IN, CLOCK_OUT)


def get_log_requests(requests: DataFrame) -> DataFrame:
    """Return clock-in and clock-out requests. Supports batch and streaming DataFrames."""
    return get_requests_by_type(requests, "log", "user_id", "log_type")


def log_columns() -> list[Column | str]:
    """Return the columns that map a log request to the attendance log schema."""
    return [
        F.col("request_id").alias("log_id"),
        "user_id",
        "log_type",
        F.col("at.requested_at").alias("logged_at"),
    ]


def logs_to_requests(logs: DataFrame) -> DataFrame:
    """Convert attendance log rows back to the :func:`get_log_requests` schema."""
    request_id = F.col("log_id").alias("request_id")
    sort_key = F.struct(F.col("logged_at").alias("requested_at"), request_id).alias(
        "at"
    )
    return logs.select(request_id, sort_key, "user_id", "log_type")


def is_valid_log_type() -> Column:
    """Check that ``log_type`` is an allowed value or null. Does not check that the user exists."""
    return in_domain(F.col("log_type"), LOG_TYPES, allow_null=True)


def get_accepted_logs(requests: DataFrame) -> DataFrame:
    return get_log_requests(requests).filter(is_valid_log_type())


def refused_logs(requests: DataFrame) -> DataFrame:
    violations = find_domain_violations(
        get_log_requests(requests), "log_type", LOG_TYPES, allow_null=True
    )
    return violations.select("request_id", "at.requested_at", "user_id", "log_type")


def get_active_logs(accepted_logs: DataFrame, deletes: DataFrame) -> DataFrame:
    """Build the attendance log from ``accepted_logs``, excluding rows followed by a delete request for their user."""
    return filter_after_last_removal(accepted_logs, deletes, "user_id").select(
        *log_columns()
    )


def get_attendance_history(
    requests: DataFrame,
    accounts: DataFrame,
    date: datetime.date | None = None,
    user_id: int | None = None,
) -> DataFrame:
    """Return current users' attendance records and names, newest first, optionally filtered by date or user."""
    records = get_active_logs(
        get_accepted_logs(requests), get_requests_by_type(requests, "delete", "user_id")
    )
    records = records.withColumn("log_date", F.col("logged_at").cast("date"))
    if date is not None:
        records = records.filter(F.col("log_date") == date)
    if user_id is not None:
        records = records.filter(F.col("user_id") == user_id)
    enriched = lookup_join(
        records,
        get_current_users(accounts).select("user_id", "user_name"),
        ["user_id"],
        "inner",
    )
    return with_position(enriched, [F.desc("logged_at"), F.desc("log_id")]).select(
        "log_id",
        "user_id",
        "user_name",
        F.when(F.col("log_type") == CLOCK_IN, "Clock In")
        .otherwise("Clock Out")
        .alias("clock_label"),
        "log_date",
        format_time_of_day(F.col("logged_at")).alias("log_time"),
        "position",
    )
