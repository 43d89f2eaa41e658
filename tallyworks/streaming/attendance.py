"""Streaming jobs that maintain the attendance log and the user table from kiosk requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.operators.joins import lookup_join
from tallyworks.plans.attendance.logs import (
    is_valid_log_type,
    log_columns,
    get_log_requests,
    get_active_logs,
)
from tallyworks.plans.attendance.store import AttendanceStore
from tallyworks.plans.attendance.users import accounts, get_current_users
from tallyworks.sources.tables import create_local_df, stream_table
from tallyworks.sources.workspace import materialize
from tallyworks.streaming.sinks import UpsertTable, for_each_batch


def append_logs(
    spark: SparkSession, source: str, output: str, files_per_batch: int | None = None
) -> DataFrame:
    """Append incoming clock-ins and clock-outs to the attendance log, routing invalid log types to ``refused_logs``.

    A request may be re-sent at any later time, so the deduplication state retains every request seen. Requests
    covered by an applied delete, or already written by the delete job, are skipped.
    """
    store = AttendanceStore(spark, output)

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Spark commits a batch's state only when the batch is computed, so a retried batch must be computed too.
        requests = materialize(batch_df)
        if store.last_copy("log_batch").collect() == [(batch_id,)]:
            return
        min_ts = F.lit(
            requests.agg(F.min("at.requested_at").cast("string")).first()[0]
        ).cast("timestamp_ntz")
        existing_logs = store.last_copy("logs").filter(F.col("logged_at") >= min_ts)
        valid_logs = get_active_logs(
            requests.filter(is_valid_log_type()), store.last_copy("deletions")
        )
        invalid_logs = requests.filter(~is_valid_log_type()).select(*log_columns())
        appends = {
            "logs": valid_logs.join(existing_logs, "log_id", "left_anti"),
            "refused_logs": invalid_logs,
        }
        store.commit(
            {"log_batch": create_local_df(spark, "batch_id bigint", [(batch_id,)])},
            appends,
        )

    requests = get_log_requests(
        stream_table(spark, source, "kiosk_requests", files_per_batch)
    )
    for_each_batch(requests, f"{output}/log_stream", append_batch)
    return store.read("logs")


def maintain_users(
    spark: SparkSession, source: str, output: str, files_per_batch: int | None = None
) -> DataFrame:
    """Merge incoming registrations and deletions into the user table.

    A late request can change which user owns an email, so every email affected by a batch is recomputed. Requests are
    journalled by user, to look up the email for a delete, and by email, to find conflicting registrations.
    """
    user_journal = UpsertTable(
        spark, f"{output}/journal_by_user", ["user_id", "request_id"]
    )
    email_journal = UpsertTable(
        spark, f"{output}/journal_by_email", ["email", "request_id"]
    )
    users = UpsertTable(spark, f"{output}/table", ["email"])
    is_registration = F.col("request_type") == "register"

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        def upsert_and_read_history(
            journal: UpsertTable, new_requests: DataFrame, key: str
        ) -> DataFrame:
            journal.apply(batch_id, new_requests.dropna(subset=[key]))
            changes = journal.changed_by(batch_id)
            return (
                materialize(journal.read(batch_id, matching=changes))
                if batch_id
                else changes
            )

        user_history = upsert_and_read_history(
            user_journal, batch_df.distinct(), "user_id"
        )
        with_email = lookup_join(
            user_history.drop("email"),
            user_history.filter(is_registration).select("user_id", "email"),
            ["user_id"],
        )
        email_history = upsert_and_read_history(email_journal, with_email, "email")
        users.apply(
            batch_id,
            get_current_users(accounts(email_history)),
            deletes=email_history if batch_id else None,
        )

    requests = stream_table(spark, source, "kiosk_requests", files_per_batch).drop(
        "log_type", "faces", "image"
    )
    requests = requests.withColumn(
        "user_id",
        F.when(is_registration, F.col("request_id")).otherwise(F.col("user_id")),
    )
    for_each_batch(
        requests.filter(F.col("request_type").isin("register", "delete")),
        output,
        merge_batch,
    )
    return users.read()
