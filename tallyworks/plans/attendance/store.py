"""Versioned storage for users, logs and face samples, shared by all attendance jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.plans.attendance.requests import REQUEST_ORDER_TYPE
from tallyworks.plans.attendance.users import REFUSED_SCHEMA, USERS_SCHEMA
from tallyworks.sources.tables import column_names, create_local_df
from tallyworks.sources.versions import VersionedDirectory

_LOG_SCHEMA = "log_id bigint, user_id bigint, log_type string, logged_at timestamp_ntz"

TABLES = {
    "users": USERS_SCHEMA,
    "former_users": USERS_SCHEMA,
    "refused_users": REFUSED_SCHEMA,
    "samples": f"request_id bigint, at {REQUEST_ORDER_TYPE}, label string, sample_no bigint, image binary",
    "rejected_samples": "request_id bigint, user_id bigint, problem string",
    "logs": _LOG_SCHEMA,
    "refused_logs": _LOG_SCHEMA,
    "deletions": f"""
        request_id bigint, at {REQUEST_ORDER_TYPE}, user_id bigint, user_found boolean, logs_removed bigint,
        samples_removed bigint""",
    "log_batch": "batch_id bigint",
}


class AttendanceStore:
    """Versioned store for ``TABLES`` under ``output``. Each version is an atomic commit of one job's changes.

    A table consists of its latest snapshot plus any rows appended since. Assumes a single writer at a time.
    """

    def __init__(self, spark: SparkSession, output: str) -> None:
        self._versions = VersionedDirectory(spark, f"{output}/store")

    def read(self, name: str) -> DataFrame:
        """Read a table's current rows, or return an empty DataFrame if it has not been written yet."""
        snapshot_version = max(self._versions.numbers(name), default=-1)
        append_versions = [
            version
            for version in self._versions.numbers(f"{name}_appended")
            if version > snapshot_version
        ]
        snapshot = self.last_copy(name)
        return (
            snapshot.union(self._versions.read(f"{name}_appended", *append_versions))
            if append_versions
            else snapshot
        )

    def last_copy(self, name: str) -> DataFrame:
        """Read a table's latest full snapshot, excluding later appends."""
        versions = self._versions.numbers(name)
        return (
            self._versions.read(name, versions[-1])
            if versions
            else create_local_df(self._versions.spark, TABLES[name])
        )

    def accounts(self) -> DataFrame:
        """Return the union of current and former users."""
        return self.read("users").union(self.read("former_users"))

    def commit(
        self,
        overwrites: dict[str, DataFrame],
        appends: dict[str, DataFrame] | None = None,
    ) -> None:
        """Publish the given table overwrites and appends as a single version."""
        tables_by_suffix = {"": overwrites, "_appended": appends or {}}
        self._versions.publish(
            {
                name + suffix: table.select(*column_names(TABLES[name]))
                for suffix, tables in tables_by_suffix.items()
                for name, table in tables.items()
            }
        )


def build_user_tables(accounts: DataFrame, rejected: DataFrame) -> dict[str, DataFrame]:
    """Build the store's tables for current users, former users and rejected registrations."""
    is_current = F.col("ended").isNull()
    return {
        "users": accounts.filter(is_current),
        "former_users": accounts.filter(~is_current),
        "refused_users": rejected,
    }
