"""Cascading deletes of users and their logs and face samples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.operators.removals import count_removed_rows
from tallyworks.plans.attendance.faces import get_sample_deletions


def build_deletion_report(
    deletes: DataFrame, accounts: DataFrame, logs: DataFrame, samples: DataFrame
) -> DataFrame:
    """Report whether each delete request closed an account, and how many ``logs`` and ``samples`` it removes.

    A delete removes the earlier logs of its user id and, if that user is active, the samples under their name.
    """
    return (
        deletes.join(
            count_removed_rows(logs, deletes, "user_id", "logs_removed"), "at", "left"
        )
        .join(
            count_removed_rows(
                samples, get_sample_deletions(accounts), "label", "samples_removed"
            ),
            "at",
            "left",
        )
        .withColumn("user_found", F.col("samples_removed").isNotNull())
        .fillna(0, ["logs_removed", "samples_removed"])
    )
