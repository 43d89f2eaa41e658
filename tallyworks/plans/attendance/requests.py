"""The kiosk request log, from which users, attendance logs and face samples are derived."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REQUEST_ORDER_TYPE = "struct<requested_at: timestamp_ntz, request_id: bigint>"


def get_requests_by_type(
    requests: DataFrame, request_type: str, *columns: str
) -> DataFrame:
    """Return ``request_id``, ``at`` and the given columns for one request type, deduplicating retries.

    ``at`` is a (timestamp, request ID) sort key that defines a total ordering of requests by event time.
    """
    return (
        requests.filter(F.col("request_type") == request_type)
        .select("request_id", "requested_at", *columns)
        .distinct()
        .select(
            "request_id", F.struct("requested_at", "request_id").alias("at"), *columns
        )
    )
