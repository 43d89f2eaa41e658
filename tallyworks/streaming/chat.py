"""Streaming moderation of chat messages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyworks.plans.chat.messages import BLOCKED_KEYWORDS, moderate_messages
from tallyworks.sources.tables import stream_table
from tallyworks.streaming.sinks import append_rows


def moderate_arrivals(
    spark: SparkSession,
    source: str,
    output: str,
    keywords: Sequence[str] = BLOCKED_KEYWORDS,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Moderate each incoming user message and append the result to the output table."""
    return append_rows(
        moderate_messages(
            stream_table(spark, source, "conversations", files_per_batch), keywords
        ),
        output,
    )
