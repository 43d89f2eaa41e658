"""Chat queries. Each reads from a folder containing the ``conversations`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyworks.plans.chat.messages import (
    BLOCKED_KEYWORDS,
    build_model_requests,
    moderate_messages,
)
from tallyworks.sources.tables import read_table
from tallyworks.sources.workspace import new_scratch_path
from tallyworks.streaming.chat import moderate_arrivals

# These queries use a stricter blocklist: the default keywords plus two substrings.
STRICT_KEYWORDS = (*BLOCKED_KEYWORDS, "tion", "eau")


def chat_moderate(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user message with its ``blocked`` flag and, if blocked, the refusal message."""
    return moderate_messages(
        read_table(spark, folder, "conversations"), STRICT_KEYWORDS
    )


def chat_moderate_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all messages and return the stored moderation results."""
    return moderate_arrivals(
        spark, folder, new_scratch_path(spark, "moderation"), STRICT_KEYWORDS
    )


def chat_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Return the JSON request payload for each allowed message."""
    return build_model_requests(chat_moderate(spark, folder))
