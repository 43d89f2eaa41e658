"""Moderate user messages and join them to model responses. This module makes no remote calls."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.chat import extract_response_text, build_request_json
from tallyworks.functions.text import contains_any, strip
from tallyworks.operators.joins import lookup_join

# Keyword blocklist and the response returned for blocked messages.
BLOCKED_KEYWORDS = ("politics", "religion", "election", "god", "president", "vote")
REFUSAL_MESSAGE = "⚠️ That topic is restricted."

# Default hosted model and system prompt for requests.
MODEL = "mistralai/mistral-7b-instruct"
SYSTEM_PROMPT = "You are a helpful assistant."


def moderate_messages(
    conversations: DataFrame, keywords: Sequence[str] = BLOCKED_KEYWORDS
) -> DataFrame:
    """Return each trimmed, non-empty user ``message`` with ``blocked`` and ``refusal``. Supports batch and streaming.

    Keywords are matched as case-insensitive substrings, so "selection" is blocked because it contains "election".
    """
    return (
        conversations.filter(F.col("role") == "user")
        .select("conv_id", "turn", strip(F.col("text")).alias("message"))
        .filter(F.col("message") != "")
        .withColumn("blocked", contains_any(F.col("message"), keywords))
        .withColumn("refusal", F.when(F.col("blocked"), REFUSAL_MESSAGE))
    )


def build_model_requests(
    moderated: DataFrame, model: str = MODEL, system_prompt: str = SYSTEM_PROMPT
) -> DataFrame:
    """Build the JSON ``request`` payload for each allowed message."""
    request = build_request_json(F.col("message"), model, system_prompt).alias(
        "request"
    )
    return moderated.filter(~F.col("blocked")).select(
        "conv_id", "turn", "message", request
    )


def answer(moderated: DataFrame, responses: DataFrame) -> DataFrame:
    """Return each message with its ``response``: the refusal if blocked, otherwise the stored model response text.

    ``responses`` has ``conv_id``, ``turn``, the HTTP ``status`` and the JSON ``body``. Retries are deduplicated per
    turn, keeping the lowest status code. ``status`` and ``response`` are null for messages awaiting a response.
    """
    join_key = F.struct("conv_id", "turn")
    outcome = F.struct(
        "status", extract_response_text(F.col("status"), F.col("body")).alias("reply")
    )
    deduplicated = responses.groupBy(join_key.alias("asked")).agg(
        F.min(outcome).alias("outcome")
    )
    joined = lookup_join(
        moderated.withColumn("asked", F.when(~F.col("blocked"), join_key)),
        deduplicated,
        ["asked"],
    )
    response = F.coalesce("refusal", "outcome.reply").alias("response")
    return joined.select(
        "conv_id", "turn", "message", "blocked", "outcome.status", response
    )
