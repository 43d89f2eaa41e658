"""Chat batch job. ``source`` is a folder containing the ``conversations`` table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyworks.plans.chat.messages import (
    BLOCKED_KEYWORDS,
    answer,
    build_model_requests,
    moderate_messages,
)
from tallyworks.sources.outputs import write_parquet
from tallyworks.sources.tables import read_table

RESPONSES_SCHEMA = "conv_id bigint, turn bigint, status int, body string"


def ask(
    spark: SparkSession,
    source: str,
    responses: str,
    output: str,
    keywords: Sequence[str] = BLOCKED_KEYWORDS,
) -> DataFrame:
    """Write a model request for each allowed message and return all messages with their refusal or stored response."""
    moderated = moderate_messages(read_table(spark, source, "conversations"), keywords)
    write_parquet(build_model_requests(moderated), f"{output}/requests")
    return answer(moderated, spark.read.schema(RESPONSES_SCHEMA).parquet(responses))
