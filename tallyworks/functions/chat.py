"""Expressions for building and parsing the JSON payloads of a chat completion API."""

from __future__ import annotations

from http import HTTPStatus

from pyspark.sql import Column
from pyspark.sql import functions as F

_RESPONSE_SCHEMA = "choices array<struct<message: struct<content: string>>>"


def build_request_json(user_message: Column, model: str, system_prompt: str) -> Column:
    """Build a request body with one system message, one user message and no conversation history."""
    messages = F.array(
        _build_message("system", F.lit(system_prompt)),
        _build_message("user", user_message),
    )
    return F.to_json(F.struct(F.lit(model).alias("model"), messages.alias("messages")))


def extract_response_text(status: Column, body: Column) -> Column:
    """Return the first choice's content for an HTTP 200 response, or ``Error: <status>`` otherwise."""
    first_choice = F.get(F.from_json(body, _RESPONSE_SCHEMA)["choices"], 0)
    error_message = F.concat(F.lit("Error: "), status.cast("string"))
    return F.when(
        status == HTTPStatus.OK.value, first_choice["message"]["content"]
    ).otherwise(error_message)


def _build_message(role: str, content: Column) -> Column:
    return F.struct(F.lit(role).alias("role"), content.alias("content"))
