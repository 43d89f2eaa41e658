"""Pairs of input and target text, and their fixed-length encoding for a text-to-text model."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.arrays import pad_with_zeros
from tallyworks.functions.text import tokens
from tallyworks.operators.vocabulary import build_vocabulary, encode_tokens

# Task prefix prepended to every model input.
PROMPT_PREFIX = "fix: "
MAX_TOKENS = 64

# One in every N pairs is held out from training to evaluate the sentence model.
HOLDOUT_EVERY = 5


def filter_valid_pairs(pairs: DataFrame) -> DataFrame:
    """Return the pairs with at least one token in both ``input`` and ``target``."""
    return pairs.filter(
        (F.size(tokens(F.col("input"))) > 0) & (F.size(tokens(F.col("target"))) > 0)
    )


def is_holdout() -> Column:
    return F.pmod("pair_id", F.lit(HOLDOUT_EVERY)) == HOLDOUT_EVERY - 1


def strip_prompt_prefix() -> Column:
    """Return the ``prompt`` column without the task prefix."""
    return F.regexp_replace("prompt", f"^{PROMPT_PREFIX}", "")


def build_conversation_pairs(conversations: DataFrame) -> DataFrame:
    """Pair each user turn (``input``) with the assistant turn that follows it (``target``)."""
    turns = conversations.dropna(subset=["text"])
    user_turns = turns.filter(F.col("role") == "user").select(
        "conv_id", "turn", F.col("text").alias("input")
    )
    assistant_turns = turns.filter(F.col("role") == "assistant").select(
        "conv_id",
        F.try_subtract("turn", F.lit(1)).alias("turn"),
        F.col("text").alias("target"),
    )
    return user_turns.join(assistant_turns, ["conv_id", "turn"])


def tokenize_pairs(pairs: DataFrame, prefix: str = PROMPT_PREFIX) -> DataFrame:
    """Prepend ``prefix`` to ``input``, then tokenize ``input`` and ``target`` without truncation."""
    return pairs.withColumns(
        {
            "input": tokens(F.concat(F.lit(prefix), "input")),
            "target": tokens(F.col("target")),
        }
    )


def build_pair_vocabulary(tokenized: DataFrame) -> DataFrame:
    """Build a ``token`` to ``id`` vocabulary from all pairs, assigning IDs by descending frequency."""
    return build_vocabulary(tokenized, F.concat("input", "target"))


def encode_pairs(
    tokenized: DataFrame, vocabulary: DataFrame, length: int = MAX_TOKENS
) -> DataFrame:
    """Encode each pair as ``input_ids``, ``attention_mask`` and ``target_ids``, truncated or padded to ``length``."""
    truncated = tokenized.withColumns(
        {column: F.slice(column, 1, length) for column in ("input", "target")}
    )
    encoded = encode_tokens(truncated, ["input", "target"], vocabulary)
    return encoded.select(
        *tokenized.drop("input", "target").columns,
        pad_with_zeros(F.col("input"), length).alias("input_ids"),
        pad_with_zeros(F.array_repeat(F.lit(1), F.size("input")), length).alias(
            "attention_mask"
        ),
        pad_with_zeros(F.col("target"), length).alias("target_ids"),
    )
