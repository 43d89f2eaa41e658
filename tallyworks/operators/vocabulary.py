"""Build a vocabulary from a corpus and encode tokens as ids."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.operators.ranking import with_position
from tallyworks.sources.workspace import materialize

# Limits on the number and character length of the most frequent tokens that are broadcast.
MAX_FREQUENT_TOKENS = 100_000
_MAX_FREQUENT_TOKEN_LENGTH = 64


def build_vocabulary(df: DataFrame, tokens: Column) -> DataFrame:
    """Return each ``token`` in the ``tokens`` arrays with its ``frequency`` and 1-based ``id``, most frequent first."""
    counts = (
        df.select(F.explode(tokens).alias("token"))
        .groupBy("token")
        .agg(F.count("*").alias("frequency"))
    )
    return with_position(counts, [F.desc("frequency"), "token"], "id")


def encode_tokens(
    df: DataFrame,
    columns: Sequence[str],
    vocabulary: DataFrame,
    max_frequent_tokens: int = MAX_FREQUENT_TOKENS,
) -> DataFrame:
    """Replace the token arrays in ``columns`` with arrays of ids. Out-of-vocabulary tokens are dropped.

    The most frequent tokens would skew a shuffle join, so they are resolved with a broadcast join of bounded
    size. Only the remaining tokens are shuffled by token.
    """
    indexed = materialize(df.withColumn("_row", F.monotonically_increasing_id()))
    occurrences = indexed.select(
        "_row", F.posexplode(F.array(*columns)).alias("side", "tokens")
    ).select("_row", "side", F.posexplode("tokens").alias("place", "token"))
    token_ids = vocabulary.select("token", "id")
    is_frequent = (F.col("id") <= max_frequent_tokens) & (
        F.length("token") <= _MAX_FREQUENT_TOKEN_LENGTH
    )
    with_frequent_ids = occurrences.join(
        F.broadcast(token_ids.filter(is_frequent)), "token", "left"
    )
    rare_matches = (
        with_frequent_ids.filter(F.col("id").isNull())
        .drop("id")
        .join(token_ids.filter(~is_frequent), "token")
    )

    def collect_ids(column_index: int) -> Column:
        return F.sort_array(
            F.collect_list(
                F.when(F.col("side") == column_index, F.struct("place", "id"))
            )
        )["id"]

    encoded = (
        with_frequent_ids.dropna(subset=["id"])
        .unionByName(rare_matches)
        .groupBy("_row")
        .agg(
            *(
                collect_ids(column_index).alias(name)
                for column_index, name in enumerate(columns)
            )
        )
    )
    empty_ids = F.array().cast("array<bigint>")
    joined = indexed.drop(*columns).join(encoded, "_row", "left")
    return joined.withColumns(
        {name: F.coalesce(name, empty_ids) for name in columns}
    ).select(*df.columns)
