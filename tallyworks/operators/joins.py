"""Joins that stay parallel under key skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.operators.cleaning import union_all
from tallyworks.operators.running import LastNonNull, running
from tallyworks.sources.workspace import materialize

BROADCAST_ROWS_SETTING = "spark.tallyworks.maxBroadcastRows"
DEFAULT_BROADCAST_ROWS = 250_000


def broadcast_if_small(df: DataFrame, weight: Column | None = None) -> DataFrame:
    """Materialize ``df`` and hint it as the build side of a hash join, so that the other side is never sorted.

    Uses a broadcast join if the row count is within the limit, and a shuffled hash join otherwise. For rows of
    varying width, pass ``weight`` to use its sum instead of the row count.
    """
    materialized = materialize(df)
    limit = int(
        df.sparkSession.conf.get(BROADCAST_ROWS_SETTING, str(DEFAULT_BROADCAST_ROWS))
    )
    row_count = (
        materialized.count()
        if weight is None
        else materialized.agg(F.sum(weight)).first()[0] or 0
    )
    return materialized.hint("broadcast" if row_count <= limit else "shuffle_hash")


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed ``df`` to a ``lookup`` table with one row per key. Null keys never match.

    Adaptive query execution splits a hot key across tasks only if both sides are shuffled for that join alone.
    It skips this when an adjacent aggregation or join shares the partitioning. The keys are therefore wrapped in
    a struct whose fields are named after the lookup table's columns, which no other step partitions by.
    """
    join_key = F.struct(
        *(F.col(name).alias("_".join([name, *lookup.columns])) for name in keys)
    )
    keyed_lookup = (
        lookup.dropna(subset=keys).withColumn("_lookup_key", join_key).drop(*keys)
    )
    return df.join(keyed_lookup, join_key == F.col("_lookup_key"), how).drop(
        "_lookup_key"
    )


def asof_join(
    left: DataFrame,
    right: DataFrame,
    by: Sequence[str],
    left_time: str,
    right_time: str,
    value_cols: Sequence[str],
    tiebreak: Sequence[str] = (),
) -> DataFrame:
    """Add to each ``left`` row the ``value_cols`` of the latest ``right`` row with its key, at or before its time.

    Ties on time are broken by the largest ``tiebreak``. The values are null if there is no match, or if the key or
    time is null. Both sides are unioned and go through one running window, which avoids a range join.
    """
    tiebreak_cols = {f"_tie{index}": F.col(name) for index, name in enumerate(tiebreak)}
    right_rows = right.dropna(subset=[*by, right_time]).select(
        *by,
        F.col(right_time).alias("_time"),
        F.lit(False).alias("_is_left"),
        *(value.alias(name) for name, value in tiebreak_cols.items()),
        F.struct(*value_cols).alias("_values"),
    )
    left_rows = left.withColumns({"_time": F.col(left_time), "_is_left": F.lit(True)})
    merged = running(
        union_all([left_rows, right_rows]),
        by,
        ["_time", "_is_left", *tiebreak_cols],
        _match=LastNonNull(F.col("_values")),
    )
    return merged.filter("_is_left").select(*left.columns, "_match.*")


def flag_exists(
    df: DataFrame, other: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Add a non-null boolean ``output_col`` indicating whether ``other`` has a row with the same ``keys``."""
    existing_keys = other.select(*keys).distinct().withColumn(output_col, F.lit(True))
    return lookup_join(df, existing_keys, keys).withColumn(
        output_col, F.col(output_col).isNotNull()
    )
