"""Removal events (tombstones) in a log. Each deletes its key's earlier rows; rows and removals are ordered by ``at``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.operators.cleaning import union_all
from tallyworks.operators.joins import lookup_join
from tallyworks.operators.running import running_count_if, running


def filter_after_last_removal(
    df: DataFrame, removals: DataFrame, key: str
) -> DataFrame:
    """Drop the rows at or before their key's latest removal. Rows with a null key are never removed."""
    latest_removals = removals.groupBy(key).agg(F.max("at").alias("_removed"))
    is_active = F.col("_removed").isNull() | (F.col("at") > F.col("_removed"))
    return lookup_join(df, latest_removals, [key]).filter(is_active).drop("_removed")


def count_removed_rows(
    df: DataFrame, removals: DataFrame, key: str, output_col: str
) -> DataFrame:
    """For each removal with a non-null key, return ``at`` and the number of newly deleted rows as ``output_col``."""
    affected = lookup_join(
        df.select(key, "at"), removals.select(key).distinct(), [key], "left_semi"
    )
    valid_removals = removals.select(key, "at").dropna()
    timeline = union_all(
        [
            affected.withColumn("is_removal", F.lit(False)),
            valid_removals.withColumn("is_removal", F.lit(True)),
        ]
    )
    is_removal = F.col("is_removal")
    return (
        running(
            timeline,
            [key],
            ["at"],
            earlier_removals=running_count_if(is_removal, before=True),
        )
        .groupBy(key, "earlier_removals")
        .agg(
            F.max(F.when(is_removal, F.col("at"))).alias("at"),
            F.count_if(~is_removal).alias(output_col),
        )
        .select("at", output_col)
        .dropna()
    )
