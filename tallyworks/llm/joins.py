"""Salted join of rows to their groups, for skewed data where one key may account for a third of the rows."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.sources.tables import create_local_df

SLICE_ROWS = 500


def salted_join(
    rows: DataFrame, groups: DataFrame, key: str, size: str, deal_by: str
) -> DataFrame:
    """Join ``rows`` to the materialized ``groups`` table, which has one row per ``key`` with its row count in ``size``.

    Keys with more rows than the average partition are salted: their rows are hashed into buckets on ``deal_by``, and
    the group row is replicated to each bucket. There are fewer hot keys than partitions, so collecting them is safe.
    """
    spark = rows.sparkSession
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    avg_partition_rows = groups.agg(F.sum(size) / n_partitions).scalar()
    hot_keys = groups.filter(
        F.col(size) > F.greatest(avg_partition_rows, F.lit(SLICE_ROWS))
    ).select(F.xxhash64(key), size)
    bucket_counts = {
        digest: min(math.ceil(n_rows / SLICE_ROWS), 4 * n_partitions)
        for digest, n_rows in hot_keys.collect()
    }
    if not bucket_counts:
        return rows.join(groups.hint("merge"), key)

    bucket_lookup = F.broadcast(
        create_local_df(
            spark, "_digest bigint, _slices bigint", list(bucket_counts.items())
        )
    )
    is_hot_key = F.xxhash64(key) == F.col("_digest")
    n_buckets = F.coalesce("_slices", F.lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return df.join(bucket_lookup, is_hot_key, "left").select(
            *df.columns, salt.alias("_salt")
        )

    salted_rows = add_salt(rows, F.pmod(F.xxhash64(deal_by), n_buckets))
    replicated_groups = add_salt(groups, F.explode(F.sequence(F.lit(0), n_buckets - 1)))
    return salted_rows.join(replicated_groups.hint("merge"), [key, "_salt"]).drop(
        "_salt"
    )
