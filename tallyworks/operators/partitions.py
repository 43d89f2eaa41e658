"""Partition sizing for workloads where input size is a poor estimate of compute cost."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.session import overridden
from tallyworks.sources.workspace import materialize

SHARD = "shard"

# Once training reaches this many tasks, task size grows by up to this factor before more tasks are added.
_SMALL_TASKS, _TASK_GROWTH = 64, 50
_SMALL_BOOSTING_TASKS = 4


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition across all cores before an expensive step, unless ``df`` already has enough partitions.

    Intended for scans and materialized results: counting the partitions of a longer plan would run its shuffles.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def repartition_into_shards(
    df: DataFrame, weight: Column, weight_per_shard: int
) -> DataFrame:
    """Add ``id`` and ``shard`` columns and create one partition per shard, with at least one shard per core.

    Windows and aggregations whose keys include the shard then need no shuffle.
    """
    materialized = materialize(df.withColumn("id", F.monotonically_increasing_id()))
    total_weight = materialized.agg(F.sum(weight)).first()[0] or 0
    num_shards = max(
        df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(total_weight / weight_per_shard),
    )
    return checkpoint_shards(
        materialized.withColumn(
            SHARD, F.pmod(F.hash("id"), F.lit(num_shards))
        ).repartitionById(num_shards, SHARD)
    )


def checkpoint_shards(df: DataFrame) -> DataFrame:
    """Materialize ``df`` with adaptive execution disabled, as checkpointing an adaptive plan loses its partitioning."""
    with overridden(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        return materialize(df)


def training_partitions(num_rows: int, rows_per_task: int) -> int:
    """Return the partition count for iterative training on ``num_rows`` rows.

    MLlib samples rows per partition, so the count depends only on the data to give the same model on any cluster.
    """
    target_tasks = math.ceil(num_rows / rows_per_task)
    return max(1, min(target_tasks, _SMALL_TASKS), target_tasks // _TASK_GROWTH)


def boosting_partitions(num_rows: int, rows_per_task: int) -> int:
    """Like :func:`training_partitions`, but for thousands of iterations, where launch overhead dominates small tasks.

    Partition size grows at the same rate as partition count, until it reaches its upper bound.
    """
    target_tasks = math.ceil(num_rows / rows_per_task)
    return max(
        1,
        min(target_tasks, _SMALL_BOOSTING_TASKS),
        math.isqrt(target_tasks),
        target_tasks // _TASK_GROWTH,
    )
