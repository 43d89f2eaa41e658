"""Shard assignment by best-fit-decreasing bin packing, keeping each group in a single shard.

Packing depends only on group sizes, so it is planned from a size histogram of bounded length. Spark sorts the groups
by descending size, and each group's rank is used to look up its shard in the broadcast plan. The plan grows with the
number of shards (at most a few dozen entries each), not with the number of groups.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.best_fit import Histogram, Packing, best_fit_decreasing, fit_into
from tallyworks.llm.joins import salted_join
from tallyworks.operators.joins import broadcast_if_small
from tallyworks.operators.ranking import with_position
from tallyworks.sources.outputs import write_parquet
from tallyworks.sources.workspace import materialize

# Group sizes are rounded up to this many significant bits, which wastes under 0.013% and leaves fewer than 420,000
# distinct sizes.
SIZE_DIGITS = 14


def shard_by_capacity(
    df: DataFrame, group_key: Column, size: Column, sort_key: Column, capacity: int
) -> DataFrame:
    """Add ``shard`` and ``slot`` columns, packing rows into a small number of shards of at most ``capacity`` each.

    Rows with the same ``group_key``, including null, share a shard. A group that exceeds the capacity gets its own
    shard. Slots are zero-based within each shard, ordered by group and then by ``sort_key``; ties and duplicate rows
    get distinct slots. A null or negative ``size`` is treated as 0. Existing ``shard`` or ``slot`` columns are replaced.
    """
    if capacity < 1:
        raise ValueError("The capacity must be positive")
    return _assign_shards(
        df, group_key, size, sort_key, partial(best_fit_decreasing, capacity=capacity)
    )


def shard_evenly(
    df: DataFrame, group_key: Column, size: Column, sort_key: Column, num_shards: int
) -> DataFrame:
    """Like :func:`shard_by_capacity`, but with the capacity reduced until all rows just fit in ``num_shards`` shards.

    Shards are roughly equal in size, except for those holding a single oversized group. If there are fewer groups
    than shards, the trailing shards are empty.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    return _assign_shards(
        df, group_key, size, sort_key, partial(fit_into, bin_count=num_shards)
    )


def write_shards(sharded_df: DataFrame, path: str) -> DataFrame:
    """Write rows to Parquet, partitioned by shard with each file sorted by slot, and return the written table."""
    return write_parquet(
        sharded_df.sortWithinPartitions("shard", "slot"), path, partition_by=["shard"]
    )


def _assign_shards(
    df: DataFrame,
    group_key: Column,
    size: Column,
    sort_key: Column,
    pack_bins: Callable[[Histogram], Packing],
) -> DataFrame:
    keys = [F.struct(group_key.alias("value")).alias("group"), sort_key.alias("order")]
    row_size = F.greatest(size.cast("long"), F.lit(0)).alias("size")
    keyed = materialize(df.select(*keys, row_size, F.struct("*").alias("row")))
    groups = keyed.groupBy("group").agg(
        _round_up_size(F.sum("size")).alias("load"), F.count("*").alias("members")
    )
    ranked = with_position(groups, [F.desc("load"), "group"], "rank")
    packing = pack_bins(
        [tuple(row) for row in ranked.groupBy("load").count().collect()]
    )
    plan_bc = df.sparkSession.sparkContext.broadcast(
        (np.array(packing.starts), np.array(packing.bins, np.int32))
    )

    @F.arrow_udf("int")
    def lookup_shard(ranks: pa.Array) -> pa.Array:
        starts, bins = plan_bc.value
        return pa.array(bins[np.searchsorted(starts, ranks.to_numpy()) - 1])

    sharded = salted_join(
        keyed,
        ranked.withColumn("shard", lookup_shard("rank")),
        "group",
        "members",
        deal_by="order",
    )
    numbered = with_position(
        sharded.select("row", "shard", "rank", "order"), ["shard", "rank", "order"]
    )
    shard_offsets = broadcast_if_small(
        numbered.groupBy("shard").agg(F.min("position").alias("first"))
    )
    row = (
        F.col("row")
        .withField("shard", F.col("shard"))
        .withField("slot", F.col("position") - F.col("first"))
    )
    return (
        numbered.join(shard_offsets, "shard").select(row.alias("row")).select("row.*")
    )


def _round_up_size(size: Column) -> Column:
    size_minus_one = F.greatest(size, F.lit(1)) - 1
    shift = F.greatest(F.length(F.bin(size_minus_one)) - SIZE_DIGITS, F.lit(0))
    return F.call_function(
        "shiftleft", F.call_function("shiftright", size_minus_one, shift) + 1, shift
    )
