"""Operators on half-open intervals ``[start, end)`` per key. A null end means that the interval is unbounded."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tallyworks.functions.arrays import collect_in_order
from tallyworks.operators.joins import lookup_join
from tallyworks.operators.running import (
    running_count_if,
    min_slice_rows,
    row_number,
    running,
)
from tallyworks.sources.workspace import materialize

# A key with more intervals than this is not collected into a single row.
MAX_FOLD_INTERVALS = 1_000


def select_non_overlapping(
    intervals: DataFrame, keys: Sequence[str], start: str, end: str
) -> DataFrame:
    """Greedily select non-overlapping intervals for each key, in order of start.

    A rejected interval does not block later ones, so each decision depends on the previous ones. Small keys use a
    single fold; hot keys use a number of joins logarithmic in the number of selected intervals. Keys must be
    non-null, starts must be unique within a key, and every interval must end after it starts.
    """
    intervals = materialize(intervals)
    limit = min(MAX_FOLD_INTERVALS, min_slice_rows(intervals.sparkSession))
    hot_keys = intervals.groupBy(*keys).count().filter(F.col("count") > limit)
    if hot_keys.isEmpty():
        return _select_by_fold(intervals, keys, start, end)
    regular, skewed = (
        lookup_join(intervals, hot_keys, keys, how)
        for how in ("left_anti", "left_semi")
    )
    return _select_by_fold(regular, keys, start, end).unionByName(
        _select_by_pointer_doubling(skewed, keys, start, end)
    )


def min_active_value(
    intervals: DataFrame, keys: Sequence[str], start: str, end: str, value: str
) -> DataFrame:
    """Return the minimum ``value`` among a key's active intervals at every start and end point (``since``).

    The value is null when no interval is active. All endpoints of a key must be distinct. As in a segment tree, each
    interval is decomposed into a few aligned blocks of 1, 2, 4, ... consecutive change points, and each change point
    looks up its enclosing block at every level, so overlapping intervals are never joined to each other.
    """
    bounds = intervals.select(
        *keys, value, start, F.posexplode(F.array(start, end)).alias("is_end", "since")
    )
    bounds = bounds.dropna(subset=["since"])
    change_counts = bounds.groupBy(*keys).agg(F.count("*").alias("changes"))
    changes = materialize(
        lookup_join(
            running(bounds, keys, ["since"], change=row_number()), change_counts, keys
        )
    )

    levels = F.explode(F.sequence(F.lit(0), F.length(F.bin("changes")) - 1)).alias(
        "level"
    )
    spans = changes.groupBy(*keys, start, value, "changes").agg(
        F.min("change").alias("first"),
        F.coalesce(
            F.max(F.when(F.col("is_end") == 1, F.col("change"))), F.col("changes") + 1
        ).alias("after"),
    )
    # At each level, blocks low .. high - 1 lie inside the span; only the outer two can have a parent that does not.
    low = F.expr("((first - 1) >> level) + 1")
    high = F.expr("after >> level")
    outer_blocks = F.array_compact(
        F.array(F.when(low % 2 == 1, low), F.when(high % 2 == 1, high - 1))
    )
    blocks = (
        spans.select("*", levels)
        .filter(low < high)
        .select(*keys, value, "level", F.explode(outer_blocks).alias("block"))
        .groupBy(*keys, "level", "block")
        .agg(F.min(value).alias(value))
    )
    probes = changes.select(*keys, "since", "change", levels).withColumn(
        "block", F.expr("change >> level")
    )
    return (
        lookup_join(probes, blocks, [*keys, "level", "block"])
        .groupBy(*keys, "since")
        .agg(F.min(value).alias(value))
    )


def _select_by_fold(
    intervals: DataFrame, keys: Sequence[str], start: str, end: str
) -> DataFrame:
    def append_if_disjoint(acc: Column, interval: Column) -> Column:
        last_selected = F.try_element_at(acc, F.lit(-1))
        is_disjoint = last_selected.isNull() | (last_selected[end] <= interval[start])
        return F.when(is_disjoint, F.concat(acc, F.array(interval))).otherwise(acc)

    empty_array = F.array().cast(ArrayType(intervals.schema.toNullable()))
    selected = F.aggregate(
        collect_in_order(F.struct(*intervals.columns), start),
        empty_array,
        append_if_disjoint,
    )
    return (
        intervals.groupBy(*keys)
        .agg(selected.alias("admitted"))
        .select(F.inline("admitted"))
    )


def _select_by_pointer_doubling(
    intervals: DataFrame, keys: Sequence[str], start: str, end: str
) -> DataFrame:
    """Link each interval to the first one starting at or after its end, then traverse from the earliest interval."""
    # On ties, an end sorts before a start.
    bounds = intervals.select(
        *keys, start, F.posexplode(F.array(end, start)).alias("is_start", "at")
    )
    is_start = F.col("is_start") == 1
    numbered = materialize(
        running(
            bounds.dropna(subset=["at"]),
            keys,
            ["at", "is_start"],
            started=running_count_if(is_start),
        )
        .groupBy(*keys, start)
        .agg(
            F.max(F.when(is_start, F.col("started"))).alias("number"),
            F.max(F.when(~is_start, F.col("started") + 1)).alias("next"),
        )
    )
    node_key = [*keys, "number"]
    selected = numbered.filter(F.col("number") == 1).select(*node_key)
    links = numbered.select(*node_key, "next").dropna()
    while True:
        # Given the first n selected intervals and links that jump n steps, one join finds the next n.
        frontier = materialize(
            selected.join(links, node_key).select(*keys, F.col("next").alias("number"))
        )
        if frontier.isEmpty():
            return intervals.join(
                numbered.join(selected, node_key), [*keys, start], "left_semi"
            )
        selected = selected.unionByName(frontier)
        first_hop = links.select(
            *keys, F.col("number").alias("origin"), F.col("next").alias("number")
        )
        links = materialize(
            first_hop.join(links, node_key).select(
                *keys, F.col("origin").alias("number"), "next"
            )
        )
