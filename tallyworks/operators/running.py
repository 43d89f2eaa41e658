"""Running aggregates per key that stay parallel under data skew.

A plain window sends all rows of a key to one task. :class:`SplitWindow` splits each skewed key into slices
that are consecutive in the window's order, runs the window within each slice, and merges in the aggregate of the
key's preceding slices. Split points only affect load balancing: results are exact wherever they fall.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tallyworks.sources.workspace import materialize

MIN_SLICE_ROWS_SETTING = "spark.tallyworks.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 25_000

# Approximate upper limit on the number of split points, regardless of input size. This bounds the sample they
# are drawn from and the broadcasts below, which hold a fixed number of entries per split point.
MAX_SLICES = 65_536

# Number of slices in a task's even share of the rows. Only keys that exceed that share are split.
_SLICES_PER_TASK = 4
_SAMPLES_PER_SLICE = 16

_KEY = "_window_key"
_SLICE = "_window_slice"
_CUTS = "_window_cuts"
_ROW = "_window_row"


def min_slice_rows(spark: SparkSession) -> int:
    """Return the minimum slice size: the per-key row count that is not worth spreading across tasks."""
    return int(spark.conf.get(MIN_SLICE_ROWS_SETTING, str(DEFAULT_MIN_SLICE_ROWS)))


# A running aggregate implements three methods: ``over`` evaluates it over a window frame, ``of_slice`` aggregates
# a whole slice, and ``combine`` merges the result of the preceding slices with a row's result within its slice.


@dataclass(frozen=True)
class RunningSum:
    """Cumulative sum of ``value``, or 0 if there are no values. ``before`` excludes the current row."""

    value: Column
    before: bool = False

    @staticmethod
    def over(value: Column, frame: WindowSpec) -> Column:
        return F.coalesce(F.sum(value).over(frame), F.lit(0))

    def of_slice(self, order: Column) -> Column:
        return F.sum(self.value)

    @staticmethod
    def combine(preceding: Column, current: Column) -> Column:
        return F.coalesce(preceding, F.lit(0)) + current


@dataclass(frozen=True)
class LastNonNull:
    """Last non-null ``value`` up to the current row (forward fill). ``before`` excludes the current row."""

    value: Column
    before: bool = False

    @staticmethod
    def over(value: Column, frame: WindowSpec) -> Column:
        return F.last(value, ignorenulls=True).over(frame)

    def of_slice(self, order: Column) -> Column:
        return F.max_by(self.value, F.when(self.value.isNotNull(), order))

    @staticmethod
    def combine(preceding: Column, current: Column) -> Column:
        return F.coalesce(current, preceding)


def running_count_if(condition: Column, before: bool = False) -> RunningSum:
    """Return a running count of the rows that satisfy ``condition``."""
    return RunningSum(condition.cast("long"), before)


def row_number(first: Literal[0, 1] = 1) -> RunningSum:
    """Return the row number within each key, starting at ``first``. From 0, it is the count of preceding rows."""
    return RunningSum(F.lit(1), before=first == 0)


@dataclass(frozen=True)
class SplitWindow:
    """A window partitioned by ``keys`` and ordered ascending by ``order``, with skewed keys split into slices."""

    keys: Sequence[str]
    order: Sequence[str]
    cuts: DataFrame | None = None
    most_cuts: int = 0

    @classmethod
    def fit(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> SplitWindow:
        """Detect the skewed keys of ``df`` and choose their split points from a row count and a sample.

        ``df`` only needs a distribution similar to the DataFrames the window will run over, so pass the cheapest
        one, such as a log before deduplication. If no key is skewed, the result is a plain window.
        """
        spark = df.sparkSession
        num_slices = min(
            int(spark.conf.get("spark.sql.shuffle.partitions")) * _SLICES_PER_TASK,
            MAX_SLICES,
        )
        row_count = df.count()
        rows_per_slice = max(min_slice_rows(spark), row_count // num_slices)
        if row_count < 2 * _SLICES_PER_TASK * rows_per_slice:
            return cls(keys, order)

        samples_per_slice = min(_SAMPLES_PER_SLICE, rows_per_slice)
        # Hash-based sampling is deterministic across task retries, regardless of the order rows are read in.
        is_sampled = (
            F.pmod(F.xxhash64(*keys, *order), F.lit(rows_per_slice)) < samples_per_slice
        )
        sample = (
            df.filter(is_sampled)
            .select(_null_safe_key(keys).alias(_KEY), F.struct(*order).alias("point"))
            .distinct()
        )
        split_points = materialize(
            sample.withColumn(
                "place", F.row_number().over(Window.partitionBy(_KEY).orderBy("point"))
            )
            .filter(F.col("place") % samples_per_slice == 0)
            .groupBy(_KEY)
            .agg(F.sort_array(F.collect_list("point")).alias(_CUTS))
            .filter(F.size(_CUTS) >= _SLICES_PER_TASK)
        )
        max_split_points = split_points.agg(F.max(F.size(_CUTS))).first()[0]
        return (
            cls(keys, order, split_points, max_split_points)
            if max_split_points
            else cls(keys, order)
        )

    def running(
        self,
        df: DataFrame,
        *steps: dict[str, RunningSum | LastNonNull],
        is_stored: bool = False,
    ) -> DataFrame:
        """Add one column per named aggregate. A step may use the columns of earlier steps; all share one shuffle.

        If any key is split, every step rescans the input, so it is materialized first unless ``is_stored`` is set.
        """
        if self.cuts is None:
            window_spec = Window.partitionBy(*self.keys).orderBy(*self.order)
            for step in steps:
                df = df.withColumns(
                    {
                        name: _running_aggregate(aggregate, window_spec)
                        for name, aggregate in step.items()
                    }
                )
            return df

        df = self._with_slice(df) if is_stored else materialize(self._with_slice(df))
        for step in steps:
            df = self._run_in_slices(df, step)
        return df.drop(_SLICE)

    def overlapping(
        self, df: DataFrame, preceding: int
    ) -> tuple[DataFrame, SplitWindow]:
        """Make each slice its own window partition, prefixed with copies of the ``preceding`` rows before it.

        Returns those rows and an unsplit window over them. Rows that tie in the window's order count as one.
        """
        if self.cuts is None:
            return df, self
        sliced = self._with_slice(df)
        slice_keys = [*self.keys, _SLICE]
        row_key = _null_safe_key([*self.keys, *self.order])
        descending_window = Window.partitionBy(*slice_keys).orderBy(
            *map(F.desc, self.order)
        )
        positions = (
            sliced.filter(F.col(_SLICE).isNotNull())
            .select(*slice_keys, *self.order)
            .distinct()
        )
        tail_rows = positions.withColumn(
            _ROW, F.row_number().over(descending_window)
        ).filter(F.col(_ROW) <= preceding)
        # A slice can be shorter than the overlap, so a row may need to be copied into several later slices.
        lookahead = (
            Window.partitionBy(*self.keys)
            .orderBy(*self.order)
            .rowsBetween(Window.currentRow, preceding)
        )
        overlap_bounds = materialize(
            tail_rows.select(
                row_key.alias(_KEY), F.max(_SLICE).over(lookahead).alias("_reach")
            )
        )
        slice_ids = F.coalesce(F.sequence(_SLICE, "_reach"), F.array(_SLICE))
        replicated = sliced.join(
            F.broadcast(overlap_bounds), row_key == F.col(_KEY), "left"
        ).withColumn(_SLICE, F.explode(slice_ids))
        return replicated.drop(_KEY, "_reach"), SplitWindow(slice_keys, self.order)

    def _with_slice(self, df: DataFrame) -> DataFrame:
        """Add a slice id by binary search: the count of split points at or before the row, or null for unsplit keys."""

        def search_step(index: Column, stride: Column) -> Column:
            return F.when(
                F.get(_CUTS, index + stride - 1) <= F.struct(*self.order),
                index + stride,
            ).otherwise(index)

        strides = F.lit(
            [2**bit for bit in reversed(range(self.most_cuts.bit_length()))]
        )
        slice_id = F.when(
            F.col(_CUTS).isNotNull(), F.aggregate(strides, F.lit(0), search_step)
        )
        with_split_points = df.join(
            F.broadcast(self.cuts), _null_safe_key(self.keys) == F.col(_KEY), "left"
        )
        return with_split_points.withColumn(_SLICE, slice_id).drop(_KEY, _CUTS)

    def _run_in_slices(
        self, df: DataFrame, step: dict[str, RunningSum | LastNonNull]
    ) -> DataFrame:
        slice_totals = (
            df.filter(F.col(_SLICE).isNotNull())
            .groupBy(*self.keys, _SLICE)
            .agg(
                *(
                    aggregate.of_slice(F.struct(*self.order)).alias(name)
                    for name, aggregate in step.items()
                )
            )
        )
        preceding_slices = (
            Window.partitionBy(*self.keys)
            .orderBy(_SLICE)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        slice_key = _null_safe_key([*self.keys, _SLICE])
        prefix_totals = slice_totals.select(
            slice_key.alias(_KEY),
            F.struct(
                *(
                    step[name].over(F.col(name), preceding_slices).alias(name)
                    for name in step
                )
            ).alias("_carried"),
        )
        slice_window = Window.partitionBy(*self.keys, _SLICE).orderBy(*self.order)
        return (
            df.withColumns(
                {
                    name: _running_aggregate(aggregate, slice_window)
                    for name, aggregate in step.items()
                }
            )
            .join(
                F.broadcast(materialize(prefix_totals)),
                slice_key == F.col(_KEY),
                "left",
            )
            .withColumns(
                {
                    name: step[name].combine(F.col("_carried")[name], F.col(name))
                    for name in step
                }
            )
            .drop(_KEY, "_carried")
        )


def running(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **aggregates: RunningSum | LastNonNull,
) -> DataFrame:
    """Add running aggregates over a :class:`SplitWindow` fitted to ``df``, which is materialized only once."""
    # A materialized row id acts as a tiebreaker, so even a large group of identical rows can be split.
    materialized = materialize(df.withColumn(_ROW, F.monotonically_increasing_id()))
    return (
        SplitWindow.fit(materialized, keys, [*order, _ROW])
        .running(materialized, aggregates, is_stored=True)
        .drop(_ROW)
    )


def _running_aggregate(
    aggregate: RunningSum | LastNonNull, window_spec: WindowSpec
) -> Column:
    frame_end = -1 if aggregate.before else Window.currentRow
    return aggregate.over(
        aggregate.value, window_spec.rowsBetween(Window.unboundedPreceding, frame_end)
    )


def _null_safe_key(columns: Sequence[str]) -> Column:
    """Combine the columns into one join key in which nulls compare equal, as they do in window partitioning."""
    return F.struct(*columns)
