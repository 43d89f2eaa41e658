"""Medians, frequencies and quantile cutoffs of whole tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.operators.running import RunningSum, running

# The relative rank error of a quantile sketch is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000


def aggregate_rows(df: DataFrame, row_aggs: Sequence[dict[str, Column]]) -> DataFrame:
    """Return one row per dictionary of aggregates, all computed in a single pass over ``df``."""
    structs = [
        F.struct(*(expr.alias(name) for name, expr in aggs.items()))
        for aggs in row_aggs
    ]
    return df.agg(F.array(*structs).alias("rows")).select(F.inline("rows"))


def count_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the ``rows`` for each ``column`` and ``value``, including nulls. The columns must share one type."""
    return (
        df.unpivot([], list(columns), "column", "value")
        .groupBy("column", "value")
        .agg(F.count("*").alias("rows"))
    )


def modes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the ``mode`` of each ``column`` that has values, ignoring nulls. Ties go to the smallest value."""
    counts = count_values(df, columns).dropna()
    return counts.groupBy("column").agg(
        F.min_by("value", F.struct(-F.col("rows"), "value")).alias("mode")
    )


def approx_medians(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the exact ``value_count`` and an ``approx_median`` per ``column``, in one pass and constant memory."""
    row_aggs = [
        {
            "column": F.lit(name),
            "value_count": F.count(name),
            "approx_median": F.percentile_approx(
                F.col(name).cast("double"), 0.5, SKETCH_ACCURACY
            ),
        }
        for name in columns
    ]
    return aggregate_rows(df, row_aggs)


def exact_medians(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the exact ``median`` of each ``column`` that has values, averaging the middle two for an even count.

    Spark's built-in ``median`` collects every distinct value in one task. Here a quantile sketch first finds a
    narrow range that must contain the median. Clamping values to that range preserves the median and leaves
    only the few distinct values inside it to be counted and ranked.
    """
    numeric_df = df.select(*(F.col(name).cast("double") for name in columns))
    quantiles = [0.5 - 3 / SKETCH_ACCURACY, 0.5 + 3 / SKETCH_ACCURACY]
    sketches = numeric_df.agg(
        *(
            F.struct(
                F.count(name), F.percentile_approx(name, quantiles, SKETCH_ACCURACY)
            )
            for name in columns
        )
    ).first()

    def clamp_column(name: str, value_count: int, bounds: list[float] | None) -> Column:
        low, high = bounds or (0.0, 0.0)
        value = (
            F.when(F.col(name) < low, low)
            .when(F.col(name) > high, high)
            .otherwise(F.col(name))
        )
        return F.struct(
            F.lit(name).alias("column"),
            F.lit(value_count).cast("long").alias("size"),
            value.alias("value"),
        )

    clamped = F.array(
        *(
            clamp_column(name, *sketch)
            for name, sketch in zip(columns, sketches, strict=True)
        )
    )
    counts = (
        numeric_df.select(F.inline(clamped))
        .dropna()
        .groupBy("column", "size", "value")
        .count()
    )
    ranked = running(
        counts, ["column"], ["value"], smaller=RunningSum(F.col("count"), before=True)
    )
    larger_count = F.col("size") - F.col("smaller") - F.col("count")
    middle_values = ranked.filter(
        2 * F.greatest("smaller", larger_count) <= F.col("size")
    )
    return middle_values.groupBy("column").agg(F.avg("value").alias("median"))


def approx_cutoffs(df: DataFrame, score_col: str, percents: Sequence[int]) -> DataFrame:
    """Return a ``cutoff`` per ``percent``: an observed score that about that share of the ``rows`` meet or exceed.

    ``reached`` is the exact number of rows at or above the cutoff. Requires two scans and no sort.
    """
    quantiles = [1 - percent / 100 for percent in percents]
    estimates = df.agg(
        F.percentile_approx(score_col, quantiles, SKETCH_ACCURACY)
    ).first()[0] or [None] * len(percents)
    cutoffs = [F.lit(cutoff).cast("double") for cutoff in estimates]
    row_aggs = [
        {
            "percent": F.lit(percent),
            "rows": F.count("*"),
            "cutoff": cutoff,
            "reached": F.count_if(F.col(score_col) >= cutoff),
        }
        for percent, cutoff in zip(percents, cutoffs, strict=True)
    ]
    return aggregate_rows(df, row_aggs)
