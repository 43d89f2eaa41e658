"""Exact row numbering, top-percent selection, sampling and splits, without a single-partition sort."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.functions.arrays import collect_in_order
from tallyworks.functions.numbers import percent_of
from tallyworks.functions.text import seeded_digest
from tallyworks.sources.workspace import materialize

_RANGE, _ROW = "_range", "_row"


def with_position(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str = "position",
    total: str | None = None,
) -> DataFrame:
    """Add a global, one-based row number. If ``total`` is given, also add the row count under that name.

    Rows are sorted into range partitions and materialized, which fixes each row's partition. One summary row per
    partition then gives the offset that converts a local position into a global one.
    """
    partitioned = materialize(
        df.orderBy(*order_by).withColumns(
            {_RANGE: F.spark_partition_id(), _ROW: F.monotonically_increasing_id()}
        )
    )
    summary = _summarize_ranges(
        partitioned, {"size": F.count("*"), "first_row": F.min(_ROW)}
    )
    starts = accumulate(summary["size"], initial=1)
    offsets = [
        start - first_row
        for start, first_row in zip(starts, summary["first_row"], strict=False)
    ]
    numbered = partitioned.withColumn(
        output_col, F.col(_ROW) + _value_for_current_range(offsets)
    ).drop(_RANGE, _ROW)
    return (
        numbered.withColumn(total, F.lit(sum(summary["size"])).cast("long"))
        if total
        else numbered
    )


def with_cumulative_counts(
    df: DataFrame, order_by: Sequence[Column | str], **counts: str
) -> DataFrame:
    """Add the cumulative sum of each count column, including the current row, named after its keyword argument.

    The grand total is added as ``<name>_total``.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn(_RANGE, F.spark_partition_id())
    )
    summary = _summarize_ranges(
        partitioned, {name: F.sum(column) for name, column in counts.items()}
    )
    window = (
        Window.partitionBy(_RANGE)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    sums = {
        name: _value_for_current_range(list(accumulate(summary[name], initial=0)))
        + F.sum(column).over(window)
        for name, column in counts.items()
    }
    totals = {
        f"{name}_total": F.lit(sum(summary[name])).cast("long") for name in counts
    }
    return partitioned.withColumns(sums | totals).drop(_RANGE)


def top_percent_count(total: Column, percent: float) -> Column:
    """Return the number of rows in the top ``percent`` of ``total``, rounded down, with a minimum of one."""
    return F.greatest(F.lit(1), F.floor(percent_of(total, percent)))


def flag_top_percent(
    df: DataFrame, order_by: Sequence[Column | str], percent: float
) -> DataFrame:
    """Add ``position`` in sort order, and ``flagged``, which is true for exactly the first ``percent`` of rows."""
    ranked = with_position(df, order_by, total="_total")
    return ranked.withColumn(
        "flagged", F.col("position") <= top_percent_count(F.col("_total"), percent)
    ).drop("_total")


def first_rows(
    df: DataFrame, order_by: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the first ``count`` rows by ascending ``order_by``, with their ``position``. For small results only."""
    top_rows = (
        df.orderBy(*order_by)
        .limit(count)
        .agg(collect_in_order(F.struct(*df.columns), *order_by).alias("rows"))
    )
    return top_rows.select(F.posexplode("rows").alias("index", "row")).select(
        "row.*", (F.col("index") + 1).alias("position")
    )


def last_rows_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], count: int
) -> DataFrame:
    """Return the last ``count`` rows per key. Spark also applies the limit pre-shuffle, so hot keys are cheap."""
    newest_first = Window.partitionBy(*keys).orderBy(
        *(F.desc(name) for name in order_by)
    )
    return (
        df.withColumn("_age", F.row_number().over(newest_first))
        .filter(F.col("_age") <= count)
        .drop("_age")
    )


def sample_rows(
    df: DataFrame, id_column: str, count: int = 500, seed: int = 42
) -> DataFrame:
    """Return a deterministic sample of exactly ``count`` rows (or all, if fewer), with their sample ``position``."""
    return first_rows(df, [seeded_digest(F.col(id_column), seed), id_column], count)


def ordered_split(
    df: DataFrame, order_by: Sequence[Column | str], train_percent: float = 80
) -> DataFrame:
    """Add ``position`` and ``data_split``: train for the first ``train_percent`` (rounded down), test otherwise."""
    ranked = with_position(df, order_by, total="_total")
    is_train = F.col("position") <= F.floor(percent_of(F.col("_total"), train_percent))
    return ranked.withColumn(
        "data_split", F.when(is_train, "train").otherwise("test")
    ).drop("_total")


def in_first_percent(df: DataFrame, order_by: Sequence[str], percent: float) -> Column:
    """Return a predicate for the first ``percent`` of rows, rounded down. Sorts only the ``order_by`` columns."""
    sort_keys = df.select(*order_by)
    ranked = with_position(sort_keys, order_by, total="_total")
    cutoff_row = ranked.filter(
        F.col("position") == F.floor(percent_of(F.col("_total"), percent))
    )
    # Collect as strings to avoid time zone conversion on the round trip through the driver.
    boundary = cutoff_row.select(
        *(F.col(name).cast("string") for name in order_by)
    ).collect()
    if not boundary:
        return F.lit(False)
    values = zip(boundary[0], sort_keys.schema, strict=True)
    return F.struct(*order_by) <= F.struct(
        *(F.lit(text).cast(field.dataType).alias(field.name) for text, field in values)
    )


def random_split(
    df: DataFrame, id_column: str, test_percent: float = 30, seed: int = 42
) -> DataFrame:
    """Add ``data_split``: test for a reproducible random ``test_percent`` of rows (rounded up), train otherwise."""
    ranked = with_position(
        df, [seeded_digest(F.col(id_column), seed), id_column], "_draw", total="_total"
    )
    is_test = F.col("_draw") <= F.ceil(percent_of(F.col("_total"), test_percent))
    return ranked.withColumn(
        "data_split", F.when(is_test, "test").otherwise("train")
    ).drop("_draw", "_total")


def _summarize_ranges(
    partitioned: DataFrame, aggregates: Mapping[str, Column]
) -> dict[str, list[int]]:
    """Compute each aggregate per range partition (0 if empty). Collects at most one row per shuffle partition."""
    rows = (
        partitioned.groupBy(_RANGE)
        .agg(*(value.alias(name) for name, value in aggregates.items()))
        .collect()
    )
    by_range = {row[_RANGE]: row for row in rows}
    range_ids = range(max(by_range, default=0) + 1)
    return {
        name: [by_range[index][name] if index in by_range else 0 for index in range_ids]
        for name in aggregates
    }


def _value_for_current_range(values: list[int]) -> Column:
    return F.lit(values).cast("array<bigint>")[F.col(_RANGE)]
