"""Cleaning operators for column names, missing values and flags."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.functions.numbers import nan_to_null
from tallyworks.functions.text import parse_flag

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def clean_column_names(
    df: DataFrame, aliases: Mapping[str, str] | None = None
) -> DataFrame:
    """Strip and lower-case every column name, then rename those found in ``aliases``."""
    names = [name.removeprefix(_BYTE_ORDER_MARK).strip().lower() for name in df.columns]
    return df.toDF(*((aliases or {}).get(name, name) for name in names))


def replace_nans_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    return df.withColumns(
        {
            name: nan_to_null(F.col(name))
            for name, dtype in df.dtypes
            if dtype in ("float", "double")
        }
    )


def merge_flags(df: DataFrame, flag_cols: Sequence[str], output_col: str) -> DataFrame:
    """Replace the ``flag_cols`` present in ``df`` with one column holding their logical OR."""
    existing_cols = [name for name in flag_cols if name in df.columns]
    if not existing_cols:
        raise ValueError(f"Expected at least one of the columns {', '.join(flag_cols)}")
    merged = reduce(operator.or_, (parse_flag(F.col(name)) for name in existing_cols))
    return df.withColumn(output_col, merged).drop(
        *(name for name in existing_cols if name != output_col)
    )


def ensure_columns(df: DataFrame, derivations: Mapping[str, Column]) -> DataFrame:
    """Add each derived column that ``df`` does not have yet."""
    return df.withColumns(
        {name: value for name, value in derivations.items() if name not in df.columns}
    )


def select_existing_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the ``columns`` that exist in ``df``, in the given order."""
    return df.select(*(name for name in columns if name in df.columns))


def sum_columns_with_prefix(df: DataFrame, prefix: str) -> Column:
    """Return the row-wise sum of the columns starting with ``prefix``, or 0 if there are none. Nulls count as 0."""
    return sum(
        (
            F.coalesce(name, F.lit(0.0))
            for name in df.columns
            if name.startswith(prefix)
        ),
        F.lit(0.0),
    )


def fill_gaps(
    df: DataFrame, keys: Sequence[str], date_col: str, columns: Sequence[str]
) -> DataFrame:
    """Forward-fill nulls within each key, then backward-fill any leading nulls.

    ``df`` must have one row per key and date, so that the date range bounds the size of every window.
    """
    date_window = Window.partitionBy(*keys).orderBy(date_col)
    running_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.withColumns(
        {
            name: F.coalesce(
                F.last(name, ignorenulls=True).over(running_window),
                F.first(name, ignorenulls=True).over(full_window),
            )
            for name in columns
        }
    )


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
