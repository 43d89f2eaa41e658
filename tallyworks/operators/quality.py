"""Schema validation and data quality checks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class MissingColumnsError(ValueError):
    """Raised when inputs lack required columns; ``missing`` lists them by input name."""

    def __init__(self, missing: Mapping[str, Sequence[str]]):
        self.missing = dict(missing)
        details = "; ".join(
            f"{name} lacks {', '.join(columns)}" for name, columns in missing.items()
        )
        super().__init__(f"Missing required columns: {details}")


def require_columns(inputs: Mapping[str, tuple[DataFrame, Sequence[str]]]) -> None:
    """Validate each named (DataFrame, required columns) pair, raising one error that lists all missing columns."""
    missing_by_input = {
        name: [c for c in required if c not in df.columns]
        for name, (df, required) in inputs.items()
    }
    missing = {name: columns for name, columns in missing_by_input.items() if columns}
    if missing:
        raise MissingColumnsError(missing)


def in_domain(value: Column, allowed: Sequence[object], allow_null: bool) -> Column:
    """Return whether ``value`` is in ``allowed``. The result is never null."""
    return F.coalesce(value.isin(*allowed), F.lit(allow_null))


def find_domain_violations(
    df: DataFrame, column: str, allowed: Sequence[object], allow_null: bool
) -> DataFrame:
    """Return the rows whose ``column`` value is not in ``allowed``."""
    return df.filter(~in_domain(F.col(column), allowed, allow_null))


def key_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count ``rows`` and ``duplicates`` (rows beyond the first) per key. Null keys are grouped together."""
    return df.groupBy(*keys).agg(
        F.count("*").alias("rows"), (F.count("*") - 1).alias("duplicates")
    )


def null_profile(
    df: DataFrame, top_n: int = 12, weight: str | None = None
) -> DataFrame:
    """Return the ``top_n`` columns by null count, computed in one pass, breaking ties by name.

    If ``weight`` is given, rows are weighted by that column, which is excluded from the profile.
    """
    row_weight = F.col(weight) if weight else F.lit(1)
    column_stats = [
        F.struct(
            (
                -F.coalesce(F.sum(F.when(F.col(name).isNull(), row_weight)), F.lit(0))
            ).alias("rank"),
            F.lit(name).alias("column_name"),
            F.lit(dtype).alias("data_type"),
        )
        for name, dtype in df.dtypes
        if name != weight
    ]
    top_columns = df.agg(
        F.slice(F.sort_array(F.array(*column_stats)), 1, top_n).alias("entries")
    )
    return top_columns.select(F.posexplode("entries").alias("index", "entry")).select(
        "entry.column_name",
        "entry.data_type",
        (-F.col("entry.rank")).alias("null_count"),
        (F.col("index") + 1).alias("position"),
    )
