"""Transform raw weekly sales into the merged and final analysis tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.dates import year_and_week
from tallyworks.functions.text import parse_flag
from tallyworks.operators.cleaning import (
    ensure_columns,
    fill_gaps,
    merge_flags,
    select_existing_columns,
    sum_columns_with_prefix,
    union_all,
    replace_nans_with_null,
)
from tallyworks.operators.partitions import ensure_min_partitions, checkpoint_shards
from tallyworks.operators.quality import key_counts, null_profile
from tallyworks.plans.retail.inputs import SalesInputs

STORE_WEEK_KEY = ["store", "week_date"]
MARKDOWNS = [f"markdown{number}" for number in range(1, 6)]
INDICATORS = ["cpi", "unemployment"]
HOLIDAY_FLAGS = ["sales_holiday", "feature_holiday", "is_holiday"]

_SPLIT_STORE_WEEK_KEY = ["data_split", *STORE_WEEK_KEY]
_FILL_DEFAULTS = {"feature_holiday": False, **dict.fromkeys(MARKDOWNS, 0.0)}
_SALES_COLUMNS = ["data_split", "store", "dept", "week_date", "weekly_sales"]
_STORE_CONTEXT_COLUMNS = ["store_type", "store_size", "temperature", "fuel_price"]
MERGED_COLUMNS = [
    *_SALES_COLUMNS,
    "sales_holiday",
    *_STORE_CONTEXT_COLUMNS,
    *MARKDOWNS,
    *INDICATORS,
    "feature_holiday",
    "year",
    "week",
]
FINAL_COLUMNS = [
    *_SALES_COLUMNS,
    "is_holiday",
    *_STORE_CONTEXT_COLUMNS,
    *INDICATORS,
    "promo_intensity",
    *MARKDOWNS,
    "year",
    "week",
]


def filter_train_rows(sales: DataFrame) -> DataFrame:
    """Return the train split, which holds the actual sales amounts used by all reports."""
    return sales.filter(F.col("data_split") == "train")


def with_store_features(df: DataFrame, features: DataFrame) -> DataFrame:
    """Left join the deduplicated features on store and week, preserving the row count."""
    deduped_features = (
        replace_nans_with_null(features)
        .withColumn("feature_holiday", parse_flag(F.col("is_holiday")))
        .drop("is_holiday")
        .dropDuplicates(STORE_WEEK_KEY)
    )
    return df.join(deduped_features, STORE_WEEK_KEY, "left").fillna(_FILL_DEFAULTS)


def with_store_attributes(df: DataFrame, stores: DataFrame) -> DataFrame:
    """Add the type and size of each row's store."""
    return df.join(stores, "store", "left")


def merge_sales(inputs: SalesInputs, keep: Sequence[str] = ()) -> DataFrame:
    """Enrich each sales row with store attributes and weekly features, retaining any extra columns in ``keep``.

    Missing markdowns default to 0. Missing CPI and unemployment values are forward-filled, then backfilled, over
    the weeks in which the store has sales in the same split. Lookups and fills run at store-week grain, so stores
    with many departments do not cause skew.
    """
    store_weeks = with_store_features(
        inputs.sales.select(*_SPLIT_STORE_WEEK_KEY).distinct(), inputs.features
    )
    store_weeks = fill_gaps(
        with_store_attributes(store_weeks, inputs.stores),
        ["store", "data_split"],
        "week_date",
        INDICATORS,
    )
    return (
        replace_nans_with_null(ensure_min_partitions(inputs.sales))
        .withColumn("sales_holiday", parse_flag(F.col("is_holiday")))
        .join(store_weeks, _SPLIT_STORE_WEEK_KEY, "left")
        .fillna(_FILL_DEFAULTS)
        .withColumns(year_and_week(F.col("week_date")))
        .select(*MERGED_COLUMNS, *keep)
    )


def with_analysis_columns(sales: DataFrame) -> DataFrame:
    """Merge the holiday flags into ``is_holiday``; derive ``promo_intensity``, ``year`` and ``week`` if absent."""
    derived_cols = {
        "promo_intensity": sum_columns_with_prefix(sales, "markdown"),
        **year_and_week(F.col("week_date")),
    }
    return ensure_columns(merge_flags(sales, HOLIDAY_FLAGS, "is_holiday"), derived_cols)


def finalize_sales(merged: DataFrame) -> DataFrame:
    """Build the analysis table: merge the holiday flags, sum the markdowns and null out amounts in test rows."""
    amount = F.when(F.col("data_split") != "test", F.col("weekly_sales"))
    return select_existing_columns(
        with_analysis_columns(merged).withColumn("weekly_sales", amount), FINAL_COLUMNS
    )


def audit_merge(inputs: SalesInputs) -> DataFrame:
    """Count input rows, rows after a naive join to the features, unmatched rows and duplicate keys per split.

    Fan-out is computed from store-week counts without running the row-level join. Those counts come directly
    from the sales table, because rolling up the per-key counts would shuffle most rows a second time.
    """
    store_week_counts = (
        inputs.sales.groupBy(*_SPLIT_STORE_WEEK_KEY)
        .agg(F.count("*").alias("rows"))
        .join(
            inputs.features.groupBy(*STORE_WEEK_KEY).agg(F.count("*").alias("matches")),
            STORE_WEEK_KEY,
            "left",
        )
        .join(
            inputs.stores.select("store", F.lit(True).alias("listed")).distinct(),
            "store",
            "left",
        )
    )
    counts_by_key = key_counts(inputs.sales, [*_SPLIT_STORE_WEEK_KEY, "dept"])
    counts = union_all(
        [
            store_week_counts,
            counts_by_key.groupBy("data_split").agg(
                F.sum("duplicates").alias("duplicates")
            ),
        ]
    )
    row_count = F.col("rows")
    return counts.groupBy("data_split").agg(
        F.sum(row_count).alias("input_rows"),
        F.sum(row_count * F.coalesce("matches", F.lit(1))).alias("joined_rows"),
        F.sum(F.when(F.col("listed").isNull(), row_count).otherwise(0)).alias(
            "rows_without_store"
        ),
        F.sum(F.when(F.col("matches").isNull(), row_count).otherwise(0)).alias(
            "rows_without_features"
        ),
        F.sum("duplicates").alias("duplicate_keys"),
    )


def profile_merge(inputs: SalesInputs) -> DataFrame:
    """Return the columns of the merged train table with the highest null counts.

    Sales rows that share a split, store, week and null pattern have the same nulls after the merge, regardless of
    their other values. Each such group is therefore merged as a single row, weighted by its row count.
    """
    sales = replace_nans_with_null(filter_train_rows(inputs.sales))
    null_masks = {
        name: F.when(F.col(name).isNotNull(), 0).cast(dtype)
        for name, dtype in sales.dtypes
        if name not in _SPLIT_STORE_WEEK_KEY
    }
    pattern_counts = key_counts(sales.withColumns(null_masks), sales.columns).drop(
        "duplicates"
    )
    # Repartition and checkpoint because the merge reads the sales twice, both times by this key.
    checkpointed = checkpoint_shards(pattern_counts.repartition(*_SPLIT_STORE_WEEK_KEY))
    merged = merge_sales(inputs._replace(sales=checkpointed), keep=["rows"])
    return null_profile(merged.drop("data_split"), weight="rows")
