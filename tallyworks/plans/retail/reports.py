"""Sales report aggregations.

Apart from the inventory policy, every report accepts either sales rows or the output of :func:`aggregate_sales` at
a finer grain. This allows sales to be pre-aggregated by store and week before any joins.
"""

from __future__ import annotations

import math
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.dates import SUNDAY, week_start
from tallyworks.functions.numbers import bucket_label, nan_to_null
from tallyworks.operators.ranking import first_rows, with_position
from tallyworks.operators.statistics import aggregate_rows
from tallyworks.plans.retail.prepare import (
    STORE_WEEK_KEY,
    with_analysis_columns,
    with_store_features,
    with_store_attributes,
)

# Inclusive upper bound on floor area for each store size bin.
SIZE_BINS = {"Small": 80_000, "Medium": 140_000, "Large": 300_000}


def aggregate_sales(sales: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute ``sales_count`` and ``total_sales`` per key. Missing amounts are ignored, and the total defaults to 0."""
    if "total_sales" in sales.columns:
        count = F.sum("sales_count")
        total = F.sum("total_sales")
    else:
        count = F.count(_sales_amount())
        total = F.sum(_sales_amount())
    return sales.groupBy(*keys).agg(
        count.alias("sales_count"), F.coalesce(total, F.lit(0.0)).alias("total_sales")
    )


def aggregate_by_store_week(sales: DataFrame, features: DataFrame) -> DataFrame:
    """Aggregate raw sales by store and week, adding the week's holiday flag and promotion intensity."""
    return with_analysis_columns(
        with_store_features(
            aggregate_sales(sales, *STORE_WEEK_KEY, "is_holiday"), features
        )
    )


def aggregate_by_store(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Aggregate sales by store, adding the store's type and size."""
    return with_store_attributes(aggregate_sales(sales, "store"), stores)


def weekly_total_sales(sales: DataFrame) -> DataFrame:
    """Return company-wide total sales for each reported date."""
    return aggregate_sales(sales, "week_date").drop("sales_count")


def compute_weekly_trend(sales: DataFrame, week_start_day: int = SUNDAY) -> DataFrame:
    """Sum sales by calendar week, so that off-cycle dates count towards the week they fall in."""
    return aggregate_sales(
        sales, week_start(F.col("week_date"), week_start_day).alias("week_start")
    ).drop("sales_count")


def store_dept_weekly(sales: DataFrame) -> DataFrame:
    """Return the weekly sales series for each store and department. Missing weeks are not filled in."""
    return aggregate_sales(
        sales.dropna(subset=["store", "dept"]), "store", "dept", "week_date"
    ).drop("sales_count")


def holiday_vs_regular(sales: DataFrame) -> DataFrame:
    """Return the sales count, total and per-row mean for holiday and regular weeks."""
    return aggregate_sales(sales, "is_holiday").withColumn(
        "avg_weekly_sales", _mean_sales()
    )


def promo_impact(sales: DataFrame) -> DataFrame:
    """Return the sales count, total and per-row mean for weeks with and without a promotion (total markdowns > 0)."""
    return aggregate_sales(
        sales, (F.col("promo_intensity") > 0).alias("has_promo")
    ).withColumn("avg_weekly_sales", _mean_sales())


def ranked_totals(sales: DataFrame, key: str, top: int | None = None) -> DataFrame:
    """Rank stores or departments by descending total sales, adding ``position``. Limit to ``top`` rows if given."""
    totals = aggregate_sales(sales.dropna(subset=[key]), key).drop("sales_count")
    # Round to cents so that floating-point summation order does not affect how ties are ranked.
    sort_cols = [-F.round("total_sales", 2), F.col(key)]
    return (
        with_position(totals, sort_cols)
        if top is None
        else first_rows(totals, sort_cols, top)
    )


def avg_sales_by_type(sales: DataFrame) -> DataFrame:
    """Return mean sales per row for each store type."""
    return aggregate_sales(sales.dropna(subset=["store_type"]), "store_type").select(
        "store_type", _mean_sales().alias("avg_weekly_sales")
    )


def avg_sales_by_size(sales: DataFrame) -> DataFrame:
    """Return mean sales per row for each size bin. Bins with no sales amounts are included with a null mean."""
    totals = aggregate_sales(
        sales, bucket_label(F.col("store_size"), SIZE_BINS).alias("size_bin")
    )
    bin_exprs = [
        {
            "size_bin": F.lit(label),
            "position": F.lit(position),
            "avg_weekly_sales": F.max(
                F.when(F.col("size_bin") == label, _mean_sales())
            ),
        }
        for position, label in enumerate(SIZE_BINS, start=1)
    ]
    return aggregate_rows(totals, bin_exprs)


def inventory_policy(
    sales: DataFrame, lead_time_weeks: float = 2, service_level: float = 0.95
) -> DataFrame:
    """Compute safety stock and reorder point per store and department, assuming normally distributed weekly demand.

    A series with a single observation has no standard deviation, so its safety stock is 0.
    """
    demand = (
        sales.dropna(subset=["store", "dept"])
        .groupBy("store", "dept")
        .agg(
            F.avg(_sales_amount()).alias("demand_avg"),
            F.stddev_samp(_sales_amount()).alias("demand_std"),
        )
    )
    std_multiplier = NormalDist().inv_cdf(service_level) * math.sqrt(lead_time_weeks)
    safety_stock = F.coalesce(F.col("demand_std") * std_multiplier, F.lit(0.0))
    return demand.withColumns(
        {
            "safety_stock": safety_stock,
            "reorder_point": F.col("demand_avg") * lead_time_weeks + safety_stock,
        }
    )


def _sales_amount() -> Column:
    return nan_to_null(F.col("weekly_sales"))


def _mean_sales() -> Column:
    return F.try_divide("total_sales", "sales_count")
