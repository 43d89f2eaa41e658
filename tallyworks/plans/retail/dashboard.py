"""Sales dashboard panels, combined into one long-format table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.operators.cleaning import union_all
from tallyworks.plans.retail import reports
from tallyworks.plans.retail.inputs import SalesInputs
from tallyworks.plans.retail.prepare import STORE_WEEK_KEY, filter_train_rows
from tallyworks.sources.workspace import materialize

_WEEK_COLUMNS = [
    *STORE_WEEK_KEY,
    "is_holiday",
    "promo_intensity",
    "sales_count",
    "total_sales",
]


def build_dashboard_panels(inputs: SalesInputs, top: int = 10) -> DataFrame:
    """Return one row per ``panel`` and ``label``, with its ``position`` in the panel and its ``value``.

    The panels are the weekly trend, the ``top`` stores and departments, and mean sales by holiday, promotion,
    store type and store size.
    """
    sales = filter_train_rows(inputs.sales)
    store_weeks = materialize(
        reports.aggregate_by_store_week(sales, inputs.features).select(*_WEEK_COLUMNS)
    )
    store_totals = reports.aggregate_by_store(store_weeks, inputs.stores)
    top_departments = reports.ranked_totals(sales, "dept", top)
    panels = union_all(
        [
            _build_panel(
                "trend",
                reports.compute_weekly_trend(store_weeks),
                "week_start",
                "total_sales",
            ),
            _build_panel(
                "top_stores",
                reports.ranked_totals(store_weeks, "store", top),
                "store",
                "total_sales",
            ),
            _build_panel("top_departments", top_departments, "dept", "total_sales"),
            _build_panel(
                "holiday",
                reports.holiday_vs_regular(store_weeks),
                "is_holiday",
                "avg_weekly_sales",
            ),
            _build_panel(
                "promotion",
                reports.promo_impact(store_weeks),
                "has_promo",
                "avg_weekly_sales",
            ),
            _build_panel(
                "store_type",
                reports.avg_sales_by_type(store_totals),
                "store_type",
                "avg_weekly_sales",
            ),
            _build_panel(
                "store_size",
                reports.avg_sales_by_size(store_totals),
                "size_bin",
                "avg_weekly_sales",
            ),
        ]
    )
    # Window partitions are small: one row per chart data point. The largest, the trend, has one per calendar week.
    position = F.row_number().over(Window.partitionBy("panel").orderBy("rank", "label"))
    return panels.select(
        "panel", "label", position.cast("long").alias("position"), "value"
    )


def _build_panel(
    name: str, report: DataFrame, label_col: str, value_col: str
) -> DataFrame:
    """Convert a report to the panel schema. Rows rank by ``position`` if present, otherwise by label."""
    rank = F.col("position") if "position" in report.columns else F.lit(0)
    return report.select(
        F.lit(name).alias("panel"),
        F.col(label_col).cast("string").alias("label"),
        rank.alias("rank"),
        F.col(value_col).alias("value"),
    )
