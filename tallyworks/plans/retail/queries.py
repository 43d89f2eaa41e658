"""Sales queries over a folder containing the ``dept_sales``, ``stores`` and ``store_features`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyworks.plans.retail import jobs, reports
from tallyworks.plans.retail.dashboard import build_dashboard_panels
from tallyworks.plans.retail.inputs import read_inputs
from tallyworks.plans.retail.prepare import (
    audit_merge,
    profile_merge,
    filter_train_rows,
)
from tallyworks.sources.tables import read_table
from tallyworks.sources.workspace import new_scratch_path
from tallyworks.streaming import retail as streams


def sales_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Run the merge job and return every sales row with its store attributes and weekly features."""
    return jobs.merge(spark, folder, new_scratch_path(spark, "sales"))


def sales_finalize(spark: SparkSession, folder: str) -> DataFrame:
    """Build the final analysis table, with a single holiday flag and the promotion intensity."""
    output = new_scratch_path(spark, "sales")
    jobs.merge(spark, folder, output)
    return jobs.finalize(spark, output)


def sales_reports_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the nine CSV reports and return their manifest."""
    return jobs.publish(spark, folder, new_scratch_path(spark, "sales"))


def sales_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast the test weeks for each store and department, and backtest on the last 26 weeks of history."""
    return jobs.forecast(spark, folder, new_scratch_path(spark, "sales"))


def sales_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Build the seven panels of the sales dashboard."""
    return build_dashboard_panels(read_inputs(spark, folder))


def sales_merge_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report join fan-out, unmatched rows and duplicate keys for each split."""
    return audit_merge(read_inputs(spark, folder))


def sales_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return the twelve columns of the merged train table with the highest null counts."""
    return profile_merge(read_inputs(spark, folder))


def weekly_total_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return company-wide total sales for each reported date."""
    return reports.weekly_total_sales(_read_train_sales(spark, folder))


def store_dept_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """Return the weekly sales series for each store and department."""
    return reports.store_dept_weekly(_read_train_sales(spark, folder))


def holiday_vs_regular(spark: SparkSession, folder: str) -> DataFrame:
    """Compare sales in holiday and regular weeks."""
    return reports.holiday_vs_regular(_load_store_week_totals(spark, folder))


def promo_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Compare sales in weeks with and without a promotion."""
    return reports.promo_impact(_load_store_week_totals(spark, folder))


def store_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all stores by total sales."""
    return reports.ranked_totals(_read_train_sales(spark, folder), "store")


def department_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all departments by total sales across stores."""
    return reports.ranked_totals(_read_train_sales(spark, folder), "dept")


def avg_sales_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Return mean weekly sales for each store type."""
    return reports.avg_sales_by_type(_load_store_totals(spark, folder))


def avg_sales_by_size(spark: SparkSession, folder: str) -> DataFrame:
    """Return mean weekly sales for small, medium and large stores."""
    return reports.avg_sales_by_size(_load_store_totals(spark, folder))


def inventory_policy(spark: SparkSession, folder: str) -> DataFrame:
    """Compute safety stock and reorder points for a two-week lead time and a 95% service level."""
    return reports.inventory_policy(_read_train_sales(spark, folder))


def store_dept_weekly_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all sales into the weekly series table and return its final state."""
    return streams.maintain_weekly_series(
        spark, folder, new_scratch_path(spark, "weekly-series")
    )


def inventory_policy_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all sales into the inventory policy table and return its final state."""
    return streams.maintain_inventory_policy(
        spark, folder, new_scratch_path(spark, "inventory-policy")
    )


def _read_train_sales(spark: SparkSession, folder: str) -> DataFrame:
    return filter_train_rows(read_table(spark, folder, "dept_sales"))


def _load_store_week_totals(spark: SparkSession, folder: str) -> DataFrame:
    return reports.aggregate_by_store_week(
        _read_train_sales(spark, folder), read_table(spark, folder, "store_features")
    )


def _load_store_totals(spark: SparkSession, folder: str) -> DataFrame:
    return reports.aggregate_by_store(
        _read_train_sales(spark, folder), read_table(spark, folder, "stores")
    )
