"""Incrementally updated sales reports. Spark's state store holds one running aggregate per output row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyworks.plans.retail.prepare import filter_train_rows
from tallyworks.plans.retail.reports import inventory_policy, store_dept_weekly
from tallyworks.sources.tables import stream_table
from tallyworks.streaming.sinks import upsert_aggregate


def maintain_weekly_series(
    spark: SparkSession, source: str, output: str, files_per_batch: int | None = None
) -> DataFrame:
    """Upsert weekly sales aggregates for each store and department, including arbitrarily late sales."""
    sales = filter_train_rows(
        stream_table(spark, source, "dept_sales", files_per_batch)
    )
    return upsert_aggregate(
        store_dept_weekly(sales), ["store", "dept", "week_date"], output
    )


def maintain_inventory_policy(
    spark: SparkSession, source: str, output: str, files_per_batch: int | None = None
) -> DataFrame:
    """Upsert the safety stock and reorder point for each store and department with new sales."""
    sales = filter_train_rows(
        stream_table(spark, source, "dept_sales", files_per_batch)
    )
    return upsert_aggregate(inventory_policy(sales), ["store", "dept"], output)
