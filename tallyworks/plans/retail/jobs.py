"""Sales batch jobs. Each writes to named subfolders of one output folder and overwrites them on rerun.

``merge`` writes ``merged/``, ``finalize`` turns that into ``final/``, and ``write_reports`` turns that into
``reports/``. ``publish`` runs all three in sequence.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyworks.operators.cleaning import union_all
from tallyworks.operators.quality import key_counts
from tallyworks.plans.retail import forecasts, reports
from tallyworks.plans.retail.inputs import load_validated_inputs, read_sales_dumps
from tallyworks.plans.retail.prepare import (
    finalize_sales,
    merge_sales,
    filter_train_rows,
    with_analysis_columns,
)
from tallyworks.sources.csv import write_csv
from tallyworks.sources.outputs import write_parquet
from tallyworks.sources.tables import create_local_df
from tallyworks.sources.workspace import materialize

log = logging.getLogger(__name__)

# Report name -> (builder function, output sort columns).
REPORTS = {
    "weekly_total_sales": (reports.weekly_total_sales, ["week_date"]),
    "store_dept_weekly": (reports.store_dept_weekly, ["store", "dept", "week_date"]),
    "holiday_vs_regular": (reports.holiday_vs_regular, ["is_holiday"]),
    "promo_impact": (reports.promo_impact, ["has_promo"]),
    "store_totals": (partial(reports.ranked_totals, key="store"), ["position"]),
    "department_totals": (partial(reports.ranked_totals, key="dept"), ["position"]),
    "avg_sales_by_type": (reports.avg_sales_by_type, ["store_type"]),
    "avg_sales_by_size": (reports.avg_sales_by_size, ["position"]),
    "inventory_policy": (reports.inventory_policy, ["store", "dept"]),
}


def ingest_dumps(
    spark: SparkSession, dumps: Sequence[str], output: str, multiline: bool = False
) -> DataFrame:
    """Load CSV dumps of the sales table into one typed Parquet table. A malformed value fails the job.

    With multiline, quoted values may contain line breaks, but each file is read by a single task.
    """
    return write_parquet(read_sales_dumps(spark, dumps, multiline), f"{output}/sales")


def merge(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Join sales with stores and weekly features, and write the train and test tables as Parquet and CSV."""
    inputs = load_validated_inputs(spark, source)
    split = F.col("data_split")
    partition_value = F.when(split.isin("train", "test"), split).otherwise("other")
    merged = merge_sales(inputs).withColumn("table", partition_value)
    stored = write_parquet(merged, f"{output}/merged/parquet", partition_by=["table"])
    write_csv(stored.drop("data_split"), f"{output}/merged/csv", partition_by=["table"])

    output_count = stored.count()
    if not output_count:
        # An empty partitioned write produces no files, so the next job would be unable to infer the schema.
        merged.drop("table").write.parquet(f"{output}/merged/parquet/table=train")
    counts_by_key = key_counts(
        inputs.sales, ["data_split", "store", "dept", "week_date"]
    )
    input_count, duplicate_count = (
        counts_by_key.agg(F.sum("rows"), F.sum("duplicates")).fillna(0).first()
    )
    log.info(
        "%d rows before the merge, %d after, %d duplicate keys",
        input_count,
        output_count,
        duplicate_count,
    )
    return stored.drop("table")


def finalize(spark: SparkSession, output: str) -> DataFrame:
    """Build the final table from the stored merged tables, and export its train and test rows as CSV."""
    final = finalize_sales(spark.read.parquet(f"{output}/merged/parquet"))
    stored = write_parquet(final, f"{output}/final/parquet")
    test = stored.filter(F.col("data_split") == "test")
    write_csv(filter_train_rows(stored).drop("data_split"), f"{output}/final/train")
    write_csv(test.drop("data_split", "weekly_sales"), f"{output}/final/test")
    return stored


def write_reports(spark: SparkSession, output: str) -> DataFrame:
    """Build the nine reports from the stored final table, write them as sorted CSV, and return their manifest."""
    sales = with_analysis_columns(
        filter_train_rows(spark.read.parquet(f"{output}/final/parquet"))
    )
    # Most reports end in a few small tasks, so running them concurrently improves cluster utilization. Each thread
    # needs its own wrapper, because a wrapper holds one set of Spark local properties, which queries mutate.
    with ThreadPoolExecutor(len(REPORTS)) as pool:
        futures = [
            pool.submit(
                inheritable_thread_target(spark)(_write_report),
                sales,
                name,
                f"{output}/reports/{name}",
            )
            for name in REPORTS
        ]
        manifest = [future.result() for future in futures]
    return create_local_df(
        spark, "report string, row_count bigint, total_sales double", manifest
    )


def publish(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Run the full pipeline from raw sales to published reports, and return the report manifest."""
    merge(spark, source, output)
    finalize(spark, output)
    return write_reports(spark, output)


def forecast(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Write forecasts for the test weeks, log the backtest error, and return both forecast and backtest rows."""
    sales = load_validated_inputs(spark, source).sales
    history = materialize(reports.store_dept_weekly(filter_train_rows(sales)))
    forecast_df = write_parquet(
        forecasts.forecast(history, forecasts.get_forecast_weeks(sales)),
        f"{output}/forecast",
    )
    backtest_df = materialize(forecasts.backtest(history))
    log.info(
        "Mean absolute error of the backtest: %s",
        forecasts.compute_backtest_mae(backtest_df).first().asDict(),
    )
    combined = union_all(
        [
            backtest_df.withColumn("period", F.lit("backtest")),
            forecast_df.withColumn("period", F.lit("future")),
        ]
    )
    return combined.select("period", *backtest_df.columns)


def _write_report(
    sales: DataFrame, name: str, path: str
) -> tuple[str, int, float | None]:
    """Write one report and return its name, row count and total sales (``None`` if it has no such column)."""
    build_report, sort_cols = REPORTS[name]
    report = build_report(sales).orderBy(*sort_cols)
    metrics = [F.count("*").alias("rows")]
    if "total_sales" in report.columns:
        metrics.append(F.coalesce(F.sum("total_sales"), F.lit(0.0)).alias("total"))
    observation = Observation()
    write_csv(report.observe(observation, *metrics), path)
    return name, observation.get["rows"], observation.get.get("total")
