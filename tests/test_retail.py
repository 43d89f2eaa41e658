"""Tests for retail sales preparation, reports and streaming jobs."""

import csv
import datetime as dt
import logging

import pytest

from tallyworks.operators.quality import MissingColumnsError
from tallyworks.plans.retail import jobs, queries, reports, sql
from tallyworks.plans.retail.inputs import TABLES, SalesInputs
from tallyworks.plans.retail.prepare import FINAL_COLUMNS, finalize_sales, merge_sales
from tallyworks.streaming import retail as streams
from tallyworks.streaming import sinks
from tests import odd_rows
from tests.support import (
    append_parquet_file,
    assert_matches_sql,
    assert_rows_equal,
    collect_validated_rows,
    outage_after_storing,
    table,
)

SQL_CASES = {
    queries.sales_merge: sql.SALES_MERGE,
    queries.sales_finalize: sql.SALES_FINALIZE,
    queries.sales_reports_publish: sql.SALES_REPORTS_MANIFEST,
    queries.sales_dashboard: sql.SALES_DASHBOARD,
    queries.sales_merge_audit: sql.SALES_MERGE_AUDIT,
    queries.sales_null_profile: sql.SALES_NULL_PROFILE,
    queries.weekly_total_sales: sql.WEEKLY_TOTAL_SALES,
    queries.store_dept_weekly: sql.STORE_DEPT_WEEKLY,
    queries.holiday_vs_regular: sql.HOLIDAY_VS_REGULAR,
    queries.promo_impact: sql.PROMO_IMPACT,
    queries.store_totals: sql.STORE_TOTALS,
    queries.department_totals: sql.DEPARTMENT_TOTALS,
    queries.avg_sales_by_type: sql.AVG_SALES_BY_TYPE,
    queries.avg_sales_by_size: sql.AVG_SALES_BY_SIZE,
    queries.inventory_policy: sql.INVENTORY_POLICY,
}
STREAMING_CASES = {
    streams.maintain_weekly_series: sql.STORE_DEPT_WEEKLY,
    streams.maintain_inventory_policy: sql.INVENTORY_POLICY,
}
WEEKS = [dt.date(2021, 1, day) for day in (1, 8, 15, 22)]
CSV_EXPORTS = {
    "train": "Store, Dept ,Date,Weekly_Sales,IsHoliday\n2,1,2021-01-08,5.5,FALSE\n1,1,2021-01-01,10,0\n",
    "test": "Store,Dept,Date,IsHoliday\n1,1,2021-01-01,TRUE\n",
    "stores": "Store,Type,Size\r1,A,1000\r2,B,90000",
    "features": "Store,Date,Temperature,Fuel_Price,MarkDown1,MarkDown2,MarkDown3,MarkDown4,MarkDown5,CPI,"
    "Unemployment,IsHoliday\n1,2021-01-01,40,2.5,NA,3,NA,NA,NA,200,NA,TRUE\n",
}


def read_csv(csv_dir):
    return [
        row
        for part in sorted(csv_dir.glob("*.csv"))
        for row in csv.DictReader(part.read_text().splitlines())
    ]


@pytest.mark.parametrize("query", SQL_CASES)
def test_query_matches_reference_sql(spark, odd_tables, query):
    assert_matches_sql(query(spark, odd_tables), SQL_CASES[query], odd_tables)


def test_merge_fills_nulls_within_store_and_split(spark):
    sales = [
        {"store": store, "week_date": week, "data_split": "train"}
        for store in (1, 2)
        for week in WEEKS
    ]
    sales.append({"store": 2, "week_date": WEEKS[2], "data_split": "test"})
    features = [
        {"store": 2, "week_date": WEEKS[1], "cpi": 7.0},
        {"store": 2, "week_date": WEEKS[3], "cpi": 9.0},
    ]
    rows_by_table = {"dept_sales": sales, "stores": [], "store_features": features}
    merged_df = merge_sales(
        SalesInputs(*(table(spark, name, rows) for name, rows in rows_by_table.items()))
    )
    filled_cpi = [
        row.cpi
        for row in merged_df.orderBy("data_split", "store", "week_date").collect()
    ]
    assert filled_cpi == [None] + [None] * 4 + [7, 7, 7, 9]


def test_null_profile_includes_rows_with_null_or_duplicate_keys(spark, tmp_path):
    sales = [
        (1, 1, WEEKS[0], 5.0),
        (1, None, WEEKS[0], 0.0),
        (1, 0, WEEKS[1], odd_rows.NAN),
        (None, 1, WEEKS[0], None),
    ]
    sales += [
        (1, 1, WEEKS[0], 5.0),
        (None, 1, WEEKS[0], None),
        (1, 2, None, 1.0),
        (2, 1, WEEKS[0], 1.0),
    ]
    rows = [
        dict(zip(("store", "dept", "week_date", "weekly_sales"), row, strict=True))
        for row in sales
    ]
    append_parquet_file(
        tmp_path,
        "dept_sales",
        [
            row | {"data_split": split}
            for row in rows
            for split in ("train", "test", None)
        ],
    )
    append_parquet_file(
        tmp_path,
        "stores",
        [{"store": 1, "store_type": "A"}, *[{"store": 2, "store_size": 9}] * 2],
    )
    append_parquet_file(
        tmp_path,
        "store_features",
        [{"store": 1, "week_date": WEEKS[1], "cpi": 7.0, "temperature": 3.0}] * 2,
    )
    null_counts = {
        row.column_name: row.null_count
        for row in queries.sales_null_profile(spark, str(tmp_path)).collect()
    }
    sales_nulls = {"store": 2, "dept": 1, "week_date": 1, "weekly_sales": 3}
    joined_nulls = {
        "store_type": 5,
        "store_size": 7,
        "temperature": 8,
        "fuel_price": 9,
        "cpi": 5,
        "unemployment": 9,
    }
    assert null_counts == sales_nulls | joined_nulls | {"year": 1, "week": 1}


def test_merge_audit_counts_null_and_duplicate_keys(spark, tmp_path):
    sales = (
        [("train", 1, 1, WEEKS[0])] * 3
        + [("train", None, None, WEEKS[0])] * 2
        + [("test", 1, 1, WEEKS[0])]
    )
    sales += [(None, 1, 1, None), (None, 1, 1, None), (None, 2, 1, WEEKS[0])]
    columns = ("data_split", "store", "dept", "week_date")
    append_parquet_file(
        tmp_path, "dept_sales", [dict(zip(columns, row, strict=True)) for row in sales]
    )
    append_parquet_file(
        tmp_path, "stores", [{"store": store} for store in (1, 1, None)]
    )
    append_parquet_file(
        tmp_path,
        "store_features",
        [{"store": store, "week_date": WEEKS[0]} for store in (1, 1, 2, None)],
    )
    expected = [
        ("train", 5, 8, 2, 2, 3),
        ("test", 1, 2, 0, 0, 0),
        (None, 3, 3, 1, 2, 1),
    ]
    assert_rows_equal(queries.sales_merge_audit(spark, str(tmp_path)), expected)


@pytest.mark.parametrize(
    "query", [queries.sales_null_profile, queries.sales_merge_audit]
)
def test_quality_checks_handle_empty_tables(spark, tmp_path, query):
    for name in TABLES:
        append_parquet_file(tmp_path, name, [])
    assert_matches_sql(query(spark, str(tmp_path)), SQL_CASES[query], tmp_path)


def test_finalize_preserves_single_holiday_flag_and_existing_promo_intensity(spark):
    schema = "data_split string, week_date date, weekly_sales double, feature_holiday int, promo_intensity double"
    final_df = finalize_sales(
        spark.createDataFrame([("test", WEEKS[0], 1.0, 2, 9.0)], schema)
    )
    assert_rows_equal(final_df, [("test", WEEKS[0], None, True, 9.0, 2021, 53)])


def test_inventory_policy_matches_worked_examples(spark):
    amounts = [(1, 10.0), (1, 20.0), (1, 30.0), (2, 10.0), (3, None)]
    sales_df = table(
        spark,
        "dept_sales",
        [
            {"store": 1, "dept": dept, "weekly_sales": amount}
            for dept, amount in amounts
        ],
    )
    expected = [
        (1, 1, 20.0, 10.0, 23.2617, 63.2617),
        (1, 2, 10.0, None, 0.0, 20.0),
        (1, 3, None, None, 0.0, None),
    ]
    assert_rows_equal(reports.inventory_policy(sales_df), expected, tolerance=1e-4)


def test_publishing_reports_from_csv_exports_is_idempotent(spark, tmp_path, caplog):
    for name, text in CSV_EXPORTS.items():
        (tmp_path / f"{name}.csv").write_bytes(text.encode())
    output_dir = tmp_path / "out"
    with caplog.at_level(logging.INFO, "tallyworks"):
        manifest = jobs.publish(spark, str(tmp_path), str(output_dir)).collect()
    assert "3 rows before the merge, 3 after, 0 duplicate keys" in caplog.text
    assert_rows_equal(jobs.write_reports(spark, str(output_dir)), manifest)

    assert [
        len(read_csv(output_dir / f"merged/csv/table={split}"))
        for split in ("train", "test")
    ] == [2, 1]
    assert list(read_csv(output_dir / "final/train")[0]) == FINAL_COLUMNS[1:]
    assert list(read_csv(output_dir / "final/test")[0]) == [
        name for name in FINAL_COLUMNS[1:] if name != "weekly_sales"
    ]
    assert {row.report: row.row_count for row in manifest} == {
        r.name: len(read_csv(r)) for r in output_dir.glob("reports/*/")
    }
    holiday_totals = [
        (row["is_holiday"], row["total_sales"])
        for row in read_csv(output_dir / "reports/holiday_vs_regular")
    ]
    assert holiday_totals == [("false", "5.5"), ("true", "10.0")]


def test_empty_tables_produce_empty_reports(spark, tmp_path):
    for name in TABLES:
        append_parquet_file(tmp_path, name, [])
    assert_matches_sql(
        queries.sales_reports_publish(spark, str(tmp_path)),
        sql.SALES_REPORTS_MANIFEST,
        tmp_path,
    )


def test_merge_reports_all_missing_columns(spark, tmp_path):
    for name, text in CSV_EXPORTS.items():
        (tmp_path / f"{name}.csv").write_text(
            text.replace("Dept", "Aisle").replace("CPI", "Index")
        )
    with pytest.raises(MissingColumnsError) as exc_info:
        jobs.merge(spark, str(tmp_path), str(tmp_path / "out"))
    assert list(exc_info.value.missing.values()) == [["dept"], ["dept"], ["cpi"]]


def test_ingest_unions_dumps_with_different_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "store,dept,date,weekly_sales,is_holiday,data_split\n1,2,2021-01-01,NaN,1,train"
    )
    (tmp_path / "b.csv").write_text(
        "data_split,IsHoliday,weekly_sales,Date,dept,store\ntest,?,2.5,2021-01-08,,3"
    )
    typed_df = jobs.ingest_dumps(
        spark, [str(tmp_path / "a.csv"), str(tmp_path / "b.csv")], str(tmp_path)
    )
    assert_rows_equal(
        typed_df,
        [
            (1, 2, WEEKS[0], None, True, "train"),
            (3, None, WEEKS[1], 2.5, False, "test"),
        ],
    )


@pytest.mark.parametrize("job", STREAMING_CASES)
def test_stream_resumes_and_processes_late_data(spark, tmp_path, job):
    sales = odd_rows.make_retail_tables()["dept_sales"]
    for rows in (sales[:100], sales[100:]):
        append_parquet_file(tmp_path, "dept_sales", rows)
        assert_matches_sql(
            job(spark, str(tmp_path), str(tmp_path / "out")),
            STREAMING_CASES[job],
            tmp_path,
        )


def test_stream_does_not_double_count_after_post_write_failure(
    spark, tmp_path, monkeypatch
):
    sales = odd_rows.make_retail_tables()["dept_sales"]
    for start in range(3):
        append_parquet_file(tmp_path, "dept_sales", sales[start::3])
    monkeypatch.setattr(sinks, "MERGED_RUNS", 2)
    with outage_after_storing(batch_id=1):
        streams.maintain_weekly_series(
            spark, str(tmp_path), str(tmp_path / "out"), files_per_batch=1
        )
    result_df = streams.maintain_weekly_series(
        spark, str(tmp_path), str(tmp_path / "out"), files_per_batch=1
    )
    assert_matches_sql(result_df, sql.STORE_DEPT_WEEKLY, tmp_path)


def test_forecast_outperforms_mean_baseline_in_backtest(spark, tables):
    schema = "period string, store bigint, dept bigint, week_date date, actual double, baseline double, forecast double"
    rows = collect_validated_rows(
        queries.sales_forecast(spark, tables),
        schema,
        "period",
        "store",
        "dept",
        "week_date",
    )
    assert all(
        abs(row.forecast) < 1e9 and (row.actual is None) == (row.period == "future")
        for row in rows
    )
    backtest_rows = [
        row for row in rows if row.period == "backtest" and row.baseline is not None
    ]
    forecast_error, baseline_error = (
        sum(abs(row[name] - row.actual) for row in backtest_rows)
        for name in ("forecast", "baseline")
    )
    assert len(backtest_rows) > 5000 and forecast_error < 0.95 * baseline_error


def test_forecast_avoids_backtest_leakage_and_handles_unseen_series(spark, tmp_path):
    cutoff, last_week, future_week = (
        WEEKS[0] + dt.timedelta(days=days) for days in (0, 182, 189)
    )
    sales = [
        (1, cutoff, 10.0, "train"),
        (1, last_week, 10.0, "train"),
        (2, last_week, 900.0, "train"),
    ]
    sales += [
        (store, future_week, amount, "test")
        for store, amount in [(1, 1e6), (1, None), (3, 1.0), (None, 1.0)]
    ]
    columns = ("store", "week_date", "weekly_sales", "data_split")
    append_parquet_file(
        tmp_path,
        "dept_sales",
        [dict(zip(columns, row, strict=True), dept=5) for row in sales],
    )
    for name in TABLES[1:]:
        append_parquet_file(tmp_path, name, [])
    expected_backtest = [
        ("backtest", 1, 5, last_week, 10.0, 10.0, 10.0),
        ("backtest", 2, 5, last_week, 900.0, None, 10.0),
    ]
    expected_future = [
        (1, 5, future_week, 10.0, 10.0),
        (3, 5, future_week, None, 455.0),
    ]
    result_df = jobs.forecast(spark, str(tmp_path), str(tmp_path / "out"))
    assert_rows_equal(
        result_df,
        expected_backtest
        + [("future", *row[:3], None, *row[3:]) for row in expected_future],
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "out" / "forecast")), expected_future
    )
