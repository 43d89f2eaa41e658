"""Tests for shuffle volume in the sales and seller queries with auto-broadcast disabled. All data is synthetic."""

import datetime as dt
import itertools
import uuid

import pytest

from tallyworks.plans.delivery import queries as delivery
from tallyworks.plans.delivery import sql as delivery_sql
from tallyworks.plans.retail import queries as retail
from tallyworks.plans.retail import sql as retail_sql
from tests.support import append_parquet_file, assert_matches_sql, settings

WEEKS = [dt.date(2021, 1, 1) + dt.timedelta(weeks=offset) for offset in range(20)]


@pytest.fixture
def rows_shuffled(spark):
    """Yield a function that checks a query against its reference SQL and returns its total shuffle write records."""
    sc = spark.sparkContext
    tracker, jvm_sc = sc.statusTracker(), sc._jsc.sc()

    def count_shuffle_records(query, sql, data_dir):
        job_group = uuid.uuid4().hex
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        try:
            assert_matches_sql(query(spark, str(data_dir)), sql, data_dir)
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        jvm_sc.listenerBus().waitUntilEmpty()
        stages = {
            stage
            for job in tracker.getJobIdsForGroup(job_group)
            for stage in tracker.getJobInfo(job).stageIds
        }
        return sum(
            jvm_sc.statusStore().lastStageAttempt(stage).shuffleWriteRecords()
            for stage in stages
        )

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield count_shuffle_records


def add_sales(data_dir, stores, departments):
    """Write the retail input tables and return the sales row count.

    The sales table has one row per store, department and week, written as one file per store.
    """
    for store in range(stores):
        sales = [
            {
                "store": store,
                "dept": dept,
                "week_date": week,
                "weekly_sales": dept / 7,
                "data_split": "train",
            }
            for dept, week in itertools.product(range(departments), WEEKS)
        ]
        append_parquet_file(data_dir, "dept_sales", sales)
    store_weeks = itertools.product(range(stores), WEEKS)
    append_parquet_file(
        data_dir,
        "store_features",
        [
            {"store": store, "week_date": week, "cpi": 1.0}
            for store, week in store_weeks
        ],
    )
    append_parquet_file(data_dir, "stores", [{"store": 0, "store_type": "A"}])
    return stores * departments * len(WEEKS)


def test_null_profile_aggregates_by_week_before_shuffle(tmp_path, rows_shuffled):
    sales_count = add_sales(tmp_path, stores=4, departments=100)
    assert (
        0
        < rows_shuffled(
            retail.sales_null_profile, retail_sql.SALES_NULL_PROFILE, tmp_path
        )
        < sales_count / 5
    )


def test_merge_audit_shuffles_each_sales_row_once(spark, tmp_path, rows_shuffled):
    sales_count = add_sales(tmp_path, stores=4, departments=40)
    # Spread each week's departments across many shuffle partitions, as on a cluster.
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "50",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, shuffle_conf):
        assert (
            0
            < rows_shuffled(
                retail.sales_merge_audit, retail_sql.SALES_MERGE_AUDIT, tmp_path
            )
            < 1.25 * sales_count
        )


def test_seller_reviews_as_of_shuffles_order_sellers_once(tmp_path, rows_shuffled):
    order_times = {
        str(i): dt.datetime(2021, 1, 1) + dt.timedelta(hours=i) for i in range(500)
    }
    orders = [
        {"order_id": n, "order_status": "delivered", "order_purchase_timestamp": ts}
        for n, ts in order_times.items()
    ]
    reviews = [
        {
            "review_id": n,
            "order_id": n,
            "review_score": 4,
            "review_creation_date": order_times[n],
        }
        for n in order_times
    ]
    order_lines = [{"order_id": n, "seller_id": n[-1]} for n in order_times]
    append_parquet_file(tmp_path, "shop_orders", orders)
    append_parquet_file(tmp_path, "order_reviews", reviews)
    append_parquet_file(tmp_path, "order_lines", order_lines + order_lines[:1] * 5000)
    shuffle_records = rows_shuffled(
        delivery.seller_reviews_as_of, delivery_sql.SELLER_REVIEWS_AS_OF, tmp_path
    )
    # Expected shuffles: three tables by order, the reviews and both sides of the as-of join by seller,
    # and the result by order.
    assert 0 < shuffle_records < 7.5 * len(orders)
